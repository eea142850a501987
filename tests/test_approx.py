"""Approximate operators against exact answers and their stated bounds."""

import pytest
from pyspark.sql import functions as F

from oracle import tables_dir
from pagevec.functions import tokens as tk
from pagevec.operators import catalog, search
from pagevec.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_search_recall_and_exact_scores(spark, scale, scratch):
    path = tables_dir(scale)
    points = read_table(spark, path, "page_vectors")
    specs = read_table(spark, path, "collection_specs")
    requests = read_table(spark, path, "search_requests")
    index = search.quantized_index(points, specs)
    approx = search.approx_search_pages(index, points, requests).collect()
    exact = search.search_pages(points, requests).collect()
    truth, got = {}, {}
    for r in exact:
        truth.setdefault(r.query_id, set()).add(r.point_id)
    for r in approx:
        got.setdefault(r.query_id, set()).add(r.point_id)
    recalls = [len(got.get(q, set()) & ids) / len(ids) for q, ids in truth.items()]
    assert sum(recalls) / len(recalls) >= 0.9
    for q, ids in truth.items():
        assert len(got.get(q, set())) == len(ids)
    exact_scores = {(r.query_id, r.point_id): r.score for r in exact}
    for r in approx:
        if (r.query_id, r.point_id) in exact_scores:
            assert r.score == pytest.approx(exact_scores[(r.query_id, r.point_id)], abs=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_estimates_within_five_percent(spark, scale):
    points = read_table(spark, tables_dir(scale), "page_vectors")
    est = {r.collection_name: r for r in catalog.approx_distinct_documents(points).collect()}
    exact = (points.groupBy("collection_name")
             .agg(F.count_distinct(F.col("payload.document_id")).alias("documents"),
                  F.count_distinct("point_id").alias("points")).collect())
    for r in exact:
        e = est[r.collection_name]
        assert abs(e.documents - r.documents) <= 0.05 * r.documents
        assert abs(e.points - r.points) <= 0.05 * r.points


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_token_quantiles_rank_error(spark, scale):
    pages = read_table(spark, tables_dir(scale), "page_tokens")
    got = {r.encoder_id: r for r in catalog.approx_token_quantiles(pages).collect()}
    counts = (pages.where(F.col("tokens").isNotNull() & (F.array_size("tokens") > 0))
              .select("encoder_id", tk.token_count("tokens").alias("t")).collect())
    by_encoder = {}
    for r in counts:
        by_encoder.setdefault(r.encoder_id, []).append(r.t)
    for enc, ts in by_encoder.items():
        ts.sort()
        n = len(ts)
        for q, value in ((0.5, got[enc].p50), (0.9, got[enc].p90), (0.99, got[enc].p99)):
            lo = sum(1 for t in ts if t < value)
            hi = sum(1 for t in ts if t <= value)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
