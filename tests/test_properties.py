"""Properties: agreement with NumPy, independence from partitioning, idempotence."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from oracle import tables_dir
from pagevec.functions.matrices import page_facts
from pagevec.operators import catalog, collection, vectors
from pagevec.sources.tables import read_table

TOKENS = "page_id long, tokens array<array<float>>"
cells = st.floats(min_value=-1e3, max_value=1e3, allow_nan=False, width=32)
matrices = st.integers(1, 6).flatmap(
    lambda d: st.lists(st.lists(cells, min_size=d, max_size=d), min_size=1, max_size=6))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(matrices, min_size=1, max_size=5))
def test_pooling_and_statistics_agree_with_numpy(spark, mats):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(mats)], TOKENS)
    pooled = {r.page_id: r.vector for r in vectors.mean_pool(df).collect()}
    facts = page_facts(pa.array(mats, pa.list_(pa.list_(pa.float32()))))
    for i, m in enumerate(mats):
        x = np.asarray(m, dtype=np.float32).astype(np.float64)
        assert pooled[i] == pytest.approx(x.mean(axis=0).tolist(), rel=1e-9, abs=1e-9)
        assert facts["mean"][i].as_py() == pytest.approx(x.mean(), rel=1e-9, abs=1e-9)
        assert facts["std"][i].as_py() == pytest.approx(x.std(), rel=1e-7, abs=1e-7)


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_results_do_not_depend_on_partitioning(spark, parts):
    path = tables_dir("sf0.01")
    points = read_table(spark, path, "page_vectors")
    base = sorted(map(tuple, catalog.list_documents(points).collect()))
    again = sorted(map(tuple, catalog.list_documents(points.repartition(parts)).collect()))
    assert base == again
    pages = read_table(spark, path, "page_tokens")
    a = sorted(map(tuple, catalog.ingest_receipts(pages).collect()))
    b = sorted(map(tuple, catalog.ingest_receipts(pages.repartition(parts, "page_id")).collect()))
    assert a == b


def test_repeated_deletion_changes_nothing(spark):
    path = tables_dir("sf0.01")
    points = read_table(spark, path, "page_vectors")
    requests = read_table(spark, path, "delete_requests")
    once = collection.delete_documents(points, requests)
    twice = collection.delete_documents(once, requests.unionByName(requests))
    assert sorted(map(tuple, once.select("point_id").collect())) == \
        sorted(map(tuple, twice.select("point_id").collect()))


def test_strict_creation_refuses_a_mismatch(spark):
    specs = spark.createDataFrame([("pages-main", 64, "COSINE")],
                                  "collection_name string, vector_dimension int, distance_metric string")
    with pytest.raises(ValueError):
        collection.ensure_collection(spark, specs, [("pages-main", 128, "COSINE")], strict=True)
    out = collection.ensure_collection(spark, specs, [("pages-main", 64, "COSINE")], strict=True)
    assert out.first().action == "exists"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 60), st.integers(0, 10_000)), min_size=1, max_size=40),
       st.integers(1, 6))
def test_out_of_order_matches_brute_force(spark, rows, buckets):
    import datetime as dt

    from pagevec.operators import uploads
    base = dt.datetime(2026, 10, 1)
    first = {}
    for uid, sec in rows:                  # equal ids are copies: keep one time per id
        first.setdefault(uid, base + dt.timedelta(seconds=sec))
    data = [(uid, first[uid]) for uid, _ in rows]
    df = spark.createDataFrame(data, "upload_id long, received_at timestamp")
    got = {(r.upload_id, r.max_earlier) for r in uploads.out_of_order_uploads(df, buckets).collect()}
    want, best = set(), None
    for uid in sorted(first):
        if best is not None and first[uid] < best:
            want.add((uid, best))
        best = first[uid] if best is None else max(best, first[uid])
    assert got == want


POINTS = ("point_id string, collection_name string, vector array<float>, payload struct<document_id:"
          "string,filename:string,page_number:int,total_pages:int,file_type:string,"
          "tokens_per_page:int,embedding_dimension:int>")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 40), min_size=1, max_size=60), st.integers(1, 30))
def test_scroll_matches_brute_force(spark, ids, limit):
    rows = [(f"p{i:03d}", "c", [1.0], (f"d{i}", "f", 1, 1, "pdf", 1, 1)) for i in ids]
    got = [r.point_id for r in catalog.scan_points(spark.createDataFrame(rows, POINTS), "c", limit)
           .collect()]
    assert got == sorted({f"p{i:03d}" for i in ids})[:limit]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), min_size=1, max_size=40))
def test_components_match_union_find(spark, edges):
    from pagevec.operators.graph import connected_components
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(f"n{a:02d}"), find(f"n{b:02d}")
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: find(n) for n in parent}
    df = spark.createDataFrame([(f"n{a:02d}", f"n{b:02d}") for a, b in edges], "src string, dst string")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert got == want


def test_similar_documents_in_many_blocks_match_brute_force(spark):
    from pagevec.operators import search
    rng = np.random.default_rng(11)
    vecs = rng.standard_normal((23, 4)).astype(np.float32)
    rows = [(f"p{i}", "pages-main", vecs[i].tolist(), (f"d{i:02d}", "f", 1, 1, "pdf", 1, 4))
            for i in range(23)]
    points = spark.createDataFrame(rows, POINTS)
    specs = spark.createDataFrame([("pages-main", 4, "COSINE")],
                                  "collection_name string, vector_dimension int, distance_metric string")
    got = {(r.document_id, r.rank): r.other_document_id
           for r in search.similar_documents(points, specs, block_rows=4).collect()}
    u = vecs.astype(np.float64) / np.linalg.norm(vecs.astype(np.float64), axis=1, keepdims=True)
    sims = u @ u.T
    for i in range(23):
        order = sorted((j for j in range(23) if j != i), key=lambda j: (-sims[i, j], j))[:5]
        for rank, j in enumerate(order, start=1):
            assert got[(f"d{i:02d}", rank)] == f"d{j:02d}"


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(0, 10_000))
def test_grid_pairs_match_brute_force(spark, seed):
    from pagevec.operators.duplicates import near_duplicate_pairs
    rng = np.random.default_rng(seed)
    centers = rng.standard_normal((4, 16))
    # Noise levels put some pairs just above and some just below the threshold.
    vecs = np.vstack([c + rng.normal(0, s, (6, 16)) for c, s in zip(centers, (0.005, 0.03, 0.03, 0.06))])
    rows = [(f"p{i:02d}", "c", vecs[i].astype(np.float32).tolist(), (f"d{i}", "f", 1, 1, "pdf", 1, 16))
            for i in range(len(vecs))]
    points = spark.createDataFrame(rows, POINTS)
    specs = spark.createDataFrame([("c", 16, "COSINE")],
                                  "collection_name string, vector_dimension int, distance_metric string")
    got = {(r.point_a, r.point_b) for r in near_duplicate_pairs(points, specs, threshold=0.999).collect()}
    v = vecs.astype(np.float32).astype(np.float64)
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    want = {(f"p{i:02d}", f"p{j:02d}") for i in range(len(u)) for j in range(i + 1, len(u))
            if u[i] @ u[j] >= 0.999}
    assert want and got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(0, 10_000), st.integers(1, 12), st.integers(1, 7))
def test_top_k_with_copies_across_partitions_matches_brute_force(spark, seed, k, parts):
    from pagevec.operators import search
    rng = np.random.default_rng(seed)
    vecs = rng.integers(-3, 4, (30, 3)).astype(np.float32)      # small integers: exact ties occur
    rows = []
    for i, v in enumerate(vecs):
        if not v.any():
            continue
        copies = 1 + (i % 3)                                    # replayed writes repeat a point
        rows += [(f"p{i:02d}", "c", v.tolist(), (f"d{i}", "f", 1, 1, "pdf", 1, 3))] * copies
    points = spark.createDataFrame(rows, POINTS).repartition(parts)
    schema = ("query_id long, collection_name string, query_text string, "
              "query_tokens array<array<float>>, k int, filter_document_id string, "
              "filter_file_type string, issued_at timestamp")
    q = rng.integers(1, 4, (1, 3)).astype(np.float32)
    requests = spark.createDataFrame([(1, "c", "q", q.tolist(), k, None, None, None)], schema)
    got = [r.point_id for r in search.search_pages(points, requests).orderBy("rank").collect()]
    scored = {}
    for pid, _, v, _ in rows:
        a, b = np.asarray(v, dtype=np.float64), q[0].astype(np.float64)
        scored[pid] = float(a @ b) / (np.sqrt(a @ a) * np.sqrt(b @ b))
    want = sorted(scored, key=lambda p: (-scored[p], p))[:k]
    assert [round(scored[p], 9) for p in got] == [round(scored[p], 9) for p in want]
    assert len(got) == len(set(got)) == min(k, len(scored))


def test_sliced_block_top_is_exact_under_ties():
    import pandas as pd

    from pagevec.operators.search import _block_top
    rng = np.random.default_rng(3)
    u = rng.integers(-2, 3, (40, 3)).astype(float)          # few distinct directions: many ties
    u = u[np.abs(u).sum(axis=1) > 0]
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    ids = np.array([f"d{i:02d}" for i in range(len(u))])
    pdf = pd.DataFrame({"document_id": ids, "unit": list(u), "block": 0, "lo": 0, "hi": 0})
    got = _block_top(pdf, 5, slice_rows=7)
    sims = u @ u.T
    for i in range(len(u)):
        want = sorted((j for j in range(len(u)) if j != i), key=lambda j: (-sims[i, j], ids[j]))[:5]
        assert got[got.document_id == ids[i]].other_document_id.tolist() == [ids[j] for j in want]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 20), min_size=1, max_size=50), st.integers(1, 6))
def test_distinct_by_key_equals_distinct(spark, keys, parts):
    from pagevec.operators.common import distinct_by_key
    rows = [(k, f"value-{k}", bytes([k]) * (k + 1)) for k in keys]     # equal keys are copies
    df = spark.createDataFrame(rows, "k long, v string, b binary").repartition(parts)
    got = sorted((r.k, r.v, bytes(r.b)) for r in distinct_by_key(df, "k").collect())
    assert got == sorted(set(rows))
