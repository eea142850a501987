"""The best rows of a batch against a plain loop, with ties, copies, filters and zero vectors."""

import numpy as np
import pandas as pd
import pytest

from pagevec.operators import ranking, search

POINTS = ("point_id string, collection_name string, vector array<float>, payload struct<document_id:"
          "string,filename:string,page_number:int,total_pages:int,file_type:string,"
          "tokens_per_page:int,embedding_dimension:int>")
REQUESTS = ("query_id long, collection_name string, query_text string, query_tokens array<array<float>>, k int, "
            "filter_document_id string, filter_file_type string")


def _brute_force(rows, vectors, asked, wanted, limit, per):
    found = set()
    for q, (ask, v) in enumerate(zip(asked.itertuples(), wanted)):
        best = {}
        for i, (row, x) in enumerate(zip(rows.itertuples(), vectors)):
            if not row.valid_from <= ask.as_of < row.gone_at or ask.filter_document_id not in (None, row.document_id):
                continue
            norms = np.sqrt((v * v).sum() * (x * x).sum())
            score = round((v * x).sum() / norms, 9) if norms else ranking.NO_COSINE
            group = getattr(row, per)
            best[group] = min(best.get(group, (np.inf,)), (-score, i))
        order = sorted((score, group, i) for group, (score, i) in best.items())
        found |= {(q, i, -score) for score, _, i in order[:limit]}
    return found


@pytest.mark.parametrize("per", ["id", "document_id"])
@pytest.mark.parametrize("scores_at_once", [1, 100, 1 << 21])
def test_best_matches_equal_a_plain_loop(per, scores_at_once, monkeypatch):
    monkeypatch.setattr(ranking, "SCORES", scores_at_once)
    monkeypatch.setattr(ranking, "PAIRS", 7)
    random = np.random.default_rng(5)
    for n, limit in ((1, 3), (40, 1), (40, 6), (40, 100)):
        vectors = random.integers(-1, 2, (n, 3)).astype(float)        # many equal and some zero vectors
        rows = pd.DataFrame({"id": [f"p{i:03d}" for i in random.permutation(n)],
                             "document_id": [f"d{i}" for i in random.integers(0, 9, n)], "file_type": "pdf",
                             "valid_from": random.choice([ranking.NEVER_ASKED, 5], n),
                             "gone_at": random.choice([5, ranking.NEVER_GONE], n)})
        rows = rows.sort_values([per, "id"] if per != "id" else "id")
        vectors = vectors[rows.index]
        wanted = random.integers(-1, 2, (8, 3)).astype(float)
        asked = pd.DataFrame({"filter_document_id": [None, "d1", None, "none such", None, "d2", None, None],
                              "filter_file_type": None, "as_of": [ranking.NEVER_ASKED, 4, 5, 6, 4, 5, 6, 7]})
        got = {(int(q), int(i), round(float(s), 9)) for found in
               ranking.best_matches(rows, vectors, asked, wanted, limit, per) for q, i, s in zip(*found)}
        assert got == _brute_force(rows, vectors, asked, wanted, limit, per)


def test_searches_without_requests_or_points_are_empty(spark):
    none, ask = spark.createDataFrame([], REQUESTS), spark.createDataFrame(
        [(1, "c", "q", [[1.0, 0.0]], None, None, None)], REQUESTS)
    points = spark.createDataFrame([("p", "c", [1.0, 0.0], ("d", "a.pdf", 1, 1, "pdf", 1, 2))], POINTS)
    for find in (search.search_pages, search.search_documents):
        assert find(points, none).count() == 0
        assert find(points.limit(0), ask).count() == 0
        assert find(points, ask).count() == 1
