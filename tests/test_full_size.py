"""Full-size matrices (1024 × 128 per page) through pooling, statistics and MaxSim."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagevec.operators import search, vectors

ROWS, COLS, PAGES = 1024, 128, 100


@pytest.fixture(scope="module")
def big_pages(spark, tmp_path_factory):
    """100 pages of pseudo-random cells in [-1, 1], generated on the executors."""
    path = str(tmp_path_factory.mktemp("big") / "pages")

    def cell(t, d):
        return ((F.pmod(F.xxhash64(F.col("id"), t, d), F.lit(2000001)) - 1000000) / 1e6).cast("float")

    tokens = F.transform(F.sequence(F.lit(0), F.lit(ROWS - 1)),
                         lambda t: F.transform(F.sequence(F.lit(0), F.lit(COLS - 1)), lambda d: cell(t, d)))
    (spark.range(PAGES, numPartitions=8)
     .select(F.col("id").alias("page_id"), F.lit(1).alias("run_id"),
             F.format_string("doc-%d", F.col("id") % 10).alias("document_id"),
             F.lit("big.pdf").alias("filename"), F.lit("pdf").alias("file_type"),
             (F.col("id") % 10 + 1).cast("int").alias("page_number"), F.lit(10).alias("total_pages"),
             tokens.alias("tokens"))
     .write.parquet(path))
    return spark.read.parquet(path)


def test_full_size_pooling_and_statistics(spark, big_pages):
    sample = {r.page_id: np.asarray(r.tokens, dtype=np.float32)
              for r in big_pages.where(F.col("page_id").isin(3, 77)).collect()}
    pooled = {r.page_id: r.vector for r in vectors.mean_pool(big_pages).collect()}
    stats = {r.page_id: r for r in vectors.page_stats(big_pages).collect()}
    assert len(pooled) == PAGES and len(stats) == PAGES
    for pid, m in sample.items():
        assert m.shape == (ROWS, COLS)
        x = m.astype(np.float64)
        assert np.allclose(pooled[pid], x.mean(axis=0), rtol=0, atol=1e-12)
        assert stats[pid]["std"] == pytest.approx(x.std(), abs=1e-12)
        assert stats[pid]["min"] == x.min() and stats[pid]["max"] == x.max()


def test_full_size_maxsim(spark, big_pages):
    q = np.asarray(big_pages.where(F.col("page_id") == 5).first().tokens[:4], dtype=np.float32)
    schema = ("query_id long, collection_name string, query_text string, "
              "query_tokens array<array<float>>, k int, filter_document_id string, "
              "filter_file_type string, issued_at timestamp")
    requests = spark.createDataFrame([(1, "pages-main", "q", q.tolist(), 3, None, None, None)], schema)
    top = search.maxsim_search(big_pages, requests).orderBy("rank").collect()
    assert top[0].page_id == 5
    page = np.asarray(big_pages.where(F.col("page_id") == 5).first().tokens, dtype=np.float64)
    assert top[0].score == pytest.approx((q.astype(np.float64) @ page.T).max(axis=1).sum(), rel=1e-12)
