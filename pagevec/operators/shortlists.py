"""How long a shortlist of pooled vectors must be to lose nothing against full token matching.

Only the best pages by MaxSim are ranked. Their places in the pooled ranking are
found by counting the candidates that score better, batch by batch, so the pairs
of queries and pages are neither stored nor sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevec.functions import tokens as tk
from pagevec.operators.common import bounded_broadcast, materialize
from pagevec.operators.ranking import SCORES, SLACK, hide_filtered
from pagevec.operators.search import (MAXSIM_PAIRS_SQL, MAXSIM_SCORE_SQL, POOLED_SQL, max_k, maxsim_scores,
                                      query_chunks, query_vectors_any, top_k)
from pagevec.session import ship_library
from pagevec.sources.tables import read_table


def pair_cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, 0 if one is zero. Equal pairs get equal values, wherever they lie."""
    norms = np.sqrt(np.einsum("nd,nd->n", a, a)) * np.sqrt(np.einsum("nd,nd->n", b, b))
    return np.where(norms > 0, np.einsum("nd,nd->n", a, b) / np.where(norms > 0, norms, 1), 0.0)


def _rows_of(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def _pooled_scores(pairs: DataFrame) -> DataFrame:
    """(query_id, page_id, score) for rows with the query's and the page's pooled vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["qvec"].offsets.to_numpy())
            for dim in np.unique(sizes):
                some = batch.take(pa.array(np.flatnonzero(sizes == dim)))
                score = pair_cosines(_rows_of(some["qvec"], dim), _rows_of(some["vector"], dim))
                yield pa.RecordBatch.from_arrays([some["query_id"], some["page_id"], pa.array(score)],
                                                 names=["query_id", "page_id", "score"])
    return pairs.select("query_id", "page_id", "qvec", "vector").mapInArrow(run, "query_id long, page_id long, score double")


def count_better(scores: np.ndarray, ids: np.ndarray, least: np.ndarray, own: np.ndarray, exact) -> np.ndarray:
    """For each (score, id) of ``least`` and ``own`` the number of candidates that rank before it.

    ``scores`` may be off in the last bits; where that could matter, ``exact`` gives them anew.
    """
    apart = scores - least[:, None]
    better = (apart > SLACK).sum(axis=1)
    close, row = np.nonzero(np.abs(apart) <= SLACK)
    true = exact(row)
    first = (true > least[close]) | ((true == least[close]) & (ids[row] < own[close]))
    return better + np.bincount(close[first], minlength=len(least))


def _count_pass(pages: DataFrame, asked: DataFrame, best: DataFrame) -> DataFrame:
    """(query_id, page_id, better): page_id is null in the rows that count a query's candidates."""
    wanted = asked.toPandas()
    places = {q: (g["score"].to_numpy(), g["page_id"].to_numpy()) for q, g in
              best.join(F.broadcast(asked.select("query_id")), "query_id").toPandas().groupby("query_id")}
    sets = {dim: (part.drop(columns="qvec"), np.stack(part["qvec"]).astype(np.float64))
            for dim, part in wanted.groupby(wanted["qvec"].map(len))}
    shipped = pages.sparkSession.sparkContext.broadcast((sets, places))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, places = shipped.value
        step = max(1, SCORES // max([1, *(len(v) for _, v in sets.values())]))
        found = {}
        for batch in (b.slice(s, step) for b in batches for s in range(0, len(b), step)):
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            for dim in set(sizes) & set(sets):
                some, (asked, queries) = batch.take(pa.array(np.flatnonzero(sizes == dim))), sets[dim]
                vectors, rows = _rows_of(some["vector"], dim), some.drop_columns(["vector"]).to_pandas()
                norms = [np.where(n > 0, n, 1)[:, None] for n in (np.linalg.norm(x, axis=1) for x in (queries, vectors))]
                scores = (queries / norms[0]) @ (vectors / norms[1]).T
                hide_filtered(scores, asked, rows)
                for i, query in enumerate(asked["query_id"]):
                    count = int((scores[i] > -np.inf).sum())
                    if count:
                        found[query, None] = found.get((query, None), 0) + count
                        least, own = places[query]
                        exact = lambda row: pair_cosines(np.broadcast_to(queries[i], (len(row), dim)), vectors[row])
                        for page, n in zip(own, count_better(scores[i], rows["page_id"].to_numpy(), least, own, exact)):
                            found[query, int(page)] = found.get((query, int(page)), 0) + int(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array([q for q, _ in found], pa.int64()), pa.array([p for _, p in found], pa.int64()),
             pa.array(list(found.values()), pa.int64())], names=["query_id", "page_id", "better"])

    return pages.mapInArrow(run, "query_id long, page_id long, better long")


def shortlist_sizes(page_tokens: DataFrame, requests: DataFrame) -> DataFrame:
    """Per query: candidates, k, how many of its k best pages by MaxSim are also among the k best
    pooled ones, and the largest pooled rank among them, which a shortlist must reach.

    Queries without candidates, with k below 1, or with empty, ragged or
    non-finite tokens give no row.
    """
    ship_library(page_tokens.sparkSession)
    queries = materialize(query_vectors_any(requests).where(F.col("k") >= 1))
    limit = max_k(queries)
    top = bounded_broadcast(top_k(maxsim_scores(page_tokens, queries, limit), [F.desc("score"), F.col("page_id")], limit,
                                  "page_id").select("query_id", "page_id"))
    pages = (page_tokens.where(tk.is_valid_matrix("tokens"))
             .select("page_id", "document_id", "file_type", tk.column_mean("tokens").alias("vector")))
    best = materialize(_pooled_scores(pages.join(top, "page_id").join(queries.select("query_id", "qvec"), "query_id")))
    asked = queries.select("query_id", "filter_document_id", "filter_file_type", "qvec")
    counts = reduce(DataFrame.unionByName, [_count_pass(pages, part, best)
                                            for part in query_chunks(asked, F.size("qvec") + 2 * limit)])
    ranks = counts.groupBy("query_id", "page_id").agg(F.sum("better").alias("better"))
    return (ranks.groupBy("query_id").agg(F.max(F.when(F.col("page_id").isNull(), F.col("better"))).alias("candidates"),
                                          F.collect_list(F.when(F.col("page_id").isNotNull(), F.col("better") + 1)).alias("ranks"))
            .join(queries.select("query_id", "k"), "query_id")
            .withColumn("k", F.least("k", "candidates").cast("int"))
            .withColumn("shared", F.size(F.filter("ranks", lambda r: r <= F.col("k"))))
            .select("query_id", "candidates", "k", "shared", (F.col("shared") / F.col("k")).alias("recall"),
                    F.array_max("ranks").alias("shortlist")))


RERANK_SHORTLIST_SIZE_SQL = f"""
WITH pr AS (SELECT query_id, k, page_id, {MAXSIM_SCORE_SQL} AS full_score,
                   {POOLED_SQL.format(m="query_tokens")} AS qv, {POOLED_SQL.format(m="tokens")} AS pv
            FROM ({MAXSIM_PAIRS_SQL}) WHERE k >= 1),
n AS (SELECT *, sqrt(list_sum(list_transform(qv, lambda x: x * x))) * sqrt(list_sum(list_transform(pv, lambda x: x * x))) AS norms
      FROM pr),
c AS (SELECT *, CASE WHEN norms > 0 THEN list_sum(list_transform(range(1, len(qv) + 1), lambda i: qv[i] * pv[i])) / norms
                     ELSE 0 END AS pooled FROM n),
r AS (SELECT query_id, least(k, count(*) OVER (PARTITION BY query_id)) AS k, count(*) OVER (PARTITION BY query_id) AS candidates,
             row_number() OVER (PARTITION BY query_id ORDER BY full_score DESC, page_id) AS full_rank,
             row_number() OVER (PARTITION BY query_id ORDER BY pooled DESC, page_id) AS pooled_rank FROM c)
SELECT query_id, any_value(candidates) AS candidates, any_value(k)::INT AS k, count_if(pooled_rank <= k)::INT AS shared,
       count_if(pooled_rank <= k) / any_value(k) AS recall, max(pooled_rank) AS shortlist
FROM r WHERE full_rank <= k GROUP BY query_id"""


def rerank_shortlist_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What pooled vectors lose per query against full token matching. Reads ``page_tokens``, ``search_requests``."""
    return shortlist_sizes(read_table(spark, tables_dir, "page_tokens"), read_table(spark, tables_dir, "search_requests"))
