"""Search over stored pages: cosine, late interaction, and approximations.

Query sets are small next to the collection. They are measured and then
broadcast in chunks, so the collection is scored where it is read, by matrix
products (``pagevec.operators.ranking``); only each batch's best ``k`` rows per
query leave it. Copies of a stored point get the same ``dense_rank``, so the
final result is exact and free of copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pagevec.functions import tokens as tk
from pagevec.functions.matrices import matrices_from_arrow
from pagevec.operators.common import bounded_broadcast, distinct_points, materialize, specs_side
from pagevec.operators.ranking import SCORES, best_rows, found_rows, hide_filtered, nearest
from pagevec.operators.vectors import document_vectors
from pagevec.session import run_path, ship_library
from pagevec.sources import store
from pagevec.sources.tables import read_table

DEFAULT_K = 10
SHORTLIST = 100
# Queries, and cells of their matrices, that are broadcast at once; a larger
# set is scored in chunks.
QUERY_CHUNK, QUERY_CELLS = 10_000, 1 << 24


# ---------------------------------------------------------------- queries
def query_vectors(requests: DataFrame) -> DataFrame:
    """Valid queries with their pooled vector, its norm and dimension.

    A query needs non-empty, rectangular, finite tokens and a non-zero mean.
    """
    return query_vectors_any(requests).where(F.col("qnorm") > 0)


def max_k(queries: DataFrame) -> int:
    row = queries.agg(F.max("k")).first()
    return int(row[0] or 0)


def _filters_pass(doc_col, type_col) -> F.Column:
    return ((F.col("filter_document_id").isNull() | (doc_col == F.col("filter_document_id")))
            & (F.col("filter_file_type").isNull() | (type_col == F.col("filter_file_type"))))


def top_k(scored: DataFrame, order: list, limit: int, key: str) -> DataFrame:
    """Best rows per query by ``order``; copies of ``key`` share a rank.

    ``limit`` is a literal bound (the largest k), so Spark limits each task
    before the shuffle; the per-query ``k`` is applied after.
    """
    w = Window.partitionBy("query_id").orderBy(*order)
    ranked = scored.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= limit)
    return (ranked.where(F.col("rank") <= F.col("k"))
            .dropDuplicates(["query_id", key]))


def candidate_points(page_vectors: DataFrame, *more: str) -> DataFrame:
    """Stored points that can be ranked: payload present, vector finite and non-zero. Keeps columns named in ``more``."""
    return (page_vectors
            .where(F.col("payload").isNotNull() & F.col("vector").isNotNull()
                   & tk.all_finite_vector("vector") & F.exists("vector", lambda x: x != 0))
            .select("point_id", "collection_name", "vector",
                    F.col("payload.document_id").alias("document_id"),
                    F.col("payload.page_number").alias("page_number"),
                    F.col("payload.file_type").alias("file_type"),
                    F.array_size("vector").alias("vdim"),
                    tk.norm("vector").alias("vnorm"), *more))


def query_chunks(queries: DataFrame, cells: F.Column | None = None) -> list[DataFrame]:
    """The query set in parts small enough to broadcast; ``cells`` is a query's size."""
    n, total = queries.agg(F.count("*"), F.sum(F.lit(0) if cells is None else cells)).first()
    parts = max(1, math.ceil(n / QUERY_CHUNK), math.ceil((total or 0) / QUERY_CELLS))
    return [queries.where(F.pmod(F.hash("query_id"), F.lit(parts)) == i) for i in range(parts)]


def nearest_in_chunks(candidates: DataFrame, queries: DataFrame, limit: int, per: str = "id") -> DataFrame:
    """``nearest`` for a query set of any size."""
    return reduce(DataFrame.unionByName, [nearest(candidates, part, max(1, limit), per)
                                          for part in query_chunks(queries, F.array_size("qvec"))])


def nearest_points(page_vectors: DataFrame, queries: DataFrame, per: str = "id") -> DataFrame:
    """(query, point) rows with their cosine that may be among a query's best ``k``."""
    points = candidate_points(page_vectors).withColumnRenamed("point_id", "id")
    if per != "id":
        points = points.where(F.col(per).isNotNull())
    return nearest_in_chunks(points, queries, max_k(queries), per).withColumnRenamed("id", "point_id")


def search_pages(page_vectors: DataFrame, requests: DataFrame) -> DataFrame:
    """Exact top-k pages per query by cosine of pooled vectors.

    Ties break on the lower point id; ranks count from 1.
    """
    queries = query_vectors(requests)
    scored = nearest_points(page_vectors, queries)
    best = top_k(scored, [F.col("score").desc(), F.col("point_id")], max_k(queries), "point_id")
    return best.select("query_id", F.col("rank").cast("int"), "point_id", "document_id",
                       "page_number", "score")


QUERY_VECTORS_SQL = """
    SELECT query_id, collection_name, COALESCE(k, 10) AS k, filter_document_id, filter_file_type,
           query_tokens,
           list_transform(range(1, len(query_tokens[1]) + 1), lambda d:
             list_sum(list_transform(query_tokens, lambda r: r[d]::DOUBLE)) / len(query_tokens)) AS qv
    FROM search_requests
    WHERE query_tokens IS NOT NULL AND len(query_tokens) > 0 AND len(query_tokens[1]) > 0
      AND len(list_filter(query_tokens, lambda r: len(r) <> len(query_tokens[1]))) = 0
      AND len(list_filter(flatten(query_tokens), lambda x: NOT isfinite(x))) = 0"""

SCORED_POINTS_SQL = f"""
    WITH q AS (SELECT *, sqrt(list_sum(list_transform(qv, lambda x: x * x))) AS qn FROM ({QUERY_VECTORS_SQL})),
    p AS (SELECT DISTINCT point_id, collection_name, vector, payload FROM page_vectors
          WHERE payload IS NOT NULL AND vector IS NOT NULL
            AND len(list_filter(vector, lambda x: NOT isfinite(x))) = 0
            AND len(list_filter(vector, lambda x: x <> 0)) > 0)
    SELECT q.query_id, q.k, p.point_id, p.payload.document_id AS document_id,
           p.payload.page_number AS page_number,
           list_sum(list_transform(range(1, len(q.qv) + 1), lambda i: q.qv[i] * p.vector[i]::DOUBLE))
             / (q.qn * sqrt(list_sum(list_transform(p.vector, lambda x: x::DOUBLE * x::DOUBLE)))) AS score
    FROM q JOIN p ON p.collection_name = q.collection_name AND len(p.vector) = len(q.qv)
    WHERE q.qn > 0
      AND (q.filter_document_id IS NULL OR p.payload.document_id = q.filter_document_id)
      AND (q.filter_file_type IS NULL OR p.payload.file_type = q.filter_file_type)"""

SEARCH_PAGES_SQL = f"""
SELECT query_id, rank::INT AS rank, point_id, document_id, page_number, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, point_id) AS rank
  FROM ({SCORED_POINTS_SQL})) WHERE rank <= k"""


def search_candidate_counts(page_vectors: DataFrame, requests: DataFrame) -> DataFrame:
    """Per search request: whether it can be answered and how many stored
    points its collection, dimension and payload filters leave.

    Explains empty or short result lists (an unknown collection, a filter
    that matches nothing, a query of the wrong dimension) without ranking.
    Points are counted once per document and file type, and requests add up
    those counts, so no (request, point) pair is made.
    """
    queries = query_vectors(requests)
    points = distinct_points(candidate_points(page_vectors).drop("vector"))
    groups = materialize(points.groupBy("collection_name", "vdim", "document_id", "file_type")
                         .agg(F.count("*").alias("points")))
    parts = []
    for chunk in query_chunks(queries.drop("query_tokens", "qvec")):
        parts.append(groups.join(F.broadcast(chunk), (groups["collection_name"] == chunk["collection_name"])
                                 & (groups["vdim"] == chunk["qdim"]))
                     .where(_filters_pass(F.col("document_id"), F.col("file_type")))
                     .select("query_id", "points"))
    counts = reduce(DataFrame.unionByName, parts).groupBy("query_id").agg(F.sum("points").alias("candidates"))
    valid = queries.select("query_id", F.lit(True).alias("answerable"))
    return (requests.select("query_id", "collection_name")
            .join(valid, "query_id", "left").join(counts, "query_id", "left")
            .select("query_id", "collection_name",
                    F.coalesce("answerable", F.lit(False)).alias("answerable"),
                    F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates")))


SEARCH_CANDIDATE_COUNTS_SQL = f"""
WITH s AS ({SCORED_POINTS_SQL}),
q AS (SELECT query_id FROM ({QUERY_VECTORS_SQL})
      WHERE sqrt(list_sum(list_transform(qv, lambda x: x * x))) > 0)
SELECT r.query_id, r.collection_name, r.query_id IN (SELECT query_id FROM q) AS answerable,
       (SELECT count(DISTINCT point_id) FROM s WHERE s.query_id = r.query_id)::BIGINT AS candidates
FROM search_requests r"""


def search_documents(page_vectors: DataFrame, requests: DataFrame) -> DataFrame:
    """Top-k documents per query, scored by their best page's cosine.

    A document with many pages is reduced to its best one in every batch that
    holds it, and again before the shuffle.
    """
    queries = query_vectors(requests)
    scored = nearest_points(page_vectors, queries, per="document_id")
    best = (scored.groupBy("query_id", "k", "document_id")
            .agg(F.min(F.struct((-F.col("score")).alias("neg"), F.col("point_id"))).alias("b"))
            .select("query_id", "k", "document_id", F.col("b.point_id").alias("best_point_id"),
                    (-F.col("b.neg")).alias("score")))
    top = top_k(best, [F.col("score").desc(), F.col("document_id")], max_k(queries), "document_id")
    return top.select("query_id", F.col("rank").cast("int"), "document_id", "best_point_id", "score")


SEARCH_DOCUMENTS_SQL = f"""
WITH s AS ({SCORED_POINTS_SQL}),
d AS (SELECT query_id, any_value(k) AS k, document_id, max(score) AS score,
             arg_min(point_id, [-score]) AS best_point_id
      FROM s WHERE document_id IS NOT NULL GROUP BY query_id, document_id)
SELECT query_id, rank::INT AS rank, document_id, best_point_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, document_id) AS rank FROM d)
WHERE rank <= k"""


# ---------------------------------------------------------------- late interaction
def _stack_queries(queries: pd.DataFrame) -> dict[int, tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Per dimension the queries, their matrices stacked, and where each begins.

    One product of a page with the stacked rows scores the page against
    every query of that dimension at once.
    """
    matrices = queries["query_tokens"].map(lambda m: np.asarray(list(m), dtype=np.float64))
    return {dim: (part.drop(columns="query_tokens"), np.vstack(matrices[part.index]),
                  np.cumsum([0, *matrices[part.index].map(len)])[:-1])
            for dim, part in queries.groupby(matrices.map(lambda m: m.shape[1]))}


def maxsim_scores(pages: DataFrame, queries: DataFrame, limit: int) -> DataFrame:
    """MaxSim of the (query, page) rows that may be among a query's ``limit`` best.

    Pages stream through Arrow batches. For each page, one matrix product
    with the stacked rows of all queries of its dimension gives every token
    pair's dot product; row maxima are summed per query in double. A batch
    passes on its best pages per query only.
    """
    cells = F.size("query_tokens") * F.size(F.col("query_tokens")[0])
    asked = queries.select("query_id", "k", "filter_document_id", "filter_file_type", "query_tokens")
    return reduce(DataFrame.unionByName, [_maxsim_pass(pages, part, max(1, limit)) for part in query_chunks(asked, cells)])


def _maxsim_pass(pages: DataFrame, queries: DataFrame, limit: int) -> DataFrame:
    ship_library(pages.sparkSession)
    shipped = pages.sparkSession.sparkContext.broadcast(_stack_queries(queries.toPandas()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, SCORES // max([1, *(len(asked) for asked, _, _ in shipped.value.values())]))
        for whole in batches:
            for batch in (whole.slice(s, step) for s in range(0, len(whole), step)):
                rows = batch.drop_columns(["tokens"]).to_pandas().sort_values("id").drop_duplicates("id")
                matrices = matrices_from_arrow(batch.column("tokens"))
                for dim, some in rows.groupby(np.array([matrices[i].shape[1] for i in rows.index])):
                    if dim not in shipped.value:
                        continue
                    asked, stacked, starts = shipped.value[dim]
                    scores = np.stack([np.add.reduceat((stacked @ matrices[i].astype(np.float64).T).max(axis=1), starts)
                                       for i in some.index], axis=1)
                    hide_filtered(scores, asked, some)
                    least = np.partition(scores, -limit, axis=1)[:, [-limit]] if len(some) > limit else -np.inf
                    query, row = np.nonzero((scores >= least) & (scores > -np.inf))
                    kept = best_rows(query, row, scores[query, row], limit)
                    query, row = query[kept], row[kept]
                    yield found_rows(batch, asked.iloc[query], some.index.to_numpy()[row], scores[query, row])

    cands = (pages.where(tk.is_valid_matrix("tokens"))
             .select(F.col("page_id").alias("id"), "document_id", "page_number", "file_type", "tokens"))
    return cands.mapInArrow(run, "query_id long, k int, score double, id long, document_id string, "
                                 "page_number int").withColumnRenamed("id", "page_id")


def maxsim_search(page_tokens: DataFrame, requests: DataFrame) -> DataFrame:
    """Exact late-interaction top-k pages per multi-token query."""
    queries = query_vectors_any(requests)
    limit = max_k(queries)
    best = top_k(maxsim_scores(page_tokens, queries, limit), [F.col("score").desc(), F.col("page_id")], limit,
                 "page_id")
    return best.select("query_id", F.col("rank").cast("int"), "page_id", "document_id",
                       "page_number", "score")


def query_vectors_any(requests: DataFrame) -> DataFrame:
    """Valid multi-token queries; a zero mean is allowed for late interaction."""
    return (requests.where(tk.is_valid_matrix("query_tokens"))
            .select("query_id", "collection_name", F.coalesce("k", F.lit(DEFAULT_K)).alias("k"),
                    "filter_document_id", "filter_file_type", "query_tokens",
                    tk.column_mean("query_tokens").alias("qvec"))
            .withColumn("qnorm", tk.norm("qvec"))
            .withColumn("qdim", F.array_size("qvec")))


def _pair_scores(pairs: DataFrame) -> DataFrame:
    """MaxSim of every row's ``query_tokens`` and ``tokens``, which give way to ``score``."""
    ship_library(pairs.sparkSession)
    rest = pairs.drop("query_tokens", "tokens").schema
    names = rest.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(matrices_from_arrow(batch.column("query_tokens")), matrices_from_arrow(batch.column("tokens")))
            scores = [float((q.astype(np.float64) @ p.astype(np.float64).T).max(axis=1).sum()) for q, p in both]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(scores, pa.float64())],
                                             names=[*names, "score"])

    return pairs.mapInArrow(run, StructType([*rest.fields, StructField("score", DoubleType())]))


def maxsim_rerank(page_tokens: DataFrame, requests: DataFrame,
                  shortlist: int = SHORTLIST) -> DataFrame:
    """Shortlist by cosine of pooled vectors, then rerank by MaxSim.

    Stage one keeps each batch's best ``shortlist`` pages per query; those
    without a cosine (a zero mean) come last.
    stage two reads only those pages' matrices back (a broadcast semi-join
    on the shortlisted ids) and scores them with late interaction.
    """
    queries = query_vectors_any(requests)
    pooled = (page_tokens.where(tk.is_valid_matrix("tokens"))
              .select(F.col("page_id").alias("id"), F.lit("").alias("collection_name"), "document_id", "page_number",
                      "file_type", tk.column_mean("tokens").alias("vector")))
    ranked = (nearest_in_chunks(pooled, queries.withColumn("collection_name", F.lit("")), shortlist)
              .withColumnRenamed("id", "page_id").dropDuplicates(["query_id", "page_id"]))
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("page_id"))
    short = (ranked.withColumn("r", F.row_number().over(w)).where(F.col("r") <= shortlist)
             .select("query_id", "page_id"))
    short = bounded_broadcast(short)
    pages = page_tokens.join(short.select("page_id").distinct(), "page_id", "left_semi")
    pairs = (pages.join(short, "page_id")
             .join(bounded_broadcast(queries.select("query_id", "k", "query_tokens"), QUERY_CHUNK),
                   "query_id"))
    scored = _pair_scores(pairs.select("query_id", "k", "page_id", "document_id", "page_number", "query_tokens",
                                       "tokens"))
    best = top_k(scored, [F.col("score").desc(), F.col("page_id")], max_k(queries), "page_id")
    return best.select("query_id", F.col("rank").cast("int"), "page_id", "document_id",
                       "page_number", "score")


MAXSIM_PAIRS_SQL = """
    WITH q AS (SELECT query_id, COALESCE(k, 10) AS k, filter_document_id, filter_file_type, query_tokens
               FROM search_requests
               WHERE query_tokens IS NOT NULL AND len(query_tokens) > 0 AND len(query_tokens[1]) > 0
                 AND len(list_filter(query_tokens, lambda r: len(r) <> len(query_tokens[1]))) = 0
                 AND len(list_filter(flatten(query_tokens), lambda x: NOT isfinite(x))) = 0),
    p AS (SELECT * FROM page_tokens
          WHERE tokens IS NOT NULL AND len(tokens) > 0 AND len(tokens[1]) > 0
            AND len(list_filter(tokens, lambda r: len(r) <> len(tokens[1]))) = 0
            AND len(list_filter(flatten(tokens), lambda x: NOT isfinite(x))) = 0)
    SELECT q.query_id, q.k, p.page_id, p.document_id, p.page_number, q.query_tokens, p.tokens
    FROM q JOIN p ON len(p.tokens[1]) = len(q.query_tokens[1])
    WHERE (q.filter_document_id IS NULL OR p.document_id = q.filter_document_id)
      AND (q.filter_file_type IS NULL OR p.file_type = q.filter_file_type)"""

MAXSIM_SCORE_SQL = ("list_sum(list_transform(query_tokens, lambda qr: list_max(list_transform(tokens, "
                     "lambda pr: list_sum(list_transform(range(1, len(qr) + 1), "
                     "lambda i: qr[i]::DOUBLE * pr[i]::DOUBLE))))))")

MAXSIM_SEARCH_SQL = f"""
SELECT query_id, rank::INT AS rank, page_id, document_id, page_number, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, page_id) AS rank
  FROM (SELECT query_id, k, page_id, document_id, page_number, {MAXSIM_SCORE_SQL} AS score
        FROM ({MAXSIM_PAIRS_SQL}))) WHERE rank <= k"""

POOLED_SQL = ("list_transform(range(1, len({m}[1]) + 1), lambda d: "
               "list_sum(list_transform({m}, lambda r: r[d]::DOUBLE)) / len({m}))")

MAXSIM_RERANK_SQL = f"""
WITH pr AS (SELECT *, {POOLED_SQL.format(m="query_tokens")} AS qv, {POOLED_SQL.format(m="tokens")} AS pv
            FROM ({MAXSIM_PAIRS_SQL})),
c AS (SELECT *, list_sum(list_transform(range(1, len(qv) + 1), lambda i: qv[i] * pv[i]))
                / (sqrt(list_sum(list_transform(qv, lambda x: x * x))) * sqrt(list_sum(list_transform(pv, lambda x: x * x)))) AS cos
      FROM pr),
s AS (SELECT * FROM c QUALIFY row_number() OVER (
        PARTITION BY query_id ORDER BY (cos IS NULL OR isnan(cos)), cos DESC, page_id) <= 100)
SELECT query_id, rank::INT AS rank, page_id, document_id, page_number, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, page_id) AS rank
  FROM (SELECT query_id, k, page_id, document_id, page_number, {MAXSIM_SCORE_SQL} AS score FROM s))
WHERE rank <= k"""


# ---------------------------------------------------------------- approximate
def quantized_index(page_vectors: DataFrame, specs: DataFrame) -> DataFrame:
    """A scan-friendly copy of the valid points: 8-bit codes of unit vectors.

    Each cell of the unit vector is stored as ``round(x * 127)`` in a byte,
    a quarter of the float vector's size; the filter fields ride along.
    """
    valid = (page_vectors.join(specs_side(specs), "collection_name")
             .where(F.col("payload").isNotNull() & F.col("vector").isNotNull()
                    & (F.array_size("vector") == F.col("vector_dimension"))
                    & tk.all_finite_vector("vector") & F.exists("vector", lambda x: x != 0)))
    pts = distinct_points(valid.select("point_id", "collection_name", "vector", "payload"))
    code = tk.let(tk.norm("vector"), lambda n: F.transform(
        "vector", lambda x: F.round(x.cast("double") / n * 127).cast("tinyint")))
    return pts.select("point_id", "collection_name",
                      F.col("payload.document_id").alias("document_id"),
                      F.col("payload.file_type").alias("file_type"),
                      code.alias("code"))


def approx_search_pages(index: DataFrame, page_vectors: DataFrame, requests: DataFrame,
                        oversample: int = 4) -> DataFrame:
    """Approximate top-k by cosine: shortlist on the 8-bit index, rescore exactly.

    The codes are scored by matrix products where the index is read. The shortlist
    keeps ``oversample × k`` candidates per query by the coded score, whose error is
    below 1% of a unit cosine; only shortlisted points'
    float vectors are read back and ranked by their exact cosine.
    """
    queries = query_vectors(requests)
    maxk = max_k(queries)
    coded = index.select(F.col("point_id").alias("id"), "collection_name", F.col("code").alias("vector"), "document_id",
                         F.lit(None).cast("int").alias("page_number"), "file_type")
    approx = nearest_in_chunks(coded, queries, maxk * oversample).withColumnRenamed("id", "point_id")
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("point_id"))
    short = (approx.withColumn("r", F.row_number().over(w))
             .where(F.col("r") <= maxk * oversample)
             .where(F.col("r") <= F.col("k") * oversample)
             .select("query_id", "k", "point_id"))
    short = bounded_broadcast(short)
    vectors = (page_vectors.join(short.select("point_id").distinct(), "point_id", "left_semi")
               .select("point_id", "vector").dropDuplicates(["point_id"]))
    exact = (short.join(vectors, "point_id")
             .join(bounded_broadcast(queries.select("query_id", "qvec", "qnorm"), QUERY_CHUNK),
                   "query_id")
             .select("query_id", "k", "point_id",
                     (tk.dot("qvec", "vector") / (F.col("qnorm") * tk.norm("vector"))).alias("score")))
    best = top_k(exact, [F.col("score").desc(), F.col("point_id")], maxk, "point_id")
    return best.select("query_id", F.col("rank").cast("int"), "point_id", "score")


# ---------------------------------------------------------------- all pairs
BLOCK_ROWS = 16_384
SLICE_ROWS = 2048


def _best_per_row(sims: np.ndarray, dst_ids: np.ndarray, top: int, exclude: np.ndarray | None):
    """Indices of each row's ``top`` best columns by (score desc, id asc).

    Ties at the cut are kept exact: every column scoring at least the
    row's top-th value is a candidate before the final ordering.
    """
    if exclude is not None:
        sims = sims.copy()
        sims[np.arange(len(exclude)), exclude] = -np.inf
    n = sims.shape[1] - (1 if exclude is not None else 0)
    keep = min(top, n)
    if keep <= 0:
        return [np.zeros(0, dtype=int) for _ in range(len(sims))]
    cut = np.partition(sims, -keep, axis=1)[:, -keep]
    out = []
    for row, threshold in zip(sims, cut):
        cand = np.nonzero(row >= threshold)[0]
        order = cand[np.lexsort((dst_ids[cand], -row[cand]))]
        out.append(order[:keep])
    return out


def _block_top(pdf: pd.DataFrame, top: int, slice_rows: int = SLICE_ROWS) -> pd.DataFrame:
    """Within one pair of blocks: each document's best others, exactly.

    Similarities are computed ``slice_rows`` documents at a time, so a
    group of two large blocks never holds its whole similarity matrix.
    """
    lo, hi = int(pdf["lo"].iloc[0]), int(pdf["hi"].iloc[0])
    a = pdf[pdf["block"] == lo].drop_duplicates("document_id")
    b = pdf[pdf["block"] == hi].drop_duplicates("document_id")
    rows: list = []
    if not len(a) or not len(b):
        return pd.DataFrame(rows, columns=["document_id", "other_document_id", "score"])
    va, vb = np.stack(a["unit"].to_numpy()), np.stack(b["unit"].to_numpy())
    ida, idb = a["document_id"].to_numpy(), b["document_id"].to_numpy()

    def emit(src_vecs, src_ids, dst_vecs, dst_ids, same):
        for s0 in range(0, len(src_vecs), slice_rows):
            sims = src_vecs[s0:s0 + slice_rows] @ dst_vecs.T
            exclude = np.arange(s0, s0 + len(sims)) if same else None
            for i, best in enumerate(_best_per_row(sims, dst_ids, top, exclude)):
                rows.extend((src_ids[s0 + i], dst_ids[j], float(sims[i, j])) for j in best)

    emit(va, ida, vb, idb, lo == hi)
    if lo != hi:
        emit(vb, idb, va, ida, False)
    return pd.DataFrame(rows, columns=["document_id", "other_document_id", "score"])


def similar_documents(page_vectors: DataFrame, specs: DataFrame, top: int = 5,
                      collection: str = "pages-main", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each document, its ``top`` most similar other documents by cosine.

    Exact all-pairs without a cross join: documents are hashed into blocks
    of about ``block_rows``; each pair of blocks is one group whose cosines
    are matrix products over slices of ``SLICE_ROWS`` documents, and only
    each document's best ``top`` per block pair leave the group. A group
    holds at most two blocks, whatever the corpus size; each document is
    copied into one group per block, so larger blocks mean fewer copies.
    """
    pv = page_vectors.where(F.col("collection_name") == collection)
    docs = document_vectors(pv, specs).where(F.exists("vector", lambda x: x != 0))
    docs = materialize(docs.select("document_id", tk.unit("vector").alias("unit")))
    n = docs.count()
    ship_library(page_vectors.sparkSession)
    blocks = max(1, math.ceil(n / block_rows))
    keyed = docs.withColumn("block", F.pmod(F.xxhash64("document_id"), F.lit(blocks)).cast("int"))
    spread = (keyed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .withColumn("lo", F.least("block", "other"))
              .withColumn("hi", F.greatest("block", "other"))
              .drop("other"))
    partial = spread.groupBy("lo", "hi").applyInPandas(
        lambda pdf: _block_top(pdf, top),
        "document_id string, other_document_id string, score double")
    w = Window.partitionBy("document_id").orderBy(F.col("score").desc(), F.col("other_document_id"))
    return (partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("document_id", F.col("rank").cast("int"), "other_document_id", "score"))


SIMILAR_DOCUMENTS_SQL = """
WITH v AS (SELECT DISTINCT p.point_id, p.vector, p.payload.document_id AS document_id
           FROM page_vectors p JOIN collection_specs s USING (collection_name)
           WHERE p.collection_name = 'pages-main' AND p.payload IS NOT NULL AND p.vector IS NOT NULL
             AND p.payload.document_id IS NOT NULL
             AND len(p.vector) = s.vector_dimension
             AND len(list_filter(p.vector, lambda x: NOT isfinite(x))) = 0),
c AS (SELECT document_id, generate_subscripts(vector, 1) AS dim, unnest(vector)::DOUBLE AS x FROM v),
m AS (SELECT document_id, dim, avg(x) AS mean FROM c GROUP BY ALL),
d AS (SELECT document_id, list(mean ORDER BY dim) AS vec FROM m GROUP BY document_id),
u AS (SELECT document_id, list_transform(vec, lambda x: x / sqrt(list_sum(list_transform(vec, lambda y: y * y))))
             AS unit FROM d WHERE len(list_filter(vec, lambda x: x <> 0)) > 0),
pairs AS (SELECT a.document_id, b.document_id AS other_document_id,
                 list_sum(list_transform(range(1, len(a.unit) + 1), lambda i: a.unit[i] * b.unit[i])) AS score
          FROM u a JOIN u b ON a.document_id <> b.document_id)
SELECT document_id, rank::INT AS rank, other_document_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY score DESC, other_document_id) AS rank
  FROM pairs) WHERE rank <= 5"""


# ---------------------------------------------------------------- jobs
def search_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact top-k pages per query by cosine of pooled vectors. Reads ``page_vectors``,
    ``search_requests`` from ``tables_dir``."""
    return search_pages(read_table(spark, tables_dir, "page_vectors"),
                        read_table(spark, tables_dir, "search_requests"))


def search_candidate_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search request: whether it can be answered and how many stored points its
    collection, dimension and payload filters leave. Reads ``page_vectors``,
    ``search_requests`` from ``tables_dir``."""
    return search_candidate_counts(read_table(spark, tables_dir, "page_vectors"),
                                   read_table(spark, tables_dir, "search_requests"))


def search_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-k documents per query, scored by their best page's cosine. Reads ``page_vectors``,
    ``search_requests`` from ``tables_dir``."""
    return search_documents(read_table(spark, tables_dir, "page_vectors"),
                            read_table(spark, tables_dir, "search_requests"))


def maxsim_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact late-interaction top-k pages per multi-token query. Reads ``page_tokens``,
    ``search_requests`` from ``tables_dir``."""
    return maxsim_search(read_table(spark, tables_dir, "page_tokens"),
                         read_table(spark, tables_dir, "search_requests"))


def maxsim_rerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortlist by cosine of pooled vectors, then rerank by MaxSim. Reads ``page_tokens``,
    ``search_requests`` from ``tables_dir``."""
    return maxsim_rerank(read_table(spark, tables_dir, "page_tokens"),
                         read_table(spark, tables_dir, "search_requests"))


def approx_search_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the 8-bit index (written once), then search it."""
    points = read_table(spark, tables_dir, "page_vectors")
    path = run_path(spark, "quantized_index")
    index = store.write_version(quantized_index(points, read_table(spark, tables_dir,
                                                                   "collection_specs")), path)
    return approx_search_pages(index, points, read_table(spark, tables_dir, "search_requests"))


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its ``top`` most similar other documents by cosine. Reads
    ``page_vectors``, ``collection_specs`` from ``tables_dir``."""
    return similar_documents(read_table(spark, tables_dir, "page_vectors"),
                             read_table(spark, tables_dir, "collection_specs"))
