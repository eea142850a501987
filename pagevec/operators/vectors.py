"""Per-page matrix operators and per-point vector operators.

Page operators read ``page_tokens`` and reduce each matrix in place, inside
the scan's stage: no shuffle. Point operators read ``page_vectors`` and
check it against the configured collections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevec.functions import ids
from pagevec.functions import tokens as tk
from pagevec.functions.matrices import with_page_facts
from pagevec.operators.common import (bounded_broadcast, distinct_points, materialize,
                                      specs_side, superseded_writes)
from pagevec.session import run_path
from pagevec.sources import store
from pagevec.sources.tables import read_table

# ---------------------------------------------------------------- SQL pieces
# DuckDB fragments shared by the SQL below.
VALID_MATRIX_SQL = (
    "(tokens IS NOT NULL AND len(tokens) > 0 AND len(tokens[1]) > 0"
    " AND len(list_filter(tokens, lambda r: len(r) <> len(tokens[1]))) = 0"
    " AND len(list_filter(flatten(tokens), lambda x: NOT isfinite(x))) = 0)")
COLUMN_MEAN_SQL = (
    "list_transform(range(1, len(tokens[1]) + 1), lambda d:"
    " list_sum(list_transform(tokens, lambda r: r[d]::DOUBLE)) / len(tokens))")
VALID_POINTS_SQL = """
    SELECT DISTINCT p.point_id, p.collection_name, p.vector, p.payload
    FROM page_vectors p JOIN collection_specs s USING (collection_name)
    WHERE p.vector IS NOT NULL AND len(p.vector) = s.vector_dimension
      AND len(list_filter(p.vector, lambda x: NOT isfinite(x))) = 0"""


# ---------------------------------------------------------------- pages
def token_shape(page_tokens: DataFrame) -> DataFrame:
    """Token count and dimension of each page; ragged rows are not checked."""
    return page_tokens.select(
        "page_id",
        tk.token_count("tokens").alias("tokens_per_page"),
        tk.row_length("tokens").alias("embedding_dimension"))


TOKEN_SHAPE_SQL = """
SELECT page_id, len(tokens)::INT AS tokens_per_page,
       (CASE WHEN len(tokens) > 0 THEN len(tokens[1]) END)::INT AS embedding_dimension
FROM page_tokens"""


def mean_pool(page_tokens: DataFrame) -> DataFrame:
    """Column mean of each non-empty rectangular matrix, in double."""
    return (page_tokens
            .where(tk.is_nonempty_matrix("tokens") & tk.is_rectangular("tokens"))
            .select("page_id", tk.column_mean("tokens").alias("vector")))


MEAN_POOL_SQL = f"""
SELECT page_id, {COLUMN_MEAN_SQL} AS vector
FROM page_tokens
WHERE tokens IS NOT NULL AND len(tokens) > 0 AND len(tokens[1]) > 0
  AND len(list_filter(tokens, lambda r: len(r) <> len(tokens[1]))) = 0"""


def page_stats(page_tokens: DataFrame) -> DataFrame:
    """min, max, mean and population std over all cells of each page."""
    out = with_page_facts(page_tokens.select("page_id", "tokens"), "tokens")
    return out.select("page_id", "min", "max", "mean", "std")


PAGE_STATS_SQL = """
WITH c AS (
  SELECT page_id, list_transform(flatten(tokens), lambda x: x::DOUBLE) AS cells,
         tokens IS NOT NULL AND len(flatten(tokens)) > 0
         AND len(list_filter(flatten(tokens), lambda x: NOT isfinite(x))) = 0 AS ok
  FROM page_tokens),
m AS (SELECT *, CASE WHEN ok THEN list_sum(cells) / len(cells) END AS mean FROM c)
SELECT page_id,
       CASE WHEN ok THEN list_min(cells) END AS min,
       CASE WHEN ok THEN list_max(cells) END AS max,
       mean,
       CASE WHEN ok THEN sqrt(list_sum(list_transform(cells, lambda x: (x - mean) * (x - mean))) / len(cells)) END AS std
FROM m"""


def preview_embeddings(page_tokens: DataFrame, rows: int = 3, cells: int = 10,
                       pooled: int = 20) -> DataFrame:
    """The first token rows cut short, and the first pooled values."""
    return (page_tokens
            .where(tk.is_nonempty_matrix("tokens") & tk.is_rectangular("tokens"))
            .select("page_id",
                    tk.head_rows("tokens", rows, cells).alias("head_tokens"),
                    F.slice(tk.column_mean("tokens"), 1, pooled).alias("head_pooled")))


PREVIEW_EMBEDDINGS_SQL = f"""
SELECT page_id,
       list_transform(tokens[1:3], lambda r: r[1:10]) AS head_tokens,
       ({COLUMN_MEAN_SQL})[1:20] AS head_pooled
FROM page_tokens
WHERE tokens IS NOT NULL AND len(tokens) > 0 AND len(tokens[1]) > 0
  AND len(list_filter(tokens, lambda r: len(r) <> len(tokens[1]))) = 0"""


def page_point_id(page_id) -> F.Column:
    """Point id of an encoded page: stable across reruns, one per page row."""
    return ids.uuid_text(F.lit("page"), page_id)


def build_points(page_tokens: DataFrame) -> DataFrame:
    """One storable point per valid page: id, pooled vector, payload fields."""
    return (page_tokens.where(tk.is_valid_matrix("tokens"))
            .select("page_id",
                    page_point_id(F.col("page_id")).alias("point_id"),
                    tk.to_float_array(tk.column_mean("tokens")).alias("vector"),
                    "document_id", "filename", "page_number", "total_pages", "file_type",
                    tk.token_count("tokens").alias("tokens_per_page"),
                    tk.row_length("tokens").alias("embedding_dimension")))


def _uuid_sql(expr: str) -> str:
    h = f"sha256({expr})"
    return (f"substr({h},1,8) || '-' || substr({h},9,4) || '-' || substr({h},13,4) || '-' || "
            f"substr({h},17,4) || '-' || substr({h},21,12)")


BUILD_POINTS_SQL = f"""
SELECT page_id, {_uuid_sql("concat_ws(chr(31), 'page', page_id::VARCHAR)")} AS point_id,
       list_transform({COLUMN_MEAN_SQL}, lambda x: x::FLOAT) AS vector,
       document_id, filename, page_number, total_pages, file_type,
       len(tokens)::INT AS tokens_per_page, len(tokens[1])::INT AS embedding_dimension
FROM page_tokens WHERE {VALID_MATRIX_SQL}"""


# ---------------------------------------------------------------- points
def check_dimension(page_vectors: DataFrame, specs: DataFrame) -> DataFrame:
    """Check each point against its collection; the first failed rule wins."""
    checked = (page_vectors.select("point_id", "collection_name", "vector")
               .join(specs_side(specs), "collection_name", "left")
               .select("point_id", "collection_name",
                       F.array_size("vector").alias("length"),
                       F.when(F.col("vector_dimension").isNull(), "unknown_collection")
                       .when(F.col("vector").isNull(), "null_vector")
                       .when(F.array_size("vector") != F.col("vector_dimension"), "dimension")
                       .when(~tk.all_finite_vector("vector"), "non_finite")
                       .alias("reason"))
               .withColumn("ok", F.col("reason").isNull()))
    # Each row is reduced to a few scalars before copies are dropped.
    return (checked.dropDuplicates(["point_id"])
            .select("point_id", "collection_name", "length", "ok", "reason"))


CHECK_DIMENSION_SQL = """
SELECT DISTINCT p.point_id, p.collection_name, len(p.vector)::INT AS length,
  (CASE WHEN s.collection_name IS NULL THEN 'unknown_collection'
        WHEN p.vector IS NULL THEN 'null_vector'
        WHEN len(p.vector) <> s.vector_dimension THEN 'dimension'
        WHEN len(list_filter(p.vector, lambda x: NOT isfinite(x))) > 0 THEN 'non_finite' END) IS NULL AS ok,
  CASE WHEN s.collection_name IS NULL THEN 'unknown_collection'
       WHEN p.vector IS NULL THEN 'null_vector'
       WHEN len(p.vector) <> s.vector_dimension THEN 'dimension'
       WHEN len(list_filter(p.vector, lambda x: NOT isfinite(x))) > 0 THEN 'non_finite' END AS reason
FROM page_vectors p LEFT JOIN collection_specs s USING (collection_name)"""


def validate_points(page_vectors: DataFrame) -> DataFrame:
    """Every payload problem of each failing point, in rule order."""
    p = F.col("payload")
    has = p.isNotNull()
    length = F.array_size("vector")
    reasons = F.array_compact(F.array(
        F.when(~has, F.lit("no_payload")),
        F.when(has & p["document_id"].isNull(), F.lit("no_document_id")),
        F.when(has & (p["page_number"].isNull() | p["total_pages"].isNull()
                      | (p["page_number"] < 1) | (p["page_number"] > p["total_pages"])),
               F.lit("bad_page_number")),
        F.when(has & (p["embedding_dimension"].isNull() | length.isNull()
                      | (p["embedding_dimension"] != length)),
               F.lit("dimension_disagrees")),
        F.when(F.col("vector").isNotNull() & F.forall("vector", lambda x: x == 0),
               F.lit("zero_vector"))))
    checked = (page_vectors.select("point_id", "collection_name", reasons.alias("reasons"))
               .where(F.array_size("reasons") > 0))
    return checked.dropDuplicates(["point_id"])


VALIDATE_POINTS_SQL = """
WITH r AS (
  SELECT DISTINCT point_id, collection_name, list_filter([
    CASE WHEN payload IS NULL THEN 'no_payload' END,
    CASE WHEN payload IS NOT NULL AND payload.document_id IS NULL THEN 'no_document_id' END,
    CASE WHEN payload IS NOT NULL AND (payload.page_number IS NULL OR payload.total_pages IS NULL
         OR payload.page_number < 1 OR payload.page_number > payload.total_pages) THEN 'bad_page_number' END,
    CASE WHEN payload IS NOT NULL AND (payload.embedding_dimension IS NULL OR vector IS NULL
         OR payload.embedding_dimension <> len(vector)) THEN 'dimension_disagrees' END,
    CASE WHEN vector IS NOT NULL AND len(list_filter(vector, lambda x: x <> 0)) = 0 THEN 'zero_vector' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM page_vectors)
SELECT * FROM r WHERE len(reasons) > 0"""


# Expected row length per encoder; any other encoder writes 128 cells.
ENCODER_DIMENSIONS = {"pagevlm-mini-0.1": 64}
DEFAULT_DIMENSION = 128


def expected_dimension(encoder_id, dims: dict[str, int] | None = None,
                       default: int = DEFAULT_DIMENSION) -> F.Column:
    expr = F.lit(default)
    for name, d in (dims or ENCODER_DIMENSIONS).items():
        expr = F.when(encoder_id == name, F.lit(d)).otherwise(expr)
    return expr


def validate_page_tokens(page_tokens: DataFrame, dims: dict[str, int] | None = None):
    """Split pages into (clean, quarantine) by the first failed rule.

    Rules: null, empty, ragged, dimension, non_finite, and duplicate (another
    passing row of the same run, document and page has a higher page_id).
    Matrices go one way through the Arrow pass that measures them; the
    quarantine is built from those narrow facts, and the clean table is the
    original rows minus quarantined ids, so no matrix is shuffled.
    """
    keys = ["page_id", "run_id", "document_id", "page_number", "encoder_id"]
    facts = with_page_facts(page_tokens.select(*keys, "tokens",
                                               F.col("tokens").isNull().alias("is_null")), "tokens")
    reason = (F.when(F.col("is_null"), "null")
              .when((F.col("rows") == 0) | (F.coalesce(F.col("cols"), F.lit(0)) == 0), "empty")
              .when(~F.col("rectangular"), "ragged")
              .when(F.col("cols") != expected_dimension(F.col("encoder_id"), dims), "dimension")
              .when(~F.col("finite"), "non_finite"))
    marked = materialize(facts.select(*keys, reason.alias("reason")))
    passing = marked.where(F.col("reason").isNull())
    dup = superseded_writes(passing).withColumn("is_dup", F.lit(True))
    quarantine = (marked.join(bounded_broadcast(dup), "page_id", "left")
                  .withColumn("reason", F.coalesce("reason", F.when(F.col("is_dup"), "duplicate")))
                  .where(F.col("reason").isNotNull())
                  .select("page_id", "run_id", "document_id", "page_number", "reason"))
    clean = page_tokens.join(bounded_broadcast(quarantine.select("page_id")), "page_id", "left_anti")
    return clean, quarantine


VALIDATE_PAGE_TOKENS_SQL = """
WITH r AS (
  SELECT page_id, run_id, document_id, page_number,
    CASE WHEN tokens IS NULL THEN 'null'
         WHEN len(tokens) = 0 OR len(tokens[1]) = 0 THEN 'empty'
         WHEN len(list_filter(tokens, lambda r: len(r) <> len(tokens[1]))) > 0 THEN 'ragged'
         WHEN len(tokens[1]) <> (CASE WHEN encoder_id = 'pagevlm-mini-0.1' THEN 64 ELSE 128 END) THEN 'dimension'
         WHEN len(list_filter(flatten(tokens), lambda x: NOT isfinite(x))) > 0 THEN 'non_finite' END AS reason
  FROM page_tokens),
d AS (
  SELECT *, max(page_id) FILTER (WHERE reason IS NULL)
              OVER (PARTITION BY run_id, document_id, page_number) AS latest
  FROM r)
SELECT page_id, run_id, document_id, page_number,
       COALESCE(reason, CASE WHEN page_id < latest THEN 'duplicate' END) AS reason
FROM d WHERE COALESCE(reason, CASE WHEN page_id < latest THEN 'duplicate' END) IS NOT NULL"""


def valid_points(page_vectors: DataFrame, specs: DataFrame, payload: bool = False,
                 nonzero: bool = False) -> DataFrame:
    """Points whose vector is present, finite and of the collection's length.

    Optionally the payload must be present and the vector non-zero. Copies of
    a point are not removed here.
    """
    p = (page_vectors.join(specs_side(specs), "collection_name")
         .where(F.col("vector").isNotNull()
                & (F.array_size("vector") == F.col("vector_dimension"))
                & tk.all_finite_vector("vector")))
    if payload:
        p = p.where(F.col("payload").isNotNull())
    if nonzero:
        p = p.where(F.exists("vector", lambda x: x != 0))
    return p


def normalize_vectors(page_vectors: DataFrame, specs: DataFrame) -> DataFrame:
    """Unit-length copies of valid, non-zero stored vectors, in double."""
    pts = distinct_points(valid_points(page_vectors, specs)
                          .select("point_id", "collection_name", "vector"))
    return (pts.select("point_id", "collection_name", tk.unit("vector").alias("unit"))
            .where(F.col("unit").isNotNull()))


NORMALIZE_VECTORS_SQL = f"""
WITH v AS ({VALID_POINTS_SQL}),
n AS (SELECT *, sqrt(list_sum(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE))) AS nrm FROM v)
SELECT point_id, collection_name, list_transform(vector, lambda x: x::DOUBLE / nrm) AS unit
FROM n WHERE nrm > 0"""


def vector_norm_summary(page_vectors: DataFrame, specs: DataFrame) -> DataFrame:
    """Per collection: valid points, zero vectors, and the spread of norms."""
    norms = (valid_points(page_vectors, specs)
             .select("point_id", "collection_name", tk.norm("vector").alias("norm")))
    return (norms.dropDuplicates(["point_id"])
            .groupBy("collection_name")
            .agg(F.count("*").alias("points"),
                 F.count(F.when(F.col("norm") == 0, 1)).alias("zero_vectors"),
                 F.min("norm").alias("min_norm"), F.avg("norm").alias("mean_norm"),
                 F.max("norm").alias("max_norm")))


VECTOR_NORM_SUMMARY_SQL = f"""
WITH v AS ({VALID_POINTS_SQL}),
n AS (SELECT collection_name, sqrt(list_sum(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE))) AS nrm FROM v)
SELECT collection_name, count(*)::BIGINT AS points, count(*) FILTER (WHERE nrm = 0)::BIGINT AS zero_vectors,
       min(nrm) AS min_norm, avg(nrm) AS mean_norm, max(nrm) AS max_norm
FROM n GROUP BY collection_name"""


def collection_centroid(page_vectors: DataFrame, specs: DataFrame) -> DataFrame:
    """Per collection and dimension: the mean cell over valid points.

    Vectors are exploded into (dimension, value) cells and averaged with a
    partial aggregate before the shuffle, so even the largest collection
    moves one partial sum per dimension per task.
    """
    pts = distinct_points(valid_points(page_vectors, specs)
                          .select("point_id", "collection_name", "vector"))
    cells = pts.select("collection_name", F.posexplode("vector").alias("dim", "x"))
    return (cells.groupBy("collection_name", "dim")
            .agg(F.avg(F.col("x").cast("double")).alias("mean"),
                 F.count("*").alias("points"))
            .select("collection_name", F.col("dim").cast("int"), "mean", "points"))


COLLECTION_CENTROID_SQL = f"""
WITH v AS ({VALID_POINTS_SQL}),
c AS (SELECT collection_name, generate_subscripts(vector, 1) - 1 AS dim, unnest(vector)::DOUBLE AS x FROM v)
SELECT collection_name, dim::INT AS dim, avg(x) AS mean, count(*)::BIGINT AS points
FROM c GROUP BY collection_name, dim"""


def document_vectors(page_vectors: DataFrame, specs: DataFrame) -> DataFrame:
    """One mean vector per (collection, document) over its valid points.

    The mean is taken per dimension with partial aggregation, so a document
    with very many pages never gathers its vectors in one task; only its D
    per-dimension means are brought together at the end.
    """
    pts = distinct_points(
        valid_points(page_vectors, specs)
        .where(F.col("payload").isNotNull() & F.col("payload.document_id").isNotNull())
        .select("point_id", "collection_name",
                F.col("payload.document_id").alias("document_id"), "vector"))
    cells = pts.select("collection_name", "document_id",
                       F.posexplode("vector").alias("dim", "x"))
    per_dim = (cells.groupBy("collection_name", "document_id", "dim")
               .agg(F.avg(F.col("x").cast("double")).alias("mean"),
                    F.count("*").alias("pages")))
    return (per_dim.groupBy("collection_name", "document_id")
            .agg(F.max("pages").alias("pages"),
                 F.array_sort(F.collect_list(F.struct("dim", "mean"))).alias("cells"))
            .select("collection_name", "document_id", "pages",
                    F.transform("cells", lambda c: c["mean"]).alias("vector")))


DOCUMENT_VECTORS_SQL = f"""
WITH v AS ({VALID_POINTS_SQL}),
c AS (SELECT collection_name, payload.document_id AS document_id, point_id,
             generate_subscripts(vector, 1) AS dim, unnest(vector)::DOUBLE AS x
      FROM v WHERE payload IS NOT NULL AND payload.document_id IS NOT NULL),
d AS (SELECT collection_name, document_id, dim, avg(x) AS mean, count(*) AS pages
      FROM c GROUP BY ALL)
SELECT collection_name, document_id, max(pages)::BIGINT AS pages,
       list(mean ORDER BY dim) AS vector
FROM d GROUP BY collection_name, document_id"""


# ---------------------------------------------------------------- jobs
def token_shape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and dimension of each page; ragged rows are not checked. Reads
    ``page_tokens`` from ``tables_dir``."""
    return token_shape(read_table(spark, tables_dir, "page_tokens"))


def mean_pool_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column mean of each non-empty rectangular matrix, in double. Reads ``page_tokens`` from
    ``tables_dir``."""
    return mean_pool(read_table(spark, tables_dir, "page_tokens"))


def page_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """min, max, mean and population std over all cells of each page. Reads ``page_tokens``
    from ``tables_dir``."""
    return page_stats(read_table(spark, tables_dir, "page_tokens"))


def preview_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first token rows cut short, and the first pooled values. Reads ``page_tokens`` from
    ``tables_dir``."""
    return preview_embeddings(read_table(spark, tables_dir, "page_tokens"))


def build_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One storable point per valid page: id, pooled vector, payload fields. Reads
    ``page_tokens`` from ``tables_dir``."""
    return build_points(read_table(spark, tables_dir, "page_tokens"))


def check_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every point; failing points are written to a rejects table."""
    result = check_dimension(read_table(spark, tables_dir, "page_vectors"),
                             read_table(spark, tables_dir, "collection_specs"))
    path = run_path(spark, "check_dimension")
    store.write_once(result, path)
    written = store.read_written(spark, path)
    store.write_once(written.where(~F.col("ok")), run_path(spark, "check_dimension_rejects"))
    return written


def validate_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit points; failing points are written to a quarantine table."""
    result = validate_points(read_table(spark, tables_dir, "page_vectors"))
    path = run_path(spark, "validate_points_quarantine")
    store.write_once(result, path)
    return store.read_written(spark, path)


def validate_page_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate pages; write the clean and quarantine tables, return the latter."""
    clean, quarantine = validate_page_tokens(read_table(spark, tables_dir, "page_tokens"))
    qpath = run_path(spark, "validate_page_tokens_quarantine")
    cpath = run_path(spark, "validate_page_tokens_clean")
    store.write_once(quarantine, qpath)
    store.write_once(clean, cpath)
    return store.read_written(spark, qpath)


def normalize_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length copies of valid, non-zero stored vectors, in double. Reads ``page_vectors``,
    ``collection_specs`` from ``tables_dir``."""
    return normalize_vectors(read_table(spark, tables_dir, "page_vectors"),
                             read_table(spark, tables_dir, "collection_specs"))


def vector_norm_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: valid points, zero vectors, and the spread of norms. Reads
    ``page_vectors``, ``collection_specs`` from ``tables_dir``."""
    return vector_norm_summary(read_table(spark, tables_dir, "page_vectors"),
                               read_table(spark, tables_dir, "collection_specs"))


def collection_centroid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection and dimension: the mean cell over valid points. Reads ``page_vectors``,
    ``collection_specs`` from ``tables_dir``."""
    return collection_centroid(read_table(spark, tables_dir, "page_vectors"),
                               read_table(spark, tables_dir, "collection_specs"))


def document_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mean vector per (collection, document) over its valid points. Reads
    ``page_vectors``, ``collection_specs`` from ``tables_dir``."""
    return document_vectors(read_table(spark, tables_dir, "page_vectors"),
                            read_table(spark, tables_dir, "collection_specs"))


__all__ = ["token_shape", "mean_pool", "page_stats", "preview_embeddings", "build_points",
           "check_dimension", "validate_points", "validate_page_tokens",
           "valid_points", "normalize_vectors", "vector_norm_summary", "collection_centroid",
           "document_vectors"]
