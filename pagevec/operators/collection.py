"""Collection maintenance: create, upsert, delete, compact, replace.

Parquet has no DELETE or MERGE, so each operation returns the new contents
as a DataFrame and the job writes it as a new version (or, for deletions,
as a tombstone batch; see ``pagevec.sources.store``). The large side, the
stored points, never moves: request and key sides are broadcast when a
count proves them small, and only repeated rows are shuffled to drop copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagevec.functions import tokens as tk
from pagevec.operators.common import (bounded_broadcast, distinct_by_key, latest_writes)
from pagevec.operators.vectors import COLUMN_MEAN_SQL
from pagevec.session import job_path, run_path
from pagevec.sources import store
from pagevec.sources.tables import read_table

MAIN_COLLECTION = "pages-main"

# Collections the registered job makes sure of: (name, dimension, metric).
DEFAULT_REQUESTS = (("pages-main", 128, "COSINE"), ("pages-archive", 128, "COSINE"),
                    ("pages-legacy", 128, "COSINE"))

MERGED_COLUMNS = ("point_id", "collection_name", "document_id", "page_number", "vector")


def ensure_collection(spark: SparkSession, specs: DataFrame, requests, store_root: str | None = None,
                      strict: bool = False) -> DataFrame:
    """Compare requested collections with the configured ones.

    Per request the action is 'exists' (same dimension and metric),
    'created' (no collection of that name), or 'mismatch' (the name exists
    with another dimension or metric). With a ``store_root``, an empty
    collection carrying its spec is written for each created one; existing
    and mismatched collections are left untouched: a mismatch fails for its own
    collection only. With ``strict`` it raises, as a service start-up would.
    """
    req = spark.createDataFrame(list(requests),
                                "collection_name string, vector_dimension int, distance_metric string")
    have = specs.select("collection_name", F.col("vector_dimension").alias("have_dim"),
                        F.col("distance_metric").alias("have_metric"))
    out = (req.join(F.broadcast(have), "collection_name", "left")
           .select("collection_name", "vector_dimension", "distance_metric",
                   F.when(F.col("have_dim").isNull(), "created")
                   .when((F.col("have_dim") == F.col("vector_dimension"))
                         & (F.col("have_metric") == F.col("distance_metric")), "exists")
                   .otherwise("mismatch").alias("action")))
    if strict:
        bad = [r.collection_name for r in out.where(F.col("action") == "mismatch").collect()]
        if bad:
            raise ValueError(f"collections configured with another dimension or metric: {bad}")
    if store_root is not None:
        for row in out.where(F.col("action") == "created").collect():
            empty = store.with_spec(store.empty_points(spark), row.vector_dimension,
                                    row.distance_metric)
            store.append_batch(empty, store.collection_url(store_root, row.collection_name), "init")
    return out


def delete_documents(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Points surviving the deletion requests, unchanged, copies kept.

    A point goes when a request names its collection and exactly its
    ``payload.document_id``. Unknown ids and repeated requests do nothing
    more; points without a payload or document id always survive.
    """
    keys = (requests.select(F.col("collection_name").alias("__c"),
                            F.col("document_id").alias("__d"))
            .where(F.col("__d").isNotNull()).distinct())
    keys = bounded_broadcast(keys, cheap=True)
    cond = ((points["collection_name"] == keys["__c"])
            & (points["payload.document_id"] == keys["__d"]))
    return points.join(keys, cond, "left_anti")


DELETE_DOCUMENTS_SQL = """
SELECT p.* FROM page_vectors p
WHERE NOT EXISTS (SELECT 1 FROM delete_requests r
                  WHERE r.collection_name = p.collection_name AND r.document_id = p.payload.document_id)"""


def compact(points: DataFrame) -> DataFrame:
    """One row per point id; replayed copies collapse, nothing else changes."""
    return distinct_by_key(points, "point_id")


def compact_stored(spark: SparkSession, collection_path: str) -> None:
    """Replace a stored collection's batches by one that holds each point once, without deleted documents."""
    store.replace_batches(spark, collection_path, compact)


COMPACT_COLLECTION_SQL = "SELECT DISTINCT * FROM page_vectors"


def incoming_points(pages: DataFrame, dimension: int = 128) -> DataFrame:
    """Pages with non-empty, finite matrices of ``dimension`` columns as
    points: the id is the page id as text, the vector the column mean."""
    ok = (tk.is_nonempty_matrix("tokens") & tk.all_finite_matrix("tokens")
          & F.forall("tokens", lambda r: F.array_size(r) == dimension))
    return (pages.where(ok)
            .select(F.col("page_id").cast("string").alias("point_id"),
                    F.lit(MAIN_COLLECTION).alias("collection_name"), "document_id",
                    "page_number", tk.to_float_array(tk.column_mean("tokens")).alias("vector")))


def _merged_shape(points: DataFrame) -> DataFrame:
    return points.select("point_id", "collection_name",
                         F.col("payload.document_id").alias("document_id"),
                         F.col("payload.page_number").alias("page_number"), "vector")


def upsert_points(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge by point id: an incoming point replaces an existing one; the
    rest is appended. Existing copies of a point appear once."""
    keys = bounded_broadcast(incoming.select("point_id").distinct())
    kept = compact(_merged_shape(existing).join(keys, "point_id", "left_anti"))
    return kept.unionByName(incoming.select(*MERGED_COLUMNS))


UPSERT_POINTS_SQL = f"""
WITH inc AS (SELECT page_id::VARCHAR AS point_id, 'pages-main' AS collection_name, document_id, page_number,
                    list_transform({COLUMN_MEAN_SQL}, lambda x: x::FLOAT) AS vector
             FROM page_tokens
             WHERE tokens IS NOT NULL AND len(tokens) > 0
               AND len(list_filter(tokens, lambda r: len(r) <> 128)) = 0
               AND len(list_filter(flatten(tokens), lambda x: NOT isfinite(x))) = 0)
SELECT DISTINCT point_id, collection_name, payload.document_id AS document_id,
       payload.page_number AS page_number, vector
FROM page_vectors WHERE point_id NOT IN (SELECT point_id FROM inc)
UNION ALL SELECT * FROM inc"""


def latest_run_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Each document's rows from its latest run (start time, then run id)."""
    run_times = bounded_broadcast(runs.select("run_id", "started_at"), cheap=True)
    doc_runs = pages.select("document_id", "run_id").distinct().join(run_times, "run_id")
    latest = (doc_runs.withColumn("__r", F.row_number().over(
        Window.partitionBy("document_id").orderBy(F.col("started_at").desc(), F.col("run_id").desc())))
        .where(F.col("__r") == 1).select("document_id", "run_id"))
    return pages.join(bounded_broadcast(latest), ["document_id", "run_id"], "left_semi")


def replace_documents(points: DataFrame, pages: DataFrame, runs: DataFrame,
                      dimension: int = 128) -> DataFrame:
    """Re-ingest by document: each document's stored points in the main
    collection give way to the pages of its latest encode run."""
    fresh = latest_run_pages(pages, runs)
    fresh = fresh.where(tk.is_nonempty_matrix("tokens") & tk.all_finite_matrix("tokens")
                        & F.forall("tokens", lambda r: F.array_size(r) == dimension))
    incoming = incoming_points(latest_writes(fresh), dimension)
    replaced = bounded_broadcast(incoming.select("document_id").distinct()
                                 .select(F.col("document_id").alias("__d")))
    stored = _merged_shape(compact(points))
    cond = (stored["collection_name"] == F.lit(MAIN_COLLECTION)) & (stored["document_id"] == replaced["__d"])
    kept = stored.join(replaced, cond, "left_anti")
    return kept.unionByName(incoming.select(*MERGED_COLUMNS))


REPLACE_DOCUMENTS_SQL = f"""
WITH lr AS (SELECT document_id, run_id FROM (SELECT DISTINCT p.document_id, p.run_id, r.started_at
                                             FROM page_tokens p JOIN ingest_runs r USING (run_id))
            QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY started_at DESC, run_id DESC) = 1),
f AS (SELECT p.* FROM page_tokens p JOIN lr USING (document_id, run_id)
      WHERE tokens IS NOT NULL AND len(tokens) > 0
        AND len(list_filter(tokens, lambda r: len(r) <> 128)) = 0
        AND len(list_filter(flatten(tokens), lambda x: NOT isfinite(x))) = 0
      QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, document_id, page_number)),
inc AS (SELECT page_id::VARCHAR AS point_id, 'pages-main' AS collection_name, document_id, page_number,
               list_transform({COLUMN_MEAN_SQL}, lambda x: x::FLOAT) AS vector FROM f)
SELECT DISTINCT point_id, collection_name, payload.document_id AS document_id,
       payload.page_number AS page_number, vector
FROM page_vectors
WHERE NOT (collection_name = 'pages-main' AND payload.document_id IS NOT NULL
           AND payload.document_id IN (SELECT document_id FROM inc))
UNION ALL SELECT * FROM inc"""


# ---------------------------------------------------------------- jobs
def ensure_collection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare requested collections with the configured ones. Reads ``collection_specs`` from
    ``tables_dir``."""
    root = job_path(spark, "collections", tables_dir)
    return ensure_collection(spark, read_table(spark, tables_dir, "collection_specs"),
                             DEFAULT_REQUESTS, root)


def delete_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all deletion requests; write and return the new version."""
    out = delete_documents(read_table(spark, tables_dir, "page_vectors"),
                           read_table(spark, tables_dir, "delete_requests"))
    return store.write_version(out, run_path(spark, "delete_documents"))


def compact_collection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the points once per point id as a new version and return it. Reads ``page_vectors``."""
    out = compact(read_table(spark, tables_dir, "page_vectors"))
    return store.write_version(out, run_path(spark, "compact_collection"))


def upsert_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge by point id: an incoming point replaces an existing one; the rest is appended.
    Existing copies of a point appear once. Reads ``page_vectors``, ``page_tokens`` from
    ``tables_dir``."""
    out = upsert_points(read_table(spark, tables_dir, "page_vectors"),
                        incoming_points(read_table(spark, tables_dir, "page_tokens")))
    return store.write_version(out, run_path(spark, "upsert_points"))


def replace_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-ingest by document: each document's stored points in the main collection give way to
    the pages of its latest encode run. Reads ``page_vectors``, ``page_tokens``,
    ``ingest_runs`` from ``tables_dir``."""
    out = replace_documents(read_table(spark, tables_dir, "page_vectors"),
                            read_table(spark, tables_dir, "page_tokens"),
                            read_table(spark, tables_dir, "ingest_runs"))
    return store.write_version(out, run_path(spark, "replace_documents"))


ENSURE_COLLECTION_SQL = """
WITH req(collection_name, vector_dimension, distance_metric) AS (
  VALUES ('pages-main', 128, 'COSINE'), ('pages-archive', 128, 'COSINE'), ('pages-legacy', 128, 'COSINE'))
SELECT r.collection_name, r.vector_dimension, r.distance_metric,
       CASE WHEN s.collection_name IS NULL THEN 'created'
            WHEN s.vector_dimension = r.vector_dimension AND s.distance_metric = r.distance_metric THEN 'exists'
            ELSE 'mismatch' END AS action
FROM req r LEFT JOIN collection_specs s USING (collection_name)"""

__all__ = ["ensure_collection", "delete_documents", "compact", "compact_stored", "upsert_points", "replace_documents",
           "incoming_points"]
