"""End-to-end ingest: uploads in, points, receipts and rejects out.

Plan, per upload and all in the scan's stage:

    drop redelivered copies -> classify by suffix -> assign document id
    -> render (PDF) or decode (image) -> one row per page -> encode
    -> pool to one vector -> check it against the collection's dimension

The page rows are written once to a staging batch, because points, receipts
and rejects all branch from them and the encoder must run once per page.
A document stores all its pages or none: uploads with a failed page are
found from the staged rows (a small set of ids) and anti-joined away.
Every output is a batch folder named by the run id, so a retried run finds
its committed batches and adds nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevec.functions import files as fl
from pagevec.functions import ids
from pagevec.functions import tokens as tk
from pagevec.operators.common import bounded_broadcast, distinct_by_key, join_bounded
from pagevec.functions.tokens import let
from pagevec.operators.pages import HashEncoder, PythonPages, TextDecoder, TextRenderer, hash_tokens_sql
from pagevec.operators.uploads import (DEFAULT_RUN_ID, DISTINCT_UPLOADS_SQL, FILE_TYPE_SQL,
                                       GENERATED_DOCUMENT_ID_SQL, UTF8_TEXT_SQL, document_id_for)
from pagevec.session import job_path
from pagevec.sources import store
from pagevec.sources.tables import read_table

MAIN_COLLECTION = "pages-main"

# Messages of the upload service, with the page count filled in for PDFs.
PDF_MESSAGE = "Successfully ingested PDF with %d pages"
IMAGE_MESSAGE = "Successfully ingested image"
REJECT_MESSAGES = {
    "classify": "Unsupported file type",
    "render": "Could not render PDF",
    "decode": "Could not decode image",
    "encode": "Could not encode page",
    "store": "Vector length differs from the collection dimension",
}

OUTCOME_COLUMNS = ("upload_id", "status", "file_type", "document_id", "filename",
                   "total_pages", "embedding_dimension", "tokens_per_page", "message")
RECEIPT_COLUMNS = ("upload_id", "document_id", "filename", "total_pages",
                   "embedding_dimension", "tokens_per_page", "message")


def collection_dimension(specs: DataFrame, collection: str) -> int:
    """The configured vector length of ``collection`` (one config row)."""
    row = specs.where(F.col("collection_name") == collection).select("vector_dimension").first()
    if row is None:
        raise ValueError(f"collection {collection!r} is not configured")
    return int(row[0])


def page_rows(uploads: DataFrame, run_id: str, dimension: int,
              renderer=None, decoder=None, encoder=None,
              accept: tuple[str, ...] | None = None,
              spread_pages: int | None = None) -> DataFrame:
    """One row per encoded page, plus one row per upload that has no pages.

    ``accept`` limits the file types in scope ('pdf', 'image'); out-of-scope
    uploads give no rows. With ``accept=None`` every upload gets an outcome,
    unsupported ones with status 400. Pages are encoded in the task that
    read their file; ``spread_pages=n`` instead hashes page payloads by
    (upload, page) into n partitions first, so a very long PDF or an input
    stored as few large row groups does not leave one task with the
    encoder work (at the price of shuffling page payloads).
    """
    renderer = renderer or TextRenderer()
    decoder = decoder or TextDecoder()
    encoder = encoder or HashEncoder(dim=dimension)
    u = distinct_by_key(uploads.select("upload_id", "filename", "path", "document_id", "content"),
                        "upload_id")
    u = u.withColumn("file_type", fl.file_type("filename"))
    if accept is not None:
        u = u.where(F.col("file_type").isin(*accept))
    in_python = [r for r in (renderer, decoder) if isinstance(r, PythonPages)]
    pages = F.coalesce(F.lit(None).cast("array<binary>"), *[
        F.when(F.col("file_type") == file_type, reader.page_bytes(F.col("content")))
        for file_type, reader in (("pdf", renderer), ("image", decoder)) if reader not in in_python])
    # Only files that Python reads carry their bytes past this point.
    unread = [F.when(F.col("file_type").isin([r.file_type for r in in_python]), F.col("content")).alias("unread")]
    docs = u.select("upload_id", "filename", "file_type", document_id_for(run_id).alias("document_id"),
                    pages.alias("pages"), *(unread if in_python else []))
    exploded = docs.select("*", F.array_size("pages").alias("total_pages"),
                           F.posexplode_outer("pages").alias("pos", "page_bytes")).drop("pages")
    exploded = exploded.withColumn("error", F.lit(None).cast("string"))
    for reader in in_python:
        exploded = reader.read_pages(exploded, "unread")
    exploded = exploded.drop("unread")
    if spread_pages:
        exploded = exploded.repartition(spread_pages, "upload_id", "pos")
    encoded = encoder.encode_pages(exploded, "page_bytes", "tokens")
    pooled = encoded.select(
        "upload_id", "filename", "file_type", "document_id", "total_pages", "error",
        (F.col("pos") + 1).alias("page_number"),
        let(F.col("tokens"), lambda m: F.struct(
            tk.to_float_array(tk.column_mean(m)).alias("vector"),
            tk.token_count(m).alias("tokens_per_page"),
            tk.row_length(m).alias("cols"))).alias("p"))
    v = F.col("p.vector")
    t = F.col("file_type")
    has_pages = F.col("total_pages").isNotNull()
    vector_ok = v.isNotNull() & (F.array_size(v) == dimension) & tk.all_finite_vector(v)
    stage = (F.when(t.isNull(), "classify")
             .when(~has_pages, F.when(t == "pdf", "render").otherwise("decode"))
             .when(F.col("error").isNotNull(), "encode")
             .when(~vector_ok, "store"))
    return (pooled
            .withColumn("stage", stage)
            .withColumn("status", F.when(F.col("stage").isNull(), F.lit(fl.STATUS_OK))
                        .when(F.col("stage") == "classify", F.lit(fl.STATUS_UNSUPPORTED))
                        .otherwise(F.lit(fl.STATUS_FAILED)))
            .select("upload_id", "filename", "file_type", "document_id", "total_pages",
                    "page_number", "stage", "status", "error",
                    F.when(has_pages, ids.uuid_text(F.lit("point"), F.lit(run_id), F.col("upload_id"),
                                                    F.col("page_number"))).alias("point_id"),
                    F.col("p.vector").alias("vector"),
                    F.col("p.tokens_per_page").alias("tokens_per_page"),
                    F.col("p.cols").alias("embedding_dimension")))


def outcomes_from_pages(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(points, outcomes) from staged page rows.

    An upload with any failed page stores nothing; its outcome carries the
    stage and error of the first one. Fields of a stored upload come from its
    last page.
    """
    failed = (staged.where(F.col("status") != fl.STATUS_OK).groupBy("upload_id")
              .agg(F.min_by(F.struct("stage", "status", "error"), F.coalesce("page_number", F.lit(0))).alias("failure")))
    failed = bounded_broadcast(failed)
    points = staged.join(failed, "upload_id", "left_anti")
    last = staged.where(F.col("page_number").isNull()
                        | (F.col("page_number") == F.col("total_pages")))
    last = last.drop("stage", "status", "error").join(failed, "upload_id", "left")
    ok = F.col("failure").isNull()
    stage, error = F.col("failure.stage"), F.col("failure.error")
    status = F.coalesce("failure.status", F.lit(fl.STATUS_OK))
    message = F.when(ok, F.when(F.col("file_type") == "pdf",
                                F.format_string(PDF_MESSAGE, F.col("total_pages")))
                     .otherwise(F.lit(IMAGE_MESSAGE)))
    for name, text in REJECT_MESSAGES.items():
        message = message.when(stage == name, F.coalesce(error, F.lit(text)))
    outcomes = last.select(
        "upload_id", status.alias("status"), "file_type", "document_id", "filename",
        F.when(ok, F.col("total_pages")).alias("total_pages"),
        F.when(ok, F.col("embedding_dimension")).alias("embedding_dimension"),
        F.when(ok, F.col("tokens_per_page")).alias("tokens_per_page"),
        message.alias("message"), stage.alias("stage"))
    return points, outcomes


def stored_points(points: DataFrame, collection: str) -> DataFrame:
    """Page rows as collection points with the seven-field payload."""
    return points.select(
        "point_id", F.lit(collection).alias("collection_name"), "vector",
        F.struct("document_id", "filename", "page_number", "total_pages", "file_type",
                 "tokens_per_page", "embedding_dimension").alias("payload"))


def ingest(uploads: DataFrame, specs: DataFrame, store_root: str, run_id: str,
           collection: str = MAIN_COLLECTION, renderer=None, decoder=None, encoder=None,
           accept: tuple[str, ...] | None = None, batch_id: str | None = None,
           spread_pages: int | None = None) -> DataFrame:
    """Ingest uploads into ``collection`` under ``store_root``; return outcomes.

    ``run_id`` seeds the generated ids; ``batch_id`` (default: the run id)
    names the output batches. Writes, each once per batch: the staged page
    rows, the points batch of the collection, the outcomes, the receipts
    (status 200) and the rejects (with stage, status and detail). Rerunning
    a batch writes nothing new and returns the same outcomes.
    """
    spark = uploads.sparkSession
    dimension = collection_dimension(specs, collection)
    batch = batch_id or run_id
    stage_dir = store.batch_path(posixpath.join(store_root, "_stage"), batch)
    store.write_once(page_rows(uploads, run_id, dimension, renderer, decoder, encoder, accept,
                               spread_pages), stage_dir)
    points, outcomes = outcomes_from_pages(store.read_written(spark, stage_dir))
    metric = (specs.where(F.col("collection_name") == collection)
              .select("distance_metric").first()[0])
    store.append_batch(store.with_spec(stored_points(points, collection), dimension, metric),
                       store.collection_url(store_root, collection), batch)
    store.write_once(outcomes.where(F.col("status") == fl.STATUS_OK).select(*RECEIPT_COLUMNS),
                     store.batch_path(posixpath.join(store_root, "receipts"), batch))
    store.write_once(outcomes.where(F.col("status") != fl.STATUS_OK)
                     .select("upload_id", "filename", "document_id", "stage", "status",
                             F.col("message").alias("detail")),
                     store.batch_path(posixpath.join(store_root, "rejects"), batch))
    outcome_dir = store.batch_path(outcomes_path(store_root), batch)
    store.write_once(outcomes, outcome_dir)  # Last, so an upload with an outcome is finished.
    return store.read_written(spark, outcome_dir)


def ingest_new(uploads: DataFrame, specs: DataFrame, store_root: str, run_id: str, batch_id: str | None = None,
               **options) -> None:
    """``ingest`` the uploads that have no outcome of this run yet.

    Without a ``batch_id`` the batch is named by its uploads, so a run that died
    is taken up again where it stopped. ``options`` are those of ``ingest``.
    """
    spark = uploads.sparkSession
    done = store.read_batches(spark, outcomes_path(store_root), "upload_id long", f"{run_id}-")
    again = uploads.select("upload_id").join(done, "upload_id", "left_semi").distinct()
    new = join_bounded(uploads, again, "upload_id", "left_anti")
    if batch_id is None:
        n, mixed = new.select("upload_id").distinct().agg(F.count("*"), F.bit_xor(F.xxhash64("upload_id"))).first()
        if not n:
            return
        batch_id = f"{run_id}-{n}-{mixed & (1 << 64) - 1:016x}"
    ingest(new, specs, store_root, run_id, batch_id=batch_id, **options)


def outcomes_path(store_root: str) -> str:
    return posixpath.join(store_root, "_outcomes")


def read_outcomes(spark: SparkSession, store_root: str) -> DataFrame:
    """All committed outcome batches under ``store_root``."""
    return store.read_batches(spark, outcomes_path(store_root))


# ---------------------------------------------------------------- DuckDB SQL
# DuckDB: the outcome of every upload under the text stand-ins (128 cells).
INGEST_UPLOADS_SQL = f"""
WITH u AS (SELECT *, {FILE_TYPE_SQL} AS file_type, {UTF8_TEXT_SQL} AS txt FROM ({DISTINCT_UPLOADS_SQL})),
o AS (SELECT *, CASE WHEN file_type IS NULL THEN 400 WHEN txt IS NULL THEN 500 ELSE 200 END AS status,
             CASE WHEN file_type = 'pdf' THEN ceil(length(txt) / 2000)::INT ELSE 1 END AS pages
      FROM u)
SELECT upload_id, status, file_type, COALESCE(document_id, {GENERATED_DOCUMENT_ID_SQL}) AS document_id,
       filename,
       CASE WHEN status = 200 THEN pages END AS total_pages,
       CASE WHEN status = 200 THEN 128 END AS embedding_dimension,
       CASE WHEN status = 200 THEN
         (4 + CASE WHEN file_type = 'pdf' THEN strlen(substr(txt, (pages - 1) * 2000 + 1, 2000))
                   ELSE octet_length(content) END % 3)::INT END AS tokens_per_page,
       CASE WHEN status = 200 AND file_type = 'pdf' THEN 'Successfully ingested PDF with ' || pages || ' pages'
            WHEN status = 200 THEN 'Successfully ingested image'
            WHEN status = 400 THEN 'Unsupported file type'
            WHEN file_type = 'pdf' THEN 'Could not render PDF'
            ELSE 'Could not decode image' END AS message
FROM o"""

INGEST_PDF_UPLOADS_SQL = f"""
SELECT upload_id, document_id, filename, total_pages, embedding_dimension, tokens_per_page, message
FROM ({INGEST_UPLOADS_SQL}) WHERE status = 200 AND file_type = 'pdf'"""

INGEST_IMAGE_UPLOADS_SQL = f"""
SELECT upload_id, document_id, filename, total_pages, embedding_dimension, tokens_per_page, message
FROM ({INGEST_UPLOADS_SQL}) WHERE status = 200 AND file_type = 'image'"""

# DuckDB: the stored point vectors of the PDF ingest (column means of the stand-in cells).
INGEST_PDF_POINTS_SQL = f"""
WITH u AS (SELECT upload_id, {UTF8_TEXT_SQL} AS txt FROM ({DISTINCT_UPLOADS_SQL}) WHERE {FILE_TYPE_SQL} = 'pdf'),
p AS (SELECT upload_id, unnest(range(0, ceil(length(txt) / 2000)::INT)) AS i, txt FROM u WHERE txt IS NOT NULL),
t AS (SELECT upload_id, (i + 1)::INT AS page_number,
             {hash_tokens_sql("substr(txt, i * 2000 + 1, 2000)", 128)} AS tokens FROM p)
SELECT upload_id, page_number,
       list_transform(range(1, 129), lambda d:
         (list_sum(list_transform(tokens, lambda r: r[d]::DOUBLE)) / len(tokens))::FLOAT) AS vector
FROM t"""


# ---------------------------------------------------------------- jobs
def _ingest_job(spark: SparkSession, tables_dir: str, accept, name: str) -> DataFrame:
    """Outcomes of the uploads that ``tables_dir`` holds now; only those that came since the last run are ingested."""
    root, uploads = job_path(spark, name, tables_dir), read_table(spark, tables_dir, "uploads")
    ingest_new(uploads, read_table(spark, tables_dir, "collection_specs"), root, DEFAULT_RUN_ID, accept=accept)
    there = uploads.select("upload_id").distinct()
    return read_outcomes(spark, root).dropDuplicates(["upload_id"]).join(there, "upload_id", "left_semi")


def ingest_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload's outcome after an ingest into pages-main."""
    return _ingest_job(spark, tables_dir, None, "ingest_uploads").select(*OUTCOME_COLUMNS)


def ingest_pdf_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts of the PDF uploads stored by a PDF-only ingest."""
    out = _ingest_job(spark, tables_dir, ("pdf",), "ingest_pdf_uploads")
    return out.where(F.col("status") == fl.STATUS_OK).select(*RECEIPT_COLUMNS)


def ingest_image_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts of the image uploads stored by an image-only ingest."""
    out = _ingest_job(spark, tables_dir, ("image",), "ingest_image_uploads")
    return out.where(F.col("status") == fl.STATUS_OK).select(*RECEIPT_COLUMNS)
