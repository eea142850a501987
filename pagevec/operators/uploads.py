"""Operators over delivered files: dedupe, classify, ids, rejects, arrival audits.

File bytes are the widest column in the system. Each operator reduces an
upload to scalars (type, validity, digest, length) in the scan's stage and
drops copies of redelivered uploads afterwards, so bytes never enter a
shuffle unless the result must carry them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagevec.functions import files as fl
from pagevec.functions import ids
from pagevec.operators.common import distinct_by_key, materialize
from pagevec.sources.tables import read_table

# Run id used by the registered jobs; a different run id generates new ids.
DEFAULT_RUN_ID = "run-1"

# DuckDB: strict UTF-8 text of an upload, null when empty or invalid.
UTF8_TEXT_SQL = "CASE WHEN octet_length(content) > 0 THEN TRY(decode(content)) END"
FILE_TYPE_SQL = """CASE WHEN lower(filename) LIKE '%.pdf' THEN 'pdf'
     WHEN lower(filename) LIKE '%.png' OR lower(filename) LIKE '%.jpg' OR lower(filename) LIKE '%.jpeg'
       OR lower(filename) LIKE '%.bmp' OR lower(filename) LIKE '%.tiff' OR lower(filename) LIKE '%.webp'
     THEN 'image' END"""
DISTINCT_UPLOADS_SQL = "SELECT DISTINCT ON (upload_id) * FROM uploads"


def read_uploads(uploads: DataFrame, filename: str = "filename", content: str = "content",
                 document_id: str | None = "document_id", path: str | None = "path",
                 upload_id: str | None = "upload_id") -> DataFrame:
    """Any table with a name and a bytes column, in the uploads form.

    One row per upload id, nothing filtered. Column names are mapped from
    the arguments; a missing document id column means "assign one", a
    missing path is the file name, and a missing upload id is a digest of
    path and bytes. Redelivered copies collapse; only the copies move
    through a shuffle.
    """
    u = uploads.select(
        (F.col(upload_id) if upload_id else
         F.xxhash64(F.col(path) if path else F.col(filename), F.col(content))).alias("upload_id"),
        F.col(filename).alias("filename"),
        (F.col(path) if path else F.col(filename)).alias("path"),
        (F.col(document_id) if document_id else F.lit(None)).cast("string").alias("document_id"),
        F.col(content).cast("binary").alias("content"))
    return (distinct_by_key(u, "upload_id")
            .withColumn("length", F.octet_length("content").cast("long")))


READ_UPLOADS_SQL = f"""
SELECT upload_id, filename, path, document_id, content, octet_length(content)::BIGINT AS length
FROM ({DISTINCT_UPLOADS_SQL})"""


def dedupe_uploads(uploads: DataFrame) -> DataFrame:
    """One row per upload id with its number of deliveries."""
    return (uploads.select("upload_id", "path", "filename", "received_at")
            .groupBy("upload_id")
            .agg(F.first("path").alias("path"), F.first("filename").alias("filename"),
                 F.first("received_at").alias("received_at"),
                 F.count("*").cast("int").alias("deliveries")))


DEDUPE_UPLOADS_SQL = """
SELECT upload_id, any_value(path) AS path, any_value(filename) AS filename,
       any_value(received_at) AS received_at, count(*)::INT AS deliveries
FROM uploads GROUP BY upload_id"""


def classify_files(uploads: DataFrame) -> DataFrame:
    """File type from the name's suffix, case-insensitive; 400 when unsupported."""
    t = fl.file_type("filename")
    return (uploads.select("upload_id", "filename", t.alias("file_type"))
            .dropDuplicates(["upload_id"])
            .withColumn("status", F.when(F.col("file_type").isNull(),
                                         F.lit(fl.STATUS_UNSUPPORTED))))


CLASSIFY_FILES_SQL = f"""
SELECT upload_id, filename, {FILE_TYPE_SQL} AS file_type,
       CASE WHEN ({FILE_TYPE_SQL}) IS NULL THEN 400 END AS status
FROM ({DISTINCT_UPLOADS_SQL})"""


def generated_document_id(run_id: str, upload_id) -> F.Column:
    """A new document id: stable for a run and upload, distinct across uploads."""
    return ids.uuid_text(F.lit("document"), F.lit(run_id), upload_id)


def document_id_for(run_id: str) -> F.Column:
    """The supplied id exactly (even empty), else a generated one."""
    return F.coalesce(F.col("document_id"), generated_document_id(run_id, F.col("upload_id")))


def assign_ids(uploads: DataFrame, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Each upload's document id: the supplied one exactly, else a new id stable for the run."""
    return (uploads.select("upload_id", document_id_for(run_id).alias("document_id"),
                           F.col("document_id").isNotNull().alias("supplied"))
            .dropDuplicates(["upload_id"]))


def _uuid_sql(expr: str) -> str:
    h = f"sha256({expr})"
    return (f"substr({h},1,8) || '-' || substr({h},9,4) || '-' || substr({h},13,4) || '-' || "
            f"substr({h},17,4) || '-' || substr({h},21,12)")


GENERATED_DOCUMENT_ID_SQL = _uuid_sql(
    f"concat_ws(chr(31), 'document', '{DEFAULT_RUN_ID}', upload_id::VARCHAR)")

ASSIGN_IDS_SQL = f"""
SELECT upload_id, COALESCE(document_id, {GENERATED_DOCUMENT_ID_SQL}) AS document_id,
       document_id IS NOT NULL AS supplied
FROM ({DISTINCT_UPLOADS_SQL})"""


def outcome_facts(uploads: DataFrame) -> DataFrame:
    """Per upload: type, whether the stand-in renderer or decoder accepts the
    bytes, and the byte count, computed before copies are dropped."""
    return (uploads.select("upload_id", "filename", "document_id",
                           fl.file_type("filename").alias("file_type"),
                           fl.is_decodable("content").alias("decodable"),
                           F.octet_length("content").cast("long").alias("bytes"))
            .dropDuplicates(["upload_id"]))


def _stage_status(df: DataFrame) -> DataFrame:
    t = F.col("file_type")
    return (df.withColumn("stage", F.when(t.isNull(), "classify")
                          .when(~F.col("decodable"), F.when(t == "pdf", "render").otherwise("decode"))
                          .otherwise("stored"))
            .withColumn("status", F.when(t.isNull(), F.lit(fl.STATUS_UNSUPPORTED))
                        .when(~F.col("decodable"), F.lit(fl.STATUS_FAILED))
                        .otherwise(F.lit(fl.STATUS_OK))))


def route_rejects(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split uploads into (accepted, rejects); every upload is in exactly one."""
    staged = _stage_status(outcome_facts(uploads))
    accepted = staged.where(F.col("status") == fl.STATUS_OK).select(
        "upload_id", "filename", "document_id", "file_type")
    rejects = staged.where(F.col("status") != fl.STATUS_OK).select(
        "upload_id", "filename", "document_id", "stage", "status")
    return accepted, rejects


OUTCOME_SQL = f"""
WITH u AS (SELECT *, {FILE_TYPE_SQL} AS file_type,
                  ({UTF8_TEXT_SQL}) IS NOT NULL AS decodable
           FROM ({DISTINCT_UPLOADS_SQL}))
SELECT *, CASE WHEN file_type IS NULL THEN 'classify'
               WHEN NOT decodable THEN CASE WHEN file_type = 'pdf' THEN 'render' ELSE 'decode' END
               ELSE 'stored' END AS stage,
          CASE WHEN file_type IS NULL THEN 400 WHEN NOT decodable THEN 500 ELSE 200 END AS status
FROM u"""

ROUTE_REJECTS_SQL = f"""
SELECT upload_id, filename, document_id, stage, status FROM ({OUTCOME_SQL}) WHERE status <> 200"""


def reject_summary(uploads: DataFrame) -> DataFrame:
    """Uploads and bytes per (stage, status) of the ingest outcome."""
    return (_stage_status(outcome_facts(uploads))
            .groupBy("stage", "status")
            .agg(F.count("*").alias("uploads"), F.sum("bytes").cast("long").alias("bytes")))


REJECT_SUMMARY_SQL = f"""
SELECT stage, status, count(*)::BIGINT AS uploads, sum(octet_length(content))::BIGINT AS bytes
FROM ({OUTCOME_SQL}) GROUP BY stage, status"""


def late_uploads(uploads: DataFrame, max_lag_seconds: int = 86_400) -> DataFrame:
    """Uploads that arrived more than ``max_lag_seconds`` after modification."""
    lag_us = F.unix_micros("received_at") - F.unix_micros("modified_at")
    return (uploads.select("upload_id", "path", "modified_at", "received_at")
            .where(lag_us > F.lit(max_lag_seconds * 1_000_000))
            .dropDuplicates(["upload_id"])
            .withColumn("lag_seconds", F.floor(
                (F.unix_micros("received_at") - F.unix_micros("modified_at")) / 1_000_000)
                .cast("long")))


LATE_UPLOADS_SQL = f"""
SELECT upload_id, path, modified_at, received_at,
       ((epoch_us(received_at) - epoch_us(modified_at)) // 1000000)::BIGINT AS lag_seconds
FROM ({DISTINCT_UPLOADS_SQL})
WHERE epoch_us(received_at) - epoch_us(modified_at) > 86400000000"""


def out_of_order_uploads(uploads: DataFrame, buckets: int | None = None) -> DataFrame:
    """Uploads that arrived before an upload delivered ahead of them.

    A running maximum over all uploads in id order is computed without a
    single-partition window: rows are written once in ranges of ids, each range
    runs its own window, and the maxima of earlier ranges (one row per range)
    are added back with a broadcast join. Copies of an upload share its range
    and don't count as delivered ahead of it.
    """
    buckets = buckets or int(uploads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = materialize(uploads.select("upload_id", "received_at").repartitionByRange(buckets, "upload_id")
                        .withColumn("bucket", F.spark_partition_id()))
    in_range = Window.partitionBy("bucket").orderBy("upload_id").rangeBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("local_max", F.max("received_at").over(in_range))
    range_max = keyed.groupBy("bucket").agg(F.max("received_at").alias("range_max"))
    earlier = (range_max.withColumn("prior_max", F.max("range_max").over(
        Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .select("bucket", "prior_max"))
    out = (local.join(F.broadcast(earlier), "bucket")
           .withColumn("max_earlier", F.greatest("local_max", "prior_max")))
    return (out.where(F.col("received_at") < F.col("max_earlier"))
            .select("upload_id", "received_at", "max_earlier").dropDuplicates(["upload_id"]))


OUT_OF_ORDER_UPLOADS_SQL = f"""
WITH u AS (SELECT upload_id, received_at FROM ({DISTINCT_UPLOADS_SQL})),
w AS (SELECT *, max(received_at) OVER (ORDER BY upload_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS max_earlier FROM u)
SELECT * FROM w WHERE received_at < max_earlier"""


def ingest_volume_by_day(uploads: DataFrame) -> DataFrame:
    """Uploads, bytes and counts by file class per UTC day of arrival."""
    facts = (uploads.select("upload_id", fl.utc_day("received_at").alias("day"),
                            fl.file_type("filename").alias("t"),
                            F.octet_length("content").cast("long").alias("bytes"))
             .dropDuplicates(["upload_id"]))
    return (facts.groupBy("day")
            .agg(F.count("*").alias("uploads"), F.sum("bytes").alias("bytes"),
                 F.count(F.when(F.col("t") == "pdf", 1)).alias("pdf"),
                 F.count(F.when(F.col("t") == "image", 1)).alias("image"),
                 F.count(F.when(F.col("t").isNull(), 1)).alias("unsupported")))


INGEST_VOLUME_BY_DAY_SQL = f"""
WITH u AS (SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, octet_length(content) AS bytes,
                  {FILE_TYPE_SQL} AS t FROM ({DISTINCT_UPLOADS_SQL}))
SELECT day, count(*)::BIGINT AS uploads, sum(bytes)::BIGINT AS bytes,
       count(*) FILTER (WHERE t = 'pdf')::BIGINT AS pdf, count(*) FILTER (WHERE t = 'image')::BIGINT AS image,
       count(*) FILTER (WHERE t IS NULL)::BIGINT AS unsupported
FROM u GROUP BY day"""


def duplicate_uploads_by_content(uploads: DataFrame) -> DataFrame:
    """Byte-identical contents uploaded under two or more upload ids.

    The digest is taken where the bytes are read; only (digest, id, length)
    is shuffled.
    """
    digests = (uploads.select("upload_id", F.sha2("content", 256).alias("content_sha256"),
                              F.octet_length("content").cast("long").alias("bytes"))
               .dropDuplicates(["upload_id"]))
    return (digests.groupBy("content_sha256")
            .agg(F.count("*").alias("uploads"),
                 F.array_sort(F.collect_list("upload_id")).alias("upload_ids"),
                 F.first("bytes").alias("bytes"))
            .where(F.col("uploads") >= 2))


DUPLICATE_UPLOADS_BY_CONTENT_SQL = f"""
WITH u AS (SELECT upload_id, sha256(content) AS content_sha256, octet_length(content) AS bytes
           FROM ({DISTINCT_UPLOADS_SQL}))
SELECT content_sha256, count(*)::BIGINT AS uploads, list_sort(list(upload_id)) AS upload_ids,
       any_value(bytes)::BIGINT AS bytes
FROM u GROUP BY content_sha256 HAVING count(*) >= 2"""


def latest_per_path(uploads: DataFrame) -> DataFrame:
    """The file at each path: latest ``received_at``, then highest ``upload_id``."""
    ranked = uploads.withColumn("__r", F.row_number().over(
        Window.partitionBy("path").orderBy(F.col("received_at").desc(), F.col("upload_id").desc())))
    return ranked.where(F.col("__r") == 1).drop("__r")


def scan_files(uploads: DataFrame, glob: str = "*.pdf") -> DataFrame:
    """Files in each inbox folder whose name matches ``glob``, case-sensitive.

    The folder listing is not recursive: the pattern never crosses a '/'.
    Names starting with '.' or '_' and empty files are listed.
    """
    facts = uploads.select("upload_id", "path", "filename", "received_at",
                           F.octet_length("content").cast("long").alias("length"))
    files = latest_per_path(facts.where(fl.base_name("path").rlike(fl.glob_to_regex(glob))))
    return files.select(fl.folder("path").alias("folder"), "path", "filename", "length")


SCAN_FILES_SQL = """
WITH f AS (SELECT * FROM uploads WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^[^/]*\\.pdf$')
           QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, upload_id DESC) = 1)
SELECT regexp_extract(path, '^(.*/)', 1) AS folder, path, filename, octet_length(content)::BIGINT AS length
FROM f"""


# ---------------------------------------------------------------- jobs
def _u(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "uploads")


def read_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any table with a name and a bytes column, in the uploads form. Reads ``uploads`` from
    ``tables_dir``."""
    return read_uploads(_u(spark, tables_dir))


def dedupe_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per upload id with its number of deliveries. Reads ``uploads`` from
    ``tables_dir``."""
    return dedupe_uploads(_u(spark, tables_dir))


def classify_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File type from the name's suffix, case-insensitive; 400 when unsupported. Reads
    ``uploads`` from ``tables_dir``."""
    return classify_files(_u(spark, tables_dir))


def assign_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document ids for every upload with the default run id. Reads ``uploads`` from ``tables_dir``."""
    return assign_ids(_u(spark, tables_dir), DEFAULT_RUN_ID)


def route_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split uploads into (accepted, rejects); every upload is in exactly one. Reads
    ``uploads`` from ``tables_dir``."""
    return route_rejects(_u(spark, tables_dir))[1]


def reject_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads and bytes per (stage, status) of the ingest outcome. Reads ``uploads`` from
    ``tables_dir``."""
    return reject_summary(_u(spark, tables_dir))


def late_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads that arrived more than ``max_lag_seconds`` after modification. Reads ``uploads``
    from ``tables_dir``."""
    return late_uploads(_u(spark, tables_dir))


def out_of_order_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads that arrived before an upload delivered ahead of them. Reads ``uploads`` from
    ``tables_dir``."""
    return out_of_order_uploads(_u(spark, tables_dir))


def ingest_volume_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads, bytes and counts by file class per UTC day of arrival. Reads ``uploads`` from
    ``tables_dir``."""
    return ingest_volume_by_day(_u(spark, tables_dir))


def duplicate_uploads_by_content_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-identical contents uploaded under two or more upload ids. Reads ``uploads`` from
    ``tables_dir``."""
    return duplicate_uploads_by_content(_u(spark, tables_dir))


def scan_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files in each inbox folder whose name matches ``glob``, case-sensitive. Reads
    ``uploads`` from ``tables_dir``."""
    return scan_files(_u(spark, tables_dir))
