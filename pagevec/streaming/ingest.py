"""Continuous ingest of arriving uploads and files.

``start_ingest_stream`` reads tables of uploads as they arrive, and
``start_file_ingest_stream`` the files themselves, put into an inbox folder.
Uploads that the stream has dealt with are dropped by the ids in its
outcomes, so no state is kept and file bytes are not shuffled. Each micro-batch runs the batch
ingest with a fixed stream run id, so generated ids match a batch ingest of
the same uploads, and writes its outputs to folders named by the micro-batch
id: a replayed micro-batch finds them committed and adds nothing, and a
restart from the checkpoint reads only files it has not seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagevec.functions.files import base_name
from pagevec.operators.common import delete_intermediate, write_intermediate
from pagevec.plans.ingest import MAIN_COLLECTION, OUTCOME_COLUMNS, ingest_new, read_outcomes

FILES_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def uploads_from_files(files: DataFrame) -> DataFrame:
    """Rows of Spark's ``binaryFile`` source as uploads. A file that is changed is a new upload."""
    return files.select(F.xxhash64("path", "modificationTime", "length").alias("upload_id"), "path",
                        base_name("path").alias("filename"), F.lit(None).cast("string").alias("document_id"),
                        F.col("modificationTime").alias("received_at"), "content")


def run_in_batches(rows: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str,
                   available_now: bool) -> StreamingQuery:
    """Start ``each_batch`` on every micro-batch, written down once, since it is read more than once."""
    def run(batch: DataFrame, batch_id: int) -> None:
        arrived, folder = write_intermediate(batch)
        each_batch(arrived, batch_id)
        delete_intermediate(batch.sparkSession, folder)

    writer = rows.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_arrivals(spark: SparkSession, inbox: str, schema, files_per_batch: int | None, source: str) -> DataFrame:
    reader = spark.readStream.schema(schema).format(source)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(inbox)


def start_ingest_stream(spark: SparkSession, inbox: str, schema, specs: DataFrame,
                        store_root: str, checkpoint: str, run_id: str,
                        collection: str = MAIN_COLLECTION, files_per_batch: int | None = None,
                        available_now: bool = True, **codecs) -> StreamingQuery:
    """Start ingesting tables of uploads that arrive in ``inbox`` as Parquet files.

    ``schema`` is the upload files' schema. With ``available_now`` the query
    processes what is there and stops; otherwise it keeps running. ``codecs``
    are the renderer, decoder and encoder of ``ingest``.
    """
    return _ingest_arrivals(read_arrivals(spark, inbox, schema, files_per_batch, "parquet"), specs, store_root, checkpoint,
                            run_id, collection, available_now, codecs)


def start_file_ingest_stream(spark: SparkSession, inbox: str, specs: DataFrame, store_root: str, checkpoint: str,
                             run_id: str, collection: str = MAIN_COLLECTION, files_per_batch: int | None = None,
                             available_now: bool = True, **codecs) -> StreamingQuery:
    """Start ingesting PDF and image files as they are put into the folder ``inbox``.

    Spark's file source passes over names that begin with ``_`` or ``.``. Files
    should be moved into the folder when they are complete.
    """
    files = read_arrivals(spark, inbox, FILES_SCHEMA, files_per_batch, "binaryFile")
    return _ingest_arrivals(uploads_from_files(files), specs, store_root, checkpoint, run_id, collection, available_now,
                            codecs)


def _ingest_arrivals(uploads: DataFrame, specs: DataFrame, store_root: str, checkpoint: str, run_id: str, collection: str,
                     available_now: bool, codecs: dict) -> StreamingQuery:
    def each_batch(arrived: DataFrame, batch_id: int) -> None:
        ingest_new(arrived, specs, store_root, run_id, f"{run_id}-{batch_id:09d}", collection=collection, **codecs)

    return run_in_batches(uploads, each_batch, checkpoint, available_now)


def stream_outcomes(spark: SparkSession, store_root: str) -> DataFrame:
    """Every upload's outcome so far, over all committed micro-batches."""
    return read_outcomes(spark, store_root).select(*OUTCOME_COLUMNS)
