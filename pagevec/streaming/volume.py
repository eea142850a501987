"""Hourly upload volume from the arriving upload files.

Counts uploads and bytes per hour of ``received_at`` with a one-day
watermark: an upload that arrives more than a day behind the latest arrival
seen is dropped instead of reopening a closed hour. Redeliveries are dropped
within the watermark (``dropDuplicatesWithinWatermark``), so state is bounded
by a day of ids and a day of open hours. Each micro-batch's updated hours are
appended to a sink table; the latest row per hour is its current count.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagevec.sources import store

WATERMARK = "1 day"
WINDOW = "1 hour"


def hourly_counts(uploads: DataFrame, watermark: str = WATERMARK,
                  window: str = WINDOW) -> DataFrame:
    """The windowed aggregate over a streaming (or static) uploads frame."""
    return (uploads.select("upload_id", "received_at",
                           F.octet_length("content").cast("long").alias("bytes"))
            .withWatermark("received_at", watermark)
            .dropDuplicatesWithinWatermark(["upload_id"])
            .groupBy(F.window("received_at", window).alias("w"))
            .agg(F.count("*").alias("uploads"), F.sum("bytes").alias("bytes"))
            .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"),
                    "uploads", "bytes"))


def start_volume_stream(spark: SparkSession, inbox: str, schema, sink: str, checkpoint: str,
                        files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start counting arriving uploads per hour into ``sink``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = hourly_counts(reader.parquet(inbox))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store.write_once(batch.withColumn("batch_id", F.lit(batch_id)),
                         posixpath.join(sink, f"batch={batch_id:09d}"))

    writer = (counts.writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_volume(spark: SparkSession, sink: str) -> DataFrame:
    """The latest count of every hour written to ``sink``."""
    rows = store.read_batches(spark, sink)
    latest = Window.partitionBy("hour_start").orderBy(F.col("batch_id").desc())
    return (rows.withColumn("r", F.row_number().over(latest)).where(F.col("r") == 1)
            .select("hour_start", "hour_end", "uploads", "bytes"))
