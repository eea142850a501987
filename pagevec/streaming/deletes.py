"""Deletion requests applied as they arrive.

Each micro-batch of requests is written as one tombstone batch next to the
collection: that batch is the collection's new version, since readers take
the stored points minus every tombstoned document. Rewriting all points per
micro-batch would cost the whole collection each time; ``compact`` folds the
tombstones into a clean copy when wanted. Tombstone folders are named by the
micro-batch id, so a replayed micro-batch changes nothing, and a restart from
the checkpoint reads only request files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagevec.operators.collection import compact, delete_documents
from pagevec.sources import store


def start_delete_stream(spark: SparkSession, requests_inbox: str, schema, collection_path: str,
                        checkpoint: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start recording arriving deletion requests as tombstone batches."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    requests = reader.parquet(requests_inbox)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store.add_tombstones(batch, collection_path, f"{batch_id:09d}")

    writer = (requests.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_version(points: DataFrame, collection_path: str) -> DataFrame:
    """``points``, kept elsewhere than in the collection, minus every document named by its tombstones.

    ``store.read_points`` does this for the collection's own points.
    """
    spark = points.sparkSession
    stones = store.read_batches(spark, store.tombstone_path(collection_path),
                                store.TOMBSTONE_SCHEMA)
    return delete_documents(points, stones)


def compacted_version(points: DataFrame, collection_path: str, out_path: str) -> DataFrame:
    """Write the current version once, one row per point, and return it."""
    return store.write_version(compact(current_version(points, collection_path)), out_path)
