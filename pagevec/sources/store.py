"""Parquet collections: batches, versions and tombstones.

A collection is a folder. Every write goes to its own batch folder,
``<collection>/batch=<id>/``, and a batch that was committed (it has a
``_SUCCESS`` marker) is never written again, so a retried job or a replayed
stream batch adds nothing. Readers take the union of committed batches.

A deletion writes a small tombstone batch instead of rewriting the points;
``read_points`` leaves out what was deleted after it was written. A compacted
batch names the batches it replaces, which readers then skip.
"""

from __future__ import annotations

import posixpath
import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevec.sources.tables import POINTS_SCHEMA

TOMBSTONE_SCHEMA = "collection_name string, document_id string, request_id long"

_COMPACTED = "batch=compacted-"

#: When a compacted point was written first.
WRITTEN = "first_written"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(hpath))
    return [posixpath.join(path, n) for n in names if n.startswith(prefix)]


def committed_folder(spark: SparkSession, path: str) -> str | None:
    """The folder of the finished write to ``path`` (Spark left ``_SUCCESS``), or None."""
    folders = [path, *_children(spark, path, "attempt=")]
    return next((f for f in folders if path_exists(spark, posixpath.join(f, "_SUCCESS"))), None)


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` finished."""
    return committed_folder(spark, path) is not None


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` to ``path`` unless a finished write is already there.

    Returns True when this call wrote. Every attempt has its own folder, named
    by its time; what an attempt that died has left is never read.
    """
    spark = df.sparkSession
    if is_committed(spark, path):
        return False
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_new_attempt(path, time.time_ns()))
    return True


def _new_attempt(path: str, began: int) -> str:
    return posixpath.join(path, f"attempt={began:020d}-{uuid.uuid4().hex[:8]}")


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """What ``write_once`` wrote to ``path``."""
    folder = committed_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no finished write in {path}")
    return spark.read.parquet(folder)


def with_spec(points: DataFrame, dimension: int, metric: str) -> DataFrame:
    """Record the collection's dimension and metric on the vector field."""
    return points.withMetadata("vector", {"vector_dimension": dimension,
                                          "distance_metric": metric})


def batch_path(collection_path: str, batch_id: str) -> str:
    return posixpath.join(collection_path, f"batch={batch_id}")


def append_batch(points: DataFrame, collection_path: str, batch_id: str) -> bool:
    """Append one batch of points; a batch id that was committed is skipped."""
    return write_once(points.select("point_id", "collection_name", "vector", "payload"),
                      batch_path(collection_path, batch_id))


def _finished_batches(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    folders = (committed_folder(spark, batch) for batch in _children(spark, path, f"batch={prefix}"))
    return [f for f in folders if f]


def _current_batches(spark: SparkSession, path: str) -> dict[str, str]:
    """Names and folders of the finished batches that no compacted one replaces."""
    folders = {posixpath.relpath(f, path).split("/")[0]: f for f in _finished_batches(spark, path)}
    replaced = {old for name, f in folders.items() if name.startswith(_COMPACTED)
                for old in spark.read.parquet(f).schema["point_id"].metadata["replaces"]}
    return {name: f for name, f in folders.items() if name not in replaced}


def _began_before(folder: str, moment: int) -> bool:
    began = re.search("/attempt=([0-9]+)", folder)
    return began is None or int(began[1]) < moment


def read_batches(spark: SparkSession, path: str, schema: str | None = None, prefix: str = "") -> DataFrame:
    """Union of the finished batches under ``path`` whose ids begin with ``prefix``.

    With a ``schema`` it is empty if there are none.
    """
    folders = _finished_batches(spark, path, prefix)
    if schema is None:
        if not folders:
            raise FileNotFoundError(f"no finished batch in {path}")
        return spark.read.parquet(*folders)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_points(spark: SparkSession, collection_path: str) -> DataFrame:
    """The collection's points without those that were deleted.

    A tombstone hides the points of its document that were written before it;
    a document ingested again later is there again.
    """
    return _live_points(spark, list(_current_batches(spark, collection_path).values()),
                        _finished_batches(spark, tombstone_path(collection_path))).drop(WRITTEN)


def replace_batches(spark: SparkSession, collection_path: str, rewrite: Callable[[DataFrame], DataFrame]) -> None:
    """Write ``rewrite`` of the collection's points as one batch in place of those it has.

    Readers switch when the new batch is finished. Points keep the time of their
    first writing in a column that ``rewrite`` must pass on, so batches and
    deletions that arrive or finish meanwhile have the same effect as without
    it. The files of replaced batches are left alone.
    """
    now = time.time_ns()
    old = {name: f for name, f in _current_batches(spark, collection_path).items() if _began_before(f, now)}
    if not old:
        return
    stones = _finished_batches(spark, tombstone_path(collection_path))
    specs = (spark.read.parquet(f).schema["vector"].metadata for f in old.values())
    spec = next(filter(None, specs), {})
    live = _live_points(spark, list(old.values()), stones)
    # Copies of a point share the time of the last one, so it doesn't matter which of them stays.
    last = (live.groupBy("point_id").agg(F.max(WRITTEN).alias("__last"), F.count("*").alias("__n")).where("__n > 1")
            .drop("__n"))
    points = rewrite(live.join(last, "point_id", "left").withColumn(WRITTEN, F.coalesce("__last", WRITTEN)).drop("__last"))
    (points.withMetadata("vector", spec).withMetadata("point_id", {"replaces": list(old)})
     .write.parquet(_new_attempt(posixpath.join(collection_path, f"{_COMPACTED}{now:020d}"), now)))


def _live_points(spark: SparkSession, folders: list[str], tombstones: list[str]) -> DataFrame:
    """Points that no deletion hides, with the time of their writing: a compacted batch holds it, other files are named by it."""
    if not folders:
        return empty_points(spark).withColumn(WRITTEN, F.lit(None).cast("string"))
    attempt = F.regexp_extract("_metadata.file_path", "/attempt=([0-9]+)", 1)
    points = (spark.read.schema(f"{POINTS_SCHEMA}, {WRITTEN} string").parquet(*folders)
              .withColumn(WRITTEN, F.coalesce(WRITTEN, attempt)))
    if not tombstones:
        return points
    stones = spark.read.schema(TOMBSTONE_SCHEMA).parquet(*tombstones)
    deleted = (stones.select(F.col("collection_name").alias("__c"), F.col("document_id").alias("__d"),
                             attempt.alias("__deleted"))
               .groupBy("__c", "__d").agg(F.max("__deleted").alias("__deleted")))
    return points.join(deleted, (F.col("collection_name") == F.col("__c")) & (F.col("payload.document_id") == F.col("__d"))
                       & (F.col(WRITTEN) < F.col("__deleted")), "left_anti")


def tombstone_path(collection_path: str) -> str:
    return posixpath.join(collection_path, "_tombstones")


def add_tombstones(requests: DataFrame, collection_path: str, batch_id: str) -> bool:
    """Record deletion requests as one tombstone batch."""
    rows = requests.select("collection_name", "document_id", "request_id")
    return write_once(rows, batch_path(tombstone_path(collection_path), batch_id))


def write_version(points: DataFrame, path: str) -> DataFrame:
    """Write a full collection version once and return it read back."""
    write_once(points, path)
    return read_written(points.sparkSession, path)


def empty_points(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], POINTS_SCHEMA)


def collection_url(root: str, name: str) -> str:
    return posixpath.join(root, name)


__all__ = ["append_batch", "read_points", "read_batches", "read_written", "add_tombstones", "write_once",
           "replace_batches", "write_version", "with_spec", "is_committed", "path_exists", "empty_points"]
