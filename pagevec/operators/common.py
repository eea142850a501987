"""Helpers shared by the operators: bounded broadcasts and page selection."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevec.session import work_path

# Largest number of rows a join side may have to be broadcast. Sides are
# counted before the join; a larger side takes the shuffle join instead.
BROADCAST_MAX_ROWS = 2_000_000

# Folders written by this process and not deleted yet.
_WRITTEN: set[str] = set()


def write_intermediate(df: DataFrame) -> tuple[DataFrame, str]:
    """Write ``df`` to a new folder under the shared checkpoint folder; returns
    it read back, and the folder for ``delete_intermediate``."""
    spark = df.sparkSession
    path = work_path(spark, "_intermediate", uuid.uuid4().hex)
    df.write.parquet(path)
    _WRITTEN.add(path)
    return spark.read.schema(df.schema).parquet(path), path


def delete_intermediate(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``write_intermediate`` made in this process."""
    if path in _WRITTEN:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
        _WRITTEN.discard(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder
    and return it read back.

    Used for intermediate results that are read more than once. Unlike an
    in-memory cache, the written copy survives the loss of an executor, is
    never matched to an older result over the same input folder, and holds
    no executor memory after use.
    """
    return write_intermediate(df)[0]


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      cheap: bool = False) -> DataFrame:
    """Broadcast-hint ``small`` only when a count proves it fits.

    A side derived by real work (an aggregate over a large table, a scored
    shortlist) is materialized once and counted from the written copy, so
    the join reads what the count saw. A ``cheap`` side, a projection of a
    small stored table, is counted and then read again by the join. When it
    is larger than ``max_rows`` it is returned unhinted and Spark shuffles
    both sides, with adaptive skew-join splitting on.
    """
    if not cheap:
        small = materialize(small)
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    return big.join(bounded_broadcast(small, max_rows), on, how)


def specs_side(specs: DataFrame) -> DataFrame:
    """Collection specs as a join side.

    One row per configured collection: the table holds configuration, not
    data, so its size does not grow with the corpus. It is still counted
    before it is broadcast.
    """
    return bounded_broadcast(specs.select("collection_name", "vector_dimension",
                                          "distance_metric"), max_rows=100_000, cheap=True)


def superseded_writes(pages: DataFrame) -> DataFrame:
    """Keys of rows that another row of the same run, document and page
    number replaces because it has a higher ``page_id``.

    Only ids move through the shuffle, never matrices.
    """
    keys = pages.select("run_id", "document_id", "page_number", "page_id")
    latest = (keys.groupBy("run_id", "document_id", "page_number")
              .agg(F.max("page_id").alias("latest_id"), F.count("*").alias("writes"))
              .where(F.col("writes") > 1))
    return (keys.join(latest, ["run_id", "document_id", "page_number"])
            .where(F.col("page_id") < F.col("latest_id"))
            .select("page_id"))


def latest_writes(pages: DataFrame) -> DataFrame:
    """Keep, per (run, document, page number), only the highest ``page_id``.

    Repeated writes come from retried tasks and are rare, so the rows to drop
    are found from ids alone and removed with an anti-join that is broadcast
    when their count allows.
    """
    return join_bounded(pages, superseded_writes(pages), "page_id", "left_anti")


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for a table whose rows sharing a key are copies.

    Only keys are shuffled to find the repeated ones. Rows with a unique key
    pass through a broadcast anti-join without moving; only the repeated
    rows, which are few, are shuffled to drop their copies. Wide rows (page
    vectors, file bytes) therefore stay where they were read.
    """
    repeated = (df.select(key).groupBy(key).count()
                .where(F.col("count") > 1).select(key))
    repeated = bounded_broadcast(repeated)
    singles = df.join(repeated, key, "left_anti")
    copies = df.join(repeated, key, "left_semi").dropDuplicates([key])
    return singles.unionByName(copies)


def distinct_points(points: DataFrame) -> DataFrame:
    """One row per point id. Rows sharing a point id are copies."""
    return distinct_by_key(points, "point_id")
