"""Reading the stored tables.

A table lives in a folder as ``<name>.parquet``, either one file or a folder
of part files; both read the same way.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Payload fields of a stored point, in their stored order.
PAYLOAD_FIELDS = ("document_id", "filename", "page_number", "total_pages",
                  "file_type", "tokens_per_page", "embedding_dimension")

PAYLOAD_TYPE = ("struct<document_id:string,filename:string,page_number:int,"
                "total_pages:int,file_type:string,tokens_per_page:int,"
                "embedding_dimension:int>")

POINTS_SCHEMA = (f"point_id string, collection_name string, vector array<float>, "
                 f"payload {PAYLOAD_TYPE}")


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def flat_points(points: DataFrame, with_vector: bool = True) -> DataFrame:
    """Points with their payload fields lifted to top-level columns."""
    cols = [F.col("point_id"), F.col("collection_name")]
    if with_vector:
        cols.append(F.col("vector"))
    cols.append(F.col("payload").isNotNull().alias("has_payload"))
    cols += [F.col(f"payload.{f}").alias(f) for f in PAYLOAD_FIELDS]
    return points.select(*cols)
