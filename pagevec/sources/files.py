"""Files on disk as uploads and as page images.

``scan_folder`` lists files with Spark's ``binaryFile`` source: one row per
file with its bytes, filtered by a case-sensitive glob on the name and, by
default, not recursive. Two limits of that source apply: empty files and
names starting with ``_`` or ``.`` are skipped by Spark's file listing, and
the file name is taken from ``path`` (``_metadata.file_name`` is URL-encoded).
Such files can still be ingested as rows of an uploads table.

``read_images`` decodes images with Spark's ``image`` source (PNG, JPEG,
BMP, TIFF; not WebP, which needs an injected decoder) and turns its
BGR, BGRA or grey pixels into RGB rasters in the JVM. Files that do not
decode are returned apart, as rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevec.functions import files as fl


def scan_folder(spark: SparkSession, path: str, glob: str = "*.pdf",
                recursive: bool = False) -> DataFrame:
    """Files matching ``glob`` in ``path`` in the uploads form.

    Columns: upload_id (a stable hash of path and modification time), path,
    filename, document_id (null: to be assigned), modified_at, length, content.
    """
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true" if recursive else "false")
             .load(path))
    return files.select(
        F.xxhash64("path", "modificationTime").alias("upload_id"),
        F.col("path"), fl.base_name("path").alias("filename"),
        F.lit(None).cast("string").alias("document_id"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"), F.col("content"))


def _to_rgb(data, channels) -> F.Column:
    """Interleaved BGR / BGRA / grey bytes to interleaved RGB bytes."""
    h = F.hex(data)
    return (F.when(channels == 3, F.unhex(F.regexp_replace(h, "(..)(..)(..)", "$3$2$1")))
            .when(channels == 4, F.unhex(F.regexp_replace(h, "(..)(..)(..)(..)", "$3$2$1")))
            .when(channels == 1, F.unhex(F.regexp_replace(h, "(..)", "$1$1$1"))))


def read_images(spark: SparkSession, path: str, glob: str = "*") -> tuple[DataFrame, DataFrame]:
    """(pages, rejects) for the image files in ``path``.

    Each decodable image is page 1 of 1 with its RGB raster; files that do
    not decode are listed in rejects with status 500.
    """
    img = (spark.read.format("image").option("pathGlobFilter", glob).load(path)
           .select(F.col("image.origin").alias("path"), F.col("image.height").alias("height"),
                   F.col("image.width").alias("width"), F.col("image.nChannels").alias("channels"),
                   F.col("image.data").alias("raw")))
    decoded = img.where((F.col("width") > 0) & (F.col("height") > 0)
                        & F.col("channels").isin(1, 3, 4))
    pages = decoded.select(
        "path", fl.base_name("path").alias("filename"), F.lit(1).alias("page_number"),
        F.lit(1).alias("total_pages"), "width", "height",
        _to_rgb(F.col("raw"), F.col("channels")).alias("data"))
    rejects = img.join(decoded.select("path"), "path", "left_anti").select(
        "path", fl.base_name("path").alias("filename"), F.lit("decode").alias("stage"),
        F.lit(fl.STATUS_FAILED).alias("status"), F.lit("not a decodable image").alias("detail"))
    return pages, rejects
