"""Batch export of PDF inboxes: page matrices and one manifest per file.

For every PDF in the inbox folders (the latest upload at each path, names
matched case-sensitively by ``*.pdf``), render the pages, encode each page,
write each page's matrix as ``{stem}_page_{n}.npy`` and one
``{stem}_metadata.json`` with per-page cell statistics into a folder that
mirrors the source folder. Files that cannot be rendered are skipped and
listed with a reason.

Only keys move before rendering: the latest upload per path is chosen from
(path, time, id) rows, and file bytes are read where they are stored. The
encoded pages are written once to a staging table, so the encoder runs once
per page although matrices, statistics and manifests all read them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevec.functions import files as fl
from pagevec.functions.matrices import with_page_facts
from pagevec.operators.common import bounded_broadcast, distinct_by_key
from pagevec.operators.exports import write_manifests, write_matrices
from pagevec.operators.pages import HashEncoder, TextRenderer, hash_tokens_sql
from pagevec.operators.uploads import latest_per_path
from pagevec.session import run_path
from pagevec.sources import store
from pagevec.sources.tables import read_table

EXPORT_DIM = 16
DEVICE = "cpu"
#: A step to the parent folder; in the export it is an ordinary folder with an escaped name.
PARENT = r"(?<![^/])\.\.(?=/)"


def inbox_pdfs(uploads: DataFrame, glob: str = "*.pdf") -> DataFrame:
    """The file at each matching path, with its bytes."""
    keys = uploads.select("path", "received_at", "upload_id").where(
        fl.base_name("path").rlike(fl.glob_to_regex(glob)))
    chosen = bounded_broadcast(latest_per_path(keys).select("upload_id"))
    files = uploads.select("upload_id", "path", "content").join(chosen, "upload_id", "left_semi")
    return distinct_by_key(files, "upload_id")


def export_pdf_embeddings(uploads: DataFrame, out_root: str, renderer=None, encoder=None,
                          device: str = DEVICE) -> tuple[DataFrame, DataFrame]:
    """Export the inbox PDFs under ``out_root``; return (manifests, skipped).

    Writes, each once: the staged pages (``_pages``), the matrix files and
    their listing (``_files``), the manifest files and their listing
    (``_manifests``) and the skipped files (``_skipped``).
    """
    spark = uploads.sparkSession
    renderer = renderer or TextRenderer()
    encoder = encoder or HashEncoder(dim=EXPORT_DIM)
    files = inbox_pdfs(uploads).select(
        "path", fl.stem(fl.base_name("path")).alias("stem"),
        F.regexp_replace(F.regexp_replace(fl.folder("path"), "^/+", ""), PARENT, "%2E%2E").alias("folder"),
        F.octet_length("content").alias("bytes"),
        renderer.page_bytes(F.col("content")).alias("pages"))
    skipped = files.where(F.col("pages").isNull()).select(
        "path", F.when(F.col("bytes") == 0, "empty file").otherwise("not valid UTF-8 text")
        .alias("reason"))
    pages = (files.where(F.col("pages").isNotNull())
             .select("path", "stem", "folder", F.array_size("pages").alias("total_pages"),
                     F.posexplode("pages").alias("pos", "b"))
             .withColumn("page_number", F.col("pos") + 1))
    encoded = encoder.encode_pages(pages, "b", "tokens").drop("b", "pos")
    stage = posixpath.join(out_root, "_pages")
    store.write_once(with_page_facts(encoded, "tokens", keep_tokens=True), stage)
    staged = store.read_written(spark, stage)

    store.write_once(write_matrices(staged, out_root, ("path",)),
                     posixpath.join(out_root, "_files"))

    entry = F.struct(F.col("page_number").alias("page"),
                     F.struct("min", "max", "mean", "std").alias("stats"))
    manifests = (staged.groupBy("path", "stem", "folder", "total_pages")
                 .agg(F.min_by("rows", "page_number").alias("first_rows"),
                      F.array_sort(F.collect_list(entry)).alias("pages"))
                 .select("path", "folder", F.col("stem").alias("pdf_name"), "total_pages",
                         F.array(F.col("first_rows"), F.lit(encoder.dim)).alias("embedding_shape"),
                         F.lit(device).alias("device"), "pages"))
    store.write_once(write_manifests(manifests, out_root, "folder", "pdf_name", ("path",)),
                     posixpath.join(out_root, "_manifests"))
    skipped_path = posixpath.join(out_root, "_skipped")
    store.write_once(skipped, skipped_path)
    return manifests.drop("folder"), store.read_written(spark, skipped_path)


EXPORT_PDF_EMBEDDINGS_SQL = f"""
WITH f AS (SELECT * FROM uploads WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^[^/]*\\.pdf$')
           QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, upload_id DESC) = 1),
t AS (SELECT path, regexp_replace(regexp_extract(path, '[^/]*$'), '(.)\\.[^.]+$', '\\1') AS pdf_name,
             CASE WHEN octet_length(content) > 0 THEN TRY(decode(content)) END AS txt FROM f),
p AS (SELECT path, pdf_name, ceil(length(txt) / 2000)::INT AS total_pages,
             unnest(range(0, ceil(length(txt) / 2000)::INT)) AS i, txt FROM t WHERE txt IS NOT NULL),
m AS (SELECT path, pdf_name, total_pages, (i + 1)::INT AS page,
             list_transform(flatten({hash_tokens_sql("substr(txt, i * 2000 + 1, 2000)", EXPORT_DIM)}),
                            lambda x: x::DOUBLE) AS cells,
             4 + strlen(substr(txt, i * 2000 + 1, 2000)) % 3 AS rows FROM p),
s AS (SELECT *, list_sum(cells) / len(cells) AS mean FROM m)
SELECT path, pdf_name, total_pages, [arg_min(rows, page), {EXPORT_DIM}]::INT[] AS embedding_shape,
       'cpu' AS device,
       list({{'page': page, 'stats': {{'min': list_min(cells), 'max': list_max(cells), 'mean': mean,
              'std': sqrt(list_sum(list_transform(cells, lambda x: (x - mean) * (x - mean))) / len(cells))}}}}
            ORDER BY page) AS pages
FROM s GROUP BY path, pdf_name, total_pages"""


def export_pdf_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the inbox PDFs; return one manifest row per exported file."""
    manifests, _ = export_pdf_embeddings(read_table(spark, tables_dir, "uploads"),
                                         run_path(spark, "export_pdf_embeddings"))
    return manifests
