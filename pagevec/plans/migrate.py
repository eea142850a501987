"""Moving to a new encoder: a collection of its pages only, with complete documents."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevec.functions import ids
from pagevec.functions import tokens as tk
from pagevec.operators.common import materialize
from pagevec.operators.vectors import VALID_MATRIX_SQL
from pagevec.session import run_path
from pagevec.sources import store
from pagevec.sources.tables import read_table

NEW_ENCODER = "pagevlm-1.3"


def migration_report(pages: DataFrame, encoder: str = NEW_ENCODER) -> DataFrame:
    """Per document, whoever encoded it: its pages that ``encoder`` still has to encode, and the rows that supply the others.

    The latest usable row of a page supplies it, of equally late ones that with
    the highest page_id. A document is ``migrated`` if it has at least one page and
    none is missing; only then ``page_ids`` names its rows, in page order. Matrices
    are judged where they are read; only ids, times and page numbers are shuffled.
    """
    usable = (F.col("encoder_id") == encoder) & tk.is_valid_matrix("tokens")
    by_page = (pages.select("document_id", "page_number", "total_pages",
                            F.when(usable, F.struct("written_at", "page_id")).alias("row"))
               .groupBy("document_id", "page_number").agg(F.max("total_pages").alias("total_pages"), F.max("row").alias("row")))
    supplied = F.when(F.col("row").isNotNull(), F.struct("page_number", "row.page_id"))
    documents = by_page.groupBy("document_id").agg(F.max("total_pages").alias("total_pages"),
                                                   F.array_sort(F.collect_list(supplied)).alias("supplied"))
    every = F.when(F.col("total_pages") >= 1, F.sequence(F.lit(1), "total_pages")).otherwise(F.array().cast("array<int>"))
    missing = F.array_except(every, F.transform("supplied", lambda s: s["page_number"]))
    within = F.filter("supplied", lambda s: s["page_number"].between(1, F.col("total_pages")))
    migrated = (F.col("total_pages") >= 1) & (F.size("missing") == 0)
    return (documents.withColumn("missing", missing).withColumn("migrated", F.coalesce(migrated, F.lit(False)))
            .select("document_id", "total_pages", "migrated", "missing",
                    F.when(F.col("migrated"), F.transform(within, lambda s: s["page_id"])).alias("page_ids")))


def migrate_encoder(pages: DataFrame, collection_path: str, encoder: str = NEW_ENCODER) -> DataFrame:
    """Write the migrated documents as a new collection, named by its folder, and return the report.

    Other collections are left alone. A second run into the same folder adds nothing.
    """
    report = materialize(migration_report(pages, encoder))
    chosen = report.where("migrated").select("document_id", F.col("total_pages").alias("pages"),
                                             F.explode("page_ids").alias("page_id"))
    pooled = (pages.where(F.col("encoder_id") == encoder)
              .select("page_id", "filename", "page_number", "file_type", tk.token_count("tokens").alias("tokens_per_page"),
                      tk.row_length("tokens").alias("embedding_dimension"),
                      tk.to_float_array(tk.column_mean("tokens")).alias("vector")))
    payload = F.struct("document_id", "filename", "page_number", F.col("pages").alias("total_pages"), "file_type",
                       "tokens_per_page", "embedding_dimension")
    points = pooled.join(chosen, "page_id").select(
        ids.uuid_text(F.lit("migrated"), F.lit(encoder), F.col("page_id")).alias("point_id"),
        F.lit(posixpath.basename(collection_path)).alias("collection_name"), "vector", payload.alias("payload"))
    store.append_batch(points, collection_path, encoder)
    return report


MIGRATE_ENCODER_SQL = f"""
WITH d AS (SELECT document_id, max(total_pages) AS total_pages FROM page_tokens GROUP BY 1),
u AS (SELECT document_id, page_number, page_id FROM page_tokens
      WHERE encoder_id = '{NEW_ENCODER}' AND {VALID_MATRIX_SQL}
      QUALIFY row_number() OVER (PARTITION BY document_id, page_number ORDER BY written_at DESC, page_id DESC) = 1),
s AS (SELECT d.document_id, d.total_pages, list(u.page_number) AS found, list(u.page_id ORDER BY u.page_number) AS page_ids
      FROM d LEFT JOIN u ON u.document_id = d.document_id AND u.page_number BETWEEN 1 AND d.total_pages GROUP BY ALL),
m AS (SELECT *, list_filter(range(1, total_pages + 1), lambda p: NOT COALESCE(list_contains(found, p), false)) AS missing FROM s)
SELECT document_id, total_pages, total_pages >= 1 AND len(missing) = 0 AS migrated, missing,
       CASE WHEN total_pages >= 1 AND len(missing) = 0 THEN page_ids END AS page_ids FROM m"""


def migrate_encoder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a collection from the new encoder's pages, and list what is missing. Reads ``page_tokens``."""
    return migrate_encoder(read_table(spark, tables_dir, "page_tokens"),
                           store.collection_url(run_path(spark, "migrate_encoder"), "pages-next"))
