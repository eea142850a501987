"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, tables_dir) and returns documents; ``run`` writes
every stage's result as Parquet in the shared checkpoint folder and reads it
back for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevec.llm.benchmark_leaks import find_leaks
from pagevec.llm.language import UNKNOWN, language_of, learn_profiles
from pagevec.llm.lines import remove_repeated_lines
from pagevec.llm.mixing import mix_sources
from pagevec.llm.near_duplicates import near_duplicate_classes
from pagevec.llm.text import free_name
from pagevec.llm.turn_repair import SPACE
from pagevec.operators.common import distinct_by_key
from pagevec.session import ship_library, work_path
from pagevec.sources.tables import read_table

#: Below this score a text resembles none of the languages in the corpus.
LEAST_LANGUAGE_SCORE = 0.25


def document_key() -> Column:
    """The doc_id; for rows without one a number made from the text, from 2**62 on, so that ids come first."""
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return F.coalesce("doc_id", made)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that have no letters or resemble no language of the corpus; nulls among them."""
    ship_library(spark)
    found = free_name(docs, "language")
    scored = docs.withColumn(found, language_of(learn_profiles(docs)))
    return (scored.where((F.col(f"{found}.lang") != UNKNOWN) & (F.col(f"{found}.score") >= LEAST_LANGUAGE_SCORE))
            .drop(found))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts later copies of line runs; documents that consist of nothing else go."""
    given = free_name(docs, "given_id")
    cut = remove_repeated_lines(docs.withColumn(given, F.col("doc_id")).withColumn("doc_id", document_key()))
    n_lines, n_removed = cut.columns[-2:]
    kept = cut.where((F.col(n_removed) == 0) | (F.trim("text", F.lit(SPACE)) != ""))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col(n_removed) > 0, F.length("text").cast("long"))
                               .otherwise(F.col("n_chars")))
    return kept.withColumn("doc_id", F.col(given)).select(*[f"`{c}`" for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of every class of near-duplicates the document with the smallest doc_id stays.

    Rows without a doc_id come after those with one. Of rows equal in doc_id and
    text one stays; other texts under a doc_id that stays do, too.
    """
    known, row = free_name(docs, "copy_id"), free_name(docs, "row_key")
    keyed = docs.select(document_key().alias("doc_id"), "text")
    copies = (near_duplicate_classes(keyed).groupBy(F.col("doc_id").alias(known))
              .agg(F.max(F.col("doc_id") == F.col("component_id")).alias("kept")).where("not kept").select(known))
    once = distinct_by_key(docs.withColumn(row, F.struct(document_key(), F.md5("text"))), row).drop(row)
    return once.join(copies.hint("shuffle_hash"), document_key() == F.col(known), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or nearly so, go."""
    known = free_name(docs, "leaked_id")
    keyed = docs.select(document_key().alias("doc_id"), "text")
    leaked = find_leaks(keyed, read_table(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias(known)).distinct()
    return docs.join(leaked.hint("shuffle_hash"), document_key() == F.col(known), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and thins out documents until their sources have their target weights."""
    return mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix made from all of ``documents``."""
    docs, root = read_table(spark, tables_dir, "documents"), work_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
