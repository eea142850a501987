"""Secret scanning with an incremental ledger of blobs.

A blob is a text under the hash of its content, so every version of every file
that ever held it is one blob. The ledger remembers which blobs were scanned
under which version of the rules, with what was found. A run scans only pairs
of blob and rules that the ledger lacks and joins findings back to all paths.
"""

from __future__ import annotations

import re
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevec.session import ship_library, work_path
from pagevec.sources.store import path_exists
from pagevec.sources.tables import read_table

#: The kinds of secrets in the order in which ties are listed: pattern, the
#: group whose length counts, and the least length.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
#: Changes whenever a rule does, so that all blobs are scanned again.
RULES_VERSION = "1"

SPANS = "array<struct<kind: string, start: long, end: long>>"
LEDGER = f"blob binary, rules string, spans {SPANS}"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in code points, the end exclusive."""
    found = [(m.start(), order, kind, m.end())
             for order, (kind, (pattern, group, least)) in enumerate(RULES.items())
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def content_address(text: str = "text") -> Column:
    """The blob that a text is stored under; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """One row per blob and rules version that was scanned."""
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], LEDGER)
    return (spark.read.schema(LEDGER).parquet(ledger)
            .groupBy("blob", "rules").agg(F.first("spans").alias("spans")))


def scan_unseen(files: DataFrame, ledger: str, rules: str = RULES_VERSION) -> None:
    """Scan the blobs of ``files`` (path, text) that the ledger lacks under ``rules``; add them to it.

    Of the rows that hold a blob only the one with the smallest path is
    scanned; one without a path only if no other row holds the blob. Rows are self-contained, so if a write is cut off, the next run
    scans what is missing.
    """
    spark = files.sparkSession
    ship_library(spark)
    addressed = files.select("path", content_address().alias("blob"))
    seen = read_ledger(spark, ledger).where(F.col("rules") == rules).select("blob")
    unseen = (addressed.groupBy("blob").agg(F.min("path").alias("first_path"))
              .join(seen, "blob", "left_anti"))

    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t or "")])

    # A path may come with several texts; the blob's address picks the right one.
    todo = files.select("path", "text").join(
        unseen.hint("shuffle_hash"),
        F.col("path").eqNullSafe(F.col("first_path")) & (F.col("blob") == content_address()))
    (todo.select("blob", F.lit(rules).alias("rules"), F.pandas_udf(scan, SPANS)("text").alias("spans"))
     .write.mode("append").parquet(ledger))


def findings_by_path(files: DataFrame, ledger: str, rules: str = RULES_VERSION) -> DataFrame:
    """(path, blob, spans) for every row of ``files``, from the ledger. Texts don't move."""
    known = read_ledger(files.sparkSession, ledger).where(F.col("rules") == rules).drop("rules")
    return files.select("path", content_address().alias("blob")).join(known, "blob", "left")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document, through a ledger of this run's own in the shared folder."""
    ledger = work_path(spark, "secrets", uuid.uuid4().hex)
    files = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    scan_unseen(files, ledger)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return (findings_by_path(files, ledger)
            .select(F.col("path").alias("doc_id"), *map(count, RULES),
                    F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
                    listed(F.col("spans")).alias("spans")))
