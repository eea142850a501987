"""Benchmark items that leaked into documents, by SimHash and an exact check.

1. An item and a window that resemble each other share shingles at matching
   places. Shingles of all documents probe those of the items, and each hit
   tells where the item's window would start. Windows that enough hits agree on
   are cut out, a handful for a leak of any length.
2. Windows and items get 64-bit SimHash fingerprints. Fingerprints at most
   ``RADIUS`` bits apart agree in at least one of RADIUS + 1 blocks of bits, so
   an index of the items by block finds all of them.
3. What is within the radius is verified by weighted Jaccard similarity, where
   a shingle weighs as much as it occurs. Shingles are counted by grouping.

All of it is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevec.functions.tokens import let
from pagevec.operators.common import bounded_broadcast, materialize
from pagevec.sources.tables import read_table

#: Words in a shingle, and the least similarity of a leak.
WORDS, SIMILARITY = 5, 0.8
#: A pair of similarity 0.8 is some 10 of 64 bits apart, with a standard error of 3.
RADIUS = 20

#: Hits that must agree on a window, for items of at least ``LONG_ITEM`` shingles that are hardly ever repeated.
#: A similar window lacks at most a fifth of them. Each change of place within it costs four, so at
#: least seven of the others agree; half of that is asked for.
AGREEING, LONG_ITEM = 4, 20

_LANES = 0x0000000100000001


def shingles(text: str | Column) -> Column:
    """Hashes of a text's five-word runs, in order, letters folded. Fewer words are one run; null has none."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    runs = let(words, lambda w: F.when(F.size(w).between(1, WORDS - 1), F.array(F.xxhash64(w))).otherwise(F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (WORDS - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *[F.get(w, i + k) for k in range(1, WORDS)]))))
    return F.coalesce(runs, F.array().cast("array<long>"))


def simhash(hashes: Column) -> Column:
    """64 bits, each the majority of that bit in up to a billion hashes.

    Two 32-bit lanes of a long count two bits at a time.
    """
    half = F.lit((1 << 30) - 1) - F.floor(F.size(hashes) / 2)
    counts = lambda j: F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + F.shiftrightunsigned(
        h, j).bitwiseAND(F.lit(_LANES)))
    bits = [F.shiftleft(F.shiftrightunsigned(counts(j) + half * F.lit(_LANES), 30).bitwiseAND(F.lit(_LANES)), j)
            for j in range(32)]
    return reduce(Column.bitwiseOR, bits)


def bit_blocks(fingerprint: str) -> Column:
    """The fingerprint cut into RADIUS + 1 numbered blocks of bits, as one array."""
    cuts = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*[F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << b - a) - 1)) * 64 + i
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])


def weighted_similarity(windows: DataFrame, parts: DataFrame, key: list[str]) -> DataFrame:
    """Adds ``similarity`` to the keys of ``windows``: Jaccard, with shingles counted as often as they occur.

    ``windows`` has ``key``, ``item``, ``length`` and ``window``, ``parts`` how often each item has each shingle.
    """
    held = (windows.select(*key, "item", "length", F.size("window").alias("size"), F.explode("window").alias("shingle"))
            .groupBy(*key, "item", "length", "size", "shingle").agg(F.count("*").alias("here")))
    common = (held.join(parts.select("item", "shingle", "times"), ["item", "shingle"])
              .groupBy(*key, "item", "length", "size").agg(F.sum(F.least("here", "times")).alias("common")))
    return common.withColumn("similarity", F.col("common") / (F.col("size") + F.col("length") - F.col("common")))


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, similarity, start_word, n_words): each item's best window in each document.

    ``docs`` has doc_id and text, ``items`` item_id and text. An item of fewer
    than five words is found only where it is the whole text; null ids and texts
    match nothing. Rows that share a doc_id count as one document, with its best
    window, and so do rows that share an item_id. Items are broadcast only if a
    count allows it.
    """
    rarely_repeated = ((F.size("shingles") >= LONG_ITEM)
                       & (F.size(F.array_distinct("shingles")) >= 0.9 * F.size("shingles")))
    known = materialize(items.where("item_id is not null").select(
        "item_id", F.xxhash64("item_id", "text").alias("item"), shingles("text").alias("shingles"))
        .where("size(shingles) > 0").dropDuplicates(["item"])
        .select("item_id", "item", "shingles", F.size("shingles").alias("length"), simhash(F.col("shingles")).alias("item_print"),
                F.when(rarely_repeated, AGREEING).otherwise(1).alias("needed")))
    parts = materialize(known.select("item", "length", "needed", F.posexplode("shingles").alias("at", "shingle"))
                        .groupBy("item", "length", "needed", "shingle").agg(F.min("at").alias("place"), F.count("*").alias("times")))
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    version = F.xxhash64("text").alias("version")
    hits = materialize(docs.select("doc_id", version, F.posexplode(shingles("text")).alias("at", "shingle"))
                       .join(bounded_broadcast(parts.drop("times")), "shingle")
                       .groupBy("doc_id", "version", "item", "length", "needed", (F.col("at") - F.col("place")).alias("start"))
                       .agg(F.count("*").alias("agreeing")).where("agreeing >= needed")
                       .groupBy("doc_id", "version").agg(F.collect_set(F.struct("item", "length", "start")).alias("hits")))
    # Each window is cut out where its document's shingles are; only windows go on. The text may begin within the item.
    cut = let(shingles("text"), lambda all: F.transform("hits", lambda h: F.struct(
        h["item"].alias("item"), h["length"].alias("length"), F.greatest(h["start"], F.lit(0)).alias("start"),
        F.slice(all, F.greatest(h["start"], F.lit(0)) + 1, h["length"] + F.least(h["start"], F.lit(0))).alias("window"))))
    key = ["doc_id", "version", "start"]
    windows = materialize(docs.join(hits.hint("shuffle_hash"), "doc_id").where(F.xxhash64("text") == F.col("version"))
                          .select("doc_id", "version", F.inline(cut)).dropDuplicates([*key, "item"])
                          .withColumn("print", simhash(F.col("window"))))
    index = known.select("item", "item_print", F.explode(bit_blocks("item_print")).alias("block"))
    near = (windows.select(*key, "item", "print", F.explode(bit_blocks("print")).alias("block"))
            .join(bounded_broadcast(index), ["item", "block"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select(*key, "item").distinct())
    return (weighted_similarity(windows.join(near, [*key, "item"], "left_semi"), parts, key)
            .where(F.col("similarity") >= similarity).join(bounded_broadcast(known.select("item", "item_id"), cheap=True), "item")
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("start"), "size")).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("start_word"),
                    (F.col("best.size") + WORDS - 1).alias("n_words")))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``benchmark`` items that ``documents`` hold, word for word or nearly so."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
