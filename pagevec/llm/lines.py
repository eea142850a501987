"""Repeated runs of lines, by prefix doubling over the line sequences of all documents.

Every document is a sequence of line ids, and every line starts a suffix. The
rank of a suffix over 2n lines comes from the ranks over n lines at its start and
n lines on. A rank is named by the first position that has it, so the suffixes of
one rank are an interval of the suffix array whose common prefix has at least that
many lines. Lines and runs that occur once leave at once.

A repeated run counts by its words. So every line is the start and the end of one
shortest run that counts, and a repeated run that counts is the union of such
shortest runs inside it. Two ranks, at its start and at its end, tell whether one
of them has occurred before, whatever its number of lines. Together the later copies
make up the maximal repeated runs.

Ranks are grouped with partial aggregation, and a line that a third of all
documents hold is joined in splits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagevec.functions.tokens import let
from pagevec.llm.text import free_name, word_count
from pagevec.operators.common import materialize
from pagevec.session import ship_library
from pagevec.sources.tables import read_table

#: Later copies of a run go if it has this many words, or this many lines with at least ``FEW_WORDS`` words.
#: Closing braces, blank lines and short idioms of code are repeated everywhere and stay.
MIN_WORDS, MIN_LINES, FEW_WORDS = 50, 3, 20

_PLACE = ["doc_id", "version", "line"]


def _version(text: str = "text") -> Column:
    """Tells apart the texts of rows that share a doc_id."""
    return F.xxhash64(text)


def _named(keyed: DataFrame, key: list[str]) -> DataFrame:
    """Ranks positions by ``key``: each gets the first position with its key; lone ones leave."""
    firsts = (keyed.groupBy(*key).agg(F.min(F.struct(*_PLACE)).alias("rank"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    return keyed.join(firsts, key).drop(*key)


def _at(ranks: DataFrame, name: str, line: Column) -> DataFrame:
    """The ranks under another name, by the line that ``line`` makes of theirs."""
    return ranks.select("doc_id", "version", line.alias("line"), F.col("rank").alias(name))


def shortest_runs(words: np.ndarray, lines: np.ndarray, min_lines: int, min_words: int,
                  few_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, length) of the shortest runs that count, from each line on and up to each line.

    ``lines`` are the numbers of the lines, in order, and ``words`` their words; a run has no gaps.
    """
    n, total = len(lines), np.concatenate([[0], np.cumsum(words)])
    at = np.arange(n)
    new = np.concatenate([[True], np.diff(lines) != 1])
    block = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    after = np.append(first[1:], n)
    end = np.minimum(np.searchsorted(total, total[:-1] + min_words),
                     np.maximum(at + min_lines, np.searchsorted(total, total[:-1] + few_words)))
    end = np.maximum(end, at + 1)
    start = np.maximum(np.searchsorted(total, total[1:] - min_words, "right") - 1,
                       np.minimum(at + 1 - min_lines, np.searchsorted(total, total[1:] - few_words, "right") - 1))
    start = np.minimum(start, at)
    ahead, back = end <= after[block], start >= first[block]
    runs = np.unique(np.concatenate([np.stack([at[ahead], end[ahead]]), np.stack([start[back], at[back] + 1])], axis=1), axis=1)
    return lines[runs[0]], runs[1] - runs[0]


def _runs(ranks: DataFrame, min_lines: int, min_words: int, few_words: int) -> DataFrame:
    """(doc_id, version, line, length): the shortest runs that count, among lines that occur more than once."""
    held = ranks.groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(F.struct("line", "line_words"))).alias("lines"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, lines = batch["lines"].offsets.to_numpy() - batch["lines"].offsets[0].as_py(), batch["lines"].flatten()
            at, words = (lines.field(i).to_numpy() for i in range(2))
            found = [shortest_runs(words[a:b], at[a:b], min_lines, min_words, few_words) for a, b in zip(ends, ends[1:])]
            row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            line, length = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((), ())))
            ids = batch.select(["doc_id", "version"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*ids.columns, pa.array(line, pa.int32()), pa.array(length, pa.int32())],
                                             names=[*ids.schema.names, "line", "length"])

    ids = StructType([held.schema["doc_id"], held.schema["version"]])
    return held.mapInArrow(run, ids.add("line", "integer").add("length", "integer"))


def _lines(docs: DataFrame) -> DataFrame:
    """A row for every line of every document: its place, hash and number of words.

    Rows equal in doc_id and text are one document. They are merged while a line
    is still two numbers in an array, so texts don't move.
    """
    facts = F.transform(F.split("text", "\n"),
                        lambda x: F.struct(F.xxhash64(x).alias("id"), word_count(x).alias("line_words")))
    return (docs.where("doc_id is not null and text is not null")
            .select("doc_id", _version().alias("version"), facts.alias("facts"))
            .dropDuplicates(["doc_id", "version"])
            .select("doc_id", "version", F.posexplode("facts").alias("line", "fact"))
            .select(*_PLACE, "fact.*"))


def repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS,
                   few_words: int = FEW_WORDS) -> DataFrame:
    """(doc_id, version, repeated): the lines of each text that lie in a run that occurs earlier.

    A run has ``min_words`` words, or ``min_lines`` lines with at least ``few_words``.
    Earlier means in a smaller doc_id, or further up in the same text.
    """
    ranks, found = materialize(_named(_lines(docs), ["id"])), []
    runs = materialize(_runs(ranks, min_lines, min_words, few_words))
    longest, size = runs.agg(F.max("length")).first()[0] or 0, 1
    while size <= longest:
        # Runs of ``size`` lines or more, but less than twice as many: two ranks cover them.
        whole = (runs.where(F.col("length").between(size, 2 * size - 1)).join(_at(ranks, "head", F.col("line")), _PLACE)
                 .withColumn("end", F.col("line") + F.col("length") - size)
                 .join(_at(ranks, "tail", F.col("line")).withColumnRenamed("line", "end"), ["doc_id", "version", "end"]))
        copies = _named(whole.select(*_PLACE, "length", "head", "tail", F.col("length").alias("lines")), ["head", "tail", "length"])
        found.append(copies.where(F.struct(*_PLACE) > F.col("rank"))
                     .select("doc_id", "version", F.explode(F.sequence("line", F.col("line") + F.col("lines") - 1)).alias("line")))
        if 2 * size <= longest:
            both = _at(ranks, "head", F.col("line")).join(_at(ranks, "tail", F.col("line") - size), _PLACE)
            ranks = materialize(_named(both, ["head", "tail"]))
        size *= 2
    none = ranks.select(*_PLACE).limit(0)
    return reduce(DataFrame.unionAll, found, none).groupBy("doc_id", "version").agg(F.collect_set("line").alias("repeated"))


def _without_lines(text: Column, gone: Column) -> Column:
    """The text without the lines whose numbers are in ``gone``."""
    return let(F.split(text, "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)), "\n"))


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS,
                          few_words: int = FEW_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from ``text``.

    A run counts from ``min_words`` words on, or from ``min_lines`` lines on if
    they have ``few_words`` words together.

    Needs ``doc_id`` and ``text``; all other columns stay. Adds ``n_lines`` and
    ``n_removed`` (under a free name if taken). Rows equal in doc_id and text
    are one document and don't cut each other. Null texts have no lines, and
    rows without a doc_id are left alone. A text may lose all of its lines and
    is then empty.
    """
    ship_library(docs.sparkSession)

    found = repeated_lines(docs.select("doc_id", "text"), min_lines, min_words, few_words)
    known, version, gone = (free_name(docs, c) for c in ("cut_doc", "cut_version", "cut_lines"))
    found = found.select(F.col("doc_id").alias(known), F.col("version").alias(version), F.col("repeated").alias(gone))
    joined = docs.join(found.hint("shuffle_hash"),
                       (docs["doc_id"] == found[known]) & (_version() == found[version]), "left")
    text = F.when(F.col(gone).isNull(), docs["text"]).otherwise(_without_lines(docs["text"], F.col(gone)))
    n_lines, n_removed = F.array_size(F.split(docs["text"], "\n")), F.array_size(gone)
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns],
                         *[F.coalesce(n, F.lit(0)).cast("long").alias(free_name(docs, c))
                           for n, c in ((n_lines, "n_lines"), (n_removed, "n_removed"))])


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of 50 words, or of three lines with 20 words, that occur earlier in ``documents``."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
