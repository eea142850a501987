"""Language identification by rank-order n-gram profiles.

A language's profile is the ranking of its most frequent n-grams of letters,
one to three long, with word ends marked. A document is ranked the same way
and gets the language whose profile is nearest by out-of-place distance: the
sum over its n-grams of how far their ranks differ, or of the profile's length
for those that the profile lacks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagevec.llm.text import is_held_out, letters
from pagevec.session import ship_library
from pagevec.sources.tables import read_table

#: N-grams kept per language and per document.
PROFILE_SIZE = 300
#: A profile is learned from about this many documents of its language, chosen by hash.
TRAINING_DOCUMENTS = 20_000
#: Characters counted at a time, so that long texts and large batches need no more memory; each takes about 100 bytes.
PIECE = 1 << 18
UNKNOWN = "und"


def letter_parts(texts: Iterable[str], size: int) -> Iterator[np.ndarray]:
    """The ``letters`` of all texts, each ended by a 1, in parts of less than twice ``size``."""
    held, room = [], size
    for text in texts:
        text = text.lower() + "\n"
        for at in range(0, len(text), size):
            held.append(text[at:at + size])
            room -= len(held[-1])
            if room <= 0:
                yield letters("".join(held))
                held, room = [], size
    if held:
        yield letters("".join(held))


def count_ngrams(texts: Iterable[str], piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of the texts, as sorted numbers, and their counts."""
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    last = np.ones(1, np.int64)  # what the part before ended with, so that no n-gram is lost between parts
    for part in letter_parts(texts, piece):
        c = np.concatenate([last, part])
        c = c[np.concatenate([[True], (c[1:] != 1) | (c[:-1] != 1)])]  # one 1 between two words
        one, two = c[len(last):], c[len(last) - 1:-1] << 21 | c[len(last):]
        three = (c[:-2] << 42 | c[1:-1] << 21 | c[2:])[c[1:-1] != 1]
        g, n = np.unique(np.concatenate([one[one != 1], two, three]), return_counts=True)
        if len(grams):
            g, where = np.unique(np.concatenate([grams, g]), return_inverse=True)
            n = np.bincount(where, np.concatenate([counts, n])).astype(np.int64)
        grams, counts, last = g, n, c[-2:]
    return grams, counts


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE,
                   max_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(lang, gram, rank) from rows with ``text`` and ``lang``; null ones teach nothing.

    About ``max_documents`` rows of each language are used, chosen by the
    text's hash, and all rows of a language that has no more; their whole texts
    count. The result has at most ``size`` rows per language.
    """
    ship_library(docs.sparkSession)
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    shares = labelled.groupBy("lang").agg((F.lit(max_documents) / F.count("*")).alias("share"))
    sample = (labelled.join(F.broadcast(shares), "lang")
              .where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("text", "lang"))

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, counts = count_ngrams(texts)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    ranked = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return (sample.mapInPandas(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", ranked - 1).where(F.col("rank") < size).drop("n"))


def language_of(profiles: DataFrame, text: str = "text", size: int = PROFILE_SIZE) -> Column:
    """A column struct<lang, score> for a text column.

    The score is 1 for a text ranked just like the profile and 0 for one that
    shares no n-gram with it. Null texts, texts without letters, and all texts
    where no profile was learned get ``und`` and 0. Ties go to the first
    language by name. The profiles, ``size`` n-grams for each language, are
    what every task gets.
    """
    table = profiles.toPandas()
    langs = sorted(table["lang"].unique())
    grams = np.sort(table["gram"].unique())
    ranks = np.full((len(langs), len(grams) + 1), -1, np.int64)
    ranks[np.searchsorted(langs, table["lang"]), np.searchsorted(grams, table["gram"])] = table["rank"]

    def nearest(value: str | None) -> tuple[str, float]:
        found, counts = count_ngrams([value or ""])
        found = found[np.argsort(-counts, kind="stable")[:size]]
        if not len(found) or not langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(grams, found)
        at[grams[np.minimum(at, len(grams) - 1)] != found] = len(grams)
        known = ranks[:, at]
        apart = np.where(known < 0, size, np.abs(known - np.arange(len(found)))).sum(axis=1)
        best = int(np.argmin(apart))
        return langs[best], 1.0 - float(apart[best]) / (size * len(found))

    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    return F.pandas_udf(identify, "lang string, score double")(text)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from four fifths of ``documents``."""
    ship_library(spark)
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", is_held_out("doc_id"))
    found = language_of(learn_profiles(docs.where(~F.col("held_out"))))
    return (docs.select("doc_id", "held_out", found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
