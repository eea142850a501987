"""Document quality by a sparse ensemble of rules.

Statistics of the whole text are taken in one pass. A random forest of
shallow trees on labelled documents proposes rules: every path from a root to
a node is a conjunction of comparisons. A lasso logistic regression keeps the
few that matter and weighs them. The fitted ensemble is compiled into one
Spark column expression, so scoring runs wherever the statistics are.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevec.llm.text import code_points, is_held_out
from pagevec.operators.common import materialize
from pagevec.session import ship_library
from pagevec.sources.tables import read_table

STATISTICS = ("log_words", "word_length", "upper_share", "digit_share", "symbol_share",
              "stop_share", "symbol_word_share", "capital_word_share", "words_per_line",
              "repeated_line_share", "distinct_word_share", "longest_word")
#: The ensemble is fitted on about this many labelled documents, chosen by hash.
TRAINING_DOCUMENTS = 20_000
TREES, DEPTH, LASSO, SEED = 12, 3, 0.002, 11
#: Documents scored at least this high count as good.
CUT = 0.3

_SYMBOLS = np.zeros(128, bool)
_SYMBOLS[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = True
_STOPS = np.zeros(128, bool)
_STOPS[[ord(c) for c in ".,;:!?"]] = True
#: Words after which the share of distinct ones is taken, piece by piece, so that it
#: doesn't fall merely because a text is long.
_PIECE = 200


def _statistics(text: str | None) -> tuple[float, ...]:
    text = text or ""
    cp = code_points(text)
    ascii_cp = cp[cp < 128]
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n, size = max(len(words), 1), max(len(cp), 1)
    pieces = [words[i:i + _PIECE] for i in range(0, len(words), _PIECE)]
    upper = int(((ascii_cp >= 65) & (ascii_cp <= 90)).sum())
    return (float(np.log1p(len(words))), sum(map(len, words)) / n, upper / size,
            int(((ascii_cp >= 48) & (ascii_cp <= 57)).sum()) / size,
            int(_SYMBOLS[ascii_cp].sum()) / size, int(_STOPS[ascii_cp].sum()) / n,
            sum(w[-1] in "#$%&*|+=~^" for w in words) / n,
            sum(w.isupper() and len(w) > 1 for w in words) / n,
            len(words) / max(len(lines), 1), 1 - len(set(lines)) / max(len(lines), 1),
            sum(len(set(p)) for p in pieces) / n, float(max(map(len, words), default=0)))


def text_statistics(text: str = "text") -> Column:
    """A struct of ``STATISTICS`` over a whole text; null counts as empty. Needs no language."""
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_statistics(t) for t in texts], columns=STATISTICS, dtype=float)

    return F.pandas_udf(measure, ", ".join(f"{s} double" for s in STATISTICS))(text)


def tree_rules(description: str) -> set[tuple[tuple[int, str, float], ...]]:
    """The rules of a tree or forest as Spark describes it in text.

    A rule is the conditions on the way from a root to a node, each
    (statistic's number, ``<=`` or ``>``, threshold).
    """
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(found[2]), found[3], float(found[4])))]
            rules.add(tuple(sorted(p[1] for p in path)))
    return rules


def _holds(rule) -> Column:
    column = F.lit(True)
    for number, side, threshold in rule:
        value = F.col(STATISTICS[number])
        column = column & (value <= threshold if side == "<=" else value > threshold)
    return column.cast("double")


def fit_rules(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS,
              lasso: float = LASSO) -> tuple[float, list[tuple[tuple, float]]]:
    """Intercept and weighted rules from rows of ``STATISTICS`` and ``label`` (0 or 1).

    Rows with another label teach nothing. With labels of one kind only, or
    none, there are no rules, and the intercept gives that share of good ones.
    """
    known = labelled.select(*STATISTICS, F.col("label").cast("double").alias("label")).where("label in (0, 1)")
    share = max_documents / max(known.count(), 1)
    chosen = F.pmod(F.xxhash64(*STATISTICS), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    rows = materialize(VectorAssembler(inputCols=list(STATISTICS), outputCol="features")
                       .transform(known.where(chosen)))
    good, total = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if good in (0, total):
        return float(np.log((good + 0.5) / (total - good + 0.5))), []
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(rows)
    rules = sorted(tree_rules(forest.toDebugString))
    fired = rows.select("label", F.array(*map(_holds, rules)).alias("rules"))
    fired = materialize(fired.select("label", *[F.get("rules", i).alias(f"r{i}") for i in range(len(rules))]))
    fired = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(fired)
    model = LogisticRegression(elasticNetParam=1.0, regParam=lasso, maxIter=100).fit(fired)
    return float(model.intercept), [(r, float(w)) for r, w in zip(rules, model.coefficients) if w]


def rule_score(intercept: float, rules: list[tuple[tuple, float]]) -> Column:
    """The ensemble as a column over ``STATISTICS``: the chance, 0 to 1, of a good document."""
    total = F.lit(intercept)
    for rule, weight in rules:
        total = total + _holds(rule) * weight
    return 1 / (1 + F.exp(-total))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, by rules learned from ``labels`` of four fifths of ``documents``.

    The texts are read once; the join with the labels and the fit use the statistics.
    """
    ship_library(spark)
    docs = read_table(spark, tables_dir, "documents")
    measured = materialize(docs.select("doc_id", text_statistics().alias("s")).select("doc_id", "s.*"))
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("label"))
    held_out = is_held_out("doc_id")
    model = fit_rules(measured.where(~held_out).join(labels, "doc_id"))
    return (measured.select("doc_id", held_out.alias("held_out"), rule_score(*model).alias("score"))
            .withColumn("predicted", (F.col("score") >= CUT).cast("int")))
