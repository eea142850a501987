"""Hard negatives for contrastive training, by packed exact products.

For each anchor the nearest rows of its own label are positives. A hard
negative is a row of another label that is nearly as near as a positive, but no
nearer. Components are rounded to integers, so scores are exact and ties are real.

Anchors and rows are dealt out in blocks, and each pair of blocks is scored by
itself. There, the components of several candidates, made non-negative by a bias,
lie in separate fields of one wide integer. One product with an anchor's component
serves them all, and the fields of the sum are the candidates' scores.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagevec.operators.common import materialize
from pagevec.operators.ranking import best_rows
from pagevec.session import ship_library

#: Components are multiplied by this and rounded down.
SCALE = 256
POSITIVES, NEGATIVES = 5, 5
#: A negative has at least this share of the positive's score.
LEAST_PERCENT = 80
#: Anchors and rows of a pair of blocks, and anchors scored at a time.
ANCHOR_ROWS, BLOCK_ROWS, SLICE_ROWS = 8192, 8192, 128
#: Bits of an integer that a double holds exactly, so that the fast matrix product serves.
WIDE_BITS = 53
#: Scores stay below this, so that a hundred times a score fits into a long.
LARGEST_SCORE = 1 << 56

_NONE = np.iinfo(np.int64).min


def exact_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every row; both hold integers."""
    low_a, low_r = anchors.min(), rows.min()
    a, r = anchors - low_a, rows - low_r
    bits = max(1, (int(a.max()) * int(r.max()) * a.shape[1]).bit_length())
    fields = WIDE_BITS // bits
    if not fields:
        return anchors @ rows.T
    padded = np.zeros((-len(r) % fields + len(r), r.shape[1]), np.int64)
    padded[:len(r)] = r
    shifts = bits * np.arange(fields)
    wide = (padded.reshape(-1, fields, r.shape[1]) << shifts[:, None]).sum(axis=1)
    sums = (a.astype(np.float64) @ wide.T.astype(np.float64)).astype(np.int64)
    scores = (sums[:, :, None] >> shifts & (1 << bits) - 1).reshape(len(a), -1)[:, :len(r)]
    return scores + low_r * anchors.sum(axis=1)[:, None] + low_a * r.sum(axis=1)


def _best(scores: np.ndarray, allowed: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) of each query's ``limit`` highest allowed scores; of equal ones the lower row comes first."""
    scores = np.where(allowed, scores, _NONE)
    least = np.full(len(scores), _NONE) if scores.shape[1] <= limit else np.partition(scores, -limit, axis=1)[:, -limit]
    query, row = np.nonzero((scores >= least[:, None]) & allowed)
    kept = best_rows(query, row, scores[query, row], limit)
    return query[kept], row[kept]


def _vectors(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().values.to_numpy().reshape(len(rows), -1).astype(np.int64)


def _found(rows: pa.Table, scores: np.ndarray, **columns: np.ndarray) -> pa.Table:
    return pa.table({**columns, "row_id": rows["vec_id"].to_numpy(), "score": scores})


def _positives(limit: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Function over a block of anchors and one of rows: each anchor's best rows of its label."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("vec_id"), []
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for at in range(0, len(anchors) if len(rows) else 0, SLICE_ROWS):
            some = anchors.slice(at, SLICE_ROWS)
            own, label = some["anchor_id"].to_numpy(), some["label"].to_numpy()
            scores = exact_products(_vectors(some), _vectors(rows))
            i, j = _best(scores, (labels == label[:, None]) & (ids != own[:, None]), limit)
            found.append(_found(rows.take(j), scores[i, j], anchor_id=own[i]))
        return pa.concat_tables(found) if found else _found(rows.slice(0, 0), np.zeros(0, np.int64),
                                                            anchor_id=np.zeros(0, np.int64))
    return run


def _negatives(limit: int, least_percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Function over a block of anchors with a positive each and one of rows: the best rows of other
    labels within the positive's range."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, anchors, found = rows.sort_by("vec_id"), anchors.sort_by("anchor_id"), []
        labels, empty = rows["label"].to_numpy(), np.zeros(0, np.int64)
        for at in range(0, len(anchors) if len(rows) else 0, SLICE_ROWS):
            some = anchors.slice(at, SLICE_ROWS)
            own, positive, most = (some[c].to_numpy() for c in ("anchor_id", "positive_id", "positive_score"))
            _, first, pair = np.unique(own, return_index=True, return_inverse=True)
            scores = exact_products(_vectors(some.take(first)), _vectors(rows))[pair]
            near = (least_percent * most[:, None] <= 100 * scores) & (scores <= most[:, None])
            i, j = _best(scores, near & (labels != some["label"].to_numpy()[:, None]), limit)
            found.append(_found(rows.take(j), scores[i, j], anchor_id=own[i], positive_id=positive[i],
                                positive_score=most[i]))
        return pa.concat_tables(found) if found else _found(rows.slice(0, 0), empty, anchor_id=empty,
                                                            positive_id=empty, positive_score=empty)
    return run


def _in_blocks(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], run: Callable, schema: str) -> DataFrame:
    """``run`` on every pair of a block of anchors and a block of rows of the same dimension."""
    blocks = [max(1, -(-n // most)) for n, most in zip(sizes, (ANCHOR_ROWS, BLOCK_ROWS))]
    own = [F.pmod(F.xxhash64(key), F.lit(n)) for key, n in zip(("anchor_id", "vec_id"), blocks)]
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in blocks]
    key = ["dim", "a", "b"]
    return (anchors.withColumn("a", own[0]).withColumn("b", every[1]).groupBy(*key)
            .cogroup(rows.withColumn("b", own[1]).withColumn("a", every[0]).groupBy(*key))
            .applyInArrow(run, schema))


def _ranked(found: DataFrame, key: list[str], limit: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector, dim) of the rows that take part, with integer components."""
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    small = F.forall("vector", lambda v: v.cast("double") * v * F.size("vector") < float(LARGEST_SCORE))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .where(F.size("embedding") > 0)
            .select(F.col("vec_id").cast("long").alias("vec_id"), "label", whole.alias("vector")).where(small)
            .groupBy("vec_id").agg(F.min(F.struct("label", F.col("vector").cast("array<int>").alias("vector"))).alias("row"))
            .select("vec_id", "row.*", F.size("row.vector").alias("dim")))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
                        scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and an integer label; ``is_anchor`` is a
    condition on vec_id. Higher scores come first, ties by smaller vec_id. For
    each of an anchor's best rows of the same label, the best rows of other
    labels whose score is at most the positive's and at least ``least_percent``
    of it, ranked from 1.

    Rows without a vec_id or label take no part, nor do vectors that are null,
    empty, hold null or non-finite components, or are so large that scores
    reach 2**56. Vectors of different lengths aren't compared. Of rows that
    repeat a vec_id, the one with the least label, then vector, counts. Without
    anchors or candidates the result is empty. Other columns are ignored.

    Every anchor is compared with every row, twice. Blocks are cut by a hash of
    vec_id, so a label or a vector that a third of all rows share is spread.
    """
    ship_library(vectors.sparkSession)
    rows = materialize(quantised(vectors, scale))
    anchors = rows.where(is_anchor).toDF("anchor_id", *rows.columns[1:])  # columns of its own, to meet ``rows`` again
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    nearest = _in_blocks(anchors, rows, (n_anchors, n_rows), _positives(positives),
                         "anchor_id long, row_id long, score long")
    pairs = materialize(_ranked(nearest, ["anchor_id"], positives)
                        .select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")))
    near = _in_blocks(anchors.join(pairs, "anchor_id"), rows, (n_anchors, n_rows), _negatives(negatives, least_percent),
                      "anchor_id long, positive_id long, positive_score long, row_id long, score long")
    return (_ranked(near, ["anchor_id", "positive_id"], negatives)
            .select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
