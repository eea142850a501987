"""Hard negatives against plain Python, over blocks of any size."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagevec.llm import hard_negatives
from pagevec.llm.hard_negatives import exact_products, mine_hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, vector string, score int"
NAN, INF = float("nan"), float("inf")


def vectors(n, seed=3, dim=6):
    """Few distinct vectors, so that many scores are equal."""
    rng = random.Random(seed)
    kinds = [[rng.uniform(-0.2, 1) for _ in range(dim)] for _ in range(n // 4)]
    return [(i, rng.choice(kinds), rng.randrange(3)) for i in range(n)]


def by_hand(rows, every=10):
    whole = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v, _ in rows}
    label, want = {i: kind for i, _, kind in rows}, set()
    for a in (i for i in whole if i % every == 0):
        score = {i: sum(x * y for x, y in zip(whole[a], whole[i])) for i in whole}
        order = sorted(whole, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and label[i] == label[a]][:5]:
            near = [i for i in order if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near[:5])}
    return want


def mined(spark, rows):
    df = spark.createDataFrame([(*r, "taken", 1) for r in rows], VECTORS)
    return [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]


@pytest.mark.parametrize("block", [8192, 16])
def test_matches_plain_python(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", max(4, block // 8))
    rows = vectors(120)
    odd = [(None, [0.5] * 6, 1), (200, None, 1), (210, [0.5] * 6, None), (220, [0.5, None, 0.0, 0.0, 0.0, 0.0], 1),
           (230, [NAN] * 6, 1), (240, [INF] * 6, 1), (250, [], 1), (260, [1e30] * 6, 1), (270, [0.5] * 3, 1)]
    got = mined(spark, rows + rows[:30] + odd)
    assert len(got) == len(set(got)) and set(got) == by_hand(rows)


def test_no_rows_and_no_anchors(spark):
    assert mined(spark, []) == [] and mined(spark, [(1, [1.0], 0), (2, [1.0], 1)]) == []


@pytest.mark.parametrize("largest", [1, 200, 5000, 1 << 25])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-largest, largest, (n, 64)) for n in (7, 11))
    assert exact_products(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]
