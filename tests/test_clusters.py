"""Groups of documents: none empty, and documents are with the centre most like them."""

import math
import random

import numpy as np
import pytest

from oracle import tables_dir
from pagevec.functions import tokens as tk
from pagevec.operators import clusters, vectors
from pagevec.sources.tables import read_table

DOCS = "document_id string, unit array<double>"


def check(rows, unit, groups, misplaced=0.01):
    """The stated bounds, from the grouping itself."""
    assert sorted(r.document_id for r in rows) == sorted(unit)
    members = {}
    for r in rows:
        members.setdefault(r.group_id, []).append(r.document_id)
    assert len(members) == min(groups, len(unit))
    order, means = list(members), np.array([np.mean([unit[d] for d in m], axis=0) for m in members.values()])
    means /= np.linalg.norm(means, axis=1, keepdims=True)
    wrong = 0
    for r in rows:
        scores = means @ np.array(unit[r.document_id])
        own = scores[order.index(r.group_id)]
        assert r.similarity == pytest.approx(own, abs=1e-9)
        wrong += scores.max() - own > 1e-6
    assert wrong <= misplaced * len(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_given_documents(spark, scale):
    points, specs = (read_table(spark, tables_dir(scale), t) for t in ("page_vectors", "collection_specs"))
    docs = vectors.document_vectors(points.where("collection_name = 'pages-main'"), specs)
    unit = {r.document_id: r.unit for r in docs.select("document_id", tk.unit("vector").alias("unit")).collect() if r.unit}
    check(clusters.cluster_documents(points, specs).collect(), unit, 32)


@pytest.mark.parametrize("n, kinds", [(0, 1), (1, 1), (5, 5), (9, 1), (40, 3), (60, 60)])
def test_few_and_equal_documents(spark, n, kinds):
    rng = random.Random(n)
    angles = [rng.uniform(0, 2 * math.pi) for _ in range(kinds)]
    unit = {f"d{i}": [math.cos(a), math.sin(a)] for i in range(n) for a in [angles[i % kinds]]}
    rows = clusters.cluster_vectors(spark.createDataFrame(list(unit.items()), DOCS), groups=8).collect()
    assert not n and not rows or n and not check(rows, unit, 8)
