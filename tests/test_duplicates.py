"""Near-duplicate pairs and groups: against SQL, a built chain, and recall."""

import math

import numpy as np
import pyarrow as pa
import pytest

from oracle import assert_same, duck_connection, tables_dir
from pagevec.operators import duplicates as D
from pagevec.sources.tables import PAYLOAD_TYPE, read_table

POINTS = f"point_id string, collection_name string, vector array<float>, payload {PAYLOAD_TYPE}"
SPECS = "collection_name string, vector_dimension int, distance_metric string"


def _payload(doc):
    return (doc, f"{doc}.pdf", 1, 1, "pdf", 4, 8)


def _rotated(theta, dim=8):
    v = [0.0] * dim
    v[0], v[1] = math.cos(theta), math.sin(theta)
    return v


@pytest.fixture(scope="module")
def chain(spark):
    step = math.acos(0.9995)
    rows = [
        ("p0", "c", _rotated(0.0), _payload("d0")),
        ("p1", "c", _rotated(step), _payload("d1")),
        ("p2", "c", _rotated(2 * step), _payload("d2")),
        ("p2", "c", _rotated(2 * step), _payload("d2")),   # a replayed copy
        ("p3", "c", _rotated(1.0), _payload("d3")),        # far from the rest
        ("p4", "c", [0.0] * 8, _payload("d4")),            # zero vector: not valid
        ("p5", "c", _rotated(step)[:7], _payload("d5")),   # wrong length: not valid
        ("p6", "c", _rotated(step), None),                 # no payload: not valid
        ("q0", "other", _rotated(0.0), _payload("e0")),    # other collection
    ]
    points = spark.createDataFrame(rows, POINTS)
    specs = spark.createDataFrame([("c", 8, "COSINE"), ("other", 8, "COSINE")], SPECS)
    return points, specs


def test_chain_pairs_are_exact(chain):
    points, specs = chain
    got = {(r.point_a, r.point_b) for r in D.near_duplicate_pairs(points, specs).collect()}
    assert got == {("p0", "p1"), ("p1", "p2")}


def test_chain_links_transitively(chain):
    points, specs = chain
    got = {r.point_id: (r.group_id, r.group_size)
           for r in D.duplicate_page_groups(points, specs).collect()}
    assert got == {"p0": ("p0", 3), "p1": ("p0", 3), "p2": ("p0", 3)}


def test_pairs_match_sql_at_larger_scale(spark):
    path = tables_dir("sf0.1")
    df = D.near_duplicate_pages_job(spark, path)
    assert df.count() > 0
    assert_same(df, duck_connection(path), D.NEAR_DUPLICATE_PAGES_SQL)


def test_groups_match_sql_at_larger_scale(spark):
    path = tables_dir("sf0.1")
    assert_same(D.duplicate_page_groups_job(spark, path), duck_connection(path),
                D.DUPLICATE_PAGE_GROUPS_SQL)


def test_hashed_pairs_are_true_and_recall_exact_pairs(spark):
    path = tables_dir("sf0.1")
    points = read_table(spark, path, "page_vectors")
    specs = read_table(spark, path, "collection_specs")
    exact = {(r.point_a, r.point_b) for r in D.near_duplicate_pairs(points, specs).collect()}
    approx = D.approx_near_duplicate_pairs(points, specs).collect()
    assert all(r.cosine >= 0.999 for r in approx)
    got = {(r.point_a, r.point_b) for r in approx}
    assert len(got) == len(approx)
    assert got <= exact
    assert len(got) >= 0.95 * len(exact)


def test_long_chain_is_one_component(spark):
    """A chain far longer than any fixed number of hops, a self-loop and a null end."""
    from pagevec.operators.graph import connected_components
    edges = [(i + 1, i) for i in range(200)] + [(500, 500), (None, 3)]
    got = {r.node: r.label for r in
           connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500}


def test_far_vectors_hardly_meet():
    """4,000 vectors without near pairs, 8 million pairs in all: hardly any of them share a cell."""
    vectors = np.random.default_rng(1).standard_normal((4000, 128)).astype(np.float32)
    batch = pa.record_batch({"node": pa.array(range(4000), pa.int64()), "space": pa.array([5] * 4000, pa.int64()),
                             "vector": pa.array(list(vectors), pa.list_(pa.float32()))})
    keys = np.concatenate([b.column("key").to_numpy() for b in D.grid_cells(
        math.sqrt(0.002), D.BLOCK_DIMENSIONS, D.CELL_WIDTH)(iter([batch]))])
    shared = np.unique(keys, return_counts=True)[1]
    assert len(keys) < 100 * 4000 and (shared * (shared - 1) // 2).sum() < 4000


def test_copies_are_grouped_without_pairs(spark):
    """500 pages with one vector have 124,750 pairs, none of which is needed to group them."""
    points = spark.createDataFrame([(f"p{i:03d}", "c", _rotated(0.5), _payload(f"d{i}")) for i in range(500)], POINTS)
    specs = spark.createDataFrame([("c", 8, "COSINE")], SPECS)
    _, classes = D.vector_classes(points, specs)
    assert classes.count() == 1 and D.near_classes(classes, 0.999).count() == 0
    assert {(r.group_id, r.group_size) for r in D.duplicate_page_groups(points, specs).collect()} == {("p000", 500)}
    assert D.near_duplicate_pairs(points, specs).count() == 500 * 499 // 2
