"""Near-duplicate pages: exact pairs, connected groups, and a hashed variant.

Exact pairs without comparing all pairs. Points with equal vectors form one
class, and only classes are compared. For unit vectors, cosine at least ``t``
means a distance of at most ``eps = sqrt(2 - 2t)``. The space is turned at random
and its dimensions are dealt into blocks; in one of ``m`` blocks at least, two near
points are no further apart than ``eps / sqrt(m)``. Each block has a grid. A point
is listed in its home cell and in those below it that a point so near could have as
its home; a near pair then meets in the cell whose coordinates are the element-wise
minimum of the two home cells. Unlike a single projection, a cell of many dimensions
holds hardly any points that aren't near, so the work grows with the points and the
pairs found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevec.functions import tokens as tk
from pagevec.operators.common import distinct_points, materialize
from pagevec.operators.graph import connected_components
from pagevec.operators.vectors import valid_points
from pagevec.session import ship_library
from pagevec.sources.tables import read_table

THRESHOLD = 0.999
BLOCK_DIMENSIONS = 16
CELL_WIDTH = 8.0  # grid cell width as a multiple of the reach in a block
SLACK = 1e-7      # rounding margin on the eps test
SEED = 20240917
SLICE_ROWS = 4096  # vectors placed on the grid at once
EXPAND_PARTS = 16  # tasks that share the pairs of one class


_DIRECTIONS: dict[tuple, np.ndarray] = {}


def directions(dim: int, count: int, seed: int = SEED, unit: bool = True) -> np.ndarray:
    """``count`` fixed pseudo-random directions in ``dim`` dimensions.

    Generated from the seed wherever they are needed (driver or executor),
    so no table of directions is shipped; cached per Python worker.
    """
    key = (dim, count, seed, unit)
    if key not in _DIRECTIONS:
        g = np.random.default_rng(seed + dim).standard_normal((count, dim))
        if unit:
            g /= np.linalg.norm(g, axis=1, keepdims=True)
        _DIRECTIONS[key] = g
    return _DIRECTIONS[key]


def _unit_rows(batch: pa.RecordBatch):
    """The batch's vectors as unit rows, grouped by length: {dim: (row idx, U)}."""
    vec = batch.column("vector")
    offsets = vec.offsets.to_numpy()
    values = vec.values.to_numpy(zero_copy_only=False).astype(np.float64)
    dims = np.diff(offsets)
    groups = {}
    for d in np.unique(dims):
        idx = np.nonzero(dims == d)[0]
        m = values[offsets[idx][:, None] + np.arange(d)[None, :]]
        groups[int(d)] = (idx, m / np.linalg.norm(m, axis=1, keepdims=True))
    return groups


def _with_columns(batch: pa.RecordBatch, extra: dict[str, pa.Array]) -> pa.RecordBatch:
    names = batch.schema.names + list(extra)
    return pa.RecordBatch.from_arrays(batch.columns + list(extra.values()), names=names)


def block_grid(dim: int, eps: float, block_dimensions: int, width: float, seed: int = SEED):
    """The turned space of ``dim`` dimensions: (rotation, [(dimensions, reach, shift, factors) per block]).

    A cell's key is the sum of its coordinates times random ``factors``, in 64 bits. Two
    cells with the same key by chance only cost a comparison.
    """
    rng = np.random.default_rng(seed + dim)
    rotation = np.linalg.qr(rng.standard_normal((dim, dim)))[0]
    blocks = np.array_split(np.arange(dim), max(1, dim // block_dimensions))
    reach = eps / math.sqrt(len(blocks))
    return rotation, [(b, reach, rng.random(len(b)) * width * reach, rng.integers(-2**63, 2**63 - 1, len(b) + 1))
                      for b in blocks]


def block_cells(p: np.ndarray, reach: float, width: float, factors: np.ndarray):
    """(row, key) of every cell that the points visit, and each point's home key."""
    cell = np.floor(p / (width * reach))
    above = np.maximum(p - cell * width * reach, 0.0) ** 2
    home = cell.astype(np.int64) @ factors[:-1] + factors[-1]
    row, key, left = np.arange(len(p)), home, np.full(len(p), reach * reach)
    for j in range(p.shape[1]):
        # A near point in the cell below is at least as far away as the edge between them.
        rest = left - above[row, j]
        lower = rest >= 0
        row, key, left = (np.concatenate(x) for x in ((row, row[lower]), (key, key[lower] - factors[j]),
                                                       (left, rest[lower])))
    return row, key, home


def grid_cells(eps: float, block_dimensions: int, width: float):
    """Arrow-batch function: (node, home, key) for every cell that a class's vector visits."""
    grids: dict[int, tuple] = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(s, SLICE_ROWS) for s in range(0, len(whole), SLICE_ROWS)):
                nodes, space = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("node", "space"))
                for d, (idx, u) in _unit_rows(batch).items():
                    if d not in grids:
                        grids[d] = block_grid(d, eps, block_dimensions, width)
                    rotation, blocks = grids[d]
                    turned, first = u @ rotation, None
                    for dims, reach, shift, factors in blocks:
                        row, key, home = block_cells(turned[:, dims] + shift, reach, width, factors)
                        first = home + space[idx] if first is None else first
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(nodes[idx][row]), pa.array(first[row]), pa.array(key + space[idx][row])],
                            names=["node", "home", "key"])
    return run


def band_keys(bands: int, band_bits: int, seed: int = SEED + 1):
    """Arrow-batch function: each point's SimHash key per band."""
    weights = (1 << np.arange(band_bits - 1, -1, -1)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys: list = [None] * batch.num_rows
            for d, (idx, u) in _unit_rows(batch).items():
                bits = (u @ directions(d, bands * band_bits, seed, unit=False).T >= 0)
                k = bits.reshape(len(idx), bands, band_bits).astype(np.int64) @ weights
                for row, kk in zip(idx, k):
                    keys[row] = kk.tolist()
            yield _with_columns(batch, {"keys": pa.array(keys, pa.list_(pa.int64()))})
    return run


def unit_points(page_vectors: DataFrame, specs: DataFrame) -> DataFrame:
    """Valid points (payload, finite, non-zero, right length), once each."""
    pts = valid_points(page_vectors, specs, payload=True, nonzero=True)
    return distinct_points(pts.select("point_id", "collection_name",
                                      F.col("payload.document_id").alias("document_id"), "vector"))


def _cosine(a: str, b: str) -> F.Column:
    return tk.dot(f"{a}.vector", f"{b}.vector") / (tk.norm(f"{a}.vector") * tk.norm(f"{b}.vector"))


def vector_classes(page_vectors: DataFrame, specs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members, classes): the valid points, and one row per collection and vector.

    A class has its smallest point id as ``head``, a number as ``node`` and its
    ``size``. Vectors are told apart by 128 bits of hashes.
    """
    same = ["collection_name", "hash_a", "hash_b"]
    points = materialize(unit_points(page_vectors, specs)
                         .withColumns({"hash_a": F.xxhash64("vector"), "hash_b": F.xxhash64(F.lit(1), "vector")}))
    classes = materialize(points.groupBy(*same).agg(
        F.min("point_id").alias("head"), F.min_by("vector", "point_id").alias("vector"), F.count("*").alias("size"))
        .withColumn("node", F.monotonically_increasing_id()))
    members = points.drop("vector").join(classes.drop("vector"), same)
    return members.select("point_id", "collection_name", "document_id", "node", "head", "size"), classes


def near_classes(classes: DataFrame, threshold: float, block_dimensions: int = BLOCK_DIMENSIONS,
                 width: float = CELL_WIDTH) -> DataFrame:
    """(node_a, head_a, node_b, head_b, cosine) of classes in one collection with cosine >= ``threshold``."""
    ship_library(classes.sparkSession)
    eps = math.sqrt(max(0.0, 2.0 - 2.0 * threshold)) + SLACK
    listed = (classes.select("node", F.xxhash64("collection_name").alias("space"), "vector")
              .mapInArrow(grid_cells(eps, block_dimensions, width), "node long, home long, key long"))
    a, b = listed.alias("a"), listed.alias("b")
    # Most near pairs meet in many cells. Those with the same first home count there only.
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node"))
                 & ((F.col("a.home") != F.col("b.home")) | (F.col("a.key") == F.col("a.home"))))
    met = met.select(F.col("a.node").alias("node_a"), F.col("b.node").alias("node_b")).distinct()
    sides = [classes.select(F.col("node").alias(f"node_{x}"), F.struct("collection_name", "head", "vector").alias(x))
             for x in "ab"]
    return (met.join(sides[0], "node_a").join(sides[1], "node_b")
            .where(F.col("a.collection_name") == F.col("b.collection_name"))
            .select("node_a", F.col("a.head").alias("head_a"), "node_b", F.col("b.head").alias("head_b"),
                    _cosine("a", "b").alias("cosine"))
            .where(F.col("cosine") >= threshold))


def near_duplicate_pairs(page_vectors: DataFrame, specs: DataFrame, threshold: float = THRESHOLD,
                         block_dimensions: int = BLOCK_DIMENSIONS, width: float = CELL_WIDTH) -> DataFrame:
    """Every pair of valid points in one collection with cosine >= ``threshold``."""
    members, classes = vector_classes(page_vectors, specs)
    near = materialize(near_classes(classes, threshold, block_dimensions, width).select("node_a", "node_b", "cosine"))
    itself = F.struct("vector").alias("a"), F.struct("vector").alias("b")
    copies = (classes.where("size > 1").select("node", *itself)
              .select(F.col("node").alias("node_a"), F.col("node").alias("node_b"), _cosine("a", "b").alias("cosine"))
              .where(F.col("cosine") >= threshold))
    linked = near.unionByName(near.select(F.col("node_b").alias("node_a"), F.col("node_a").alias("node_b"), "cosine"))
    linked = linked.unionByName(copies)
    a = members.select(F.col("node").alias("node_a"), F.col("point_id").alias("point_a"), "collection_name",
                       F.col("document_id").alias("document_a"),
                       F.pmod(F.xxhash64("point_id"), F.lit(EXPAND_PARTS)).cast("int").alias("part"))
    b = (members.join(linked.select(F.col("node_b").alias("node")).distinct(), "node", "left_semi")
         .select(F.col("node").alias("node_b"), F.col("point_id").alias("point_b"),
                 F.col("document_id").alias("document_b"),
                 F.explode(F.sequence(F.lit(0), F.lit(EXPAND_PARTS - 1))).alias("part")))
    return (linked.join(a, "node_a").join(b, ["node_b", "part"]).where("point_a < point_b")
            .select("point_a", "point_b", "collection_name", "document_a", "document_b", "cosine"))


NEAR_PAIRS_SQL = """
    WITH v AS (SELECT DISTINCT p.point_id, p.collection_name, p.vector, p.payload.document_id AS document_id
               FROM page_vectors p JOIN collection_specs s USING (collection_name)
               WHERE p.payload IS NOT NULL AND p.vector IS NOT NULL AND len(p.vector) = s.vector_dimension
                 AND len(list_filter(p.vector, lambda x: NOT isfinite(x))) = 0
                 AND len(list_filter(p.vector, lambda x: x <> 0)) > 0),
    c AS (SELECT a.point_id AS point_a, b.point_id AS point_b, a.collection_name,
                 a.document_id AS document_a, b.document_id AS document_b,
                 list_sum(list_transform(range(1, len(a.vector) + 1), lambda i: a.vector[i]::DOUBLE * b.vector[i]::DOUBLE))
                 / (sqrt(list_sum(list_transform(a.vector, lambda x: x::DOUBLE * x::DOUBLE)))
                    * sqrt(list_sum(list_transform(b.vector, lambda x: x::DOUBLE * x::DOUBLE)))) AS cosine
          FROM v a JOIN v b ON a.collection_name = b.collection_name AND a.point_id < b.point_id)
    SELECT * FROM c WHERE cosine >= 0.999"""

NEAR_DUPLICATE_PAGES_SQL = NEAR_PAIRS_SQL


def duplicate_page_groups(page_vectors: DataFrame, specs: DataFrame,
                          threshold: float = THRESHOLD) -> DataFrame:
    """Clusters of near-duplicate pages: connected components of the pairs.

    Points of one collection are linked when their cosine is at least the
    threshold; a group is named by its smallest point id.
    """
    members, classes = vector_classes(page_vectors, specs)
    comps = connected_components(near_classes(classes, threshold).select(F.col("head_a").alias("src"),
                                                                         F.col("head_b").alias("dst")))
    grouped = (members.join(comps.withColumnRenamed("node", "head"), "head", "left")
               .where("size > 1 or label is not null")
               .select("point_id", F.coalesce("label", "head").alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select("point_id", "group_id", "group_size")


DUPLICATE_PAGE_GROUPS_SQL = f"""
WITH RECURSIVE e AS (SELECT point_a AS src, point_b AS dst FROM ({NEAR_PAIRS_SQL})
                     UNION SELECT point_b, point_a FROM ({NEAR_PAIRS_SQL})),
reach(src, dst) AS (SELECT DISTINCT src, src FROM e
                    UNION SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src)
SELECT src AS point_id, min(dst) AS group_id, count(DISTINCT dst)::BIGINT AS group_size
FROM reach GROUP BY src"""


# ---------------------------------------------------------------- hashed
BANDS = 4
BAND_BITS = 16


def approx_near_duplicate_pairs(page_vectors: DataFrame, specs: DataFrame,
                                threshold: float = THRESHOLD, bands: int = BANDS,
                                band_bits: int = BAND_BITS) -> DataFrame:
    """Near-duplicate pairs by random-hyperplane hashing (SimHash bands).

    Each point gets ``bands × band_bits`` sign bits; points sharing all bits
    of some band are compared exactly, and a pair is reported in the first
    band it shares only. At cosine 0.999 a bit differs with probability
    acos(0.999)/pi ~ 1.4%, so a pair shares a given 16-bit band with
    probability ~0.80 and is missed by all four with probability ~0.002.
    Every reported pair has its exact cosine at least the threshold.
    """
    ship_library(page_vectors.sparkSession)
    pts = unit_points(page_vectors, specs)
    schema = pts.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    keyed = pts.mapInArrow(band_keys(bands, band_bits), f"{schema}, keys array<bigint>")
    listed = keyed.select("point_id", "collection_name", "vector", "keys",
                          F.posexplode("keys").alias("band", "key"))
    a, b = listed.alias("a"), listed.alias("b")
    pairs = a.join(b, (F.col("a.collection_name") == F.col("b.collection_name"))
                   & (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
                   & (F.col("a.point_id") < F.col("b.point_id")))
    first_shared = F.forall(F.sequence(F.lit(0), F.col("a.band")),
                            lambda i: (i == F.col("a.band"))
                            | (F.get(F.col("a.keys"), i) != F.get(F.col("b.keys"), i)))
    return (pairs.where(first_shared)
            .select(F.col("a.point_id").alias("point_a"), F.col("b.point_id").alias("point_b"),
                    F.col("a.collection_name").alias("collection_name"),
                    _cosine("a", "b").alias("cosine"))
            .where(F.col("cosine") >= threshold))


# ---------------------------------------------------------------- jobs
def near_duplicate_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact near-duplicate page pairs (cosine >= 0.999) per collection. Reads ``page_vectors``,
    ``collection_specs`` from ``tables_dir``."""
    return near_duplicate_pairs(read_table(spark, tables_dir, "page_vectors"),
                                read_table(spark, tables_dir, "collection_specs"))


def duplicate_page_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of near-duplicate pages: connected components of the pairs. Reads
    ``page_vectors``, ``collection_specs`` from ``tables_dir``."""
    return duplicate_page_groups(read_table(spark, tables_dir, "page_vectors"),
                                 read_table(spark, tables_dir, "collection_specs"))


def approx_near_duplicate_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate page pairs found by SimHash bands, each verified exactly. Reads
    ``page_vectors``, ``collection_specs`` from ``tables_dir``."""
    return approx_near_duplicate_pairs(read_table(spark, tables_dir, "page_vectors"),
                                       read_table(spark, tables_dir, "collection_specs"))


__all__ = ["near_duplicate_pairs", "duplicate_page_groups", "approx_near_duplicate_pairs",
           "connected_components", "directions"]
