"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Unit vectors with cosine t lie sqrt(2 - 2t) apart. A fixed random rotation
spreads that distance over all coordinates, which are split into blocks of a
few dimensions. If a pair is near as a whole, then in at least one block it is
within the block's share of the squared distance. So each block is joined by
range on its own, over a grid of cells; the pairs of all blocks together hold
every link, and each is verified with the full vectors.

A near pair is counted once: in the first block that has it within its share,
and there in the one cell where both meet. Tasks return counts and a forest
of links, never pairs. Crowded cells are compared in blocks of bounded size.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagevec.llm.text import mix
from pagevec.operators.common import materialize
from pagevec.operators.graph import connected_components
from pagevec.session import ship_library
from pagevec.sources.tables import read_table

#: Dimensions of a block, how many of them the grid of its range join covers, and
#: the width of a cell in reaches of that join.
BLOCK_DIMENSIONS, GRID_DIMENSIONS, CELL_WIDTH = 8, 4, 4.0
#: Vectors of a cell that are compared at a time with as many others.
CELL_ROWS = 4096
SEED, SLACK = 5, 1e-9


@lru_cache(maxsize=8)
def _rotation(dim: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((dim, dim)))[0]


def _subspaces(dim: int, threshold: float) -> list[tuple[slice, float]]:
    """The blocks of a space, each with the distance that its share allows."""
    cuts = np.linspace(0, dim, max(1, round(dim / BLOCK_DIMENSIONS)) + 1).astype(int)
    return [(slice(a, b), float(np.sqrt((2 - 2 * threshold) * (b - a) / dim)) + SLACK)
            for a, b in zip(cuts[:-1], cuts[1:])]


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # no square overflows or vanishes
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cell_key(cells: np.ndarray) -> np.ndarray:
    key = np.zeros(len(cells), np.uint64)
    for column in cells.T:
        key = mix(key * np.uint64(31) + column.astype(np.int64).view(np.uint64) + np.uint64(1))
    return key.view(np.int64)


def visited_cells(points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell key) for each point's own cell and the lower neighbours within reach.

    Two points that differ by at most ``reach`` in every coordinate both visit
    the cell of the smaller of their cells in each dimension.
    """
    points = points[:, :GRID_DIMENSIONS]
    width = CELL_WIDTH * reach
    cells = np.floor(points / width)
    near, rows = points - cells * width <= reach, np.arange(len(points))
    for j in range(points.shape[1]):
        lower = near[rows, j]
        beside = cells[lower]
        beside[:, j] -= 1
        rows, cells = np.concatenate([rows, rows[lower]]), np.concatenate([cells, beside])
    return rows, _cell_key(cells)


def _in_cells(threshold: float, whole: bool):
    """Function over rows (label, dim, node, n, embedding): a row per block and cell visited.

    ``vector`` is the embedding if ``whole``, or else the block's coordinates.
    """
    def run(batches):
        for batch in batches:
            for dim, rows in batch.groupby("dim"):
                rotated = _unit(rows["embedding"]) @ _rotation(dim)
                for b, (part, reach) in enumerate(_subspaces(dim, threshold)):
                    at, cell = visited_cells(rotated[:, part], reach)
                    vectors = rows["embedding"].to_numpy() if whole else list(rotated[:, part].astype(np.float32))
                    yield pd.DataFrame({"label": rows["label"].to_numpy()[at], "dim": dim, "block": b, "cell": cell,
                                        "node": rows["node"].to_numpy()[at], "n": rows["n"].to_numpy()[at],
                                        "vector": [vectors[i] for i in at]})
    return run


_CELLS = "label int, dim int, block int, cell long, node long, n long, vector array<float>"
_GROUP = ["label", "dim", "block", "cell"]


def _split(cells: DataFrame) -> DataFrame:
    """Leaves out cells with one visitor and deals crowded ones out: each pair of a
    cell's parts becomes a group (``a``, ``b``) of its own."""
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    return (cells.withColumn("rows", F.count("*").over(Window.partitionBy(*_GROUP))).where("rows > 1")
            .withColumn("parts", F.ceil(F.col("rows") / CELL_ROWS).cast("int")).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("a", F.least("own", "other")).withColumn("b", F.greatest("own", "other"))
            .drop("rows", "parts", "other"))


def _sides(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of a group's two parts, which are the same for a part with itself."""
    own = group["own"].to_numpy()
    return np.nonzero(own == group["a"].iloc[0])[0], np.nonzero(own == group["b"].iloc[0])[0]


def _with_company(threshold: float):
    """Grouped function: the nodes with another one in reach in this block."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        x, (left, right) = np.stack(group["vector"].to_numpy()).astype(np.float64), _sides(group)
        reach = _subspaces(int(group["dim"].iloc[0]), threshold)[int(group["block"].iloc[0])][1] + 1e-6
        norms, found = (x * x).sum(axis=1), np.zeros(len(x), bool)
        for at in range(0, len(left), 512):
            i = left[at:at + 512]
            near = norms[i][:, None] + norms[right] - 2 * x[i] @ x[right].T <= reach ** 2
            near &= i[:, None] != right
            found[i] |= near.any(axis=1)
            found[right] |= near.any(axis=0)
        return group.loc[found, ["node"]]
    return run


def _links(threshold: float):
    """Grouped function: each node's links counted here, and a node it is joined to."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        dim, block, cell = (int(group[c].iloc[0]) for c in ("dim", "block", "cell"))
        spaces = _subspaces(dim, threshold)
        part, reach = spaces[block]
        unit, (left, right) = _unit(group["vector"]), _sides(group)
        rotated = unit @ _rotation(dim)
        weight, links, root = group["n"].to_numpy(), np.zeros(len(group), np.int64), np.arange(len(group))
        for at in range(0, len(left), 256):
            i, j = np.nonzero(unit[left[at:at + 256]] @ unit[right].T >= threshold - 1e-9)
            i, j = left[at:at + 256][i], right[j]
            once = i < j if group["a"].iloc[0] == group["b"].iloc[0] else i != j
            i, j = i[once], j[once]
            # Row by row, so that every group that sees a pair judges it alike.
            apart = np.stack([((rotated[i, p] - rotated[j, p]) ** 2).sum(axis=1) <= r * r for p, r in spaces])
            meet = _cell_key(np.floor(np.minimum(rotated[i, part], rotated[j, part])[:, :GRID_DIMENSIONS]
                                      / (CELL_WIDTH * reach)))
            mine = ((unit[i] * unit[j]).sum(axis=1) >= threshold) & (apart.argmax(axis=0) == block) & (meet == cell)
            i, j = i[mine], j[mine]
            np.add.at(links, i, weight[j])
            np.add.at(links, j, weight[i])
            while (root[i] != root[j]).any():
                low = np.minimum(root[i], root[j])
                np.minimum.at(root, root[i], low)
                np.minimum.at(root, root[j], low)
                root = root[root]
        nodes, linked = group["node"].to_numpy(), links > 0
        return pd.DataFrame({"node": nodes[linked], "links": links[linked], "joined": nodes[root[linked]]})
    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of (vec_id long, embedding, label int).

    Two rows are linked if their labels are equal and their cosine, in double
    precision, is at least ``threshold``. Rows without a label or vec_id, and
    vectors that are null, empty, zero or hold null or non-finite components
    are linked with nothing. Vectors of different lengths are never linked.
    Equal vectors are one node with a weight.
    """
    ship_library(vectors.sparkSession)
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"),
                             F.col("label").cast("int").alias("label"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda v: v != 0)
                        & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    address = F.when(usable, F.sha2(F.concat_ws(",", F.col("label").cast("string"),
                                                F.transform("embedding", lambda v: (v + F.lit(0.0)).cast("string"))), 256))
    known = vectors.select("vec_id", address.alias("address"))
    nodes = materialize(vectors.withColumn("address", address).where("address is not null").groupBy("address")
                        .agg(F.min("vec_id").alias("node"), F.count("*").alias("n"),
                             F.first("label").alias("label"), F.first("embedding").alias("embedding"))
                        .withColumn("dim", F.size("embedding")))
    rows = nodes.select("label", "dim", "node", "n", "embedding")
    group = [*_GROUP, "a", "b"]
    company = (_split(rows.mapInPandas(_in_cells(threshold, whole=False), _CELLS)).groupBy(*group)
               .applyInPandas(_with_company(threshold), "node long").distinct())
    links = materialize(
        _split(rows.join(company, "node").select(*rows.columns)
               .mapInPandas(_in_cells(threshold, whole=True), _CELLS)).groupBy(*group)
        .applyInPandas(_links(threshold), "node long, links long, joined long"))
    classes = connected_components(links.select(F.col("node").alias("src"), F.col("joined").alias("dst")))
    found = (nodes.select("address", "node", "n")
             .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(classes, "node", "left")
             .select("address", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.coalesce("label", "node").alias("component_id")))
    return (known.join(found, "address", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, classes and the one to keep among ``embeddings`` of one label with cosine 0.98 or more."""
    return (near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
