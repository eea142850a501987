"""Connected components of a large undirected graph.

Alternating star contraction: every round first links each node's larger
neighbours to the smallest node it knows (large star), then links its smaller
neighbours to their smallest (small star). Long chains collapse in a number
of rounds that grows with the logarithm of their length, and the loop ends
only when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagevec.operators.common import delete_intermediate, write_intermediate


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``m``, the smallest of u and all its neighbours."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return (edges.join(smallest, "u")
            .select("u", "v", F.least("u", "m").alias("m")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_with_smallest(both).where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # Edges arrive with u > v, so every neighbour seen here is a smaller one.
    linked = _with_smallest(edges)
    return (linked.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for an undirected edge list ``(src, dst)``.

    The label is the smallest node of the component. Self-loops give a node
    its own label; edges with a null end are ignored; repeated edges count
    once. Each round is written to the shared checkpoint folder and replaces
    the one before it, so a lost executor costs at most one round and the
    folder holds two rounds at a time.
    """
    spark = edges.sparkSession
    edges = edges.select("src", "dst").where("src is not null and dst is not null")
    given, _ = write_intermediate(
        edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    stars, path = given.where(F.col("u") != F.col("v")), None
    before = None
    while (now := _signature(stars)) != before:
        before = now
        stars, newer = write_intermediate(_small_star(_large_star(stars)))
        if path:
            delete_intermediate(spark, path)
        path = newer
    nodes = given.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return (nodes.join(stars.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("label")))
