"""Near-duplicate documents by MinHash bands and odd sketches.

1. A document is the set of its distinct word shingles. One pass gives every
   set's fingerprint, its MinHash samples in bands, and an odd sketch: a bitmap
   in which each sample flips one bit. Equal sets are one node from here on.
2. Sets that share a band meet in a bucket. The bits in which two odd sketches
   differ estimate a high similarity closely; a bucket passes on a forest over
   the pairs that may reach the threshold, never its pairs. Crowded buckets are
   compared in pairs of bounded parts.
3. The forests' components are small groups of candidates. Their texts are
   fetched, and links are decided on full sets; large groups are compared in
   blocks, so memory stays bounded.
4. Components of the confirmed links are the classes of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagevec.llm.text import hash_words, mix, utf8_rows, window_hashes
from pagevec.operators.common import distinct_by_key, materialize
from pagevec.operators.graph import connected_components
from pagevec.session import ship_library
from pagevec.sources.tables import read_table

#: Samples in a band, and the chance at most that a pair at the threshold shares no band.
BAND_ROWS, MISS = 6, 1e-6
SKETCH_BITS = 512
#: Standard errors below the threshold that an estimate may lie without ruling a pair out.
MARGIN = 6.0
#: Shingles in a block of a large group: what one side of a comparison holds in memory.
BLOCK_SHINGLES = 1_000_000
#: Sets in a part of a crowded bucket; two parts are in memory at a time.
BUCKET_ROWS = 100_000

_SALT = np.uint64(0xD6E8FEB86659FD93)


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))


def most_differing_bits(percent: int) -> int:
    """Bits in which the odd sketches of a pair at the threshold may differ."""
    samples, t = band_count(percent) * BAND_ROWS, percent / 100
    least = max(t - MARGIN * math.sqrt(t * (1 - t) / samples), 0.0)
    return math.ceil(SKETCH_BITS * (1 - math.exp(-4 * samples * (1 - least) / SKETCH_BITS)) / 2)


def shingle_set(text: np.ndarray, words: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles: its ``words``-word runs after A-Z are
    folded, or all of its words as one run if there are fewer."""
    hashed = hash_words(text, lower=True)
    return np.unique(window_hashes(hashed, min(words, len(hashed)))) if len(hashed) else hashed


def fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that two different sets don't share."""
    return tuple(int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (shingles, mix(shingles ^ _SALT)))


def min_hashes(shingles: np.ndarray, samples: int) -> np.ndarray:
    """The smallest value of the set under each of ``samples`` multiplicative hashes."""
    by = mix(np.arange(1, samples + 1, dtype=np.uint64) * _SALT) | np.uint64(1)
    out = np.full(samples, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(out, (by[:, None] * shingles[None, at:at + 4096]).min(axis=1), out=out)
    return out


def sketch_sets(words: int, bands: int) -> Callable:
    """Arrow-batch function from (doc_id, text) to each set's size, fingerprint, bands and odd sketch."""
    places = np.arange(bands * BAND_ROWS, dtype=np.uint64)

    def run(batches):
        for batch in batches:
            sizes, prints, keys, sketches = [], [], [], []
            for text in utf8_rows(batch.column(1)):
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                prints.append(fingerprint(shingles))
                if len(shingles):
                    samples = mix(min_hashes(shingles, len(places)) + places * _SALT)
                    keys.append(mix(samples.reshape(bands, BAND_ROWS).sum(axis=1)).astype(np.int64))
                    flips = np.bincount((samples >> np.uint64(40)).astype(np.int64) % SKETCH_BITS,
                                        minlength=SKETCH_BITS)
                    sketches.append(np.packbits(flips & 1).tobytes())
                else:
                    keys.append(None)
                    sketches.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array([p[0] for p in prints], pa.int64()),
                 pa.array([p[1] for p in prints], pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "print_a", "print_b", "bands", "sketch"])
    return run


def forest(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that join the components of a graph over 0 .. n-1, at most n - 1 of them.

    ``near(i, others)`` tells which of ``others`` are linked with i. Each node
    is compared only with those not reached yet, so a group of copies takes
    about one comparison each.
    """
    rest, edges = np.arange(1, n), []
    queue = [0]
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
            continue
        i = queue.pop()
        linked = near(i, rest)
        found = rest[linked].tolist()
        edges += [(i, j) for j in found]
        queue += found
        rest = rest[~linked]
    return edges


def _edge_frame(ids: np.ndarray, edges: list[tuple[int, int]] | np.ndarray) -> pd.DataFrame:
    pairs = np.asarray(edges, np.int64).reshape(-1, 2)
    return pd.DataFrame({"src": ids[pairs[:, 0]], "dst": ids[pairs[:, 1]]})


def possible_links(percent: int) -> Callable:
    """Grouped function over the rows of many buckets: for each, a forest over the pairs whose
    odd sketches are close enough."""
    most = most_differing_bits(percent)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["band", "key"], kind="stable")
        nodes, keys = rows["node"].to_numpy(), rows[["band", "key"]].to_numpy()
        bits = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
        starts = np.nonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))[0]
        sizes = np.diff([*starts, len(rows)])

        def close(i, j):
            return np.bitwise_count(bits[i] ^ bits[j]).sum(axis=-1, dtype=np.int64) <= most

        pairs = starts[sizes == 2]  # Most buckets are pairs, judged all at once.
        pairs = pairs[close(pairs, pairs + 1)]
        edges = [np.stack([pairs, pairs + 1], axis=1)]
        for at, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            edges.append(np.asarray(forest(n, lambda i, others: close(at + i, at + others)),
                                    np.int64).reshape(-1, 2) + at)
        return _edge_frame(nodes, np.concatenate(edges))
    return run


def confirmed_links(words: int, percent: int) -> Callable:
    """Grouped function: a forest over the pairs whose full sets reach the threshold."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        sets, nodes = [], []
        for row in block.itertuples():
            shingles = shingle_set(np.frombuffer((row.text or "").encode("utf-8", "surrogatepass"), np.uint8), words)
            # An id may come with several texts; the fingerprint tells which one the node stands for.
            if fingerprint(shingles) == (row.print_a, row.print_b):
                sets.append(shingles)
                nodes.append(row.node)
        if not sets:
            return _edge_frame(np.empty(0, np.int64), [])
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(len(values), np.int32)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            own = numbers[starts[i]:starts[i] + sizes[i]]
            marked[own] = 1
            common = np.add.reduceat(marked[numbers], starts)[others]
            marked[own] = 0
            return 100 * common >= percent * (sizes[i] + sizes[others] - common)
        return _edge_frame(np.array(nodes, np.int64), forest(len(sets), near))
    return run


def _pairs(parts: Column) -> Column:
    """When nodes are dealt to ``parts``: the comparisons of two parts in which a node takes part."""
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    other = F.filter(F.sequence(F.lit(0), parts - 1), lambda b: (b != own) | (parts == 1))
    return F.transform(other, lambda b: F.concat_ws("-", F.least(b, own), F.greatest(b, own)))


def _blocks(groups: DataFrame) -> DataFrame:
    """Adds ``pair``: the comparisons of two blocks of its group in which a member takes part."""
    total = F.sum("n_shingles").over(Window.partitionBy("label"))
    parts = groups.withColumn("parts", F.ceil(total / BLOCK_SHINGLES).cast("int"))
    return parts.withColumn("pair", _pairs(F.col("parts"))).drop("parts")


def near_duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id long, text).

    Documents are linked when their sets of ``words``-word shingles have at
    least ``percent`` percent of their union in common; component_id is the
    smallest doc_id reachable over links. Every row is judged by its own text,
    also when ids repeat. Documents without words, and rows with a null
    doc_id, are linked with nothing and keep their own id.
    """
    ship_library(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sets = materialize(docs.mapInArrow(
        sketch_sets(words, band_count(percent)),
        "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>, sketch binary"))
    prints = ["print_a", "print_b"]
    nodes = materialize(sets.where("n_shingles > 0 and doc_id is not null").groupBy(*prints)
                        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
                             F.min_by("bands", "doc_id").alias("bands"),
                             F.min_by("sketch", "doc_id").alias("sketch")))
    # Sets alone in their band leave before sketches travel.
    met = (nodes.select("node", F.posexplode("bands").alias("band", "key"))
           .withColumn("met", F.count("*").over(Window.partitionBy("band", "key"))).where("met > 1"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Small buckets share a group; each pair of a crowded one's parts is a group of its own.
    bucket = F.xxhash64("band", "key")
    maybe = (met.join(nodes.select("node", "sketch"), "node")
             .withColumn("parts", F.ceil(F.col("met") / BUCKET_ROWS).cast("int"))
             .withColumn("chunk", F.when(F.col("parts") == 1, F.pmod(bucket, F.lit(8 * tasks))).otherwise(bucket))
             .withColumn("pair", F.explode(_pairs(F.col("parts"))))
             .groupBy("chunk", "pair")
             .applyInPandas(possible_links(percent), "src long, dst long"))
    groups = connected_components(maybe).join(nodes.select("node", "n_shingles", *prints), "node")
    texts = distinct_by_key(docs.where("doc_id is not null")
                            .withColumn("row", F.struct("doc_id", F.xxhash64("text"))), "row")
    members = texts.join(_blocks(groups).hint("shuffle_hash"), F.col("doc_id") == F.col("node"))
    links = (members.select("label", "node", *prints, "text", F.explode("pair").alias("pair"))
             .groupBy("label", "pair").applyInPandas(confirmed_links(words, percent), "src long, dst long"))
    classes = connected_components(links)
    found = (nodes.select("node", *prints).join(classes, "node", "left")
             .select(*prints, F.coalesce("label", "node").alias("found")))
    return (sets.join(found, prints, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of ``documents`` that share 85 % of their three-word shingles, and the one of each to keep."""
    return (near_duplicate_classes(read_table(spark, tables_dir, "documents"), words=3, percent=85)
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
