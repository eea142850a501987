"""Stored documents sorted into groups of similar content.

K-means on unit vectors. A round is one pass over the document vectors: tasks add
up their members' vectors per group, and only these sums are shuffled. The same
pass counts the documents that the centres from the round before would put
elsewhere; once they are few enough, the grouping stands.

Who belongs to a group follows from the centres alone, so rounds write nothing.
The only exceptions are the documents that groups started with: they stay until
another centre is clearly better, which keeps groups of equal documents from
running empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevec.functions import tokens as tk
from pagevec.operators.common import materialize
from pagevec.operators.vectors import document_vectors
from pagevec.session import ship_library
from pagevec.sources.tables import read_table

MAIN_COLLECTION = "pages-main"
GROUPS = 32
#: Share of the documents that may be more similar to another group's centre, and by how much a centre must be better.
MISPLACED, BETTER = 0.005, 1e-6


class Grouping(NamedTuple):
    """Unit centres, and documents held by the group they started."""

    centres: np.ndarray
    founders: dict[str, int]

    def members(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The batch's vectors and the group of each."""
        vectors = batch["unit"].flatten().to_numpy().reshape(len(batch), -1)
        scores = vectors @ self.centres.T
        group = scores.argmax(axis=1)
        for i, document in enumerate(batch["document_id"].to_pylist()):
            own = self.founders.get(document)
            if own is not None and scores[i, group[i]] - scores[i, own] <= BETTER:
                group[i] = own
        return vectors, group


def _units(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


def _round(docs: DataFrame, before: Grouping | None, now: Grouping) -> tuple[np.ndarray, np.ndarray, int]:
    """Sums and sizes of the groups of ``now``, and how many members ``before`` had that belong elsewhere."""
    groups, dim = now.centres.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((groups, dim + 2))  # The last two columns hold sizes and misplaced documents.
        for batch in batches:
            vectors, group = now.members(batch)
            np.add.at(sums, (group, slice(dim)), vectors)
            np.add.at(sums, (group, dim), 1)
            if before is not None:
                _, old = before.members(batch)
                scores = vectors @ now.centres.T
                sums[0, dim + 1] += (scores.max(axis=1) - scores[np.arange(len(old)), old] > BETTER).sum()
        group, column = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(column), pa.array(sums[group, column])],
                                         names=["group", "cell", "value"])

    total = np.zeros((groups, dim + 2))
    cells = docs.mapInArrow(run, "group long, cell long, value double").groupBy("group", "cell").agg(F.sum("value"))
    for group, cell, value in cells.collect():  # At most one row per cell of the centres.
        total[group, cell] = value
    return total[:, :dim], total[:, dim], int(total[0, dim + 1])


def _placed(docs: DataFrame, grouping: Grouping, centres: np.ndarray) -> DataFrame:
    """Adds each document's group, and its cosine with that group's row of ``centres``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, group = grouping.members(batch)
            cosine = (vectors * centres[group]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group, pa.int32()), pa.array(cosine)],
                                             names=[*batch.schema.names, "group_id", "similarity"])

    return docs.mapInArrow(run, "document_id string, unit array<double>, group_id int, similarity double")


def _refill(docs: DataFrame, grouping: Grouping, sizes: np.ndarray) -> Grouping:
    """Starts each empty group anew with a document that is least like its own group's centre."""
    empty, sizes = list(np.flatnonzero(sizes == 0)), sizes.copy()
    centres, founders = grouping.centres.copy(), dict(grouping.founders)
    # A group gives away all its documents but one, so at most one candidate per group is refused.
    worst = _placed(docs, grouping, centres).orderBy("similarity", "document_id").limit(len(empty) + len(sizes))
    for row in worst.collect():
        if empty and sizes[row.group_id] > 1:
            sizes[row.group_id] -= 1
            founders[row.document_id] = empty.pop()
            centres[founders[row.document_id]] = row.unit
    return Grouping(centres, founders)


def cluster_vectors(docs: DataFrame, groups: int = GROUPS, misplaced: float = MISPLACED) -> DataFrame:
    """(document_id, group_id, similarity) for rows of (document_id, unit), unit vectors of one length.

    There are ``groups`` groups, or one per document if there are fewer, and none
    is empty. ``similarity`` is the cosine with the mean of the own group; for at
    most a share of ``misplaced`` another group's mean is more similar.
    """
    ship_library(docs.sparkSession)
    first = docs.orderBy(F.xxhash64("document_id"), "document_id").limit(groups).collect()
    if not first:
        return docs.select("document_id", F.lit(0).alias("group_id"), F.lit(0.0).alias("similarity"))
    n, before = docs.count(), None
    now = Grouping(np.array([r.unit for r in first]), {r.document_id: i for i, r in enumerate(first)})
    while True:
        sums, sizes, elsewhere = _round(docs, before, now)
        if before is not None and elsewhere <= misplaced * n:
            return _placed(docs, before, now.centres).drop("unit")
        if (sizes == 0).any():
            before, now = None, _refill(docs, now, sizes)
        else:
            before, now = now, Grouping(_units(sums), now.founders)


def cluster_documents(page_vectors: DataFrame, specs: DataFrame, collection: str = MAIN_COLLECTION,
                      groups: int = GROUPS) -> DataFrame:
    """Groups of the collection's documents by the means of their valid page vectors."""
    points = page_vectors.where(F.col("collection_name") == collection)
    docs = document_vectors(points, specs).where(F.exists("vector", lambda x: x != 0))
    return cluster_vectors(materialize(docs.select("document_id", tk.unit("vector").alias("unit"))), groups)


def cluster_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort the documents of pages-main into 32 groups. Reads ``page_vectors``, ``collection_specs``."""
    return cluster_documents(read_table(spark, tables_dir, "page_vectors"),
                             read_table(spark, tables_dir, "collection_specs"))
