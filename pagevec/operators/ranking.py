"""The best rows per query, found where the collection is read.

Candidates stream through Arrow batches. A matrix product scores a batch
against all queries, and at most ``limit`` rows per query leave it, whatever the
number of ties. A product's last bits depend on where a vector lies in the batch,
so it only narrows the choice; what is left is scored pair by pair, which gives
equal vectors equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagevec.session import ship_library

#: Scores held at once, and pairs of vectors scored at once.
SCORES, PAIRS = 1 << 21, 1 << 16
#: More than rounding can change a cosine.
SLACK = 1e-9
#: The score of a zero vector, which has no cosine: below all others.
NO_COSINE = -2.0
#: Moments in microseconds: before and after all others.
NEVER_ASKED, NEVER_GONE = -(1 << 62), 1 << 62

PASSED_ON = ("document_id", "page_number")


def best_rows(query: np.ndarray, row: np.ndarray, score: np.ndarray, limit: int) -> np.ndarray:
    """Places of each query's ``limit`` highest scores; of equal ones the lower row comes first."""
    order = np.lexsort((row, -score, query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < limit]


def hide_filtered(scores: np.ndarray, asked: pd.DataFrame, rows: pd.DataFrame) -> None:
    """Sets the score of rows that a query's filters exclude to minus infinity."""
    for wanted, column in (("filter_document_id", "document_id"), ("filter_file_type", "file_type")):
        for i in np.flatnonzero(asked[wanted].notna()):
            scores[i, (rows[column] != asked[wanted].iloc[i]).to_numpy()] = -np.inf


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("nd,nd->n", vectors, vectors))


def _units(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def _cosines(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Cosine of a[i] and b[j], pair by pair."""
    parts = [np.einsum("nd,nd->n", a[i[s:s + PAIRS]], b[j[s:s + PAIRS]]) for s in range(0, len(i), PAIRS)]
    norms = _norms(a)[i] * _norms(b)[j]
    dots = np.concatenate([np.zeros(0), *parts])
    return np.where(norms > 0, dots / np.where(norms > 0, norms, 1), NO_COSINE)


def best_matches(rows: pd.DataFrame, vectors: np.ndarray, asked: pd.DataFrame, wanted: np.ndarray, limit: int,
                 per: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query, row, score) of the best ``limit`` rows per query, one for each value of ``per``.

    ``rows`` are sorted by ``per``, then by id.
    """
    group = (rows[per] != rows[per].shift()).to_numpy()
    group[0] = True
    starts, group = np.flatnonzero(group), np.cumsum(group) - 1
    norms, wanted_norms = _norms(vectors), _norms(wanted)
    units, wanted_units = _units(vectors, norms), _units(wanted, wanted_norms)
    step = max(1, SCORES // len(rows))
    for s in range(0, len(asked), step):
        part = asked.iloc[s:s + step]
        scores = wanted_units[s:s + step] @ units.T
        scores[:, norms == 0] = NO_COSINE
        scores[wanted_norms[s:s + step] == 0] = NO_COSINE
        as_of = part["as_of"].to_numpy()[:, None]
        scores[(rows["valid_from"].to_numpy() > as_of) | (rows["gone_at"].to_numpy() <= as_of)] = -np.inf
        hide_filtered(scores, part, rows)
        best = np.maximum.reduceat(scores, starts, axis=1)
        if len(starts) > limit:
            best = np.maximum(best, np.partition(best, -limit, axis=1)[:, [-limit]])
        query, row = np.nonzero((scores >= best[:, group] - SLACK) & (scores > -np.inf))
        score = _cosines(wanted[s:s + step], vectors, query, row)
        first = best_rows(query * len(starts) + group[row], row, score, 1)
        query, row, score = query[first], row[first], score[first]
        kept = best_rows(query, row if per == "id" else group[row], score, limit)
        yield query[kept] + s, row[kept], score[kept]


def nearest(candidates: DataFrame, queries: DataFrame, limit: int, per: str = "id") -> DataFrame:
    """Per query the candidates of its collection and dimension that may be among its ``limit`` best by cosine.

    Candidates have id, collection_name, vector, document_id, page_number and
    file_type; ``queries``, few enough to be broadcast, have query_id, k,
    collection_name, qvec and the two filters. With ``valid_from`` and ``gone_at`` in the
    one and ``as_of`` in the other (microseconds), a query sees what was valid then.
    With ``per`` = "document_id" only a document's best page counts. Rows with the same
    id and ``valid_from`` are copies and count once.
    """
    ship_library(candidates.sparkSession)
    for column, moment in (("valid_from", NEVER_ASKED), ("gone_at", NEVER_GONE)):
        if column not in candidates.columns:
            candidates = candidates.withColumn(column, F.lit(moment))
    if "as_of" not in queries.columns:
        queries = queries.withColumn("as_of", F.lit(NEVER_ASKED))
    asked = queries.select("query_id", "k", "collection_name", "qvec", "filter_document_id", "filter_file_type",
                           "as_of").toPandas()
    sets = {key: (part.drop(columns="qvec"), np.stack(part["qvec"]).astype(np.float64))
            for key, part in asked.groupby(["collection_name", asked["qvec"].map(len)])}
    shipped = candidates.sparkSession.sparkContext.broadcast(sets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
            rows = batch.drop_columns(["vector"]).to_pandas()
            rows["at"], rows["size"] = offsets[:-1], np.diff(offsets)
            rows = (rows.sort_values([per, "id"] if per != "id" else "id", na_position="first")
                    .drop_duplicates(["collection_name", "id", "valid_from"]))
            for key, some in rows.groupby(["collection_name", "size"]):
                if key not in shipped.value:
                    continue
                asked, wanted = shipped.value[key]
                vectors = values[some["at"].to_numpy()[:, None] + np.arange(key[1])].astype(np.float64)
                for query, row, score in best_matches(some, vectors, asked, wanted, limit, per):
                    yield found_rows(batch, asked.iloc[query], some.index.to_numpy()[row], score)

    schema = candidates.select("id", *PASSED_ON).schema
    return candidates.mapInArrow(run, StructType.fromDDL("query_id long, k int, score double").add(schema["id"])
                                 .add(schema[PASSED_ON[0]]).add(schema[PASSED_ON[1]]))


def found_rows(batch: pa.RecordBatch, asked: pd.DataFrame, rows: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    """Queries and the rows found for them, side by side."""
    found = batch.select(["id", *PASSED_ON]).take(pa.array(rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(asked["query_id"], pa.int64()), pa.array(asked["k"], pa.int32()), pa.array(score, pa.float64()),
         *found.columns], names=["query_id", "k", "score", *found.schema.names])
