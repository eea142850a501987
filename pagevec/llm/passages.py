"""Exact repeated passages across documents, by fixed-block anchors.

A passage of ``window`` words that two documents share contains a whole
aligned block of half that length of the earlier one. So:

1. The index holds the hashes of every document's non-overlapping blocks. All
   rolling windows of block length probe it. Hashes travel packed, a few bytes
   each, to the bucket that holds their part of the index; probes stream past
   the index, so a block that a third of all documents share needs no memory.
2. Documents with hits are fetched. Around every hit, on both sides, each
   full-length window is a candidate; the smallest document that holds it keeps
   it. Adjacent windows that go make up the maximal exact repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevec.llm.text import hash_words, mix, utf8_rows, window_hashes
from pagevec.operators.common import materialize
from pagevec.session import ship_library
from pagevec.sources.tables import read_table

WINDOW = 50
#: Words hashed at a time before their hashes are sent on.
SLICE_WORDS = 500_000

_LOW = np.uint64(0xFFFFFFFF)
_PACKED = "bucket int, kind int, hashes binary, ids binary, more binary"
_REPLY = "doc_id long, hashes binary"


def _keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """A hash as its bucket, in the upper half, and its lower 32 bits."""
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32) | hashes & _LOW


def _rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)],
                                      names=[f[0] for f in fields])


def _slices(batch: pa.RecordBatch) -> Iterator[list[tuple[int, np.ndarray]]]:
    """(doc_id, word hashes) of the batch's documents, some 500,000 words at a time."""
    held, size = [], 0
    for doc, text in zip(batch.column(0).to_pylist(), utf8_rows(batch.column(1))):
        held.append((doc, hash_words(text)))
        size += len(held[-1][1])
        if size >= SLICE_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _groups(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.nonzero(np.concatenate([[True], values[1:] != values[:-1]]))[0] if len(values) else np.empty(0, int)


def pack_anchors(window: int, buckets: int) -> Callable:
    """Arrow-batch function from (doc_id, text) to packed blocks (kind 0) and probes (kind 1)."""
    block = window // 2

    def run(batches):
        for batch in batches:
            for docs in _slices(batch):
                docs = [(d, _keys(window_hashes(w, block), buckets)) for d, w in docs if len(w) >= window]
                if not docs:
                    continue
                ids, out = np.array([d for d, _ in docs], np.int64), []
                keys = np.concatenate([k[::block] for _, k in docs])
                owner = np.repeat(ids, [len(k[::block]) for _, k in docs])
                order = np.lexsort((owner, keys))
                keys, owner = keys[order], owner[order]
                first = _groups(keys)
                last = np.concatenate([first[1:], [len(keys)]]) - 1
                keys, low, high = keys[first], owner[first], owner[last]
                cuts = np.searchsorted(keys >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
                out += [(b, 0, (keys[i:j] & _LOW).astype(np.uint32).tobytes(), low[i:j].tobytes(), high[i:j].tobytes())
                        for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]
                keys = np.concatenate([k for _, k in docs])
                number = np.repeat(np.arange(len(docs)), [len(k) for _, k in docs])
                bucket = (keys >> np.uint64(32)).astype(np.uint16 if buckets < 1 << 16 else np.uint32)
                order = np.argsort(bucket, kind="stable")
                keys, number = (keys[order] & _LOW).astype(np.uint32), number[order]
                cuts = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])
                out += [(b, 1, keys[i:j].tobytes(), ids.tobytes(),
                         np.bincount(number[i:j], minlength=len(ids)).astype(np.int32).tobytes())
                        for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]
                yield _rows(_PACKED, out)
    return run


class _Index:
    """The blocks of one bucket: each hash with its smallest and largest document."""

    def __init__(self, bucket: int):
        self.bucket, self.parts, self.low = bucket, [], None

    def add(self, hashes: bytes, first: bytes, last: bytes) -> None:
        self.parts.append((np.frombuffer(hashes, np.uint32), np.frombuffer(first, np.int64),
                           np.frombuffer(last, np.int64)))

    def probe(self, hashes: bytes, ids: bytes, counts: bytes) -> list[tuple[int, bytes]]:
        """Per document, the probes that hit another document's block."""
        if self.low is None:
            low, first, last = (np.concatenate(x) for x in zip(*self.parts)) if self.parts else (
                np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64))
            order = np.argsort(low, kind="stable")
            at = _groups(low[order])
            self.low = low[order][at]
            self.first = np.minimum.reduceat(first[order], at) if len(at) else first
            self.last = np.maximum.reduceat(last[order], at) if len(at) else last
            self.touched, self.parts = np.zeros(len(at), bool), []
        if not len(self.low):
            return []
        probes, docs = np.frombuffer(hashes, np.uint32), np.frombuffer(ids, np.int64)
        owner = np.repeat(docs, np.frombuffer(counts, np.int32))
        at = np.minimum(np.searchsorted(self.low, probes), len(self.low) - 1)
        hit = (self.low[at] == probes) & ((self.first[at] != owner) | (self.last[at] != owner))
        self.touched[at[hit]] = True
        return self._reply(probes[hit], owner[hit])

    def sole_owners(self) -> list[tuple[int, bytes]]:
        """Blocks of a single document that others hit: that document has to know."""
        if self.low is None:
            return []
        sole = np.nonzero(self.touched & (self.first == self.last))[0]
        order = np.argsort(self.first[sole], kind="stable")
        return self._reply(self.low[sole][order], self.first[sole][order])

    def _reply(self, low: np.ndarray, owner: np.ndarray) -> list[tuple[int, bytes]]:
        keys, cuts = np.uint64(self.bucket) << np.uint64(32) | low.astype(np.uint64), _groups(owner)
        return [(int(owner[i]), np.unique(keys[i:j]).tobytes()) for i, j in zip(cuts, [*cuts[1:], len(keys)])]


def match_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From packed rows sorted by bucket and kind to the hits of each document."""
    index = None
    for batch in batches:
        out = []
        for bucket, kind, hashes, ids, more in zip(*(c.to_pylist() for c in batch.columns)):
            if index is None or index.bucket != bucket:
                out += index.sole_owners() if index else []
                index = _Index(bucket)
            if kind == 0:
                index.add(hashes, ids, more)
            else:
                out += index.probe(hashes, ids, more)
        yield _rows(_REPLY, out)
    if index:
        yield _rows(_REPLY, index.sole_owners())


def _members(parts: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(parts or []), np.uint64)


def _region(words: np.ndarray, window: int, starts: np.ndarray) -> np.ndarray:
    """The smallest hash of a short run in each window that begins at ``starts``.

    Equal windows have the same one, and so have most neighbours: a passage's
    windows go to few buckets, and few replies come back for it.
    """
    run = max(window // 10, 1)
    if not len(starts):
        return np.empty(0, np.uint64)
    return np.lib.stride_tricks.sliding_window_view(window_hashes(words, run), window - run + 1)[starts].min(axis=1)


def extend_hits(window: int, buckets: int) -> Callable:
    """Arrow-batch function from (doc_id, text, hits) to the full windows around the hits.

    A window that several documents of a slice hold travels once, for the
    smallest of them (kind 0: hashes, ids, check hashes); the others know
    already that they lose it (kind 1).
    """
    block, salt = window // 2, np.uint64(0xA0761D6478BD642F)

    def run(batches):
        for batch in batches:
            hits = iter(batch.column(2).to_pylist())
            for docs in _slices(batch):
                ids, keys, checks, regions = [], [], [], []
                for doc, words in docs:
                    hit = np.isin(_keys(window_hashes(words, block), buckets), _members(next(hits)))
                    before = np.concatenate([[0], np.cumsum(hit)])
                    starts = np.arange(max(len(words) - window + 1, 0))
                    # A window holds an anchor that starts within its first half.
                    at = np.nonzero(before[starts + window - block + 1] > before[starts])[0]
                    keys.append(window_hashes(words, window)[at])
                    checks.append(window_hashes(mix(words ^ salt), window)[at])
                    regions.append(_region(words, window, at))
                    ids.append(np.full(len(at), doc, np.int64))
                ids, keys, checks, regions = map(np.concatenate, (ids, keys, checks, regions))
                order = np.lexsort((ids, keys))
                ids, keys, checks, regions = ids[order], keys[order], checks[order], regions[order]
                first = _groups(keys)
                smallest = np.repeat(ids[first], np.diff([*first, len(keys)]))
                later = ids != smallest
                bucket = regions[first] % np.uint64(buckets)
                out = [(int(b), 0, *(x[first][bucket == b].tobytes() for x in (keys, ids, checks)))
                       for b in np.unique(bucket)]
                order = np.argsort(ids[later], kind="stable")
                lost, owner = keys[later][order], ids[later][order]
                cuts = _groups(owner)
                out += [(int(owner[i] % buckets), 1, lost[i:j].tobytes(), owner[i:i + 1].tobytes(), b"")
                        for i, j in zip(cuts, [*cuts[1:], len(lost)])]
                yield _rows(_PACKED, out)
    return run


def lost_windows(table: pa.Table) -> pa.Table:
    """Grouped function: for each document of a bucket, the windows that a smaller one holds too."""
    rows = list(zip(*(table.column(c).to_pylist() for c in ("kind", "hashes", "ids", "more"))))
    known = [(int(np.frombuffer(i, np.int64)[0]), h) for kind, h, i, _ in rows if kind == 1]
    keys, checks = (np.frombuffer(b"".join(r[n] for r in rows if r[0] == 0), np.uint64) for n in (1, 3))
    ids = np.frombuffer(b"".join(r[2] for r in rows if r[0] == 0), np.int64)
    order = np.lexsort((ids, checks, keys))
    keys, checks, ids = keys[order], checks[order], ids[order]
    if len(keys):
        first = np.nonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])]))[0]
        later = ids != np.repeat(ids[first], np.diff([*first, len(keys)]))
        order = np.argsort(ids[later], kind="stable")
        lost, owner = keys[later][order], ids[later][order]
        cuts = _groups(owner)
        known += [(int(owner[i]), lost[i:j].tobytes()) for i, j in zip(cuts, [*cuts[1:], len(lost)])]
    return pa.Table.from_batches([_rows(_REPLY, known)])


_KEPT = "doc_id long, n_words long, n_removed long, whole string, text string"


def keep_words(window: int) -> Callable:
    """Arrow-batch function from (doc_id, text, lost windows) to the words that stay.

    ``whole`` is all words and ``text`` the kept ones, each joined by one space.
    """
    def run(batches):
        for batch in batches:
            out = []
            lost = batch.column(2).to_pylist() if batch.num_columns > 2 else [None] * batch.num_rows
            for doc, text, gone in zip(batch.column(0).to_pylist(), utf8_rows(batch.column(1)), lost):
                words = text.tobytes().split()
                whole = kept = b" ".join(words).decode("utf-8", "replace")
                n = len(words)
                if gone:
                    starts = np.nonzero(np.isin(window_hashes(hash_words(text), window), _members(gone)))[0]
                    step = np.bincount(starts, minlength=n + 1) - np.bincount(starts + window, minlength=n + 1)
                    covered = np.cumsum(step)[:n] > 0
                    kept = b" ".join(w for w, c in zip(words, covered) if not c).decode("utf-8", "replace")
                    n -= int(covered.sum())
                out.append((doc, len(words), len(words) - n, whole, kept))
            yield _rows(_KEPT, out)
    return run


def documents_with_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` (doc_id long, text) that lose words, with what they keep.

    A word goes if it lies in ``window`` consecutive words that also start in a
    document with a smaller doc_id, as the texts were given. Rows that share a
    doc_id are one document and don't count against each other; rows without a
    doc_id are left alone. Returns doc_id, n_words, n_removed, ``whole`` and ``text``.
    """
    spark = docs.sparkSession
    ship_library(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    hits = materialize(docs.mapInArrow(pack_anchors(window, buckets), _PACKED)
                       .repartition(buckets, "bucket").sortWithinPartitions("bucket", "kind")
                       .mapInArrow(match_anchors, _REPLY)
                       .groupBy("doc_id").agg(F.collect_list("hashes").alias("hits")))
    touched = materialize(docs.join(hits.hint("shuffle_hash"), "doc_id"))
    lost = (touched.mapInArrow(extend_hits(window, buckets), _PACKED)
            .groupBy("bucket").applyInArrow(lost_windows, _REPLY)
            .groupBy("doc_id").agg(F.collect_list("hashes").alias("lost")))
    return (touched.select("doc_id", "text").join(lost.hint("shuffle_hash"), "doc_id")
            .mapInArrow(keep_words(window), _KEPT).where("n_removed > 0"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps when passages of 50 words or more stay only where they occur first."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ship_library(spark)
    every = (docs.mapInArrow(keep_words(WINDOW), _KEPT)
             .select("doc_id", "n_words", F.sha2("whole", 256).alias("whole")))
    cut = (documents_with_repeats(docs)
           .select("doc_id", F.sha2("whole", 256).alias("whole"), "n_removed", F.sha2("text", 256).alias("kept"))
           .dropDuplicates(["doc_id", "whole"]))
    return (every.join(cut, ["doc_id", "whole"], "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("kept", "whole").alias("kept_sha256")))
