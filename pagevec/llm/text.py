"""Words, letters and hashes of texts, shared by the corpus operators."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64


def word_count(text: str | Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def is_held_out(key: str) -> Column:
    """True for the fifth of the rows that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has the name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def letters(text: str) -> np.ndarray:
    """The code points of a text, with 1 for everything but letters."""
    cp = code_points(text).astype(np.int64)
    return np.where(_letters()[cp], cp, 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_POWERS: dict[np.uint64, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1 modulo 2**64; a worker keeps the longest row it needed."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 14), base, np.uint64)
        known[0] = 1
        _POWERS[base] = known = np.multiply.accumulate(known)
    return known[:n]


_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each start and end.

    Polynomial prefix sums modulo 2**64 make every hash one subtraction and
    one product, whatever the length of its run.
    """
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(_MULTIPLIER, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, n + 1)[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values; none if there are fewer."""
    starts = np.arange(max(len(values) - length + 1, 0))
    return run_hashes(values, starts, starts + length)


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word of UTF-8 bytes."""
    inside = np.concatenate([[False], ~_SPACE[data], [False]]).astype(np.int8)
    step = np.diff(inside)
    return np.nonzero(step == 1)[0], np.nonzero(step == -1)[0]


def hash_words(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of every word of UTF-8 bytes; ``lower`` folds A-Z first."""
    starts, ends = word_bounds(data)
    return run_hashes((_LOWER[data] if lower else data).astype(np.uint64), starts, ends)


def utf8_rows(column: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of each row, as views on the batch; null counts as empty."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
