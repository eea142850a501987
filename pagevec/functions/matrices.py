"""Per-page matrix facts computed on Arrow batches with NumPy.

Higher-order SQL functions are interpreted element by element; a page of
1024 × 128 cells costs several passes of that per statistic. Here a batch's
matrices arrive as one flat float buffer with row offsets, so shape,
validity and cell statistics of every page in the batch are a handful of
vectorised reductions. The matrices themselves are not sent back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagevec.session import ship_library

#: Cells whose facts are computed at once; every one takes about 100 bytes meanwhile.
FACT_CELLS = 1 << 18

FACT_FIELDS = (("rows", pa.int32(), "int"), ("cols", pa.int32(), "int"),
               ("rectangular", pa.bool_(), "boolean"), ("finite", pa.bool_(), "boolean"),
               ("valid", pa.bool_(), "boolean"), ("min", pa.float64(), "double"),
               ("max", pa.float64(), "double"), ("mean", pa.float64(), "double"),
               ("std", pa.float64(), "double"))


def _segment_reduce(op, x: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``op`` over consecutive segments; segments with no cells give NaN."""
    out = np.full(len(starts), np.nan)
    has = counts > 0
    if has.any():
        idx = starts[has]
        end = starts[has][-1] + counts[has][-1]
        out[has] = op.reduceat(x[:end], idx) if len(idx) else []
    return out


def page_facts(tokens: pa.Array) -> dict[str, pa.Array]:
    """rows, cols, rectangular, finite, valid, min, max, mean, std per matrix.

    ``rectangular``: non-null with at least one row, every row as long as the
    first. ``finite``: non-null with no NaN or infinite cell. ``valid``:
    non-null, non-empty, rectangular, every cell finite. The
    statistics cover every cell (ragged rows included) and are null for a
    null or empty matrix or one with a non-finite cell (whose NaN and
    infinite intermediate values are expected and masked).
    """
    with np.errstate(invalid="ignore", over="ignore"):
        return _page_facts(tokens)


def _page_facts(tokens: pa.Array) -> dict[str, pa.Array]:
    if isinstance(tokens, pa.ChunkedArray):
        tokens = tokens.combine_chunks()
    n = len(tokens)
    null = ~np.asarray(tokens.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    outer = tokens.offsets.to_numpy()
    outer = outer - outer[0]
    inner = tokens.flatten()
    inner_off = inner.offsets.to_numpy()
    inner_off = inner_off - inner_off[0]
    x = inner.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.diff(outer)
    row_len = np.diff(inner_off)
    cell_start = inner_off[outer[:-1]]
    cells = inner_off[outer[1:]] - cell_start
    first = np.where(rows > 0, row_len[np.minimum(outer[:-1], len(row_len) - 1)] if len(row_len) else 0, 0)
    # Rectangular: every row of the page has the first row's length.
    same = row_len == np.repeat(first, rows) if len(row_len) else np.zeros(0, dtype=bool)
    rect = _segment_reduce(np.minimum, same.astype(np.float64), outer[:-1], rows) == 1
    bad = (~np.isfinite(x)).astype(np.float64)
    nonfinite = _segment_reduce(np.maximum, bad, cell_start, cells) == 1
    sums = _segment_reduce(np.add, x, cell_start, cells)
    mean = sums / np.where(cells > 0, cells, 1)
    dev = x[:cell_start[-1] + cells[-1]] - np.repeat(mean, cells) if n else x
    sq = _segment_reduce(np.add, dev * dev, cell_start, cells)
    std = np.sqrt(sq / np.where(cells > 0, cells, 1))
    mn = _segment_reduce(np.minimum, x, cell_start, cells)
    mx = _segment_reduce(np.maximum, x, cell_start, cells)
    has_stats = ~null & (cells > 0) & ~nonfinite
    valid = has_stats & (rows > 0) & (first > 0) & rect
    rows_out = np.where(null, 0, rows).astype(np.int32)
    cols_out = first.astype(np.int32)

    def col(values, mask, typ):
        return pa.array(values, type=typ, mask=mask)

    return {
        "rows": col(rows_out, null, pa.int32()),
        "cols": col(cols_out, null | (rows == 0), pa.int32()),
        "rectangular": pa.array(~null & (rows > 0) & rect, type=pa.bool_()),
        "finite": pa.array(~null & ~nonfinite, type=pa.bool_()),
        "valid": pa.array(valid, type=pa.bool_()),
        "min": col(mn, ~has_stats, pa.float64()),
        "max": col(mx, ~has_stats, pa.float64()),
        "mean": col(mean, ~has_stats, pa.float64()),
        "std": col(std, ~has_stats, pa.float64()),
    }


def cell_slices(tokens: pa.Array, cells: int = FACT_CELLS) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive runs of matrices with at most ``cells`` cells; a larger matrix stands alone."""
    rows = tokens.offsets.to_numpy()
    ends = tokens.values.offsets.to_numpy()[rows]
    start = 0
    while start < len(tokens):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + cells, side="right")) - 1)
        yield start, stop - start
        start = stop


def matrices_from_arrow(tokens: pa.Array) -> list[np.ndarray | None]:
    """One float32 matrix per row of a ``list<list<float>>`` array.

    Rectangular rows become (T, D) views over the Arrow buffer without a
    copy through Python lists; ragged rows become lists of row arrays; a null
    matrix is None.
    """
    if isinstance(tokens, pa.ChunkedArray):
        tokens = tokens.combine_chunks()
    null = ~np.asarray(tokens.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    outer = tokens.offsets.to_numpy()
    outer = outer - outer[0]
    inner = tokens.flatten()
    inner_off = inner.offsets.to_numpy()
    inner_off = inner_off - inner_off[0]
    values = inner.flatten().to_numpy(zero_copy_only=False)
    out: list[np.ndarray | None] = []
    for i in range(len(tokens)):
        if null[i]:
            out.append(None)
            continue
        r0, r1 = outer[i], outer[i + 1]
        starts, ends = inner_off[r0:r1], inner_off[r0 + 1:r1 + 1]
        lengths = ends - starts
        if len(lengths) and (lengths == lengths[0]).all():
            out.append(values[starts[0]:ends[-1]].reshape(len(lengths), lengths[0]))
        elif len(lengths) == 0:
            out.append(np.zeros((0, 0), dtype=values.dtype))
        else:
            out.append([values[a:b] for a, b in zip(starts, ends)])
    return out


def with_page_facts(df: DataFrame, tokens: str = "tokens", keep_tokens: bool = False) -> DataFrame:
    """``df`` with rows, cols, valid, min, max, mean and std of each matrix."""
    ship_library(df.sparkSession)
    passing = [f for f in df.schema.fields if keep_tokens or f.name != tokens]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in passing)
    ddl += ", " + ", ".join(f"{name} {sql}" for name, _, sql in FACT_FIELDS)
    keep = [f.name for f in passing]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(*part) for part in cell_slices(whole.column(tokens))):
                facts = page_facts(batch.column(tokens))
                arrays = [batch.column(name) for name in keep] + [facts[name] for name, _, _ in FACT_FIELDS]
                names = keep + [name for name, _, _ in FACT_FIELDS]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, ddl)
