"""Column expressions over token matrices and vectors.

A token matrix is ``array<array<float>>`` with one row per token; a vector is
``array<float>``. All arithmetic widens cells to double before it adds or
multiplies. Everything here is a built-in higher-order function evaluated in
the JVM, so it runs inside the scan's stage without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    A higher-order function re-evaluates every expression its lambda
    captures, once per element; binding the value through a one-element
    array computes it once per row instead.
    """
    return F.get(F.transform(F.array(value), body), 0)


def token_count(tokens: Column | str) -> Column:
    """Number of token rows; null for a null matrix, 0 for an empty one."""
    return F.array_size(_col(tokens))


def row_length(tokens: Column | str) -> Column:
    """Length of the first token row; null when the matrix is null or empty."""
    return F.array_size(F.get(_col(tokens), 0))


def is_rectangular(tokens: Column | str) -> Column:
    """True when every row has the first row's length (false for null rows)."""
    t = _col(tokens)
    first = row_length(t)
    return F.coalesce(F.forall(t, lambda r: F.array_size(r) == first), F.lit(False))


def is_finite(x: Column) -> Column:
    """True for a non-null cell that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(_INF))


def all_finite_matrix(tokens: Column | str) -> Column:
    return F.coalesce(F.forall(_col(tokens), lambda r: F.forall(r, is_finite)),
                      F.lit(False))


def all_finite_vector(vector: Column | str) -> Column:
    return F.coalesce(F.forall(_col(vector), is_finite), F.lit(False))


def is_nonempty_matrix(tokens: Column | str) -> Column:
    """Non-null, at least one row, and a first row with at least one cell."""
    t = _col(tokens)
    return t.isNotNull() & (F.array_size(t) > 0) & (F.coalesce(row_length(t), F.lit(0)) > 0)


def is_valid_matrix(tokens: Column | str) -> Column:
    """Non-null, non-empty, rectangular, and every cell finite."""
    t = _col(tokens)
    return is_nonempty_matrix(t) & is_rectangular(t) & all_finite_matrix(t)


def column_mean(tokens: Column | str) -> Column:
    """Unweighted column mean of a rectangular matrix, as ``array<double>``.

    ``v[d] = sum_t m[t][d] / T``, adding rows in order. NaN and infinite cells
    propagate by IEEE arithmetic. Null for a null or empty matrix.
    """
    t = _col(tokens)
    n = F.array_size(t)
    dim = row_length(t)
    pooled = F.transform(
        F.sequence(F.lit(0), dim - 1),
        lambda d: F.aggregate(t, F.lit(0.0),
                              lambda acc, r: acc + F.get(r, d).cast("double")) / n)
    return F.when(t.isNotNull() & (n > 0) & (dim > 0), pooled)


def to_float_array(vector: Column | str) -> Column:
    return F.transform(_col(vector), lambda x: x.cast("float"))


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product in double; null when the lengths differ."""
    a, b = _col(a), _col(b)
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.when(F.array_size(a) == F.array_size(b),
                  F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x))


def sum_squares(v: Column | str) -> Column:
    return F.aggregate(_col(v), F.lit(0.0),
                       lambda acc, x: acc + x.cast("double") * x.cast("double"))


def norm(v: Column | str) -> Column:
    """Euclidean length in double."""
    return F.sqrt(sum_squares(v))


def scale(v: Column | str, factor: Column) -> Column:
    return F.transform(_col(v), lambda x: x.cast("double") * factor)


def unit(v: Column | str) -> Column:
    """The vector divided by its length, in double; null for a zero vector."""
    v = _col(v)
    return let(norm(v), lambda n: F.when(n > 0, F.transform(v, lambda x: x.cast("double") / n)))


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine of two vectors in double; null when either has zero length."""
    denominator = norm(a) * norm(b)
    return F.try_divide(dot(a, b), F.when(denominator > 0, denominator))


def head_rows(tokens: Column | str, rows: int = 3, cells: int = 10) -> Column:
    """The first ``rows`` token rows, each cut to its first ``cells`` values."""
    return F.transform(F.slice(_col(tokens), 1, rows), lambda r: F.slice(r, 1, cells))


def cell_stats_columns(df, tokens: str, prefix: str = ""):
    """Add min, max, mean and population std over all cells of a matrix.

    Ragged rows are included. All four are null when the matrix is null or
    empty or holds any non-finite cell. The mean is computed first, in its
    own projection, so the second pass reads it instead of recomputing it.
    """
    cells = f"{prefix}__cells"
    n = f"{prefix}__n"
    ok = f"{prefix}__ok"
    t = F.col(tokens)
    out = (df
           .withColumn(cells, F.transform(F.flatten(t), lambda x: x.cast("double")))
           .withColumn(n, F.array_size(F.col(cells)))
           .withColumn(ok, t.isNotNull() & (F.col(n) > 0) & all_finite_matrix(t))
           .withColumn(f"{prefix}mean", F.when(
               F.col(ok),
               F.aggregate(F.col(cells), F.lit(0.0), lambda acc, x: acc + x) / F.col(n))))
    mean = F.col(f"{prefix}mean")
    return (out
            .withColumn(f"{prefix}min", F.when(F.col(ok), F.array_min(F.col(cells))))
            .withColumn(f"{prefix}max", F.when(F.col(ok), F.array_max(F.col(cells))))
            .withColumn(f"{prefix}std", F.when(F.col(ok), F.sqrt(
                F.aggregate(F.col(cells), F.lit(0.0),
                            lambda acc, x: acc + (x - mean) * (x - mean)) / F.col(n))))
            .drop(cells, n, ok))
