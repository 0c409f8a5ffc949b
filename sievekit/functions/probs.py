"""Column expressions over class-probability arrays (``array<double>``).

All of them are native higher-order functions, evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_complete(p: Column | str, n_classes: int = 10) -> Column:
    """True when the array has exactly ``n_classes`` non-null values."""
    p = _c(p)
    return p.isNotNull() & (F.size(p) == n_classes) & ~F.exists(p, lambda x: x.isNull())


def top_prob(p: Column | str) -> Column:
    return F.array_max(_c(p))


def argmax(p: Column | str) -> Column:
    """0-based index of the largest value; ties go to the lower index."""
    p = _c(p)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def entropy(p: Column | str) -> Column:
    """-sum p ln p with 0 ln 0 = 0; probabilities are used as given."""
    return -F.aggregate(
        _c(p), F.lit(0.0), lambda acc, x: acc + F.when(x > 0, x * F.ln(x)).otherwise(F.lit(0.0))
    )


def margin(p: Column | str) -> Column:
    """Largest minus second largest value (equal values count twice)."""
    s = F.sort_array(_c(p), asc=False)
    return s[0] - s[1]


def one_minus_top(p: Column | str) -> Column:
    return F.lit(1.0) - F.array_max(_c(p))


def element_mean(arrays: Column | str, n: int) -> Column:
    """Element-wise mean of an ``array<array<double>>`` of equal-length rows."""
    a = _c(arrays)
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.aggregate(a, F.lit(0.0), lambda acc, row: acc + row[i]) / F.size(a),
    )


def clip_normalise(p: Column | str, eps: float = 1e-15) -> Column:
    """Clip every value to [eps, 1 - eps] and divide the row by its sum."""
    clipped = F.transform(_c(p), lambda x: F.least(F.greatest(x, F.lit(eps)), F.lit(1.0 - eps)))
    total = F.aggregate(clipped, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(clipped, lambda x: x / total)
