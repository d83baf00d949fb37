"""Numeric column expressions: rounding, thresholds, percentage errors and error bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Left-closed error bins and their labels: [0, 0.1), [0.1, 0.3), [0.3, 0.5), [0.5, 1), [1, 100000).
ERROR_EDGES = (0.0, 0.1, 0.3, 0.5, 1.0, 100000.0)
ERROR_LABELS = ("0-10%", "10%-30%", "30%-50%", "50%-100%", ">100%")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that comparisons and sums treat it as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def missing_as_zero(c: Column | str) -> Column:
    """NULL and NaN become 0 (a missing quantity adds nothing to a sum)."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Scale by 10**digits, round half to even, scale back (8.345 -> 8.35, 0.125 -> 0.12)."""
    scale = float(10**digits)
    return F.rint(_col(c) * scale) / scale


def replace_below(c: Column | str, threshold: float, value: float) -> Column:
    """Values strictly below ``threshold`` (negatives included) become ``value``."""
    c = _col(c)
    return F.when(c < threshold, F.lit(value)).otherwise(c)


def abs_pct_error(actual: Column | str, forecast: Column | str) -> Column:
    """|forecast - actual| / actual; the divisor keeps its sign; NULL when actual is 0."""
    a, f = _col(actual), _col(forecast)
    return F.when(a != 0, F.abs(f - a) / a)


def error_band(c: Column | str, edges: Sequence[float] = ERROR_EDGES,
               labels: Sequence[str] = ERROR_LABELS) -> Column:
    """Left-closed bin label of an error; NULL when missing or outside [edges[0], edges[-1])."""
    c = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c >= lo) & (c < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def array_sum(arr: Column) -> Column:
    """Sum of a double array, NULL elements adding 0."""
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def array_mean_std(arr: Column) -> tuple[Column, Column]:
    """Mean and sample standard deviation (two-pass) of a non-null double array."""
    n = F.size(arr).cast("double")
    mean = array_sum(arr) / n
    # As the variable of an outer function the mean is computed once, not again for every element.
    ss = F.transform(F.array(mean), lambda m: F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m)))[0]
    std = F.when(n >= 2, F.sqrt(ss / (n - 1)))
    return mean, std
