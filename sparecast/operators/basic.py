"""Thin DataFrame operators: projection, filters, missing values, splits, joins, ordering,
unions and thresholds. Each is one or two built-in DataFrame calls with the conventions the
jobs rely on spelled out."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparecast.functions.numeric import replace_below as replace_below_col


def project(df: DataFrame, cols: Sequence[str], casts: Mapping[str, str] | None = None,
            renames: Mapping[str, str] | None = None) -> DataFrame:
    """Selects ``cols``, casting and renaming some of them."""
    casts, renames = casts or {}, renames or {}
    return df.select(*[
        (F.col(c).cast(casts[c]) if c in casts else F.col(c)).alias(renames.get(c, c)) for c in cols
    ])


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (no trimming or case folding)."""
    return df.where(F.col(col) == F.lit(value))


def filter_since(df: DataFrame, col: str, start, inclusive: bool = True) -> DataFrame:
    """Lower bound on ``col``: ``>=`` when inclusive, else ``>``."""
    bound = F.lit(start)
    return df.where(F.col(col) >= bound if inclusive else F.col(col) > bound)


def filter_keys(df: DataFrame, col: str, values: Sequence | DataFrame) -> DataFrame:
    """Rows whose ``col`` is listed: ``isin`` for a short list, a left semi join when the
    list is itself a DataFrame (so it never passes through the Spark driver)."""
    if isinstance(values, DataFrame):
        return df.join(values.select(F.col(values.columns[0]).alias(col)).distinct(), on=col, how="left_semi")
    return df.where(F.col(col).isin(list(values)))


def fill_missing(df: DataFrame, cols: Sequence[str], value: float = 1.0) -> DataFrame:
    """NULL (and NaN) in ``cols`` become ``value``; other columns, keys included, untouched."""
    return df.withColumns({c: F.coalesce(F.when(~F.isnan(c), F.col(c)), F.lit(value)) for c in cols})


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``cols`` removed."""
    return df.dropna(subset=list(cols))


def replace_below(df: DataFrame, cols: Sequence[str], threshold: float, value: float) -> DataFrame:
    """Values strictly below ``threshold`` (negatives included) become ``value``."""
    return df.withColumns({c: replace_below_col(c, threshold, value) for c in cols})


def split_at_time(df: DataFrame, ds: str, cutoff, split: str = "split") -> DataFrame:
    """Adds ``split``: 'train' before ``cutoff``, 'test' at or after it, NULL without a time."""
    return df.withColumn(split, F.when(F.col(ds) < F.lit(cutoff), "train").when(F.col(ds) >= F.lit(cutoff), "test"))


def left_join(left: DataFrame, right: DataFrame, on: Sequence[str], suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Multi-key left join in which NULL keys match each other; other columns present on both
    sides get ``suffixes``. Repeated keys fan out."""
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lsel = [F.col(c).alias(c + suffixes[0] if c in clash else c) for c in left.columns]
    rsel = [F.col(c).alias(f"_r_{c}" if c in on else (c + suffixes[1] if c in clash else c)) for c in right.columns]
    lhs, rhs = left.select(*lsel), right.select(*rsel)
    cond = [lhs[c].eqNullSafe(rhs[f"_r_{c}"]) for c in on]
    return lhs.join(rhs, on=cond, how="left").drop(*[f"_r_{c}" for c in on])


def sort_series(df: DataFrame, keys: Sequence[str], ds: str) -> DataFrame:
    """Ascending by series and time, NULLs last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in [*keys, ds]])


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n, evaluated per partition then merged)."""
    return sort_series(df, order[:-1], order[-1]).limit(n)


def series_extract(df: DataFrame, keys: Sequence[str], ds: str, y: str, where: Column | None = None,
                   cutoff=None) -> DataFrame:
    """Ordered points of the chosen series: keys, ds, y, 1-based ``position`` and, with a
    cutoff, ``part`` = 'history' before it and 'future' from it on (the data of a chart)."""
    src = df if where is None else df.where(where)
    out = src.select(*keys, ds, y, F.row_number().over(Window.partitionBy(*keys).orderBy(ds)).alias("position"))
    if cutoff is not None:
        out = out.withColumn("part", F.when(F.col(ds) < F.lit(cutoff), "history").otherwise("future"))
    return out


def union_history(forecast: DataFrame, history: DataFrame) -> DataFrame:
    """Bag union by column name (forecast rows first), marked by a ``kind`` column when the
    inputs do not carry one."""
    if "kind" not in forecast.columns:
        forecast = forecast.withColumn("kind", F.lit("forecast"))
    if "kind" not in history.columns:
        history = history.withColumn("kind", F.lit("history"))
    return forecast.unionByName(history)


def sigma_threshold(monthly: DataFrame, keys: Sequence[str], y: str, k: float = 3.0,
                    name: str = "threshold") -> DataFrame:
    """``k`` sample standard deviations of ``y`` per series (NULL for a single row). The
    rows must already contain the zero months."""
    return monthly.groupBy(*keys).agg((F.lit(k) * F.stddev_samp(y)).alias(name))


def cap_forecast(forecast: DataFrame, thresholds: DataFrame, keys: Sequence[str], y: str = "value",
                 threshold: str = "threshold") -> DataFrame:
    """Forecast values above their series' threshold lowered to it; a series without a
    threshold (or a NULL one) is not capped. One threshold row per series, so no fan-out."""
    joined = forecast.join(thresholds.select(*keys, threshold), on=list(keys), how="left")
    capped = F.when(F.col(threshold).isNotNull() & (F.col(y) > F.col(threshold)), F.col(threshold)).otherwise(F.col(y))
    return joined.withColumn(y, capped).drop(threshold)
