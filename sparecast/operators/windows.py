"""Window operators over ordered series: trimming, lags, trailing statistics, clipping,
positional splits and sliding sequences.

Every window here is partitioned by the series key, so each task holds whole series only;
series are bounded (months of one part, days of one panel or series). Windows sharing one
specification are evaluated by one Window node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def trim_leading_zeros(df: DataFrame, keys: Sequence[str], ds: str, y: str) -> DataFrame:
    """Drops each series' rows before its first row whose ``y`` is not 0 (NULL counts as
    not 0), and so drops all-zero series. Rows sharing ``ds`` with the first non-zero row
    stay (a range frame includes peers); later zeros stay."""
    w = Window.partitionBy(*keys).orderBy(ds).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    nonzero = F.max(F.when(F.col(y).isNull() | (F.col(y) != 0), F.lit(1)).otherwise(F.lit(0))).over(w)
    return df.withColumn("_seen", nonzero).where(F.col("_seen") == 1).drop("_seen")


def _order(ds: str, tiebreak: Sequence[str]):
    return [F.col(ds).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]


def lag_features(df: DataFrame, keys: Sequence[str], ds: str, y: str, lags: Sequence[int] = range(1, 12),
                 prefix: str = "lag_", tiebreak: Sequence[str] = ()) -> DataFrame:
    """``prefix{i}`` = ``y`` i rows back in ``ds`` order (by row, not by calendar); rows tied
    on ``ds`` are ordered by ``tiebreak`` so that repeated runs agree."""
    w = Window.partitionBy(*keys).orderBy(*_order(ds, tiebreak))
    return df.withColumns({f"{prefix}{i}": F.lag(y, i).over(w).cast("double") for i in lags})


def trailing_stats(df: DataFrame, keys: Sequence[str], ds: str, y: str, n: int = 6,
                   quantiles: Sequence[float] = (0.25, 0.5, 0.85), prefix: str = "prev6_",
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """Max, min, mean and linearly interpolated quantiles of the up to ``n`` previous rows'
    non-null ``y`` (the current row excluded); NULL on a series' first row. The row order
    is that of ``lag_features`` with the same ``tiebreak``."""
    w = Window.partitionBy(*keys).orderBy(*_order(ds, tiebreak)).rowsBetween(-n, -1)
    v = F.col(y)
    cols = {
        f"{prefix}max": F.max(v).over(w),
        f"{prefix}min": F.min(v).over(w),
        f"{prefix}mean": F.avg(v).over(w),
    }
    qs = F.percentile(v, [float(q) for q in quantiles]).over(w)
    staged = df.withColumns(cols).withColumn("_qs", qs)
    names = {f"{prefix}q{round(q * 100):02d}": F.col("_qs")[i] for i, q in enumerate(quantiles)}
    return staged.withColumns(names).drop("_qs")


def clip_to_baseline(df: DataFrame, keys: Sequence[str], ds: str, y: str, anchor, n: int = 6,
                     lo: float = 0.15, hi: float = 0.85) -> DataFrame:
    """From ``anchor`` on, clamps ``y`` to the ``lo`` and ``hi`` quantiles (linear
    interpolation) of each series' last ``n`` rows before ``anchor``. The bounds are fixed
    per series; a series without baseline rows is not clipped. Adds lower, upper, clipped;
    keeps rows on or after the anchor."""
    a = F.lit(anchor).cast(df.schema[ds].dataType)
    before = Window.partitionBy(*keys).orderBy(F.when(F.col(ds) < a, F.col(ds)).desc_nulls_last())
    series = Window.partitionBy(*keys)
    in_base = (F.col(ds) < a) & (F.row_number().over(before) <= n)
    staged = df.withColumn("_base", F.when(in_base, F.col(y)))
    bounds = F.percentile(F.col("_base"), [float(lo), float(hi)]).over(series)
    staged = staged.withColumn("_b", bounds).where(F.col(ds) >= a)
    lower, upper = F.col("_b")[0], F.col("_b")[1]
    v = F.col(y)
    clipped = F.when(v < lower, lower).when(v > upper, upper).otherwise(v)
    return staged.select(*[c for c in df.columns], lower.alias("lower"), upper.alias("upper"), clipped.alias("clipped"))


def positions(df: DataFrame, keys: Sequence[str], ds: str, name: str = "position") -> DataFrame:
    """1-based row position per series in ``ds`` order (ties in any order)."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(ds)))


def split_by_fraction(df: DataFrame, keys: Sequence[str], ds: str, train: float = 0.8,
                      split: str = "split") -> DataFrame:
    """Per series: first floor(train x n) rows in ``ds`` order are 'train', the rest 'test'.
    Adds ``position`` (1-based) and ``split``."""
    w = Window.partitionBy(*keys).orderBy(ds)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    staged = df.withColumn("position", F.row_number().over(w)).withColumn("_n", n)
    cut = F.floor(F.lit(float(train)) * F.col("_n"))
    return staged.withColumn(split, F.when(F.col("position") <= cut, "train").otherwise("test")).drop("_n")


def sequence_windows(df: DataFrame, keys: Sequence[str], ds: str, features: Sequence[str],
                     length: int = 10, sample: str = "sample") -> DataFrame:
    """Sliding samples per series: ``x`` = the ``length`` previous feature vectors in order,
    ``y`` = the current vector, ``target_ds`` = the current ``ds``; only full windows.
    ``sample`` numbers the samples from 0."""
    w = Window.partitionBy(*keys).orderBy(ds)
    vec = F.array(*[F.col(f).cast("double") for f in features])
    staged = df.select(*keys, F.col(ds).alias("target_ds"), vec.alias("y"),
                       F.collect_list(vec).over(w.rowsBetween(-length, -1)).alias("x"),
                       (F.row_number().over(w) - 1 - length).alias(sample))
    return staged.where(F.col(sample) >= 0).select(*keys, F.col(sample).cast("int"), "target_ds", "x", "y")


def trailing_quantiles(df: DataFrame, keys: Sequence[str], ds: str, y: str, n: int = 6,
                       qs: Sequence[float] = (0.25, 0.5, 0.85), prefix: str = "prev6_") -> DataFrame:
    """Only the interpolated quantiles of ``trailing_stats``."""
    names = [f"{prefix}q{round(q * 100):02d}" for q in qs]
    out = trailing_stats(df, keys, ds, y, n, qs, prefix)
    return out.drop(f"{prefix}max", f"{prefix}min", f"{prefix}mean").select(*df.columns, *names)
