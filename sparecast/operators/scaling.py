"""Min-max scaling per series with the statistics needed to undo it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _attach(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Joins one stats row per group; a constant key stands in for global statistics."""
    if keys:
        return df.join(stats, on=list(keys), how="left")
    return df.withColumn("_all", F.lit(0)).join(stats.withColumn("_all", F.lit(0)), on="_all").drop("_all")


def minmax_stats(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (), fit_on=None) -> DataFrame:
    """Per group: ``{c}_lo`` and ``{c}_hi`` = min and max of the non-null values of each
    column, over the rows ``fit_on`` selects (all rows by default)."""
    src = df if fit_on is None else df.where(fit_on)
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}_lo"), F.max(c).alias(f"{c}_hi")]
    return src.groupBy(*keys).agg(*aggs)


def minmax_scale(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (), fit_on=None,
                 stats: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scales each column to [0, 1] per group: (x - lo) / (hi - lo), 0 for a constant column,
    NULL for NULL. Returns ``(scaled, stats)``; the join is on the group keys (one stats row
    per group, so the join never fans out)."""
    stats = stats if stats is not None else minmax_stats(df, cols, keys, fit_on)
    joined = _attach(df, stats, keys)
    scaled = {}
    for c in cols:
        lo, hi = F.col(f"{c}_lo"), F.col(f"{c}_hi")
        scaled[c] = F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))
        scaled[c] = F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(scaled[c])
    out = joined.withColumns(scaled).drop(*[f"{c}_{s}" for c in cols for s in ("lo", "hi")])
    return out, stats


def minmax_inverse(df: DataFrame, stats: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Back to original units: x * (hi - lo) + lo, with a range of 1 for constant columns
    (their scaled value is 0, so they return to lo). No clipping."""
    joined = _attach(df, stats, keys)
    out = {}
    for c in cols:
        lo, hi = F.col(f"{c}_lo"), F.col(f"{c}_hi")
        rng = F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)
        out[c] = F.col(c) * rng + lo
    return joined.withColumns(out).drop(*[f"{c}_{s}" for c in cols for s in ("lo", "hi")])
