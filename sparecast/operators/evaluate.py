"""Forecast evaluation: pair scoring, and per group the MAPE and the distribution of errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.numeric import ERROR_EDGES, abs_pct_error, error_band

SHARE_COLUMNS = ["share_0_10", "share_10_30", "share_30_50", "share_50_100", "share_over_100"]


def score_pairs(pairs: DataFrame, actual: str = "actual", forecast: str = "forecast") -> DataFrame:
    """Adds ``error`` = |forecast - actual| / actual (NULL for a zero actual or a missing
    side) and its ``band``."""
    return pairs.withColumn("error", abs_pct_error(actual, forecast)).withColumn("band", error_band("error"))


def accuracy_summary(scored: DataFrame, by: Sequence[str] = ("month",), zero_actual=None,
                     edges: Sequence[float] = ERROR_EDGES, more: dict[str, Column] | None = None) -> DataFrame:
    """Per group: n_scored (non-null errors), mape (their mean), n_zero_actual (rows for which
    ``zero_actual`` holds; default: actual = 0) and the share of scored errors in each
    left-closed bin over the errors falling in any bin (0 when none does). ``more`` names further
    aggregates."""
    e = F.col("error")
    zero = (F.col("actual") == 0) if zero_actual is None else zero_actual
    binned = (e >= edges[0]) & (e < edges[-1])
    aggs = [
        F.count(e).alias("n_scored"),
        F.avg(e).alias("mape"),
        F.count_if(zero).alias("n_zero_actual"),
        F.count_if(binned).alias("_binned"),
        *[c.alias(name) for name, c in (more or {}).items()],
    ]
    for lo, hi, name in zip(edges[:-1], edges[1:], SHARE_COLUMNS):
        aggs.append(F.count_if((e >= lo) & (e < hi)).alias(f"_{name}"))
    out = scored.groupBy(*by).agg(*aggs)
    shares = {
        name: F.when(F.col("_binned") > 0, F.col(f"_{name}") / F.col("_binned")).otherwise(F.lit(0.0))
        for name in SHARE_COLUMNS
    }
    return out.withColumns(shares).drop("_binned", *[f"_{n}" for n in SHARE_COLUMNS])
