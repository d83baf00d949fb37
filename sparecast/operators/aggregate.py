"""Aggregations: daily and monthly sums, counts, distinct values and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.numeric import missing_as_zero
from sparecast.operators.ranking import exact_quantiles


def daily_demand(valid: DataFrame, keys: Sequence[str], ds: str = "ds", y: str = "qty") -> DataFrame:
    """Sum of ``y`` per series and day (NULL and NaN add 0); days without rows are absent."""
    return valid.groupBy(*keys, ds).agg(F.sum(missing_as_zero(y)).alias(y))


def monthly_rollup(valid: DataFrame, keys: Sequence[str], ds: str = "ds", y: str = "qty",
                   count: str | None = "n_rows") -> DataFrame:
    """Sum of ``y`` (missing adds 0) and the row count per series, year and month of ``ds``;
    partial months count as they are and months without rows are absent."""
    aggs = [F.sum(missing_as_zero(y)).alias(y)]
    if count:
        aggs.append(F.count("*").alias(count))
    grouped = valid.groupBy(*keys, F.year(ds).cast("int").alias("year"), F.month(ds).cast("int").alias("month"))
    return grouped.agg(*aggs)


def count_rows(df: DataFrame, where: Column | None = None, name: str = "n_rows") -> DataFrame:
    """One row with the number of rows, optionally filtered."""
    src = df if where is None else df.where(where)
    return src.agg(F.count("*").alias(name))


def distinct_values(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    """Distinct values of ``col`` as stored (NULL is a value of its own)."""
    src = df if where is None else df.where(where)
    return src.select(col).distinct()


def count_series(df: DataFrame, col: str, name: str = "n_parts") -> DataFrame:
    """Exact number of distinct values of ``col``; NULL counts as one value."""
    return df.select(col).distinct().agg(F.count("*").alias(name))


QUARTILES = (0.25, 0.5, 0.75)


def describe_by(df: DataFrame, by: Sequence[str], y: str, quantiles: Sequence[float] = QUARTILES,
                names: Sequence[str] = ("q25", "q50", "q75"), approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample std, min, quantiles and max of non-null ``y`` per group.

    Exact quantiles (linear interpolation) come from the distributed ``exact_quantiles``;
    with ``approx_accuracy`` they come from ``percentile_approx`` instead, whose memory per
    group is bounded by the accuracy. A group whose values are all NULL has n = 0 and NULL
    statistics.
    """
    v = F.col(y)
    base = df.groupBy(*by).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
    )
    if approx_accuracy is not None:
        approx = df.groupBy(*by).agg(
            F.percentile_approx(v, list(quantiles), approx_accuracy).alias("_qs")
        ).select(*by, *[F.col("_qs")[i].cast("double").alias(n) for i, n in enumerate(names)])
        q = approx
    else:
        q = exact_quantiles(df, by, y, quantiles, names)
    # One row per group on both sides; a constant key stands in for an empty ``by``.
    keys = list(by) or ["_all"]
    if not by:
        base, q = base.withColumn("_all", F.lit(0)), q.withColumn("_all", F.lit(0))
    out = base.join(q, on=[base[k].eqNullSafe(q[k]) for k in keys], how="left")
    return out.select(*[base[b] for b in by], "n", "mean", "std", "min", *[q[n] for n in names], "max")


def segment_members(df: DataFrame, by: Sequence[str], col: str, name: str = "parts") -> DataFrame:
    """Distinct ``col`` values per combination of ``by`` (rows with a NULL in ``by`` left out),
    sorted ascending. Pairs are de-duplicated before the grouping shuffle."""
    cond = F.lit(True)
    for b in by:
        cond = cond & F.col(b).isNotNull()
    pairs = df.where(cond).select(*by, col).distinct()
    return pairs.groupBy(*by).agg(F.sort_array(F.collect_list(col)).alias(name))


def series_length_profile(df: DataFrame, keys: Sequence[str], y: str) -> DataFrame:
    """Statistics over the number of non-null ``y`` per series: n_parts, mean, std, min,
    quartiles and max."""
    per = df.groupBy(*keys).agg(F.count(F.col(y)).cast("double").alias("c"))
    stats = describe_by(per, [], "c")
    return stats.withColumnRenamed("n", "n_parts")


def split_summary(daily: DataFrame, ds: str, cutoff, split: str = "split") -> DataFrame:
    """First day, last day and number of calendar days of each side of ``cutoff`` over the
    days from the earliest to the latest ``ds`` (one global min / max, no day rows)."""
    span = daily.agg(F.min(ds).alias("lo"), F.max(ds).alias("hi"))
    cut = F.lit(cutoff).cast("date")
    sides = F.array(
        F.struct(F.lit("train").alias(split), F.col("lo").alias("first_ds"),
                 F.least(F.col("hi"), F.date_sub(cut, 1)).alias("last_ds")),
        F.struct(F.lit("test").alias(split), F.greatest(F.col("lo"), cut).alias("first_ds"),
                 F.col("hi").alias("last_ds")),
    )
    out = span.select(F.inline(sides))
    return out.where(F.col("first_ds") <= F.col("last_ds")).withColumn(
        "n_days", (F.datediff("last_ds", "first_ds") + 1).cast("long"))
