"""Distributed ranks and exact quantiles that never put a whole group into one task.

A window ``partitionBy(group).orderBy(value)`` sends every row of a group to one task; with
a group holding a third of the data that task is the whole job. Here the rows are range
partitioned on ``(group, value)`` instead, so a hot group spreads over many partitions; the
partitioned rows are checkpointed once, so every later branch sees the same partitions.
Ranks inside a partition come from a window on the partition id (bounded by the partition
size), and each partition's offset within its group comes from a small table with one row
per (partition, group) pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparecast.sources.storage import work_root


def _num_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def cumulative_counts(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                      weight: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Adds ``_cum`` = sum of ``weight`` (1 per row when None) over the rows of the group up
    to and including this row in ``order`` (ties broken by partition order), and ``_total`` =
    the group's whole sum.

    Range partitioning on ``group + order`` keeps every task bounded; the per-partition
    offsets are a table of at most (partitions x groups spanning a boundary) rows.
    """
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    n = num_partitions or _num_partitions(df)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # The range boundaries come from a sample taken each time the exchange runs; both
    # branches below must see the same partitions, so the ranged rows are checkpointed to
    # the reliable checkpoint folder (this also cuts the lineage for a lost executor).
    work_root(df.sparkSession)
    ranged = (
        df.withColumn("_w", w)
        .repartitionByRange(n, *[F.col(g) for g in group], *order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_pid", *group).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum("_w").over(within))
    totals = ranged.groupBy("_pid", *group).agg(F.sum("_w").alias("_part_total"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *group,
        F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_offset"),
        F.sum("_part_total").over(Window.partitionBy(*group)).alias("_total"),
    )
    joined = local.join(offsets, on=["_pid", *group], how="inner")
    return joined.withColumn("_cum", F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset", "_w")


def dense_codes(df: DataFrame, group: Sequence[str], value: str, code: str = "code") -> DataFrame:
    """Codes 0, 1, 2, ... for the distinct non-null ``value`` of each group, ascending by code
    point; NULL values get code -1. One row per group and distinct value."""
    distinct = df.select(*group, value).distinct()
    present = distinct.where(F.col(value).isNotNull())
    ranked = cumulative_counts(present, group, [value]).withColumn(code, (F.col("_cum") - 1).cast("int"))
    nulls = distinct.where(F.col(value).isNull()).withColumn(code, F.lit(-1))
    return ranked.drop("_cum", "_total").unionByName(nulls)


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str, qs: Sequence[float],
                    names: Sequence[str]) -> DataFrame:
    """Exact quantiles with linear interpolation (position q x (n - 1) of the sorted
    non-null values, 0-based) per group, without holding a group in one task.

    Values are first reduced to (group, value, count) with map-side combining, so a hot
    group costs one row per distinct value; those rows are ranked by ``cumulative_counts``.
    Each value row covers the 0-based ranks ``[_cum - _c, _cum - 1]`` and emits itself for
    every target rank it covers, so only 2 x len(qs) rows per group reach the final
    aggregation. Groups without non-null values are absent.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("_c"))
    cum = cumulative_counts(counts, group, [value], weight="_c")
    first = F.col("_cum") - F.col("_c")
    last = F.col("_cum") - 1
    hits = []
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("_total") - 1)
        for end, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hits.append(F.when((rank >= first) & (rank <= last),
                               F.struct(F.lit(i).alias("q"), F.lit(end).alias("end"), pos.alias("pos"),
                                        F.col(value).cast("double").alias("v"))))
    picked = cum.select(*group, F.explode(F.filter(F.array(*hits), lambda h: h.isNotNull())).alias("h"))
    aggs = []
    for i, name in enumerate(names):
        sel = F.col("h.q") == i
        v_lo = F.max(F.when(sel & (F.col("h.end") == "lo"), F.col("h.v")))
        v_hi = F.max(F.when(sel & (F.col("h.end") == "hi"), F.col("h.v")))
        pos = F.max(F.when(sel, F.col("h.pos")))
        aggs.append((v_lo + (pos - F.floor(pos)) * (v_hi - v_lo)).alias(name))
    return picked.groupBy(*group).agg(*aggs)
