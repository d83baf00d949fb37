"""Gap filling: shared daily calendars and per-series regular frequencies.

Both operators work on sparse daily rows with one window by series (bounded: at most one
row per series and day) and generate the missing days with ``sequence``; no calendar table
is joined and no dense rows are shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def fill_gaps(daily: DataFrame, keys: Sequence[str], ds: str, y: str, start: dt.date, end: dt.date,
              fill: float = 0.0) -> DataFrame:
    """Every series of ``daily`` on the calendar ``[start, end]`` (both included), ``fill``
    where it has no row. Rows outside the calendar add nothing, but their series stays.

    ``daily`` must hold at most one row per series and day. Each in-calendar row emits the
    gap since the previous one and itself; the last one also emits the tail to ``end``; a
    series without in-calendar rows emits the whole calendar from its single NULL-day row.
    """
    lo, hi = F.lit(start), F.lit(end)
    inside = (F.col(ds) >= lo) & (F.col(ds) <= hi)
    w = Window.partitionBy(*keys).orderBy(F.col("_d").asc_nulls_last())
    staged = daily.select(*keys, F.when(inside, F.col(ds)).alias("_d"), F.col(y).alias("_y")).select(
        *keys, "_d", "_y",
        F.lag("_d").over(w).alias("_prev"), F.lead("_d").over(w).alias("_next"),
        F.row_number().over(w).alias("_rn"),
    )
    first = F.coalesce(F.date_add("_prev", 1), lo)
    last = F.when(F.col("_next").isNull(), hi).otherwise(F.col("_d"))
    # NULL days sort last, so a NULL day in row 1 means the series has no in-calendar row.
    days = F.when(F.col("_d").isNotNull(), F.sequence(first, last)).when(
        F.col("_rn") == 1, F.sequence(lo, hi))
    out = staged.select(*keys, "_d", "_y", F.explode(days).alias(ds))
    return out.select(*keys, ds, F.when(F.col(ds) == F.col("_d"), F.col("_y")).otherwise(F.lit(fill)).alias(y))


def regularize(daily: DataFrame, keys: Sequence[str], ds: str, y: str) -> DataFrame:
    """Each series on a daily frequency between its own first and last ``ds``; inserted
    days carry NULL ``y``. ``daily`` must hold at most one row per series and day."""
    w = Window.partitionBy(*keys).orderBy(ds)
    prev = F.lag(ds).over(w)
    staged = daily.select(*keys, F.col(ds).alias("_d"), F.col(y).alias("_y"), prev.alias("_prev"))
    first = F.coalesce(F.date_add("_prev", 1), F.col("_d"))
    out = staged.select(*keys, "_d", "_y", F.explode(F.sequence(first, F.col("_d"))).alias(ds))
    return out.select(*keys, ds, F.when(F.col(ds) == F.col("_d"), F.col("_y")).alias(y))
