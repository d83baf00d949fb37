"""Daily demand tables and profiles built from the raw demand history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparecast.functions.numeric import missing_as_zero
from sparecast.operators.aggregate import daily_demand as sum_daily
from sparecast.operators.aggregate import count_rows, distinct_values, monthly_rollup, split_summary as summarise_split
from sparecast.operators.basic import filter_since, preview
from sparecast.operators.calendar import fill_gaps, regularize
from sparecast.operators.cleaning import forecastable
from sparecast.operators.reshape import to_wide
from sparecast.operators.windows import clip_to_baseline
from sparecast.plans.forecast import series_in_calendar
from sparecast.sources.demand import DEMAND_COLUMNS, SERIES_KEYS


def daily_demand(history: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Total demand per series and day over forecastable rows, all dates."""
    return sum_daily(forecastable(history, keys).select(*keys, "ds", "qty"), keys, "ds", "qty")


def monthly_totals(history: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Demand and row count per series and calendar month over forecastable rows."""
    return monthly_rollup(forecastable(history, keys).select(*keys, "ds", "qty"), keys, "ds", "qty")


def dense_daily_demand(history: DataFrame, start=dt.date(2022, 1, 1), end=dt.date(2024, 4, 1),
                       keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Every series on the shared calendar ``[start, end]`` with zeros on days without demand."""
    return fill_gaps(daily_demand(history, keys), keys, "ds", "qty", start, end)


def regularized_daily(history: DataFrame, start=dt.date(2022, 1, 1), end=dt.date(2024, 3, 31),
                      keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Each series daily between its own first and last demand day inside ``[start, end]``;
    inserted days have NULL qty."""
    daily = daily_demand(history, keys).where(F.col("ds").between(F.lit(start), F.lit(end)))
    return regularize(daily, keys, "ds", "qty")


def wide_daily_panel(history: DataFrame, start=dt.date(2022, 1, 1), end=dt.date(2024, 4, 1),
                     keys: Sequence[str] = SERIES_KEYS, block_size: int = 1000) -> DataFrame:
    """Dense daily demand as a date-by-series grid, in blocks of about ``block_size`` series: one row
    per day and block with the block's series and their quantities (see ``to_wide``)."""
    n_series = forecastable(history, keys).select(*keys).distinct().count()
    after = end + dt.timedelta(days=1)
    return to_wide(series_in_calendar(history, start, after, keys), keys, start, after, max(1, -(-n_series // block_size)))


def split_summary(history: DataFrame, cutoff=dt.date(2023, 10, 1), keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """First day, last day and day count of the train and test sides of ``cutoff``."""
    return summarise_split(daily_demand(history, keys), "ds", cutoff).select("split", "first_ds", "last_ds", "n_days")


def baseline_clipped_daily(history: DataFrame, anchor=dt.date(2024, 3, 1), end=dt.date(2024, 3, 31),
                           n: int = 6, lo: float = 0.15, hi: float = 0.85,
                           keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Dense daily demand from ``anchor`` to ``end`` clamped to the ``lo`` / ``hi`` quantiles
    of each series' ``n`` days before the anchor. Only the calendar from ``anchor - n`` days
    is densified."""
    base_start = anchor - dt.timedelta(days=n)
    dense = fill_gaps(daily_demand(history, keys), keys, "ds", "qty", base_start, end)
    return clip_to_baseline(dense, keys, "ds", "qty", anchor, n, lo, hi)


def history_row_count(history: DataFrame, after: int = 20220101) -> DataFrame:
    """Rows whose integer date_key is greater than ``after`` (invalid dates included)."""
    return count_rows(filter_since(history, "date_key", after, inclusive=False))


def forecast_part_list(history: DataFrame) -> DataFrame:
    """Distinct part numbers as stored."""
    return distinct_values(history, "part_id")


def series_profile(history: DataFrame, keys: Sequence[str] = SERIES_KEYS, late_days: int = 7) -> DataFrame:
    """Size, span, total and data problems of every series with forecastable rows."""
    valid = forecastable(history, keys)
    q = F.col("qty")
    late = F.col("loaded_at") >= F.date_add(F.col("ds"), late_days).cast("timestamp_ntz")
    return valid.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("ds").alias("n_days"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.sum(missing_as_zero(q)).alias("total_qty"),
        F.count_if(q < 0).alias("n_negative"),
        F.count_if(q.isNull() | F.isnan(q)).alias("n_missing"),
        F.count_if(late).alias("n_late"),
    )


def history_preview(history: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` demand lines in series and date order with their rank (a top-n)."""
    first = ["part_id", "location_id", "stream_id", "date_key", "loaded_at", "qty"]
    order = first + [c for c in DEMAND_COLUMNS if c not in first]
    ranked = preview(history, order, n).withColumn("rank", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_last() for c in order])))
    return ranked.select(F.col("rank").cast("int"), *DEMAND_COLUMNS)


def approx_series_count(history: DataFrame, keys: Sequence[str] = SERIES_KEYS, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct series per warehouse plus one all-warehouse row (NULL location).

    A HyperLogLog++ sketch per group: memory is fixed by ``rsd``, not by the series count.
    """
    valid = forecastable(history, keys).select(*keys)
    h = F.xxhash64(*[F.col(k) for k in keys])
    return valid.rollup("location_id").agg(F.approx_count_distinct(h, rsd).alias("n_series"))


# DuckDB statements (over a view ``demand_history``) stating what the jobs above return; the tests compare the jobs with them.

_PARSED_HISTORY_SQL = """
parsed AS (
    SELECT *,
        CASE WHEN length(CAST(date_key AS VARCHAR)) = 8
              AND strftime(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date_key AS VARCHAR)
             THEN CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS ds
    FROM demand_history
)"""

VALID_HISTORY_SQL = f"""
WITH {_PARSED_HISTORY_SQL},
valid AS (
    SELECT part_id, location_id, stream_id, ds, loaded_at,
           CASE WHEN isnan(qty) THEN NULL ELSE qty END AS qty
    FROM parsed
    WHERE forecast_flag = 'Y' AND part_id IS NOT NULL AND location_id IS NOT NULL
      AND stream_id IS NOT NULL AND ds IS NOT NULL
),
daily AS (
    SELECT part_id, location_id, stream_id, ds, sum(coalesce(qty, 0)) AS qty
    FROM valid GROUP BY part_id, location_id, stream_id, ds
)"""

DAILY_DEMAND_SQL = VALID_HISTORY_SQL + """
SELECT part_id, location_id, stream_id, ds, qty FROM daily
"""

MONTHLY_TOTALS_SQL = VALID_HISTORY_SQL + """
SELECT part_id, location_id, stream_id, CAST(year(ds) AS INTEGER) AS year, CAST(month(ds) AS INTEGER) AS month,
       sum(coalesce(qty, 0)) AS qty, count(*) AS n_rows
FROM valid GROUP BY ALL
"""

DENSE_DAILY_DEMAND_SQL = VALID_HISTORY_SQL + """,
series AS (SELECT DISTINCT part_id, location_id, stream_id FROM valid),
calendar AS (SELECT CAST(d AS DATE) AS ds FROM generate_series(DATE '2022-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d))
SELECT s.part_id, s.location_id, s.stream_id, c.ds, coalesce(d.qty, 0) AS qty
FROM series s CROSS JOIN calendar c
LEFT JOIN daily d ON d.part_id = s.part_id AND d.location_id = s.location_id AND d.stream_id = s.stream_id AND d.ds = c.ds
"""

REGULARIZED_DAILY_SQL = VALID_HISTORY_SQL + """,
win AS (SELECT * FROM daily WHERE ds BETWEEN DATE '2022-01-01' AND DATE '2024-03-31'),
span AS (SELECT part_id, location_id, stream_id, min(ds) AS lo, max(ds) AS hi FROM win GROUP BY ALL),
days AS (SELECT part_id, location_id, stream_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM span)
SELECT d.part_id, d.location_id, d.stream_id, d.ds, w.qty
FROM days d LEFT JOIN win w USING (part_id, location_id, stream_id, ds)
"""

SPLIT_SUMMARY_SQL = VALID_HISTORY_SQL + """,
days AS (SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds FROM daily)
SELECT CASE WHEN ds < DATE '2023-10-01' THEN 'train' ELSE 'test' END AS split,
       min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n_days
FROM days GROUP BY 1
"""

BASELINE_CLIPPED_DAILY_SQL = VALID_HISTORY_SQL + """,
series AS (SELECT DISTINCT part_id, location_id, stream_id FROM valid),
calendar AS (SELECT CAST(d AS DATE) AS ds FROM generate_series(DATE '2024-02-24', DATE '2024-03-31', INTERVAL 1 DAY) t(d)),
dense AS (
    SELECT s.part_id, s.location_id, s.stream_id, c.ds, coalesce(d.qty, 0) AS qty
    FROM series s CROSS JOIN calendar c
    LEFT JOIN daily d ON d.part_id = s.part_id AND d.location_id = s.location_id AND d.stream_id = s.stream_id AND d.ds = c.ds
),
bounds AS (
    SELECT part_id, location_id, stream_id, quantile_cont(qty, 0.15) AS lower, quantile_cont(qty, 0.85) AS upper
    FROM dense WHERE ds < DATE '2024-03-01' GROUP BY ALL
)
SELECT d.part_id, d.location_id, d.stream_id, d.ds, d.qty, b.lower, b.upper,
       CASE WHEN d.qty < b.lower THEN b.lower WHEN d.qty > b.upper THEN b.upper ELSE d.qty END AS clipped
FROM dense d JOIN bounds b USING (part_id, location_id, stream_id)
WHERE d.ds >= DATE '2024-03-01'
"""

FORECAST_CAPS_SQL = VALID_HISTORY_SQL + """,
series AS (SELECT DISTINCT part_id, location_id, stream_id FROM valid),
months AS (SELECT year(d) AS year, month(d) AS month FROM generate_series(DATE '2022-01-01', DATE '2024-03-01', INTERVAL 1 MONTH) t(d)),
sums AS (
    SELECT part_id, location_id, stream_id, year(ds) AS year, month(ds) AS month, sum(qty) AS qty
    FROM daily WHERE ds >= DATE '2022-01-01' AND ds < DATE '2024-04-01' GROUP BY ALL
)
SELECT s.part_id, s.location_id, s.stream_id, CAST(count(*) AS INTEGER) AS n_months,
       3 * stddev_samp(coalesce(m.qty, 0)) AS cap
FROM series s CROSS JOIN months c
LEFT JOIN sums m ON m.part_id = s.part_id AND m.location_id = s.location_id AND m.stream_id = s.stream_id
                AND m.year = c.year AND m.month = c.month
GROUP BY s.part_id, s.location_id, s.stream_id
"""

HISTORY_ROW_COUNT_SQL = """
SELECT count(*) AS n_rows FROM demand_history WHERE date_key > 20220101
"""

FORECAST_PART_LIST_SQL = """
SELECT DISTINCT part_id FROM demand_history
"""

SERIES_PROFILE_SQL = VALID_HISTORY_SQL + """
SELECT part_id, location_id, stream_id, count(*) AS n_rows, count(DISTINCT ds) AS n_days,
       min(ds) AS first_ds, max(ds) AS last_ds, sum(coalesce(qty, 0)) AS total_qty,
       count(*) FILTER (WHERE qty < 0) AS n_negative,
       count(*) FILTER (WHERE qty IS NULL) AS n_missing,
       count(*) FILTER (WHERE loaded_at >= CAST(ds AS TIMESTAMP) + INTERVAL 7 DAY) AS n_late
FROM valid GROUP BY ALL
"""

HISTORY_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY part_id, location_id, stream_id, date_key, loaded_at, qty,
            frequency_class, price_class, volume_class, part_char4, kit, forecast_flag) AS INTEGER) AS rank, *
FROM (SELECT part_id, location_id, date_key, stream_id, qty, frequency_class, price_class, volume_class,
             part_char4, kit, forecast_flag, loaded_at
      FROM demand_history
      ORDER BY part_id NULLS LAST, location_id NULLS LAST, stream_id NULLS LAST, date_key NULLS LAST,
               loaded_at NULLS LAST, qty NULLS LAST, frequency_class NULLS LAST, price_class NULLS LAST,
               volume_class NULLS LAST, part_char4 NULLS LAST, kit NULLS LAST, forecast_flag NULLS LAST
      LIMIT 5)
"""

INVALID_HISTORY_ROWS_SQL = f"""
WITH {_PARSED_HISTORY_SQL}
SELECT part_id, location_id, date_key, stream_id, qty, frequency_class, price_class, volume_class, part_char4,
       kit, forecast_flag, loaded_at,
       CASE WHEN date_key IS NULL THEN 'null_date' ELSE 'invalid_date' END AS reason
FROM parsed WHERE ds IS NULL
"""

CLEAN_HISTORY_SQL = f"""
WITH {_PARSED_HISTORY_SQL}
SELECT part_id, location_id, stream_id, ds, CASE WHEN isnan(qty) THEN NULL ELSE qty END AS qty,
       frequency_class, price_class, volume_class, part_char4, kit, forecast_flag, loaded_at
FROM parsed WHERE ds IS NOT NULL
"""

HISTORY_FOR_PARTS_SQL = """
SELECT * FROM demand_history
WHERE part_id IN ('736036300AB', '123456789L', '000000000') AND date_key > 20220101
"""
