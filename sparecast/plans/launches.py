"""Launch actuals checked against the demand lines behind them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.functions.dates import parse_date_key, parse_month_key
from sparecast.functions.numeric import missing_as_zero, nan_to_null
from sparecast.operators.reshape import HORIZON_COLUMNS

KEYS = ["part_id", "location_id"]


def _month_number(day):
    return F.year(day) * 12 + F.month(day)


def recovered_actuals(actuals: DataFrame, lines: DataFrame, last_month: dt.date, keys: Sequence[str] = KEYS) -> DataFrame:
    """Six rows per row of ``actuals``, one for each launch month: ``stated`` (NaN as NULL), ``counted``, the demand
    of all lines of the part and warehouse in that calendar month, and ``actual``, the stated value or,
    where it is missing, the counted one.

    ``counted`` is NULL where the lines can't tell: without a real launch month, after ``last_month``, or if the
    part and warehouse have no line with a real date. Lines of a hot part are added up per month before they
    are shuffled, and meet the launch rows as one row for each part and warehouse.
    """
    ds = parse_date_key("date_key")
    months = (lines.select(*keys, ds.alias("ds"), missing_as_zero("qty").alias("qty")).where(F.col("ds").isNotNull())
              .groupBy(*keys, _month_number(F.col("ds")).alias("at")).agg(F.sum("qty").alias("qty")))
    demand = months.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("at", "qty"))).alias("demand"))
    rows = actuals.withColumn("_first", _month_number(parse_month_key("launch_month"))).join(demand, list(keys), "left")
    known = F.col("demand").isNotNull() & F.col("_first").isNotNull()
    last = last_month.year * 12 + last_month.month

    def row(k: int, column: str):
        at = F.col("_first") + (k - 1)
        counted = F.when(known & (at <= last), F.coalesce(F.try_element_at("demand", at), F.lit(0.0)))
        return F.struct(F.lit(k).alias("month"), nan_to_null(column).alias("stated"), counted.alias("counted"))

    cells = F.array(*[row(k, c) for k, c in enumerate(HORIZON_COLUMNS, 1)])
    return (rows.select(*keys, "launch_month", "lifecycle", F.inline(cells))
            .withColumn("actual", F.coalesce("stated", "counted")))


# DuckDB statement (over views ``launch_actuals`` and ``launch_demand``) stating what the job above returns.
RECOVERED_ACTUALS_SQL = """
WITH dated AS (
    SELECT part_id, location_id, try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS ds,
           CASE WHEN qty IS NULL OR isnan(qty) THEN 0 ELSE qty END AS qty
    FROM launch_demand WHERE date_key BETWEEN 10000101 AND 99991231
),
months AS (
    SELECT part_id, location_id, year(ds) * 12 + month(ds) AS at, sum(qty) AS qty FROM dated WHERE ds IS NOT NULL GROUP BY ALL
),
launched AS (
    SELECT part_id, location_id, launch_month, lifecycle, k.month, [m1, m2, m3, m4, m5, m6][k.month] AS stated,
           CASE WHEN launch_month BETWEEN 100001 AND 999912 AND launch_month % 100 BETWEEN 1 AND 12
                THEN launch_month // 100 * 12 + launch_month % 100 + k.month - 1 END AS at
    FROM launch_actuals CROSS JOIN (SELECT unnest([1, 2, 3, 4, 5, 6]) AS month) k
),
counted AS (
    SELECT l.part_id, l.location_id, l.launch_month, l.lifecycle, l.month, CASE WHEN NOT isnan(l.stated) THEN l.stated END AS stated,
           CASE WHEN l.at <= 2024 * 12 + 3 AND s.part_id IS NOT NULL THEN coalesce(m.qty, 0) END AS counted
    FROM launched l
    LEFT JOIN (SELECT DISTINCT part_id, location_id FROM months) s ON l.part_id = s.part_id AND l.location_id = s.location_id
    LEFT JOIN months m ON l.part_id = m.part_id AND l.location_id = m.location_id AND l.at = m.at
)
SELECT *, coalesce(stated, counted) AS actual FROM counted
"""
