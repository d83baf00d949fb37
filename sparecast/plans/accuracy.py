"""Accuracy of a rival forecast for newly launched parts, under two missing-value policies.

* imputed: before matching, missing actuals and missing or tiny forecasts become 1; actual
  rows without a forecast row are carried but not scored;
* observed: after matching, missing forecasts (unmatched rows included) become 1; pairs
  without an actual are left out; tiny forecasts stay.

Both are one left join on (part, warehouse), one ``inline`` over the five aligned months and
one aggregation for all months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.functions.dates import parse_month_key
from sparecast.functions.numeric import abs_pct_error, replace_below
from sparecast.operators.basic import filter_equals
from sparecast.operators.evaluate import accuracy_summary, score_pairs
from sparecast.operators.reshape import HORIZON_COLUMNS, align_horizons

KEYS = ["part_id", "location_id"]
SUMMARY_COLUMNS = ["month", "n_scored", "mape", "n_zero_actual", "share_0_10", "share_10_30",
                   "share_30_50", "share_50_100", "share_over_100"]


def new_parts(actuals: DataFrame, lifecycle: str = "lifecycle", value: str = "new") -> DataFrame:
    """Launch rows whose lifecycle is exactly ``value``."""
    return filter_equals(actuals, lifecycle, value)


def aligned_horizons(actuals: DataFrame, forecasts: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """New-part actual month k paired with forecast month k - 1 (k = 2..6), values as stored."""
    return align_horizons(new_parts(actuals), forecasts, keys)


def scored_pairs_imputed(actuals: DataFrame, forecasts: DataFrame, keys: Sequence[str] = KEYS,
                         fill: float = 1.0, tiny: float = 0.01) -> DataFrame:
    """Pairs under the imputed policy with error and band; ``matched`` marks a forecast row."""
    a = new_parts(actuals).fillna(fill, subset=HORIZON_COLUMNS)
    f = forecasts.select(*keys, *[F.coalesce(replace_below(c, tiny, fill), F.lit(fill)).alias(c)
                                  for c in HORIZON_COLUMNS])
    return score_pairs(align_horizons(a, f, keys))


def scored_pairs_observed(actuals: DataFrame, forecasts: DataFrame, keys: Sequence[str] = KEYS,
                          fill: float = 1.0, carry: Sequence[str] = ()) -> DataFrame:
    """Pairs under the observed policy with error and band: actual present, forecast filled.
    The columns ``carry`` of the actual rows stay."""
    pairs = align_horizons(new_parts(actuals), forecasts, keys, carry=carry)
    pairs = pairs.where(F.col("actual").isNotNull()).withColumn("forecast", F.coalesce("forecast", F.lit(fill)))
    return score_pairs(pairs)


def _every_month(summary: DataFrame) -> DataFrame:
    """A row for each month that can be scored (2 to 6), also where no pair was."""
    months = summary.sparkSession.range(2, 7, numPartitions=1).select(F.col("id").cast("int").alias("month"))
    counted = [c for c in SUMMARY_COLUMNS if c not in ("month", "mape")]
    return months.join(summary, "month", "left").select(*SUMMARY_COLUMNS).fillna(0, subset=counted)


def accuracy_imputed(actuals: DataFrame, forecasts: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """MAPE and error-band shares per launch month; zero actuals counted only when matched."""
    scored = scored_pairs_imputed(actuals, forecasts, keys)
    zero = F.col("matched") & (F.col("actual") == 0)
    return _every_month(accuracy_summary(scored, ["month"], zero_actual=zero))


def accuracy_observed(actuals: DataFrame, forecasts: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """MAPE and error-band shares per launch month over observed actuals."""
    return _every_month(accuracy_summary(scored_pairs_observed(actuals, forecasts, keys), ["month"]))


def accuracy_by_location(actuals: DataFrame, forecasts: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Observed-policy accuracy per warehouse and launch month."""
    return _error_by(scored_pairs_observed(actuals, forecasts, keys), "location_id")


def accuracy_by_cohort(actuals: DataFrame, forecasts: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Observed-policy accuracy per launch month of the parts (``cohort``, as yyyy-MM) and month on
    sale. Parts whose launch month is missing or no real month share the NULL cohort."""
    scored = scored_pairs_observed(actuals, forecasts, keys, carry=["launch_month"])
    return _error_by(scored.withColumn("cohort", F.date_format(parse_month_key("launch_month"), "yyyy-MM")), "cohort")


def _error_by(scored: DataFrame, group: str) -> DataFrame:
    return scored.groupBy(group, F.col("month").cast("int").alias("month")).agg(
        F.count("*").alias("n_pairs"),
        F.count("error").alias("n_scored"),
        F.avg("error").alias("mape"),
        F.count_if(F.col("actual") == 0).alias("n_zero_actual"),
    )


def forecast_vs_rival(own: DataFrame, actuals: DataFrame, forecasts: DataFrame, first: dt.date, last: dt.date,
                      keys: Sequence[str] = KEYS) -> DataFrame:
    """Errors of our monthly forecast and the rival one on the same new parts, per month on sale.

    ``own`` holds our forecast rows (``keys``, stream, year, month, value), which are summed over
    the streams. Scored are the observed-policy pairs of parts launched before ``first`` that fall
    into the calendar months from ``first`` to ``last`` and for which we have a forecast."""
    at = F.make_date("year", "month", F.lit(1))
    own = own.groupBy(*keys, at.alias("at")).agg(F.sum("value").alias("own"))
    launched = parse_month_key("launch_month")
    pairs = scored_pairs_observed(actuals, forecasts, keys, carry=["launch_month"])
    pairs = pairs.withColumn("at", F.add_months(launched, F.col("month") - 1)).where(
        (launched < F.lit(first)) & F.col("at").between(F.lit(first), F.lit(last)))
    own_error = abs_pct_error("actual", "own")
    return pairs.join(own, [*keys, "at"]).groupBy(F.col("month").cast("int").alias("month")).agg(
        F.count("*").alias("n_pairs"),
        F.count_if(F.col("actual") == 0).alias("n_zero_actual"),
        F.avg(F.abs(F.col("own") - F.col("actual"))).alias("own_mae"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("rival_mae"),
        F.avg(own_error).alias("own_mape"),
        F.avg("error").alias("rival_mape"),
    )


# DuckDB statements (over views ``launch_actuals`` and ``rival_forecasts``) stating what the jobs above return.

HORIZONS_LONG_SQL = """
SELECT part_id, location_id, step, value FROM (
""" + "\n    UNION ALL\n".join(
    f"    SELECT part_id, location_id, {h} AS step, m{h} AS value FROM rival_forecasts" for h in range(1, 7)
) + """
) WHERE value IS NOT NULL
"""


def _pairs_sql(actual_src: str, forecast_src: str) -> str:
    months = "\n    UNION ALL\n".join(
        f"    SELECT part_id, location_id, {k} AS month, a{k} AS actual, f{k - 1} AS forecast, hit FROM joined"
        for k in range(2, 7)
    )
    return f"""
a AS ({actual_src}),
f AS ({forecast_src}),
joined AS (
    SELECT a.part_id, a.location_id, a.m1 AS a1, a.m2 AS a2, a.m3 AS a3, a.m4 AS a4, a.m5 AS a5, a.m6 AS a6,
           f.m1 AS f1, f.m2 AS f2, f.m3 AS f3, f.m4 AS f4, f.m5 AS f5, f.hit
    FROM a LEFT JOIN f ON a.part_id = f.part_id AND a.location_id = f.location_id
),
pairs AS (
{months}
)"""


_RAW_FORECASTS = "SELECT *, TRUE AS hit FROM rival_forecasts"
_IMPUTED_ACTUALS = ("SELECT part_id, location_id, " + ", ".join(f"coalesce(m{i}, 1) AS m{i}" for i in range(1, 7))
                    + " FROM launch_actuals WHERE lifecycle = 'new'")
_IMPUTED_FORECASTS = ("SELECT part_id, location_id, "
                      + ", ".join(f"CASE WHEN m{i} IS NULL OR m{i} < 0.01 THEN 1 ELSE m{i} END AS m{i}" for i in range(1, 7))
                      + ", TRUE AS hit FROM rival_forecasts")
_NEW_ACTUALS = "SELECT * FROM launch_actuals WHERE lifecycle = 'new'"

_BAND_SQL = """CASE WHEN error >= 0 AND error < 0.1 THEN '0-10%' WHEN error >= 0.1 AND error < 0.3 THEN '10%-30%'
            WHEN error >= 0.3 AND error < 0.5 THEN '30%-50%' WHEN error >= 0.5 AND error < 1 THEN '50%-100%'
            WHEN error >= 1 AND error < 100000 THEN '>100%' END"""

ALIGNED_HORIZONS_SQL = "WITH" + _pairs_sql(_NEW_ACTUALS, _RAW_FORECASTS) + """
SELECT part_id, location_id, month, actual, forecast FROM pairs
"""

SCORED_PAIRS_IMPUTED_SQL = "WITH" + _pairs_sql(_IMPUTED_ACTUALS, _IMPUTED_FORECASTS) + f""",
scored AS (SELECT *, CASE WHEN actual <> 0 THEN abs(forecast - actual) / actual END AS error FROM pairs)
SELECT part_id, location_id, month, actual, forecast, error, {_BAND_SQL} AS band FROM scored
"""

SCORED_PAIRS_OBSERVED_SQL = "WITH" + _pairs_sql(_NEW_ACTUALS, _RAW_FORECASTS) + f""",
filled AS (SELECT part_id, location_id, month, actual, coalesce(forecast, 1) AS forecast FROM pairs WHERE actual IS NOT NULL),
scored AS (SELECT *, CASE WHEN actual <> 0 THEN abs(forecast - actual) / actual END AS error FROM filled)
SELECT part_id, location_id, month, actual, forecast, error, {_BAND_SQL} AS band FROM scored
"""


def _summary_sql(scored_sql: str, zero_condition: str) -> str:
    body = scored_sql.strip()
    select_at = body.rindex("SELECT part_id, location_id, month, actual, forecast, error")
    ctes = body[:select_at].rstrip()
    bins = [("share_0_10", 0, 0.1), ("share_10_30", 0.1, 0.3), ("share_30_50", 0.3, 0.5),
            ("share_50_100", 0.5, 1), ("share_over_100", 1, 100000)]
    shares = ",\n       ".join(
        f"CASE WHEN count(*) FILTER (WHERE error >= 0 AND error < 100000) > 0 THEN "
        f"CAST(count(*) FILTER (WHERE error >= {lo} AND error < {hi}) AS DOUBLE) / "
        f"count(*) FILTER (WHERE error >= 0 AND error < 100000) ELSE 0 END AS {name}"
        for name, lo, hi in bins
    )
    return f"""{ctes}
SELECT CAST(month AS INTEGER) AS month, count(error) AS n_scored, avg(error) AS mape,
       count(*) FILTER (WHERE {zero_condition}) AS n_zero_actual,
       {shares}
FROM (SELECT unnest([2, 3, 4, 5, 6]) AS month) LEFT JOIN scored USING (month) GROUP BY month
"""


ACCURACY_IMPUTED_SQL = _summary_sql(SCORED_PAIRS_IMPUTED_SQL, "hit AND actual = 0")
ACCURACY_OBSERVED_SQL = _summary_sql(SCORED_PAIRS_OBSERVED_SQL, "actual = 0")

ACCURACY_BY_LOCATION_SQL = SCORED_PAIRS_OBSERVED_SQL.strip()[
    :SCORED_PAIRS_OBSERVED_SQL.strip().rindex("SELECT part_id, location_id, month, actual, forecast, error")] + """
SELECT location_id, CAST(month AS INTEGER) AS month, count(*) AS n_pairs, count(error) AS n_scored,
       avg(error) AS mape, count(*) FILTER (WHERE actual = 0) AS n_zero_actual
FROM scored GROUP BY location_id, month
"""

ACCURACY_BY_COHORT_SQL = """
WITH pairs AS (
    SELECT a.launch_month, k.month, [a.m2, a.m3, a.m4, a.m5, a.m6][k.month - 1] AS actual,
           coalesce([f.m1, f.m2, f.m3, f.m4, f.m5][k.month - 1], 1) AS forecast
    FROM launch_actuals a LEFT JOIN rival_forecasts f ON a.part_id = f.part_id AND a.location_id = f.location_id
    CROSS JOIN (SELECT unnest([2, 3, 4, 5, 6]) AS month) k
    WHERE a.lifecycle = 'new'
),
scored AS (
    SELECT *, CASE WHEN launch_month BETWEEN 100001 AND 999912 AND launch_month % 100 BETWEEN 1 AND 12
                   THEN format('{:04d}-{:02d}', launch_month // 100, launch_month % 100) END AS cohort,
           CASE WHEN actual <> 0 THEN abs(forecast - actual) / actual END AS error
    FROM pairs WHERE actual IS NOT NULL
)
SELECT cohort, month, count(*) AS n_pairs, count(error) AS n_scored, avg(error) AS mape,
       count(*) FILTER (WHERE actual = 0) AS n_zero_actual
FROM scored GROUP BY cohort, month
"""
