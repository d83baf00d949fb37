"""Monthly demand analysis: trimmed series, profiles, segments and the feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.functions.dates import calendar_features
from sparecast.operators.aggregate import count_series, describe_by, segment_members
from sparecast.operators.windows import lag_features, positions, trailing_stats, trim_leading_zeros

PART = ["part_id"]
CLASS_COLUMNS = ["frequency_class", "price_class", "volume_class", "has_substitute", "assembly"]
FEATURE_START = "2017-07-01"


def monthly_rows(monthly: DataFrame) -> DataFrame:
    """Rows of the monthly grain (exactly ``month``), repeats kept."""
    return monthly.where(F.col("grain") == "month")


def trimmed_monthly_series(monthly: DataFrame, keys: Sequence[str] = PART) -> DataFrame:
    """Monthly series without their leading zero months; all-zero parts dropped."""
    return trim_leading_zeros(monthly_rows(monthly), keys, "ds", "qty")


def monthly_feature_table(monthly: DataFrame, keys: Sequence[str] = PART, since: str = FEATURE_START,
                          lags: Sequence[int] = range(1, 12)) -> DataFrame:
    """Lags 1..11, trailing statistics of the six previous months and calendar fields per
    part and month. The date filter comes last, so earlier months still feed the lags."""
    base = trimmed_monthly_series(monthly, keys).select(*keys, "ds", "qty", *CLASS_COLUMNS)
    return feature_columns(base, keys, since, lags)


def feature_columns(base: DataFrame, keys: Sequence[str] = PART, since: str = FEATURE_START,
                    lags: Sequence[int] = range(1, 12)) -> DataFrame:
    """The features of ``monthly_feature_table`` for rows of keys, ds, qty and classes."""
    # Rows tied on (part, month) are ordered by their values, so the features are reproducible.
    tiebreak = ["qty", *CLASS_COLUMNS]
    feats = lag_features(base, keys, "ds", "qty", lags, tiebreak=tiebreak)
    feats = trailing_stats(feats, keys, "ds", "qty", tiebreak=tiebreak)
    feats = calendar_features(feats, "ds")
    return feats.where(F.col("ds") >= F.lit(since).cast("timestamp_ntz"))


def volume_class_stats(monthly: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Summary statistics of monthly demand per volume class (NULL class left out)."""
    rows = monthly_rows(monthly).where(F.col("volume_class").isNotNull())
    return describe_by(rows, ["volume_class"], "qty", approx_accuracy=approx_accuracy)


def approx_volume_class_stats(monthly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Volume class statistics with sketch quartiles: rank error at most 1 / ``accuracy``."""
    return volume_class_stats(monthly, approx_accuracy=accuracy).drop("std")


def substitute_stats(monthly: DataFrame) -> DataFrame:
    """Summary statistics of trimmed monthly demand per substitute flag (NULL left out)."""
    rows = trimmed_monthly_series(monthly).where(F.col("has_substitute").isNotNull())
    return describe_by(rows, ["has_substitute"], "qty")


def slow_moving_frequency_classes(monthly: DataFrame) -> DataFrame:
    """Distinct frequency classes among trimmed rows of parts not slow-moving ('n')."""
    return trimmed_monthly_series(monthly).where(F.col("slow_moving") == "n").select("frequency_class").distinct()


def monthly_segment_members(monthly: DataFrame) -> DataFrame:
    """Sorted distinct parts of each combination of the five class attributes."""
    return segment_members(trimmed_monthly_series(monthly), CLASS_COLUMNS, "part_id")


def monthly_part_count(monthly: DataFrame) -> DataFrame:
    """Exact number of distinct parts with monthly rows."""
    return count_series(monthly_rows(monthly), "part_id")


def series_length_profile(monthly: DataFrame) -> DataFrame:
    """Statistics over the number of non-null months per part of the trimmed series."""
    from sparecast.operators.aggregate import series_length_profile as profile
    return profile(trimmed_monthly_series(monthly), PART, "qty")


def fast_part_series(monthly: DataFrame) -> DataFrame:
    """Ordered monthly points of fast-moving parts with their 1-based position."""
    rows = trimmed_monthly_series(monthly).where(F.col("volume_class") == "FAST")
    return positions(rows, PART, "ds").select("part_id", "ds", "qty", F.col("position").cast("int"))


# DuckDB statements (over a view ``monthly_demand``) stating what the jobs above return.

TRIMMED_MONTHLY_SERIES_SQL = """
WITH m AS (SELECT * FROM monthly_demand WHERE grain = 'month'),
first_nonzero AS (SELECT part_id, min(ds) AS ds0 FROM m WHERE qty IS NULL OR qty <> 0 GROUP BY part_id)
SELECT m.* FROM m JOIN first_nonzero f USING (part_id) WHERE m.ds >= f.ds0
"""

MONTHLY_FEATURE_TABLE_SQL = """
WITH m AS (SELECT * FROM monthly_demand WHERE grain = 'month'),
first_nonzero AS (SELECT part_id, min(ds) AS ds0 FROM m WHERE qty IS NULL OR qty <> 0 GROUP BY part_id),
trimmed AS (SELECT m.* FROM m JOIN first_nonzero f USING (part_id) WHERE m.ds >= f.ds0),
feats AS (
    SELECT part_id, ds, qty, frequency_class, price_class, volume_class, has_substitute, assembly,
""" + ",\n".join(
    f"        CAST(lag(qty, {i}) OVER w AS DOUBLE) AS lag_{i}" for i in range(1, 12)
) + """,
        max(qty) OVER p AS prev6_max, min(qty) OVER p AS prev6_min, avg(qty) OVER p AS prev6_mean,
        quantile_cont(qty, 0.25) OVER p AS prev6_q25, quantile_cont(qty, 0.5) OVER p AS prev6_q50,
        quantile_cont(qty, 0.85) OVER p AS prev6_q85,
        CAST(dayofmonth(ds) AS INTEGER) AS dayofmonth, CAST(dayofyear(ds) AS INTEGER) AS dayofyear,
        CAST(isodow(ds) - 1 AS INTEGER) AS dayofweek, CAST(month(ds) AS INTEGER) AS month,
        CAST(weekofyear(ds) AS INTEGER) AS week, CAST(quarter(ds) AS INTEGER) AS quarter
    FROM trimmed
    WINDOW w AS (PARTITION BY part_id ORDER BY ds, qty NULLS LAST, frequency_class NULLS LAST,
                 price_class NULLS LAST, volume_class NULLS LAST, has_substitute NULLS LAST, assembly NULLS LAST),
           p AS (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
)
SELECT * FROM feats WHERE ds >= TIMESTAMP '2017-07-01'
"""

_TRIMMED_SQL_CTES = """
WITH m AS (SELECT * FROM monthly_demand WHERE grain = 'month'),
first_nonzero AS (SELECT part_id, min(ds) AS ds0 FROM m WHERE qty IS NULL OR qty <> 0 GROUP BY part_id),
trimmed AS (SELECT m.* FROM m JOIN first_nonzero f USING (part_id) WHERE m.ds >= f.ds0)
"""


def _stats_sql(source: str, by: str) -> str:
    return f"""
SELECT {by}, count(qty) AS n, avg(qty) AS mean, stddev_samp(qty) AS std, min(qty) AS min,
       quantile_cont(qty, 0.25) AS q25, quantile_cont(qty, 0.5) AS q50, quantile_cont(qty, 0.75) AS q75,
       max(qty) AS max
FROM {source} WHERE {by} IS NOT NULL GROUP BY {by}
"""


VOLUME_CLASS_STATS_SQL = "WITH m AS (SELECT * FROM monthly_demand WHERE grain = 'month')" + _stats_sql("m", "volume_class")

SUBSTITUTE_STATS_SQL = _TRIMMED_SQL_CTES + _stats_sql("trimmed", "has_substitute")

SLOW_MOVING_FREQUENCY_CLASSES_SQL = _TRIMMED_SQL_CTES + """
SELECT DISTINCT frequency_class FROM trimmed WHERE slow_moving = 'n'
"""

SEGMENT_MEMBERS_SQL = _TRIMMED_SQL_CTES + """
SELECT frequency_class, price_class, volume_class, has_substitute, assembly,
       list_sort(list(DISTINCT part_id)) AS parts
FROM trimmed
WHERE frequency_class IS NOT NULL AND price_class IS NOT NULL AND volume_class IS NOT NULL
  AND has_substitute IS NOT NULL AND assembly IS NOT NULL
GROUP BY ALL
"""

MONTHLY_PART_COUNT_SQL = """
SELECT count(DISTINCT part_id) AS n_parts FROM monthly_demand WHERE grain = 'month'
"""

SERIES_LENGTH_PROFILE_SQL = _TRIMMED_SQL_CTES + """,
per AS (SELECT part_id, CAST(count(qty) AS DOUBLE) AS c FROM trimmed GROUP BY part_id)
SELECT count(*) AS n_parts, avg(c) AS mean, stddev_samp(c) AS std, min(c) AS min,
       quantile_cont(c, 0.25) AS q25, quantile_cont(c, 0.5) AS q50, quantile_cont(c, 0.75) AS q75, max(c) AS max
FROM per
"""

FAST_PART_SERIES_SQL = _TRIMMED_SQL_CTES + """
SELECT part_id, ds, qty, CAST(row_number() OVER (PARTITION BY part_id ORDER BY ds) AS INTEGER) AS position
FROM trimmed WHERE volume_class = 'FAST'
"""

CATEGORY_CODES_SQL = MONTHLY_FEATURE_TABLE_SQL.replace(
    "SELECT * FROM feats WHERE ds >= TIMESTAMP '2017-07-01'",
    """, ft AS (SELECT * FROM feats WHERE ds >= TIMESTAMP '2017-07-01'),
cells AS (
    SELECT DISTINCT 'part_id' AS column_name, part_id AS value FROM ft
    UNION SELECT DISTINCT 'frequency_class', frequency_class FROM ft
    UNION SELECT DISTINCT 'price_class', price_class FROM ft
    UNION SELECT DISTINCT 'volume_class', volume_class FROM ft
    UNION SELECT DISTINCT 'has_substitute', has_substitute FROM ft
)
SELECT column_name, value,
       CAST(CASE WHEN value IS NULL THEN -1
            ELSE dense_rank() OVER (PARTITION BY column_name, value IS NULL ORDER BY value) - 1 END AS INTEGER) AS code
FROM cells""")

MONTHLY_CSV_ROUND_TRIP_SQL = """
SELECT * FROM monthly_demand
"""
