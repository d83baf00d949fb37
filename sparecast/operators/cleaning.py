"""Row validity of demand lines: parsed dates, forecastable rows and the quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.functions.dates import parse_date_key
from sparecast.functions.numeric import nan_to_null
from sparecast.sources.demand import DEMAND_COLUMNS, SERIES_KEYS

CLEAN_COLUMNS = [
    "part_id", "location_id", "stream_id", "ds", "qty", "frequency_class", "price_class",
    "volume_class", "part_char4", "kit", "forecast_flag", "loaded_at",
]


def with_parsed_date(df: DataFrame, date_key: str = "date_key", ds: str = "ds") -> DataFrame:
    """Adds ``ds``: the real calendar date of ``date_key``, else NULL."""
    return df.withColumn(ds, parse_date_key(date_key))


def forecastable(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, flag: str = "forecast_flag",
                 date_key: str = "date_key") -> DataFrame:
    """Rows the forecast may use: flag exactly ``Y``, non-null series keys and a real date.

    Keys and flag compare as stored (no trimming or case folding). The null checks and the
    flag test are plain column predicates and reach the Parquet scan.
    """
    cond = F.col(flag) == "Y"
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    cond = cond & F.col(date_key).isNotNull()
    return with_parsed_date(df.where(cond), date_key).where(F.col("ds").isNotNull())


def clean_rows(df: DataFrame) -> DataFrame:
    """Rows with a real ``yyyyMMdd`` date as the clean table: ``ds`` parsed, NaN qty as NULL,
    other columns as stored. Nothing else is filtered."""
    parsed = with_parsed_date(df)
    return parsed.where(F.col("ds").isNotNull()).select(
        *[F.col(c) if c != "qty" else nan_to_null("qty").alias("qty") for c in CLEAN_COLUMNS]
    )


def invalid_rows(df: DataFrame) -> DataFrame:
    """Quarantine: rows whose date is null or not a real calendar date, with the reason."""
    parsed = with_parsed_date(df)
    return parsed.where(F.col("ds").isNull()).select(
        *DEMAND_COLUMNS,
        F.when(F.col("date_key").isNull(), F.lit("null_date")).otherwise(F.lit("invalid_date")).alias("reason"),
    )
