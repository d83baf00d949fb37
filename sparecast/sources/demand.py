"""Demand history: its fixed schema and scans over Parquet or a database table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("part_id", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("stream_id", T.StringType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("frequency_class", T.StringType()),
        T.StructField("price_class", T.StringType()),
        T.StructField("volume_class", T.StringType()),
        T.StructField("part_char4", T.StringType()),
        T.StructField("kit", T.StringType()),
        T.StructField("forecast_flag", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
DEMAND_COLUMNS = [f.name for f in DEMAND_SCHEMA.fields]
SERIES_KEYS = ["part_id", "location_id", "stream_id"]

# Six-column layout of the forecast results table.
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("part_id", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("stream_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)
RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]


def bind_schema(df: DataFrame, schema: T.StructType = DEMAND_SCHEMA) -> DataFrame:
    """Name columns by position and cast them to ``schema``; a wrong column count is an error."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"expected {len(schema.fields)} columns, got {len(df.columns)}: {df.columns}"
        )
    return df.select(
        [F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)]
    )


def read_demand_history(spark: SparkSession, path: str) -> DataFrame:
    """Demand lines from Parquet, bound to the twelve-column schema (no inference)."""
    return bind_schema(spark.read.schema(DEMAND_SCHEMA).parquet(path))


def history_filter(after: int | None = None, parts: Sequence[str] | None = None) -> Column:
    """Predicate of a batch fetch: ``date_key > after`` compared as integers and exact part
    numbers. Both compare raw stored columns, so they reach the Parquet or JDBC scan."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col("date_key") > F.lit(int(after)))
    if parts is not None:
        cond = cond & F.col("part_id").isin(list(parts))
    return cond


def read_history(spark: SparkSession, path: str, after: int | None = 20220101,
                 parts: Sequence[str] | None = None) -> DataFrame:
    """Demand lines of chosen parts dated after ``after`` (strict), read from Parquet."""
    return read_demand_history(spark, path).where(history_filter(after, parts))


def read_history_jdbc(spark: SparkSession, url: str, table: str, after: int | None = 20220101,
                      parts: Sequence[str] | None = None, properties: dict | None = None,
                      partition_column: str | None = None, lower_bound: int | None = None,
                      upper_bound: int | None = None, num_partitions: int = 1,
                      fetch_size: int = 100_000) -> DataFrame:
    """Demand lines from a database table over JDBC.

    The date and part filters are plain comparisons on stored columns, so Spark pushes them
    into the database query. With ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return bind_schema(reader.load()).where(history_filter(after, parts))
