"""Forecast runs that write the results table: full refresh, batches and incremental refresh.

All three scan only rows dated after the start bound (``date_key > 20220101`` as an integer,
pushed into the scan), forecast with ``demand_forecast`` and store the six result columns.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.functions.numeric import missing_as_zero
from sparecast.operators.cleaning import forecastable
from sparecast.operators.ranking import dense_codes
from sparecast.plans.forecast import demand_forecast, resolve_cutoff
from sparecast.sources import storage
from sparecast.sources.demand import SERIES_KEYS, history_filter
from sparecast.sources.results import (
    append_batches, bucket_states, of_series, overwrite_partitions, read_batches, read_results, replace_results, series_bucket, upsert_series,
)

START_KEY = 20220101
#: Stored input of runs of batches.
STAGED = "part_id string, location_id string, stream_id string, date_key int, qty double, forecast_flag string, run string, batch int"


def scanned(history: DataFrame, after: int = START_KEY, parts: Sequence[str] | None = None) -> DataFrame:
    """The rows a run reads: ``date_key > after`` (and the listed parts)."""
    return history.where(history_filter(after, parts))


def forecast_rows(history: DataFrame, run_date="2024-03-15", after: int = START_KEY, **kwargs) -> DataFrame:
    """The six result columns of a run over the scanned rows."""
    out = demand_forecast(scanned(history, after), run_date=run_date, **kwargs)
    return out.select("part_id", "location_id", "stream_id", "year", "month", "value")


def publish_forecast(history: DataFrame, target: str, run_date="2024-03-15", fallback_path: str | None = None,
                     after: int = START_KEY) -> DataFrame:
    """Full refresh: computes every row, then replaces the results table at ``target``.
    If the write fails the rows are saved as UTF-8 CSV at ``fallback_path`` and the error
    is raised. Returns the table as written."""
    return replace_results(forecast_rows(history, run_date, after), target, fallback_path, cutoff=resolve_cutoff(run_date))


def daily_lines(history: DataFrame, after: int = START_KEY, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The scanned valid lines added up per series and day: at most one row for each, however many lines a hot
    part has, and the same forecast as from the lines themselves."""
    valid = forecastable(scanned(history, after), keys)
    return (valid.groupBy(*keys, "date_key").agg(F.sum(missing_as_zero("qty")).alias("qty"))
            .withColumn("forecast_flag", F.lit("Y")))


def part_batches(history: DataFrame, batch_size: int = 200) -> DataFrame:
    """Distinct part numbers ascending by code point, numbered into consecutive batches of
    ``batch_size``: columns part_id, batch. Ranked without a single-task sort."""
    parts = history.select(F.lit(0).alias("_g"), "part_id")
    codes = dense_codes(parts, ["_g"], "part_id").where(F.col("code") >= 0)
    return codes.select("part_id", (F.col("code") / batch_size).cast("int").alias("batch"))


def append_forecast_batches(history: DataFrame, target: str, run_date="2024-03-15", batch_size: int = 200,
                            after: int = START_KEY, at_once: int = 1000) -> DataFrame:
    """Forecasts the parts batch after batch and appends each batch's rows to ``target``; returns the table.

    A run first stores its daily lines, partitioned by batch, in a folder ``_input`` of the table, which
    readers skip. Then Spark jobs forecast ``at_once`` batches each, and every batch becomes a partition of
    the table. If the run stops, the next call with the same settings goes on with the batches that
    have no partition yet and with the stored input, so parts that arrived meanwhile move no part to another
    batch; they are forecast by the next run. A call after a finished run begins a new one, whose rows
    replace those of the last for readers.
    """
    spark = history.sparkSession
    settings = f"{resolve_cutoff(run_date)}-{batch_size}-{after}"
    lines = f"{target.rstrip('/')}/_input"
    run, pending = _open_batches(spark, lines, target)
    if not pending or not run.endswith(settings):
        run = f"{time.time_ns():020d}-{settings}"
        daily = daily_lines(history, after).join(part_batches(history, batch_size), "part_id")
        overwrite_partitions(daily.withColumn("run", F.lit(run)), lines, ["run", "batch"])
        run, pending = _open_batches(spark, lines, target)
    staged = spark.read.schema(STAGED).parquet(lines).where(F.col("run") == F.lit(run))
    for at in range(0, len(pending), at_once):
        some = staged.where(F.col("batch").isin(pending[at:at + at_once]))
        rows = demand_forecast(scanned(some, after), run_date=run_date, keys=[*SERIES_KEYS, "batch"])
        append_batches(rows.withColumn("run", F.lit(run)), target)
    return read_batches(spark, target, run).drop("batch")


def _open_batches(spark: SparkSession, lines: str, target: str) -> tuple[str, list[int]]:
    """The last run with stored input and its batches without a partition in the table."""
    runs = [n for n in storage.list_names(spark, lines) if n.startswith("run=")]
    if not runs:
        return "", []
    numbers = [{int(n.removeprefix("batch=")) for n in storage.list_names(spark, f"{folder}/{max(runs)}") if n.startswith("batch=")}
               for folder in (lines, target)]
    return max(runs).removeprefix("run="), sorted(numbers[0] - numbers[1])


def refresh_forecast(history: DataFrame, target: str, loaded_before: dt.datetime, run_date="2024-03-15",
                     keys: Sequence[str] = SERIES_KEYS, after: int = START_KEY) -> DataFrame:
    """One run of the incremental refresh over the lines loaded before ``loaded_before``; returns the table.

    The first run writes every series. Each bucket of series remembers the bound and the cutoff that it was
    written with. A later run forecasts the series with scanned valid lines (new, late or repeated ones)
    loaded since their bucket's bound, and every series of a bucket with another cutoff, as its forecast
    months are others. Series without such lines keep their rows. A run that stopped is repeated:
    buckets that it had finished then have nothing new.
    """
    cutoff = resolve_cutoff(run_date)
    seen = history.where(F.col("loaded_at") < F.lit(loaded_before).cast("timestamp_ntz"))
    states = bucket_states(history.sparkSession, target)
    n = states.count()
    if not n:
        return replace_results(forecast_rows(seen, run_date, after), target, keys=keys, cutoff=cutoff, loaded_before=loaded_before)
    lines = forecastable(scanned(seen, after), keys).select(*keys, "loaded_at").groupBy(*keys).agg(F.max("loaded_at").alias("last_loaded"))
    news = F.col("loaded_before").isNull() | (F.col("last_loaded") >= F.col("loaded_before")) | ~F.col("cutoff").eqNullSafe(F.lit(cutoff))
    changed = lines.withColumn("bucket", series_bucket(n, keys)).join(states, "bucket").where(news).select(*keys)
    affected = of_series(daily_lines(seen, after, keys), changed, keys)
    return upsert_series(forecast_rows(affected, run_date, after), changed, target, keys, cutoff, loaded_before)
