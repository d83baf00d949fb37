"""Streaming demand lines: ingestion into clean / quarantine tables and live daily totals.

Sources are folders that receive Parquet files of demand lines (read with the fixed
schema). Each query keeps its own checkpoint, so a restart after a stop resumes exactly
where the last committed micro-batch ended:

* ingestion writes through Spark's file sink, whose commit log makes every row land exactly
  once in the clean table (partitioned by month of ``ds``) or in the quarantine;
* daily totals are a stateful aggregation in update mode with no watermark, because a late
  line, however late, must still update its own day. Each micro-batch's updated totals are
  written under its batch id, and the current table keeps, per series and day, the total of
  the newest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparecast.functions.numeric import missing_as_zero
from sparecast.operators.cleaning import clean_rows, forecastable, invalid_rows
from sparecast.sources import storage
from sparecast.sources.demand import DEMAND_SCHEMA, SERIES_KEYS


def demand_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Demand lines arriving as Parquet files in ``landing``, oldest files first."""
    reader = spark.readStream.schema(DEMAND_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")


def start_ingest(stream: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str,
                 once: bool = True) -> list[StreamingQuery]:
    """Two file-sink queries over one source: clean rows (``ds`` parsed, partitioned by
    month) and rejected rows with their reason. ``once`` processes what has arrived and
    stops; otherwise the queries run every minute."""
    clean = clean_rows(stream).withColumn("month", F.date_format("ds", "yyyy-MM"))
    q1 = _trigger(
        clean.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/clean")
        .partitionBy("month").outputMode("append"), once).start(clean_path)
    q2 = _trigger(
        invalid_rows(stream).writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append"), once).start(quarantine_path)
    return [q1, q2]


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """The committed clean table, without its partition column."""
    from sparecast.operators.cleaning import CLEAN_COLUMNS
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS)


def start_daily_totals(stream: DataFrame, totals_path: str, quarantine_path: str, checkpoint: str,
                       keys: Sequence[str] = SERIES_KEYS, once: bool = True) -> list[StreamingQuery]:
    """Daily demand per series kept current as lines arrive; invalid dates go to the
    quarantine. See ``read_daily_totals`` for the current table."""
    valid = forecastable(stream, keys)
    totals = valid.groupBy(*keys, "ds").agg(F.sum(missing_as_zero("qty")).alias("qty"))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        # A partition for each micro-batch: one that is replayed after a stop replaces its own.
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(totals_path))

    q1 = _trigger(
        totals.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/totals")
        .foreachBatch(write_updates), once).start()
    q2 = _trigger(
        invalid_rows(stream).writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append"), once).start(quarantine_path)
    return [q1, q2]


def read_daily_totals(spark: SparkSession, totals_path: str, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Current daily totals: per series and day, the total written by the newest batch."""
    schema = ", ".join(f"{k} string" for k in keys) + ", ds date, qty double, batch_id long"
    if not storage.exists(spark, totals_path):
        return spark.createDataFrame([], schema).drop("batch_id")
    updates = spark.read.schema(schema).parquet(totals_path)
    return updates.groupBy(*keys, "ds").agg(F.max_by("qty", "batch_id").alias("qty"))


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Waits for available-now queries to finish and surfaces their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
