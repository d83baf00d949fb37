"""The forecast results table: Parquet, partitioned, and replaced partition by partition.

Every write first stores its rows in the work area, so they are computed once and complete before the
table is touched. Then Spark overwrites just the partitions that the rows belong to. Writing the same
rows again leaves one copy, so a run that stopped is simply repeated.

* A table of series has a partition for each ``bucket`` of series. Each bucket also holds one row without
  a series: it keeps the cutoff and the ``loaded_before`` bound of the run that wrote the bucket, and
  makes sure that a bucket is replaced even where the new run has no series for it.
* A table of batches has a partition for each ``run`` and ``batch`` of parts.

Database targets use JDBC with batched inserts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.sources import storage
from sparecast.sources.csv import write_csv
from sparecast.sources.demand import RESULT_COLUMNS, RESULT_SCHEMA, SERIES_KEYS

#: A new table gets as many buckets as make about so many rows each (30,000 series of 33 months).
BUCKET_ROWS = 1_000_000

_RESULTS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RESULT_SCHEMA)
SERIES_TABLE = f"{_RESULTS}, cutoff date, loaded_before timestamp_ntz, bucket int"
BATCH_TABLE = f"{_RESULTS}, run string, batch int"


def series_bucket(buckets: int, keys: Sequence[str] = SERIES_KEYS):
    """Bucket of a series: a stable hash of its keys."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def of_series(rows: DataFrame, series: DataFrame, keys: Sequence[str] = SERIES_KEYS, how: str = "left_semi") -> DataFrame:
    """The rows of the given series, or with ``left_anti`` those of all others. Each task holds its share of
    the series as a hash table, which spares sorting the rows."""
    return rows.join(series.select(*keys).hint("shuffle_hash"), list(keys), how)


def stage(rows: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Stores ``rows`` in a new folder of the work area; returns the stored rows and the folder."""
    path = storage.new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), path


def write_stored(staged: DataFrame, write: Callable[[DataFrame], None], fallback_path: str | None) -> None:
    """Runs ``write`` on stored rows. If it fails, the rows are exported as UTF-8 CSV to
    ``fallback_path`` and the error is raised; nothing is computed again."""
    try:
        write(staged)
    except Exception as failed:
        if fallback_path is not None:
            try:
                write_csv(staged.where("part_id is not null").select(*RESULT_COLUMNS), fallback_path, encoding="utf-8", mode="error")
            except Exception as also:
                failed.add_note(f"the rows could not be saved at {fallback_path} either: {also}")
        raise


def overwrite_partitions(rows: DataFrame, target: str, by: Sequence[str]) -> None:
    """Replaces the partitions of ``target`` that ``rows`` belong to; others stay as they are."""
    rows.repartition(*by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(target)


def _stored(spark: SparkSession, target: str, schema: str) -> DataFrame:
    if not storage.exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target)


def read_results(spark: SparkSession, target: str) -> DataFrame:
    """The six result columns of a table of series."""
    return _stored(spark, target, SERIES_TABLE).where("part_id is not null").select(*RESULT_COLUMNS)


def bucket_states(spark: SparkSession, target: str) -> DataFrame:
    """``bucket``, ``cutoff`` and ``loaded_before`` of the run that last wrote each bucket of a table; no rows
    where there is no table yet."""
    return _stored(spark, target, SERIES_TABLE).where("part_id is null").select("bucket", "cutoff", "loaded_before")


def _with_states(rows: DataFrame, buckets: DataFrame, n: int, keys: Sequence[str], cutoff: dt.date | None, loaded_before: dt.datetime | None) -> DataFrame:
    at = {"cutoff": F.lit(cutoff).cast("date"), "loaded_before": F.lit(loaded_before).cast("timestamp_ntz")}
    rows = rows.select(*RESULT_COLUMNS).withColumns({**at, "bucket": series_bucket(n, keys)})
    return rows.unionByName(buckets.select("bucket").withColumns(at), allowMissingColumns=True)


def replace_results(df: DataFrame, target: str, fallback_path: str | None = None, keys: Sequence[str] = SERIES_KEYS, cutoff: dt.date | None = None,
                    loaded_before: dt.datetime | None = None, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Replaces the whole content of the table at ``target`` with ``df`` (six columns) and returns it. A
    table keeps the number of buckets it began with."""
    spark = df.sparkSession
    staged, path = stage(df.select(*RESULT_COLUMNS), "results")

    def write(rows: DataFrame) -> None:
        n = bucket_states(spark, target).count() or -(-rows.count() // bucket_rows) or 1
        buckets = spark.range(n).select(F.col("id").cast("int").alias("bucket"))
        overwrite_partitions(_with_states(rows, buckets, n, keys, cutoff, loaded_before), target, ["bucket"])

    write_stored(staged, write, fallback_path)
    storage.remove_own(spark, path)
    return read_results(spark, target)


def upsert_series(new_rows: DataFrame, changed: DataFrame, target: str, keys: Sequence[str] = SERIES_KEYS, cutoff: dt.date | None = None,
                  loaded_before: dt.datetime | None = None) -> DataFrame:
    """Replaces all rows of the ``changed`` series (one row per series key) by ``new_rows`` and returns the table.

    Only buckets that hold a changed series are written again, with their other series as they were.
    """
    spark = new_rows.sparkSession
    n = bucket_states(spark, target).count()
    changed = changed.select(*keys).distinct().withColumn("bucket", series_bucket(n, keys))
    hit = changed.select("bucket").distinct()
    table = _stored(spark, target, SERIES_TABLE).where("part_id is not null")
    kept = of_series(table.join(hit, "bucket", "left_semi"), changed, keys, "left_anti")
    rows = kept.select(*RESULT_COLUMNS).unionByName(new_rows.select(*RESULT_COLUMNS))
    # Stored first: a table can't be read and overwritten at once.
    staged, path = stage(_with_states(rows, hit, n, keys, cutoff, loaded_before), "upsert")
    overwrite_partitions(staged, target, ["bucket"])
    storage.remove_own(spark, path)
    return read_results(spark, target)


def replace_results_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                         batch_size: int = 10_000, fallback_path: str | None = None) -> None:
    """Empties the database table and loads ``df`` into it with batched inserts. The rows are
    stored first, so the table is only truncated once all rows exist."""
    staged, path = stage(df.select(*RESULT_COLUMNS), "replace-jdbc")

    def write(r: DataFrame) -> None:
        (r.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
         .option("truncate", True).option("batchsize", batch_size).options(**(properties or {})).save())

    write_stored(staged, write, fallback_path)
    storage.remove_own(df.sparkSession, path)


def append_results_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                        batch_size: int = 10_000) -> None:
    """Appends ``df`` to a database table with batched inserts."""
    (df.select(*RESULT_COLUMNS).write.format("jdbc").mode("append").option("url", url)
     .option("dbtable", table).option("batchsize", batch_size).options(**(properties or {})).save())


def append_batches(df: DataFrame, target: str) -> None:
    """Adds the rows of one or more batches (six columns, ``run`` and ``batch``) to a table of batches. A batch
    that the run has written before is replaced."""
    overwrite_partitions(df.select(*RESULT_COLUMNS, "run", "batch"), target, ["run", "batch"])


def read_batches(spark: SparkSession, target: str, run: str | None = None) -> DataFrame:
    """The six result columns and ``batch`` of a run, by default the last one by name."""
    table = _stored(spark, target, BATCH_TABLE)
    if run is None:
        run = table.agg(F.max("run")).first()[0]
    return table.where(F.col("run") == F.lit(run)).select(*RESULT_COLUMNS, "batch")
