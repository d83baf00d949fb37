"""Streaming ingestion and live daily totals over a landing folder the test fills."""

import datetime as dt

from pyspark.sql import functions as F

from sparecast import jobs
from sparecast.operators.cleaning import invalid_rows
from sparecast.plans.history import daily_demand
from sparecast.sources import storage
from sparecast.sources.demand import DEMAND_SCHEMA
from sparecast.streaming.demand import (
    demand_stream, read_clean, read_daily_totals, run_to_end, start_daily_totals, start_ingest,
)


def _rows(day_keys, qty, loaded):
    return [("0001", "W01", k, "10", q, None, None, None, None, None, "Y", loaded) for k, q in zip(day_keys, qty)]


def _land(spark, landing, rows):
    spark.createDataFrame(rows, DEMAND_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_daily_totals_take_late_rows_and_survive_restart(spark):
    landing = storage.new_work_dir(spark, "test-landing")
    totals = storage.new_work_dir(spark, "test-totals")
    quarantine = storage.new_work_dir(spark, "test-quarantine")
    checkpoint = storage.new_work_dir(spark, "test-checkpoint")
    t0 = dt.datetime(2024, 1, 10)
    first = _rows([20240101, 20240102, 20240102, 20230229], [1.0, 2.0, 2.0, 9.0], t0)
    _land(spark, landing, first)
    run_to_end(start_daily_totals(demand_stream(spark, landing, 1), totals, quarantine, checkpoint))
    # A restart with nothing new changes nothing; a late line then updates its old day.
    run_to_end(start_daily_totals(demand_stream(spark, landing, 1), totals, quarantine, checkpoint))
    late = _rows([20240101, None], [5.0, 1.0], t0 + dt.timedelta(days=90))
    _land(spark, landing, late)
    run_to_end(start_daily_totals(demand_stream(spark, landing, 1), totals, quarantine, checkpoint))
    got = {r.ds: r.qty for r in read_daily_totals(spark, totals).collect()}
    assert got == {dt.date(2024, 1, 1): 6.0, dt.date(2024, 1, 2): 4.0}
    batch = spark.createDataFrame(first + late, DEMAND_SCHEMA)
    assert {r.ds: r.qty for r in daily_demand(batch).collect()} == got
    bad = spark.read.parquet(quarantine)
    assert sorted(r.reason for r in bad.collect()) == ["invalid_date", "null_date"]
    assert bad.exceptAll(invalid_rows(batch)).count() == 0


def test_ingest_writes_each_row_once(spark):
    landing = storage.new_work_dir(spark, "test-landing")
    clean = storage.new_work_dir(spark, "test-clean")
    quarantine = storage.new_work_dir(spark, "test-quarantine")
    checkpoint = storage.new_work_dir(spark, "test-checkpoint")
    t0 = dt.datetime(2024, 1, 10)
    rows = _rows([20240101, 20240101, 20221301], [1.0, 1.0, float("nan")], t0)
    _land(spark, landing, rows)
    run_to_end(start_ingest(demand_stream(spark, landing), clean, quarantine, checkpoint))
    _land(spark, landing, _rows([20240105], [float("nan")], t0))
    run_to_end(start_ingest(demand_stream(spark, landing), clean, quarantine, checkpoint))
    run_to_end(start_ingest(demand_stream(spark, landing), clean, quarantine, checkpoint))
    out = read_clean(spark, clean)
    assert out.count() == 3 and out.where(F.col("qty").isNull()).count() == 1
    assert spark.read.parquet(quarantine).count() == 1


def test_clean_table_is_dealt_out_by_month(spark, tmp_path):
    # Every file read holds every month; none of its readers sorts and writes them all.
    keys = [20240101, 20240201, 20240301, 20240230]
    rows = _rows(keys, [1.0, 2.0, 3.0, 4.0], dt.datetime(2024, 4, 1)) * 4
    for _ in range(4):
        spark.createDataFrame(rows, DEMAND_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/demand_history.parquet")
    clean = jobs.ingest_demand_history(spark, str(tmp_path))
    assert clean.count() == 3 * 4 * 4 and len(clean.inputFiles()) == 3
