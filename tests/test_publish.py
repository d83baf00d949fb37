"""Runs that write the results table: full replace, batches, incremental refresh, fallback."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sparecast.plans import publish
from sparecast.sources import storage
from sparecast.sources.demand import read_demand_history
from sparecast.sources.results import append_batches, bucket_states, of_series, read_batches, replace_results


@pytest.fixture(scope="module")
def history(spark, sf0001):
    return read_demand_history(spark, f"{sf0001}/demand_history.parquet")


@pytest.fixture(scope="module")
def published(spark, history):
    target = storage.new_work_dir(spark, "test-publish")
    return publish.publish_forecast(history, target).cache()


def test_publish_has_every_month_of_every_series(published, history):
    per = published.groupBy("part_id", "location_id", "stream_id").count()
    assert per.where("count != 33").count() == 0
    assert published.where((F.col("year") == 2022) & (F.col("month") == 1)).count() == per.count()
    # Rows dated on or before the start bound are not scanned.
    early_only = (history.where("forecast_flag = 'Y'").groupBy("part_id", "location_id", "stream_id")
                  .agg(F.max("date_key").alias("k")).where("k <= 20220101"))
    assert early_only.join(published, ["part_id", "location_id", "stream_id"], "left_semi").count() == 0


def test_rerun_leaves_one_copy(spark, history, published):
    target = storage.new_work_dir(spark, "test-republish")
    publish.publish_forecast(history, target)
    again = publish.publish_forecast(history, target)
    assert again.exceptAll(published).count() == 0 and published.exceptAll(again).count() == 0


def test_batches_equal_full_refresh_and_reruns_do_not_duplicate(spark, history, published):
    target = storage.new_work_dir(spark, "test-batches")
    out = publish.append_forecast_batches(history, target, batch_size=50)
    assert out.exceptAll(published).count() == 0 and published.exceptAll(out).count() == 0
    rows = read_batches(spark, target)
    done = {r.batch for r in rows.select("batch").distinct().collect()}
    assert done == set(range(len(done))) and len(done) >= 2
    # A batch written again supersedes its own rows.
    run = max(n for n in storage.list_names(spark, target) if n.startswith("run=")).removeprefix("run=")
    first = spark.createDataFrame(rows.where("batch = 0").toPandas(), rows.schema)
    append_batches(first.withColumn("run", F.lit(run)), target)
    assert read_batches(spark, target).count() == published.count()
    # A call after a finished run makes a whole new one.
    again = publish.append_forecast_batches(history, target, batch_size=50)
    assert again.count() == published.count()


def test_incremental_refresh_equals_full_refresh(spark, history, published):
    target = storage.new_work_dir(spark, "test-incremental")
    first = publish.refresh_forecast(history, target, dt.datetime(2024, 2, 1))
    before = first.cache()
    before.count()
    newest = history.agg(F.max("loaded_at")).first()[0]
    out = publish.refresh_forecast(history, target, newest + dt.timedelta(microseconds=1))
    assert out.exceptAll(published).count() == 0 and published.exceptAll(out).count() == 0
    # Repeating the last run (as after a stop) changes nothing.
    again = publish.refresh_forecast(history, target, newest + dt.timedelta(microseconds=1))
    assert again.exceptAll(published).count() == 0 and again.count() == published.count()


def test_failed_write_saves_csv_and_raises(spark, history, tmp_path):
    fallback = str(tmp_path / "fallback")
    with pytest.raises(Exception):
        publish.publish_forecast(history.where("part_id = '736036300AB'"), "nosuchscheme://nowhere/results",
                                 fallback_path=fallback)
    assert any(name.endswith(".csv") for name in os.listdir(fallback))
    saved = spark.read.option("header", True).csv(fallback)
    assert saved.columns == ["part_id", "location_id", "stream_id", "year", "month", "value"]
    assert saved.count() > 0


def test_failed_write_computes_nothing_again(spark, tmp_path):
    runs = spark.sparkContext.accumulator(0)

    def counted(batches):
        runs.add(1)
        yield from batches

    rows = spark.createDataFrame([("P1", "W1", "10", 2024, 4, 1.5)], "part_id string, location_id string, stream_id string, year int, month int, value double")
    with pytest.raises(Exception):
        replace_results(rows.coalesce(1).mapInPandas(counted, rows.schema), "nosuchscheme://nowhere/results", str(tmp_path / "saved"))
    assert runs.value == 1 and spark.read.option("header", True).csv(str(tmp_path / "saved")).count() == 1


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batches_of_a_later_run_date_replace_the_earlier_ones(spark, history):
    few = history.where("part_id < '3'").cache()
    target = storage.new_work_dir(spark, "test-second-run")
    publish.append_forecast_batches(few, target, "2024-03-15", batch_size=100)
    out = publish.append_forecast_batches(few, target, "2024-04-15", batch_size=100)
    assert _same(out, publish.forecast_rows(few, "2024-04-15"))


def test_restart_keeps_the_batches_of_its_run(spark, history, monkeypatch):
    few = history.where("part_id < '3'").cache()
    late = few.where(F.col("part_id") != few.agg(F.min("part_id")).first()[0])
    target = storage.new_work_dir(spark, "test-restart")

    def stop_after_first(rows, target):
        if any(n.startswith("run=") for n in storage.list_names(spark, target)):
            raise RuntimeError("stopped")
        append_batches(rows, target)

    with monkeypatch.context() as patched:
        patched.setattr(publish, "append_batches", stop_after_first)
        with pytest.raises(RuntimeError):
            publish.append_forecast_batches(late, target, batch_size=10, at_once=1)
    # The smallest part number arrives before the restart; it would move all others by one place.
    assert _same(publish.append_forecast_batches(few, target, batch_size=10), publish.forecast_rows(late))
    assert _same(publish.append_forecast_batches(few, target, batch_size=100), publish.forecast_rows(few))


def test_refresh_after_a_month_roll_over_forecasts_every_series(spark, history):
    few = history.where("part_id < '3'").cache()
    target = storage.new_work_dir(spark, "test-roll-over")
    publish.refresh_forecast(few, target, dt.datetime(2024, 3, 25), "2024-03-15")
    out = publish.refresh_forecast(few, target, dt.datetime(2030, 1, 1), "2024-04-15")
    assert _same(out, publish.forecast_rows(few, "2024-04-15"))


def test_refresh_writes_only_buckets_with_changed_series(spark, history):
    few = history.where("part_id < '3'").cache()
    target = storage.new_work_dir(spark, "test-buckets")
    new = few.where("forecast_flag = 'Y' and date_key between 20230101 and 20231231 and location_id is not null and stream_id is not null").limit(1)
    new = spark.createDataFrame(new.toPandas().assign(qty=5e4, loaded_at=dt.datetime(2024, 2, 2)), few.schema)
    old = few.where("loaded_at < '2024-02-01'")
    replace_results(publish.forecast_rows(old), target, cutoff=dt.date(2024, 4, 1), loaded_before=dt.datetime(2024, 2, 1), bucket_rows=200)
    assert bucket_states(spark, target).count() > 4
    out = publish.refresh_forecast(old.unionByName(new), target, dt.datetime(2024, 2, 3))
    assert _same(out, publish.forecast_rows(old.unionByName(new)))
    states = [r.loaded_before for r in bucket_states(spark, target).collect()]
    assert states.count(dt.datetime(2024, 2, 3)) == 1 and states.count(dt.datetime(2024, 2, 1)) == len(states) - 1


def test_a_series_that_is_gone_leaves_the_table(spark, history):
    few = history.where("part_id < '3'").cache()
    target = storage.new_work_dir(spark, "test-gone")
    replace_results(publish.forecast_rows(few), target, bucket_rows=100)
    one = publish.forecast_rows(few).where(F.col("part_id") == few.agg(F.min("part_id")).first()[0])
    assert _same(replace_results(one, target), one)


def test_empty_history_gives_empty_tables(spark, history):
    none = history.where("false")
    assert publish.append_forecast_batches(none, storage.new_work_dir(spark, "test-empty")).count() == 0
    target = storage.new_work_dir(spark, "test-empty")
    for _ in range(2):
        assert publish.refresh_forecast(none, target, dt.datetime(2024, 2, 1)).count() == 0


def test_work_folder_must_be_shared_on_a_cluster():
    storage.check_shared("file:/tmp/work", "local[8]")
    storage.check_shared("hdfs://name/work", "yarn")
    with pytest.raises(ValueError):
        storage.check_shared("file:/tmp/work", "yarn")


def test_rows_of_changed_series_are_found_without_sorting(spark):
    rows = spark.createDataFrame([("1", "W01", "10", 1.0), ("1", "W01", "10", 2.0), ("2", "W01", "10", 3.0), ("3", None, "10", 4.0)],
                                 "part_id string, location_id string, stream_id string, qty double")
    series = rows.where("part_id = '1'")
    for how, found in (("left_semi", [1.0, 2.0]), ("left_anti", [3.0, 4.0])):
        part = of_series(rows, series, how=how)
        assert sorted(r.qty for r in part.collect()) == found
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "Sort " not in plan
