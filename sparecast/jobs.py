"""Runnable jobs: each takes a SparkSession and the folder holding the input tables
(``demand_history.parquet``, ``monthly_demand.parquet``, ``launch_actuals.parquet``,
``launch_demand.parquet``, ``rival_forecasts.parquet``, ``panel_daily.parquet``) and returns a DataFrame.

Parameters are the production defaults of the forecasting run: history from 2022-01-01,
run date 2024-03-15 (live cutoff 2024-04-01, holdout cutoff 2023-10-01), 24 lags, ridge
penalty 1, 180 forecast days. Jobs that write tables write them under the session's
shared work area (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.operators.cleaning import clean_rows, invalid_rows
from sparecast.plans import accuracy, backtest, forecast, history, launches, model_choice, monthly, panel, publish, regression, stored_models
from sparecast.sources import storage
from sparecast.sources.demand import read_demand_history, read_history

RUN_DATE = dt.date(2024, 3, 15)
#: Last month of which all demand lines are there.
LAST_MONTH = dt.date(2024, 3, 1)
#: Cutoff of the stored models that a later run forecasts from.
MODELS_FROM = dt.date(2024, 1, 1)
FETCH_PARTS = ["736036300AB", "123456789L", "000000000"]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_demand_history(spark, f"{data_dir.rstrip('/')}/demand_history.parquet")


# --- forecasting -------------------------------------------------------------------------

def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly history plus capped six-month forecast per part, warehouse and stream."""
    return forecast.demand_forecast(demand(spark, data_dir), run_date=RUN_DATE)


def holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast made from the holdout cutoff (run date - 180 days)."""
    return forecast.demand_forecast(demand(spark, data_dir), run_date=RUN_DATE, holdout=True)


def demand_forecast_mean_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast capped at history mean + 3 standard deviations."""
    return forecast.demand_forecast(demand(spark, data_dir), run_date=RUN_DATE, add_mean=True)


def demand_forecast_explicit_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast trained up to the day after the run date."""
    out = forecast.demand_forecast(demand(spark, data_dir), run_date=RUN_DATE,
                                   cutoff=RUN_DATE + dt.timedelta(days=1))
    return out.select("part_id", "location_id", "stream_id", "year", "month", "kind", "value")


def autoreg_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted 24-lag model of every daily series."""
    return forecast.autoreg_models(demand(spark, data_dir), run_date=RUN_DATE)


def daily_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 180 daily forecasts of every series before roll-up and cap."""
    return forecast.daily_forecasts(demand(spark, data_dir), run_date=RUN_DATE)


def stored_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits and stores the models of a quarter ago, then forecasts from the stored table and today's demand."""
    lines = demand(spark, data_dir)
    models = stored_models.store_models(lines, storage.new_work_dir(spark, "models"), MODELS_FROM)
    return stored_models.forecast_from_models(lines, models, RUN_DATE)


def refit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much accuracy models lose from month to month if they are not fitted anew."""
    return stored_models.refit_backtest(demand(spark, data_dir), RUN_DATE)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the forecast of each series has changed since last month's run."""
    return stored_models.forecast_revisions(demand(spark, data_dir), RUN_DATE)


def best_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series forecast by its own model or by one shared by all, whichever did better in the backtest."""
    return model_choice.best_model_forecast(demand(spark, data_dir), RUN_DATE)


def forecast_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series cap: three sample standard deviations of the monthly history totals."""
    return forecast.forecast_caps(demand(spark, data_dir), run_date=RUN_DATE)


def holdout_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of the holdout forecast per forecast month."""
    return backtest.holdout_forecast_error(demand(spark, data_dir), run_date=RUN_DATE)


def holdout_error_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest error of every series, to find those that the model serves badly."""
    return backtest.holdout_error_by_series(demand(spark, data_dir), run_date=RUN_DATE)


def holdout_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest error per demand-frequency and volume class."""
    return backtest.holdout_error_by_segment(demand(spark, data_dir), run_date=RUN_DATE)


def holdout_series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series by month: its history, then what followed beside what was forecast."""
    return backtest.holdout_series_points(demand(spark, data_dir), run_date=RUN_DATE)


def forecast_settings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest error under several numbers of lags and penalties."""
    return backtest.forecast_settings_search(demand(spark, data_dir), run_date=RUN_DATE)


def publish_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of a results table; returns the table after the run."""
    target = storage.new_work_dir(spark, "forecast-results")
    fallback = storage.new_work_dir(spark, "forecast-results-fallback")
    return publish.publish_forecast(demand(spark, data_dir), target, RUN_DATE, fallback)


def append_forecast_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-after-batch run (200 parts per batch) into an empty results table."""
    target = storage.new_work_dir(spark, "forecast-batches")
    return publish.append_forecast_batches(demand(spark, data_dir), target, RUN_DATE)


def incremental_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 1 over lines loaded before 2024-02-01, run 2 over all lines, upserting only the
    series whose scanned lines changed."""
    hist = demand(spark, data_dir)
    target = storage.new_work_dir(spark, "forecast-incremental")
    publish.refresh_forecast(hist, target, dt.datetime(2024, 2, 1), RUN_DATE)
    newest = hist.agg(F.max("loaded_at")).first()[0]
    return publish.refresh_forecast(hist, target, newest + dt.timedelta(microseconds=1), RUN_DATE)


# --- demand history ----------------------------------------------------------------------

def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_totals(demand(spark, data_dir))


def ingest_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean table (partitioned by month of ds) and quarantine written; returns the clean table."""
    raw = demand(spark, data_dir)
    clean_path = storage.new_work_dir(spark, "demand-clean")
    quarantine_path = storage.new_work_dir(spark, "demand-quarantine")
    # Dealt out by month, no task sorts more than a bounded part of the lines, however large the files read are.
    (clean_rows(raw).withColumn("month", F.date_format("ds", "yyyy-MM")).hint("rebalance", 200, "month")
     .write.partitionBy("month").parquet(clean_path))
    invalid_rows(raw).write.parquet(quarantine_path)
    from sparecast.operators.cleaning import CLEAN_COLUMNS
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS)


def invalid_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_rows(demand(spark, data_dir))


def history_for_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, f"{data_dir.rstrip('/')}/demand_history.parquet", 20220101, FETCH_PARTS)


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.daily_demand(demand(spark, data_dir))


def dense_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.dense_daily_demand(demand(spark, data_dir))


def regularized_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.regularized_daily(demand(spark, data_dir))


def wide_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.wide_daily_panel(demand(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.split_summary(demand(spark, data_dir))


def baseline_clipped_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.baseline_clipped_daily(demand(spark, data_dir))


def history_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_row_count(demand(spark, data_dir))


def forecast_part_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.forecast_part_list(demand(spark, data_dir))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.series_profile(demand(spark, data_dir))


def history_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_preview(demand(spark, data_dir))


def approx_series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.approx_series_count(demand(spark, data_dir))


# --- monthly demand ----------------------------------------------------------------------

def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "monthly_demand")


def trimmed_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.trimmed_monthly_series(_monthly(spark, data_dir))


def monthly_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_feature_table(_monthly(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.category_codes(monthly.monthly_feature_table(_monthly(spark, data_dir)))


def random_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.random_holdout_split(monthly.monthly_feature_table(_monthly(spark, data_dir)))


def train_demand_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees fitted on the training rows; returns the scored test rows."""
    return regression.train_demand_regressor(monthly.monthly_feature_table(_monthly(spark, data_dir)))


def regressor_test_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the boosted trees next to that of predicting the mean."""
    return regression.regressor_test_error(monthly.monthly_feature_table(_monthly(spark, data_dir)))


def next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's demand of every part, with a check against the latest month."""
    return regression.next_month_forecast(_monthly(spark, data_dir))


def volume_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.volume_class_stats(_monthly(spark, data_dir))


def approx_volume_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.approx_volume_class_stats(_monthly(spark, data_dir))


def substitute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.substitute_stats(_monthly(spark, data_dir))


def slow_moving_frequency_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.slow_moving_frequency_classes(_monthly(spark, data_dir))


def segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_segment_members(_monthly(spark, data_dir))


def monthly_part_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_part_count(_monthly(spark, data_dir))


def series_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.series_length_profile(_monthly(spark, data_dir))


def fast_part_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.fast_part_series(_monthly(spark, data_dir))


# --- launch accuracy ---------------------------------------------------------------------

def _launch(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _table(spark, data_dir, "launch_actuals"), _table(spark, data_dir, "rival_forecasts")


def recovered_launch_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated launch months beside what the demand lines add up to, which fills the missing ones."""
    return launches.recovered_actuals(_table(spark, data_dir, "launch_actuals"), _table(spark, data_dir, "launch_demand"), LAST_MONTH)


def accuracy_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.accuracy_imputed(*_launch(spark, data_dir))


def accuracy_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.accuracy_observed(*_launch(spark, data_dir))


def scored_pairs_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.scored_pairs_imputed(*_launch(spark, data_dir)).select(
        "part_id", "location_id", "month", "actual", "forecast", "error", "band")


def scored_pairs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.scored_pairs_observed(*_launch(spark, data_dir)).select(
        "part_id", "location_id", "month", "actual", "forecast", "error", "band")


def accuracy_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.accuracy_by_location(*_launch(spark, data_dir))


def accuracy_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.accuracy_by_cohort(*_launch(spark, data_dir))


def forecast_vs_rival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Our forecast of the launched parts' demand against the rival one. The last forecast month is
    left out, since its days are forecast only in part."""
    own = forecast.demand_forecast(_table(spark, data_dir, "launch_demand"), run_date=RUN_DATE, holdout=True)
    first = forecast.resolve_cutoff(RUN_DATE, holdout=True)
    last = first + dt.timedelta(days=179)
    whole = (last.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    return accuracy.forecast_vs_rival(own.where(F.col("kind") == "forecast"), *_launch(spark, data_dir), first, whole)


def horizons_long(spark: SparkSession, data_dir: str) -> DataFrame:
    from sparecast.operators.reshape import to_long
    return to_long(_table(spark, data_dir, "rival_forecasts"), ["part_id", "location_id"])


def aligned_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.aligned_horizons(*_launch(spark, data_dir)).drop("matched")


# --- daily panels ------------------------------------------------------------------------

def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "panel_daily")


def fraction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.fraction_split(_panel(spark, data_dir))


def minmax_scaled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.minmax_scaled_panel(_panel(spark, data_dir))


def sequence_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.sequence_samples(_panel(spark, data_dir))


def multivariate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.multivariate_forecast(_panel(spark, data_dir))


def multivariate_test_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step test error of the panel model next to the mean-vector baseline."""
    return panel.multivariate_test_error(_panel(spark, data_dir))
