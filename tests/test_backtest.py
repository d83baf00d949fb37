"""The backtests agree with one another and with plain sums over the demand lines."""

import datetime as dt

import pandas as pd
import pytest

from sparecast import jobs
from sparecast.plans import accuracy, backtest
from sparecast.sources.demand import read_demand_history
from tests import brute


@pytest.fixture(scope="module")
def history(spark, sf0001):
    return read_demand_history(spark, f"{sf0001}/demand_history.parquet")


@pytest.fixture(scope="module")
def by_month(history):
    return backtest.holdout_forecast_error(history).toPandas()


def test_series_errors_average_to_the_monthly_ones(history, by_month):
    found = backtest.holdout_error_by_series(history).toPandas()
    assert found["mse"].mean() == pytest.approx(by_month["mse"].mean())
    assert found["n_zero_actual"].sum() == by_month["n_zero_actual"].sum()
    assert len(found) == by_month["n_series"].iloc[0]


def test_segments_hold_every_series_once(history, by_month):
    found = backtest.holdout_error_by_segment(history).toPandas()
    assert found["n_series"].sum() == by_month["n_series"].iloc[0]
    assert (found["mse"] * found["n_series"]).sum() / found["n_series"].sum() == pytest.approx(by_month["mse"].mean())
    rows = brute.valid_rows(history.toPandas())
    classes = ["frequency_class", "volume_class"]
    modes = rows.groupby(brute.KEYS)[classes].agg(lambda v: v.mode().min() if v.notna().any() else "none")
    expected = modes.value_counts().to_dict()
    assert {tuple(r[c] if isinstance(r[c], str) else "none" for c in classes): r["n_series"] for _, r in found.iterrows()} == expected


def test_chart_points_cover_all_months(history, by_month):
    found = backtest.holdout_series_points(history).toPandas()
    assert len(found) == 27 * by_month["n_series"].iloc[0]
    future = found[found["label"] == "future"]
    assert ((future["forecast"] - future["actual"]) ** 2).mean() == pytest.approx(by_month["mse"].mean())
    assert found.loc[found["label"] == "history", "forecast"].isna().all() and min(future["ds"]) == dt.date(2023, 10, 1)
    rows = brute.valid_rows(history.toPandas())
    days = pd.to_datetime(rows["ds"])
    assert found["actual"].sum() == pytest.approx(rows.loc[(days >= "2022-01-01") & (days < "2024-03-29"), "qty"].sum())


def test_settings_search_holds_the_default_settings(history, by_month):
    found = backtest.forecast_settings_search(history).toPandas().set_index(["lags", "penalty"])
    assert len(found) == 12 and set(found["n_pairs"]) == {6 * by_month["n_series"].iloc[0]}
    assert found.loc[(24, 1.0), "mse"] == pytest.approx(by_month["mse"].mean())
    other = backtest.holdout_forecast_error(history, lags=7, alpha=100.0).toPandas()
    assert found.loc[(7, 100.0), "mse"] == pytest.approx(other["mse"].mean())


def test_settings_search_works_out_forecasts_once(history):
    plan = backtest.forecast_settings_search(history)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("transform(raw") == 1


def test_own_and_rival_forecast_share_their_pairs(spark):
    # Invented launches: only P1 in October counts; P2 has no forecast of ours, P3 no real launch month.
    months = ", ".join(f"m{i} double" for i in range(1, 7))
    actuals = spark.createDataFrame(
        [(p, "W1", m, "new", 1.0, 10.0, 0.0, None, 4.0, 5.0) for p, m in (("P1", 202309), ("P2", 202309), ("P3", 202313), ("P1", 202310))],
        f"part_id string, location_id string, launch_month int, lifecycle string, {months}")
    rival = spark.createDataFrame([("P1", "W1", 8.0, None, 1.0, 1.0, 1.0, 1.0)], f"part_id string, location_id string, {months}")
    own = spark.createDataFrame([("P1", "W1", s, y, m, v) for y, m in ((2023, 10), (2023, 11)) for s, v in (("10", 2.0), ("20", 4.0))],
                                "part_id string, location_id string, stream_id string, year int, month int, value double")
    found = accuracy.forecast_vs_rival(own, actuals, rival, dt.date(2023, 10, 1), dt.date(2024, 2, 1)).sort("month").collect()
    assert [tuple(r) for r in found] == [(2, 1, 0, 4.0, 2.0, 0.4, 0.2), (3, 1, 1, 6.0, 1.0, None, None)]


def test_launched_parts_have_forecasts_to_compare(spark, sf0001):
    found = jobs.forecast_vs_rival(spark, sf0001).toPandas()
    assert set(found["month"]) <= {2, 3, 4, 5, 6} and found["n_pairs"].min() > 0
    assert found[["own_mae", "rival_mae"]].notna().all().all()
