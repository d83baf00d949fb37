"""Forecasts from stored models agree with the forecast run, and the comparisons with separate runs."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparecast.operators.autoreg import roll_forward
from sparecast.plans import backtest, forecast, stored_models
from sparecast.sources import storage
from sparecast.sources.demand import read_demand_history
from tests import brute

MONTH = ["year", "month"]


@pytest.fixture(scope="module")
def history(spark, sf0001):
    return read_demand_history(spark, f"{sf0001}/demand_history.parquet")


def test_fresh_models_forecast_what_the_run_does(spark, history):
    models = stored_models.store_models(history, storage.new_work_dir(spark, "test-models"), "2024-04-01")
    found = stored_models.forecast_from_models(history, models).toPandas().set_index(brute.KEYS + MONTH)["value"]
    run = forecast.demand_forecast(history).where("kind = 'forecast'").toPandas().set_index(brute.KEYS + MONTH)["value"]
    assert len(found) == len(run)
    assert (found.dropna() - run.reindex(found.dropna().index)).abs().max() < 0.011


def test_old_models_go_on_from_the_newest_days(spark, history):
    models = stored_models.store_models(history, storage.new_work_dir(spark, "test-models"), "2024-01-01")
    found = stored_models.forecast_from_models(history, models)
    assert found.count() == 6 * forecast.forecast_caps(history).count()
    stored = models.toPandas().set_index(brute.KEYS)
    missing = found.where("value is null").select(*brute.KEYS).distinct().toPandas()
    rows = brute.valid_rows(history.toPandas())
    first = rows.groupby(brute.KEYS)["ds"].min()
    assert set(missing.itertuples(index=False, name=None)) == set(first[first >= dt.date(2024, 1, 1)].index)
    # One series by hand, where the cap does not hold the sum down.
    days = pd.date_range("2024-03-08", "2024-03-31").date
    april = found.where("month = 4 and value > 5").toPandas().set_index(brute.KEYS)["value"]
    caps = forecast.forecast_caps(history).toPandas().set_index(brute.KEYS)["cap"]
    key = next(k for k in sorted(april.index) if april[k] < caps[k] - 1)
    daily = rows.set_index(brute.KEYS).sort_index().loc[[key]].groupby("ds")["qty"].sum().reindex(days).fillna(0.0)
    raw = roll_forward(np.array([stored.loc[key, "intercept"]]), np.array([stored.loc[key, "coef"]]), daily.to_numpy()[None], 30)
    assert april[key] == pytest.approx(np.where(raw < 0.1, 0, raw).sum(), abs=0.006)


def test_refit_backtest_meets_the_separate_runs(history):
    found = stored_models.refit_backtest(history).sort("ds").toPandas()
    assert list(found["ds"]) == [dt.date(2023 + (m > 12), (m - 1) % 12 + 1, 1) for m in range(4, 16)]
    assert found.loc[0, "stored_mse"] == found.loc[0, "refit_mse"] and (found["stored_mse"] != found["refit_mse"])[1:].all()
    holdout = backtest.holdout_forecast_error(history).where("horizon = 1").first()
    october = found[found["ds"] == dt.date(2023, 10, 1)].iloc[0]
    assert october["refit_mse"] == pytest.approx(holdout["mse"]) and october["n_series"] == holdout["n_series"]


def test_revisions_are_the_difference_of_two_runs(history):
    found = stored_models.forecast_revisions(history)
    assert [tuple(r) for r in found.select(*MONTH).distinct().sort(*MONTH).collect()] == [(2024, m) for m in (4, 5, 6, 7)]
    now = forecast.demand_forecast(history).where("kind = 'forecast' and month < 8").withColumnRenamed("value", "now")
    old = forecast.demand_forecast(history.where(F.col("loaded_at") < "2024-03-02"), cutoff="2024-03-01").where("kind = 'forecast'").withColumnRenamed("value", "old")
    both = found.join(now, brute.KEYS + MONTH, "full").join(old, brute.KEYS + MONTH, "left").toPandas()
    assert len(both) == found.count() and (both["current"] == both["now"]).all()
    assert both["previous"].equals(both["old"]) and both["change"].equals(both["now"] - both["old"])
