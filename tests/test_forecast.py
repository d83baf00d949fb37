"""The per-series autoregression and the forecast run against direct NumPy computations."""

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparecast.functions.dates import forecast_cutoffs, month_windows
from sparecast.operators import autoreg
from sparecast.operators.autoreg import fit_autoreg, forecast_recursive, ridge_autoregression, roll_forward
from sparecast.plans import backtest, forecast
from sparecast.sources.demand import DEMAND_SCHEMA, read_demand_history
from tests import brute


def test_one_lag_ridge_small_case():
    intercept, coef = ridge_autoregression(np.array([[1.0, 2, 3, 4, 5]]), lags=1, alpha=1.0)
    assert coef[0, 0] == pytest.approx(5 / 6)
    assert intercept[0] == pytest.approx(17 / 12)
    preds = roll_forward(intercept, coef, np.array([[5.0]]), 3)
    assert preds[0] == pytest.approx([5.583333, 6.069444, 6.474537], abs=1e-6)


def test_constant_series_forecasts_itself():
    intercept, coef = ridge_autoregression(np.full((1, 60), 2.0), lags=24, alpha=1.0)
    preds = roll_forward(intercept, coef, np.full((1, 24), 2.0), 10)
    assert preds == pytest.approx(np.full((1, 10), 2.0))


def test_ridge_matches_augmented_least_squares():
    rng = np.random.default_rng(7)
    values = rng.poisson(3.0, size=(5, 300)).astype(float)
    intercept, coef = ridge_autoregression(values, lags=24, alpha=1.0)
    for i in range(5):
        b, c = brute.ridge_fit(values[i], 24, 1.0)
        assert intercept[i] == pytest.approx(b, rel=1e-7, abs=1e-9)
        assert coef[i] == pytest.approx(c, rel=1e-7, abs=1e-9)


@pytest.mark.parametrize("lags", [0, 1, 24, 48])
def test_lag_moments_equal_those_of_the_windows(lags):
    rng = np.random.default_rng(3)
    values = np.where(rng.random((5, 300)) < 0.2, rng.integers(1, 500, (5, 300)), 0).astype(float)
    values[1], values[2] = 0.0, values[2] + 1e6
    products, means = autoreg.lag_moments(values, lags)
    for row, found, mean in zip(values, products, means):
        windows = np.stack([row[lags - lag:len(row) - lag] for lag in range(lags + 1)])
        assert np.allclose(mean, windows.mean(axis=1), rtol=1e-12)
        assert np.allclose(found, np.cov(windows, bias=True) * windows.shape[1], rtol=1e-9, atol=1e-4)


def test_fit_holds_no_window_of_every_day():
    values = np.random.default_rng(4).random((64, 800))
    tracemalloc.start()
    autoreg.ridge_autoregression(values, 48, 1.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 48 * values.nbytes / 2


def test_cutoffs_roll_over_december():
    assert forecast_cutoffs("2023-08-15") == (dt.date(2023, 9, 1), dt.date(2023, 3, 1))
    assert forecast_cutoffs("2023-12-15") == (dt.date(2024, 1, 1), dt.date(2023, 7, 1))
    assert forecast_cutoffs("2023-06-15") == (dt.date(2023, 7, 1), dt.date(2023, 1, 1))


def test_month_windows_cover_partial_last_month():
    w = month_windows(dt.date(2024, 4, 1), 180)
    assert [(y, m) for y, m, _, _ in w] == [(2024, 4), (2024, 5), (2024, 6), (2024, 7), (2024, 8), (2024, 9)]
    assert sum(n for *_, n in w) == 180 and w[-1][3] == 27


def _history(spark, rows):
    return spark.createDataFrame(rows, DEMAND_SCHEMA)


def _row(part, loc, stream, date_key, qty, flag="Y"):
    return (part, loc, date_key, stream, qty, None, None, None, None, None, flag, dt.datetime(2024, 1, 1))


def test_cap_and_floor_on_built_rows(spark):
    # Invented lines: two series over a short calendar, plus rows every rule must drop.
    rows = []
    for d in range(1, 29):
        rows.append(_row("000123", "A01", "10", 20230100 + d if d <= 31 else None, float(d % 5)))
        rows.append(_row("000123", "A01", "10", 20230200 + d, 3.0))
        rows.append(_row("777", "B02", "20", 20230300 + d, float(d)))
    rows += [
        _row("000123", "A01", "10", 20230229, 100.0),  # not a real date
        _row("000123", "A01", "10", None, 100.0),
        _row("000123", "A01", "10", 20230115, 100.0, flag="y"),
        _row("000123", "A01", "10", 20230116, 100.0, flag="Y "),
        _row("000123", "A01", "10", 20230117, float("nan")),
        _row("000123", "A01", "10", 20230118, None),
        _row("000123", None, "10", 20230118, 100.0),
        _row("999", "C03", "30", 20240101, 5.0),  # series with rows only after the cutoff
    ]
    hist = _history(spark, rows)
    start, cutoff = dt.date(2023, 1, 1), dt.date(2023, 4, 1)
    got = forecast.demand_forecast(hist, start=start, cutoff=cutoff, steps=40).toPandas()
    want = brute.demand_forecast(hist.toPandas(), start, cutoff, steps=40)
    _assert_same(got, want)
    assert set(got["part_id"]) == {"000123", "777", "999"}


def _assert_same(got: pd.DataFrame, want: pd.DataFrame):
    keys = ["part_id", "location_id", "stream_id", "year", "month", "kind"]
    merged = got.merge(want, on=keys, how="outer", suffixes=("_got", "_want"), indicator=True)
    assert (merged["_merge"] == "both").all(), merged[merged["_merge"] != "both"].head()
    diff = (merged["value_got"] - merged["value_want"]).abs()
    # Values are rounded to cents; a last-bit difference may move one value by one cent.
    assert (diff <= 0.0100001).all()
    assert (diff > 1e-9).mean() < 0.01


@pytest.mark.parametrize("add_mean", [False, True])
def test_flagship_matches_direct_computation(spark, sf0001, add_mean):
    hist = read_demand_history(spark, f"{sf0001}/demand_history.parquet")
    got = forecast.demand_forecast(hist, run_date="2024-03-15", add_mean=add_mean).toPandas()
    want = brute.demand_forecast(hist.toPandas(), dt.date(2022, 1, 1), dt.date(2024, 4, 1), add_mean=add_mean)
    _assert_same(got, want)


def test_models_and_daily_forecasts_agree(spark, sf0001):
    hist = read_demand_history(spark, f"{sf0001}/demand_history.parquet")
    models = forecast.autoreg_models(hist).toPandas()
    daily = forecast.daily_forecasts(hist).toPandas()
    assert len(daily) == 180 * len(models)
    assert (models["last_ds"] == dt.date(2024, 3, 31)).all()
    m = models.iloc[0]
    series = daily[(daily.part_id == m.part_id) & (daily.location_id == m.location_id)
                   & (daily.stream_id == m.stream_id)].sort_values("step")
    expect = roll_forward(np.array([m.intercept]), np.array([m.coef]), np.array([m.last_window]), 180)[0]
    assert series["raw"].to_numpy() == pytest.approx(expect)
    assert (series["value"].to_numpy() == np.where(expect < 0.1, 0.0, expect)).all()
    assert series["ds"].iloc[0] == dt.date(2024, 4, 1)


def test_all_zero_series_has_zero_model(spark):
    series = spark.createDataFrame([("a", [])], "k string, points array<struct<i:int,y:double>>")
    models = fit_autoreg(series, dt.date(2023, 1, 1), dt.date(2023, 3, 1)).first()
    assert models.intercept == 0 and all(c == 0 for c in models.coef)
    out = forecast_recursive(spark.createDataFrame([models]), 5).first()
    assert out.raw == [0.0] * 5


def test_holdout_error_pairs_every_series(spark, sf0001):
    hist = read_demand_history(spark, f"{sf0001}/demand_history.parquet")
    err = backtest.holdout_forecast_error(hist).orderBy("horizon").toPandas()
    n_series = forecast.forecast_caps(hist).count()
    assert list(err["horizon"]) == [1, 2, 3, 4, 5, 6]
    assert list(zip(err["year"], err["month"])) == [(2023, 10), (2023, 11), (2023, 12), (2024, 1), (2024, 2), (2024, 3)]
    assert (err["n_series"] == n_series).all()
    holdout = forecast.demand_forecast(hist, holdout=True).where(F.col("kind") == "forecast")
    h = holdout.where((F.col("year") == 2023) & (F.col("month") == 10)).toPandas()
    daily = brute.valid_rows(hist.toPandas())
    oct_actual = daily[(pd.to_datetime(daily.ds) >= "2023-10-01") & (pd.to_datetime(daily.ds) < "2023-11-01")]
    act = oct_actual.groupby(brute.KEYS)["qty"].sum()
    merged = h.set_index(brute.KEYS)["value"].to_frame().join(act.rename("a")).fillna({"a": 0.0})
    assert err.loc[0, "mse"] == pytest.approx(((merged["value"] - merged["a"]) ** 2).mean())
