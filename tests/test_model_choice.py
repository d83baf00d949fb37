"""The choice between a series' own model and the shared one, against the single forecasts and plain NumPy."""

import numpy as np
import pytest

from sparecast import jobs
from sparecast.operators.shared_autoreg import fit_shared


def test_chosen_forecasts_agree_with_the_single_runs(spark, sf0001):
    keys = ["part_id", "location_id", "stream_id"]
    rows = jobs.best_model_forecast(spark, sf0001).toPandas()
    own = jobs.demand_forecast(spark, sf0001).where("kind = 'forecast'").toPandas()
    both = rows.merge(own, on=[*keys, "year", "month"], suffixes=("", "_own"))
    assert len(both) == len(rows) == len(own) and set(rows.model) == {"own", "shared"}
    chosen = both[both.model == "own"]
    assert np.allclose(chosen.value, chosen.value_own, atol=0.011)
    errors = rows.drop_duplicates(keys).merge(jobs.holdout_error_by_series(spark, sf0001).toPandas(), on=keys)
    assert np.allclose(errors.own_mse, errors.mse, rtol=1e-6)
    assert (rows[rows.model == "shared"].shared_mse < rows[rows.model == "shared"].own_mse).all()


def test_shared_model_equals_least_squares_over_all_series(spark):
    values = np.random.default_rng(2).poisson(3, (5, 60)).astype(float)
    values[3] = 7.0  # constant
    data = [([(i, float(y)) for i, y in enumerate(v)],) for v in values]
    series = spark.createDataFrame(data, "points array<struct<i:int,y:double>>")
    (intercept, coef), = fit_shared(series, 60, [50], lags=3, alpha=2.0)
    x, y = [], []
    for v in values[:, :50]:
        z = (v - v.mean()) / (v.std() or 1.0)
        for t in range(3, 50):
            x.append([z[t - 1], z[t - 2], z[t - 3]])
            y.append(z[t])
    x, y = np.array(x), np.array(y)
    xc = x - x.mean(axis=0)
    want = np.linalg.solve(xc.T @ xc + 2.0 * np.eye(3), xc.T @ (y - y.mean()))
    assert coef == pytest.approx(want) and intercept == pytest.approx(y.mean() - x.mean(axis=0) @ want)
