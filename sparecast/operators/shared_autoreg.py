"""One autoregression shared by all series, beside the own model of each.

The shared model is fitted on scaled series: each less its mean, over its standard deviation. Its least
squares need only sums over all days of all series, so every batch of series hands over one small matrix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparecast.operators.autoreg import CHUNK, _list_array, densify, ridge_autoregression, roll_forward


def _scaled(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row less its mean, over its standard deviation (1 for a constant row); the means and deviations."""
    mean, std = values.mean(axis=1, keepdims=True), values.std(axis=1, keepdims=True)
    std[values.min(axis=1) == values.max(axis=1)] = 1.0
    return (values - mean) / std, mean, std


def _moment_batches(batches: Iterator[pa.RecordBatch], n_days: int, cuts: Sequence[int], lags: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = np.zeros((len(cuts), lags + 2, lags + 2))
        for lo in range(0, batch.num_rows, CHUNK):
            values = densify(batch.slice(lo, CHUNK).column("points"), n_days)
            for at, cut in enumerate(cuts):
                windows = sliding_window_view(_scaled(values[:, :cut])[0], lags + 1, axis=1).reshape(-1, lags + 1)
                rows = np.concatenate([windows, np.ones((len(windows), 1))], axis=1)
                sums[at] += rows.T @ rows
        yield pa.RecordBatch.from_arrays([_list_array(sums.reshape(1, -1))], names=["sums"])


def fit_shared(series: DataFrame, n_days: int, cuts: Sequence[int], lags: int = 24, alpha: float = 1.0) -> list[tuple[float, np.ndarray]]:
    """Intercept and ``lags`` coefficients of the shared model for each of ``cuts``, the numbers of days trained on.

    ``series`` is output of ``series_arrays`` over ``n_days`` days. The penalty ``alpha`` counts once, and not for
    the intercept. Without any series, all values are 0.
    """
    moments = series.select("points").mapInArrow(partial(_moment_batches, n_days=n_days, cuts=list(cuts), lags=lags), "sums array<double>")
    # A fixed number of sums, however many series there are.
    found = moments.select(F.posexplode("sums").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("total")).collect()
    sums = np.zeros(len(cuts) * (lags + 2) ** 2)
    for row in found:
        sums[row["at"]] = row["total"]
    models = []
    for s in sums.reshape(len(cuts), lags + 2, lags + 2):
        mean = s[-1, :-1] / max(s[-1, -1], 1.0)
        centred = s[:-1, :-1] - s[-1, -1] * np.outer(mean, mean)
        # Windows hold the oldest day first and the target last.
        coef = np.linalg.solve(centred[:lags, :lags] + alpha * np.eye(lags), centred[:lags, lags])
        models.append((float(mean[lags] - mean[:lags] @ coef), coef[::-1].copy()))
    return models


def _both_batches(batches: Iterator[pa.RecordBatch], n_days: int, cuts: Sequence[int], models: Sequence[tuple[float, np.ndarray]],
                  alpha: float, steps: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [name for name in batch.schema.names if name != "points"]
        for lo in range(0, batch.num_rows, CHUNK):
            chunk = batch.slice(lo, CHUNK)
            values = densify(chunk.column("points"), n_days)
            out = [chunk.column(name) for name in keep]
            for cut, (intercept, coef) in zip(cuts, models):
                known, lags = values[:, :cut], len(coef)
                own = roll_forward(*ridge_autoregression(known, lags, alpha), known[:, cut - lags:], steps)
                z, mean, std = _scaled(known)
                n = len(known)
                shared = roll_forward(np.full(n, intercept), np.tile(coef, (n, 1)), z[:, cut - lags:], steps)
                out += [_list_array(own), _list_array(mean + std * shared)]
            yield pa.RecordBatch.from_arrays(out, names=keep + [f"{which}_{at}" for at in range(len(cuts)) for which in ("own", "shared")])


def forecast_own_and_shared(series: DataFrame, n_days: int, cuts: Sequence[int], models: Sequence[tuple[float, np.ndarray]],
                            alpha: float = 1.0, steps: int = 180) -> DataFrame:
    """Adds daily forecasts after each of ``cuts``: ``own_0`` by the series' own model, ``shared_0`` by the first of
    ``models``, and so on. Every other column except ``points`` stays."""
    schema = T.StructType([f for f in series.schema.fields if f.name != "points"] + [
        T.StructField(f"{which}_{at}", T.ArrayType(T.DoubleType())) for at in range(len(cuts)) for which in ("own", "shared")])
    return series.mapInArrow(partial(_both_batches, n_days=n_days, cuts=list(cuts), models=list(models), alpha=float(alpha), steps=int(steps)), schema)
