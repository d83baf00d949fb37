"""Next-vector models of multivariate series: scaled, fitted, tested and rolled forward in one pass.

A series comes as one row with its days in order, bounded by its history length, so everything that
needs the whole series happens on that row: min-max scaling, the split in time order, the
samples, one multi-output ridge regression from the last vectors to the next, and the forecast.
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


def ordered_series(df: DataFrame, keys: Sequence[str], ds: str, features: Sequence[str]) -> DataFrame:
    """One row per series: ``days``, its distinct days in order with their ``features`` as a vector ``v``."""
    day = F.struct(F.col(ds).alias("ds"), F.array(*[F.col(f).cast("double") for f in features]).alias("v"))
    return df.groupBy(*keys).agg(F.array_sort(F.collect_set(day)).alias("days"))


def fit_ridge_matrix(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """Multi-output ridge with unpenalised intercept: returns (weights[p, f], bias[f])."""
    xm, ym = x.mean(axis=0), y.mean(axis=0)
    xc, yc = x - xm, y - ym
    gram = xc.T @ xc + alpha * np.eye(x.shape[1])
    w = np.linalg.solve(gram, xc.T @ yc)
    return w, ym - xm @ w


def _mean(values: np.ndarray, otherwise: np.ndarray | float = 0.0) -> np.ndarray:
    """Mean of each column over its known values."""
    known = ~np.isnan(values)
    n = known.sum(axis=0)
    return np.where(n > 0, np.where(known, values, 0.0).sum(axis=0) / np.maximum(n, 1), otherwise)


def _samples(scaled: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``length`` vectors, flattened, and the vector after each."""
    if len(scaled) <= length:
        return np.empty((0, length * scaled.shape[1])), np.empty((0, scaled.shape[1]))
    windows = sliding_window_view(scaled, length + 1, axis=0).transpose(0, 2, 1)
    return windows[:, :length].reshape(len(windows), -1), windows[:, length]


def next_vectors(values: np.ndarray, length: int, steps: int, train: float, alpha: float) -> tuple[np.ndarray, tuple | None]:
    """Forecasts of one series (days x features, NaN where missing) in its own units, and its test: mean squared
    error of one-step scaled forecasts, that of the mean training vector, and the number of samples.

    Without a training sample, the forecast is the mean of the training days, or of all days where
    there is none, and there is no test; nor is there one without a known test value.
    """
    known = ~np.isnan(values)
    some = known.any(axis=0)
    low = np.where(some, np.where(known, values, np.inf).min(axis=0), 0.0)
    spread = np.where(some, np.where(known, values, -np.inf).max(axis=0), 0.0) - low
    spread[spread == 0] = 1.0
    scaled = (values - low) / spread
    cut = int(np.floor(train * len(values)))
    x, y = _samples(scaled[:cut], length)
    test = None
    if len(x):
        fill = _mean(y)
        weights, bias = fit_ridge_matrix(np.where(np.isnan(x), np.tile(fill, length), x), np.where(np.isnan(y), fill, y), alpha)
        x, y = _samples(scaled[cut:], length)
        n = (~np.isnan(y)).sum()
        if n:
            predicted = np.where(np.isnan(x), np.tile(fill, length), x) @ weights + bias
            test = (float(np.nansum((predicted - y) ** 2) / n), float(np.nansum((fill - y) ** 2) / n), len(x))
    else:
        fill = _mean(scaled[:cut], _mean(scaled))
        weights, bias = np.zeros((length * len(fill), len(fill))), fill
    window = np.vstack([np.full((length, len(fill)), np.nan), scaled])[-length:]
    window = np.where(np.isnan(window), fill, window)
    out = np.empty((steps, len(fill)))
    for step in range(steps):
        out[step] = window.ravel() @ weights + bias
        window = np.vstack([window[1:], out[step]])
    return out * spread + low, test


def _model_batches(batches: Iterator[pa.RecordBatch], keys: Sequence[str], length: int, steps: int, train: float, alpha: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        days = batch.column("days")
        flat = days.flatten()
        ends = np.cumsum(days.value_lengths().to_numpy(zero_copy_only=False))
        vectors = flat.field("v").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
        models = [next_vectors(v, length, steps, train, alpha) for v in np.split(vectors, ends[:-1])]
        test = [t or (None, None, 0) for _, t in models]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(k) for k in keys], flat.field("ds").take(pa.array(ends - 1)), pa.array([f.tolist() for f, _ in models], pa.list_(pa.list_(pa.float64()))),
             *[pa.array([t[i] for t in test], kind) for i, kind in enumerate((pa.float64(), pa.float64(), pa.int64()))]],
            names=[*keys, "last_ds", "forecast", "mse", "mse_mean", "n_test"])


def next_vector_models(series: DataFrame, keys: Sequence[str], length: int = 10, steps: int = 30, train: float = 0.8, alpha: float = 1.0) -> DataFrame:
    """Fits a model for every row of ``ordered_series``, on the first ``train`` of its days: ``last_ds``, ``forecast``
    (a vector for each of ``steps`` days after it), ``mse``, ``mse_mean`` and ``n_test`` (see ``next_vectors``)."""
    day = series.schema["days"].dataType.elementType["ds"].dataType
    schema = T.StructType([series.schema[k] for k in keys] + [
        T.StructField("last_ds", day), T.StructField("forecast", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("mse", T.DoubleType()), T.StructField("mse_mean", T.DoubleType()), T.StructField("n_test", T.LongType())])
    return series.mapInArrow(partial(_model_batches, keys=list(keys), length=int(length), steps=int(steps), train=float(train), alpha=float(alpha)), schema)
