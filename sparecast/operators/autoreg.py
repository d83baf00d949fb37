"""Per-series ridge autoregression: series arrays, fitting and recursive forecasting.

Series are independent, so the work is laid out to need exactly one shuffle by series key:

1. ``series_arrays`` groups daily rows by series into one row per series holding its sparse
   in-calendar points (at most one per calendar day, so a row stays bounded by the calendar
   length however hot the series is) and its month totals, computed as conditional sums in
   the same aggregation.
2. ``fit_autoreg`` runs on those rows with ``mapInArrow``: each Arrow batch of series is
   densified into a (series x days) matrix and all ridge systems of the batch are solved
   together with batched NumPy linear algebra. No dense daily rows are ever materialised in
   Spark.
3. ``forecast_recursive`` rolls every model of a batch forward together, step by step.

Both Python stages are narrow (no exchange); all other columns of the input pass through.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparecast.functions.dates import month_windows

# Series solved together per NumPy call: few enough that their days stay in the processor's cache
# (about 1.6 MB at 256 series and 800 days).
CHUNK = 256
# Daily forecasts stay within +- this value, so a diverging model keeps its direction and month
# sums of its forecasts stay finite.
LARGEST = 1e100


def series_arrays(daily: DataFrame, keys: Sequence[str], ds: str, y: str,
                  start: dt.date, end: dt.date,
                  windows: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """One row per series: ``points`` = its daily values on the calendar ``[start, end)`` as
    ``array<struct<i:int, y:double>>`` (``i`` = days since ``start``), and ``month_totals`` =
    the sum over each ``(first_offset, n_days)`` window, zero windows included. The windows
    default to the calendar months of the range.

    ``daily`` must hold at most one row per series and day. Rows outside the calendar (or
    with a NULL ``ds``) keep their series in the output with no points.
    """
    n_days = (end - start).days
    if n_days <= 0:
        raise ValueError(f"empty calendar: start {start} is not before end {end}")
    if windows is None:
        windows = [(lo, n) for _, _, lo, n in month_windows(start, n_days)]
    # Day offset once per row; every window is then a plain integer range test.
    staged = daily.select(*keys, F.datediff(F.col(ds), F.lit(start)).alias("_i"), F.col(y).cast("double").alias("_y"))
    idx, value = F.col("_i"), F.col("_y")
    in_range = (idx >= 0) & (idx < n_days)
    month_sums = [
        F.coalesce(F.sum(F.when((idx >= lo) & (idx < lo + n), value)), F.lit(0.0))
        for lo, n in windows
    ]
    return staged.groupBy(*keys).agg(
        F.collect_list(F.when(in_range, F.struct(idx.alias("i"), value.alias("y")))).alias("points"),
        F.array(*month_sums).alias("month_totals"),
    )


def densify(points: pa.ListArray, n_days: int) -> np.ndarray:
    """(series x days) matrix from sparse ``struct<i, y>`` lists; absent days are 0."""
    n = len(points)
    out = np.zeros((n, n_days), dtype=np.float64)
    lengths = points.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = points.flatten()
    if len(flat):
        rows = np.repeat(np.arange(n), lengths)
        cols = flat.field("i").to_numpy(zero_copy_only=False).astype(np.int64)
        vals = flat.field("y").fill_null(0.0).to_numpy(zero_copy_only=False)
        np.add.at(out, (rows, cols), vals)
    return out


def ridge_autoregression(values: np.ndarray, lags: int, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """Ridge fit of ``y[t] = b + sum_i c_i y[t-i]`` for every row of ``values`` at once.

    Returns ``(intercept[n], coef[n, lags])`` with ``coef[:, 0]`` weighing the previous value.
    """
    return next(ridge_autoregressions(values, lags, [alpha]))


def ridge_autoregressions(values: np.ndarray, lags: int, alphas: Sequence[float]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``ridge_autoregression`` for each of ``alphas``, setting the systems up once.

    Targets are all t with ``lags`` earlier values. Inputs and target are centred, so the
    intercept is not penalised: ``(Xc'Xc + alpha I) c = Xc'yc`` and ``b = mean(y) - mean(X) c``.
    """
    moments, means = lag_moments(values, lags)
    for alpha in alphas:
        coef = np.linalg.solve(moments[:, 1:, 1:] + alpha * np.eye(lags), moments[:, 1:, :1])[:, :, 0]
        yield means[:, 0] - np.einsum("bi,bi->b", means[:, 1:], coef), coef


def lag_moments(values: np.ndarray, lags: int) -> tuple[np.ndarray, np.ndarray]:
    """Centred products ``(n, lags + 1, lags + 1)`` and means ``(n, lags + 1)`` of every row's values 0 to
    ``lags`` days back, over all days with ``lags`` earlier ones.

    Two lags and the next two cover the same products but for one at each end, so only the products
    with the day itself are summed up over all days.
    """
    n, days = values.shape
    level = values.mean(axis=1)
    # Around 0, large levels with a small spread lose no digits.
    v = values - level[:, None]
    count = days - lags
    products = np.empty((n, lags + 1, lags + 1))
    for lag in range(lags + 1):
        products[:, 0, lag] = np.einsum("bt,bt->b", v[:, lags:], v[:, lags - lag:days - lag])
    products[:, :, 0] = products[:, 0, :]
    # Days that a further lag adds at the start and leaves out at the end.
    first, last = v[:, :lags][:, ::-1], v[:, days - lags:][:, ::-1]
    sums = np.cumsum(np.concatenate([v[:, lags:].sum(axis=1, keepdims=True), first - last], axis=1), axis=1)
    means = sums / count
    for lag in range(lags):
        products[:, lag + 1, 1:] = products[:, lag, :-1] + first[:, lag, None] * first - last[:, lag, None] * last
    return products - count * means[:, :, None] * means[:, None, :], means + level[:, None]


def roll_forward(intercept: np.ndarray, coef: np.ndarray, window: np.ndarray, steps: int) -> np.ndarray:
    """Recursive forecast of every row: each raw prediction becomes the newest lag.

    ``window`` holds the last ``lags`` values oldest first; returns ``(n, steps)``.
    """
    n, lags = window.shape
    buf = np.empty((n, lags + steps), dtype=np.float64)
    buf[:, :lags] = window
    weights = coef[:, ::-1]
    for s in range(steps):
        nxt = intercept + np.einsum("bi,bi->b", buf[:, s:s + lags], weights)
        buf[:, lags + s] = np.clip(nxt, -LARGEST, LARGEST)
    return buf[:, lags:]


def _list_array(matrix: np.ndarray) -> pa.ListArray:
    n, width = matrix.shape
    offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32) if n else np.zeros(1, np.int32))
    flat = matrix.ravel()
    return pa.ListArray.from_arrays(offsets, pa.array(flat, mask=np.isnan(flat), type=pa.float64()))


def _fit_batches(batches: Iterator[pa.RecordBatch], points_col: str, n_days: int, lags: int,
                 alpha: float, last_ds: dt.date, steps: int | None = None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [name for name in batch.schema.names if name != points_col]
        for lo in range(0, batch.num_rows, CHUNK):
            chunk = batch.slice(lo, CHUNK)
            values = densify(chunk.column(points_col), n_days)
            intercept, coef = ridge_autoregression(values, lags, alpha)
            window = values[:, n_days - lags:]
            columns = [chunk.column(name) for name in keep] + [
                pa.array(intercept, type=pa.float64()),
                _list_array(coef),
                _list_array(window),
                pa.array([last_ds] * chunk.num_rows, type=pa.date32()),
            ]
            names = keep + ["intercept", "coef", "last_window", "last_ds"]
            if steps is not None:
                raw = roll_forward(intercept, coef, window, steps)
                columns.append(_list_array(raw))
                names.append("raw")
            yield pa.RecordBatch.from_arrays(columns, names=names)


def fit_autoreg(series: DataFrame, start: dt.date, end: dt.date, lags: int = 24, alpha: float = 1.0,
                points: str = "points", steps: int | None = None) -> DataFrame:
    """Fits one ridge autoregression per row of ``series_arrays`` output.

    The series is the zero-filled daily calendar ``[start, end)``. Adds ``intercept``,
    ``coef`` (``coef[0]`` weighs the previous day), ``last_window`` (last ``lags`` values,
    oldest first) and ``last_ds``; every other column except ``points`` passes through.
    With ``steps`` the same pass also adds ``raw``, the recursive forecast of
    ``forecast_recursive``, so each series crosses into Python once.
    A calendar of at most ``lags`` days leaves nothing to fit: every series keeps its row, and
    the added columns are NULL.
    """
    n_days = (end - start).days
    out_fields = [f for f in series.schema.fields if f.name != points] + [
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coef", T.ArrayType(T.DoubleType())),
        T.StructField("last_window", T.ArrayType(T.DoubleType())),
        T.StructField("last_ds", T.DateType()),
    ]
    if steps is not None:
        out_fields.append(T.StructField("raw", T.ArrayType(T.DoubleType())))
    schema = T.StructType(out_fields)
    if n_days <= lags:
        return series.select(*[F.col(f.name) if f.name in series.columns else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in out_fields])
    fn = partial(_fit_batches, points_col=points, n_days=n_days, lags=lags, alpha=float(alpha),
                 last_ds=end - dt.timedelta(days=1), steps=None if steps is None else int(steps))
    return series.mapInArrow(fn, schema)


def _search_batches(batches: Iterator[pa.RecordBatch], points_col: str, n_days: int, lags: Sequence[int],
                    alphas: Sequence[float], steps: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [name for name in batch.schema.names if name != points_col]
        for lo in range(0, batch.num_rows, CHUNK):
            chunk = batch.slice(lo, CHUNK)
            values = densify(chunk.column(points_col), n_days)
            for n_lags in lags:
                for alpha, (intercept, coef) in zip(alphas, ridge_autoregressions(values, n_lags, alphas)):
                    raw = roll_forward(intercept, coef, values[:, n_days - n_lags:], steps)
                    setting = [pa.array([n_lags] * chunk.num_rows, pa.int32()), pa.array([alpha] * chunk.num_rows, pa.float64())]
                    yield pa.RecordBatch.from_arrays([chunk.column(name) for name in keep] + setting + [_list_array(raw)],
                                                     names=[*keep, "lags", "penalty", "raw"])


def forecast_under_settings(series: DataFrame, start: dt.date, end: dt.date, lags: Sequence[int], alphas: Sequence[float],
                            steps: int, points: str = "points") -> DataFrame:
    """``raw`` forecasts of every row of ``series_arrays`` output under each combination of ``lags``
    and ``alphas`` (column ``penalty``), one row each; every other column except ``points`` stays.
    The calendar must be longer than the most lags."""
    n_days = (end - start).days
    if n_days <= max(lags):
        raise ValueError(f"{n_days} days are too few for {max(lags)} lags")
    schema = T.StructType([f for f in series.schema.fields if f.name != points] + [
        T.StructField("lags", T.IntegerType()), T.StructField("penalty", T.DoubleType()),
        T.StructField("raw", T.ArrayType(T.DoubleType()))])
    return series.mapInArrow(partial(_search_batches, points_col=points, n_days=n_days, lags=list(lags),
                                     alphas=[float(a) for a in alphas], steps=int(steps)), schema)


def _month_batches(batches: Iterator[pa.RecordBatch], points_col: str, months: Sequence[tuple[int, int]], lags: int, alpha: float,
                   floor: float) -> Iterator[pa.RecordBatch]:
    n_days = months[-1][0]
    for batch in batches:
        keep = [name for name in batch.schema.names if name != points_col]
        for lo in range(0, batch.num_rows, CHUNK):
            chunk = batch.slice(lo, CHUNK)
            values = densify(chunk.column(points_col), n_days + months[-1][1])
            stored, sums = None, np.empty((2, chunk.num_rows, len(months)))
            for at, (cut, days) in enumerate(months):
                refit = ridge_autoregression(values[:, :cut], lags, alpha)
                stored = stored or refit
                for which, model in enumerate((stored, refit)):
                    raw = roll_forward(*model, values[:, cut - lags:cut], days)
                    sums[which, :, at] = np.where(raw < floor, 0.0, raw).sum(axis=1)
            yield pa.RecordBatch.from_arrays([chunk.column(name) for name in keep] + [_list_array(s) for s in sums],
                                             names=[*keep, "stored", "refit"])


def forecast_month_by_month(series: DataFrame, months: Sequence[tuple[int, int]], lags: int = 24, alpha: float = 1.0, floor: float = 0.1,
                            points: str = "points") -> DataFrame:
    """Sums of the daily forecasts of each of ``months``, given as (first day, number of days) on the calendar
    of ``series_arrays`` output: ``stored`` by the model fitted before the first of them, ``refit`` by
    one fitted before each. Both start from the days just before the month. Daily forecasts below
    ``floor`` count as 0. Every other column except ``points`` stays."""
    if months[0][0] <= lags:
        raise ValueError(f"{months[0][0]} days are too few for {lags} lags")
    schema = T.StructType([f for f in series.schema.fields if f.name != points]
                          + [T.StructField(name, T.ArrayType(T.DoubleType())) for name in ("stored", "refit")])
    return series.mapInArrow(partial(_month_batches, points_col=points, months=list(months), lags=int(lags), alpha=float(alpha),
                                     floor=float(floor)), schema)


def _forecast_batches(batches: Iterator[pa.RecordBatch], steps: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, CHUNK):
            chunk = batch.slice(lo, CHUNK)
            n = chunk.num_rows
            window = np.asarray(chunk.column("last_window").flatten().to_numpy(zero_copy_only=False),
                                dtype=np.float64)
            lags = len(window) // n if n else 0
            coef = np.asarray(chunk.column("coef").flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
            intercept = chunk.column("intercept").to_numpy(zero_copy_only=False).astype(np.float64)
            raw = roll_forward(intercept, coef.reshape(n, lags), window.reshape(n, lags), steps)
            yield pa.RecordBatch.from_arrays(
                list(chunk.columns) + [_list_array(raw)], names=chunk.schema.names + ["raw"]
            )


def forecast_recursive(models: DataFrame, steps: int = 180) -> DataFrame:
    """Adds ``raw``: ``steps`` daily forecasts after ``last_ds``, each fed back as lag 1.

    Predictions of a diverging model stop at +-``LARGEST``. All columns pass through.
    """
    schema = T.StructType(models.schema.fields + [T.StructField("raw", T.ArrayType(T.DoubleType()))])
    return models.mapInArrow(partial(_forecast_batches, steps=int(steps)), schema)
