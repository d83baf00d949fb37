"""The demand forecast run: history and capped monthly forecasts per series.

Plan of ``demand_forecast`` (one lazy DataFrame):

* scan with the flag and null-key predicates pushed into Parquet; only six columns read;
* daily sums per series with map-side partial aggregation (rows outside the calendar fold
  into one NULL-day row per series, so they cost nothing but keep their series alive);
* one shuffle by series into one bounded row per series (``series_arrays``);
* ridge fit and recursive forecast over Arrow batches (narrow, vectorised);
* monthly roll-up, cap, rounding and the history / forecast union as array expressions on
  the same row, then one ``inline``. No shuffle after the series grouping.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.dates import forecast_cutoffs, month_windows, to_date_value
from sparecast.functions.numeric import array_mean_std, array_sum, missing_as_zero, round_half_even
from sparecast.operators.autoreg import fit_autoreg, series_arrays
from sparecast.operators.cleaning import forecastable
from sparecast.sources.demand import SERIES_KEYS

DEFAULT_START = dt.date(2022, 1, 1)


def resolve_cutoff(run_date, cutoff=None, holdout: bool = False, back_days: int = 180) -> dt.date:
    """The first day not trained on: explicit, or the live / holdout cutoff of ``run_date``."""
    if cutoff is not None:
        return to_date_value(cutoff)
    live, back = forecast_cutoffs(run_date, back_days)
    return back if holdout else live


def series_in_calendar(history: DataFrame, start: dt.date, end: dt.date,
                       keys: Sequence[str] = SERIES_KEYS,
                       windows: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """Forecastable rows of the demand history as one row per series (see ``series_arrays``).

    Every key triple with a valid row at any date is a series; days in ``[start, end)``
    carry the summed quantity (NULL and NaN add 0). Rows outside the calendar fold into one
    NULL-day group per series before the shuffle."""
    valid = forecastable(history, keys)
    in_calendar = (F.col("ds") >= F.lit(start)) & (F.col("ds") < F.lit(end))
    daily = (
        valid.select(*keys, F.when(in_calendar, F.col("ds")).alias("ds"), missing_as_zero("qty").alias("qty"))
        .groupBy(*keys, "ds")
        .agg(F.sum("qty").alias("y"))
    )
    return series_arrays(daily, keys, "ds", "y", start, end, windows)


def series_forecasts(history: DataFrame, start: dt.date, cutoff: dt.date, keys: Sequence[str] = SERIES_KEYS,
                     lags: int = 24, alpha: float = 1.0, steps: int = 180) -> DataFrame:
    """Per series: month totals of the training calendar, the fitted model and ``raw`` forecasts."""
    series = series_in_calendar(history, start, cutoff, keys)
    return fit_autoreg(series, start, cutoff, lags=lags, alpha=alpha, steps=steps)


def floored(raw: Column, floor: float = 0.1) -> Column:
    """Daily forecasts below ``floor`` (negatives included) become 0."""
    return F.transform(raw, lambda x: F.when(x < floor, F.lit(0.0)).otherwise(x))


def history_cap(month_totals: Column, sigmas: float = 3.0, add_mean: bool = False) -> Column:
    """``sigmas`` sample standard deviations of the month totals (plus their mean when
    ``add_mean``); NULL with fewer than two months."""
    mean, std = array_mean_std(month_totals)
    return mean + F.lit(sigmas) * std if add_mean else F.lit(sigmas) * std


def forecast_months(fc: DataFrame, cutoff: dt.date, steps: int, floor: float = 0.1, sigmas: float = 3.0, add_mean: bool = False,
                    raw: str = "raw", month_totals: str = "month_totals") -> tuple[DataFrame, list[tuple[int, int, Column]]]:
    """Per forecast month: ``(year, month, value)`` where value sums the floored daily
    forecasts of that month and is lowered to the cap when above it (NULL cap: no cap).

    The values refer to columns of the returned frame, which has the cap and the month sums
    ready, so neither is computed again for every month."""
    fc = fc.withColumns({"_daily": floored(F.col(raw), floor), "_cap": history_cap(F.col(month_totals), sigmas, add_mean)})
    months = month_windows(cutoff, steps)
    fc = fc.withColumns({f"_total_{i}": array_sum(F.slice("_daily", lo + 1, n)) for i, (_, _, lo, n) in enumerate(months)})
    cap = F.col("_cap")
    return fc, [(y, m, F.when(cap.isNotNull() & (F.col(f"_total_{i}") > cap), cap).otherwise(F.col(f"_total_{i}")))
                for i, (y, m, _, _) in enumerate(months)]


def forecast_arrays(fc: DataFrame, cutoff: dt.date, steps: int, digits: int = 2, **settings) -> DataFrame:
    """Adds ``months``, the forecast months of each series as structs of year, month and rounded value.
    ``settings`` are those of ``forecast_months``."""
    fc, months = forecast_months(fc, cutoff, steps, **settings)
    return fc.withColumn("months", F.array(*[
        F.struct(F.lit(y).cast("int").alias("year"), F.lit(m).cast("int").alias("month"), round_half_even(v, digits).alias("value"))
        for y, m, v in months]))


def _month_row(year: int, month: int, value: Column, kind: str, digits: int | None) -> Column:
    v = round_half_even(value, digits) if digits is not None else value
    return F.struct(F.lit(year).cast("int").alias("year"), F.lit(month).cast("int").alias("month"),
                    v.alias("value"), F.lit(kind).alias("kind"))


def monthly_rows(fc: DataFrame, start: dt.date, cutoff: dt.date, steps: int, keys: Sequence[str] = SERIES_KEYS,
                 floor: float = 0.1, sigmas: float = 3.0, add_mean: bool = False, digits: int | None = 2) -> DataFrame:
    """History and capped forecast months of ``series_forecasts`` output as long rows.

    History months sum the daily demand; forecast months follow ``forecast_months``. Values
    are rounded half to even to ``digits`` decimals. Columns: keys, year, month, value, kind.
    The month rows are built as one array per series and inlined, so nothing is shuffled.
    A series without a forecast (``raw`` is NULL, its calendar being too short) has only history rows.
    """
    hist = month_windows(start, (cutoff - start).days)
    rows = [_month_row(y, m, F.col("month_totals")[k], "history", digits) for k, (y, m, _, _) in enumerate(hist)]
    fc, months = forecast_months(fc, cutoff, steps, floor, sigmas, add_mean)
    rows += [_month_row(y, m, v, "forecast", digits) for y, m, v in months]
    return fc.select(*keys, F.inline(F.array(*rows))).where(F.col("value").isNotNull())


def demand_forecast(history: DataFrame, run_date="2024-03-15", start=DEFAULT_START, cutoff=None,
                    holdout: bool = False, keys: Sequence[str] = SERIES_KEYS, lags: int = 24,
                    alpha: float = 1.0, steps: int = 180, floor: float = 0.1, sigmas: float = 3.0,
                    add_mean: bool = False) -> DataFrame:
    """Monthly demand history plus capped monthly forecast per series.

    ``cutoff`` defaults to the first day of the month after ``run_date`` (or, with
    ``holdout``, after ``run_date`` - 180 days). The calendar ``[start, cutoff)`` is
    zero-filled per series, one ridge autoregression with ``lags`` lags and penalty
    ``alpha`` is fitted per series and rolled ``steps`` days forward.
    """
    start = to_date_value(start)
    cut = resolve_cutoff(run_date, cutoff, holdout)
    fc = series_forecasts(history, start, cut, keys, lags, alpha, steps)
    return monthly_rows(fc, start, cut, steps, keys, floor, sigmas, add_mean)


def autoreg_models(history: DataFrame, run_date="2024-03-15", start=DEFAULT_START, cutoff=None,
                   keys: Sequence[str] = SERIES_KEYS, lags: int = 24, alpha: float = 1.0) -> DataFrame:
    """The fitted model table: intercept, coef, last_window and last_ds per series."""
    start = to_date_value(start)
    cut = resolve_cutoff(run_date, cutoff)
    models = fit_autoreg(series_in_calendar(history, start, cut, keys), start, cut, lags, alpha)
    return models.where(F.col("intercept").isNotNull()).select(*keys, "intercept", "coef", "last_window", "last_ds")


def daily_forecasts(history: DataFrame, run_date="2024-03-15", start=DEFAULT_START, cutoff=None,
                    keys: Sequence[str] = SERIES_KEYS, lags: int = 24, alpha: float = 1.0,
                    steps: int = 180, floor: float = 0.1) -> DataFrame:
    """One row per series and forecast day: step, ds, raw forecast and floored value."""
    start = to_date_value(start)
    cut = resolve_cutoff(run_date, cutoff)
    fc = series_forecasts(history, start, cut, keys, lags, alpha, steps)
    out = fc.select(*keys, "last_ds", F.posexplode("raw").alias("pos", "raw"))
    return out.select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("step"),
        F.date_add("last_ds", F.col("pos") + 1).alias("ds"),
        "raw",
        F.when(F.col("raw") < floor, F.lit(0.0)).otherwise(F.col("raw")).alias("value"),
    )


def forecast_caps(history: DataFrame, run_date="2024-03-15", start=DEFAULT_START, cutoff=None,
                  keys: Sequence[str] = SERIES_KEYS, sigmas: float = 3.0, add_mean: bool = False) -> DataFrame:
    """Per series: number of history months and the cap on its monthly forecasts (unrounded)."""
    start = to_date_value(start)
    cut = resolve_cutoff(run_date, cutoff)
    series = series_in_calendar(history, start, cut, keys)
    return series.select(
        *keys,
        F.size("month_totals").cast("int").alias("n_months"),
        history_cap(F.col("month_totals"), sigmas, add_mean).alias("cap"),
    )

