"""Forecasts from models fitted and stored earlier, how accurate they stay, and what a new run changes.

Fitting is the dear part of a forecast run. A model needs only the last days of its series to go on, so
between two fits a run can read the stored models, join them with the newest demand and roll them
forward. ``refit_backtest`` tells how much accuracy that costs with every month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.functions.dates import month_windows, to_date_value
from sparecast.functions.numeric import round_half_even
from sparecast.operators.autoreg import forecast_month_by_month, forecast_recursive
from sparecast.plans.forecast import (
    DEFAULT_START, autoreg_models, forecast_arrays, history_cap, resolve_cutoff, series_forecasts, series_in_calendar,
)
from sparecast.sources.demand import SERIES_KEYS


def _dated_before(history: DataFrame, day: dt.date) -> DataFrame:
    """Lines dated before ``day``, as an integer test that reaches the scan."""
    return history.where(F.col("date_key") < int(day.strftime("%Y%m%d")))


def store_models(history: DataFrame, path: str, cutoff, start=DEFAULT_START, keys: Sequence[str] = SERIES_KEYS, **settings) -> DataFrame:
    """Fits the model of every series with valid lines dated before ``cutoff``, writes the models to the new
    folder ``path`` and returns the stored table. ``settings`` are those of ``autoreg_models``."""
    cut = to_date_value(cutoff)
    autoreg_models(_dated_before(history, cut), start=start, cutoff=cut, keys=keys, **settings).write.parquet(path)
    return history.sparkSession.read.parquet(path)


def forecast_from_models(history: DataFrame, models: DataFrame, run_date="2024-03-15", start=DEFAULT_START, cutoff=None,
                         keys: Sequence[str] = SERIES_KEYS, lags: int = 24, steps: int = 180, **settings) -> DataFrame:
    """Monthly forecasts of every series from stored ``models`` (keys, intercept and ``lags`` coefficients), which
    were fitted at any earlier cutoff. Nothing is fitted.

    A series is read as its month totals, for the cap, and its last ``lags`` days before the cutoff: one short
    row, which meets its model in one join. ``value`` is NULL for a series without a model.
    ``settings`` are those of ``forecast_months``.
    """
    start, cut = to_date_value(start), resolve_cutoff(run_date, cutoff)
    days = (cut - start).days
    if days < lags:
        raise ValueError(f"{days} days are too few for {lags} lags")
    months = [(lo, n) for _, _, lo, n in month_windows(start, days)]
    series = series_in_calendar(history, start, cut, keys, months + [(day, 1) for day in range(days - lags, days)])
    series = series.select(*keys, F.slice("month_totals", 1, len(months)).alias("month_totals"),
                           F.slice("month_totals", len(months) + 1, lags).alias("last_window"))
    known = series.join(models.select(*keys, "intercept", "coef"), list(keys), "left")
    # A series without a model runs along with an empty one.
    ready = known.withColumns({"fitted": F.col("coef").isNotNull(), "intercept": F.coalesce("intercept", F.lit(0.0)),
                               "coef": F.coalesce("coef", F.array_repeat(F.lit(0.0), lags))})
    fc = forecast_arrays(forecast_recursive(ready, steps), cut, steps, **settings)
    return fc.select(*keys, "fitted", F.inline_outer("months")).withColumn("value", F.when(F.col("fitted"), F.col("value"))).drop("fitted")


def refit_backtest(history: DataFrame, run_date="2024-03-15", months: int = 12, start=DEFAULT_START, keys: Sequence[str] = SERIES_KEYS,
                   lags: int = 24, alpha: float = 1.0, floor: float = 0.1, sigmas: float = 3.0, digits: int = 2) -> DataFrame:
    """Errors of one-month forecasts over the last ``months`` months before the live cutoff, by models fitted once,
    before the first of them (``stored``), and by models fitted anew for each month (``refit``).

    The series are read and put together once, and all their models are fitted in one pass over them. Values
    are capped and rounded as in a forecast run; a series without demand in the days that a model
    saw is forecast as 0. One row per month: ds, n_series, and mean squared and absolute errors.
    """
    start, end = to_date_value(start), resolve_cutoff(run_date)
    windows = month_windows(start, (end - start).days)
    tested = range(len(windows) - months, len(windows))
    # The caps pass through the fit as a column, so both forecasts of a month share one.
    caps = F.array(*[history_cap(F.slice("month_totals", 1, month), sigmas) for month in tested])
    series = series_in_calendar(history, start, end, keys).drop(*keys).withColumn("caps", caps)
    fc = forecast_month_by_month(series, [windows[i][2:] for i in tested], lags, alpha, floor)

    def miss(which: str, at: int, month: int):
        value, cap = F.col(which)[at], F.col("caps")[at]
        return round_half_even(F.when(value > cap, cap).otherwise(value), digits) - F.col("month_totals")[month]

    rows = F.array(*[F.struct(F.lit(dt.date(*windows[month][:2], 1)).alias("ds"), *[miss(which, at, month).alias(which) for which in ("stored", "refit")])
                     for at, month in enumerate(tested)])
    errors = {"mse": lambda e: F.avg(e * e), "mae": lambda e: F.avg(F.abs(e))}
    return fc.select(F.inline(rows)).groupBy("ds").agg(
        F.count("*").alias("n_series"),
        *[of(F.col(which)).alias(f"{which}_{name}") for name, of in errors.items() for which in ("stored", "refit")])


def forecast_revisions(history: DataFrame, run_date="2024-03-15", start=DEFAULT_START, keys: Sequence[str] = SERIES_KEYS, lags: int = 24,
                       alpha: float = 1.0, steps: int = 180, **settings) -> DataFrame:
    """What this month's run says about each month beside what last month's said, for the months that both forecast
    in full: ``previous``, ``current`` and their difference ``change``.

    Last month's run is made again from the lines loaded up to its cutoff's day, so lines that came late are
    unknown to it, whatever their date. Where it knew no valid line of a series, ``previous`` is NULL.
    """
    start, now = to_date_value(start), resolve_cutoff(run_date)
    before = (now - dt.timedelta(days=1)).replace(day=1)
    loaded = history.where(F.col("loaded_at") < F.lit(before + dt.timedelta(days=1)).cast("timestamp_ntz"))

    def run(lines: DataFrame, cut: dt.date, name: str) -> DataFrame:
        fc = forecast_arrays(series_forecasts(lines, start, cut, keys, lags, alpha, steps), cut, steps, **settings)
        return fc.select(*keys, F.col("months").alias(name))

    full = [(y, m) for y, m, _, n in month_windows(now, (before - now).days + steps)
            if n == (dt.date(y + m // 12, m % 12 + 1, 1) - dt.date(y, m, 1)).days]
    # The first month of last month's run is over.
    both = run(history, now, "current").join(run(loaded, before, "previous"), list(keys), "left")
    rows = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month"), F.get("previous", F.lit(i + 1))["value"].alias("previous"),
                              F.col("current")[i]["value"].alias("current")) for i, (y, m) in enumerate(full)])
    return both.select(*keys, F.inline(rows)).withColumn("change", F.col("current") - F.col("previous"))
