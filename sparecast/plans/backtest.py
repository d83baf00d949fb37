"""Backtests of the demand forecast: the forecast made from the holdout cutoff against the demand
that followed.

One series aggregation covers training and forecast days: its windows are the training months
followed by the forecast-day part of each forecast month, so the actuals come with the model
inputs and no join is needed. Everything up to the pairs of forecast and actual stays on one row
per series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.dates import month_windows, to_date_value
from sparecast.functions.numeric import abs_pct_error, round_half_even
from sparecast.operators.autoreg import fit_autoreg, forecast_under_settings
from sparecast.operators.cleaning import forecastable
from sparecast.operators.evaluate import SHARE_COLUMNS, accuracy_summary, score_pairs
from sparecast.plans.forecast import DEFAULT_START, forecast_months, resolve_cutoff, series_in_calendar
from sparecast.sources.demand import SERIES_KEYS

#: Numbers of lags and penalties that the search for the best settings compares.
LAGS, PENALTIES = (7, 14, 24, 48), (1.0, 10.0, 100.0)


def _training_series(history: DataFrame, start: dt.date, cut: dt.date, steps: int, keys: Sequence[str]) -> DataFrame:
    """One row per series: ``points`` and ``month_totals`` before ``cut``, and ``actual``, the demand
    of the forecast days of each month after it."""
    days = (cut - start).days
    hist, ahead = month_windows(start, days), month_windows(cut, steps)
    windows = [(lo, n) for _, _, lo, n in hist] + [(days + lo, n) for _, _, lo, n in ahead]
    series = series_in_calendar(history, start, cut + dt.timedelta(days=steps), keys, windows)
    return series.select(
        *keys,
        F.filter("points", lambda p: p["i"] < days).alias("points"),
        F.slice("month_totals", 1, len(hist)).alias("month_totals"),
        F.slice("month_totals", len(hist) + 1, len(ahead)).alias("actual"),
    )


def _with_pairs(fc: DataFrame, cut: dt.date, steps: int) -> DataFrame:
    """Adds ``pairs``: horizon, year, month, forecast (rounded, as published) and actual of each month.

    Read them with ``inline_outer``: no row lacks pairs, and for ``inline`` Spark first looks for such
    rows with a filter that works out every forecast several times over."""
    fc, months = forecast_months(fc, cut, steps)
    return fc.withColumn("pairs", F.array(*[
        F.struct(F.lit(h + 1).alias("horizon"), F.lit(y).alias("year"), F.lit(m).alias("month"),
                 round_half_even(v, 2).alias("forecast"), F.col("actual")[h].alias("actual"))
        for h, (y, m, v) in enumerate(months)]))


def holdout_pairs(history: DataFrame, run_date="2024-03-15", start=DEFAULT_START, keys: Sequence[str] = SERIES_KEYS,
                  lags: int = 24, alpha: float = 1.0, steps: int = 180) -> DataFrame:
    """One row per series: its ``month_totals`` before the holdout cutoff and the ``pairs`` after it.
    Forecasts are NULL where the calendar is too short to fit a model."""
    start, cut = to_date_value(start), resolve_cutoff(run_date, holdout=True)
    fc = fit_autoreg(_training_series(history, start, cut, steps, keys), start, cut, lags, alpha, steps=steps)
    return _with_pairs(fc, cut, steps).select(*keys, "month_totals", "pairs")


def _errors() -> dict[str, Column]:
    """Aggregates over pairs: ``mse``, ``mape`` over the actuals other than 0, and the number of the others."""
    miss = F.col("forecast") - F.col("actual")
    return {"mse": F.avg(miss * miss), "mape": F.avg(abs_pct_error("actual", "forecast")), "n_zero_actual": F.count_if(F.col("actual") == 0)}


def holdout_forecast_error(history: DataFrame, run_date="2024-03-15", **settings) -> DataFrame:
    """One row per forecast month (horizon 1..): pairs, mean squared error, MAPE over non-zero
    actuals and the count of zero actuals. ``settings`` are those of ``holdout_pairs``."""
    pairs = holdout_pairs(history, run_date, **settings).select(F.inline_outer("pairs")).where("forecast is not null")
    return pairs.groupBy("horizon", "year", "month").agg(
        F.count("*").alias("n_series"), *[c.alias(name) for name, c in _errors().items()])


def holdout_error_by_series(history: DataFrame, run_date="2024-03-15", keys: Sequence[str] = SERIES_KEYS, **settings) -> DataFrame:
    """The backtest error of every series, over all its forecast months."""
    pairs = holdout_pairs(history, run_date, keys=keys, **settings).select(*keys, F.inline_outer("pairs"))
    return pairs.groupBy(*keys).agg(F.sum("forecast").alias("total_forecast"), F.sum("actual").alias("total_actual"),
                                    *[c.alias(name) for name, c in _errors().items()])


def series_classes(history: DataFrame, classes: Sequence[str], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The value found most often in each of the columns ``classes`` per series; on a tie the first
    one, and NULL where there is none."""
    return forecastable(history, keys).groupBy(*keys).agg(*[F.mode(c, True).alias(c) for c in classes])


def holdout_error_by_segment(history: DataFrame, run_date="2024-03-15", classes: Sequence[str] = ("frequency_class", "volume_class"),
                             keys: Sequence[str] = SERIES_KEYS, **settings) -> DataFrame:
    """The backtest error of each combination of series classes, with the shares of small and large errors."""
    pairs = holdout_pairs(history, run_date, keys=keys, **settings).join(series_classes(history, classes, keys), list(keys))
    scored = score_pairs(pairs.select(*classes, F.inline_outer("pairs"))).withColumn("squared", (F.col("forecast") - F.col("actual")) ** 2)
    more = {"n_series": F.count_if(F.col("horizon") == 1), "mse": F.avg("squared")}
    return accuracy_summary(scored, classes, more=more).select(*classes, "n_series", "mse", "n_zero_actual", "mape", *SHARE_COLUMNS)


def holdout_series_points(history: DataFrame, run_date="2024-03-15", start=DEFAULT_START, keys: Sequence[str] = SERIES_KEYS,
                          **settings) -> DataFrame:
    """Monthly points of every series to chart: demand before the holdout cutoff (``history``), then
    what followed beside what was forecast (``future``). Months without demand are 0."""
    start, cut = to_date_value(start), resolve_cutoff(run_date, holdout=True)

    def point(year, month, label: str, actual: Column, forecast: Column):
        return F.struct(F.make_date(year, month, F.lit(1)).alias("ds"), F.lit(label).alias("label"), actual.alias("actual"), forecast.alias("forecast"))

    before = F.array(*[point(F.lit(y), F.lit(m), "history", F.col("month_totals")[i], F.lit(None).cast("double"))
                       for i, (y, m, _, _) in enumerate(month_windows(start, (cut - start).days))])
    after = F.transform("pairs", lambda p: point(p["year"], p["month"], "future", p["actual"], p["forecast"]))
    return holdout_pairs(history, run_date, start, keys, **settings).select(*keys, F.inline(F.concat(before, after)))


def forecast_settings_search(history: DataFrame, run_date="2024-03-15", start=DEFAULT_START, lags: Sequence[int] = LAGS,
                             penalties: Sequence[float] = PENALTIES, keys: Sequence[str] = SERIES_KEYS, steps: int = 180) -> DataFrame:
    """Backtest error under every combination of numbers of lags and penalties. The series are read
    and put together once; each is fitted under all settings in one pass."""
    start, cut = to_date_value(start), resolve_cutoff(run_date, holdout=True)
    series = _training_series(history, start, cut, steps, keys).drop(*keys)
    pairs = _with_pairs(forecast_under_settings(series, start, cut, lags, penalties, steps), cut, steps)
    miss = F.col("forecast") - F.col("actual")
    return pairs.select("lags", "penalty", F.inline_outer("pairs")).groupBy("lags", "penalty").agg(
        F.count("*").alias("n_pairs"), F.avg(miss * miss).alias("mse"), F.avg(F.abs(miss)).alias("mae"))
