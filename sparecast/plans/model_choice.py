"""Forecasts by whichever model served a series better: its own, or one shared by all series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.functions.dates import month_windows, to_date_value
from sparecast.functions.numeric import round_half_even
from sparecast.operators.shared_autoreg import fit_shared, forecast_own_and_shared
from sparecast.plans.forecast import DEFAULT_START, forecast_months, resolve_cutoff, series_in_calendar
from sparecast.sources.demand import SERIES_KEYS
from sparecast.sources.storage import work_root


def best_model_forecast(history: DataFrame, run_date="2024-03-15", start=DEFAULT_START, keys: Sequence[str] = SERIES_KEYS,
                        lags: int = 24, alpha: float = 1.0, steps: int = 180, digits: int = 2) -> DataFrame:
    """Monthly forecasts of every series by its own autoregression, or by the shared one (``model``) where that had the
    smaller mean squared error in the backtest from the holdout cutoff (``own_mse``, ``shared_mse``).

    A tie goes to the series' own model. The series are put together once, for both cutoffs: one pass over
    them fits the shared models, a second one makes all forecasts.
    """
    start = to_date_value(start)
    back, live = resolve_cutoff(run_date, holdout=True), resolve_cutoff(run_date)
    cuts = [(back - start).days, (live - start).days]
    if cuts[0] <= lags:
        raise ValueError(f"{cuts[0]} days are too few for {lags} lags")
    end = max(live, back + dt.timedelta(days=steps))
    before, known, tested = month_windows(start, cuts[0]), month_windows(start, cuts[1]), month_windows(back, steps)
    windows = [(lo, n) for _, _, lo, n in known] + [(cuts[0] + lo, n) for _, _, lo, n in tested]
    work_root(history.sparkSession)
    series = series_in_calendar(history, start, end, keys, windows).checkpoint()
    n_days = (end - start).days
    fc = forecast_own_and_shared(series, n_days, cuts, fit_shared(series, n_days, cuts, lags, alpha), alpha, steps)
    fc = fc.withColumns({"totals_0": F.slice("month_totals", 1, len(before)), "totals_1": F.slice("month_totals", 1, len(known))})
    for at, cut in enumerate((back, live)):
        for which in ("own", "shared"):
            fc, months = forecast_months(fc, cut, steps, raw=f"{which}_{at}", month_totals=f"totals_{at}")
            fc = fc.withColumn(f"{which}_{at}", F.array(*[round_half_even(v, digits) for _, _, v in months]))
    for which in ("own", "shared"):
        misses = [F.col(f"{which}_0")[i] - F.col("month_totals")[len(known) + i] for i in range(len(tested))]
        fc = fc.withColumn(f"{which}_mse", sum((m * m for m in misses), F.lit(0.0)) / len(tested))
    fc = fc.withColumn("model", F.when(F.col("shared_mse") < F.col("own_mse") * (1 - 1e-9), "shared").otherwise("own"))
    rows = F.array(*[F.struct(F.lit(y).cast("int").alias("year"), F.lit(m).cast("int").alias("month"),
                              F.when(F.col("model") == "own", F.col("own_1")[i]).otherwise(F.col("shared_1")[i]).alias("value"))
                     for i, (y, m, _, _) in enumerate(month_windows(live, steps))])
    return fc.select(*keys, F.inline(rows), "model", "own_mse", "shared_mse")
