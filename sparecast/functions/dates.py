"""Date keys, forecast cutoffs and calendar fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_date_key(col: Column | str) -> Column:
    """``yyyyMMdd`` integer to a date; NULL unless it is a real calendar date written with
    exactly eight digits (``20230229``, ``2023101``, ``20221301`` and ``0`` give NULL).

    Pure integer arithmetic (no text parsing), so it stays cheap in generated code.
    """
    k = F.col(col) if isinstance(col, str) else col
    k = k.cast("int")
    year, month, day = (k / 10000).cast("int"), (k / 100).cast("int") % 100, k % 100
    first = F.make_date(year, month, F.lit(1))
    plausible = k.between(10000101, 99991231) & month.between(1, 12) & (day >= 1)
    return F.when(plausible, F.when(day <= F.dayofmonth(F.last_day(first)), F.date_add(first, day - 1)))


def parse_month_key(col: Column | str) -> Column:
    """``yyyyMM`` integer to the first day of that month; NULL for ``202213`` or ``202300``."""
    text = F.col(col).cast("string") if isinstance(col, str) else col.cast("string")
    parsed = F.try_to_date(F.concat(text, F.lit("01")), "yyyyMMdd")
    return F.when((F.length(text) == 6) & (F.date_format(parsed, "yyyyMM") == text), parsed)


def to_date_value(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def first_of_next_month(day: dt.date) -> dt.date:
    return dt.date(day.year + day.month // 12, day.month % 12 + 1, 1)


def forecast_cutoffs(run_date: str | dt.date, back_days: int = 180) -> tuple[dt.date, dt.date]:
    """Live and holdout cutoffs of a run.

    The live cutoff is the first day of the month after ``run_date``; the holdout cutoff
    is the first day of the month after ``run_date - back_days``. December rolls over into
    January of the next year.
    """
    day = to_date_value(run_date)
    return first_of_next_month(day), first_of_next_month(day - dt.timedelta(days=back_days))


def month_windows(first_day: dt.date, n_days: int) -> list[tuple[int, int, int, int]]:
    """Calendar months touched by ``n_days`` consecutive days from ``first_day``.

    Returns ``(year, month, first_offset, n_days_in_window)`` per month, offsets counted
    from ``first_day``. Used to roll daily arrays up to months without a shuffle.
    """
    out: list[tuple[int, int, int, int]] = []
    offset = 0
    day = first_day
    while offset < n_days:
        nxt = first_of_next_month(day)
        length = min((nxt - day).days, n_days - offset)
        out.append((day.year, day.month, offset, length))
        offset += length
        day = nxt
    return out


def calendar_features(df: DataFrame, ds: str) -> DataFrame:
    """Day of month, day of year, weekday (Monday = 0), month, ISO week and quarter of ``ds``."""
    d = F.col(ds)
    return df.withColumns(
        {
            "dayofmonth": F.dayofmonth(d),
            "dayofyear": F.dayofyear(d),
            "dayofweek": F.weekday(d),
            "month": F.month(d),
            "week": F.weekofyear(d),
            "quarter": F.quarter(d),
        }
    )
