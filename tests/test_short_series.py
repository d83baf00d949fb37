"""Series and panels that are too short, too many or diverging keep their rows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from sparecast.operators.autoreg import roll_forward
from sparecast.plans import forecast, history, panel
from sparecast.sources.demand import DEMAND_SCHEMA, SERIES_KEYS


def _lines(spark, n_series: int):
    # Invented demand lines.
    return spark.createDataFrame([(f"{p:09d}", "A01", 20230100 + d, "10", float(d), None, None, None, None, None, "Y", dt.datetime(2024, 1, 1))
                                  for p in range(n_series) for d in range(1, 20)], DEMAND_SCHEMA)


def test_short_calendar_keeps_history_rows(spark):
    got = forecast.demand_forecast(_lines(spark, 2), start=dt.date(2023, 1, 1), cutoff=dt.date(2023, 1, 20)).collect()
    assert [(r.kind, r.year, r.month, r.value) for r in got] == [("history", 2023, 1, 190.0)] * 2


def test_diverging_series_gets_its_cap(spark):
    raw = roll_forward(np.array([0.0, 0.0]), np.array([[1e30], [1e30]]), np.array([[1.0], [-1.0]]), 40)
    assert np.isfinite(raw).all()
    rows = spark.createDataFrame([("up", raw[0].tolist(), [1.0, 2.0, 3.0]), ("down", raw[1].tolist(), [1.0, 2.0, 3.0])],
                                 "k string, raw array<double>, month_totals array<double>")
    months = forecast.monthly_rows(rows, dt.date(2023, 1, 1), dt.date(2023, 4, 1), 40, ["k"]).where("kind = 'forecast'")
    assert {(r.k, r.value) for r in months.collect()} == {("up", 3.0), ("down", 0.0)}


def test_short_panels_are_forecast(spark):
    # Invented panels of 40, 12, 5 and 1 days.
    rows = [(p, "W01", dt.date(2023, 1, 1) + dt.timedelta(days=d), float(d % 7), 2.0, float(d), None if p == 5 else 1.0, 0.0)
            for p in (40, 12, 5, 1) for d in range(p)]
    days = spark.createDataFrame(rows, "panel_id long, location_id string, ds date, n_orders double, n_lines double, "
                                       "qty double, returned_qty double, backorder_qty double")
    got = panel.multivariate_forecast(days).toPandas()
    assert got.groupby("panel_id").size().to_dict() == {40: 30, 12: 30, 5: 30, 1: 30}
    assert got[got.panel_id == 12]["qty"].round(6).eq(4.0).all()  # mean of the first nine days


def test_wide_panel_has_every_series_in_every_block_row(spark):
    lines = _lines(spark, 25)
    first, last = dt.date(2023, 1, 1), dt.date(2023, 1, 25)
    wide = history.wide_daily_panel(lines, first, last, block_size=10)
    assert wide.select("block").distinct().count() == 3
    assert wide.groupBy("block").agg(F.count_distinct("series").alias("n")).where("n != 1").count() == 0
    cells = wide.select("ds", F.inline(F.arrays_zip("series", "values"))).select("series.*", "ds", "values")
    dense = history.dense_daily_demand(lines, first, last).select(*SERIES_KEYS, "ds", "qty")
    assert cells.count() == dense.count() and cells.exceptAll(dense).count() == 0
