"""Laws that hold for any input: totals survive gap filling and roll-ups, shares sum to one,
results do not depend on how the input is partitioned."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparecast.operators.calendar import fill_gaps
from sparecast.plans import accuracy, forecast, history
from sparecast.sources.demand import read_demand_history

START, END = dt.date(2024, 1, 1), dt.date(2024, 1, 20)

daily_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 25), st.floats(-5, 50, allow_nan=False)),
    min_size=1, max_size=30, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=15, deadline=None)
@given(rows=daily_rows)
def test_gap_filling_keeps_in_calendar_totals(spark, rows):
    df = spark.createDataFrame([(k, START + dt.timedelta(days=d), v) for k, d, v in rows], "k string, ds date, y double")
    dense = fill_gaps(df, ["k"], "ds", "y", START, END)
    n_days = (END - START).days + 1
    assert dense.count() == n_days * len({k for k, _, _ in rows})
    inside = sum(v for _, d, v in rows if 0 <= d < n_days)
    assert abs(dense.agg(F.sum("y")).first()[0] - inside) < 1e-6


def test_shares_sum_to_one(spark, sf001):
    a = spark.read.parquet(f"{sf001}/launch_actuals.parquet")
    f = spark.read.parquet(f"{sf001}/rival_forecasts.parquet")
    for out in (accuracy.accuracy_imputed(a, f), accuracy.accuracy_observed(a, f)):
        for r in out.collect():
            total = r.share_0_10 + r.share_10_30 + r.share_30_50 + r.share_50_100 + r.share_over_100
            assert abs(total - 1.0) < 1e-9


def test_monthly_totals_keep_the_valid_total(spark, sf001):
    hist = read_demand_history(spark, f"{sf001}/demand_history.parquet")
    daily_total = history.daily_demand(hist).agg(F.sum("qty")).first()[0]
    monthly_total = history.monthly_totals(hist).agg(F.sum("qty")).first()[0]
    assert abs(daily_total - monthly_total) < 1e-6 * max(1.0, abs(daily_total))


def test_forecast_does_not_depend_on_partitioning(spark, sf0001):
    hist = read_demand_history(spark, f"{sf0001}/demand_history.parquet")
    one = forecast.demand_forecast(hist.repartition(3))
    two = forecast.demand_forecast(hist.repartition(11).sortWithinPartitions("loaded_at"))
    joined = one.alias("a").join(two.alias("b"), ["part_id", "location_id", "stream_id", "year", "month", "kind"], "full")
    assert joined.where(F.col("a.value").isNull() | F.col("b.value").isNull()).count() == 0
    assert joined.where(F.abs(F.col("a.value") - F.col("b.value")) > 0.0100001).count() == 0


def test_approximate_queries_stay_within_their_bounds(spark, sf001):
    import math

    from sparecast import jobs
    from tests.compare import duck

    got = {r.location_id: r.n_series for r in jobs.approx_series_count(spark, sf001).collect()}
    exact = duck(history.VALID_HISTORY_SQL + """
        SELECT location_id, count(DISTINCT (part_id, location_id, stream_id)) AS n FROM valid
        GROUP BY ROLLUP (location_id)""", sf001)
    for r in exact.itertuples():
        assert abs(got[r.location_id] - r.n) <= 0.05 * r.n
    sorted_values = duck("""SELECT volume_class, list_sort(list(qty)) AS v FROM monthly_demand
        WHERE grain = 'month' AND volume_class IS NOT NULL AND qty IS NOT NULL GROUP BY 1""", sf001)
    approx = {r.volume_class: r for r in jobs.approx_volume_class_stats(spark, sf001).collect()}
    for r in sorted_values.itertuples():
        v, n = list(r.v), len(r.v)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            ranks = [i + 1 for i, x in enumerate(v) if x == approx[r.volume_class][name]]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n
