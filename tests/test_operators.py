"""Small built inputs with known answers for the operators."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparecast.functions.dates import calendar_features, parse_date_key, parse_month_key
from sparecast.functions.numeric import error_band, round_half_even
from sparecast.operators.calendar import fill_gaps, regularize
from sparecast.operators.ranking import dense_codes, exact_quantiles
from sparecast.operators.scaling import minmax_inverse, minmax_scale
from sparecast.operators.windows import (
    clip_to_baseline, sequence_windows, split_by_fraction, trailing_stats, trim_leading_zeros,
)
from sparecast.plans import accuracy
from sparecast.plans.regression import random_split


def values(df, col):
    return [r[0] for r in df.select(col).collect()]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.125,), (0.285,), (8.345,), (2.5,)], "x double")
    assert values(df.select(round_half_even("x").alias("r")), "r") == [0.12, 0.28, 8.35, 2.5]


def test_error_bands_are_left_closed(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (0.3,), (1.0,), (100000.0,), (-1.0,), (None,)], "e double")
    assert values(df.select(error_band("e").alias("b")), "b") == [
        "0-10%", "10%-30%", "30%-50%", ">100%", None, None, None]


def test_date_keys(spark):
    keys = [20230101, 20230229, 20240229, 2023101, 20221301, 20230000, 0, 20221131, None, 120230101]
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = values(df.select(parse_date_key("k").alias("d")), "d")
    assert got == [dt.date(2023, 1, 1), None, dt.date(2024, 2, 29), None, None, None, None, None, None, None]
    months = spark.createDataFrame([(202306,), (202213,), (202300,)], "k int")
    assert values(months.select(parse_month_key("k").alias("d")), "d") == [dt.date(2023, 6, 1), None, None]


def test_calendar_fields(spark):
    df = calendar_features(spark.createDataFrame([(dt.date(2023, 1, 1),)], "ds date"), "ds").first()
    assert (df.dayofweek, df.week, df.quarter, df.dayofyear, df.dayofmonth) == (6, 52, 1, 1, 1)


def test_fill_gaps_keeps_series_outside_calendar(spark):
    daily = spark.createDataFrame(
        [("a", dt.date(2024, 1, 2), 5.0), ("b", dt.date(2023, 6, 1), 1.0), ("b", dt.date(2023, 6, 2), 2.0)],
        "k string, ds date, y double")
    out = fill_gaps(daily, ["k"], "ds", "y", dt.date(2024, 1, 1), dt.date(2024, 1, 3)).orderBy("k", "ds").collect()
    assert [(r.k, r.ds.day, r.y) for r in out] == [("a", 1, 0.0), ("a", 2, 5.0), ("a", 3, 0.0),
                                                   ("b", 1, 0.0), ("b", 2, 0.0), ("b", 3, 0.0)]


def test_regularize_inserts_missing_days(spark):
    daily = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1.0), ("a", dt.date(2024, 1, 4), 4.0)],
                                  "k string, ds date, y double")
    out = regularize(daily, ["k"], "ds", "y").orderBy("ds").collect()
    assert [r.y for r in out] == [1.0, None, None, 4.0]


def _series(spark, vals):
    return spark.createDataFrame([("p", i, v) for i, v in enumerate(vals)], "k string, t int, y double")


@pytest.mark.parametrize("vals,kept", [([0, 0, 3, 0, 5], [3, 0, 5]), ([0, 0], []), ([0, None, 0], [None, 0])])
def test_trim_leading_zeros(spark, vals, kept):
    out = trim_leading_zeros(_series(spark, [None if v is None else float(v) for v in vals]), ["k"], "t", "y")
    assert values(out.orderBy("t"), "y") == kept


def test_trailing_stats_example(spark):
    df = trailing_stats(_series(spark, [0.0, 0.0, 3.0, 0.0, 5.0, 2.0, 8.0, 1.0, 4.0]), ["k"], "t", "y").orderBy("t")
    means = values(df, "prev6_mean")
    q85 = values(df, "prev6_q85")
    assert means[0] is None and q85[0] is None
    assert means[1:] == pytest.approx([0, 0, 1, 0.75, 1.6, 1.6667, 3, 3.1667], abs=1e-4)
    assert q85[1:] == pytest.approx([0, 0, 2.1, 1.65, 3.8, 3.5, 5.75, 5.75], abs=1e-9)


def test_clip_to_baseline_example(spark):
    days = [dt.date(2023, 8, d) for d in range(9, 17)]
    vals = [22.0, 23.0, 24.0, 30.0, 35.0, 38.0, 20.0, 55.0]
    df = spark.createDataFrame([("s", d, v) for d, v in zip(days, vals)], "k string, ds date, y double")
    out = clip_to_baseline(df, ["k"], "ds", "y", dt.date(2023, 8, 15)).orderBy("ds").collect()
    assert [(r.lower, r.upper) for r in out] == [(pytest.approx(22.75), pytest.approx(35.75))] * 2
    assert [r.clipped for r in out] == [pytest.approx(22.75), pytest.approx(35.75)]


def test_fraction_split_and_sequences(spark):
    df = spark.createDataFrame([("e", i, float(i), float(-i)) for i in range(100)], "k string, t int, a double, b double")
    split = split_by_fraction(df, ["k"], "t")
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 80, "test": 20}
    seqs = sequence_windows(split, ["k", "split"], "t", ["a", "b"], 10)
    per = {r.split: r["count"] for r in seqs.groupBy("split").count().collect()}
    assert per == {"train": 70, "test": 10}
    first = seqs.where((F.col("split") == "test") & (F.col("sample") == 0)).first()
    assert first.x[0] == [80.0, -80.0] and first.y == [90.0, -90.0]


def test_minmax_scale_and_inverse(spark):
    df = spark.createDataFrame([("c", 1, 7.0), ("c", 2, 7.0), ("v", 1, 1.0), ("v", 2, 3.0), ("v", 3, None)],
                               "k string, t int, x double")
    scaled, stats = minmax_scale(df, ["x"], ["k"])
    got = {(r.k, r.t): r.x for r in scaled.collect()}
    assert got == {("c", 1): 0.0, ("c", 2): 0.0, ("v", 1): 0.0, ("v", 2): 1.0, ("v", 3): None}
    back = {(r.k, r.t): r.x for r in minmax_inverse(scaled, stats, ["x"], ["k"]).collect()}
    assert back == {(r.k, r.t): r.x for r in df.collect()}


def _launch(spark, rows_a, rows_f):
    a = spark.createDataFrame(
        [(p, "W1", 202301, "new", 1.0, a2, 1.0, 1.0, 1.0, 1.0) for p, a2 in rows_a],
        "part_id string, location_id string, launch_month int, lifecycle string, "
        "m1 double, m2 double, m3 double, m4 double, m5 double, m6 double")
    f = spark.createDataFrame([(p, "W1", f1, 1.0, 1.0, 1.0, 1.0, 1.0) for p, f1 in rows_f],
                              "part_id string, location_id string, m1 double, m2 double, m3 double, "
                              "m4 double, m5 double, m6 double")
    return a, f


def test_accuracy_policies_on_the_worked_example(spark):
    # Parts A..E for launch month 2: actual m2 against forecast m1.
    a, f = _launch(spark, [("A", 10.0), ("B", None), ("C", 4.0), ("D", 2.0), ("E", 5.0)],
                   [("A", 9.0), ("B", 3.0), ("C", 0.0), ("E", None)])
    imp = accuracy.accuracy_imputed(a, f).where("month = 2").first()
    obs = accuracy.accuracy_observed(a, f).where("month = 2").first()
    assert imp.mape == pytest.approx(0.9125) and obs.mape == pytest.approx(0.6)
    shares = ["share_0_10", "share_10_30", "share_30_50", "share_50_100", "share_over_100"]
    assert [imp[s] for s in shares] == pytest.approx([0, 0.25, 0, 0.5, 0.25])
    assert [obs[s] for s in shares] == pytest.approx([0, 0.25, 0, 0.5, 0.25])
    a2, f2 = _launch(spark, [("A", 10.0), ("B", None), ("C", 4.0), ("D", 2.0), ("E", 5.0), ("Z", 0.0)],
                     [("A", 9.0), ("B", 3.0), ("C", 0.0), ("E", None), ("Z", 2.0)])
    imp2 = accuracy.accuracy_imputed(a2, f2).where("month = 2").first()
    obs2 = accuracy.accuracy_observed(a2, f2).where("month = 2").first()
    assert imp2.mape == pytest.approx(0.9125) and obs2.mape == pytest.approx(0.6)
    assert imp2.n_zero_actual == 1 and obs2.n_zero_actual == 1


def test_exact_quantiles_spread_over_partitions(spark):
    rng = np.random.default_rng(3)
    hot = rng.integers(0, 50, 20000).astype(float)
    cold = rng.normal(size=7)
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in cold] + [("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(16)
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.85], ["a", "b", "c"]).collect()}
    for name, arr in (("hot", hot), ("cold", cold)):
        want = np.quantile(arr, [0.25, 0.5, 0.85])
        assert [got[name].a, got[name].b, got[name].c] == pytest.approx(want)
    assert "empty" not in got


def test_dense_codes_follow_code_points(spark):
    vals = ["b", "B", "a ", "a", None, "b", "é"]
    df = spark.createDataFrame([("c", v) for v in vals], "g string, v string").repartition(4)
    got = {r.v: r.code for r in dense_codes(df, ["g"], "v").collect()}
    ordered = sorted({v for v in vals if v is not None})
    assert got == {**{v: i for i, v in enumerate(ordered)}, None: -1}


def test_random_split_is_stable_and_near_share(spark):
    df = spark.range(20000).withColumn("ds", F.lit("2020-01-01"))
    one = random_split(df, ["id", "ds"]).select("id", "split")
    two = random_split(df.repartition(7), ["id", "ds"]).select("id", "split")
    assert one.exceptAll(two).count() == 0
    n = df.count()
    share = one.where("split = 'test'").count() / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n) + 1 / n


def test_accuracy_has_a_row_for_months_without_any_actual(spark):
    months = ", ".join(f"m{i} double" for i in range(1, 7))
    a = spark.createDataFrame([("P1", "W1", "new", 1.0, 2.0, None, None, None, None)], f"part_id string, location_id string, lifecycle string, {months}")
    f = spark.createDataFrame([("P1", "W1", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)], f"part_id string, location_id string, {months}")
    found = accuracy.accuracy_observed(a, f).sort("month").collect()
    assert [(r.month, r.n_scored, r.mape, r.share_50_100) for r in found] == [(2, 1, 0.5, 1.0), *[(k, 0, None, 0.0) for k in range(3, 7)]]
    assert [tuple(r)[:3] for r in accuracy.accuracy_imputed(a.limit(0), f).sort("month").collect()] == [(k, 0, None) for k in range(2, 7)]


def test_series_labels_split_into_their_keys_again(spark):
    from sparecast.operators.reshape import series_key, split_series_key
    keys = ["part_id", "location_id", "stream_id"]
    df = spark.createDataFrame([("000123", "A01", "10"), ("77B", "B02", "20")], keys)
    labels = df.select(series_key(keys).alias("label"))
    assert sorted(r.label for r in labels.collect()) == ["000123_A01_10", "77B_B02_20"]
    assert labels.select(*split_series_key("label", keys)).exceptAll(df).count() == 0


def test_series_sort_by_time_with_missing_ones_last(spark):
    from sparecast.operators.basic import sort_series
    df = spark.createDataFrame([("b", 1), (None, 1), ("a", None), ("a", 2), ("a", 1)], "k string, t int")
    assert [tuple(r) for r in sort_series(df, ["k"], "t").collect()] == [("a", 1), ("a", 2), ("a", None), ("b", 1), (None, 1)]
