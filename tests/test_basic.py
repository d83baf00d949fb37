"""The thin operators."""

import datetime as dt

from pyspark.sql import functions as F

from sparecast.operators.basic import (
    cap_forecast, drop_missing, fill_missing, filter_keys, filter_since, left_join, preview, project,
    replace_below, series_extract, sigma_threshold, split_at_time, union_history,
)
from sparecast.operators.windows import trailing_quantiles


def test_filters_and_missing_values(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", 2, 0.005), ("c", 3, -1.0), (None, 4, 5.0)],
                               "k string, t int, v double")
    assert filter_keys(df, "k", ["a", "c"]).count() == 2
    assert filter_keys(df, "k", spark.createDataFrame([("b",)], "x string")).count() == 1
    assert filter_since(df, "t", 2).count() == 3 and filter_since(df, "t", 2, inclusive=False).count() == 2
    filled = {r.t: r.v for r in fill_missing(df, ["v"]).collect()}
    assert filled[1] == 1.0 and filled[2] == 0.005
    assert drop_missing(df, ["v"]).count() == 3
    assert [r.v for r in replace_below(df.where("v is not null"), ["v"], 0.01, 1.0).orderBy("t").collect()] == [1.0, 1.0, 5.0]
    assert project(df, ["k", "t"], {"t": "string"}, {"k": "key"}).dtypes == [("key", "string"), ("t", "string")]
    assert {r.split for r in split_at_time(df, "t", 3).where("t < 3").collect()} == {"train"}
    assert split_at_time(df.selectExpr("cast(null as int) t"), "t", 3).where("split is not null").count() == 0


def test_left_join_matches_null_keys_and_suffixes(spark):
    left = spark.createDataFrame([("a", 1.0), (None, 2.0)], "k string, v double")
    right = spark.createDataFrame([("a", 10.0), ("a", 11.0), (None, 20.0)], "k string, v double")
    out = left_join(left, right, ["k"])
    assert out.columns == ["k", "v_x", "v_y"]
    assert sorted((r.k, r.v_x, r.v_y) for r in out.collect() if r.k) == [("a", 1.0, 10.0), ("a", 1.0, 11.0)]
    assert [r.v_y for r in out.where("k is null").collect()] == [20.0]


def test_cap_union_and_extract(spark):
    hist = spark.createDataFrame([("s", 1, 10.0), ("s", 2, 20.0), ("s", 3, 30.0), ("t", 1, 5.0)],
                                 "k string, m int, value double")
    fc = spark.createDataFrame([("s", 4, 25.0), ("s", 5, 45.0), ("t", 2, 50.0)], "k string, m int, value double")
    caps = sigma_threshold(hist, ["k"], "value")
    capped = {(r.k, r.m): r.value for r in cap_forecast(fc, caps, ["k"]).collect()}
    assert capped == {("s", 4): 25.0, ("s", 5): 30.0, ("t", 2): 50.0}
    both = union_history(fc, hist)
    assert both.where("kind = 'history'").count() == 4 and both.where("kind = 'forecast'").count() == 3
    ext = series_extract(hist, ["k"], "m", "value", F.col("k") == "s", cutoff=3).orderBy("m").collect()
    assert [(r.position, r.part) for r in ext] == [(1, "history"), (2, "history"), (3, "future")]
    assert [r.m for r in preview(hist, ["k", "m"], 2).collect()] == [1, 2]


def test_trailing_quantiles_only(spark):
    df = spark.createDataFrame([("p", i, float(v)) for i, v in enumerate([0, 0, 3, 0, 5])], "k string, t int, y double")
    out = trailing_quantiles(df, ["k"], "t", "y")
    assert out.columns == ["k", "t", "y", "prev6_q25", "prev6_q50", "prev6_q85"]
    assert out.count() == 5
