"""Model quality against the simple baselines the jobs must beat."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparecast.plans import monthly, panel, regression


def test_panel_model_beats_mean_vector(spark, sf001):
    data = spark.read.parquet(f"{sf001}/panel_daily.parquet")
    err = panel.multivariate_test_error(data).toPandas()
    assert len(err) == data.select("panel_id").distinct().count()
    assert err["mse"].mean() < err["mse_mean"].mean()
    fc = panel.multivariate_forecast(data)
    assert fc.count() == 30 * len(err)
    assert fc.where(" OR ".join(f"{m} IS NULL" for m in panel.MEASURES)).count() == 0


def test_panel_model_recovers_a_planted_signal(spark):
    # Invented panel: weekly pattern plus a small noise, one measure constant.
    rng = np.random.default_rng(1)
    rows = []
    import datetime as dt
    for pid in (1, 2):
        for d in range(200):
            base = 10 + 5 * np.sin(2 * np.pi * d / 7)
            rows.append((pid, "W01", dt.date(2023, 1, 1) + dt.timedelta(days=d), float(base + rng.normal(0, 0.3)),
                         float(2 * base), float(base / 2), float(d % 3), 0.0))
    df = spark.createDataFrame(rows, "panel_id long, location_id string, ds date, n_orders double, n_lines double, "
                                     "qty double, returned_qty double, backorder_qty double")
    err = panel.multivariate_test_error(df).toPandas()
    assert (err["mse"] < 0.5 * err["mse_mean"]).all()


def test_boosted_trees_beat_training_mean(spark, sf001):
    feats = monthly.monthly_feature_table(spark.read.parquet(f"{sf001}/monthly_demand.parquet"))
    error = regression.regressor_test_error(feats).first()
    labelled = regression.random_split(feats.where(F.col("qty").isNotNull()), ["part_id", "ds"]).select("qty", "split").toPandas()
    train, test = (labelled.loc[labelled["split"] == s, "qty"] for s in ("train", "test"))
    assert (error.n_train, error.n_test) == (len(train), len(test))
    assert error.baseline_mse == pytest.approx(((test - train.mean()) ** 2).mean())
    assert error.mse < error.baseline_mse
    nothing = regression.regressor_test_error(feats.where("part_id = 'none'")).first()
    assert tuple(nothing) == (0, 0, None, None)


def test_next_month_forecast_covers_every_part(spark, sf001):
    data = spark.read.parquet(f"{sf001}/monthly_demand.parquet")
    found = regression.next_month_forecast(data, max_iter=20).toPandas()
    rows = monthly.trimmed_monthly_series(data).select("part_id", "ds", "qty").toPandas()
    assert sorted(found["part_id"]) == sorted(rows["part_id"].unique())
    assert found["prediction"].notna().all() and set(found["ds"].astype(str)) == {"2024-04-01"}
    earlier = rows[rows["ds"] < "2024-03-01"]
    assert set(found.loc[found["last_predicted"].notna(), "part_id"]) == set(earlier["part_id"])
    both = found.dropna()
    assert ((both["last_predicted"] - both["last_actual"]) ** 2).mean() < ((earlier["qty"].mean() - both["last_actual"]) ** 2).mean()


def test_partitions_of_training_rows_follow_the_cores():
    # Each level of a tree costs the square of the partitions, so only their size may add more than one per core.
    assert [regression.training_partitions(rows, 12) for rows in (1, 50_001, 2_000_000, 12_000_000)] == [1, 2, 12, 12]
    assert regression.training_partitions(12_000_001, 12) == 24


def test_the_regression_works_out_its_features_once(spark, sf001):
    feats = monthly.monthly_feature_table(spark.read.parquet(f"{sf001}/monthly_demand.parquet")).limit(200).checkpoint()
    for job in (regression.train_demand_regressor, regression.regressor_test_error):
        read = spark.sparkContext.accumulator(0)

        def counted(batches, read=read):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        assert job(feats.mapInArrow(counted, feats.schema), max_iter=1).count() > 0
        assert read.value == feats.count()
