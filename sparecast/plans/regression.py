"""Global boosted-tree regression of monthly demand on the feature table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.functions.dates import first_of_next_month
from sparecast.operators.ranking import dense_codes
from sparecast.plans.monthly import CLASS_COLUMNS, feature_columns, trimmed_monthly_series
from sparecast.sources.storage import work_root

CATEGORICAL = ["part_id", "frequency_class", "price_class", "volume_class", "has_substitute"]
#: The classes that the trees take as categories; parts are too many for that and get a mean instead.
SMALL_CATEGORIES = [c for c in CATEGORICAL if c != "part_id"] + ["assembly"]
#: Training rows are dealt into so many folds, and get the mean of their part over the other folds.
FOLDS = 5
#: Boosting runs several small jobs for every tree, so training rows stay in memory. Fewer rows than this are not worth a task.
PARTITION_ROWS = 50_000
#: A partition of training rows has no more than so many, to stay small beside the memory of an executor.
MOST_ROWS = 1_000_000
# Stands in for a missing numeric feature: trees rejects NaN, and this sorts below any demand.
MISSING = -1.0e9


def category_codes(features: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Codes 0, 1, ... for the sorted distinct values of each column; NULL gets -1."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    long = features.select(F.inline(cells))
    return dense_codes(long, ["column_name"], "value").select("column_name", "value", F.col("code").cast("int"))


def random_split(df: DataFrame, id_cols: Sequence[str], test: float = 0.2, seed: int = 42,
                 split: str = "split") -> DataFrame:
    """Seeded random train / test assignment from a hash of the row's ids and the seed:
    independent of row order and partitioning, and the same on every run."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return df.withColumn(split, F.when(u < test, "test").otherwise("train"))


def random_holdout_split(features: DataFrame, test: float = 0.2, seed: int = 42) -> DataFrame:
    return random_split(features, ["part_id", "ds"], test, seed).select("part_id", "ds", "split")


def group_means(train: DataFrame, key: str, label: str, folds: int = FOLDS) -> DataFrame:
    """Per value of ``key``, sums and counts of ``label`` in each fold of the training rows."""
    in_fold = [F.when(F.col("fold") == i, F.col(label)) for i in range(folds)]
    return train.groupBy(key).agg(F.array(*[F.coalesce(F.sum(v), F.lit(0.0)) for v in in_fold]).alias("_sums"),
                                  F.array(*[F.count(v) for v in in_fold]).alias("_counts"))


def with_group_mean(rows: DataFrame, means: DataFrame, key: str, overall: float) -> DataFrame:
    """Adds ``{key}_mean``: the mean label of the row's group outside the row's own ``fold`` (all
    folds where that is NULL), drawn towards the ``overall`` mean by one row's weight."""
    def others(column: str, zero):
        total = F.aggregate(column, zero, lambda a, x: a + x)
        return F.coalesce(total - F.coalesce(F.get(column, F.col("fold")), zero), zero)

    mean = (others("_sums", F.lit(0.0)) + overall) / (others("_counts", F.lit(0).cast("long")) + 1)
    return rows.join(means, key, "left").withColumn(f"{key}_mean", mean).drop("_sums", "_counts")


def training_partitions(rows: int, cores: int) -> int:
    """Partitions for ``rows`` training rows: one per core, or as many for each core as bound their size.

    Every level of every tree shuffles statistics from each partition to as many others, which costs
    the square of their number."""
    return max(1, min(-(-rows // PARTITION_ROWS), cores * -(-rows // (cores * MOST_ROWS))))


def fit_and_predict(train: DataFrame, rows: DataFrame, label: str = "qty", max_iter: int = 100, depth: int = 6, step: float = 0.1,
                    seed: int = 42) -> DataFrame:
    """``rows`` with ``prediction`` from boosted trees fitted on ``train``, both feature tables.

    Training rows without a label are left out; without any training row predictions are NULL.
    Both tables are read several times, so what is costly to work out should be checkpointed.
    Part numbers enter as the mean demand of the part, joined to the rows by a shuffle."""
    work_root(train.sparkSession)
    numeric = [c for c in train.columns if c not in ("part_id", "ds", label, *SMALL_CATEGORIES)]

    def filled(df: DataFrame) -> DataFrame:
        df = df.withColumns({c: F.col(c).cast("double") for c in numeric})
        return df.fillna(MISSING, subset=numeric).fillna("", subset=SMALL_CATEGORIES)

    fold = F.pmod(F.xxhash64(F.lit(seed + 1), "part_id", "ds"), F.lit(FOLDS)).cast("int")
    train = filled(train.where(F.col(label).isNotNull())).withColumn("fold", fold)
    seen = train.agg(F.avg(label).alias("mean"), F.count("*").alias("rows")).first()
    if seen["mean"] is None:
        return rows.withColumn("prediction", F.lit(None).cast("double"))
    means = group_means(train, "part_id", label).checkpoint()
    indexes = [f"{c}_index" for c in SMALL_CATEGORIES]
    vectors = Pipeline(stages=[
        StringIndexer(inputCols=SMALL_CATEGORIES, outputCols=indexes, handleInvalid="keep", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=[*numeric, *indexes, "part_id_mean"], outputCol="features", handleInvalid="keep"),
    ]).fit(train)
    # Trees need a bin for every category, and one for those not seen in training.
    bins = max(32, max(len(found) for found in vectors.stages[0].labelsArray) + 2)
    known = with_group_mean(train, means, "part_id", seen["mean"])
    partitions = training_partitions(seen["rows"], train.sparkSession.sparkContext.defaultParallelism)
    ready = vectors.transform(known).select("features", label).repartition(partitions).persist()
    trees = GBTRegressor(featuresCol="features", labelCol=label, maxIter=max_iter, maxDepth=depth, stepSize=step, seed=seed, maxBins=bins).fit(ready)
    ready.unpersist()
    scored = trees.transform(vectors.transform(
        with_group_mean(filled(rows).withColumn("fold", F.lit(None).cast("int")), means, "part_id", seen["mean"])))
    return scored.drop("fold", "part_id_mean", "features", *indexes)


def labelled_split(features: DataFrame, test: float, seed: int) -> DataFrame:
    """The rows with a quantity and their ``split``, stored: fitting, scoring and counting all read them."""
    work_root(features.sparkSession)
    return random_split(features.where(F.col("qty").isNotNull()), ["part_id", "ds"], test, seed).checkpoint()


def scored_test_rows(rows: DataFrame, seed: int, max_iter: int) -> DataFrame:
    """The test rows of a ``labelled_split`` with their ``prediction`` by a model of its training rows."""
    train, held_out = (rows.where(F.col("split") == split).drop("split") for split in ("train", "test"))
    return fit_and_predict(train, held_out, max_iter=max_iter, seed=seed).select("part_id", "ds", "qty", "prediction")


def train_demand_regressor(features: DataFrame, test: float = 0.2, seed: int = 42, max_iter: int = 100) -> DataFrame:
    """The test rows with their ``prediction`` by a model of the training rows: part_id, ds, qty and
    prediction. Rows with NULL qty are left out of both."""
    return scored_test_rows(labelled_split(features, test, seed), seed, max_iter)


def regressor_test_error(features: DataFrame, test: float = 0.2, seed: int = 42, max_iter: int = 100) -> DataFrame:
    """One row: how many rows were trained and tested on, the mean squared error of the model on the
    test rows, and that of the mean training quantity. Both are NULL without training or test rows."""
    rows = labelled_split(features, test, seed)
    trained = rows.where(F.col("split") == "train").select("qty", F.lit(None).cast("double").alias("prediction"), F.lit(True).alias("seen"))
    tested = scored_test_rows(rows, seed, max_iter).select("qty", "prediction", F.lit(False).alias("seen"))
    seen, qty = F.col("seen"), F.col("qty")
    sums = trained.unionByName(tested).agg(
        F.count_if(seen).alias("n_train"), F.count_if(~seen).alias("n_test"), F.avg((F.col("prediction") - qty) ** 2).alias("mse"),
        F.avg(F.when(seen, qty)).alias("mean"), F.avg(F.when(~seen, qty)).alias("test_mean"), F.var_pop(F.when(~seen, qty)).alias("spread"))
    # Mean and variance of the test rows give the error of any constant.
    return sums.select("n_train", "n_test", "mse", (F.col("spread") + (F.col("test_mean") - F.col("mean")) ** 2).alias("baseline_mse"))


def next_month_forecast(monthly: DataFrame, max_iter: int = 100, seed: int = 42) -> DataFrame:
    """Next month's demand of every part, and the forecast for the latest month by a model that saw
    only the months before it, beside what was demanded then.

    The months are those of the calendar, the latest one that of the latest row of any part. Parts
    without rows before a month have no forecast for it."""
    work_root(monthly.sparkSession)
    rows = trimmed_monthly_series(monthly).select("part_id", "ds", "qty", *CLASS_COLUMNS).checkpoint()
    newest = rows.agg(F.max("ds")).first()[0]
    latest = dt.date(newest.year, newest.month, 1) if newest else dt.date(1970, 1, 1)

    def forecast(month: dt.date) -> DataFrame:
        at = F.lit(month).cast("timestamp_ntz")
        before = rows.where(F.col("ds") < at)
        # The month itself becomes one more row of every part, with its newest classes.
        ahead = before.groupBy("part_id").agg(F.max_by(F.struct(*CLASS_COLUMNS), F.struct("ds", *CLASS_COLUMNS)).alias("last")).select(
            "part_id", at.alias("ds"), F.lit(None).cast("double").alias("qty"), "last.*")
        features = feature_columns(before.unionByName(ahead)).checkpoint()
        return fit_and_predict(features.where(F.col("ds") < at), features.where(F.col("ds") == at), max_iter=max_iter, seed=seed)

    following = first_of_next_month(latest)
    actual = rows.groupBy("part_id").agg(F.avg(F.when(F.col("ds") >= F.lit(latest).cast("timestamp_ntz"), F.col("qty"))).alias("last_actual"))
    checked = forecast(latest).select("part_id", F.col("prediction").alias("last_predicted"))
    return (forecast(following).select("part_id", F.lit(following).alias("ds"), "prediction")
            .join(actual, "part_id").join(checked, "part_id", "left").select("part_id", "ds", "prediction", "last_actual", "last_predicted"))
