"""A quality classifier by co-training: one model sees only the text, one only the metadata.

Each round, both models label the rows that nobody labelled, and hand the surest of each class to the
other one as training rows. At the end, labelled rows that neither has learnt from calibrate both
and weigh them against each other.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparecast.llm.text import as_text
from sparecast.sources.storage import work_root

ROUNDS = 2
#: Share of the rows of a class that a model passes on in a round: those that it is surest of.
PASSED_ON = 0.2
#: Slots for the hashed values of metadata columns and for hashed words, and training steps of each model.
SLOTS, WORD_SLOTS, STEPS = 64, 256, 15
_SIGNS = b"|#$%&*!<>{}[]=_~^\\@+"


def text_features(text: str | None) -> list[float]:
    """Shares of signs, digits, capitals, repeated words and repeated neighbours, and sizes."""
    raw = as_text(text).encode()
    words = raw.split()
    n, size = max(1, len(words)), max(1, len(raw))
    plain = raw.translate(None, _SIGNS)
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    return [(len(raw) - len(plain)) / size, (len(raw) - len(raw.translate(None, b"0123456789"))) / size,
            (len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) / size, 1 - len(set(words)) / n, repeated / n,
            min(1.0, raw.count(b"\n") / n), math.log1p(len(words)), min(40.0, size / n) / 10]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _surface(texts: pd.Series) -> pd.Series:
    return texts.map(text_features)


def _metadata(docs: DataFrame, column: str) -> Column:
    """Values as text; of numbers, only their size in powers of two, so that close ones are alike."""
    if isinstance(docs.schema[column].dataType, T.NumericType):
        return F.floor(F.log2(1 + F.abs(F.col(column).cast("double")))).cast("string")
    return F.col(column).cast("string")


def _log_odds(model, features: str, into: str):
    """Adds the model's log odds for label 1."""
    p = F.least(F.greatest(F.get(vector_to_array("p_of_model"), F.lit(1)), F.lit(1e-6)), F.lit(1 - 1e-6))
    return lambda rows: (model.setFeaturesCol(features).setProbabilityCol("p_of_model").setRawPredictionCol("").setPredictionCol("")
                         .transform(rows).withColumn(into, F.log(p / (1 - p))).drop("p_of_model"))


def _fit(rows: DataFrame, features: str, label: str):
    return LogisticRegression(featuresCol=features, labelCol=label, weightCol="weight", maxIter=STEPS, regParam=1e-3).fit(rows)


def surest(scored: DataFrame, log_odds: str, good: float, share: float = PASSED_ON) -> DataFrame:
    """The rows that a model is surest of, with its ``label`` and a ``weight``: of the highest and the lowest
    ``log_odds``, the ``share`` of the rows that each class should have if ``good`` of them are of class 1.

    That works however far or near the model's scores lie from 0.5. A label weighs as much as the model is surer
    of it than the class is common, so a model that knows nothing passes nothing on. Among rows with
    equal scores, a hash of the id chooses."""
    drawn = scored.withColumn("drawn", F.col(log_odds) + F.pmod(F.xxhash64("id"), F.lit(1 << 20)) * 1e-12)
    bounds = drawn.approxQuantile("drawn", [share * (1 - good), 1 - share * good], 1e-3)
    if not bounds or bounds[0] >= bounds[1]:
        return scored.where("false").withColumns({"label": F.lit(0.0), "weight": F.lit(0.0)})
    belief = _probability(F.col(log_odds)) - good
    high, low = F.col("drawn") > bounds[1], F.col("drawn") <= bounds[0]
    weight = F.when(high, belief / max(1 - good, 1e-9)).when(low, -belief / max(good, 1e-9))
    return drawn.withColumns({"label": high.cast("double"), "weight": weight}).where("weight > 1e-6").drop("drawn")


def cotrained_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("source", "lang"), id_col: str = "doc_id",
                      text_col: str = "text", label_col: str = "quality", rounds: int = ROUNDS) -> DataFrame:
    """One row per document: ``id``, ``text_score``, ``metadata_score`` and ``score``, all probabilities
    that the document is good (label 1).

    The text model sees hashed words and a few shares and sizes of the text, the other one the columns
    ``metadata``. A fifth of the labelled rows, by a hash of the id, is kept for calibration; where
    it is empty, the others serve. Null and empty texts and null metadata are scored like any other
    value; labels other than 0 and 1 are left out. With a single class, scores are near that class; without
    any labelled document, all scores are 0.5. An empty table gives no rows.
    """
    work_root(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("labelled"), F.col(label_col).cast("double").alias("label")).where("label in (0, 1)")
    text, names = F.coalesce(F.col(text_col).cast("string"), F.lit("")), [f"meta_{i}" for i in range(len(metadata))]
    rows = docs.select(F.col(id_col).alias("id"), *[_metadata(docs, c).alias(n) for c, n in zip(metadata, names)],
                       array_to_vector(_surface(text)).alias("surface"), F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")).alias("words"))
    for step in (HashingTF(inputCol="words", outputCol="of_words", numFeatures=WORD_SLOTS, binary=True),
                 VectorSizeHint(inputCol="surface", size=len(text_features("")), handleInvalid="optimistic"),
                 VectorAssembler(inputCols=["surface", "of_words"], outputCol="of_text"),
                 FeatureHasher(inputCols=names, outputCol="of_meta", numFeatures=SLOTS)):
        rows = step.transform(rows)
    rows = rows.select("id", "of_text", "of_meta").join(known, F.col("id") == F.col("labelled"), "left").drop("labelled")
    rows = rows.withColumns({"check": F.pmod(F.xxhash64("id"), F.lit(5)) == 0, "weight": F.lit(1.0)}).checkpoint()
    seen = rows.where("label is not null").groupBy("check").agg(F.avg("label")).collect()
    if not seen:
        return rows.select("id", *[F.lit(0.5).alias(c) for c in ("text_score", "metadata_score", "score")])
    parts = dict(map(tuple, seen))
    learnt, check = (rows.where("label is not null").where(F.col("check") == F.lit(part if part in parts else not part)) for part in (False, True))
    good = parts.get(False, parts.get(True))
    unknown = rows.where("label is null")
    for_text = for_meta = learnt
    for done in range(rounds + 1):
        by_text, by_meta = _log_odds(_fit(for_text, "of_text", "label"), "of_text", "z_text"), _log_odds(_fit(for_meta, "of_meta", "label"), "of_meta", "z_meta")
        if done < rounds:
            # Each model's surest labels become training rows of the other one.
            scored = by_meta(by_text(unknown))
            for_text, for_meta = (learnt.unionByName(surest(scored, z, good).select(learnt.columns)) for z in ("z_meta", "z_text"))
    views, check = by_meta(by_text(rows)), by_meta(by_text(check))
    for view, used in (("text_score", ["z_text"]), ("metadata_score", ["z_meta"]), ("score", ["z_text", "z_meta"])):
        pack = VectorAssembler(inputCols=used, outputCol="packed")
        calibrated = _log_odds(_fit(pack.transform(check), "packed", "label"), "packed", "z")
        views = calibrated(pack.transform(views)).withColumn(view, _probability(F.col("z"))).drop("packed", "z")
    return views.select("id", "text_score", "metadata_score", "score")


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
