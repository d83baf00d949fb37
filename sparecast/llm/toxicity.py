"""A toxicity classifier that is told to treat identity groups alike.

Labelled texts that name a group get a counterfactual copy in which another group of the same kind
is named. Training minimises the usual logistic loss plus a penalty on every difference between
the scores of text and copy, so a neutral mention of a group does not raise the score.

Features are words and word beginnings, each at three levels: found at least once, twice, four times.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.llm.text import plain_words
from sparecast.sources.storage import work_root

#: Within a line, each term stands for the next one in the counterfactual copy.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("woman", "man"), ("women", "men"), ("girl", "boy"), ("female", "male"),
    ("immigrant", "refugee", "native"), ("immigrants", "refugees", "natives"),
    ("disabled", "blind", "deaf", "elderly"),
)
SWAPS = {a.encode(): b.encode() for group in IDENTITY_TERMS for a, b in zip(group, group[1:] + group[:1])}

LEVELS = (1, 2, 4)
#: Rows that the classifier learns from at most, features that it keeps, and rows a feature must be in.
TRAINING_ROWS = 20_000
FEATURES = 1024
LEAST_ROWS = 3
#: Least likelihood-ratio statistic of a feature; among very many features, lower values come by chance.
LEAST_GAIN = 10.0

_REMEMBERED_WORDS = 200_000


def _stems(word: bytes) -> list[str]:
    """The word, and its first three to eight characters marked as a beginning."""
    w = word.decode()
    return [w, *(f"^{w[:n]}" for n in range(3, min(9, len(w))))]


@dataclass
class ToxicityModel:
    """Weights of the three levels of each stem, and the score (as log odds) of a text without any."""

    weights: dict[str, tuple[float, ...]]
    bias: float
    _known: dict[bytes, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def found(self, words: Counter) -> dict[str, int]:
        """How often the stems of the model occur."""
        if len(self._known) > _REMEMBERED_WORDS:
            self._known.clear()
        out: dict[str, int] = {}
        for word, n in words.items():
            stems = self._known.get(word)
            if stems is None:
                stems = self._known[word] = tuple(s for s in _stems(word) if s in self.weights)
            for s in stems:
                out[s] = out.get(s, 0) + n
        return out

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; a null text counts as empty."""
        z = self.bias
        for stem, n in self.found(Counter(plain_words(text))).items():
            z += sum(w for level, w in zip(LEVELS, self.weights[stem]) if n >= level)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))


def _feature_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows, toxic_rows = Counter(), Counter()
        for text, toxic in zip(batch["text"], batch["toxic"]):
            stems = Counter()
            for word, n in Counter(plain_words(text)).items():
                for s in _stems(word):
                    stems[s] += n
            features = [(s, level) for s, n in stems.items() for level in LEVELS if n >= level]
            rows.update(features)
            if toxic:
                toxic_rows.update(features)
        yield pd.DataFrame([(s, level, n, toxic_rows[s, level]) for (s, level), n in rows.items()],
                           columns=["stem", "level", "n", "n_toxic"])


def _telling_features(sample: DataFrame, n_features: int, least_rows: int, least_gain: float) -> list[tuple[str, int]]:
    """The features with the highest likelihood-ratio statistic of feature and label."""
    total, toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    counts = (sample.mapInPandas(_feature_counts, "stem string, level int, n long, n_toxic long")
              .groupBy("stem", "level").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")).where(F.col("n") >= least_rows))
    share = toxic / total

    def term(seen: Column, of: Column, p: float) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (of * p))).otherwise(0.0)

    n, t = F.col("n"), F.col("n_toxic")
    rest, rest_toxic = F.lit(total) - n, F.lit(toxic) - t
    gain = term(t, n, share) + term(n - t, n, 1 - share) + term(rest_toxic, rest, share) + term(rest - rest_toxic, rest, 1 - share)
    best = counts.where(2 * gain >= least_gain).orderBy(gain.desc(), "stem", "level").limit(n_features)
    return [(r.stem, r.level) for r in best.collect()]


def _fit(x: np.ndarray, y: np.ndarray, pairs: np.ndarray, fairness: float, l2: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam. ``pairs`` has a row for each counterfactual: its features less
    those of the text."""
    w, b = np.zeros(x.shape[1] + 1), 0.0
    share = (y.sum() + 0.5) / (len(y) + 1)
    w[-1] = math.log(share / (1 - share))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        now = w[:-1].astype(np.float32)
        miss = 1 / (1 + np.exp(-np.clip(x @ now + np.float32(w[-1]), -50, 50))) - y
        slope = np.append(miss @ x / len(y) + l2 * now, miss.mean())
        if len(pairs):
            slope[:-1] += 2 * fairness * ((pairs @ now) @ pairs) / len(pairs)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 training_rows: int = TRAINING_ROWS, n_features: int = FEATURES, least_rows: int = LEAST_ROWS,
                 least_gain: float = LEAST_GAIN, fairness: float = 1.0, l2: float = 1e-4, steps: int = 500) -> ToxicityModel:
    """Learns from the documents that ``labels`` marks 1 (toxic) or 0; other labels are left out.

    Of more than ``training_rows`` labelled rows, about so many are taken, chosen by a hash of the id.
    ``fairness`` weighs the penalty on score changes between a text and its counterfactual copy.
    Without labelled rows every score is 0.5, with a single class the scores are near that class.
    """
    work_root(docs.sparkSession)
    marks = labels.select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    share = min(1.0, training_rows / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 20)) < F.lit(round(share * (1 << 20))))
    # At most about training_rows ids and labels are sent around.
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(marks), F.col("id") == F.col("labelled")).select("text", "toxic").checkpoint())
    if sample.isEmpty():
        return ToxicityModel({}, 0.0)
    features = _telling_features(sample, n_features, least_rows, least_gain)
    places = {f: i for i, f in enumerate(features)}
    # Terms of identity groups count as features, so that the penalty can reach them.
    for term in SWAPS:
        places.setdefault((term.decode(), 1), len(places))
    index = ToxicityModel({stem: () for stem, _ in places}, 0.0)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def active(words: Counter) -> bytes:
            found = [places[s, level] for s, n in index.found(words).items() for level in LEVELS if n >= level and (s, level) in places]
            return np.array(found, np.uint32).tobytes()

        for batch in batches:
            out = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = plain_words(text)
                swapped = any(w in SWAPS for w in words) and active(Counter(SWAPS.get(w, w) for w in words)) or None
                out.append((toxic, active(Counter(words)), swapped))
            yield pd.DataFrame(out, columns=["toxic", "features", "swapped"])

    # Places of features travel as bytes: Python lists of them would take several times the memory here.
    table = sample.mapInPandas(rows, "toxic int, features binary, swapped binary").toArrow()
    x = np.zeros((len(table), len(places)), np.float32)
    for own, found in zip(x, table["features"]):
        own[np.frombuffer(found.as_py(), np.uint32)] = 1
    swapped = [i for i, s in enumerate(table["swapped"]) if s.as_py()]
    pairs = np.zeros((len(swapped), len(places)), np.float32)
    for pair, i in zip(pairs, swapped):
        pair[np.frombuffer(table["swapped"][i].as_py(), np.uint32)] = 1
    pairs -= x[swapped]
    w, bias = _fit(x, table["toxic"].to_numpy().astype(np.float32), pairs, fairness, l2, steps)
    return ToxicityModel({stem: tuple(float(w[places[stem, level]]) if (stem, level) in places else 0.0 for level in LEVELS)
                          for stem, _ in places}, bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text, null and empty ones included."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score)

    return score(text)
