"""Repeated passages against a search that compares every window. All texts are made up for the tests."""

from collections import Counter

import numpy as np
import pytest

from sparecast.llm.repeated_passages import repeated_passages


def words(seed, n, of=400):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, of, n)]


def brute(texts, size):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(t[i:i + size]) for t in split for i in range(len(t) - size + 1))
    out = []
    for t in split:
        gone = {x for i in range(len(t) - size + 1) if seen[tuple(t[i:i + size])] > 1 for x in range(i, i + size)}
        out.append((len(t), len(gone), b" ".join(w for i, w in enumerate(t) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("size", [1, 2, 7, 35])
def test_removes_what_a_search_of_every_window_finds(spark, size):
    shared, own = words(0, 60), [words(i, 200) for i in range(1, 8)]
    texts = [" ".join(t) for t in (
        own[0][:50] + shared + own[0][50:], own[1] + shared[5:50], shared[:35], shared[:34], own[2] + own[2][20:80], own[3], own[3],
        own[4][:100] + ["x"] + own[4][100:], own[4], ["a"] * 100, ["a", "b"] * 30, words(9, 30_000, 5_000))]
    texts += [None, "", " \n ", "Aa aA", "é ß \x1c 漢字", "one\ttwo\r\nthree"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as id", "1 as start", "2 as alone").repartition(5)
    found = repeated_passages(docs, size).sort("id").collect()
    assert [(r.n_words, sum(b - a for a, b in r.removed), r.kept) for r in found] == brute(texts, size)


def test_equal_and_missing_ids_and_empty_tables(spark):
    one, two = " ".join(words(1, 50)), " ".join(words(2, 50))
    docs = spark.createDataFrame([(1, one), (1, one), (2, two), (2, one[:-2]), (None, two), (None, " ".join(words(3, 50)))], "doc_id long, text string")
    assert sorted((r.id or 0, sum(b - a for a, b in r.removed)) for r in repeated_passages(docs).collect()) == [(0, 0), (0, 50), (1, 50), (1, 50), (2, 49), (2, 50)]
    assert repeated_passages(docs.limit(0)).collect() == []
