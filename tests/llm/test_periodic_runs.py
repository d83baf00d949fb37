"""Periodic runs against a search that tries every period. All texts are made up for the tests."""

import hashlib

import numpy as np
import pytest

from sparecast.llm.periodic_runs import find_runs, mismatches, periodic_runs, run_report, transform, transform_back, word_codes


def brute(codes, repeats=4, shortest=6):
    n, found = len(codes), {}
    for period in range(1, n // repeats + 1):
        same, at = codes[period:] == codes[:-period], 0
        while at < len(same):
            if same[at]:
                first = at
                while at < len(same) and same[at]:
                    at += 1
                if at + period - first >= max(shortest, repeats * period):
                    found.setdefault((first, at + period), period)
            at += 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def test_transform_goes_both_ways_and_gives_differences():
    x = np.random.default_rng(0).integers(0, 1 << 30, (5, 64)).astype(np.uint64)
    assert (transform_back(transform(x)) == x).all()
    blocks, windows = x[:, :16] % 100, x[:, 16:48] % 100
    expected = [[int(((b.astype(int) - w[k:k + 16].astype(int)) ** 2).sum()) for k in range(16)] for b, w in zip(blocks, windows)]
    assert mismatches(blocks, windows).tolist() == expected


@pytest.mark.parametrize("alphabet", [1, 2, 3, 50])
def test_finds_what_a_search_of_every_period_finds(alphabet):
    random = np.random.default_rng(alphabet)
    for n in [*range(20), *random.integers(20, 700, 60)]:
        codes = random.integers(1, alphabet + 1, n)
        for _ in range(random.integers(0, 4)):
            if n > 8:
                start, period = random.integers(0, n - 4), random.integers(1, n // 4 + 1)
                end = random.integers(start, n)
                codes[start:end] = np.resize(codes[start:start + period], end - start)
        assert find_runs(codes) == brute(codes), codes.tolist()


def test_long_texts():
    codes = np.random.default_rng(0).integers(1, 30_000, 300_000)
    codes[1000:291_000] = np.resize(codes[1000:61_000], 290_000)
    assert find_runs(codes) == [(1000, 290_000, 60_000)]
    assert find_runs(np.ones(300_000, np.int64)) == [(0, 300_000, 1)]


def test_reports_runs_of_documents(spark):
    texts = ["x " + "a b c " * 5 + "y", "no run here", None, "", "\n", "a a a a a", "a a a a a a", "b B b B b B b B", "k " * 6 + "m " * 6]
    docs = spark.createDataFrame([*enumerate(texts), (None, "z")], "doc_id long, text string").selectExpr("*", "1 as id", "2 as runs")
    found = {r.id: r for r in periodic_runs(docs).collect()}
    assert found[0].collapsed == "x a b c y" and found[7].collapsed == "b B" and found[8].collapsed == "k m" and found[5].collapsed == texts[5]
    assert [found[i].collapsed for i in (2, 3, 4)] == ["", "", ""] and len(found) == 10
    report = {r.id: r for r in run_report(periodic_runs(docs)).collect()}
    assert report[0][1:6] == (1, 1, 15, 3, 5000) and report[8][1:6] == (2, 0, 6, 1, 6000) and report[1][1:6] == (0, None, None, None, None)
    assert report[8].runs_sha256 == hashlib.sha256(b"0,6,1\n6,6,1\n").hexdigest() and report[2].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs(docs.limit(0)).collect() == []


def test_codes_tell_words_apart():
    assert word_codes([b"a", b"A", b"a"]).tolist() == [1, 2, 1]
