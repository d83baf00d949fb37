"""Whitened embeddings against plain sums over Python integers. All vectors are made up for the tests."""

import numpy as np
import pytest

from sparecast.llm.whitening import cross_products, whitened


@pytest.mark.parametrize("rows", [1, 63, 64, 1000])
@pytest.mark.parametrize("spread", [1, 5, 1 << 38])
def test_cross_products_are_exact(rows, spread):
    x = np.random.default_rng(rows).integers(-spread, spread, (rows, 5)) + 100_000
    sums, products = cross_products(x)
    assert sums == list(x.astype(object).sum(axis=0))
    assert (products == x.T.astype(object) @ x.astype(object)).all()


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<double>, id string").repartition(3)


def test_whitens_all_usable_vectors(spark):
    random = np.random.default_rng(0)
    good = (random.normal(size=(400, 12)) @ random.normal(size=(12, 12)) * 0.3 + 90).tolist()
    good += [good[0]] * 200
    odd = [None, [], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    found = whitened(frame(spark, good + odd)).sort("id").collect()
    assert [r.id for r in found] == list(range(600))
    x = np.floor(np.array(good) * 1024).astype(int)
    n, sums = 600, x.sum(axis=0)
    assert [int(r.deviation) for r in found] == [sum(int(d) ** 2 for d in n * row - sums) for row in x]
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    got, expected = np.array([r.whitened for r in found]), centred @ axes / np.sqrt(values)
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-6 and (got[0] == got[500]).all()
    assert found[0].explained == pytest.approx(values / np.trace(centred.T @ centred / n))
    assert found[0].n == n and found[0].identity_error < 1e-8


def test_few_and_equal_vectors_and_no_rows(spark):
    assert [(r.n, int(r.deviation), r.whitened, r.explained) for r in whitened(frame(spark, [[1, 2], [1, 2]])).collect()] == [(2, 0, [None, None], [0.0, 0.0])] * 2
    line = whitened(frame(spark, [[0, 0], [1, 1], [2, 2]])).sort("id").collect()
    assert [w is None for w in line[0].whitened] == [False, True] and line[0].explained[0] == pytest.approx(1) and line[0].identity_error < 1e-9
    huge = whitened(frame(spark, [[1e300, 0], [-1e300, 1]])).collect()
    assert all(r.deviation > 0 for r in huge)
    assert whitened(frame(spark, [None, []])).collect() == [] and whitened(frame(spark, [[1.0]]).limit(0)).collect() == []
