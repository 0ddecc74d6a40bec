"""Whitened components against a direct computation, on vectors made up for the test."""

import numpy as np
import pytest

from tidewater.llm import whitening

ROWS = "vec_id long, embedding array<double>, component string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], ROWS)


def expected(vectors):
    x = np.floor(256 * np.array(vectors)).astype(int)
    once = np.unique(x, axis=0)
    mean = once.mean(0)
    values, axes = np.linalg.eigh((once - mean).T @ (once - mean) / len(once))
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - mean) @ axes[:, :4] / np.sqrt(values[:4])
    return len(once), ((len(once) * x - once.sum(0)) ** 2).sum(1), white, values / values.sum()


def test_components_match_a_direct_solution(spark):
    rnd = np.random.default_rng(3)
    good = (rnd.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.2] + 40).tolist()
    good += [good[7]] * 150
    odd = [None, [], [1.0] * 5, [None, *[1.0] * 5], [float("nan")] * 6, [float("inf"), *[0.0] * 5]]
    rows = whitening.whiten(table(spark, good + odd)).orderBy("vec_id", "component").collect()
    n, deviation, white, shares = expected(good)
    assert len(rows) == 4 * len(good) and {r.n for r in rows} == {n}
    assert [r.deviation for r in rows[::4]] == deviation.tolist()
    found = np.array([r.whitened for r in rows]).reshape(-1, 4)
    signs = np.sign((found * white).sum(0))
    assert np.abs(found * signs - white).max() < 1e-9
    assert [r.explained for r in rows[:4]] == pytest.approx(shares[:4])
    assert len({r.identity_error for r in rows}) == 1 and rows[0].identity_error < 1e-9


def test_small_and_flat_tables(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [None, [None]])).count() == 0
    same = whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened) for r in same] == [(1, 1, 0, None), (2, 1, 0, None)] * 3
    line = whitening.whiten(table(spark, [[0.0, 0.0], [1.0, 1.0]])).collect()
    assert sorted(abs(r.whitened) for r in line if r.component == 1) == pytest.approx([1, 1])
    assert all(r.whitened is None for r in line if r.component == 2)


def test_deviation_beyond_a_long_is_missing(spark):
    rows = whitening.whiten(table(spark, [[1e12, 0.0], [0.0, 1.0], [1e300, 1.0]])).collect()
    assert {r.deviation for r in rows} == {None}


@pytest.mark.parametrize(
    "values",
    [np.linspace(1, 30, 30), [5, 5 - 1e-9, 5 - 2e-9, *np.linspace(1, 2, 20)], [3, 3, 3, *[1.0] * 9], [1e6, 1e3, *np.linspace(1e-6, 1, 9)], [1.0, *[0.0] * 5], [2.0]],
    ids=["apart", "nearly equal", "equal", "wide", "one direction", "one value"],
)
def test_refined_eigenvectors(values):
    rnd = np.random.default_rng(5)
    q = np.linalg.qr(rnd.normal(size=(len(values), len(values))))[0]
    matrix = (q * np.array(values)) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, x = whitening.refined_eigenvectors(matrix)
    assert found == pytest.approx(sorted(values, reverse=True), abs=1e-14 * max(values))
    exact = x.astype(np.longdouble)
    assert np.abs(matrix.astype(np.longdouble) @ exact - exact * found).max() < 1e-15 * max(values)
    assert np.abs(exact.T @ exact - np.eye(len(values))).max() < 1e-15
