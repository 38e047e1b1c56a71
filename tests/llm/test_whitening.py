"""Eigenpairs and whitened components against numpy's own."""

import numpy as np
import pytest

from vidpulse.llm import whitening


def _matrix(values, seed=0):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return turn * np.array(values) @ turn.T


@pytest.mark.parametrize("values", [
    [10, 9, 8, 7, 6, 5, 4, 3, 2, 1, 0.5, 0.1],
    [5, 5, 5, 5, 5, 5, 5, 5, 5, 5, 1, 1],  # one value ten times
    [1e6, 3, 3 - 1e-7, 1e-3, 0, 0, 0, 0, 0, 0, 0, 0],
    [7.0],
    [2.0] * 30,
    list(np.linspace(1, 1.3, 64)),
])
def test_largest_eigenpairs(values):
    m = _matrix(values)
    found, vectors = whitening.largest_eigenpairs(m, 8)
    expected = np.sort([v for v in values if v > 1e-12 * sum(values)])[::-1][:8]
    np.testing.assert_allclose(found, expected, rtol=1e-9, atol=1e-12 * max(values))
    np.testing.assert_allclose(m @ vectors, vectors * found, atol=1e-11 * max(values))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    for shift in (0.3, 2.5, 6.5):
        assert whitening.n_above(m, shift) == sum(v > shift for v in values)


def test_components_equal_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.2]).tolist()
    vectors += vectors[:50] + [[1.0, 2.0]]  # repeated rows, a short vector
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v, "extra") for i, v in enumerate(vectors + odd)] + [(None, vectors[0], "extra")]
    got = whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string"), 4)
    x = np.floor(1024 * np.array([v + [0.0] * (6 - len(v)) for v in [*vectors, vectors[0]]])).astype(int) + 100000
    n, total = len(x), x.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    by_id = {}
    for r in got.collect():
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        by_id.setdefault(r.vec_id, {})[r.component] = r
    assert set(by_id) == {*range(len(vectors)), None} and all(len(c) == 4 for c in by_id.values())
    signs = {}
    for i, components_of_row in by_id.items():
        row = x[-1 if i is None else i]
        for c, r in components_of_row.items():
            assert r.deviation == sum(int(d) ** 2 for d in n * row - total)
            expected = (row - total / n) @ components[:, -c] / np.sqrt(values[-c])
            sign = signs.setdefault(c, np.sign(expected * r.whitened))
            assert r.whitened == pytest.approx(sign * expected, abs=1e-8)


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [0.5, 0.5])], [(1, [1.0]), (2, [1.0])]):
        assert whitening.whitened(spark.createDataFrame(rows, schema)).count() == 0
    huge = whitening.whitened(spark.createDataFrame([(1, [3e38, 0.0]), (2, [0.0, 1.0])], schema)).collect()
    assert {r.vec_id for r in huge} == {1, 2}
