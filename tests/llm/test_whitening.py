"""Exact polynomials and roots against known ones, and whitened vectors against a plain computation."""

from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from loglens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def _frame(spark, vectors):
    return spark.createDataFrame([(k, v, "a", 1) for k, v in enumerate(vectors)], SCHEMA).repartition(3)


def _plain(vectors):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    return x, fit, values[::-1], vectors[:, ::-1]


def test_polynomial_and_roots_are_exact(spark):
    # Eigenvalues 1, 1, 4 and 10: a repeated root, and one of large numbers.
    assert whitening.characteristic_polynomial(spark, np.array([[2, 1, 1], [1, 2, 1], [1, 1, 2]], object)) == [1, -6, 9, -4]
    assert whitening.largest_roots([1, -6, 9, -4], 4) == [4, 1, 1]
    assert whitening.largest_roots([1, -14, 40, 0], 5) == [10, 4]
    big = 10**40
    assert whitening.characteristic_polynomial(spark, np.array([[big, 1], [1, big]], object)) == [1, -2 * big, big * big - 1]
    root = whitening.largest_roots([1, -4, 2], 1)[0]
    assert abs((root - 2) ** 2 - 2) < Fraction(1, 1 << 90)


def test_modular_reduction_with_missing_pivots():
    matrix = np.array([[0, 0, 3, 0], [0, 5, 0, 2], [3, 0, 1, 0], [0, 2, 0, 7]], object)
    want = [round(c) % 10007 for c in np.poly(matrix.astype(float))][::-1]
    assert whitening.polynomial_modulo(matrix, 10007).tolist() == want


def test_whitened_vectors_match_a_plain_computation(spark):
    draw = np.random.default_rng(1)
    good = (draw.standard_normal((300, 6)) @ np.diag([3, 2, 1.5, 1, 0.5, 0.1])).astype(np.float32).tolist()
    good += good[:40] * 3
    bad = [None, [], [None] * 6, [float("nan")] * 6, [1.0, 2.0, 3.0, 4.0, 5.0, float("inf")], [1.0, 2.0]]
    grid = whitening.on_grid(_frame(spark, good + bad))
    rows = whitening.whiten(grid, whitening.fit_whitening(grid)).orderBy("vec_id", "component").collect()
    x, fit, values, directions = _plain(good)
    assert len(rows) == len(good) * 4 and {r.n for r in rows} == {300}
    got = np.array([r.whitened for r in rows]).reshape(-1, 4)
    want = (x - fit.mean(axis=0)) @ directions[:, :4] / np.sqrt(values[:4])
    assert np.abs(got - want * np.sign((got * want).sum(axis=0))).max() < 1e-10
    assert np.allclose([r.explained for r in rows[:4]], values[:4] / values.sum()) and rows[0].identity_error < 1e-12
    deviation = ((300 * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert [r.deviation for r in rows[::4]] == deviation.astype(int).tolist()


def test_equal_variances_and_fewer_components_than_asked(spark):
    corners = [[a, b, 1.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0)]
    grid = whitening.on_grid(_frame(spark, corners))
    model = whitening.fit_whitening(grid)
    assert model.explained.tolist() == [0.5, 0.5] and np.allclose(model.directions @ model.directions.T, np.eye(2))
    for some in (corners[:1] * 3, [None], []):
        grid = whitening.on_grid(_frame(spark, some).filter(F.lit(True)))
        assert whitening.whiten(grid, whitening.fit_whitening(grid)).count() == 0
