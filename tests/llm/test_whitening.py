"""Whitening against a plain eigendecomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from trailmark.llm.whitening import divided, fit_whitening, whiten


def table(spark, rows, extra=""):
    return spark.createDataFrame([(i, None if r is None else [float(v) for v in r]) for i, r in enumerate(rows)], "id long, vector array<double>").repartition(3)


@pytest.mark.parametrize("smallest", [1.0, 1e-5])
def test_same_components_as_the_covariance(spark, smallest):
    rng = np.random.default_rng(3)
    turn, _ = np.linalg.qr(rng.normal(size=(8, 8)))
    rows = (rng.normal(size=(500, 8)) * np.geomspace(100, smallest, 8)) @ turn + 1000
    model = fit_whitening(table(spark, rows))
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    assert np.allclose(model.variances, values[::-1], rtol=1e-6 if smallest == 1 else 1e-3)
    assert np.allclose(np.abs((model.components * vectors[:, ::-1]).sum(axis=0)), 1, atol=1e-9)
    assert np.allclose(model.explained, values[::-1] / values.sum()) and model.identity_error < 1e-6

    found = {r.id: r.whitened for r in whiten(table(spark, [*rows[:20], None, [1.0], [float("nan")] * 8]), model).collect()}
    assert [found.pop(i) for i in (20, 21, 22)] == [None] * 3
    plain = (rows[:20] - rows.mean(axis=0)) @ model.components / np.sqrt(model.variances)
    assert np.allclose([found[i] for i in range(20)], plain)


def test_dependent_and_constant_dimensions(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-50, 50, (200, 3))
    rows = np.column_stack([x, x[:, 0] + x[:, 1], np.full(200, 7)])
    model = fit_whitening(table(spark, rows))
    assert model.components.shape == (5, 3) and model.identity_error < 1e-9
    assert model.sums == rows.sum(axis=0).tolist()
    assert np.allclose(model.variances, np.linalg.eigvalsh(np.cov(rows.T, bias=True))[:1:-1])


def test_odd_tables(spark):
    assert fit_whitening(table(spark, [])) is None
    assert fit_whitening(table(spark, [None, [], [float("inf")]])) is None
    one = fit_whitening(table(spark, [[1, 2]] * 3))
    assert one.components.shape == (2, 0)
    odd = table(spark, [[1, 2], None]).selectExpr("id", "vector", "1 as whitened", "2 as cell")
    assert sorted(map(tuple, whiten(odd, one).select("id", "whitened", "cell").collect())) == [(0, [], 2), (1, None, 2)]


def test_triangular_division():
    rng = np.random.default_rng(5)
    factor = np.triu(rng.normal(size=(6, 6))) + 3 * np.eye(6)
    rows = rng.normal(size=(9, 6))
    assert np.allclose(divided(rows, factor) @ factor, rows)
