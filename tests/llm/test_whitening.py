"""Whitening against NumPy's eigendecomposition."""

import numpy as np
import pytest

from crashlake.llm import whitening


@pytest.mark.parametrize("kind", ["spread", "repeated", "one axis", "equal rows"])
def test_row_updates_and_merges_give_the_scatter(kind):
    draw = np.random.default_rng(3)
    rows = {
        "spread": draw.standard_normal((400, 20)) * np.linspace(0.01, 30, 20) + 1e5,
        "repeated": np.eye(8)[draw.integers(0, 8, 300)] * 7,
        "one axis": np.outer(draw.standard_normal(60), np.ones(6)),
        "equal rows": np.full((9, 4), 3.5),
    }[kind]
    parts = [whitening.Spectrum(rows.shape[1]) for _ in range(3)]
    for i, row in enumerate(rows):
        parts[i * i % 3].add_row(row)
    whole = whitening.Spectrum(rows.shape[1])
    for part in parts:
        whole.merge(part)
    apart = rows - rows.mean(axis=0)
    scatter = apart.T @ apart
    assert whole.n == len(rows) and np.allclose(whole.mean, rows.mean(axis=0), rtol=1e-13)
    assert np.abs(whole.axes * whole.values @ whole.axes.T - scatter).max() <= 1e-11 * np.abs(scatter).max()
    assert np.allclose(whole.axes.T @ whole.axes, np.eye(len(whole.values)), atol=1e-12)


def test_roots_solve_the_secular_equation():
    draw = np.random.default_rng(4)
    poles, weights = np.sort(draw.random(30)) * 1000, draw.random(30) ** 8 + 1e-12
    away = whitening.secular_roots(poles, weights)
    exact = np.linalg.eigvalsh(np.diag(poles) + np.sqrt(np.outer(weights, weights)))
    assert np.allclose(poles + away.diagonal(), exact, rtol=1e-13)
    assert np.abs(1 - (weights / away).sum(axis=1)).max() < 1e-6


def _table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "theirs") for i, v in enumerate(rows)], "vec_id long, v array<double>, whitened string").repartition(19)


def test_components_equal_those_of_numpy(spark):
    draw = np.random.default_rng(5)
    good = draw.standard_normal((500, 12)) @ np.diag(np.linspace(1, 40, 12)) @ draw.standard_normal((12, 12)) + 1e5
    good[100:180] = good[7]
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 3, []]
    rows = whitening.usable_vectors(_table(spark, [*good, *odd]), "v")
    fitted = whitening.fit_whitening(rows, "v")
    found = whitening.whiten(rows, "v", fitted).collect()
    assert sorted(x.vec_id for x in found) == list(range(500)) and fitted.n == 500
    values, axes = np.linalg.eigh(np.cov(good.T, bias=True))
    expected = (good - good.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    whitened = np.array([x.whitened for x in sorted(found, key=lambda x: x.vec_id)])
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-8)
    assert np.allclose(fitted.explained, values[::-1][:8] / values.sum(), rtol=1e-9) and fitted.identity_error < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    flat = _table(spark, [[1, 2, 3]] * 4)
    fitted = whitening.fit_whitening(flat, "v")
    assert all(np.isnan(x.whitened).all() and len(x.whitened) == 3 for x in whitening.whiten(flat, "v", fitted).collect())
    line = _table(spark, [[i, 2, i] for i in range(5)])
    placed = whitening.whiten(line, "v", whitening.fit_whitening(line, "v")).collect()
    assert np.allclose(sorted(abs(x.whitened[0]) for x in placed), np.array([0, 1, 1, 2, 2]) / np.sqrt(2)) and all(np.isnan(x.whitened[1:]).all() for x in placed)
    assert whitening.fit_whitening(whitening.usable_vectors(flat.limit(0), "v"), "v") is None
