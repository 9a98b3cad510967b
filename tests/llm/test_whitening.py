"""Whitening against a plain eigendecomposition."""

import numpy as np
import pytest

from keelson.llm.whitening import cholesky, fit, identity_error, orthogonal, with_whitened


def frame(spark, rows):
    return spark.createDataFrame([(i, row.tolist(), "own") for i, row in enumerate(rows)], "id long, vector array<double>, whitened string")


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(1)
    rows = np.floor(rng.normal(size=(700, 9)) @ rng.normal(size=(9, 9)) * 50) + 1_000_000  # far from 0
    rows[:, 8] = rows[:, 0]  # a dimension that adds nothing
    rows[50:90] = rows[50]
    vectors = frame(spark, rows)
    model = fit(vectors)
    values, axes = np.linalg.eigh(np.cov((rows - 1_000_000).T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    assert model.count == 700 and model.variances == pytest.approx(values, rel=1e-9) and model.trace == pytest.approx(values.sum())
    assert np.abs((axes * model.components).sum(axis=0)) == pytest.approx(np.ones(8), abs=1e-9)
    found = np.array([r.whitened for r in with_whitened(vectors, model, 5).orderBy("id").collect()])
    assert found.shape == (700, 5) and np.abs(np.cov(found.T, bias=True) - np.eye(5)).max() < 1e-9
    assert identity_error(vectors, model, 5) < 1e-9


def test_few_or_equal_vectors(spark):
    for rows, components in ((np.ones((0, 3)), 0), (np.ones((1, 3)), 0), (np.ones((9, 3)), 0), (np.eye(3)[:2], 1)):
        vectors = frame(spark, rows)
        model = fit(vectors)
        assert model.count == len(rows) and len(model.variances) == components and identity_error(vectors, model, 3) < 1e-9
        assert [len(r.whitened) for r in with_whitened(vectors, model, 3).collect()] == [components] * len(rows)


def test_small_variances_keep_their_digits():
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    scales = 10.0 ** np.arange(0, -12, -1)
    matrix = np.diag(scales) @ (axes @ np.diag(np.linspace(2, 1, 12)) @ axes.T) @ np.diag(scales)
    factor = cholesky(matrix)
    turned = orthogonal(factor)
    assert np.abs(turned @ turned.T - matrix).max() < 1e-14
    inner = turned.T @ turned
    lengths = np.sqrt(inner.diagonal())
    assert np.abs(inner / np.outer(lengths, lengths) - np.eye(len(lengths))).max() < 1e-13
    assert cholesky(np.zeros((0, 0))).shape == (0, 0)
