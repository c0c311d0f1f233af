"""Whitened embeddings against a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from roadtier.llm import whitening

VECTORS = "vec_id long, embedding array<float>, component string"


def _frame(spark, vectors, more=()):
    rows = [(i, [float(c) for c in v], "kept out") for i, v in enumerate(vectors)]
    return spark.createDataFrame([*rows, *more], VECTORS).repartition(3)


@pytest.mark.parametrize("width", [3, 24, 90])
def test_eigenpairs_equal_a_full_decomposition(width):
    rng = np.random.default_rng(width)
    x = rng.standard_normal((400, width)) * np.linspace(1, 5, width)
    matrix = x.T @ x
    count = min(8, width)
    values, vectors = whitening.leading_eigenpairs(lambda q: matrix @ q, width, count)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-12 * values[0]


def test_whitened_values(spark):
    """Made-up vectors, some of them unusable."""
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32)
    nan, inf = float("nan"), float("inf")
    unusable = [(900, None, ""), (901, [nan] * 12, ""), (902, [None] * 12, ""), (903, [inf] * 12, ""), (904, [], ""), (905, [1.0, 2.0], "")]
    found = whitening.whiten(_frame(spark, vectors, unusable)).toPandas().set_index(["vec_id", "component"]).sort_index()
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = found.whitened.unstack().to_numpy()
    assert got.shape == (300, 8)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert (found.n == n).all() and found.identity_error.max() < 1e-10
    assert found.deviation.unstack()[1].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(found.explained.unstack().iloc[0], values[::-1][:8] / values.sum())


def test_directions_without_variance_are_left_out(spark):
    line = _frame(spark, [[i, 2 * i, 0] for i in range(20)])
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
    assert whitening.whiten(_frame(spark, [[1, 2, 3]] * 5)).collect() == []
    assert whitening.whiten(_frame(spark, [])).collect() == []


def test_large_values(spark):
    """Deviations that do not fit a long are null; the rest stays right."""
    found = whitening.whiten(_frame(spark, [[1e9, 0], [-1e9, 0], [0, 1], [3e38, 0]])).collect()
    assert found and all(np.isfinite(r.whitened) for r in found)
    assert all(r.deviation is None for r in found if r.vec_id == 3)
