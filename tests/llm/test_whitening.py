"""Whitened vectors against an eigenvalue decomposition of their covariance."""

import numpy as np
import pytest

from shopstream.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<double>, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "?") for i, v in enumerate(vectors)], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    # Far from the origin, with two equal variances in theory and one entry that never changes.
    x = rng.standard_normal((300, 6)) * [5, 3, 3, 1, 0.5, 0] + 1e6
    return [*map(list, x.tolist()), x[0].tolist()]


def test_equals_decomposition(spark, vectors):
    odd = [None, [], [1.0], [float("nan")] * 6, [float("inf")] * 6, [None, *[1.0] * 5]]
    rows = table(spark, vectors + odd)
    model = fit_whitening(rows, components=8)
    x = np.array(vectors)
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    assert model.count == len(x) and len(model.components) == 5
    np.testing.assert_allclose(model.deviations**2, values, rtol=1e-8)
    np.testing.assert_allclose(model.explained, values / values.sum(), rtol=1e-8)
    assert model.identity_error < 1e-9
    got = {r["vec_id"]: r["whitened"] for r in whiten(rows, model).collect()}
    assert sorted(got) == list(range(len(x)))
    want = centred @ axes / np.sqrt(values)
    have = np.array([got[i] for i in range(len(x))])
    np.testing.assert_allclose(have * np.sign((have * want).sum(0)), want, atol=1e-7)


def test_equal_variances_are_all_found(spark):
    # The corners of a cross: every direction has the same variance.
    model = fit_whitening(table(spark, [[s * float(i == j) for j in range(4)] for i in range(4) for s in (1, -1)]))
    np.testing.assert_allclose(model.deviations, [0.5] * 4)
    np.testing.assert_allclose(model.components @ model.components.T, np.eye(4), atol=1e-12)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[3.0, 4.0]] * 5])
def test_no_spread_means_no_components(spark, vectors):
    rows = table(spark, vectors)
    model = fit_whitening(rows)
    assert len(model.components) == 0
    assert [r["whitened"] for r in whiten(rows, model).collect()] == [[] for v in vectors if v]
