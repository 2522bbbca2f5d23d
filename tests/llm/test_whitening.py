"""Whitening against numpy's own eigenvectors, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from carelake.llm.whitening import fit_whitening, leading_components, whiten

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 5.0, 5.0, 1.0]), np.zeros((3, 3)), np.ones((6, 6)), np.array([[2.0]]),
    np.diag([1.0, 1.0 + 1e-12, 3.0, 3.0 - 1e-13, 2.0]),
], ids=["equal values", "zero", "rank one", "one dimension", "close values"])
def test_components_of_difficult_matrices(matrix):
    k = min(4, len(matrix))
    values, vectors = leading_components(matrix, k)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(k), atol=1e-12)
    assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-11)


def test_components_of_random_covariances():
    rng = np.random.default_rng(1)
    for n in (2, 5, 64):
        x = rng.standard_normal((200, n)) * rng.uniform(0.1, 9, n)
        matrix = np.cov(x.T)
        values, vectors = leading_components(matrix, min(4, n))
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], rtol=1e-12)
        assert np.abs(vectors @ matrix - values[:, None] * vectors).max() < 1e-12 * values[0]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).tolist()
    odd = [None, [], [1.0] * 5, [NAN] + [1.0] * 5, [INF] + [1.0] * 5, [None] + [1.0] * 5]
    rows = [(i, v, "x", 7) for i, v in enumerate(vectors + odd + vectors[:50])]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>, x string, whitened int")
    model = fit_whitening(df, "v")
    out = whiten(df, "v", model)
    assert out.columns == ["vec_id", "v", "x", "whitened"]
    got = out.collect()
    assert len(got) == 350

    x = np.floor(256 * np.array(vectors)).astype(int)
    assert model.n == 300 and model.sums.tolist() == x.sum(axis=0).tolist() and model.identity_error < 1e-9
    centred = x - x.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    mine = np.array([r.whitened.coordinates for r in got[:300]])
    assert np.allclose(np.abs(mine), np.abs(expected), atol=1e-9)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    exact = [sum((300 * int(a) - int(s)) ** 2 for a, s in zip(row, model.sums)) for row in x]
    assert [r.whitened.deviation for r in got[:300]] == exact


def test_vectors_without_variance_and_no_vectors(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, v array<float>")
    got = whiten(same, "v", fit_whitening(same, "v")).collect()
    assert [r.whitened.coordinates for r in got] == [[None, None]] * 2
    none = same.where("vec_id > 5")
    assert fit_whitening(none, "v") is None and whiten(none, "v", None).collect() == []
