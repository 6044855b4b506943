"""Whitening against dense eigenvalues and sums in plain Python."""

from __future__ import annotations

import numpy as np
import pytest

from kelp.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n int, whitened int"
SPECTRA = {
    "spread": np.linspace(1, 50, 40), "mostly equal": np.append(1000.0, np.ones(39)), "rank two": np.append([5.0, 3.0], np.zeros(9)),
    "falling": np.exp(-np.arange(40) / 2), "close": np.append(7 + 1e-9 * np.arange(30), np.full(20, 6.9999)), "one": np.array([2.0]), "none": np.zeros(4)}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenvectors(name):
    want = np.sort(SPECTRA[name])[::-1]
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(want), len(want))))
    matrix = turn * want @ turn.T
    matrix = (matrix + matrix.T) / 2
    value, vectors = whitening.leading_eigenvectors(matrix, 20)
    want = want[:20][want[:20] > 1e-12 * want[0]] if want[0] else want[:0]
    assert np.allclose(value, want, rtol=1e-9, atol=1e-13 * want.max(initial=0))
    assert np.abs(matrix @ vectors - vectors * value).max(initial=0) <= 1e-12 * want.max(initial=1)
    assert np.allclose(vectors.T @ vectors, np.eye(len(value)), atol=1e-12)
    band = whitening.tridiagonal(matrix)
    for shift in (0.5, 6.99995, 20.2):
        assert whitening.count_above(*band, shift) == (SPECTRA[name] > shift).sum()


def test_components(spark):
    r = np.random.default_rng(4)
    x = (r.standard_normal((300, 8)) @ r.standard_normal((8, 8))).astype(np.float32)
    odd = [None, [], [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    rows = [(k, v, 1, 1) for k, v in enumerate([*x.tolist(), *odd])] + [(None, x[0].tolist(), 1, 1)]
    x = np.vstack([x, x[:1]])
    got = whitening.whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(5), 6).collect()
    steps = [[int(np.floor(64 * float(c))) + 1_000_000 for c in v] for v in x]
    n, total = len(x), [sum(column) for column in zip(*steps)]
    covariance = np.cov(np.array(steps, float).T, bias=True)
    value, axes = np.linalg.eigh(covariance)
    value, axes = value[::-1], axes[:, ::-1]
    want = (np.array(steps) - np.array(total) / n) @ axes / np.sqrt(value)
    assert len(got) == 6 * n and {g.n for g in got} == {n} and len({g.identity_error for g in got}) == 1
    table = np.zeros((300, 6))
    for g in got:
        k = 300 if g.vec_id is None else g.vec_id
        assert g.deviation == sum((n * s - t) ** 2 for s, t in zip(steps[k], total))
        assert g.explained == pytest.approx(value[g.component - 1] / value.sum(), rel=1e-9) and g.identity_error < 1e-9
        if g.vec_id is not None:
            table[k, g.component - 1] = g.whitened
    assert np.allclose(np.abs(table), np.abs(want[:300, :6]), atol=1e-8)


def test_odd_tables(spark):
    assert whitening.whitened_components(spark.createDataFrame([], SCHEMA)).collect() == []
    same = spark.createDataFrame([(1, [1.0, 2.0], 1, 1), (2, [1.0, 2.0], 1, 1)], SCHEMA)
    assert whitening.whitened_components(same).collect() == []  # no variance, no components
    huge = spark.createDataFrame([(1, [1e30, 2.0], 1, 1), (2, [-1e30, 2.0], 1, 1), (3, [0.0, 2.5], 1, 1)], SCHEMA)
    assert all(abs(g.whitened) < 2 for g in whitening.whitened_components(huge).collect())
