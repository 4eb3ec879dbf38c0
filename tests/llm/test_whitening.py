"""Whitened vectors against a covariance computed in one go. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import whitening
from tessera.llm.bidiagonal import singular
from tessera.llm.whitening import whiten

VECTORS = "vec_id long, vector array<float>"


def _table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in rows], VECTORS)


@pytest.mark.parametrize("merged", [whitening.MERGED, 2])
def test_matches_the_eigenvectors_of_the_covariance(spark, monkeypatch, merged):
    monkeypatch.setattr(whitening, "MERGED", merged)
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(700, 12)) * np.linspace(3, 0.2, 12) + 5).astype(np.float32)
    data[:200] = data[0]
    odd = [(9001, None), (9002, []), (9003, [1.0] * 11 + [None]), (9004, [1.0] * 11 + [float("nan")]), (9005, [float("inf")] * 12), (9006, [1.0] * 5), (None, data[3])]
    table = _table(spark, [*enumerate(data), *odd]).repartition(7)
    steps = np.floor(64 * np.vstack([data, data[3]]).astype(float)).astype(np.int64)
    n = len(steps)
    variance, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    variance, vectors = variance[::-1], vectors[:, ::-1]
    want = (steps - steps.mean(axis=0)) @ vectors / np.sqrt(variance)
    got = {(r.vec_id, r.component): r for r in whiten(table, components=9).collect()}
    assert set(got) == {(i, c) for i in [*range(700), None] for c in range(1, 10)}
    signs = {c: np.sign(got[1, c].whitened * want[1, c - 1]) for c in range(1, 10)}
    exact = [sum(int(x) ** 2 for x in row) for row in n * steps - steps.sum(axis=0)]
    for (i, c), r in got.items():
        at = n - 1 if i is None else i
        assert abs(r.whitened * signs[c] - want[at, c - 1]) < 1e-9 and r.deviation == exact[at] and r.n == n
        assert abs(r.explained - variance[c - 1] / variance.sum()) < 1e-12 and r.identity_error < 1e-9


def test_tables_without_variance(spark):
    assert whiten(_table(spark, [])).count() == whiten(_table(spark, [(1, None)])).count() == 0
    assert whiten(_table(spark, [(1, [2.0, 3.0]), (2, [2.0, 3.0])])).count() == 0
    line = whiten(_table(spark, [(i, [i, 2 * i, 5]) for i in range(4)])).collect()
    assert {r.component for r in line} == {1} and abs(sum(r.whitened**2 for r in line) / 4 - 1) < 1e-12
    far = whiten(_table(spark, [(i, [i * 1e8, -i * 1e8]) for i in range(9)])).collect()
    assert {r.vec_id for r in far if r.deviation is not None} == {4}  # the others do not fit a long


@pytest.mark.parametrize("spread", [0, 3, 12])
def test_singular_values_keep_their_relative_accuracy(spread):
    rng = np.random.default_rng(7)
    matrix = np.linalg.qr(rng.normal(size=(400, 30)) * np.logspace(0, -spread / 2, 30), mode="r")
    squares, vectors = singular(matrix)
    assert np.allclose(squares, np.linalg.svd(matrix, compute_uv=False) ** 2, rtol=1e-9, atol=0)
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-9
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * squares).max() < 1e-12 * squares[0]


def test_equal_singular_values_give_orthogonal_vectors():
    for matrix in (np.eye(6), np.diag([3.0, 2, 2, 2, 1]), np.linalg.qr(np.random.default_rng(3).normal(size=(9, 9)))[0]):
        squares, vectors = singular(matrix)
        assert np.abs(vectors.T @ vectors - np.eye(len(squares))).max() < 1e-9
