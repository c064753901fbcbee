"""Whitening against a plain computation with a library's eigenvectors."""

import os

import numpy as np
import pytest

from aislekit.llm import eigen, whitening


def plain(rows, components):
    """The whole result by id, each component's sign open."""
    kept = [(i, np.floor(64 * np.array(v, float)).astype(int) + 1_000_000) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()]
    fit = np.unique([x for _, x in kept], axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    n, total = len(fit), fit.sum(axis=0)
    return {i: (n, int(((n * x - total)**2).sum()), (x - total / n) @ vectors / np.sqrt(values)) for i, x in kept}, values / np.trace(np.cov(fit.T, bias=True))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_a_plain_computation(spark, data_root, folder):
    vectors = spark.read.parquet(os.path.join(data_root, folder, "embeddings.parquet"))
    want, explained = plain([(r.vec_id, r.embedding) for r in vectors.collect()], 16)
    got = whitening.whiten(vectors).collect()
    assert len(got) == 16 * len(want)
    signs = {}
    for r in got:
        n, deviation, white = want[r.vec_id]
        assert (r.n, r.deviation) == (n, deviation) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
        assert abs(r.whitened) == pytest.approx(abs(white[r.component - 1]), abs=1e-6)
        if abs(r.whitened) > 1e-3:
            assert signs.setdefault(r.component, r.whitened * white[r.component - 1] > 0) == (r.whitened * white[r.component - 1] > 0)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, [3.0, -1.0], 1), (None, [0.0, 0.5], 1), (3, None, 1), (4, [], 1), (5, [nan, 1.0], 1), (6, [inf, 1.0], 1),
            (7, [1.0, None], 1), (8, [1.0], 1), (9, [1e30, 0.0], 1), (10, [100.0, 0.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int")
    got = whitening.whiten(vectors).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == sorted((i or 0, c) for i in (1, 1, 2, None, 10) for c in (1, 2))
    assert {r.n for r in got} == {4} and all(np.isfinite(r.whitened) for r in got)
    assert whitening.whiten(vectors.limit(0)).count() == 0
    assert whitening.whiten(vectors.where("vec_id = 1")).count() == 0


@pytest.mark.parametrize("matrix", [np.eye(5), np.zeros((4, 4)), np.array([[3.0]]), np.diag([5.0, 5, 5, 1, 0]), 1e8 * np.diag([1, 1e-9, 3, 0]),
                                    np.cov(np.random.default_rng(1).standard_normal((30, 40)).T)])
def test_eigenpairs(matrix):
    values, vectors = eigen.leading_eigenpairs(matrix, 16)
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(values / scale, np.linalg.eigvalsh(matrix)[::-1][:16] / scale, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors / scale, vectors * values / scale, atol=1e-12)
