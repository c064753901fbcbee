"""Leading eigenpairs of a symmetric matrix that fits one machine.

Householder reflections bring the matrix to three diagonals. Sturm counts say
how many eigenvalues lie below a value, so bisection finds the largest ones
alone. Inverse iteration gives their vectors, made orthogonal to each other
where eigenvalues lie close together, and the reflections carry them back.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the largest one form a cluster.
CLUSTER = 1e-3
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonal and the one beside it of an equivalent tridiagonal matrix, and the reflections' unit vectors."""
    a, size, mirrors = matrix.astype(float).copy(), len(matrix), []
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        mirrors.append(v)
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def count_below(main: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each value: the negative pivots of the shifted matrix, whose entries are at most about 1."""
    below, pivot = np.zeros(len(values), int), np.ones(len(values))
    for k in range(len(main)):
        pivot = main[k] - values - (side[k - 1]**2 / pivot if k else 0)
        pivot = np.where(np.abs(pivot) < EPS, -EPS, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(main: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, all bisected at once."""
    reach = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    low, high = np.full(count, (main - reach).min()), np.full(count, (main + reach).max())
    rank = len(main) - np.arange(count)
    for _ in range(100):
        middle = (low + high) / 2
        above = count_below(main, side, middle) < rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def solve_shifted(main: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve the tridiagonal system with ``shift`` taken off the diagonal, exchanging rows for stability."""
    size = len(main)
    x, rows = right.copy(), np.zeros((size, 3))
    row = np.array([main[0] - shift, side[0] if size > 1 else 0.0, 0.0])
    for k in range(size - 1):
        below = np.array([side[k], main[k + 1] - shift, side[k + 1] if k + 2 < size else 0.0])
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
            x[k], x[k + 1] = x[k + 1], x[k]
        row[0] = row[0] or EPS
        factor = below[0] / row[0]
        rows[k] = row
        row = np.array([below[1] - factor * row[1], below[2] - factor * row[2], 0.0])
        x[k + 1] -= factor * x[k]
    rows[-1] = row
    rows[-1, 0] = row[0] if abs(row[0]) > EPS else EPS
    for k in range(size - 1, -1, -1):
        x[k] = (x[k] - rows[k, 1] * (x[k + 1] if k + 1 < size else 0) - rows[k, 2] * (x[k + 2] if k + 2 < size else 0)) / rows[k, 0]
    return x


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns; each vector's largest entry is positive."""
    scale = np.abs(matrix).max() or 1.0
    main, side, mirrors = tridiagonal(matrix / scale)
    values = largest_eigenvalues(main, side, min(count, len(main)))
    start = np.random.default_rng(7).standard_normal((len(main), len(values)))
    vectors = np.zeros_like(start)
    cluster = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * abs(values[0]):
            cluster = k
        x = start[:, k]
        for _ in range(4):
            x = solve_shifted(main, side, value, x / np.linalg.norm(x))
            for _ in range(2):
                x -= vectors[:, cluster:k] @ (vectors[:, cluster:k].T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1:])
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    return values * scale, vectors * signs
