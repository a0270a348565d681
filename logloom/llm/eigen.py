"""Leading eigenvalues and eigenvectors of a symmetric matrix that fits one machine."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Householder reduction: diagonal, neighbouring diagonal, and the unit vectors of the reflections."""
    a = matrix.astype(float)
    mirrors = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
        p = a[k + 1:, k + 1:] @ v
        w = 2 * (p - (v @ p) * v)
        a[k + 1:, k + 1:] -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= 2 * (v @ a[k + 1:, k]) * v
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection: the signs in a Sturm sequence tell how many
    eigenvalues lie below a number."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    tiny = max(np.abs([low[0], high[0]]).max() * _EPS ** 2, np.finfo(float).tiny)
    below_wanted = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below, q = np.zeros(count, int), np.ones(count)
        for d, e in zip(diagonal, np.append(0, beside), strict=True):
            q = d - middle - e * e / q
            q[np.abs(q) < tiny] = -tiny
            below += q < 0
        right = below <= below_wanted
        low, high = np.where(right, middle, low), np.where(right, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve ``(T - shift) x = right`` for every shift, by elimination with row exchanges."""
    n = len(diagonal)
    rows, x = np.zeros((n, 3, len(shifts))), right.copy()  # of the upper triangle: diagonal and two places beside it
    now = [diagonal[0] - shifts, np.full(len(shifts), beside[0] if n > 1 else 0.0), np.zeros(len(shifts))]
    for k in range(n - 1):
        after = [np.full(len(shifts), beside[k]), diagonal[k + 1] - shifts, np.full(len(shifts), beside[k + 1] if k + 2 < n else 0.0)]
        swap = np.abs(after[0]) > np.abs(now[0])
        top, low = ([np.where(swap, p, q) for p, q in zip(*pair, strict=True)] for pair in ((after, now), (now, after)))
        x[k], x[k + 1] = np.where(swap, x[k + 1], x[k]), np.where(swap, x[k], x[k + 1])
        top[0] = np.where(np.abs(top[0]) < tiny, tiny, top[0])
        factor = low[0] / top[0]
        rows[k] = top
        x[k + 1] -= factor * x[k]
        now = [low[1] - factor * top[1], low[2] - factor * top[2], np.zeros(len(shifts))]
    rows[-1] = now
    rows[-1, 0] = np.where(np.abs(now[0]) < tiny, tiny, now[0])
    for k in reversed(range(n)):
        x[k] = (x[k] - (rows[k, 1] * x[k + 1] if k + 1 < n else 0) - (rows[k, 2] * x[k + 2] if k + 2 < n else 0)) / rows[k, 0]
    return x


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows.

    Vectors come from inverse iteration. Those of eigenvalues that lie close together are made orthogonal
    to each other in every step. The largest entry of a vector is positive."""
    count = min(count, len(matrix))
    if not count:
        return np.zeros(0), np.zeros((0, len(matrix)))
    size = np.abs(matrix).max() or 1.0
    diagonal, beside, mirrors = tridiagonal(matrix / size)
    values = largest_eigenvalues(diagonal, beside, count)
    cluster = np.append(0, np.cumsum(values[:-1] - values[1:] > 1e-3))
    vectors = np.random.default_rng(1).standard_normal((len(matrix), count))
    for _ in range(4):
        vectors = _solve(diagonal, beside, values, vectors / np.abs(vectors).max(axis=0), _EPS)
        vectors /= np.abs(vectors).max(axis=0)
        for k in range(count):
            earlier = vectors[:, :k][:, cluster[:k] == cluster[k]]
            for _ in range(2):
                vectors[:, k] -= earlier @ (earlier.T @ vectors[:, k])
            vectors[:, k] /= np.linalg.norm(vectors[:, k])
    for k in reversed(range(len(mirrors))):
        vectors[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1:])
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)])
    return values * size, (vectors * signs).T
