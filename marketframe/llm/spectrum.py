"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix becomes tridiagonal by Householder reflections; Sturm counts bracket the
leading eigenvalues, and inverse iteration finds their vectors, which are made orthogonal
again within clusters of nearly equal values.
"""

from __future__ import annotations

import numpy as np


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the unit reflectors that lead there."""
    a = np.array(matrix, float)
    reflectors = []
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        size = np.abs(x).max()
        if size > 0:
            x /= size
            x[0] += np.copysign(np.linalg.norm(x), x[0])
            x /= np.linalg.norm(x)
            part = a[k + 1:, k + 1:]
            p = 2 * (part @ x)
            w = p - (x @ p) * x
            part -= np.outer(x, w) + np.outer(w, x)
            a[k + 1:, k] -= 2 * x * (x @ a[k + 1:, k])
        reflectors.append(x)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def count_above(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each of ``values``, how many eigenvalues are greater: the signs of a Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    squares = np.append(0.0, off ** 2)
    above, q = np.zeros(len(values), int), np.ones(len(values))
    for d, s in zip(diagonal, squares):
        q = d - values - s / q
        q = np.where(np.abs(q) < tiny, -tiny, q)
        above += q > 0
    return above


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, bisected until neighbouring numbers are left."""
    around = np.append(0, np.abs(off)) + np.append(np.abs(off), 0)
    low, high = (np.full(count, x) for x in ((diagonal - around).min(), (diagonal + around).max()))
    span = max(abs(low[0]), abs(high[0]), np.finfo(float).tiny)
    low, high = low - span * 1e-15, high + span * 1e-15
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        enough = count_above(diagonal, off, middle) > np.arange(count)
        low, high = np.where(enough, middle, low), np.where(enough, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; pivots of 0 become ``tiny``."""
    n = len(diagonal)
    main, up, second, x = diagonal.copy(), np.append(off, 0.0), np.zeros(n), right.copy()
    for k in range(n - 1):
        below, next_main, next_up = off[k], main[k + 1], up[k + 1]
        if abs(below) > abs(main[k]):
            factor = main[k] / below
            main[k + 1], up[k + 1] = up[k] - factor * next_main, -factor * next_up
            main[k], up[k], second[k] = below, next_main, next_up
            x[k], x[k + 1] = x[k + 1], x[k] - factor * x[k + 1]
        else:
            factor = below / (main[k] or tiny)
            main[k + 1] = next_main - factor * up[k]
            x[k + 1] -= factor * x[k]
    main[main == 0] = tiny
    for k in range(n - 1, -1, -1):
        if k + 1 < n:
            x[k] -= up[k] * x[k + 1]
        if k + 2 < n:
            x[k] -= second[k] * x[k + 2]
        x[k] /= main[k]
    return x


def leading_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    if not np.any(matrix):
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    diagonal, off, reflectors = tridiagonal(matrix)
    n = len(diagonal)
    scale = max(np.abs(diagonal).max(), np.abs(off).max() if n > 1 else 0.0, np.finfo(float).tiny)
    values = leading_values(diagonal, off, count)
    start = np.random.default_rng(7).standard_normal((count, n))
    vectors = np.zeros((count, n))
    shifted = values.copy()
    for k in range(count):
        if k and shifted[k - 1] - values[k] < 1e-14 * scale:              # equal values need different shifts
            shifted[k] = shifted[k - 1] - 1e-14 * scale
        near = [j for j in range(k) if values[j] - values[k] < 1e-3 * scale]
        x = start[k] / np.linalg.norm(start[k])
        for _ in range(5):
            x = _solve(diagonal - shifted[k], off, x, np.finfo(float).eps * scale)
            x /= np.abs(x).max()
            for _ in range(2):
                for j in near:
                    x -= (x @ vectors[j]) * vectors[j]
            x /= np.linalg.norm(x)
        vectors[k] = x
    out = vectors.T.copy()
    for k in range(len(reflectors) - 1, -1, -1):
        v = reflectors[k]
        out[k + 1:] -= 2 * np.outer(v, v @ out[k + 1:])
    return values, out
