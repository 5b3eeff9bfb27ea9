"""Leading eigenvectors of a symmetric matrix that fits in memory, such as a covariance.

Householder reflections make the matrix tridiagonal. Its eigenvalues are then found by bisection with
Sturm counts, and each vector by inverse iteration, kept orthogonal to the vectors of close eigenvalues.
"""

from __future__ import annotations

import numpy as np

TINY = np.finfo(float).tiny
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal ``q`` with ``matrix = q @ t @ q.T``."""
    a, n = np.array(matrix, float), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        size = np.linalg.norm(v)
        if size == 0 or not np.any(v[1:]):
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), (np.diag(a, 1) + np.diag(a, -1)) / 2, q


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are smaller than each ``x``, by the signs of its Sturm sequence."""
    below = np.zeros(len(x), int)
    pivot = np.ones(len(x))
    for d, b in zip(diagonal, np.concatenate([[0.0], off])):
        pivot = d - x - b * b / pivot
        pivot = np.where(np.abs(pivot) < TINY / EPS, -TINY / EPS, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of the tridiagonal matrix, falling."""
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(k)
    for _ in range(1100):  # at most one step for each bit of a double's range; about 60 are usual
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        above = count_below(diagonal, off, middle) < wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return low + (high - low) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray, floor: float) -> np.ndarray:
    """Solve the tridiagonal system by elimination with row exchanges; pivots below ``floor`` count as that."""
    n = len(diagonal)
    rows, x = np.zeros((n, 3)), x.copy()
    current = np.array([diagonal[0], off[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        below = np.array([off[i], diagonal[i + 1], off[i + 1] if i + 2 < n else 0.0])
        if abs(below[0]) > abs(current[0]):
            current, below = below, current
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(current[0]) < floor:
            current[0] = floor
        factor = below[0] / current[0]
        rows[i] = current
        x[i + 1] -= factor * x[i]
        current = np.array([below[1] - factor * current[1], below[2] - factor * current[2], 0.0])
    rows[-1] = current if abs(current[0]) >= floor else [floor, 0, 0]
    for i in range(n - 1, -1, -1):
        x[i] -= rows[i, 1:1 + len(x[i + 1:i + 3])] @ x[i + 1:i + 3]
        x[i] /= rows[i, 0]
    return x


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit vectors as rows."""
    diagonal, off, q = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, off, min(k, len(diagonal)))
    scale = max(np.abs(diagonal).max(initial=0), np.abs(off).max(initial=0)) or 1.0
    close = 1e-3 * scale
    rng = np.random.default_rng(7)
    found = np.zeros((len(values), len(diagonal)))
    group = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > close:
            group = i
        v = rng.normal(size=len(diagonal))
        for _ in range(5):
            for _ in range(2):
                v -= found[group:i].T @ (found[group:i] @ v)
            v /= np.linalg.norm(v)
            v = _solve(diagonal - value, off, v, EPS * scale)
            v /= np.linalg.norm(v)
        for _ in range(2):
            v -= found[group:i].T @ (found[group:i] @ v)
            v /= np.linalg.norm(v)
        found[i] = v
    return values, found @ q.T
