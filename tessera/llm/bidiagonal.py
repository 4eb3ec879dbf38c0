"""Singular values and right singular vectors of a small matrix.

Householder reflections make the matrix bidiagonal. The differential qd algorithm with
shifts (dqds) finds all singular values to high relative accuracy, and twisted
factorisations give the vector of each.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V of a square matrix: matrix = U @ B @ V.T."""
    a = np.array(matrix, float)
    n = len(a)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns ``x`` into a multiple of the first axis."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def _dqds_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One qd transform; None if the shift was above the least eigenvalue."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squared singular values of an upper bidiagonal matrix, in falling order."""
    q, e = diagonal**2, above**2
    found, moved = [], 0.0
    while len(q):
        if len(q) == 1 or e[-1] <= (EPS * EPS) * (moved + q[-1]) or e[-1] <= EPS * EPS * q[-2]:
            found.append(moved + q[-1])
            q, e = q[:-1], e[:-1]
            continue
        # The last diagonal entry bounds the least eigenvalue from above; smaller shifts follow a failure.
        shift = min(q.min(), max(q[-1] - np.sqrt(q[-1] * e[-1]), 0.0))
        step = _dqds_step(q, e, shift)
        while step is None:
            shift = shift / 4 if shift > EPS * moved else 0.0
            step = _dqds_step(q, e, shift)
        q, e = step
        moved += shift
    return np.sort(found)[::-1]


def _twisted(q: np.ndarray, off: np.ndarray, value: float, tiny: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of T - value from the top and from the bottom, and the twist element of each row."""
    n = len(q)
    down, up = np.empty(n), np.empty(n)
    down[0] = q[0] - value
    for i in range(n - 1):
        down[i] = down[i] if abs(down[i]) > tiny else -tiny
        down[i + 1] = q[i + 1] - value - off[i] ** 2 / down[i]
    up[-1] = q[-1] - value
    for i in range(n - 1, 0, -1):
        up[i] = up[i] if abs(up[i]) > tiny else -tiny
        up[i - 1] = q[i - 1] - value - off[i - 1] ** 2 / up[i]
    return down, up, down + up - (q - value)


def _vector(down: np.ndarray, up: np.ndarray, off: np.ndarray, twist: int) -> np.ndarray:
    z = np.zeros(len(down))
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -off[i] / down[i] * z[i + 1]
    for i in range(twist, len(z) - 1):
        z[i + 1] = -off[i] / up[i + 1] * z[i]
    return z / np.linalg.norm(z)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray, close: float = 1e-3) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix, one column for each square.

    Where values lie within a share ``close`` of each other, each vector starts from the twist that
    adds most to the ones before, and is made orthogonal to them.
    """
    main = diagonal**2
    main[1:] += above**2
    off = diagonal[:-1] * above
    tiny = EPS * EPS * max(main.max(), np.finfo(float).tiny / EPS**2)
    vectors = np.zeros((len(main), len(squares)))
    group = 0
    for i, value in enumerate(squares):
        if i and squares[i - 1] - value > close * squares[i - 1]:
            group = i
        before = vectors[:, group:i]
        down, up, twists = _twisted(main, off, value, tiny)
        best, size = None, -1.0
        for twist in np.argsort(np.abs(twists), kind="stable"):
            z = _vector(down, up, off, twist)
            for _ in range(2):
                z = z - before @ (before.T @ z)
            left = np.linalg.norm(z)
            if left > size:
                best, size = z, left
            if size > 0.5:
                break
        vectors[:, i] = best / size
    return vectors


def singular(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values in falling order, and the right singular vectors as columns."""
    diagonal, above, right = bidiagonalise(matrix)
    squares = squared_singular_values(diagonal, above)
    return squares, right @ right_vectors(diagonal, above, squares)
