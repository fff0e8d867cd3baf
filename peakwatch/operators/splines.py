"""Penalised B-spline bases for the additive load model (Eilers and Marx 1996).

Cubic B-splines on equally spaced knots, optionally wrapped for cyclic
covariates (hour of day, day of year), with difference penalties.  Pure
NumPy helpers used inside grouped Spark tasks.
"""

from __future__ import annotations

import numpy as np


def _cubic_bspline(u):
    """Cardinal cubic B-spline on [0, 4), evaluated at u."""
    u = np.asarray(u, dtype=float)
    out = np.zeros_like(u)
    m = (u >= 0) & (u < 1)
    out[m] = u[m] ** 3 / 6
    m = (u >= 1) & (u < 2)
    v = u[m] - 1
    out[m] = (1 + 3 * v + 3 * v ** 2 - 3 * v ** 3) / 6
    m = (u >= 2) & (u < 3)
    v = u[m] - 2
    out[m] = (4 - 6 * v ** 2 + 3 * v ** 3) / 6
    m = (u >= 3) & (u < 4)
    v = 4 - u[m]
    out[m] = v ** 3 / 6
    return out


def bspline_basis(x, lo: float, hi: float, k: int):
    """``k`` cubic B-splines covering [lo, hi]; values outside are clamped to the range."""
    x = np.clip(np.asarray(x, dtype=float), lo, hi)
    inner = k - 3
    h = (hi - lo) / inner if hi > lo else 1.0
    u = (x - lo) / h
    return np.column_stack([_cubic_bspline(u - j + 3) for j in range(k)])


def cyclic_basis(x, lo: float, hi: float, k: int):
    """``k`` wrapped cubic B-splines with period hi - lo."""
    period = hi - lo
    h = period / k
    u = ((np.asarray(x, dtype=float) - lo) % period) / h
    cols = []
    for j in range(k):
        d = (u - j) % k
        cols.append(_cubic_bspline(d))
    return np.column_stack(cols)


def difference_penalty(k: int, order: int = 2, cyclic: bool = False):
    """D'D for the order-th differences of k coefficients (wrapped when cyclic)."""
    if cyclic:
        D = np.eye(k)
        for _ in range(order):
            D = D - np.roll(D, 1, axis=1)
        return D.T @ D
    D = np.diff(np.eye(k), n=order, axis=0)
    return D.T @ D
