"""Lasso solve on Gram statistics, used inside Spark tasks.

Minimises  sum((y - b - x.w)^2) / (2m) + alpha * |w|_1  with a free intercept.
Spark tasks reduce their rows to per-series moments (count, means, centred
co-moments, minima and maxima); this module combines such partial moments and
solves the small p x p problem of one series: cyclic coordinate descent on the centred Gram matrix, followed by an
exact active-set step that is accepted only when it satisfies the optimality
(KKT) conditions.
"""

from __future__ import annotations

import numpy as np


def _soft(x: float, t: float) -> float:
    if x > t:
        return x - t
    if x < -t:
        return x + t
    return 0.0


def _exact_on_support(G: np.ndarray, c: np.ndarray, w: np.ndarray, alpha: float) -> np.ndarray | None:
    """Solve the KKT system on the current support and signs; None unless optimal."""
    active = np.flatnonzero(w != 0.0)
    if active.size == 0:
        ok = np.all(np.abs(c) <= alpha * (1 + 1e-10) + 1e-14)
        return np.zeros_like(w) if ok else None
    signs = np.sign(w[active])
    try:
        sol = np.linalg.solve(G[np.ix_(active, active)], c[active] - alpha * signs)
    except np.linalg.LinAlgError:
        return None
    if np.any(np.sign(sol) != signs):
        return None
    full = np.zeros_like(w)
    full[active] = sol
    grad = c - G @ full
    inactive = np.ones(w.size, dtype=bool)
    inactive[active] = False
    if np.any(np.abs(grad[inactive]) > alpha * (1 + 1e-9) + 1e-12):
        return None
    return full


def lasso_from_gram(G: np.ndarray, c: np.ndarray, alpha: float, max_sweeps: int = 200_000,
                    tol: float = 1e-13, start: np.ndarray | None = None) -> tuple[np.ndarray, bool]:
    """Weights w minimising w'Gw/2 - c'w + alpha*|w|_1 (G = Xc'Xc/m, c = Xc'yc/m).

    ``start`` gives weights to begin from, such as those of a nearby alpha.
    Returns (w, converged).
    """
    p = c.size
    w = np.zeros(p) if start is None else start.copy()
    diag = np.diag(G).copy()
    usable = [j for j in range(p) if diag[j] > 1e-14]
    grad = c - G @ w
    scale = max(1.0, float(np.max(np.abs(c))) if p else 1.0)
    for sweep in range(max_sweeps):
        biggest = 0.0
        for j in usable:
            old = w[j]
            new = _soft(grad[j] + diag[j] * old, alpha) / diag[j]
            if new != old:
                step = new - old
                grad -= G[:, j] * step
                w[j] = new
                biggest = max(biggest, abs(step) * diag[j])
        if sweep % 5 == 4 or biggest <= tol * scale:
            exact = _exact_on_support(G, c, w, alpha)
            if exact is not None:
                return exact, True
        if biggest <= tol * scale:
            return w, True
    return w, False


def fit_from_stats(n: float, sx: np.ndarray, sy: float, sxx: np.ndarray, sxy: np.ndarray,
                   alpha: float) -> tuple[float, np.ndarray, bool]:
    """Intercept and weights from raw sums over the fit rows (scaled features)."""
    mx = sx / n
    my = sy / n
    G = sxx / n - np.outer(mx, mx)
    G = (G + G.T) / 2.0
    c = sxy / n - mx * my
    w, converged = lasso_from_gram(G, c, alpha)
    return float(my - mx @ w), w, converged


class Moments:
    """Count, mean, centred co-moment matrix, minimum and maximum of rows z = [x, y].

    Partial moments from different tasks combine exactly with the pairwise
    update of Chan, Golub and LeVeque, which stays accurate when values are
    large compared with their spread.
    """

    def __init__(self, n: int, mean: np.ndarray, m2: np.ndarray, lo: np.ndarray, hi: np.ndarray):
        self.n, self.mean, self.m2, self.lo, self.hi = n, mean, m2, lo, hi

    @classmethod
    def of(cls, z: np.ndarray) -> "Moments":
        mean = z.mean(axis=0)
        zc = z - mean
        return cls(z.shape[0], mean, zc.T @ zc, z.min(axis=0), z.max(axis=0))

    def merge(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        m2 = self.m2 + other.m2 + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(n, mean, m2, np.minimum(self.lo, other.lo), np.maximum(self.hi, other.hi))


def fit_scaled_lasso(moments: Moments, alpha: float) -> tuple[float, np.ndarray, np.ndarray, np.ndarray, bool]:
    """Lasso on min-max scaled inputs from the moments of z = [x, y].

    Each input is scaled as (x - x_min) / x_range over the same rows, with a
    zero range replaced by 1; y is not scaled. Returns (intercept, weights,
    x_min, x_range, converged).
    """
    p = moments.mean.size - 1
    n = float(moments.n)
    x_min = moments.lo[:p]
    x_range = moments.hi[:p] - x_min
    x_range = np.where(x_range == 0, 1.0, x_range)
    G = moments.m2[:p, :p] / np.outer(x_range, x_range) / n
    G = (G + G.T) / 2.0
    c = moments.m2[:p, p] / x_range / n
    w, converged = lasso_from_gram(G, c, alpha)
    mean_scaled = (moments.mean[:p] - x_min) / x_range
    return float(moments.mean[p] - mean_scaled @ w), w, x_min, x_range, converged
