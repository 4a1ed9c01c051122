"""Small dense solves on statistics that Spark has already aggregated."""

from __future__ import annotations

import numpy as np


def min_variance_long_only(cov: np.ndarray, mu: np.ndarray, target: float, max_iter: int = 200):
    """Weights minimising w'Cw subject to sum w = 1, mu'w = target, w >= 0 (active set)."""
    n = len(mu)
    free = np.ones(n, dtype=bool)
    w = np.zeros(n)
    for _ in range(max_iter):
        idx = np.flatnonzero(free)
        k = len(idx)
        c = cov[np.ix_(idx, idx)]
        a = np.vstack([np.ones(k), mu[idx]])
        kkt = np.zeros((k + 2, k + 2))
        kkt[:k, :k] = 2 * c
        kkt[:k, k:] = a.T
        kkt[k:, :k] = a
        rhs = np.concatenate([np.zeros(k), [1.0, target]])
        sol = np.linalg.lstsq(kkt, rhs, rcond=None)[0]
        wf, lam = sol[:k], sol[k:]
        if wf.min() < -1e-12:
            free[idx[np.argmin(wf)]] = False
            continue
        w = np.zeros(n)
        w[idx] = np.clip(wf, 0, None)
        grad = 2 * cov @ w + lam[0] + lam[1] * mu
        fixed = np.flatnonzero(~free)
        if len(fixed) and grad[fixed].min() < -1e-10:
            free[fixed[np.argmin(grad[fixed])]] = True
            continue
        break
    s = w.sum()
    return w / s if s > 0 else w
