"""Proportional-hazards regression on statistics per distinct event time.

Each Newton step is one Spark aggregate: the risk-weighted sums of all rows and of the
events at every distinct time. Risk sets are running totals of those few rows. Tied
events are handled by Efron's method, whose sums over the ties of a time have a closed
form, so no step depends on the number of events.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConvergenceError(RuntimeError):
    """A Newton fit stopped before its convergence criterion was met."""


def inverse_sums(start: float, n: int) -> tuple[float, float]:
    """Sums over i = 1..n of 1 / (start + i) and of its square.

    The first terms are added up, the rest follow from the expansion of the digamma
    function around half-integers.
    """
    direct = start + np.arange(1, min(n, 20) + 1)
    first, second = (1 / direct).sum(), (1 / direct**2).sum()
    if n > 20:
        low, high = start + 20.5, start + n + 0.5
        first += math.log1p((high - low) / low) + sum(c * (high**-k - low**-k) for c, k in ((1 / 24, 2), (-7 / 960, 4), (31 / 8064, 6)))
        second += sum(c * (low**-k - high**-k) for c, k in ((1, 1), (-1 / 12, 3), (7 / 240, 5), (-31 / 1344, 7)))
    return float(first), float(second)


def tie_sums(risk: float, tied: float, d: int) -> np.ndarray:
    """Over the d ties with risk sets c = risk - f * tied, f = 0, 1/d, ...: sums of 1/c, f/c, 1/c^2, f/c^2, f^2/c^2."""
    if d <= 1000:
        f = np.arange(d) / d
        c = risk - f * tied
        return np.array([(1 / c).sum(), (f / c).sum(), (1 / c**2).sum(), (f / c**2).sum(), (f**2 / c**2).sum()])
    a = max(risk / tied, 1.0) * d
    one, two = inverse_sums(a - d, d)
    return np.array([one * d / tied, (a * one - d) / tied, two * (d / tied) ** 2, (a * two - one) * d / tied**2, (a * a * two - 2 * a * one + d) / tied**2])


@dataclass
class HazardFit:
    """A fitted model: coefficients, their covariance, and figures per distinct time in ascending order.

    ``hazard`` is the baseline's increase at a time, ``events`` the number of events there,
    ``scores`` what they add to the gradient: the sum of their Schoenfeld residuals.
    """

    coef: np.ndarray
    cov: np.ndarray
    loglik: float
    times: np.ndarray
    hazard: np.ndarray
    events: np.ndarray
    scores: np.ndarray

    def cumulative(self, at) -> np.ndarray:
        """Baseline cumulative hazard: a step function, constant after the last event."""
        steps = np.concatenate([[0.0], np.cumsum(self.hazard)])
        return steps[np.searchsorted(self.times, np.asarray(at), side="right")]


def fit_hazards(data: DataFrame, p: int, max_iter: int = 50, tol: float = 1e-9) -> HazardFit:
    """Maximise the partial likelihood of ``data``: time, event (0 or 1) and covariates x0 ... x{p-1}.

    Covariates should be centred. Raises ConvergenceError if the likelihood does not settle.
    """
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    x = [F.col(f"x{i}") for i in range(p)]
    event = F.col("event") == 1
    data = data.cache()
    beta, previous = np.zeros(p), None
    for _ in range(max_iter):
        score = sum((float(b) * c for b, c in zip(beta, x, strict=True)), F.lit(0.0))
        weight = F.exp(score)
        products = [F.lit(1.0), *x, *(x[i] * x[j] for i, j in pairs)]
        sums = [F.sum(weight * c) for c in products] + [F.sum(F.when(event, weight * c).otherwise(0.0)) for c in products]
        sums += [F.sum(F.when(event, c).otherwise(0.0)) for c in (F.lit(1.0), score, *x)]
        found = data.groupBy("time").agg(F.array(*sums).alias("sums")).toPandas().sort_values("time")
        table = np.stack(found["sums"].to_numpy()) if len(found) else np.zeros((0, 2 * len(products) + 2 + p))
        at_risk = table[::-1, : len(products)].cumsum(axis=0)[::-1]
        tied, own = table[:, len(products) : 2 * len(products)], table[:, 2 * len(products) :]
        loglik, information = own[:, 1].sum(), np.zeros((p, p))
        hazard, scores = np.zeros(len(table)), np.zeros((len(table), p))
        for t in np.flatnonzero(own[:, 0]):
            d, s, e = int(own[t, 0]), at_risk[t], tied[t]
            t0, t1, q0, q1, q2 = tie_sums(s[0], e[0], d)
            s1, e1 = s[1 : p + 1], e[1 : p + 1]
            second = np.zeros((p, p))
            for (i, j), value in zip(pairs, s[p + 1 :] * t0 - e[p + 1 :] * t1, strict=True):
                second[i, j] = second[j, i] = value
            hazard[t], scores[t] = t0, own[t, 2:] - s1 * t0 + e1 * t1
            information += second - np.outer(s1, s1) * q0 + (np.outer(s1, e1) + np.outer(e1, s1)) * q1 - np.outer(e1, e1) * q2
            loglik -= tie_logs(s[0], e[0], d)
        if previous is not None and abs(loglik - previous) <= tol * max(abs(loglik), 1e-300):
            data.unpersist()
            return HazardFit(beta, np.linalg.inv(information), float(loglik), found["time"].to_numpy(), hazard, own[:, 0], scores)
        previous = loglik
        beta = beta + np.linalg.solve(information, scores.sum(axis=0))
    raise ConvergenceError(f"the hazard model did not converge in {max_iter} steps")


def tie_logs(risk: float, tied: float, d: int) -> float:
    """Sum of the logarithms of the ties' risk sets."""
    if d <= 1000:
        return float(np.log(risk - np.arange(d) / d * tied).sum())
    a = max(risk / tied, 1.0) * d
    return d * math.log(tied / d) + math.lgamma(a + 1) - math.lgamma(a - d + 1)
