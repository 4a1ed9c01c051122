"""Competing-risk regression of loan default (Fine-Gray subdistribution hazards).

Loans failing from a competing cause (prepayment, repurchase) stay in the
risk sets after their failure with inverse-probability-of-censoring
weights G(t-) / G(T-), G being the Kaplan-Meier curve of censoring. Each
Newton step is one Spark aggregate per distinct loan age (bounded by the
loan term, not by the number of loans); the robust sandwich variance sums
per-loan score residuals computed in Arrow batches.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import distributions as dist
from bizlens.plans.churn_survival import ConvergenceError
from bizlens.plans.loans import loan_outcomes
from bizlens.session import ship_package
from bizlens.sources import read_table

COVARIATES = ["credit_score", "dti", "orig_ltv"]


def _per_time(data: DataFrame, beta: np.ndarray, p: int) -> pd.DataFrame:
    eta = sum((F.lit(float(beta[i])) * F.col(f"x{i}") for i in range(p)), F.lit(0.0))
    w = F.exp(eta)
    comp = F.col("kind") == 2
    ev = F.col("kind") == 1
    aggs = [F.sum(w).alias("a0"), F.sum(F.when(comp, w).otherwise(0.0)).alias("c0"), F.count_if(ev).alias("d"),
            F.count_if(F.col("kind") == 0).alias("cens"), F.count(F.lit(1)).alias("n_at")]
    aggs += [F.sum(w * F.col(f"x{i}")).alias(f"a1_{i}") for i in range(p)]
    aggs += [F.sum(F.when(comp, w * F.col(f"x{i}")).otherwise(0.0)).alias(f"c1_{i}") for i in range(p)]
    aggs += [F.sum(F.when(ev, F.col(f"x{i}")).otherwise(0.0)).alias(f"sx_{i}") for i in range(p)]
    aggs += [F.sum(w * F.col(f"x{i}") * F.col(f"x{j}")).alias(f"a2_{i}_{j}") for i in range(p) for j in range(p)]
    aggs += [F.sum(F.when(comp, w * F.col(f"x{i}") * F.col(f"x{j}")).otherwise(0.0)).alias(f"c2_{i}_{j}") for i in range(p) for j in range(p)]
    return data.groupBy("time").agg(*aggs).toPandas().sort_values("time").reset_index(drop=True)


def _censoring_km(t: pd.DataFrame) -> np.ndarray:
    """G(t-) at each distinct time (Kaplan-Meier of censoring, competing failures not censored)."""
    at_risk = t["n_at"][::-1].cumsum()[::-1].to_numpy(float)
    factor = 1 - t["cens"].to_numpy(float) / at_risk
    g_after = np.cumprod(factor)
    return np.concatenate([[1.0], g_after[:-1]])


def _fit_terms(t: pd.DataFrame, p: int, g_minus: np.ndarray):
    n = len(t)
    a0 = t["a0"].to_numpy(float)
    c0 = t["c0"].to_numpy(float)
    a1 = t[[f"a1_{i}" for i in range(p)]].to_numpy(float)
    c1 = t[[f"c1_{i}" for i in range(p)]].to_numpy(float)
    a2 = t[[f"a2_{i}_{j}" for i in range(p) for j in range(p)]].to_numpy(float).reshape(n, p, p)
    c2 = t[[f"c2_{i}_{j}" for i in range(p) for j in range(p)]].to_numpy(float).reshape(n, p, p)
    r0, r1, r2 = a0[::-1].cumsum()[::-1], a1[::-1].cumsum(axis=0)[::-1], a2[::-1].cumsum(axis=0)[::-1]
    inv_g = 1.0 / g_minus
    # Competing failures strictly before t, weighted by G(t-) / G(T-).
    w0 = np.concatenate([[0.0], np.cumsum(c0 * inv_g)[:-1]])
    w1 = np.vstack([np.zeros((1, p)), np.cumsum(c1 * inv_g[:, None], axis=0)[:-1]])
    w2 = np.concatenate([np.zeros((1, p, p)), np.cumsum(c2 * inv_g[:, None, None], axis=0)[:-1]])
    s0 = r0 + g_minus * w0
    s1 = r1 + g_minus[:, None] * w1
    s2 = r2 + g_minus[:, None, None] * w2
    d = t["d"].to_numpy(float)
    sx = t[[f"sx_{i}" for i in range(p)]].to_numpy(float)
    ev = d > 0
    xbar = s1[ev] / s0[ev, None]
    grad = sx[ev].sum(axis=0) - (d[ev, None] * xbar).sum(axis=0)
    info = (d[ev, None, None] * (s2[ev] / s0[ev, None, None] - xbar[:, :, None] * xbar[:, None, :])).sum(axis=0)
    return grad, info, s0, xbar, ev


def fine_gray(data: DataFrame, p: int, max_iter: int = 50, tol: float = 1e-9):
    """Coefficients and robust standard errors; ``data`` has time, kind (1 event, 2 competing, 0 censored), x0.."""
    data = data.cache()
    beta = np.zeros(p)
    for _ in range(max_iter):
        t = _per_time(data, beta, p)
        if t["d"].sum() == 0:
            return np.full(p, np.nan), np.full(p, np.nan)
        g_minus = _censoring_km(t)
        grad, info, s0, xbar, ev = _fit_terms(t, p, g_minus)
        try:
            step = np.linalg.solve(info, grad)
        except np.linalg.LinAlgError as exc:
            raise ConvergenceError("Fine-Gray information matrix is singular") from exc
        beta = beta + step
        if np.abs(step).max() < tol * max(1.0, np.abs(beta).max()):
            break
    else:
        raise ConvergenceError("Fine-Gray fit did not converge")
    t = _per_time(data, beta, p)
    g_minus = _censoring_km(t)
    grad, info, s0, xbar, ev = _fit_terms(t, p, g_minus)
    times = t["time"].to_numpy(float)
    ev_times, ev_d, ev_s0, ev_g = times[ev], t["d"].to_numpy(float)[ev], s0[ev], g_minus[ev]
    g_at = dict(zip(times, g_minus))
    b = beta.copy()
    ship_package(data.sparkSession)

    def residuals(batches):
        for pdf in batches:
            x = pdf[[f"x{i}" for i in range(p)]].to_numpy(float)
            T = pdf["time"].to_numpy(float)
            kind = pdf["kind"].to_numpy()
            r = np.exp(x @ b)
            out = np.zeros((len(pdf), p))
            for k, tk in enumerate(ev_times):
                in_risk = T >= tk
                comp_before = (kind == 2) & (T < tk)
                w = np.where(in_risk, 1.0, 0.0)
                if comp_before.any():
                    gt = np.array([g_at.get(v, 1.0) for v in T[comp_before]])
                    w[comp_before] = ev_g[k] / gt
                out -= (w * r * ev_d[k] / ev_s0[k])[:, None] * (x - xbar[k])
            own = (kind == 1)
            idx = np.searchsorted(ev_times, T[own])
            out[own] += x[own] - xbar[idx]
            yield pd.DataFrame({f"e{i}": out[:, i] for i in range(p)})

    res = data.mapInPandas(residuals, ", ".join(f"e{i} double" for i in range(p)))
    outer = res.agg(*[F.sum(F.col(f"e{i}") * F.col(f"e{j}")).alias(f"b{i}_{j}") for i in range(p) for j in range(p)]).first()
    meat = np.array([[outer[f"b{i}_{j}"] for j in range(p)] for i in range(p)])
    bread = np.linalg.inv(info)
    cov = bread @ meat @ bread
    return beta, np.sqrt(np.diag(cov))


def loan_fine_gray_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-Gray model of default with prepayment and other exits competing, on score, DTI and LTV."""
    out = loan_outcomes(spark, data_dir)
    loans = read_table(spark, data_dir, "loans").select("loan_id", *[F.col(c).cast("double").alias(c) for c in COVARIATES])
    j = out.join(loans, "loan_id").dropna(subset=COVARIATES)
    means = j.agg(*[F.avg(c).alias(c) for c in COVARIATES]).first()
    kind = F.when(F.col("cause") == "default", 1).when(F.col("cause").isNotNull(), 2).otherwise(0)
    data = j.select(F.col("time").cast("double").alias("time"), kind.alias("kind"),
                    *[(F.col(c) - float(means[c])).alias(f"x{i}") for i, c in enumerate(COVARIATES)])
    beta, se = fine_gray(data, len(COVARIATES))
    rows = []
    for name, b, s in zip(COVARIATES, beta, se):
        if not np.isfinite(b):
            rows.append((name, None, None, None, None))
            continue
        z = b / s if s > 0 else float("nan")
        rows.append((name, float(b), math.exp(b), float(s), 2 * dist.norm_sf(abs(z)) if s > 0 else None))
    return spark.createDataFrame(rows, "term string, coef double, sdhr double, se double, p_value double")
