"""Subscriber lifetimes: life tables, Kaplan-Meier curves, log-rank, Cox and Weibull models.

Time is tenure in months and the event is churn. Subjects are reduced to
counts per (stratum, tenure) before any window runs. The regression models
fit by Newton's method where every iteration is one Spark aggregate of the
score and information terms; only a few dozen numbers reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import distributions as dist
from bizlens.operators.hazards import ConvergenceError, fit_hazards
from bizlens.operators.survival import kaplan_meier, life_table
from bizlens.plans.churn import load_subscribers


def lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    subs = load_subscribers(spark, data_dir)
    return subs.withColumn("time", F.col("tenure")).withColumn("event", (F.col("churn") == "Yes").cast("int"))


def subscriber_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-risk, churned and censored subscribers at each tenure."""
    t = life_table(lifetimes(spark, data_dir), [], "time", "event")
    return t.select(
        F.col("time").alias("tenure"), "n_risk", "n_event", "n_censor", (F.col("n_event") / F.col("n_risk")).alias("hazard")
    ).withColumnsRenamed({"n_risk": "n_at_risk", "n_event": "n_events", "n_censor": "n_censored"})


def km_curves(df: DataFrame, strata: list[str]) -> DataFrame:
    return kaplan_meier(life_table(df, strata, "time", "event"), strata, "time")


def subscriber_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier retention by contract with Greenwood log-scale 95% intervals."""
    km = km_curves(lifetimes(spark, data_dir), ["contract"])
    v = F.col("gw")
    ok = (F.col("survival") > 0) & v.isNotNull()
    return km.select(
        "contract", F.col("time").alias("tenure"), "n_risk", "n_event", "n_censor", "survival",
        (F.col("survival") * F.sqrt(v)).alias("std_err"),
        F.when(ok, F.col("survival") * F.exp(-1.96 * F.sqrt(v))).alias("lower"),
        F.when(ok, F.least(F.lit(1.0), F.col("survival") * F.exp(1.96 * F.sqrt(v)))).alias("upper"),
        (1 - F.col("survival")).alias("churn_curve"),
    )


def step_values(km: DataFrame, strata: list[str], times: list[int]) -> DataFrame:
    """Survival and cumulative hazard at given times (step function; 1 and 0 before the first time)."""
    grid = km.select(*strata).distinct().withColumn("at", F.explode(F.array(*[F.lit(t) for t in times])))
    pairs = grid.join(km, strata).where(F.col("time") <= F.col("at"))
    picked = pairs.groupBy(*strata, "at").agg(
        F.max_by("survival", "time").alias("survival"), F.max_by("cumhaz", "time").alias("cumulative_hazard")
    )
    return grid.join(picked, [*strata, "at"], "left").select(
        *strata, F.col("at").alias("time"), F.coalesce("survival", F.lit(1.0)).alias("survival"),
        F.coalesce("cumulative_hazard", F.lit(0.0)).alias("cumulative_hazard"),
    )


def survival_at_times(spark: SparkSession, data_dir: str, times=(12, 24, 36, 48, 60, 72)) -> DataFrame:
    """Retention, cumulative hazard and median lifetime per contract type at fixed tenures."""
    km = km_curves(lifetimes(spark, data_dir), ["contract"]).cache()
    med = km.where(F.col("survival") <= 0.5).groupBy("contract").agg(F.min("time").cast("int").alias("median_time"))
    return step_values(km, ["contract"], list(times)).join(med, "contract", "left").select(
        "contract", F.col("time").cast("int").alias("time"), "survival", "cumulative_hazard", "median_time"
    )


def conditional_survival(
    spark: SparkSession, data_dir: str, pairs=((6, 12), (12, 24), (12, 36), (24, 48), (36, 72))
) -> DataFrame:
    """Probability of staying to t2 months given a stay of t1 months, per contract type."""
    km = km_curves(lifetimes(spark, data_dir), ["contract"])
    times = sorted({t for p in pairs for t in p})
    s = step_values(km, ["contract"], times).cache()
    want = s.sparkSession.createDataFrame([(int(a), int(b)) for a, b in pairs], "t1 int, t2 int")
    j = (
        want.crossJoin(s.select("contract").distinct())
        .join(s.select("contract", F.col("time").alias("t1"), F.col("survival").alias("s1")), ["contract", "t1"])
        .join(s.select("contract", F.col("time").alias("t2"), F.col("survival").alias("s2")), ["contract", "t2"])
    )
    return j.select("contract", "t1", "t2", F.when(F.col("s1") > 0, F.col("s2") / F.col("s1")).alias("conditional_survival"))


def landmark_survival(spark: SparkSession, data_dir: str, landmark: int = 12) -> DataFrame:
    """Kaplan-Meier by contract for subscribers still active at the landmark, clock restarted."""
    df = lifetimes(spark, data_dir).where(F.col("time") >= landmark).withColumn("time", F.col("time") - landmark)
    km = km_curves(df, ["contract"])
    return km.select("contract", F.col("time").cast("int").alias("time"), "n_risk", "n_event", "survival")


def logrank(table, group_col: str):
    """Log-rank chi-square from a per-(group, time) life table held as a pandas frame."""
    groups = sorted(table[group_col].unique())
    k = len(groups)
    times = sorted(table.loc[table.n_event > 0, "time"].unique())
    obs = {g: int(table.loc[table[group_col] == g, "n_event"].sum()) for g in groups}
    exp = dict.fromkeys(groups, 0.0)
    u = np.zeros(k)
    v = np.zeros((k, k))
    by = {g: table[table[group_col] == g].set_index("time") for g in groups}
    for t in times:
        n_g = np.array([float(by[g]["n_risk"].get(t, 0.0)) if t in by[g].index else _at_risk(by[g], t) for g in groups])
        d_g = np.array([float(by[g]["n_event"].get(t, 0.0)) if t in by[g].index else 0.0 for g in groups])
        n, d = n_g.sum(), d_g.sum()
        e = d * n_g / n
        for i, g in enumerate(groups):
            exp[g] += e[i]
        u += d_g - e
        if n > 1:
            f = d * (n - d) / (n - 1)
            p = n_g / n
            v += f * (np.diag(p) - np.outer(p, p))
    stat = float(u[:-1] @ np.linalg.solve(v[:-1, :-1], u[:-1])) if k > 1 else 0.0
    return groups, obs, exp, stat, k - 1


def _at_risk(g, t):
    later = g[g.index >= t]
    return float(later["n_event"].sum() + later["n_censor"].sum())


def churn_logrank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank test across contract types with observed and expected churn per type."""
    life = lifetimes(spark, data_dir)
    table = life.groupBy("contract", "time").agg(
        F.sum("event").alias("n_event"), F.sum(1 - F.col("event")).alias("n_censor")
    ).toPandas()
    later = table.sort_values("time", ascending=False)
    later["n_risk"] = later.groupby("contract")[["n_event", "n_censor"]].cumsum().sum(axis=1)
    groups, obs, exp, stat, df = logrank(later, "contract")
    sizes = {r["contract"]: r["n"] for r in life.groupBy("contract").agg(F.count(F.lit(1)).alias("n")).collect()}
    p = dist.chi2_sf(stat, df)
    rows = [(g, int(sizes[g]), obs[g], float(exp[g]), stat, int(df), p) for g in groups]
    return spark.createDataFrame(rows, "contract string, n bigint, observed bigint, expected double, chi_square double, df int, p_value double")


def cox_terms() -> dict:
    """Covariate name -> column expression for the subscriber lifetime models."""
    return {
    "contract=One year": (F.col("contract") == "One year").cast("double"),
    "contract=Two year": (F.col("contract") == "Two year").cast("double"),
    "internet_service=Fiber optic": (F.col("internet_service") == "Fiber optic").cast("double"),
    "internet_service=No": (F.col("internet_service") == "No").cast("double"),
    "monthly_charges": F.col("monthly_charges").cast("double"),
    "senior_citizen": F.col("senior_citizen").cast("double"),
    }


def cox_efron(data: DataFrame, names: list[str]) -> tuple[np.ndarray, np.ndarray, float]:
    """Coefficients, standard errors and log-likelihood; see ``fit_hazards`` for ``data``."""
    fit = fit_hazards(data, len(names))
    return fit.coef, np.sqrt(np.diag(fit.cov)), fit.loglik


def churn_cox_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proportional-hazards model of churn with Efron ties; hazard ratios and Wald tests."""
    life = lifetimes(spark, data_dir)
    terms = cox_terms()
    names = list(terms)
    data = life.select("time", "event", *[e.alias(f"x{i}") for i, e in enumerate(terms.values())])
    means = data.agg(*[F.avg(f"x{i}").alias(f"x{i}") for i in range(len(names))]).first()
    centred = data.select("time", "event", *[(F.col(f"x{i}") - float(means[f"x{i}"])).alias(f"x{i}") for i in range(len(names))])
    beta, se, _ = cox_efron(centred, names)
    rows = []
    for n, b, s in zip(names, beta, se):
        z = b / s
        rows.append((n, float(b), math.exp(b), float(s), float(z), 2 * dist.norm_sf(abs(z))))
    return spark.createDataFrame(rows, "term string, coef double, hazard_ratio double, se double, z double, p_value double")


def weibull_aft(data: DataFrame, p: int, max_iter: int = 60, tol: float = 1e-10):
    """Weibull accelerated-failure-time MLE (log time = x'b + sigma W).

    Damped Newton with step halving on covariates scaled to unit spread;
    estimates and standard errors are returned on the original scale.

    ``data`` has ``y`` (log time), ``event`` and covariates ``x0..x{p-1}`` (x0 = 1).
    Returns (estimates with log sigma last, standard errors).
    """
    sds = data.agg(*[F.stddev_pop(f"x{i}").alias(f"x{i}") for i in range(p)]).first()
    scale = np.array([float(sds[f"x{i}"]) if sds[f"x{i}"] else 1.0 for i in range(p)])
    scale[scale == 0] = 1.0
    scale[0] = 1.0
    data = data.select("y", "event", *[(F.col(f"x{i}") / float(scale[i])).alias(f"x{i}") for i in range(p)]).cache()
    xs = [F.col(f"x{i}") for i in range(p)]
    mean_y = data.agg(F.avg("y")).first()[0]
    params = np.zeros(p + 1)
    params[0] = mean_y
    back = np.concatenate([1.0 / scale, [1.0]])

    def terms(par):
        b, theta = par[:p], par[p]
        sigma = math.exp(theta)
        eta = sum((F.lit(float(b[i])) * xs[i] for i in range(p)), F.lit(0.0))
        z = (F.col("y") - eta) / sigma
        ez = F.exp(z)
        d = F.col("event").cast("double")
        aggs = [F.sum(d * (z - theta) - ez).alias("ll")]
        aggs += [F.sum(xs[i] * (ez - d) / sigma).alias(f"g{i}") for i in range(p)]
        aggs += [F.sum(-d - z * (d - ez)).alias("gt")]
        aggs += [F.sum(-xs[i] * xs[j] * ez / sigma**2).alias(f"h{i}_{j}") for i in range(p) for j in range(i, p)]
        aggs += [F.sum(xs[i] / sigma * (d - z * ez - ez)).alias(f"ht{i}") for i in range(p)]
        aggs += [F.sum(z * d - z * ez - z * z * ez).alias("htt")]
        r = data.agg(*aggs).first()
        g = np.array([r[f"g{i}"] for i in range(p)] + [r["gt"]])
        h = np.zeros((p + 1, p + 1))
        for i in range(p):
            for j in range(i, p):
                h[i, j] = h[j, i] = r[f"h{i}_{j}"]
            h[i, p] = h[p, i] = r[f"ht{i}"]
        h[p, p] = r["htt"]
        return r["ll"], g, h

    ll, g, h = terms(params)
    for _ in range(max_iter):
        lam = 0.0
        while True:
            damped = -h + lam * np.eye(p + 1)
            try:
                np.linalg.cholesky(damped)
                break
            except np.linalg.LinAlgError:
                lam = lam * 10 if lam else 1e-6 * max(1.0, float(np.abs(h).max()))
        direction = np.linalg.solve(damped, g)
        t = 1.0
        for _ in range(30):
            cand = params + t * direction
            ll2, g2, h2 = terms(cand)
            if np.isfinite(ll2) and ll2 >= ll - 1e-12:
                break
            t /= 2
        else:
            raise ConvergenceError("Weibull fit found no ascent step")
        moved = float(np.abs(cand - params).max())
        gained = abs(ll2 - ll)
        params, ll, g, h = cand, ll2, g2, h2
        if gained <= tol * max(1.0, abs(ll)) or moved < 1e-10:
            cov = np.linalg.inv(-h)
            return params * back, np.sqrt(np.diag(cov)) * back
    raise ConvergenceError("Weibull fit did not converge")


def churn_weibull_aft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weibull AFT model of tenure plus one on contract, internet service and monthly charges."""
    life = lifetimes(spark, data_dir)
    terms = {"(Intercept)": F.lit(1.0)}
    terms.update({k: v for k, v in cox_terms().items() if k != "senior_citizen"})
    data = life.select(
        F.log(F.col("time") + 1).alias("y"), "event", *[e.alias(f"x{i}") for i, e in enumerate(terms.values())]
    )
    est, se = weibull_aft(data, len(terms))
    names = list(terms) + ["log_scale"]
    return spark.createDataFrame(
        [(n, float(e), float(s)) for n, e, s in zip(names, est, se)], "term string, estimate double, se double"
    )


KM_SQL = """
WITH s AS (SELECT DISTINCT * FROM subscribers),
c AS (SELECT contract, tenure, sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS d,
             sum(CASE WHEN churn = 'Yes' THEN 0 ELSE 1 END) AS c FROM s GROUP BY ALL),
r AS (SELECT *, sum(d + c) OVER (PARTITION BY contract ORDER BY tenure DESC) AS n FROM c),
k AS (SELECT *, exp(sum(ln(CASE WHEN d < n THEN 1 - d / n END)) OVER w) AS s_pos,
             max(CASE WHEN d = n THEN 1 ELSE 0 END) OVER w AS hit_zero,
             sum(CASE WHEN n > d THEN d / (n * (n - d)) ELSE 0 END) OVER w AS v
      FROM r WINDOW w AS (PARTITION BY contract ORDER BY tenure ROWS UNBOUNDED PRECEDING))
SELECT contract, tenure, n AS n_risk, d AS n_event, c AS n_censor,
       CASE WHEN hit_zero = 1 THEN 0.0 ELSE s_pos END AS survival,
       CASE WHEN hit_zero = 1 THEN 0.0 ELSE s_pos END * sqrt(CASE WHEN hit_zero = 0 THEN v END) AS std_err,
       CASE WHEN hit_zero = 0 THEN s_pos * exp(-1.96 * sqrt(v)) END AS lower,
       CASE WHEN hit_zero = 0 THEN least(1, s_pos * exp(1.96 * sqrt(v))) END AS upper,
       1 - CASE WHEN hit_zero = 1 THEN 0.0 ELSE s_pos END AS churn_curve
FROM k
"""

EVENT_TABLE_SQL = """
WITH s AS (SELECT DISTINCT * FROM subscribers),
c AS (SELECT tenure, CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS n_events,
             CAST(sum(CASE WHEN churn = 'Yes' THEN 0 ELSE 1 END) AS BIGINT) AS n_censored FROM s GROUP BY tenure)
SELECT tenure, CAST(sum(n_events + n_censored) OVER (ORDER BY tenure DESC) AS BIGINT) AS n_at_risk, n_events, n_censored,
       n_events / sum(n_events + n_censored) OVER (ORDER BY tenure DESC) AS hazard
FROM c
"""
