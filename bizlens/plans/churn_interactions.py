"""Screening pairs of subscriber attributes for interactions that improve churn prediction.

All models see only how many customers churned per combination of two levels, so one
aggregate over all pairs and folds prepares every fit, and a task fits one pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import distributions as dist
from bizlens.plans.churn import attribute_levels, fold_frame, load_subscribers
from bizlens.session import ship_package

SCHEMA = "feature_a string, feature_b string, auc_main double, auc_interaction double, improvement double, p_value double"


def main_effects(churned: np.ndarray, total: np.ndarray, steps: int = 100) -> np.ndarray:
    """Fitted churn rate per cell of a two-way table, from a logistic model of rows and columns only.

    Newton steps, halved while they lower the likelihood. Where a level has no churn at
    all its coefficient grows without end, but the fitted rates settle.
    """
    rows, cols = (i.ravel() for i in np.indices(total.shape))
    x = np.column_stack([rows[:, None] == np.arange(total.shape[0]), cols[:, None] == np.arange(total.shape[1])]).astype(float)
    y, n = churned.ravel().astype(float), total.ravel().astype(float)

    def likelihood(b: np.ndarray) -> float:
        eta = x @ b
        return float(y @ eta - n @ np.logaddexp(0, eta))

    beta = np.zeros(x.shape[1])
    rate, value = np.full(len(n), 0.5), likelihood(beta)
    for _ in range(steps):
        weights = n * rate * (1 - rate)
        step = np.linalg.lstsq((x.T * weights) @ x, x.T @ (y - n * rate), rcond=1e-13)[0]
        while (gained := likelihood(beta + step)) < value - 1e-9 * abs(value) and np.abs(step).max() > 1e-12:
            step = step / 2
        beta, value = beta + step, gained
        new = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        moved, rate = np.abs(new - rate).max(), new
        if moved < 1e-10:
            break
    return rate.reshape(total.shape)


def auc(score: np.ndarray, churned: np.ndarray, total: np.ndarray) -> float:
    """ROC AUC of counted cells, ties counting half."""
    order = np.argsort(score, kind="stable")
    groups = np.unique(score[order], return_inverse=True)[1]
    pos = np.bincount(groups, churned[order])
    neg = np.bincount(groups, (total - churned)[order])
    pairs = pos.sum() * neg.sum()
    return float(pos @ (np.cumsum(neg) - neg / 2) / pairs) if pairs else float("nan")


def fold_aucs(cells: pd.DataFrame, fold: int) -> tuple[float, float]:
    """AUC on one fold of the main-effects and the interaction model fitted on the others."""
    shape = (cells["a"].max() + 1, cells["b"].max() + 1)

    def table(part: pd.DataFrame, column: str) -> np.ndarray:
        return np.bincount(part["a"] * shape[1] + part["b"], part[column], shape[0] * shape[1]).reshape(shape)

    rest, held = cells[cells["fold"] != fold], cells[cells["fold"] == fold]
    n, churned = table(rest, "n"), table(rest, "churned")
    a, b = n.sum(axis=1) > 0, n.sum(axis=0) > 0
    main = np.full(shape, churned.sum() / n.sum())
    main[np.ix_(a, b)] = main_effects(churned[np.ix_(a, b)], n[np.ix_(a, b)])
    both = np.where(n > 0, churned / np.maximum(n, 1), main)
    return tuple(auc(np.round(m, 6).ravel(), table(held, "churned").ravel(), table(held, "n").ravel()) for m in (main, both))


def screen_pair(cells: pd.DataFrame) -> pd.DataFrame:
    """One pair's mean AUCs and the test of their difference over the folds."""
    cells = cells.assign(a=cells["level_a"].factorize()[0], b=cells["level_b"].factorize()[0])
    main, both = np.array([fold_aucs(cells, fold) for fold in sorted(cells["fold"].unique())]).T
    gain = both - main
    spread = gain.std(ddof=1) if len(gain) > 1 else 0.0
    p = dist.t_sf(gain.mean() / (spread / np.sqrt(len(gain))), len(gain) - 1) if np.ptp(gain) > 1e-12 else None
    names = cells[["feature_a", "feature_b"]].iloc[0]
    return pd.DataFrame([(*names, main.mean(), both.mean(), both.mean() - main.mean(), p)], columns=[c.split()[0] for c in SCHEMA.split(", ")])


def interaction_screen(subs: DataFrame) -> DataFrame:
    """Cross-validated gain of an interaction over both main effects, for every two attributes.

    ``subs`` needs fold and the subscriber columns.
    """
    ship_package(subs.sparkSession)
    subs = subs.cache()
    levels = attribute_levels(subs).groupBy("customer_id", "y").agg(F.sort_array(F.collect_list(F.struct("feature", "level"))).alias("l"))
    levels = levels.join(subs.select("customer_id", "fold"), "customer_id")
    pairs = F.flatten(F.transform("l", lambda p, i: F.transform(F.slice("l", i + 2, F.size("l")), lambda q: F.struct(
        p["feature"].alias("feature_a"), q["feature"].alias("feature_b"), p["level"].alias("level_a"), q["level"].alias("level_b")))))
    cells = levels.select("fold", "y", F.inline(pairs)).groupBy("feature_a", "feature_b", "level_a", "level_b", "fold")
    cells = cells.agg(F.count("*").alias("n"), F.sum("y").alias("churned"))
    return cells.groupBy("feature_a", "feature_b").applyInPandas(screen_pair, SCHEMA)


def churn_interaction_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of subscriber attributes with what their interaction adds to churn prediction."""
    return interaction_screen(fold_frame(load_subscribers(spark, data_dir)))
