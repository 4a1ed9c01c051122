"""Gray's test: does the cumulative incidence of a loan's end by one cause differ between loan purposes?

Loans are counted per purpose, age and cause; the test runs on those few counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import distributions as dist
from bizlens.plans.loans import CAUSES, loan_outcomes


def gray_test(leaving: np.ndarray, events: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, float | None]:
    """Expected events per group, and the chi-square statistic of the K-sample test with equal weights.

    All arguments are distinct times x groups: loans whose follow-up ends at a time,
    events of the cause among them, and events of other causes. The variance adds up, over
    time, the squared influence of every event on the scores: through the risk sets of its
    own time and, later on, through the estimated curves.
    """
    groups = leaving.shape[1]
    at_risk = leaving[::-1].cumsum(axis=0)[::-1].astype(float)
    score, expected, carried = np.zeros(groups), np.zeros(groups), np.zeros((groups, groups))
    variance, cross, own = np.zeros((groups, groups)), np.zeros((groups, groups)), np.zeros(groups)
    alive, incidence, pooled = np.ones(groups), np.zeros(groups), 0.0
    for n, d, o in zip(at_risk, events, others, strict=True):
        total = d.sum()
        if not total + o.sum():
            continue
        here = n > 0
        size = np.where(here, n, 1.0)
        weight = np.where(here, n / np.where(alive > 0, alive, 1.0), 0.0)
        share = weight * (1 - incidence)
        expected += total * share / share.sum()
        score += d - total * share / share.sum()
        influence = np.diag(weight) - np.outer(weight, weight) / weight.sum()
        carried += influence * total / (weight.sum() * (1 - pooled))
        after, pooled_after = np.where(here, alive * (n - d - o) / size, alive), pooled + total / weight.sum()
        left = np.where(after > 0, (1 - pooled_after) / np.where(after > 0, after, 1.0), 0.0)
        if total:
            ties = 1 - (total - 1) / (weight.sum() * alive - 1) if total > 1 else 1.0
            spread = np.where(here, ties * alive * total / (weight.sum() * size), 0.0)
            pull, back = influence - (1 - left) * carried, 1 - left
            variance += (pull * spread) @ pull.T
            cross += pull * back * spread
            own += back**2 * spread
        if o.sum():
            ties = 1 - np.where(o > 1, (o - 1) / np.maximum(n - 1, 1), 0.0)
            spread = np.where(here & (after > 0), ties * alive**2 * o / size**2, 0.0)
            pull = left * carried
            variance += (pull * spread) @ pull.T
            cross -= pull * left * spread
            own += left**2 * spread
        incidence = incidence + np.where(here, alive * d / size, 0.0)
        alive, pooled = after, pooled_after
    variance += (carried * own) @ carried.T + carried @ cross.T + cross @ carried.T
    if groups < 2 or not events.sum():
        return expected, None
    return expected, float(score[:-1] @ np.linalg.lstsq(variance[:-1, :-1], score[:-1], rcond=None)[0])


def incidence_tests(outcomes: DataFrame) -> list[tuple]:
    """One row per cause and group; ``outcomes`` holds time, cause and loan_purpose."""
    counts = outcomes.groupBy("loan_purpose", "time").agg(F.count("*").alias("n"), *[F.count_if(F.col("cause") == c).alias(c) for c in CAUSES])
    table = counts.toPandas().pivot(index="time", columns="loan_purpose").fillna(0).sort_index()
    if table.empty:
        return []
    leaving, purposes = table["n"].to_numpy(), table["n"].columns
    every = sum(table[c].to_numpy() for c in CAUSES)
    rows = []
    for cause in CAUSES:
        events = table[cause].to_numpy()
        expected, statistic = gray_test(leaving, events, every - events)
        test = (None, None, None) if statistic is None else (statistic, len(purposes) - 1, dist.chi2_sf(statistic, len(purposes) - 1))
        rows += [(cause, p, int(leaving[:, i].sum()), int(events[:, i].sum()), float(expected[i]), *test) for i, p in enumerate(purposes)]
    return rows


def loan_incidence_gray_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and expected ends of loans per cause and purpose, with Gray's test per cause."""
    rows = incidence_tests(loan_outcomes(spark, data_dir))
    return spark.createDataFrame(rows, "cause string, loan_purpose string, n bigint, observed bigint, expected double, chi_square double, df int, p_value double")
