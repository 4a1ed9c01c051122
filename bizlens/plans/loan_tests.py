"""Which loan groups differ, and which numbers go with default."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import distributions as dist
from bizlens.operators.ordering import running_totals
from bizlens.plans.loans import delinquency_labels
from bizlens.plans.models import LOAN_NUMERIC
from bizlens.sources import read_table


def pairwise_rank_sums(df: DataFrame, group: str, x: str) -> DataFrame:
    """For every two groups: sizes n_a and n_b, rank-sum statistic ``w`` of the first, and ``ties``.

    ``w`` counts the pairs of rows in which the first group's value is larger, ties as
    half; ``ties`` sums t^3 - t over values held by t rows. Rows are counted per value
    first, and one running sum over all pairs and values replaces a ranking per pair.
    """
    counts = df.groupBy(group, x).agg(F.count("*").alias("n"))
    names = F.broadcast(counts.select(F.col(group).alias("other")).distinct())
    sided = counts.join(names, F.col(group) != F.col("other"))
    first = F.col(group) < F.col("other")
    pairs = sided.groupBy(F.least(group, "other").alias("group_a"), F.greatest(group, "other").alias("group_b"), F.col(x).alias("value")).agg(
        F.sum(F.when(first, F.col("n")).otherwise(0)).alias("a"), F.sum(F.when(first, 0).otherwise(F.col("n"))).alias("b")
    )
    summed = running_totals(pairs, ["group_a", "group_b", "value"], {"upto": "b"})
    a, b, t = F.col("a").cast("double"), F.col("b").cast("double"), (F.col("a") + F.col("b")).cast("double")
    before = F.min(F.col("upto") - F.col("b"))
    return summed.groupBy("group_a", "group_b").agg(
        F.sum("a").alias("n_a"), F.sum("b").alias("n_b"), F.sum(t * t * t - t).alias("ties"),
        (F.sum(a * (F.col("upto") - b / 2)) - before * F.sum(a)).alias("w"),
    )


def rank_sum_p(n_a: int, n_b: int, w: float, ties: float) -> float | None:
    """Two-sided normal approximation with corrections for ties and continuity; null if all values are equal."""
    n = n_a + n_b
    variance = n_a * n_b / 12 * (n + 1 - ties / (n * (n - 1)))
    if variance <= 1e-9 * n:
        return None
    off = w - n_a * n_b / 2
    return min(1.0, 2 * dist.norm_sf(max(abs(off) - 0.5, 0.0) / math.sqrt(variance)))


def group_tests(df: DataFrame, group: str, x: str, level: float = 0.95) -> list[tuple]:
    """Tukey's honest differences of means and rank-sum tests for every two groups."""
    known = df.where(F.col(group).isNotNull() & F.col(x).isNotNull())
    moments = {r[0]: r for r in known.groupBy(group).agg(F.count("*").alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("var")).collect()}
    k, rest = len(moments), sum(r["n"] for r in moments.values()) - len(moments)
    error = math.sqrt(sum(r["n"] * r["var"] for r in moments.values()) / rest) if rest else 0.0
    quantile = dist.studentized_range_ppf(level, k, rest) if error and k > 1 else None
    rows = []
    for pair in pairwise_rank_sums(known, group, x).collect():
        a, b = moments[pair["group_a"]], moments[pair["group_b"]]
        diff, low, high, p = a["mean"] - b["mean"], None, None, None
        if error:
            e = error * math.sqrt((1 / a["n"] + 1 / b["n"]) / 2)
            low, high, p = diff - quantile * e, diff + quantile * e, dist.studentized_range_sf(abs(diff) / e, k, rest)
        rows.append((pair["group_a"], pair["group_b"], diff, low, high, p, pair["w"], rank_sum_p(pair["n_a"], pair["n_b"], pair["w"], pair["ties"])))
    return rows


def loan_rate_group_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which loan purposes differ in interest rate."""
    rows = group_tests(read_table(spark, data_dir, "loans"), "loan_purpose", "orig_interest_rate")
    return spark.createDataFrame(rows, "group_a string, group_b string, diff double, ci_low double, ci_high double, p_tukey double, w double, p_rank_sum double")


def drivers(df: DataFrame, features: list[str], target: str, most: float = 0.75) -> list[tuple]:
    """Features by the size of their correlation with ``target``, without those that repeat a better one.

    One aggregate gives all correlations, each over the rows that hold both values.
    """
    names = [target, *features]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    known = df.select(*[F.col(c).cast("double").alias(c) for c in names])

    def correlation(a: str, b: str) -> Column:
        spread = F.stddev_pop(F.when(F.col(b).isNotNull(), F.col(a))) * F.stddev_pop(F.when(F.col(a).isNotNull(), F.col(b)))
        return F.try_divide(F.covar_pop(a, b), spread)

    row = known.agg(*[F.count(c).alias(f"n_{c}") for c in features], *[correlation(a, b).alias(f"c{i}") for i, (a, b) in enumerate(pairs)]).first()
    found = {frozenset(pair): row[f"c{i}"] for i, pair in enumerate(pairs)}

    def size(a: str, b: str) -> float:
        return abs(found[frozenset((a, b))] or 0.0)

    unknown = {f for f in features if found[frozenset((target, f))] is None}
    ranked = sorted(features, key=lambda f: (f in unknown, -round(size(target, f), 10), f))
    kept, rows = [], []
    for rank, feature in enumerate(ranked, 1):
        repeated = next((k for k in kept if size(k, feature) > most), None) if feature not in unknown else None
        stays = feature not in unknown and repeated is None
        kept += [feature] if stays else []
        rows.append((feature, row[f"n_{feature}"], found[frozenset((target, feature))], rank, stays, repeated))
    return rows


def loan_default_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric acquisition features by their correlation with default, without near repeats."""
    rows = drivers(delinquency_labels(spark, data_dir), LOAN_NUMERIC, "target")
    return spark.createDataFrame(rows, "feature string, n bigint, correlation double, rank int, kept boolean, collinear_with string")
