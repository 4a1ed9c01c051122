"""Checks of subscribers' monthly bills against the services they have."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.distributions import t_ppf
from bizlens.plans.churn import load_subscribers
from bizlens.session import ship_package

SERVICES = [
    "phone_service", "multiple_lines", "internet_service", "online_security", "online_backup", "device_protection",
    "tech_support", "streaming_tv", "streaming_movies",
]


def solve_levels(pairs: list, sums: dict[str, float]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Least squares on indicators, from how many rows share each two of them and the target's sum for each.

    Returns the terms, an inverse of the normal equations and the coefficients. Redundant
    terms are told by the eigenvalues of the scaled equations, so none has to be left out.
    """
    terms = sorted(sums)
    place = {t: i for i, t in enumerate(terms)}
    gram = np.zeros((len(terms), len(terms)))
    for a, b, n in pairs:
        gram[place[a], place[b]] = n
    scale = 1 / np.sqrt(np.diag(gram))
    values, vectors = np.linalg.eigh(gram * np.outer(scale, scale))
    kept = values > values.max() * len(terms) * 1e-14
    half = (vectors[:, kept] / np.sqrt(values[kept])) * scale[:, None]
    return terms, half, half @ (half.T @ np.array([sums[t] for t in terms]))


def bill_check(subs: DataFrame, level: float = 0.95) -> DataFrame:
    """Each customer's charge beside the one expected for the same services, with its prediction interval.

    Customers are first counted by their combination of services, whose number does not
    grow with the customers. The equations come from those counts, and only their few
    sums leave Spark. A customer without a charge keeps an expected one but is not judged.
    """
    ship_package(subs.sparkSession)
    terms = F.array(F.lit(""), *[F.concat(F.lit(f"{c}="), F.coalesce(F.concat(F.lit("="), c), F.lit(""))) for c in SERVICES])
    bills = subs.select("customer_id", "monthly_charges", terms.alias("terms"))
    charge = F.col("monthly_charges")
    combos = bills.groupBy("terms").agg(F.count(charge).alias("n"), F.avg(charge).alias("mean"), F.var_pop(charge).alias("spread")).cache()
    billed = combos.where("n > 0")
    centre = billed.agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("m")).first()["m"]
    if centre is None:
        nothing = [F.lit(None).cast("double").alias(c) for c in ("expected_charge", "residual", "low", "high")]
        return bills.select("customer_id", "monthly_charges", *nothing, F.lit(None).cast("boolean").alias("unusual"))
    one = billed.select("n", "mean", "terms", F.explode("terms").alias("a"))
    sums = {r["a"]: r["s"] for r in one.groupBy("a").agg(F.sum(F.col("n") * (F.col("mean") - centre)).alias("s")).collect()}
    pairs = one.select("n", "a", F.explode("terms").alias("b")).groupBy("a", "b").agg(F.sum("n").alias("n")).collect()
    names, half, beta = solve_levels(pairs, sums)
    place = {t: i for i, t in enumerate(names)}

    @F.pandas_udf("struct<expected double, leverage double>")
    def fit(terms: pd.Series) -> pd.DataFrame:
        rows = []
        for combination in terms:
            known = [place[t] for t in combination if t in place]
            whole = len(known) == len(combination)
            rows.append((centre + beta[known].sum(), (half[known].sum(axis=0) ** 2).sum()) if whole else (None, None))
        return pd.DataFrame(rows, columns=["expected", "leverage"], dtype=float)

    fitted = combos.withColumn("fit", fit("terms")).select("terms", "n", "mean", "spread", "fit.*").cache()
    squares = F.col("n") * (F.col("spread") + (F.col("mean") - F.col("expected")) ** 2)
    total = fitted.where("n > 0").agg(F.sum("n").alias("n"), F.sum(squares).alias("rss")).first()
    free = total["n"] - half.shape[1]
    width = t_ppf((1 + level) / 2, free) * math.sqrt(total["rss"] / free) if free > 0 else None
    reach = F.lit(width).cast("double") * F.sqrt(1 + F.col("leverage"))
    checked = bills.join(fitted.select("terms", "expected", "leverage"), "terms")
    expected = F.col("expected")
    return checked.select(
        "customer_id", "monthly_charges", expected.alias("expected_charge"), (charge - expected).alias("residual"),
        (expected - reach).alias("low"), (expected + reach).alias("high"), (F.abs(charge - expected) > reach + 1e-6).alias("unusual"),
    )


def unusual_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers whose monthly charge does not fit the services they have."""
    return bill_check(load_subscribers(spark, data_dir))
