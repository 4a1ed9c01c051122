"""What the proportional-hazards churn model says: outlook per customer, adjusted retention, a check of its assumption."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import distributions as dist
from bizlens.operators.hazards import HazardFit, fit_hazards
from bizlens.plans.churn_survival import cox_terms, lifetimes


class ChurnHazards:
    """The churn model fitted on all customers, with the covariate means it is centred on."""

    def __init__(self, life: DataFrame):
        self.terms = cox_terms()
        self.means = list(life.agg(*[F.avg(x) for x in self.terms.values()]).first())
        centred = [(x - mean).alias(f"x{i}") for i, (x, mean) in enumerate(zip(self.terms.values(), self.means, strict=True))]
        self.fit: HazardFit = fit_hazards(life.select("time", "event", *centred), len(self.terms))

    def risk(self) -> Column:
        """Relative hazard of a row that holds the model's attributes."""
        parts = zip(self.fit.coef, self.terms.values(), self.means, strict=True)
        return F.exp(sum((float(b) * (x - mean) for b, x, mean in parts), F.lit(0.0)))

    def hazards(self, spark: SparkSession, ahead: int = 0) -> DataFrame:
        """Baseline cumulative hazard at every tenure in the data, and ``ahead`` months later."""
        times = self.fit.times
        rows = zip(times.tolist(), self.fit.cumulative(times).tolist(), self.fit.cumulative(times + ahead).tolist(), strict=True)
        return spark.createDataFrame(list(rows), "tenure int, hazard double, hazard_ahead double")


def subscriber_churn_outlook(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """For every current subscriber: relative risk, churns expected so far, chance of leaving within a year."""
    life = lifetimes(spark, data_dir)
    model = ChurnHazards(life)
    risk = life.withColumn("risk", model.risk())
    mean = risk.agg(F.avg("risk")).first()[0]
    current = risk.where(F.col("event") == 0).join(F.broadcast(model.hazards(spark, months)), "tenure")
    return current.select(
        "customer_id", "tenure", (F.col("risk") / mean).alias("risk_score"), (F.col("hazard") * F.col("risk")).alias("expected_churns"),
        (-F.expm1((F.col("hazard") - F.col("hazard_ahead")) * F.col("risk"))).alias("churn_12m"),
    )


def churn_adjusted_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted retention of nine customer profiles that differ in contract and internet service only."""
    life = lifetimes(spark, data_dir)
    model = ChurnHazards(life)
    charges = life.agg(F.avg("monthly_charges")).first()[0]
    profiles = [(c, i, charges, 0) for c in ("Month-to-month", "One year", "Two year") for i in ("DSL", "Fiber optic", "No")]
    table = spark.createDataFrame(profiles, "contract string, internet_service string, monthly_charges double, senior_citizen int")
    at_each = table.crossJoin(F.broadcast(model.hazards(spark)))
    return at_each.select("contract", "internet_service", "tenure", F.exp(-F.col("hazard") * model.risk()).alias("survival"))


def churn_hazard_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for every driver, and for all together, whether its effect on churn changes with tenure."""
    rows = hazard_check(ChurnHazards(lifetimes(spark, data_dir)).fit, list(cox_terms()))
    return spark.createDataFrame(rows, "term string, chi_square double, df int, p_value double")


def hazard_check(fit: HazardFit, names: list[str]) -> list[tuple]:
    """Score tests of an interaction with the logarithm of time, from the Schoenfeld residuals summed per time."""
    logs = np.log(fit.times.astype(float) + 1)
    total = fit.events.sum()
    trend = logs - (logs * fit.events).sum() / total
    spread, pull = (trend**2 * fit.events).sum(), trend @ fit.scores
    if len(fit.events[fit.events > 0]) < 2:
        return [(name, None, 1, None) for name in names] + [("GLOBAL", None, len(names), None)]
    moved = fit.cov @ pull
    tests = [(name, total * m**2 / (v * spread), 1) for name, m, v in zip(names, moved, np.diag(fit.cov), strict=True)]
    tests.append(("GLOBAL", total * (pull @ moved) / spread, len(names)))
    return [(name, float(stat), df, dist.chi2_sf(float(stat), df)) for name, stat, df in tests]
