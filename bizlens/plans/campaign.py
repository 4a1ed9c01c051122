"""The retention campaign: whom to approach, with which change of service, and what it protects."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators.ordering import running_totals
from bizlens.plans.churn import load_subscribers, main_strategy
from bizlens.plans.churn_models import load_or_train, probability
from bizlens.session import result_path, store

EXTRAS = ["online_security", "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies"]
TERMS = ["contract", "payment_method"]


def _step(column: str | None, value: str | None) -> Column:
    return F.struct(F.lit(column).cast("string").alias("column"), F.lit(value).cast("string").alias("value"))


def with_changes(subs: DataFrame) -> DataFrame:
    """Each subscriber as they are (``change`` null) and once for each single change of service open to them."""
    found = subs.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in TERMS]).first()  # as many values as there are plans
    offers = [F.when(~F.col(c).eqNullSafe(v), _step(c, v)) for c in TERMS for v in found[c]]
    offers += [F.when(F.col(c) == "No", _step(c, "Yes")) for c in EXTRAS]
    every = subs.withColumn("_to", F.explode(F.array_compact(F.array(_step(None, None), *offers))))
    changed = {c: F.when(F.col("_to.column") == c, F.col("_to.value")).otherwise(F.col(c)) for c in [*TERMS, *EXTRAS]}
    return every.withColumns({**changed, "change": F.concat("_to.column", F.lit("="), "_to.value")}).drop("_to")


def campaign_list(model: PipelineModel, subs: DataFrame) -> DataFrame:
    """Current subscribers with their churn risk and the change that lowers it most, ranked by the revenue it protects."""
    current = subs.where(~F.col("churn").eqNullSafe("Yes")).withColumn("main_strategy", main_strategy())
    scored = model.transform(with_changes(current)).withColumn("p", probability())
    is_now = F.col("change").isNull()
    each = scored.groupBy("customer_id").agg(
        F.max(F.when(is_now, F.col("p"))).alias("churn_probability"),
        F.max(F.when(is_now, F.col("main_strategy"))).alias("main_strategy"), F.max("monthly_charges").alias("charges"),
        F.min(F.when(~is_now, F.struct("p", "change"))).alias("best"),
    )
    helps = F.col("best.p") < F.col("churn_probability")
    each = each.withColumns({
        "best_change": F.when(helps, F.col("best.change")),
        "new_probability": F.when(helps, F.col("best.p")).otherwise(F.col("churn_probability")),
    }).withColumn("revenue_protected", (F.col("churn_probability") - F.col("new_probability")) * F.col("charges"))
    each = each.cache()
    amounts = each.groupBy("revenue_protected").agg(F.count(F.lit(1)).alias("n"))
    ranks = running_totals(amounts, [F.col("revenue_protected").desc_nulls_last()], {"upto": "n"})
    ranks = ranks.select(F.col("revenue_protected").alias("_amount"), (F.col("upto") - F.col("n") + 1).cast("long").alias("campaign_rank"))
    return each.join(ranks, F.col("revenue_protected").eqNullSafe(F.col("_amount"))).select(
        "customer_id", "churn_probability", "main_strategy", "best_change", "new_probability", "revenue_protected", "campaign_rank")


def retention_campaign(spark: SparkSession, data_dir: str, path: str | None = None, output: str | None = None) -> DataFrame:
    """The campaign list by the saved churn model, written as a table."""
    plan = campaign_list(load_or_train(spark, data_dir, path), load_subscribers(spark, data_dir))
    return store(plan, output or result_path(spark, data_dir, "retention_campaign"))
