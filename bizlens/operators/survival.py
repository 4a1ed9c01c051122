"""Life tables and Kaplan-Meier curves as grouped aggregates plus small windows.

Subjects are first counted per (stratum, time): the number of distinct
times is bounded by the time resolution (months of tenure, loan ages), not
by the number of subjects, so the windows that turn counts into risk sets
and products run over tiny per-stratum tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def life_table(df: DataFrame, strata: list[str], time: str, event: str) -> DataFrame:
    """Per (strata, time): ``n_risk`` (time >= t), ``n_event`` and ``n_censor``."""
    counts = df.groupBy(*strata, time).agg(
        F.sum(F.col(event).cast("bigint")).alias("n_event"),
        F.sum((1 - F.col(event)).cast("bigint")).alias("n_censor"),
    )
    later = Window.partitionBy(*strata).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("n_risk", F.sum(F.col("n_event") + F.col("n_censor")).over(later))


def kaplan_meier(table: DataFrame, strata: list[str], time: str) -> DataFrame:
    """Add survival, Greenwood variance sum ``gw`` and Nelson-Aalen ``cumhaz`` to a life table."""
    upto = Window.partitionBy(*strata).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    factor = 1 - F.col("n_event") / F.col("n_risk")
    gw_term = F.when(
        F.col("n_risk") > F.col("n_event"),
        F.col("n_event") / (F.col("n_risk") * (F.col("n_risk") - F.col("n_event"))),
    )
    undefined = F.max(F.when(F.col("n_risk") == F.col("n_event"), 1).otherwise(0)).over(upto) == 1
    return (
        table.withColumn("survival", F.product(factor).over(upto))
        .withColumn("gw", F.when(~undefined, F.sum(F.coalesce(gw_term, F.lit(0.0))).over(upto)))
        .withColumn("cumhaz", F.sum(F.col("n_event") / F.col("n_risk")).over(upto))
    )
