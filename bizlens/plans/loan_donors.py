"""Filling gaps in loan data with values of real loans that a regression finds alike.

Several draws per gap keep the uncertainty of the filling, so that later models can be
fitted on each completed table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.operators.ordering import running_totals
from bizlens.plans.loan_profile import DISTANCE_COLUMNS, IMPUTE_COLUMNS
from bizlens.session import result_path, store
from bizlens.sources import read_table


def least_squares(df: DataFrame, target: str, predictors: list[str]) -> tuple[float, np.ndarray]:
    """Intercept and coefficients over the rows that hold ``target``, from one aggregate of centred sums."""
    known = df.where(F.col(target).isNotNull()).select(*[F.col(c).cast("double").alias(c) for c in [target, *predictors]])
    names = [target, *predictors]
    sums = [F.avg(c) for c in names] + [F.covar_pop(a, b) for a in names for b in names]
    row = known.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
    if row[0] is None:
        return 0.0, np.zeros(len(predictors))
    means, cov = np.array(row[: len(names)]), np.array(row[len(names) :]).reshape(len(names), -1)
    scale = np.sqrt(np.where(np.diag(cov) > 0, np.diag(cov), 1))[1:]
    slopes = np.linalg.lstsq(cov[1:, 1:] / np.outer(scale, scale), cov[1:, 0] / scale, rcond=1e-12)[0] / scale
    return float(means[0] - slopes @ means[1:]), slopes


def nearest_donors(donors: DataFrame, gaps: DataFrame, k: int = 5, digits: int = 6) -> DataFrame:
    """The ``k`` donors of the same column whose prediction is nearest to that of each gap.

    Both tables hold id, column_name and p; differences are rounded to ``digits``, ties go
    to the smaller id. Predictions are put in one global order. A gap looks at the ``k``
    distinct ones on either side, and at twice as many while those at the edge may tie.
    Of donors with equal predictions only the first ``k`` can count.
    """
    same = Window.partitionBy("column_name", "p").orderBy("id")
    firsts = donors.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k)
    levels = firsts.groupBy("column_name", "p").agg(F.collect_list("id").alias("ids"))
    both = levels.select("column_name", "p", F.lit(None).cast("string").alias("id"), "ids", F.lit(1).alias("_level"))
    both = both.unionByName(gaps.select("column_name", "p", "id", F.lit(None).cast("array<string>").alias("ids"), F.lit(0).alias("_level")))
    placed = running_totals(both, ["column_name", "p", F.desc("_level"), "id"], {"at": "_level"}).checkpoint()
    levels = placed.where("_level = 1").select("column_name", "at", F.col("p").alias("_p"), "ids")
    pending, width, found = placed.where("_level = 0").select("column_name", "id", "p", "at"), k, None
    while True:
        offsets = F.explode(F.sequence(F.lit(1 - width), F.lit(width))).alias("_off")
        around = pending.select("column_name", "id", "p", "at", offsets).withColumn("at", F.col("at") + F.col("_off"))
        off = F.round(F.abs(F.col("_p") - F.col("p")), digits)
        near = around.join(levels, ["column_name", "at"]).select(
            "column_name", "id", off.alias("off"), F.col("_off").isin(1 - width, width).alias("edge"), F.explode("ids").alias("donor_id")
        )
        best = Window.partitionBy("column_name", "id").orderBy("off", "donor_id")
        edge = F.min(F.when(F.col("edge"), F.col("off"))).over(Window.partitionBy("column_name", "id"))
        ranked = near.withColumns({"_edge": edge, "position": F.row_number().over(best) - 1}).where(F.col("position") < k)
        farthest = F.max("off").over(Window.partitionBy("column_name", "id"))
        ranked = ranked.withColumn("_open", F.coalesce(F.col("_edge") <= farthest, F.lit(False))).checkpoint()
        settled = ranked.where(~F.col("_open")).select("column_name", "id", "position", "donor_id")
        found = settled if found is None else found.union(settled)
        again = ranked.where("_open").select("column_name", "id").distinct()
        if again.isEmpty():
            return found
        pending, width = pending.join(again, ["column_name", "id"], "left_semi"), 2 * width


def donor_imputation(loans: DataFrame, draws: int = 5) -> DataFrame:
    """For every gap and draw, a donor loan and its value: loan_id, column_name, draw, donor_id, filled_value."""
    predictors = [F.col(c).cast("double") for c in DISTANCE_COLUMNS]
    parts = []
    for column in IMPUTE_COLUMNS:
        intercept, slopes = least_squares(loans, column, DISTANCE_COLUMNS)
        predicted = sum((float(b) * x for b, x in zip(slopes, predictors, strict=True)), F.lit(intercept))
        parts.append(F.struct(F.lit(column).alias("column_name"), predicted.alias("p"), F.col(column).cast("double").alias("value")))
    each = loans.select(F.col("loan_id").alias("id"), F.inline(F.array(*parts))).cache()
    donors = nearest_donors(each.where("value IS NOT NULL"), each.where("value IS NULL"))
    candidates = donors.groupBy("column_name", "id").agg(F.sort_array(F.collect_list(F.struct("position", "donor_id"))).alias("c"))
    drawn = candidates.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
    digest = F.md5(F.concat_ws("|", "id", "column_name", F.col("draw").cast("string")).cast("binary"))
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    drawn = drawn.withColumn("donor_id", F.get("c", (number % F.size("c")).cast("int"))["donor_id"])
    values = each.select(F.col("id").alias("donor_id"), "column_name", F.col("value").alias("filled_value"))
    return drawn.join(values, ["donor_id", "column_name"]).select(F.col("id").alias("loan_id"), "column_name", "draw", "donor_id", "filled_value")


def completed_tables(loans: DataFrame, filled: DataFrame, draws: int = 5) -> DataFrame:
    """The loans once per draw, with every gap filled that has a donor."""
    values = filled.groupBy("loan_id", "draw").pivot("column_name", IMPUTE_COLUMNS).agg(F.first("filled_value"))
    values = values.withColumnsRenamed({c: f"_{c}" for c in IMPUTE_COLUMNS})
    every = loans.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws)))).join(values, ["loan_id", "draw"], "left")
    columns = [F.coalesce(c, F.col(f"_{c}").cast(loans.schema[c].dataType)).alias(c) if c in IMPUTE_COLUMNS else F.col(c) for c in loans.columns]
    return every.select(*columns, "draw")


def loan_donor_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five fillings of every gap in the loan table; the five completed tables are written, partitioned by draw."""
    loans = read_table(spark, data_dir, "loans")
    filled = store(donor_imputation(loans), result_path(spark, data_dir, "loan_donors"))
    store(completed_tables(loans, filled), result_path(spark, data_dir, "completed_loans"), "draw")
    return filled
