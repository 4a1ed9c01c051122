"""Landing-page A/B test: audit, conversion tables, effect size, permutation and bootstrap.

Randomness is portable: a replicate's draw is a uniform number taken from
the MD5 digest of ``seed:replicate:key``, so results do not depend on the
partitioning and can be recomputed by any engine. Replicates are rows of
one DataFrame (replicate id x daily rows), so 1000 resamples are a single
aggregate rather than 1000 jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.sources import distinct_rows, read_table

TREATMENT, CONTROL = "treatment-new_page", "control-old_page"


def uniform(*parts: Column | str) -> Column:
    """Uniform [0, 1) number from the first 8 hex digits of md5 of the joined parts."""
    key = F.concat_ws(":", *[p if isinstance(p, Column) else F.lit(p) for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / 4294967296.0


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, data_dir, "experiment_log"))


def audit(raw: DataFrame) -> DataFrame:
    log = distinct_rows(raw)
    consistent = ((F.col("group") == "control") & (F.col("landing_page") == "old_page")) | (
        (F.col("group") == "treatment") & (F.col("landing_page") == "new_page")
    )
    rows = log.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~consistent).alias("mismatched_rows"))
    users = log.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("group").alias("_g")).agg(
        F.count_if(F.col("_n") > 1).alias("repeated_users"), F.count_if(F.col("_g") > 1).alias("users_in_both_arms")
    )
    raw_n = raw.agg(F.count(F.lit(1)).alias("_raw"))
    wide = rows.crossJoin(users).crossJoin(raw_n).withColumn("exact_repeats", F.col("_raw") - F.col("rows"))
    checks = ["rows", "mismatched_rows", "repeated_users", "users_in_both_arms", "exact_repeats"]
    return wide.select(F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("count")) for c in checks])).alias("c")).select("c.*")


def ab_assignment_audit(spark: SparkSession, data_dir: str, max_mismatch: float = 0.05) -> DataFrame:
    """Row, mismatch, repeated-user, both-arm and exact-repeat counts; fails above 5% mismatches."""
    result = audit(read_table(spark, data_dir, "experiment_log")).cache()
    counts = {r["check"]: r["count"] for r in result.collect()}
    if counts["rows"] and counts["mismatched_rows"] > max_mismatch * counts["rows"]:
        raise ValueError(f"{counts['mismatched_rows']} of {counts['rows']} rows show the other arm's page")
    return result


def ab_conversion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, conversions and rate per arm and page, and per arm overall ('all')."""
    log = load_log(spark, data_dir)
    tagged = log.withColumn("_p", F.explode(F.array(F.col("landing_page"), F.lit("all"))))
    return tagged.groupBy("group", F.col("_p").alias("landing_page")).agg(
        F.count(F.lit(1)).alias("count"), F.sum("converted").cast("bigint").alias("conversion")
    ).withColumn("prop", F.col("conversion") / F.col("count"))


def daily_conversion(log: DataFrame) -> DataFrame:
    label = F.concat_ws("-", F.col("group"), F.col("landing_page"))
    return log.groupBy(label.alias("label"), F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("count"), F.sum("converted").cast("bigint").alias("conversion")
    ).withColumn("prop", F.col("conversion") / F.col("count"))


def ab_daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily conversion rate per arm-and-page label."""
    return daily_conversion(load_log(spark, data_dir))


def compared_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_conversion(load_log(spark, data_dir)).where(F.col("label").isin(TREATMENT, CONTROL))


def rate_difference(days: DataFrame) -> DataFrame:
    return days.agg(
        F.avg(F.when(F.col("label") == TREATMENT, F.col("prop"))).alias("mean_treatment"),
        F.avg(F.when(F.col("label") == CONTROL, F.col("prop"))).alias("mean_control"),
        F.count_if(F.col("label") == TREATMENT).alias("days_treatment"),
        F.count_if(F.col("label") == CONTROL).alias("days_control"),
    ).select("mean_treatment", "mean_control", (F.col("mean_treatment") - F.col("mean_control")).alias("diff_in_means"),
             "days_treatment", "days_control")


def ab_daily_rate_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference of mean daily conversion rates, new page minus old page."""
    return rate_difference(compared_days(spark, data_dir))


def ab_permutation_test(spark: SparkSession, data_dir: str, reps: int = 1000, seed: int = 2024) -> DataFrame:
    """Permutation p-value of the daily-rate difference (labels shuffled among daily rows)."""
    days = compared_days(spark, data_dir).cache()
    observed = rate_difference(days).select(F.col("diff_in_means").alias("observed_diff"), "days_treatment")
    rep = days.crossJoin(spark.range(reps).withColumnRenamed("id", "rep"))
    rep = rep.withColumn("_u", uniform(F.lit(str(seed)), F.col("rep").cast("string"), F.col("label"), F.col("day").cast("string")))
    rep = rep.withColumn("_k", F.row_number().over(Window.partitionBy("rep").orderBy("_u", "label", "day")))
    rep = rep.crossJoin(F.broadcast(observed.select("days_treatment")))
    diffs = rep.groupBy("rep").agg(
        (F.avg(F.when(F.col("_k") <= F.col("days_treatment"), F.col("prop")))
         - F.avg(F.when(F.col("_k") > F.col("days_treatment"), F.col("prop")))).alias("d")
    )
    return diffs.crossJoin(observed).agg(
        F.first("observed_diff").alias("observed_diff"),
        F.avg((F.abs("d") >= F.abs("observed_diff") - 1e-15).cast("double")).alias("p_value"),
        F.count(F.lit(1)).cast("int").alias("reps"),
    )


def ab_bootstrap_interval(spark: SparkSession, data_dir: str, reps: int = 1000, seed: int = 7) -> DataFrame:
    """Bootstrap 95% percentile interval of the daily-rate difference (days resampled per label)."""
    days = compared_days(spark, data_dir).cache()
    observed = rate_difference(days).select(F.col("diff_in_means").alias("observed_diff"))
    pos = days.withColumn("_i", F.row_number().over(Window.partitionBy("label").orderBy("day")))
    sizes = days.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    draws = sizes.crossJoin(spark.range(reps).withColumnRenamed("id", "rep")).select(
        "label", "rep", "_n", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_j")
    )
    draws = draws.withColumn(
        "_i", (F.floor(uniform(F.lit(str(seed)), F.col("rep").cast("string"), F.col("label"), F.col("_j").cast("string")) * F.col("_n")) + 1).cast("int")
    )
    picked = draws.join(pos.select("label", "_i", "prop"), ["label", "_i"])
    means = picked.groupBy("rep").agg(
        (F.avg(F.when(F.col("label") == TREATMENT, F.col("prop"))) - F.avg(F.when(F.col("label") == CONTROL, F.col("prop")))).alias("d")
    )
    return means.agg(
        F.percentile("d", 0.025).alias("ci_low"), F.percentile("d", 0.975).alias("ci_high"), F.count(F.lit(1)).cast("int").alias("reps")
    ).crossJoin(observed).select("observed_diff", "ci_low", "ci_high", "reps")


LOG_SQL = "SELECT DISTINCT * FROM experiment_log"

AUDIT_SQL = f"""
WITH l AS ({LOG_SQL}),
u AS (SELECT user_id, count(*) AS n, count(DISTINCT "group") AS g FROM l GROUP BY user_id)
SELECT 'rows' AS "check", (SELECT count(*) FROM l) AS count
UNION ALL SELECT 'mismatched_rows', (SELECT count(*) FROM l WHERE NOT (("group" = 'control' AND landing_page = 'old_page')
  OR ("group" = 'treatment' AND landing_page = 'new_page')))
UNION ALL SELECT 'repeated_users', (SELECT count(*) FROM u WHERE n > 1)
UNION ALL SELECT 'users_in_both_arms', (SELECT count(*) FROM u WHERE g > 1)
UNION ALL SELECT 'exact_repeats', (SELECT count(*) FROM experiment_log) - (SELECT count(*) FROM l)
"""

CONVERSION_SUMMARY_SQL = f"""
WITH l AS ({LOG_SQL}),
t AS (SELECT "group", landing_page AS p, converted FROM l UNION ALL SELECT "group", 'all', converted FROM l)
SELECT "group", p AS landing_page, count(*) AS count, CAST(sum(converted) AS BIGINT) AS conversion,
       sum(converted) / count(*) AS prop FROM t GROUP BY ALL
"""

DAILY_CONVERSION_SQL = f"""
SELECT "group" || '-' || landing_page AS label, CAST("timestamp" AS DATE) AS day, count(*) AS count,
       CAST(sum(converted) AS BIGINT) AS conversion, sum(converted) / count(*) AS prop
FROM ({LOG_SQL}) GROUP BY ALL
"""

RATE_DIFFERENCE_SQL = f"""
WITH d AS ({DAILY_CONVERSION_SQL})
SELECT avg(CASE WHEN label = 'treatment-new_page' THEN prop END) AS mean_treatment,
       avg(CASE WHEN label = 'control-old_page' THEN prop END) AS mean_control,
       avg(CASE WHEN label = 'treatment-new_page' THEN prop END) - avg(CASE WHEN label = 'control-old_page' THEN prop END)
         AS diff_in_means,
       count(CASE WHEN label = 'treatment-new_page' THEN 1 END) AS days_treatment,
       count(CASE WHEN label = 'control-old_page' THEN 1 END) AS days_control
FROM d
"""
