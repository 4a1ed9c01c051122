"""Telecom subscribers: reproducible splits, churn reports, screens and retention rules.

Subscribers are de-duplicated first (repeated rows count once). Splits and
folds order customers by the MD5 digest of their id inside each churn
class, so they are reproducible on any engine and any partitioning.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from bizlens.functions.distributions import chi2_sf
from bizlens.operators.quantiles import exact_quantiles, group_positions
from bizlens.sources import distinct_rows, read_table
from bizlens.session import result_path, ship_package, store

# Categorical subscriber attributes, in table order.
CATEGORICAL = [
    "gender", "partner", "dependents", "phone_service", "multiple_lines", "internet_service",
    "online_security", "online_backup", "device_protection", "tech_support", "streaming_tv",
    "streaming_movies", "contract", "paperless_billing", "payment_method",
]
NUMERIC = ["tenure", "monthly_charges", "total_charges"]


def load_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, data_dir, "subscribers"))


def with_class_positions(subs: DataFrame) -> DataFrame:
    """Position of each customer inside its churn class by MD5 of the id, and the class size."""
    keyed = subs.withColumn("_md5", F.md5(F.col("customer_id")))
    pos = group_positions(keyed, ["churn"], ["_md5"], "_pos")
    sizes = keyed.groupBy("churn").agg(F.count(F.lit(1)).alias("_class_n"))
    return pos.join(F.broadcast(sizes), "churn")


def split_frame(subs: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Every subscriber column plus ``split`` ('train' for the first ceil(0.8 n) of each class)."""
    pos = with_class_positions(subs)
    return pos.withColumn(
        "split", F.when(F.col("_pos") <= F.ceil(F.col("_class_n") * train_share), "train").otherwise("test")
    ).drop("_pos", "_class_n", "_md5")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 train-test split within each churn class."""
    return split_frame(load_subscribers(spark, data_dir)).select("customer_id", "churn", "split")


def fold_frame(subs: DataFrame, k: int = 5) -> DataFrame:
    pos = with_class_positions(subs)
    return pos.withColumn("fold", (((F.col("_pos") - 1) % k) + 1).cast("int")).drop("_pos", "_class_n", "_md5")


def subscriber_kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified cross-validation folds."""
    return fold_frame(load_subscribers(spark, data_dir)).select("customer_id", "churn", "fold")


def churn_scorecard(
    spark: SparkSession, data_dir: str, internet_service: str | None = None, payment_method: str | None = None
) -> DataFrame:
    """Customers, revenue and tenure by churn outcome per contract type and overall ('All')."""
    subs = load_subscribers(spark, data_dir)
    facets = {"internet_service": internet_service, "payment_method": payment_method}
    for col, value in facets.items():
        if value is not None:
            subs = subs.where(F.col(col) == value)
    tagged = subs.withColumn("_c", F.explode(F.array(F.col("contract"), F.lit("All"))))
    per = tagged.groupBy(F.col("_c").alias("contract"), "churn").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monthly_charges").alias("monthly_revenue"),
        F.sum("total_charges").alias("total_revenue"),
        F.avg("tenure").alias("mean_tenure"),
        F.avg("monthly_charges").alias("mean_monthly_charges"),
    )
    totals = per.groupBy("contract").agg(F.sum("customers").alias("_all"))
    return per.join(totals, "contract").select(
        "contract", "churn", "customers", (F.col("customers") / F.col("_all")).alias("share"),
        "monthly_revenue", "total_revenue", "mean_tenure", "mean_monthly_charges",
    )


def _levels_long(subs: DataFrame, cols: list[str]) -> DataFrame:
    """(customer_id, y, feature, level) with null as 'missing' and senior_citizen as text."""
    pairs = [F.struct(F.lit("senior_citizen").alias("feature"), F.col("senior_citizen").cast("string").alias("level"))]
    pairs += [F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in cols]
    return subs.select(
        "customer_id", (F.col("churn") == "Yes").cast("int").alias("y"), F.explode(F.array(*pairs)).alias("_p")
    ).select("customer_id", "y", "_p.feature", F.coalesce(F.col("_p.level"), F.lit("missing")).alias("level"))


def attribute_levels(subs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """(customer_id, y, feature, level): quartile bins for numerics, categories with rare ones pooled."""
    n_all = subs.count()
    cat = _levels_long(subs, CATEGORICAL)
    shares = cat.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("_n"))
    cat = cat.join(shares, ["feature", "level"]).withColumn(
        "level", F.when(F.col("_n") < min_share * n_all, "-OTHER").otherwise(F.col("level"))
    ).drop("_n")
    long_num = subs.select(
        "customer_id", (F.col("churn") == "Yes").cast("int").alias("y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in NUMERIC])).alias("_p"),
    ).select("customer_id", "y", "_p.feature", "_p.x")
    q = exact_quantiles(long_num, ["feature"], "x", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).drop("n")
    binned = long_num.join(F.broadcast(q), "feature").select(
        "customer_id", "y", "feature",
        F.when(F.col("x").isNull(), "missing").when(F.col("x") < F.col("q1"), "1").when(F.col("x") < F.col("q2"), "2")
        .when(F.col("x") < F.col("q3"), "3").otherwise("4").alias("level"),
    )
    return cat.unionByName(binned)


def correlation_funnel(subs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Binarised attributes (quartile bins for numerics, pooled rare levels) and their phi with churn."""
    allv = attribute_levels(subs, min_share)
    per = allv.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("_e"))
    tot = subs.agg(F.count(F.lit(1)).alias("_all_n"), F.sum((F.col("churn") == "Yes").cast("int")).alias("_all_e"))
    out = per.crossJoin(F.broadcast(tot))
    n, e, N, E = (F.col(c).cast("double") for c in ("n", "_e", "_all_n", "_all_e"))
    den = F.sqrt(n * (N - n) * E * (N - E))
    phi = F.when(den > 0, (e * N - n * E) / den)
    return out.select("feature", "level", "n", (e / n).alias("churn_rate"), phi.alias("phi"))


def churn_correlation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phi correlation of every binarised subscriber attribute with churn."""
    return correlation_funnel(load_subscribers(spark, data_dir))


@F.pandas_udf(DoubleType())
def _chi2_tail(stat: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(float(s), float(d)) if s is not None and d > 0 else None for s, d in zip(stat, df)])


def information_value(subs: DataFrame) -> DataFrame:
    """Weight of evidence, information value, chi-square and Cramer's V per attribute level."""
    ship_package(subs.sparkSession)
    long = _levels_long(subs, CATEGORICAL)
    per = long.groupBy("feature", "level").agg(
        F.sum("y").cast("bigint").alias("events"), F.sum(1 - F.col("y")).cast("bigint").alias("non_events")
    )
    tot = subs.agg(
        F.sum((F.col("churn") == "Yes").cast("bigint")).alias("_E"),
        F.sum((F.col("churn") != "Yes").cast("bigint")).alias("_NE"),
    )
    t = per.crossJoin(F.broadcast(tot))
    de = F.when(F.col("events") == 0, 0.5).otherwise(F.col("events")) / F.col("_E")
    dn = F.when(F.col("non_events") == 0, 0.5).otherwise(F.col("non_events")) / F.col("_NE")
    t = t.withColumn("woe", F.log(dn / de)).withColumn("iv_level", (dn - de) * F.log(dn / de))
    n_all = F.col("_E") + F.col("_NE")
    row_n = F.col("events") + F.col("non_events")
    exp_e, exp_n = row_n * F.col("_E") / n_all, row_n * F.col("_NE") / n_all
    t = t.withColumn("_chi", (F.col("events") - exp_e) ** 2 / exp_e + (F.col("non_events") - exp_n) ** 2 / exp_n)
    per_var = t.groupBy("feature").agg(
        F.sum("iv_level").alias("information_value"), F.sum("_chi").alias("chi_square"),
        (F.count(F.lit(1)) - 1).cast("int").alias("df"), F.first(n_all).alias("_n"),
    )
    per_var = per_var.withColumn("p_value", _chi2_tail("chi_square", "df")).withColumn(
        "cramers_v", F.sqrt(F.col("chi_square") / F.col("_n"))
    )
    return t.join(per_var, "feature").select(
        F.col("feature").alias("variable"), "level", "events", "non_events", "woe", "iv_level",
        "information_value", "chi_square", "df", "p_value", "cramers_v",
    )


def churn_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square, Cramer's V, weight of evidence and information value of each attribute."""
    return information_value(load_subscribers(spark, data_dir))


# Retention rules in priority order: (rule text, condition).
def retention_rules():
    t = F.col("tenure")
    no = [F.col(c) == "No" for c in ["online_backup", "online_security", "device_protection", "tech_support", "streaming_movies"]]
    all_no = no[0] & no[1] & no[2] & no[3] & no[4]
    return [
        ("Retain until one year", t <= 9),
        ("Upsell to annual contract", (t > 9) & (F.col("contract") == "Month-to-month")),
        ("Offer internet service", (t > 12) & (F.col("internet_service") == "No")),
        ("Offer discount in monthly rate", (t > 18) & (F.col("monthly_charges") > 50)),
        ("Offer additional services",
         (t > 12) & (F.col("contract") != "Month-to-month") & ((F.col("phone_service") == "No") | all_no)),
    ]


def main_strategy() -> Column:
    """The first retention rule that fits a subscriber."""
    main = F.lit("Retain and maintain")
    for text, cond in reversed(retention_rules()):
        main = F.when(F.coalesce(cond, F.lit(False)), F.lit(text)).otherwise(main)
    return main


def retention_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main retention strategy (first matching rule) and every applicable rule per subscriber."""
    subs = load_subscribers(spark, data_dir)
    rules = retention_rules()
    every = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(x)) for x, c in rules]))
    return subs.select("customer_id", main_strategy().alias("main_strategy"), every.alias("all_strategies"))


def target_encoding(train: DataFrame, variables=("contract", "internet_service", "payment_method"), m: float = 20.0) -> DataFrame:
    """Churn rate, log-odds and prior-shrunk versions per level, learned on training rows."""
    y = (F.col("churn") == "Yes").cast("int")
    prior = train.agg(F.avg(y).alias("_prior"))
    long = train.select(y.alias("y"), F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.coalesce(F.col(v), F.lit("missing")).alias("level")) for v in variables
    ])).alias("_p")).select("y", "_p.*")
    per = long.groupBy("variable", "level").agg(F.count(F.lit(1)).alias("n"), F.sum("y").cast("bigint").alias("events"))
    per = per.crossJoin(F.broadcast(prior))
    rate = F.col("events") / F.col("n")
    shrunk = (F.col("events") + m * F.col("_prior")) / (F.col("n") + m)
    return per.select(
        "variable", "level", "n", "events", rate.alias("rate"),
        F.when((rate > 0) & (rate < 1), F.log(rate / (1 - rate))).alias("logit"),
        shrunk.alias("shrunk_rate"), F.log(shrunk / (1 - shrunk)).alias("shrunk_logit"),
    )


def apply_target_encoding(df: DataFrame, table: DataFrame, prior: float, variable: str) -> DataFrame:
    """Attach ``<variable>_enc`` (shrunk rate); unseen levels get the prior."""
    enc = table.where(F.col("variable") == variable).select(F.col("level").alias("_lvl"), F.col("shrunk_rate").alias("_enc"))
    keyed = df.withColumn("_lvl", F.coalesce(F.col(variable), F.lit("missing")))
    return keyed.join(F.broadcast(enc), "_lvl", "left").withColumn(
        f"{variable}_enc", F.coalesce(F.col("_enc"), F.lit(prior))
    ).drop("_lvl", "_enc")


def churn_target_encoding(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Target encoding of contract, internet service and payment method from training subscribers; the table is saved."""
    train = split_frame(load_subscribers(spark, data_dir)).where(F.col("split") == "train")
    return store(target_encoding(train), output or result_path(spark, data_dir, "churn_encoding"))


SUBS_SQL = "SELECT DISTINCT * FROM subscribers"

SPLIT_SQL = f"""
WITH s AS ({SUBS_SQL}),
p AS (SELECT customer_id, churn, row_number() OVER (PARTITION BY churn ORDER BY md5(customer_id)) AS pos,
             count(*) OVER (PARTITION BY churn) AS n FROM s)
SELECT customer_id, churn, CASE WHEN pos <= ceil(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM p
"""

KFOLD_SQL = f"""
WITH s AS ({SUBS_SQL})
SELECT customer_id, churn,
       CAST((row_number() OVER (PARTITION BY churn ORDER BY md5(customer_id)) - 1) % 5 + 1 AS INTEGER) AS fold
FROM s
"""

SCORECARD_SQL = f"""
WITH s AS ({SUBS_SQL}),
t AS (SELECT contract AS c, * FROM s UNION ALL SELECT 'All' AS c, * FROM s),
g AS (SELECT c AS contract, churn, count(*) AS customers, sum(monthly_charges) AS monthly_revenue,
             sum(total_charges) AS total_revenue, avg(tenure) AS mean_tenure,
             avg(monthly_charges) AS mean_monthly_charges FROM t GROUP BY c, churn)
SELECT contract, churn, customers, customers / sum(customers) OVER (PARTITION BY contract) AS share,
       monthly_revenue, total_revenue, mean_tenure, mean_monthly_charges FROM g
"""

RETENTION_SQL = f"""
WITH s AS ({SUBS_SQL}),
r AS (SELECT customer_id,
        coalesce(tenure <= 9, false) AS r1,
        coalesce(tenure > 9 AND contract = 'Month-to-month', false) AS r2,
        coalesce(tenure > 12 AND internet_service = 'No', false) AS r3,
        coalesce(tenure > 18 AND monthly_charges > 50, false) AS r4,
        coalesce(tenure > 12 AND contract <> 'Month-to-month' AND (phone_service = 'No' OR (online_backup = 'No'
          AND online_security = 'No' AND device_protection = 'No' AND tech_support = 'No'
          AND streaming_movies = 'No')), false) AS r5 FROM s)
SELECT customer_id,
       CASE WHEN r1 THEN 'Retain until one year' WHEN r2 THEN 'Upsell to annual contract'
            WHEN r3 THEN 'Offer internet service' WHEN r4 THEN 'Offer discount in monthly rate'
            WHEN r5 THEN 'Offer additional services' ELSE 'Retain and maintain' END AS main_strategy,
       list_filter([CASE WHEN r1 THEN 'Retain until one year' END, CASE WHEN r2 THEN 'Upsell to annual contract' END,
                    CASE WHEN r3 THEN 'Offer internet service' END,
                    CASE WHEN r4 THEN 'Offer discount in monthly rate' END,
                    CASE WHEN r5 THEN 'Offer additional services' END], lambda x: x IS NOT NULL) AS all_strategies
FROM r
"""

TARGET_ENCODING_SQL = f"""
WITH sp AS ({SPLIT_SQL}),
s AS (SELECT s.* FROM ({SUBS_SQL}) s JOIN sp USING (customer_id) WHERE sp.split = 'train'),
pr AS (SELECT avg(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS prior FROM s),
l AS (SELECT 'contract' AS variable, coalesce(contract, 'missing') AS level, churn FROM s
      UNION ALL SELECT 'internet_service', coalesce(internet_service, 'missing'), churn FROM s
      UNION ALL SELECT 'payment_method', coalesce(payment_method, 'missing'), churn FROM s),
g AS (SELECT variable, level, count(*) AS n, CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS events
      FROM l GROUP BY ALL)
SELECT variable, level, n, events, events / n AS rate,
       CASE WHEN events > 0 AND events < n THEN ln((events / n) / (1 - events / n)) END AS logit,
       (events + 20 * prior) / (n + 20) AS shrunk_rate,
       ln(((events + 20 * prior) / (n + 20)) / (1 - (events + 20 * prior) / (n + 20))) AS shrunk_logit
FROM g, pr
"""
