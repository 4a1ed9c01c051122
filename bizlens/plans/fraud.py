"""Card payments: score evaluation, balanced samples, PCA reconstruction error.

Evaluation jobs use a fixed stand-in score (a logistic of a few components)
so that curves and confusion tables can be checked exactly; the model jobs
in :mod:`bizlens.plans.fraud_models` produce learned scores.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.operators.ordering import average_rank, running_totals
from bizlens.plans.churn_stats import cross_products
from bizlens.session import result_path, store
from bizlens.sources import read_table

FEATURES = [f"v{i}" for i in range(1, 29)] + ["amount"]


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def stand_in_score() -> Column:
    """Fixed fraud score: logistic of (v4 - v3 - v10 - v12 - v14 - v17) / 2 - 5."""
    z = (F.col("v4") - F.col("v3") - F.col("v10") - F.col("v12") - F.col("v14") - F.col("v17")) / 2 - 5
    return 1 / (1 + F.exp(-z))


def confusion_metrics(scored: DataFrame, score: str = "score", label: str = "class", cut: float = 0.5) -> DataFrame:
    pred = F.col(score) > cut
    pos = F.col(label) == 1
    c = scored.agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"), F.count_if(~pred & pos).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ["tp", "fp", "tn", "fn"])
    n = tp + fp + tn + fn
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    po = (tp + tn) / n
    pe = ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n)
    mcc_den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return c.select(
        "tp", "fp", "tn", "fn", F.try_divide(tp + tn, n).alias("accuracy"), precision.alias("precision"),
        recall.alias("recall"), F.try_divide(tn, tn + fp).alias("specificity"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"), F.try_divide(po - pe, 1 - pe).alias("kappa"),
        F.when(mcc_den > 0, (tp * tn - fp * fn) / mcc_den).alias("mcc"),
    )


def fraud_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion-matrix metrics of the stand-in score at cut-off 0.5, fraud positive."""
    return confusion_metrics(load_payments(spark, data_dir).withColumn("score", stand_in_score()))


def roc_pr_curves(scored: DataFrame, score: str = "score", label: str = "class") -> DataFrame:
    """ROC and PR points at every distinct score, with ROC AUC (mid-ranks) and PR AUC (trapezoids)."""
    per = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) != 1).alias("_n")
    )
    tot = per.agg(F.sum("_p").alias("_tot_p"), F.sum("_n").alias("_tot_n"))
    curve = running_totals(per, [F.col("threshold").desc()], {"tp": "_p", "fp": "_n", "_pos": None})
    curve = curve.crossJoin(F.broadcast(tot)).withColumn("tpr", F.col("tp") / F.col("_tot_p")).withColumn(
        "fpr", F.col("fp") / F.col("_tot_n")
    ).withColumn("precision", F.col("tp") / (F.col("tp") + F.col("fp"))).cache()
    prev = curve.select((F.col("_pos") + 1).alias("_pos"), F.col("tpr").alias("_r0"), F.col("precision").alias("_p0"))
    first = curve.where(F.col("_pos") == 1).select(F.col("precision").alias("_pfirst"))
    seg = curve.join(prev, "_pos", "left").crossJoin(F.broadcast(first)).select(
        ((F.col("tpr") - F.coalesce("_r0", F.lit(0.0))) * (F.col("precision") + F.coalesce("_p0", F.col("_pfirst"))) / 2).alias("_a")
    )
    pr_auc = seg.agg(F.sum("_a").alias("pr_auc"))
    ranked = average_rank(scored.select(F.col(score).alias("_s"), F.col(label).alias("_y")), "_s", "_r")
    auc = ranked.agg(
        ((F.sum(F.when(F.col("_y") == 1, F.col("_r"))) - F.count_if(F.col("_y") == 1) * (F.count_if(F.col("_y") == 1) + 1) / 2)
         / (F.count_if(F.col("_y") == 1) * F.count_if(F.col("_y") != 1))).alias("roc_auc")
    )
    return curve.crossJoin(F.broadcast(auc)).crossJoin(F.broadcast(pr_auc)).select(
        "threshold", "tp", "fp", "tpr", "fpr", "precision", "roc_auc", "pr_auc"
    )


def fraud_roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision-recall curves of the stand-in score over all distinct thresholds."""
    return roc_pr_curves(load_payments(spark, data_dir).withColumn("score", stand_in_score()))


def threshold_sweep(scored: DataFrame, score: str = "score", label: str = "class", steps: int = 100) -> DataFrame:
    """Hits and misses at cut-offs i/steps (strict >), from counts per number of cut-offs passed.

    Each row is reduced to k = the number of cut-offs below its score; the
    per-k counts (at most steps + 2 rows) are then accumulated.
    """
    s = F.col(score)
    k0 = F.least(F.lit(steps + 1), F.greatest(F.lit(0), F.ceil(s * steps))).cast("int")
    k1 = F.when((k0 > 0) & ((k0 - 1) / F.lit(float(steps)) >= s), k0 - 1).otherwise(k0)
    k = F.when((k1 <= steps) & (k1 / F.lit(float(steps)) < s), k1 + 1).otherwise(k1)
    per = scored.groupBy(k.alias("k")).agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("n"))
    grid = scored.sparkSession.range(steps + 1).select(F.col("id").cast("int").alias("i"))
    j = grid.join(per, per["k"] > grid["i"], "left").groupBy("i").agg(
        F.coalesce(F.sum("p"), F.lit(0)).alias("tp"), F.coalesce(F.sum("n"), F.lit(0)).alias("fp")
    )
    tot = per.agg(F.sum("p").alias("_tot_p"), F.sum("n").alias("_tot_n"))
    out = j.crossJoin(F.broadcast(tot))
    return out.select(
        F.bround(F.col("i") / steps, 2).alias("threshold"), F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"), (F.col("_tot_n") - F.col("fp")).cast("bigint").alias("tn"),
        (F.col("_tot_p") - F.col("tp")).cast("bigint").alias("fn"), F.try_divide(F.col("tp"), F.col("_tot_p")).alias("recall"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
    )


def fraud_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and misses per class at cut-offs 0 to 1 in steps of 0.01."""
    return threshold_sweep(load_payments(spark, data_dir).withColumn("score", stand_in_score()))


def balanced_sample(payments: DataFrame, seed: int = 42) -> DataFrame:
    """All frauds plus as many distinct non-fraud occurrences, chosen by a seeded hash."""
    cols = payments.columns
    occ = F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1)))
    keyed = payments.withColumn("_occ", occ).withColumn("_key", F.xxhash64(F.lit(seed), *cols, F.col("_occ")))
    frauds = keyed.where(F.col("class") == 1)
    n_fraud = frauds.agg(F.count(F.lit(1)).alias("_m"))
    others = running_totals(keyed.where(F.col("class") != 1), ["_key", *cols, "_occ"], {"_pos": None})
    chosen = others.crossJoin(F.broadcast(n_fraud)).where(F.col("_pos") <= F.col("_m")).select(*cols)
    return frauds.select(*cols).unionByName(chosen)


def fraud_balanced_sample(spark: SparkSession, data_dir: str, seed: int = 42, output: str | None = None) -> DataFrame:
    """Every fraud and an equal number of seeded-hash-drawn non-frauds, written with the seed."""
    sample = balanced_sample(load_payments(spark, data_dir), seed).withColumn("seed", F.lit(seed))
    return store(sample, output or result_path(spark, data_dir, "fraud_sample")).drop("seed")


def reconstruction_error(payments: DataFrame, n_components: int = 5) -> DataFrame:
    """Squared distance of each standardised row from its projection on the top principal components."""
    data = payments.select(*[F.col(c).cast("double").alias(c) for c in FEATURES])
    n, s, p = cross_products(data, FEATURES)
    mean = s / n
    cov = (p - n * np.outer(mean, mean)) / (n - 1)
    sd = np.sqrt(np.diag(cov))
    corr = cov / np.outer(sd, sd)
    vals, vecs = np.linalg.eigh(corr)
    top = vecs[:, np.argsort(vals)[::-1][:n_components]]
    z = [(F.col(c) - float(mean[i])) / float(sd[i]) for i, c in enumerate(FEATURES)]
    norm2 = sum((zi * zi for zi in z), F.lit(0.0))
    proj2 = F.lit(0.0)
    for j in range(n_components):
        pj = sum((z[i] * float(top[i, j]) for i in range(len(z))), F.lit(0.0))
        proj2 = proj2 + pj * pj
    return payments.select("time", "amount", "class", (norm2 - proj2).alias("reconstruction_error"))


def fraud_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruction error from the top five principal components of standardised payments."""
    return reconstruction_error(load_payments(spark, data_dir))


SCORE_SQL = "1 / (1 + exp(-((v4 - v3 - v10 - v12 - v14 - v17) / 2 - 5)))"

CLASSIFICATION_METRICS_SQL = f"""
WITH s AS (SELECT {SCORE_SQL} > 0.5 AS pred, class = 1 AS pos FROM card_transactions),
c AS (SELECT count(CASE WHEN pred AND pos THEN 1 END) AS tp, count(CASE WHEN pred AND NOT pos THEN 1 END) AS fp,
             count(CASE WHEN NOT pred AND NOT pos THEN 1 END) AS tn, count(CASE WHEN NOT pred AND pos THEN 1 END) AS fn FROM s),
d AS (SELECT *, tp::DOUBLE AS a, fp::DOUBLE AS b, tn::DOUBLE AS c2, fn::DOUBLE AS e, (tp + fp + tn + fn)::DOUBLE AS n FROM c)
SELECT tp, fp, tn, fn, (a + c2) / n AS accuracy, CASE WHEN a + b > 0 THEN a / (a + b) END AS precision,
       CASE WHEN a + e > 0 THEN a / (a + e) END AS recall, CASE WHEN c2 + b > 0 THEN c2 / (c2 + b) END AS specificity,
       CASE WHEN 2 * a + b + e > 0 THEN 2 * a / (2 * a + b + e) END AS f1,
       CASE WHEN 1 - ((a + b) * (a + e) + (c2 + e) * (c2 + b)) / (n * n) <> 0 THEN
         ((a + c2) / n - ((a + b) * (a + e) + (c2 + e) * (c2 + b)) / (n * n))
         / (1 - ((a + b) * (a + e) + (c2 + e) * (c2 + b)) / (n * n)) END AS kappa,
       CASE WHEN (a + b) * (a + e) * (c2 + b) * (c2 + e) > 0 THEN
         (a * c2 - b * e) / sqrt((a + b) * (a + e) * (c2 + b) * (c2 + e)) END AS mcc
FROM d
"""

THRESHOLD_SWEEP_SQL = f"""
WITH s AS (SELECT {SCORE_SQL} AS score, class FROM card_transactions),
t AS (SELECT round(i / 100, 2) AS threshold, i FROM range(0, 101) r(i)),
c AS (SELECT threshold, count(CASE WHEN score > i / 100 AND class = 1 THEN 1 END) AS tp,
             count(CASE WHEN score > i / 100 AND class <> 1 THEN 1 END) AS fp,
             count(CASE WHEN score <= i / 100 AND class <> 1 THEN 1 END) AS tn,
             count(CASE WHEN score <= i / 100 AND class = 1 THEN 1 END) AS fn FROM t, s GROUP BY threshold)
SELECT threshold, tp, fp, tn, fn, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision FROM c
"""

ROC_PR_CURVES_SQL = f"""
WITH s AS (SELECT {SCORE_SQL} AS score, class FROM card_transactions),
g AS (SELECT score AS threshold, count(CASE WHEN class = 1 THEN 1 END) AS p, count(CASE WHEN class <> 1 THEN 1 END) AS n
      FROM s GROUP BY score),
tot AS (SELECT sum(p) AS P, sum(n) AS N FROM g),
c AS (SELECT threshold, sum(p) OVER w AS tp, sum(n) OVER w AS fp, row_number() OVER (ORDER BY threshold DESC) AS k
      FROM g WINDOW w AS (ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING)),
d AS (SELECT c.*, tp / P AS tpr, fp / N AS fpr, tp / (tp + fp) AS precision FROM c, tot),
e AS (SELECT *, lag(tpr) OVER (ORDER BY k) AS r0, lag(precision) OVER (ORDER BY k) AS p0,
             first_value(precision) OVER (ORDER BY k) AS pf FROM d),
pr AS (SELECT sum((tpr - coalesce(r0, 0)) * (precision + coalesce(p0, pf)) / 2) AS pr_auc FROM e),
rk AS (SELECT class, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS r FROM s),
auc AS (SELECT (sum(CASE WHEN class = 1 THEN r END) - count(CASE WHEN class = 1 THEN 1 END)
                * (count(CASE WHEN class = 1 THEN 1 END) + 1) / 2)
               / (count(CASE WHEN class = 1 THEN 1 END) * count(CASE WHEN class <> 1 THEN 1 END)) AS roc_auc FROM rk)
SELECT threshold, tp, fp, tpr, fpr, precision, roc_auc, pr_auc FROM d, auc, pr
"""


def smote(payments: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """All input rows plus one synthetic fraud per fraud, between it and one of its k nearest frauds.

    The neighbour (one of the k) and the interpolation point are drawn from
    seeded hashes of the row key, so the output is reproducible.
    """
    from bizlens.operators.neighbours import nearest_neighbours_blocked

    cols = payments.columns
    num = ["time", *FEATURES]
    occ = F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1)))
    keyed = payments.withColumn("_occ", occ).withColumn("_key", F.xxhash64(F.lit(seed), *cols, F.col("_occ")).cast("string"))
    frauds = keyed.where(F.col("class") == 1).cache()
    nn = nearest_neighbours_blocked(frauds, "_key", FEATURES, k)
    found = nn.groupBy("_key").agg(F.max("position").alias("_m"))
    pick = frauds.join(found, "_key").select(
        "_key", (F.pmod(F.xxhash64(F.lit(seed + 1), "_key"), F.col("_m")) + 1).cast("int").alias("position"),
        (F.pmod(F.xxhash64(F.lit(seed + 2), "_key"), F.lit(1_000_000)) / 1_000_000.0).alias("_u"),
    )
    chosen = nn.join(pick, ["_key", "position"])
    nb = frauds.select(F.col("_key").alias("neighbour_id"), *[F.col(c).alias(f"_n_{c}") for c in num])
    syn = frauds.join(chosen, "_key").join(nb, "neighbour_id").select(
        *[(F.col(c) + F.col("_u") * (F.col(f"_n_{c}") - F.col(c))).alias(c) for c in num], F.col("class")
    ).select(*cols).withColumn("synthetic", F.lit(True))
    return payments.withColumn("synthetic", F.lit(False)).unionByName(syn)


def fraud_smote_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments plus synthetic frauds interpolated towards one of each fraud's five nearest frauds."""
    return smote(load_payments(spark, data_dir))
