"""Churn models: training, batch scoring, cross-validated leaderboard, stacking and explanations.

Every learned step (the feature recipe and the classifier) is fitted on
training subscribers only and saved as one ``PipelineModel``. Explanation
jobs build all perturbed copies of the rows as one DataFrame and score it
with a single ``transform``, so each report is one distributed job.
"""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.operators.ordering import running_totals
from bizlens.plans.churn import CATEGORICAL, NUMERIC, fold_frame, load_subscribers, split_frame
from bizlens.plans.churn_recipe import ChurnRecipe
from bizlens.session import result_path, run_path, ship_package, store, work_path

log = logging.getLogger(__name__)

ATTRIBUTES = [
    "gender", "senior_citizen", "partner", "dependents", "tenure", "phone_service", "multiple_lines", "internet_service",
    "online_security", "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies",
    "contract", "paperless_billing", "payment_method", "monthly_charges", "total_charges",
]


def labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", (F.col("churn") == "Yes").cast("double"))


def churn_pipeline(family: str = "logistic", seed: int = 11) -> Pipeline:
    """Feature recipe followed by a classifier of the given family."""
    classifiers = {
        "logistic": LogisticRegression(maxIter=100, regParam=0.001),
        "decision_tree": DecisionTreeClassifier(maxDepth=5, minInstancesPerNode=20, seed=seed),
        "random_forest": RandomForestClassifier(numTrees=60, maxDepth=6, seed=seed),
        "boosted_trees": GBTClassifier(maxIter=30, maxDepth=3, stepSize=0.15, seed=seed),
        "neural_net": None,
    }
    clf = classifiers[family]
    if clf is None:
        n_in = len(NUMERIC) + 1 + sum(1 for _ in CATEGORICAL) * 2
        clf = MultilayerPerceptronClassifier(layers=[n_in, 8, 2], maxIter=100, seed=seed)
    return Pipeline(stages=[ChurnRecipe(), clf])


def fit_classifier(family: str, rows: DataFrame) -> Model:
    """The family's classifier on rows with learned ``features``; a network's input layer gets their number."""
    clf = churn_pipeline(family).getStages()[1]
    if isinstance(clf, MultilayerPerceptronClassifier):
        clf.setLayers([len(rows.select("features").first()["features"]), *clf.getLayers()[1:]])
    return clf.fit(rows)


def fit_pipeline(family: str, train: DataFrame) -> PipelineModel:
    """Feature steps and classifier learned on the given rows, which each fitting step reads in parts of even size."""
    recipe = ChurnRecipe().fit(train)
    rows = recipe.transform(train).select("label", "features").hint("rebalance").cache()
    model = PipelineModel([recipe, fit_classifier(family, rows)])
    rows.unpersist()
    return model


def probability(_unused=None) -> F.Column:
    """Positive-class probability from the classifier's probability vector."""
    return vector_to_array("probability")[1]


def auc_by(scored: DataFrame, groups: list[str], score: str = "p", label: str = "label") -> DataFrame:
    """ROC AUC per group: the share of pairs in which the positive scores higher, ties counting half.

    Rows are counted per distinct score; one running sum over all groups replaces a
    ranking within each, so no task sorts a whole group.
    """
    pos = F.col(label) == 1
    counts = scored.groupBy(*groups, score).agg(F.count_if(pos).alias("_pos"), F.count_if(~pos).alias("_neg"))
    summed = running_totals(counts, [*groups, score], {"_upto": "_neg"})
    below = F.sum(F.col("_pos") * (F.col("_upto") - F.col("_neg") / 2)) - F.min(F.col("_upto") - F.col("_neg")) * F.sum("_pos")
    return summed.groupBy(*groups).agg(F.try_divide(below, F.sum("_pos").cast("double") * F.sum("_neg")).alias("auc"))


def model_path(spark: SparkSession, name: str = "churn_pipeline") -> str:
    return work_path(spark, "models", name)


def churn_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the model learned from this data folder is saved, however the folder's path is written."""
    files = load_subscribers(spark, data_dir).inputFiles()
    folder = min(files).rsplit("/subscribers.parquet", 1)[0] if files else data_dir
    return model_path(spark, "churn_pipeline-" + hashlib.sha256(folder.encode()).hexdigest()[:16])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def train_churn_model(spark: SparkSession, data_dir: str, path: str | None = None, family: str = "logistic"):
    """Fit recipe and classifier on training subscribers; save the pipeline; return (model, test frame)."""
    subs = labelled(split_frame(load_subscribers(spark, data_dir))).cache()
    train, test = subs.where(F.col("split") == "train"), subs.where(F.col("split") == "test")
    model = fit_pipeline(family, train)
    model.write().overwrite().save(path or churn_model_path(spark, data_dir))
    return model, test


def load_or_train(spark: SparkSession, data_dir: str, path: str | None = None) -> PipelineModel:
    """The saved model; one is trained only where none was saved yet."""
    target = path or churn_model_path(spark, data_dir)
    if path_exists(spark, target):
        return PipelineModel.load(target)
    log.info("no saved churn model at %s; training one", target)
    return train_churn_model(spark, data_dir, target)[0]


def churn_model_training(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Train and save the churn pipeline; write test metrics and test predictions (CSV); return them."""
    model, test = train_churn_model(spark, data_dir, path)
    scored = model.transform(test).select("customer_id", "churn", "label", probability().alias("churn_probability"))
    out = scored.select(
        "customer_id", "churn", "churn_probability",
        F.when(F.col("churn_probability") >= 0.5, "Yes").otherwise("No").alias("predicted_churn"),
    ).cache()
    pred = F.col("churn_probability") >= 0.5
    pos = F.col("churn") == "Yes"
    auc = auc_by(scored.withColumn("_g", F.lit(1)), ["_g"], "churn_probability").select("auc")
    m = out.agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"), F.count_if(~pred & pos).alias("fn"),
    ).crossJoin(auc)
    metrics = m.select(
        F.col("auc").alias("roc_auc"), ((F.col("tp") + F.col("tn")) / (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))).alias("accuracy"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
    )
    base = path or churn_model_path(spark, data_dir)
    metrics.coalesce(1).write.mode("overwrite").json(base + "_test_metrics")
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(base + "_test_predictions")
    return out


def score_subscribers(model: PipelineModel, subs: DataFrame) -> DataFrame:
    scored = model.transform(subs).select("customer_id", probability().alias("churn_probability"))
    return scored.withColumn("predicted_churn", F.when(F.col("churn_probability") >= 0.5, "Yes").otherwise("No"))


def churn_batch_scoring(spark: SparkSession, data_dir: str, path: str | None = None, output: str | None = None) -> DataFrame:
    """Score every subscriber with the saved pipeline (never refitted at scoring time)."""
    model = load_or_train(spark, data_dir, path)
    scores = score_subscribers(model, load_subscribers(spark, data_dir))
    return store(scores, output or result_path(spark, data_dir, "churn_scores"))


FAMILIES = ["logistic", "decision_tree", "random_forest", "boosted_trees", "neural_net"]

# Out-of-fold predictions already written in this application, so the stacked
# ensemble reuses the leaderboard's fits instead of refitting them.
_OOF_RUNS: dict[tuple, str] = {}


def prepared_folds(rows: DataFrame, path: str, k: int = 5) -> DataFrame:
    """Every row once per held-out fold (``held``), with features learned on the rows of the other folds.

    The rows are stored in files of even size, so that a small table is one task per fitting
    step and not many.
    """
    spark = rows.sparkSession

    def prepare(held: int) -> None:
        recipe = ChurnRecipe().fit(rows.where(F.col("fold") != held))
        features = recipe.transform(rows).select("customer_id", "fold", "label", "features")
        features.hint("rebalance").write.parquet(f"{path}/held={held}")

    with ThreadPoolExecutor(k) as pool:
        list(pool.map(prepare, range(1, k + 1)))
    return spark.read.parquet(path)


def out_of_fold(spark: SparkSession, data_dir: str, families=FAMILIES, k: int = 5, parallelism: int = 8) -> DataFrame:
    """Out-of-fold churn probabilities: (family, fold, customer_id, label, p).

    The feature steps of a fold are learned once and shared by all families. The
    family x fold fits are independent Spark jobs submitted from a small
    thread pool (as ``CrossValidator(parallelism=...)`` does), so the cluster
    runs several fits at once; the scored folds are written once and read back.
    """
    key = (spark.sparkContext.applicationId, data_dir, tuple(families), k)
    if key in _OOF_RUNS:
        return spark.read.parquet(_OOF_RUNS[key]).select("family", F.col("fold").cast("int").alias("fold"), "customer_id", "label", "p")
    subs = labelled(fold_frame(load_subscribers(spark, data_dir), k)).cache()
    target = run_path(spark, "churn_out_of_fold")
    folds = prepared_folds(subs, run_path(spark, "churn_fold_features"), k)
    subs.unpersist()

    def one(task):
        fam, fold = task
        rows = folds.where(F.col("held") == fold)
        model = fit_classifier(fam, rows.where(F.col("fold") != fold))
        scored = model.transform(rows.where(F.col("fold") == fold)).select("customer_id", "label", probability().alias("p"))
        scored.write.mode("overwrite").parquet(f"{target}/family={fam}/fold={fold}")

    tasks = [(fam, fold) for fam in reversed(families) for fold in range(1, k + 1)]  # the longest fits first
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(one, tasks))
    _OOF_RUNS[key] = target
    return spark.read.parquet(target).select("family", F.col("fold").cast("int").alias("fold"), "customer_id", "label", "p")


def churn_model_leaderboard(spark: SparkSession, data_dir: str, path: str | None = None, oof: DataFrame | None = None) -> DataFrame:
    """Fold AUC and mean AUC of five model families on shared stratified folds; best refitted and saved."""
    oof = (oof if oof is not None else out_of_fold(spark, data_dir)).cache()
    board = auc_by(oof, ["family", "fold"])
    board = board.withColumn("mean_auc", F.avg("auc").over(Window.partitionBy("family"))).cache()
    best = board.orderBy(F.col("mean_auc").desc(), "family").first()["family"]
    subs = labelled(load_subscribers(spark, data_dir))
    fit_pipeline(best, subs).write().overwrite().save(path or model_path(spark, "churn_leaderboard_best"))
    return board.select("family", F.col("fold").cast("int").alias("fold"), "auc", "mean_auc")


def churn_stacked_ensemble(spark: SparkSession, data_dir: str, oof: DataFrame | None = None) -> DataFrame:
    """Logistic meta-model on out-of-fold family predictions, itself scored out of fold.

    Returns one row per customer with each family's out-of-fold probability,
    the stacked probability and the fixed-weight blend (equal weights).
    """
    oof = oof if oof is not None else out_of_fold(spark, data_dir)
    wide = oof.groupBy("customer_id", "fold", "label").pivot("family", FAMILIES).agg(F.first("p"))
    features = VectorAssembler(inputCols=FAMILIES, outputCol="features").transform(wide)
    # Files of even size: every step of a fit is then a few tasks, however many the shuffle had.
    rows = store(features.hint("rebalance"), run_path(spark, "churn_stack_features"))

    def stacked(fold: int) -> DataFrame:
        meta = LogisticRegression(maxIter=100).fit(rows.where(F.col("fold") != fold))
        return meta.transform(rows.where(F.col("fold") == fold)).withColumn("stacked", probability())

    with ThreadPoolExecutor(5) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(stacked, range(1, 6)))
    blend = sum((F.col(f) for f in FAMILIES), F.lit(0.0)) / len(FAMILIES)
    return scored.select("customer_id", "fold", "label", *FAMILIES, "stacked", blend.alias("blend"))


def churn_permutation_importance(spark: SparkSession, data_dir: str, reps: int = 5, seed: int = 3, path: str | None = None) -> DataFrame:
    """Drop in test AUC when each attribute is permuted among test rows (5 seeded repetitions)."""
    model = load_or_train(spark, data_dir, path)
    test = labelled(split_frame(load_subscribers(spark, data_dir))).where(F.col("split") == "test")
    test = running_totals(test.withColumn("_h", F.md5("customer_id")), ["_h"], {"_pos": None}).drop("_h").cache()
    combos = spark.createDataFrame([(f, r) for f in ATTRIBUTES for r in range(reps)], "feature string, rep int")
    ex = test.crossJoin(F.broadcast(combos))
    key = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("feature"), F.col("rep").cast("string"), F.col("customer_id")))
    ex = ex.withColumn("_perm", F.row_number().over(Window.partitionBy("feature", "rep").orderBy(key)))
    donors = test.select(F.col("_pos").alias("_perm"), *[F.col(a).alias(f"_d_{a}") for a in ATTRIBUTES])
    j = ex.join(donors, "_perm")
    for a in ATTRIBUTES:
        j = j.withColumn(a, F.when(F.col("feature") == a, F.col(f"_d_{a}")).otherwise(F.col(a)))
    scored = model.transform(j.drop(*[f"_d_{a}" for a in ATTRIBUTES])).select("feature", "rep", "label", probability().alias("p"))
    per = auc_by(scored, ["feature", "rep"])
    base = auc_by(model.transform(test).select(F.lit(1).alias("_g"), "label", probability().alias("p")), ["_g"]).select(F.col("auc").alias("base_auc"))
    out = per.crossJoin(base).groupBy("feature").agg(
        (F.first("base_auc") - F.avg("auc")).alias("importance"), F.stddev_samp("auc").alias("importance_sd"), F.first("base_auc").alias("base_auc")
    )
    return out


def churn_partial_dependence(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Mean predicted churn with tenure set to 0, 6, ..., 72 and with each contract type."""
    model = load_or_train(spark, data_dir, path)
    subs = load_subscribers(spark, data_dir)
    contracts = [r["contract"] for r in subs.select("contract").distinct().orderBy("contract").collect()]
    grid = [("tenure", str(t)) for t in range(0, 73, 6)] + [("contract", c) for c in contracts]
    g = spark.createDataFrame(grid, "feature string, value string")
    ex = subs.crossJoin(F.broadcast(g))
    ex = ex.withColumn("tenure", F.when(F.col("feature") == "tenure", F.col("value").cast("int")).otherwise(F.col("tenure")))
    ex = ex.withColumn("contract", F.when(F.col("feature") == "contract", F.col("value")).otherwise(F.col("contract")))
    scored = model.transform(ex).select("feature", "value", probability().alias("p"))
    return scored.groupBy("feature", "value").agg(F.avg("p").alias("mean_probability"))


BREAKDOWN_ORDER = ["contract", "tenure", "internet_service", "monthly_charges", "payment_method"]


def churn_prediction_breakdown(spark: SparkSession, data_dir: str, n_cases: int = 20, path: str | None = None) -> DataFrame:
    """Sequential contribution of fixing each attribute to the case's value, for 20 test customers."""
    model = load_or_train(spark, data_dir, path)
    test = split_frame(load_subscribers(spark, data_dir)).where(F.col("split") == "test").cache()
    order = BREAKDOWN_ORDER + [a for a in ATTRIBUTES if a not in BREAKDOWN_ORDER]
    cases = test.orderBy(F.md5("customer_id")).limit(n_cases).select(
        F.col("customer_id").alias("case_id"), *[F.col(a).alias(f"_c_{a}") for a in order]
    )
    steps = spark.range(len(order) + 1).select(F.col("id").cast("int").alias("step"))
    ex = test.crossJoin(F.broadcast(cases)).crossJoin(F.broadcast(steps))
    for i, a in enumerate(order):
        ex = ex.withColumn(a, F.when(F.col("step") > i, F.col(f"_c_{a}")).otherwise(F.col(a)))
    scored = model.transform(ex.drop(*[f"_c_{a}" for a in order])).select("case_id", "step", probability().alias("p"))
    means = scored.groupBy("case_id", "step").agg(F.avg("p").alias("cumulative"))
    w = Window.partitionBy("case_id").orderBy("step")
    names = F.array(*[F.lit(a) for a in order])
    out = means.withColumn("baseline", F.first("cumulative").over(w)).withColumn(
        "contribution", F.col("cumulative") - F.lag("cumulative").over(w)
    ).where(F.col("step") > 0)
    return out.select(
        F.col("case_id").alias("customer_id"), F.element_at(names, F.col("step")).alias("feature"), "step",
        "contribution", "cumulative", "baseline",
    )


def churn_shap_values(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Exact additive contributions (log-odds scale) of each attribute for the logistic churn model.

    For a linear margin, the interventional Shapley value of attribute a is
    the sum over its features f of w_f (x_f - mean x_f); contributions sum to
    the row's margin minus the mean margin. Also returns each attribute's mean
    absolute contribution over all subscribers.
    """
    model = load_or_train(spark, data_dir, path)
    recipe, clf = model.stages
    if not hasattr(clf, "coefficients"):
        raise TypeError("closed-form contributions need a linear churn model")
    subs = load_subscribers(spark, data_dir)
    cols = recipe.feature_columns()
    weights = clf.coefficients.toArray()
    feats = subs.select("customer_id", *[e.alias(f"_f{i}") for i, (_, e) in enumerate(cols)])
    means = feats.agg(*[F.avg(f"_f{i}").alias(f"_f{i}") for i in range(len(cols))]).first()
    owner = {}
    for i, (name, _) in enumerate(cols):
        owner.setdefault(name.split("=")[0], []).append(i)
    contrib = [
        F.struct(F.lit(a).alias("feature"), sum((F.lit(float(weights[i])) * (F.col(f"_f{i}") - float(means[f"_f{i}"])) for i in idx), F.lit(0.0)).alias("contribution"))
        for a, idx in owner.items()
    ]
    long = feats.select("customer_id", F.explode(F.array(*contrib)).alias("c")).select("customer_id", "c.feature", "c.contribution")
    return long.withColumn("mean_abs_contribution", F.avg(F.abs("contribution")).over(Window.partitionBy("feature")))


def churn_feature_recipe(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Feature steps learned on training subscribers, applied to test subscribers (long format).

    The fitted recipe is saved (``path`` or the shared model folder) so new
    rows can be encoded identically later.
    """
    subs = split_frame(load_subscribers(spark, data_dir)).cache()
    recipe = ChurnRecipe().fit(subs.where(F.col("split") == "train"))
    recipe.write().overwrite().save(path or model_path(spark, "churn_recipe"))
    return recipe.long_features(subs.where(F.col("split") == "test"))


def churn_lime_explanations(
    spark: SparkSession, data_dir: str, n_cases: int = 20, samples: int = 300, kernel_width: float = 0.75,
    seed: int = 17, path: str | None = None,
) -> DataFrame:
    """Local weighted linear surrogates of the saved churn model for 20 test customers.

    For each case, ``samples`` perturbed rows keep each attribute with
    probability one half and otherwise take it from a hash-drawn training
    customer. Each row is scored once; a weighted ridge regression of the
    prediction on the 'attribute kept' indicators (weights
    exp(-d^2 / width^2), d = share of attributes changed) is fitted per case
    in ``applyInPandas``. Output: one row per (case, attribute) with the
    surrogate weight, plus the intercept, weighted R^2 and the case's own
    prediction.
    """
    ship_package(spark)
    model = load_or_train(spark, data_dir, path)
    subs = split_frame(load_subscribers(spark, data_dir)).cache()
    train = running_totals(subs.where(F.col("split") == "train").withColumn("_h", F.md5("customer_id")), ["_h"], {"_pos": None}).cache()
    n_train = train.count()
    cases = subs.where(F.col("split") == "test").orderBy(F.md5("customer_id")).limit(n_cases)
    draws = cases.select(F.col("customer_id").alias("case_id"), *ATTRIBUTES, F.explode(F.sequence(F.lit(0), F.lit(samples))).alias("s"))

    def u(tag, *parts):
        key = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *parts)
        return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / 4294967296.0

    draws = draws.withColumn("_pos", (F.floor(u("donor", "case_id", F.col("s").cast("string")) * n_train) + 1).cast("long"))
    donors = train.select("_pos", *[F.col(a).alias(f"_d_{a}") for a in ATTRIBUTES])
    ex = draws.join(donors, "_pos")
    for a in ATTRIBUTES:
        keep = (F.col("s") == 0) | (u("keep", "case_id", F.col("s").cast("string"), F.lit(a)) < 0.5)
        ex = ex.withColumn(f"k_{a}", keep.cast("double")).withColumn(a, F.when(keep, F.col(a)).otherwise(F.col(f"_d_{a}")))
    ex = ex.drop(*[f"_d_{a}" for a in ATTRIBUTES])
    scored = model.transform(ex.withColumn("customer_id", F.col("case_id"))).select(
        "case_id", "s", *[f"k_{a}" for a in ATTRIBUTES], probability().alias("p")
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        z = pdf[[f"k_{a}" for a in ATTRIBUTES]].to_numpy(float)
        y = pdf["p"].to_numpy(float)
        dist = 1.0 - z.mean(axis=1)
        w = np.exp(-(dist**2) / kernel_width**2)
        X = np.column_stack([np.ones(len(z)), z])
        ridge = np.eye(X.shape[1]) * 1e-3
        ridge[0, 0] = 0.0
        beta = np.linalg.solve(X.T @ (X * w[:, None]) + ridge, X.T @ (w * y))
        fitted = X @ beta
        ybar = (w * y).sum() / w.sum()
        r2 = 1 - (w * (y - fitted) ** 2).sum() / max((w * (y - ybar) ** 2).sum(), 1e-300)
        own = float(pdf.loc[pdf["s"] == 0, "p"].iloc[0])
        return pd.DataFrame({"customer_id": pdf["case_id"].iloc[0], "feature": ATTRIBUTES, "weight": beta[1:],
                             "intercept": beta[0], "r_squared": r2, "prediction": own})

    schema = "customer_id string, feature string, weight double, intercept double, r_squared double, prediction double"
    return scored.groupBy("case_id").applyInPandas(fit, schema)
