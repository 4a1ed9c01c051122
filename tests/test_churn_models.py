import math

import numpy as np
import pytest
from conftest import duck

from bizlens.plans import churn_models


@pytest.fixture(scope="module")
def model_path(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models") / "churn")


def _auc(y, p):
    y, p = np.asarray(y), np.asarray(p)
    order = np.argsort(p, kind="mergesort")
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    for v in np.unique(p):
        m = p == v
        ranks[m] = ranks[m].mean()
    n1 = y.sum()
    return (ranks[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * (len(y) - n1))


def test_training_scores_test_rows_only(spark, mid_dir, model_path):
    out = churn_models.churn_model_training(spark, mid_dir, model_path).toPandas()
    split = duck(mid_dir, "SELECT * FROM (SELECT DISTINCT * FROM subscribers)")
    assert out.churn_probability.between(0, 1).all()
    assert _auc(out.churn == "Yes", out.churn_probability) >= 0.75
    assert len(out) < len(split)


def test_batch_scoring_is_stable_and_row_independent(spark, mid_dir, model_path):
    a = churn_models.churn_batch_scoring(spark, mid_dir, model_path).toPandas().set_index("customer_id")
    subs = churn_models.load_subscribers(spark, mid_dir)
    model = churn_models.load_or_train(spark, mid_dir, model_path)
    few = churn_models.score_subscribers(model, subs.limit(25)).toPandas().set_index("customer_id")
    assert np.allclose(a.loc[few.index, "churn_probability"], few.churn_probability, rtol=0, atol=1e-12)
    labels = duck(mid_dir, "SELECT DISTINCT customer_id, churn FROM subscribers").set_index("customer_id")
    assert _auc(labels.loc[a.index].churn == "Yes", a.churn_probability) >= 0.75


def test_each_data_folder_has_its_own_model(spark, small_dir, mid_dir):
    small, mid = (churn_models.load_or_train(spark, d).stages[-1].coefficients for d in (small_dir, mid_dir))
    assert small != mid
    assert churn_models.load_or_train(spark, f"file:{small_dir}/").stages[-1].coefficients == small


def test_an_unreadable_model_is_not_replaced(spark, mid_dir, tmp_path):
    (tmp_path / "note.txt").write_text("not a model")
    with pytest.raises(Exception):
        churn_models.load_or_train(spark, mid_dir, str(tmp_path))
    assert [p.name for p in tmp_path.iterdir()] == ["note.txt"]


def test_explanations(spark, mid_dir, model_path):
    pdp = churn_models.churn_partial_dependence(spark, mid_dir, model_path).toPandas()
    assert set(pdp.feature) == {"tenure", "contract"} and len(pdp) == 13 + 3
    br = churn_models.churn_prediction_breakdown(spark, mid_dir, path=model_path).toPandas()
    model = churn_models.load_or_train(spark, mid_dir, model_path)
    own = churn_models.score_subscribers(model, churn_models.load_subscribers(spark, mid_dir)).toPandas().set_index("customer_id")
    for cid, g in br.groupby("customer_id"):
        assert math.isclose(g.baseline.iloc[0] + g.contribution.sum(), own.loc[cid, "churn_probability"], abs_tol=1e-9)
    shap = churn_models.churn_shap_values(spark, mid_dir, model_path).toPandas()
    assert shap.groupby("customer_id").contribution.sum().abs().mean() > 0
    imp = churn_models.churn_permutation_importance(spark, mid_dir, path=model_path).toPandas()
    top3 = imp.sort_values("importance", ascending=False).feature.head(3).tolist()
    assert "contract" in top3 or "tenure" in top3


def test_recipe_learns_on_train_only(spark, mid_dir, tmp_path):
    long = churn_models.churn_feature_recipe(spark, mid_dir, str(tmp_path / "recipe")).toPandas()
    subs = duck(mid_dir, "SELECT DISTINCT * FROM subscribers")
    from bizlens.plans.churn import SPLIT_SQL

    split = duck(mid_dir, SPLIT_SQL).set_index("customer_id")
    train = subs[subs.customer_id.map(split.split) == "train"]
    med = train.total_charges.dropna().median()
    filled = train.total_charges.fillna(med)
    test_ids = set(split[split.split == "test"].index)
    assert set(long.customer_id) == test_ids
    row = long[long.feature == "total_charges"].set_index("customer_id")
    one = subs.set_index("customer_id").loc[row.index[0]]
    x = one.total_charges if one.total_charges == one.total_charges else med
    assert math.isclose(row.value.iloc[0], (x - filled.mean()) / filled.std(), rel_tol=1e-9)
    levels = sorted(train.contract.dropna().unique())
    assert f"contract={levels[0]}" not in set(long.feature)


def test_lime_surrogates(spark, mid_dir, model_path):
    got = churn_models.churn_lime_explanations(spark, mid_dir, n_cases=5, samples=200, path=model_path).toPandas()
    assert got.customer_id.nunique() == 5
    assert (got.groupby("customer_id").size() == len(churn_models.ATTRIBUTES)).all()
    assert got.prediction.between(0, 1).all()


def test_model_families_share_the_feature_steps_of_a_fold(spark, small_dir, monkeypatch):
    learned, fit = [], churn_models.ChurnRecipe._fit
    monkeypatch.setattr(churn_models.ChurnRecipe, "_fit", lambda self, rows: learned.append(1) or fit(self, rows))
    scores = churn_models.out_of_fold(spark, small_dir, ["logistic", "decision_tree"]).toPandas()
    assert len(learned) == 5
    wanted = churn_models.fold_frame(churn_models.load_subscribers(spark, small_dir)).toPandas().set_index("customer_id").fold
    for _, rows in scores.groupby("family"):
        assert rows.set_index("customer_id").fold.sort_index().equals(wanted.sort_index())


def test_stacking_fits_read_small_tables_in_one_part(spark, monkeypatch):
    rng = np.random.default_rng(4)
    label = rng.integers(0, 2, 200)
    rows = [(f, i % 5 + 1, f"c{i}", float(y), float((y + rng.uniform(0, 2)) / 3)) for i, y in enumerate(label) for f in churn_models.FAMILIES]
    oof = spark.createDataFrame(rows, "family string, fold int, customer_id string, label double, p double")
    parts, fit = [], churn_models.LogisticRegression.fit

    def counted(self, data):
        parts.append(data.rdd.getNumPartitions())
        return fit(self, data)

    monkeypatch.setattr(churn_models.LogisticRegression, "fit", counted)
    got = churn_models.churn_stacked_ensemble(spark, "", oof=oof).toPandas()
    assert parts == [1] * 5
    assert len(got) == 200 and got.stacked.between(0, 1).all()
