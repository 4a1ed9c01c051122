import math

import numpy as np
import pytest
from conftest import assert_same_rows, duck

from bizlens.plans import fraud


@pytest.mark.parametrize(
    "job, sql",
    [
        (fraud.fraud_classification_metrics, fraud.CLASSIFICATION_METRICS_SQL),
        (fraud.fraud_threshold_sweep, fraud.THRESHOLD_SWEEP_SQL),
        (fraud.fraud_roc_pr_curves, fraud.ROC_PR_CURVES_SQL),
    ],
)
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_score_evaluation_matches_reference(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))


def test_balanced_sample(spark, mid_dir):
    a = fraud.fraud_balanced_sample(spark, mid_dir, seed=5).toPandas()
    b = fraud.fraud_balanced_sample(spark, mid_dir, seed=5).toPandas()
    raw = duck(mid_dir, "SELECT * FROM card_transactions")
    n_fraud = (raw["class"] == 1).sum()
    assert (a["class"] == 1).sum() == n_fraud and (a["class"] == 0).sum() == n_fraud
    def key(df):
        return sorted(map(tuple, df.round(12).to_numpy()))

    assert key(a) == key(b)


def test_reconstruction_error_matches_numpy(spark, mid_dir):
    got = fraud.fraud_reconstruction_error(spark, mid_dir).toPandas()
    raw = duck(mid_dir, "SELECT * FROM card_transactions")
    z = (raw[fraud.FEATURES] - raw[fraud.FEATURES].mean()) / raw[fraud.FEATURES].std()
    vals, vecs = np.linalg.eigh(np.corrcoef(z.to_numpy().T))
    top = vecs[:, np.argsort(vals)[::-1][:5]]
    zz = z.to_numpy()
    err = (zz**2).sum(axis=1) - ((zz @ top) ** 2).sum(axis=1)
    assert np.allclose(np.sort(got.reconstruction_error), np.sort(err), rtol=1e-6, atol=1e-8)


def test_smote_rows_lie_between_frauds(spark, small_dir):
    out = fraud.fraud_smote_oversampling(spark, small_dir).toPandas()
    raw = duck(small_dir, "SELECT * FROM card_transactions")
    frauds = raw[raw["class"] == 1]
    syn = out[out.synthetic]
    assert len(syn) == (len(frauds) if len(frauds) > 1 else 0)
    if len(syn):
        lo, hi = frauds[fraud.FEATURES].min(), frauds[fraud.FEATURES].max()
        assert ((syn[fraud.FEATURES] >= lo - 1e-9) & (syn[fraud.FEATURES] <= hi + 1e-9)).all().all()
