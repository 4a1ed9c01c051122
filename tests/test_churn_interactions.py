"""The interaction screen against fits on single rows."""

import numpy as np
import pandas as pd
import pytest

from bizlens.plans import churn, churn_interactions


def single_rows(frame, fold, both):
    """AUC on one fold of a logistic model fitted row by row with gradient steps, or of the rates per combination."""
    fit, held = frame[frame.fold != fold], frame[frame.fold == fold]
    if both:
        rates = fit.groupby(["la", "lb"]).y.mean()
        score = np.array([rates.get(k, np.nan) for k in zip(held.la, held.lb, strict=True)])
    else:
        x = pd.get_dummies(frame[["la", "lb"]]).astype(float)
        xf, beta = x[frame.fold != fold].to_numpy(), np.zeros(x.shape[1])
        for _ in range(60):
            p = 1 / (1 + np.exp(-xf @ beta))
            beta += np.linalg.pinv((xf.T * (p * (1 - p))) @ xf, rcond=1e-12) @ (xf.T @ (fit.y.to_numpy() - p))
        score = 1 / (1 + np.exp(-x[frame.fold == fold].to_numpy() @ beta))
    score = np.round(score, 6)
    pos, neg = score[held.y == 1], score[held.y == 0]
    return ((pos[:, None] > neg).mean() + (pos[:, None] == neg).mean() / 2)


def test_pairs_equal_fits_on_single_rows(spark, mid_dir):
    subs = churn.fold_frame(churn.load_subscribers(spark, mid_dir))
    found = churn_interactions.interaction_screen(subs).toPandas().set_index(["feature_a", "feature_b"])
    assert len(found) == 19 * 18 // 2
    levels = churn.attribute_levels(subs).toPandas().pivot(index=["customer_id", "y"], columns="feature", values="level").reset_index()
    levels = levels.merge(subs.select("customer_id", "fold").toPandas())
    for a, b in (("contract", "tenure"), ("gender", "senior_citizen"), ("monthly_charges", "paperless_billing")):
        frame = levels.assign(la=levels[a], lb=levels[b])
        row = found.loc[(a, b)]
        assert row.auc_main == pytest.approx(np.mean([single_rows(frame, f, False) for f in range(1, 6)]), abs=1e-6)
        assert row.auc_interaction == pytest.approx(np.mean([single_rows(frame, f, True) for f in range(1, 6)]), abs=1e-6)
        assert row.improvement == pytest.approx(row.auc_interaction - row.auc_main)


def cells(counts):
    """Counts (level_a, level_b, fold, n, churned) made up for the tests, as one pair's table."""
    return pd.DataFrame(counts, columns=["level_a", "level_b", "fold", "n", "churned"]).assign(feature_a="a", feature_b="b")


def test_planted_interaction_and_levels_missing_from_the_fit():
    opposed = [(a, b, f, 50, 5 + f if a == b else 40 + f) for a in "xy" for b in "xy" for f in range(5)]
    row = churn_interactions.screen_pair(cells([*opposed, ("rare", "x", 2, 4, 1)])).iloc[0]
    assert row.improvement > 0.3 and row.p_value < 0.001
    same = [(a, "one", f, 50, 10 if a == "x" else 30) for a in "xy" for f in range(5)]
    row = churn_interactions.screen_pair(cells(same)).iloc[0]
    assert row.improvement == 0 and row.p_value is None
