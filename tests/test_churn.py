import math

import numpy as np
import pytest
from conftest import assert_same_rows, duck
from bizlens.plans import churn


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (churn.stratified_split, churn.SPLIT_SQL),
        (churn.subscriber_kfold_assignment, churn.KFOLD_SQL),
        (churn.churn_scorecard, churn.SCORECARD_SQL),
        (churn.retention_actions, churn.RETENTION_SQL),
        (churn.churn_target_encoding, churn.TARGET_ENCODING_SQL),
    ],
)
def test_churn_reports_match_reference(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))


def _subs(mid_dir):
    return duck(mid_dir, churn.SUBS_SQL)


def test_funnel_and_information_value(spark, mid_dir):
    f = churn.churn_correlation_funnel(spark, mid_dir).toPandas()
    n = len(_subs(mid_dir))
    for feat, g in f.groupby("feature"):
        assert g.n.sum() == n, feat
    iv = churn.churn_information_value(spark, mid_dir).toPandas()
    for var, g in iv.groupby("variable"):
        assert (g.events + g.non_events).sum() == n
        assert math.isclose(g.iv_level.sum(), g.information_value.iloc[0], rel_tol=1e-9)
