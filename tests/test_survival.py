import math

import numpy as np
from conftest import assert_same_rows, duck

from bizlens.plans import churn, churn_survival


def test_event_table_and_curves_match_reference(spark, mid_dir):
    got = churn_survival.subscriber_event_table(spark, mid_dir).select(
        "tenure", "n_at_risk", "n_events", "n_censored", "hazard")
    assert_same_rows(got, duck(mid_dir, churn_survival.EVENT_TABLE_SQL))
    assert_same_rows(churn_survival.subscriber_survival_curves(spark, mid_dir), duck(mid_dir, churn_survival.KM_SQL))


def test_curves_never_rise_and_steps_agree(spark, mid_dir):
    km = churn_survival.subscriber_survival_curves(spark, mid_dir).toPandas().sort_values(["contract", "tenure"])
    for _, g in km.groupby("contract"):
        assert (np.diff(g.survival.to_numpy()) <= 1e-12).all()
    at = churn_survival.survival_at_times(spark, mid_dir).toPandas()
    for r in at.itertuples():
        g = km[(km.contract == r.contract) & (km.tenure <= r.time)]
        expect = g.survival.iloc[-1] if len(g) else 1.0
        assert math.isclose(r.survival, expect, rel_tol=1e-12)
    cond = churn_survival.conditional_survival(spark, mid_dir).toPandas()
    assert len(cond) == 5 * km.contract.nunique()


def test_logrank_expected_sums_to_observed(spark, mid_dir):
    got = churn_survival.churn_logrank_test(spark, mid_dir).toPandas()
    assert math.isclose(got.observed.sum(), got.expected.sum(), rel_tol=1e-9)
    assert got.chi_square.iloc[0] > 0


def test_cox_recovers_planted_coefficient(spark):
    rng = np.random.default_rng(7)
    n = 3000
    x = rng.normal(size=n)
    t = rng.exponential(1 / np.exp(0.7 * x))
    time = np.ceil(t * 10).astype(int)
    event = (rng.uniform(size=n) < 0.8).astype(int)
    df = spark.createDataFrame([(int(a), int(b), float(c)) for a, b, c in zip(time, event, x)], "time int, event int, x0 double")
    beta, se, _ = churn_survival.cox_efron(df, ["x"])
    assert abs(beta[0] - 0.7) < 4 * se[0] + 0.05


def test_weibull_recovers_planted_parameters(spark):
    rng = np.random.default_rng(3)
    n = 4000
    x = rng.normal(size=n)
    w = np.log(rng.exponential(size=n))
    y = 2.0 + 0.5 * x + 0.8 * w
    df = spark.createDataFrame([(float(a), 1, 1.0, float(b)) for a, b in zip(y, x)], "y double, event int, x0 double, x1 double")
    est, se = churn_survival.weibull_aft(df, 2)
    assert abs(est[0] - 2.0) < 0.1 and abs(est[1] - 0.5) < 0.05 and abs(math.exp(est[2]) - 0.8) < 0.05


def test_models_run_on_subscribers(spark, mid_dir):
    cox = churn_survival.churn_cox_model(spark, mid_dir).toPandas()
    assert len(cox) == 6 and cox.se.gt(0).all()
    aft = churn_survival.churn_weibull_aft(spark, mid_dir).toPandas()
    assert list(aft.term)[-1] == "log_scale" and aft.se.gt(0).all()
