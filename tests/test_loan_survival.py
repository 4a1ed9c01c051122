import numpy as np

from bizlens.plans import loan_survival


def test_fine_gray_without_competing_events_is_cox(spark):
    rng = np.random.default_rng(2)
    n = 1500
    x = rng.normal(size=n)
    time = np.ceil(rng.exponential(1 / np.exp(0.5 * x)) * 20)
    kind = (rng.uniform(size=n) < 0.7).astype(int)
    df = spark.createDataFrame([(float(a), int(b), float(c)) for a, b, c in zip(time, kind, x)], "time double, kind int, x0 double")
    beta, se = loan_survival.fine_gray(df, 1)
    assert abs(beta[0] - 0.5) < 4 * se[0] + 0.05
    assert se[0] > 0


def test_fine_gray_runs_on_loans(spark, mid_dir):
    got = loan_survival.loan_fine_gray_default(spark, mid_dir).toPandas()
    assert list(got.term) == loan_survival.COVARIATES
    assert np.isfinite(got.coef).all()
