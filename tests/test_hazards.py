"""The hazard model against a plain loop over rows, and its reports on planted effects."""

import numpy as np
import pytest

from bizlens.operators.hazards import fit_hazards, tie_logs, tie_sums
from bizlens.plans import churn_hazards


@pytest.mark.parametrize(("risk", "tied", "d"), [(5000.0, 900.0, 4000), (900.0, 900.0, 1500), (1e7, 2000.0, 5000)])
def test_closed_form_of_tie_sums(risk, tied, d):
    f = np.arange(d) / d
    c = risk - f * tied
    plain = [(1 / c).sum(), (f / c).sum(), (1 / c**2).sum(), (f / c**2).sum(), (f**2 / c**2).sum()]
    got = tie_sums(risk, tied, d)
    assert np.allclose(got[:2], plain[:2], rtol=1e-9)
    assert np.allclose(got[2:], plain[2:], rtol=1e-5)
    assert tie_logs(risk, tied, d) == pytest.approx(np.log(c).sum(), rel=1e-9)


def planted(n, changing, seed=5):
    """Made-up lifetimes in months; with ``changing`` the first covariate matters early and not later."""
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=n), rng.integers(0, 2, n)])
    x -= x.mean(axis=0)
    time, event = np.full(n, 40), np.zeros(n, int)
    alive = np.ones(n, bool)
    for month in range(40):
        effect = (1.2 if month < 6 else -0.6) if changing else 0.5
        leaves = alive & (rng.uniform(size=n) < 1 - np.exp(-0.04 * np.exp(effect * x[:, 0] + 0.4 * x[:, 1])))
        time[leaves], event[leaves] = month, 1
        alive &= ~leaves
    return time, event, x


def plain_figures(time, event, x, beta):
    """Baseline increments, and the residuals of each event, one tied event after the other."""
    w = np.exp(x @ beta)
    hazard, residuals, when = {}, [], []
    for t in np.unique(time[event == 1]):
        risk, tied = time >= t, (time == t) & (event == 1)
        d = tied.sum()
        shares = [(w[risk].sum() - j / d * w[tied].sum(), w[risk] @ x[risk] - j / d * (w[tied] @ x[tied])) for j in range(d)]
        hazard[t] = sum(1 / s for s, _ in shares)
        residuals += list(x[tied] - np.mean([m / s for s, m in shares], axis=0))
        when += [t] * d
    return hazard, np.array(residuals), np.array(when)


def frame(spark, time, event, x):
    rows = [(int(t), int(e), *map(float, v)) for t, e, v in zip(time, event, x, strict=True)]
    return spark.createDataFrame(rows, "time int, event int, x0 double, x1 double")


@pytest.mark.parametrize("changing", [False, True])
def test_baseline_residuals_and_check(spark, changing):
    time, event, x = planted(1500, changing)
    fit = fit_hazards(frame(spark, time, event, x), 2)
    hazard, residuals, when = plain_figures(time, event, x, fit.coef)
    assert np.abs(residuals.sum(axis=0)).max() < 1e-6
    assert np.allclose([h for t, h in zip(fit.times, fit.hazard) if t in hazard], list(hazard.values()))
    g = np.log(when + 1.0)
    g -= g.mean()
    u = g @ residuals
    wanted = len(when) * (fit.cov @ u) ** 2 / (np.diag(fit.cov) * (g @ g))
    rows = churn_hazards.hazard_check(fit, ["a", "b"])
    assert np.allclose([r[1] for r in rows[:2]], wanted, rtol=1e-6)
    assert rows[2][1] == pytest.approx(len(when) * u @ fit.cov @ u / (g @ g)) and rows[2][2] == 2
    assert (rows[0][3] < 1e-6) == changing and rows[1][3] > 1e-3


def test_events_at_one_time_cannot_be_checked(spark):
    time, event, x = planted(200, False)
    fit = fit_hazards(frame(spark, np.where(event == 1, 5, 9), event, x), 2)
    assert [r[1] for r in churn_hazards.hazard_check(fit, ["a", "b"])] == [None] * 3


def test_outlook_adds_up_to_the_churns_and_follows_risk(spark, mid_dir):
    life = churn_hazards.lifetimes(spark, mid_dir)
    model = churn_hazards.ChurnHazards(life)
    everyone = life.withColumn("risk", model.risk()).join(model.hazards(spark), "tenure").toPandas()
    # Tied churns count as leaving one after the other, so the sum is a little above the number of churns.
    assert 1 <= (everyone["hazard"] * everyone["risk"]).sum() / everyone["event"].sum() < 1.03
    outlook = churn_hazards.subscriber_churn_outlook(spark, mid_dir).toPandas()
    assert len(outlook) == (everyone["event"] == 0).sum() and outlook["churn_12m"].between(0, 1).all()
    for _, same in outlook.sort_values("risk_score").groupby("tenure"):
        assert (same["churn_12m"].diff().dropna() >= -1e-12).all()


def test_adjusted_retention_never_rises_or_crosses(spark, small_dir):
    wide = churn_hazards.churn_adjusted_retention(spark, small_dir).toPandas().pivot(index="tenure", columns=["contract", "internet_service"], values="survival")
    assert wide.shape[1] == 9 and (wide.diff().dropna() <= 1e-12).all().all()
    order = wide.iloc[-1].argsort().to_numpy()
    assert (wide.iloc[:, order].diff(axis=1).iloc[:, 1:] >= -1e-12).all().all()
