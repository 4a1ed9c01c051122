import itertools
import math

import numpy as np
import pytest
from conftest import assert_same_rows, duck

from bizlens.plans import experiments, web


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (web.converting_page_paths, web.CONVERTING_PATHS_SQL),
        (web.daily_visitors, web.DAILY_VISITORS_SQL),
        (web.channel_conversion, web.CHANNEL_CONVERSION_SQL),
        (web.page_transitions, web.PAGE_TRANSITIONS_SQL),
        (web.session_hits_flatten, web.FLAT_HITS_SQL),
        (experiments.ab_assignment_audit, experiments.AUDIT_SQL),
        (experiments.ab_conversion_summary, experiments.CONVERSION_SUMMARY_SQL),
        (experiments.ab_daily_conversion, experiments.DAILY_CONVERSION_SQL),
        (experiments.ab_daily_rate_difference, experiments.RATE_DIFFERENCE_SQL),
    ],
)
def test_reports_match_reference(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))


def test_flat_hits_written_by_date(spark, mid_dir, tmp_path):
    out = str(tmp_path / "hits")
    n = web.session_hits_flatten(spark, mid_dir, out).count()
    assert n == web.session_hits_flatten(spark, mid_dir).count()
    assert any(p.name.startswith("date=") for p in (tmp_path / "hits").iterdir())


def test_sketch_estimates_within_five_percent(spark, mid_dir):
    got = web.daily_visitors_approx(spark, mid_dir).toPandas().set_index("date")
    exact = duck(mid_dir, "SELECT date, count(DISTINCT full_visitor_id) AS n FROM web_sessions GROUP BY date").set_index("date")
    allv = duck(mid_dir, "SELECT count(DISTINCT full_visitor_id) AS n FROM web_sessions").n.iloc[0]
    for d, r in exact.iterrows():
        assert abs(got.loc[d, "approx_visitors"] - r.n) <= 0.05 * r.n
    assert abs(got.loc["all", "approx_visitors"] - allv) <= 0.05 * allv


def test_permutation_and_bootstrap_close_to_exact(spark, mid_dir):
    days = duck(mid_dir, experiments.DAILY_CONVERSION_SQL)
    t = days[days.label == experiments.TREATMENT].prop.to_numpy()
    c = days[days.label == experiments.CONTROL].prop.to_numpy()
    obs = t.mean() - c.mean()
    perm = experiments.ab_permutation_test(spark, mid_dir).first()
    assert math.isclose(perm.observed_diff, obs, rel_tol=1e-12, abs_tol=1e-15)
    rng = np.random.default_rng(0)
    allp = np.concatenate([t, c])
    sims = []
    for _ in range(20000):
        rng.shuffle(allp)
        sims.append(abs(allp[: len(t)].mean() - allp[len(t):].mean()) >= abs(obs) - 1e-15)
    assert abs(perm.p_value - np.mean(sims)) < 0.05
    boot = experiments.ab_bootstrap_interval(spark, mid_dir).first()
    se = math.sqrt(t.var(ddof=1) / len(t) + c.var(ddof=1) / len(c))
    bs = [rng.choice(t, len(t)).mean() - rng.choice(c, len(c)).mean() for _ in range(20000)]
    assert abs(boot.ci_low - np.quantile(bs, 0.025)) < 0.25 * se
    assert abs(boot.ci_high - np.quantile(bs, 0.975)) < 0.25 * se


def test_likeliest_routes_equal_all_chains(spark):
    chances = {("a", "b"): 0.5, ("a", "c"): 0.1, ("a", "a"): 0.4, ("b", "c"): 0.9, ("b", "a"): 0.1, ("c", "d"): 1.0, ("d", "e"): 0.5, ("d", "b"): 0.5, ("e", "f"): 1.0, ("f", "g"): 1.0}
    rows = [(a, b, 1, p) for (a, b), p in chances.items()] + [("a", None, 1, 0.2), (None, "b", 1, 1.0)]
    got = {(r["from_path"], r["to_path"]): r for r in web.likeliest_routes(spark.createDataFrame(rows, "from_path string, to_path string, n long, probability double")).collect()}
    chains, best, clicks = {(p,): 1.0 for p in "abcdefg"}, {}, {}
    for n in range(1, 5):
        chains = {(*c, b): p * q for c, p in chains.items() for (a, b), q in chances.items() if a == c[-1]}
        for c, p in chains.items():
            ends = c[0], c[-1]
            best[ends], clicks[ends] = max(p, best.get(ends, 0)), clicks.get(ends, n)
    assert set(got) == {e for e in best if e[0] != e[1]}
    for ends, r in got.items():
        route = r["route"]
        assert r["n_clicks"] == clicks[ends] and abs(r["probability"] - best[ends]) < 1e-12
        assert (route[0], route[-1]) == ends and abs(np.prod([chances[s] for s in zip(route, route[1:])]) - best[ends]) < 1e-12
