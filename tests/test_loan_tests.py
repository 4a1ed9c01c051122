"""Pairwise group tests against published quantiles and plain ranks."""

import numpy as np
import pandas as pd
import pytest

from bizlens.functions import distributions as dist
from bizlens.plans import loan_tests


@pytest.mark.parametrize(("p", "k", "df", "table"), [(0.95, 3, 10, 3.877), (0.95, 5, 20, 4.232), (0.95, 2, 5, 3.635), (0.99, 4, 12, 5.502), (0.95, 3, 1e6, 3.314), (0.95, 10, 30, 4.824)])
def test_studentized_range_quantiles(p, k, df, table):
    assert dist.studentized_range_ppf(p, k, df) == pytest.approx(table, abs=2e-3)
    assert dist.studentized_range_sf(table, k, df) == pytest.approx(1 - p, abs=1e-4)


def test_two_groups_agree_with_the_t_test():
    for t, df in ((0.3, 4), (2.5, 9), (8.0, 40)):
        assert dist.studentized_range_sf(t * np.sqrt(2), 2, df) == pytest.approx(dist.t_two_sided(t, df), rel=1e-6)


def test_rank_sums_match_plain_ranks(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"g": rng.choice(list("abcd"), 700, p=[0.6, 0.2, 0.15, 0.05]), "x": rng.integers(0, 40, 700) / 4.0})
    found = {r[:2]: r for r in loan_tests.group_tests(spark.createDataFrame(rows), "g", "x")}
    assert len(found) == 6
    for (a, b), r in found.items():
        pair = rows[rows.g.isin([a, b])]
        ranks, n_a, n_b = pair.x.rank(), (pair.g == a).sum(), (pair.g == b).sum()
        w, n = ranks[pair.g == a].sum() - n_a * (n_a + 1) / 2, len(pair)
        ties = (pair.x.value_counts() ** 3 - pair.x.value_counts()).sum()
        z = max(abs(w - n_a * n_b / 2) - 0.5, 0) / np.sqrt(n_a * n_b / 12 * (n + 1 - ties / (n * (n - 1))))
        assert r[6] == w and r[7] == pytest.approx(2 * dist.norm_sf(z))
        assert r[2] == pytest.approx(pair.x[pair.g == a].mean() - pair.x[pair.g == b].mean())
        assert (r[3] > 0 or r[4] < 0) == (r[5] < 0.05)


def test_equal_values_have_no_tests(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0), ("b", None), (None, 2.0)], "g string, x double")
    assert loan_tests.group_tests(rows, "g", "x") == [("a", "b", 0.0, None, None, None, 1.0, None)]


def test_loan_purposes(spark, mid_dir):
    found = loan_tests.loan_rate_group_tests(spark, mid_dir).toPandas()
    assert (found.group_a < found.group_b).all() and found[["p_tukey", "p_rank_sum"]].stack().between(0, 1).all()


def test_drivers_drop_repeats_of_better_features(spark):
    rng = np.random.default_rng(8)
    y = rng.integers(0, 2, 500)
    table = pd.DataFrame({"y": y, "best": y + rng.normal(size=500), "flat": 3.0, "other": 0.5 * y + rng.normal(size=500)})
    table["repeat"] = -table.best + 0.2 * rng.normal(size=500)
    table.loc[::5, "other"] = None
    features = ["flat", "repeat", "best", "other"]
    rows = {r[0]: r for r in loan_tests.drivers(spark.createDataFrame(table.astype(object).where(table.notna(), None)), features, "y")}
    for f in ("best", "repeat", "other"):
        assert rows[f][2] == pytest.approx(table[[f, "y"]].corr().iloc[0, 1])
    first, second = sorted(("best", "repeat"), key=lambda f: -abs(rows[f][2]))
    assert rows[first][3:] == (1, True, None) and rows[second][3:] == (2, False, first)
    assert rows["other"][1] == 400 and rows["other"][3:] == (3, True, None)
    assert rows["flat"][2:] == (None, 4, False, None)
