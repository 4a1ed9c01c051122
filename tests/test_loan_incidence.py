"""Gray's test on made-up lifetimes with and without a planted difference."""

import numpy as np
import pytest

from bizlens.functions.distributions import chi2_sf
from bizlens.plans import loan_incidence


def lifetimes(rng, n, effect):
    """Group, time and cause ('prepaid', 'default' or none); group b prepays ``effect`` times as fast."""
    group = rng.choice(["a", "b"], n)
    own = np.ceil(rng.exponential(15 / np.where(group == "b", effect, 1)))
    other, end = np.ceil(rng.exponential(20, n)), np.ceil(rng.uniform(5, 40, n))
    time = np.minimum(np.minimum(own, other), end)
    cause = np.where(time == own, "prepaid", np.where(time == other, "default", None))
    return [(str(g), int(t), c) for g, t, c in zip(group, time, cause, strict=True)]


def counts(rows):
    tables = [np.zeros((60, 2)) for _ in range(3)]
    for g, t, c in rows:
        tables[0][t, "ab".index(g)] += 1
        if c:
            tables[1 if c == "prepaid" else 2][t, "ab".index(g)] += 1
    return tables


def test_level_and_power():
    rng = np.random.default_rng(4)
    noise = [chi2_sf(loan_incidence.gray_test(*counts(lifetimes(rng, 300, 1)))[1], 1) for _ in range(400)]
    assert 0.02 < np.mean(np.array(noise) < 0.05) < 0.09 and 0.4 < np.mean(np.array(noise) < 0.5) < 0.6
    planted = [chi2_sf(loan_incidence.gray_test(*counts(lifetimes(rng, 300, 2)))[1], 1) for _ in range(40)]
    assert np.mean(np.array(planted) < 0.05) > 0.9


def test_one_row_per_cause_and_group(spark):
    rows = lifetimes(np.random.default_rng(7), 500, 2)
    table = spark.createDataFrame(rows, "loan_purpose string, time int, cause string")
    found = {r[:2]: r for r in loan_incidence.incidence_tests(table)}
    assert len(found) == 6
    for cause in ("prepaid", "default"):
        a, b = found[cause, "a"], found[cause, "b"]
        assert a[3] + b[3] == sum(r[2] == cause for r in rows) == pytest.approx(a[4] + b[4])
        assert a[5:7] == b[5:7] and a[6] == 1 and a[2] + b[2] == 500
    assert found["prepaid", "a"][7] < 0.001
    assert found["other", "a"][3:] == (0, 0.0, None, None, None)


def test_single_group_has_no_test(spark):
    table = spark.createDataFrame([("a", 1, "prepaid"), ("a", 2, None)], "loan_purpose string, time int, cause string")
    assert loan_incidence.incidence_tests(table)[0] == ("prepaid", "a", 2, 1, 1.0, None, None, None)
