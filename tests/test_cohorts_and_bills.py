import numpy as np
import pandas as pd
import pytest
from conftest import assert_same_rows, duck

from bizlens.plans import billing, retail, sales


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (retail.customer_cohort_retention, retail.COHORT_RETENTION_SQL),
    (sales.sales_rolling_backtest, sales.SALES_ROLLING_BACKTEST_SQL),
    (sales.sales_next_quarter, sales.SALES_NEXT_QUARTER_SQL),
])
def test_jobs_match_reference(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql), rel=1e-5)


def test_bills_equal_ordinary_least_squares(spark, mid_dir):
    subs = duck(mid_dir, "SELECT DISTINCT * FROM subscribers").drop_duplicates("customer_id").set_index("customer_id")
    x = np.column_stack([np.ones(len(subs)), pd.get_dummies(subs[billing.SERVICES].fillna("?")).to_numpy(float)])
    y = subs["monthly_charges"].to_numpy(float)
    inverse = np.linalg.pinv(x, rcond=1e-10)
    fitted, leverage, rank = x @ (inverse @ y), np.einsum("ij,ji->i", x, inverse), np.linalg.matrix_rank(x)
    s = np.sqrt(((y - fitted) ** 2).sum() / (len(y) - rank))
    got = billing.unusual_bills(spark, mid_dir).toPandas().set_index("customer_id").loc[subs.index]
    np.testing.assert_allclose(got["expected_charge"], fitted, atol=1e-7)
    from bizlens.functions.distributions import t_ppf

    reach = t_ppf(0.975, len(y) - rank) * s * np.sqrt(1 + leverage)
    np.testing.assert_allclose(got["high"] - got["low"], 2 * reach, rtol=1e-7)
    assert (got["unusual"] == (np.abs(y - fitted) > reach + 1e-6)).all()


def test_an_odd_bill_stands_out_and_few_bills_are_not_judged(spark):
    columns = ["customer_id", "monthly_charges", *billing.SERVICES]
    schema = "customer_id string, monthly_charges double, " + ", ".join(f"{c} string" for c in billing.SERVICES)
    bare, full = ["No"] * 9, [None] + ["Yes"] * 8
    rows = [(str(i), 20.0 + i % 2, *bare) for i in range(40)] + [("none", None, *full), ("odd", 90.0, *bare)]
    got = {r.customer_id: r for r in billing.bill_check(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 42 and [c for c, r in got.items() if r.unusual] == ["odd"]
    assert got["none"].unusual is None
    single = billing.bill_check(spark.createDataFrame(rows[:1], schema)).first()
    assert single.expected_charge == 20.0 and single.low is None and single.unusual is None
    assert billing.bill_check(spark.createDataFrame([], schema)).columns[:2] == columns[:2]
