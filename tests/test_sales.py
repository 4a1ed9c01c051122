import numpy as np
import pytest
from conftest import assert_same_rows, duck

from bizlens.plans import sales


@pytest.mark.parametrize(
    "job, sql",
    [
        (sales.sales_monthly_summary, sales.SALES_MONTHLY_SUMMARY_SQL),
        (sales.sales_gap_fill, sales.SALES_GAP_FILL_SQL),
        (sales.sales_autocorrelation, sales.SALES_AUTOCORRELATION_SQL),
        (sales.sales_calendar_gaps, sales.SALES_CALENDAR_GAPS_SQL),
        (sales.sales_control_chart, sales.SALES_CONTROL_CHART_SQL),
        (sales.sales_outlier_fence, sales.SALES_OUTLIER_FENCE_SQL),
        (sales.sales_type_year_pivot, sales.SALES_TYPE_YEAR_PIVOT_SQL),
        (sales.sales_decomposition, sales.SALES_DECOMPOSITION_SQL),
        (sales.sales_baseline_forecast, sales.SALES_BASELINE_FORECAST_SQL),
        (sales.sales_forecast_accuracy, sales.SALES_FORECAST_ACCURACY_SQL),
        (sales.sales_calendar_features, sales.SALES_CALENDAR_FEATURES_SQL),
        (sales.sales_robust_moments, sales.SALES_ROBUST_MOMENTS_SQL),
    ],
)
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_sales_reports_match_reference(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql), rel=1e-6, abs_tol=1e-6)


def test_dickey_fuller_matches_numpy(spark, mid_dir):
    got = sales.sales_stationarity_checks(spark, mid_dir).toPandas()
    filled = sales.sales_gap_fill(spark, mid_dir).toPandas().sort_values(["store", "dept", "week_date"])
    checked = 0
    for (store, dept), g in filled.groupby(["store", "dept"]):
        x = g.filled_sales.to_numpy()
        if len(x) < 10:
            continue
        y = np.diff(x)
        t = np.arange(1, len(x))
        X = np.column_stack([np.ones(len(y)), t, x[:-1]])
        beta, rss, *_ = np.linalg.lstsq(X, y, rcond=None)
        s2 = rss[0] / (len(y) - 3)
        se = np.sqrt(s2 * np.linalg.inv(X.T @ X)[2, 2])
        row = got[(got.store == store) & (got.dept == dept)].iloc[0]
        assert row.n_weeks == len(x)
        assert np.isclose(row.adf_stat, beta[2] / se, rtol=1e-6)
        checked += 1
    assert checked > 0


def test_rolling_backtest_equals_a_loop_over_slices(spark, small_dir):
    filled = sales.gap_fill(sales.load_sales(spark, small_dir))
    got = {(r["store"], r["dept"], r["slice"], r["model"]): r for r in sales.rolling_backtest(filled).collect()}
    wanted = 0
    for (store, dept), series in filled.toPandas().sort_values("week_date").groupby(["store", "dept"]):
        y, weeks = series.filled_sales.to_numpy(), series.week_date.to_numpy()
        for number in range(1, len(y)):
            n = len(y) - 13 * number
            if n < 52:
                break
            actual, train = y[n : n + 13], y[:n]
            forecasts = {
                "moving_average": np.full(13, train[-92:].mean()),
                "seasonal_naive": y[n - 52 : n - 39],
                "drift": train[-1] + np.arange(1, 14) * (train[-1] - train[0]) / (n - 1),
            }
            for model, f in forecasts.items():
                row = got[store, dept, number, model]
                assert (row["n_train"], row["first_week"]) == (n, weeks[n])
                assert np.isclose(row["mae"], np.abs(actual - f).mean()) and np.isclose(row["rmse"], np.sqrt(((actual - f) ** 2).mean()))
                wanted += 1
    assert wanted == len(got) > 0


def test_holiday_uplift_on_made_up_weeks(spark):
    import datetime

    start = datetime.date(2021, 1, 1)
    weeks = [(0, 10.0, False), (1, 16.0, True), (2, 12.0, False), (3, 20.0, True), (4, 9.0, True), (5, None, False), (7, 30.0, True), (8, 10.0, False)]
    rows = [(store, 1, start + datetime.timedelta(7 * w), s, h) for store in (1, 2) for w, s, h in weeks] + [(1, 2, start, 5.0, True), (1, 2, start + datetime.timedelta(7), 4.0, False)]
    table = spark.createDataFrame(rows, "store long, dept int, week_date date, weekly_sales double, is_holiday boolean")
    got = {r["dept"]: r for r in sales.uplift_tests(sales.holiday_uplifts(table)).collect()}
    uplifts = np.array([16 - 11, 20 - 12, 30 - 10] * 2)
    t = uplifts.mean() / (uplifts.std(ddof=1) / np.sqrt(6))
    one = got[1]
    assert (one["n"], one["df"]) == (6, 5) and np.isclose(one["t"], t) and one["p_greater"] < 0.05
    assert np.isclose(one["p_two_sided"], 2 * one["p_greater"]) and np.isclose((one["ci_low"] + one["ci_high"]) / 2, uplifts.mean())
    assert np.isclose((one["ci_high"] - one["ci_low"]) / 2, 2.570582 * uplifts.std(ddof=1) / np.sqrt(6))
    assert (got[2]["n"], got[2]["mean_uplift"], got[2]["t"], got[2]["ci_low"]) == (1, 1.0, None, None)


def test_seasonal_profile_equals_pandas(spark, small_dir):
    got = sales.sales_seasonal_profile(spark, small_dir).toPandas().set_index(["dept", "feature", "value"]).sort_index()
    table = sales.load_sales(spark, small_dir).toPandas().dropna(subset="weekly_sales")
    table["index"] = table.weekly_sales / table.groupby(["store", "dept"]).weekly_sales.transform("mean")
    dates = table.week_date.astype("datetime64[ns]").dt
    for feature, value in (("month", dates.month), ("week", dates.isocalendar().week)):
        wanted = table.groupby(["dept", value.rename("value")])["index"].describe()
        part = got.xs(feature, level="feature")
        assert len(part) == len(wanted)
        assert np.allclose(part[["n", "mean", "min", "q1", "median", "q3", "max"]], wanted[["count", "mean", "min", "25%", "50%", "75%", "max"]])
