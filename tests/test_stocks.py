import numpy as np
import pytest
from conftest import assert_same_rows, duck

from bizlens.operators.frontier import long_only_frontier
from bizlens.plans import stocks


@pytest.mark.parametrize(
    "job, sql",
    [
        (stocks.stock_returns, stocks.STOCK_RETURNS_SQL),
        (stocks.period_returns, stocks.PERIOD_RETURNS_SQL),
        (stocks.rolling_bands, stocks.ROLLING_BANDS_SQL),
        (stocks.rolling_market_correlation, stocks.ROLLING_MARKET_CORRELATION_SQL),
        (stocks.return_correlation_matrix, stocks.RETURN_CORRELATION_MATRIX_SQL),
        (stocks.pair_portfolio_risk, stocks.PAIR_PORTFOLIO_RISK_SQL),
    ],
)
def test_stock_reports_match_reference(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), duck(mid_dir, sql), rel=1e-6, abs_tol=1e-7)


def test_odd_rows_handled(spark, odd_dir):
    assert_same_rows(stocks.stock_returns(spark, odd_dir), duck(odd_dir, stocks.STOCK_RETURNS_SQL))


def test_frontier_weights_are_long_only_and_sum_to_one(spark, mid_dir):
    got = stocks.efficient_frontier(spark, mid_dir).toPandas()
    assert (got.weight >= -1e-9).all()
    sums = got.groupby("target_return").weight.sum()
    assert np.allclose(sums, 1.0)
    # Portfolio return meets its target where the target is attainable.
    per = got.groupby("target_return").exp_return.first()
    assert np.allclose(per.index, per.values, atol=1e-6)


def test_frontier_found_in_parts_is_as_calm_as_solved_whole(spark):
    rng = np.random.default_rng(3)
    n = 60
    returns = rng.normal(size=(400, 4)) @ rng.normal(0, 0.1, (4, n)) + rng.normal(0, rng.uniform(0.05, 0.3, n), (400, n))
    mu, cov = rng.normal(0.08, 0.05, n), np.cov(returns.T)
    single = spark.createDataFrame([(f"s{i:02d}", float(mu[i]), float(cov[i, i])) for i in range(n)], "symbol string, mu double, var double")
    pairs = [(f"s{i:02d}", f"s{j:02d}", float(cov[i, j])) for i in range(n) for j in range(n) if i != j]
    pairs = spark.createDataFrame(pairs, "symbol_i string, symbol_j string, c double")
    whole, parts = (long_only_frontier(single, pairs, 6, at_once).toPandas().groupby("target_return") for at_once in (n, 8))
    assert np.allclose(parts.weight.sum(), 1) and (parts.size() == n).all()
    assert np.allclose(parts.exp_return.first(), parts.sd.first().index)
    assert np.allclose(parts.sd.first(), whole.sd.first(), rtol=1e-5)


def test_rolling_regression_equals_numpy(spark):
    rng = np.random.default_rng(6)
    n = 160
    day, volume = np.arange(16000.0, 16000 + n), np.round(rng.lognormal(15, 1, n))
    frames = {"free": (volume, 20 + 1e-7 * volume + 0.1 * day + rng.normal(size=n)), "flat": (np.full(n, 7e6), day * 2.0), "line": (1e6 + 5 * day, day), "still": (volume, np.full(n, 12.5))}
    rows = [(name, float(d), float(v), float(y)) for name, (vs, ys) in frames.items() for d, v, y in zip(day, vs, ys)]
    table = spark.createDataFrame(rows, "symbol string, day double, volume double, adjusted double")
    got = stocks.rolling_regression(table, "symbol", "day", "adjusted", ("volume", "day"), 90).toPandas()
    assert (got.groupby("symbol").size() == n - 89).all()
    columns = ["volume_coef", "day_coef", "fitted", "r_squared"]
    assert got[got.symbol.isin(["flat", "line"])][columns].isna().all().all()
    still = got[got.symbol == "still"]
    assert still.r_squared.isna().all() and np.allclose(still.fitted, 12.5)
    for end, row in enumerate(got[got.symbol == "free"].sort_values("day").itertuples(), 90):
        part = slice(end - 90, end)
        v, d, y = volume[part], day[part], frames["free"][1][part]
        x = np.column_stack([np.ones(90), (v - v.mean()) / v.std(), d - d.mean()])
        b = np.linalg.lstsq(x, y, rcond=None)[0]
        wanted = [b[1] / v.std(), b[2], x[-1] @ b, 1 - ((y - x @ b) ** 2).sum() / ((y - y.mean()) ** 2).sum()]
        assert np.allclose([getattr(row, c) for c in columns], wanted, rtol=1e-7)
