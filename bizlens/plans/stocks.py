"""Daily stock prices: returns, period returns, rolling bands and portfolio risk.

All per-symbol work is a window partitioned by symbol and ordered by date,
so a symbol's history is one sorted run inside one task and the symbols are
spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.operators.frontier import long_only_frontier
from bizlens.operators.gram import pairwise_products
from bizlens.session import run_path, store
from bizlens.sources import distinct_rows, read_table


def clean_prices(prices: DataFrame) -> DataFrame:
    """Exact repeats once, rows without an adjusted price dropped."""
    return distinct_rows(prices.select("symbol", "date", "adjusted").where(F.col("adjusted").isNotNull()))


def daily_returns(prices: DataFrame, window_rows: int = 91) -> DataFrame:
    """Lag, change, relative change, additive growth and trailing mean per symbol.

    The trailing mean spans the current and ``window_rows - 1`` preceding rows
    and is computed before each symbol's first row is dropped.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")
    staged = (
        prices.withColumn("_n", F.row_number().over(by_date))
        .withColumn("lag_1", F.lag("adjusted").over(by_date))
        .withColumn("roll_avg", F.avg("adjusted").over(by_date.rowsBetween(-(window_rows - 1), 0)))
        .where(F.col("_n") > 1)
        .withColumn("diff_1", F.col("adjusted") - F.col("lag_1"))
        .withColumn("pct_diff_1", F.when(F.col("lag_1") != 0, F.col("diff_1") / F.col("lag_1")))
    )
    running = by_date.rowsBetween(Window.unboundedPreceding, 0)
    return staged.withColumn("growth", F.lit(1.0) + F.sum("pct_diff_1").over(running)).select(
        "symbol", "date", "adjusted", "lag_1", "diff_1", "pct_diff_1", "growth", "roll_avg"
    )


def stock_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns per symbol with a 91-row trailing mean of the adjusted price."""
    return daily_returns(clean_prices(read_table(spark, data_dir, "stock_prices")))


def load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_returns(clean_prices(read_table(spark, data_dir, "stock_prices")))


PERIODS = ("month", "quarter", "year")


def period_returns_frame(prices: DataFrame) -> DataFrame:
    """Summed daily changes and close-to-close returns per symbol, period type and period.

    Each price row is tagged with its three period starts and a single
    aggregate produces all period types in one shuffle.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")
    daily = prices.withColumn("_lag", F.lag("adjusted").over(by_date)).withColumn(
        "_pct", F.when(F.col("_lag") != 0, (F.col("adjusted") - F.col("_lag")) / F.col("_lag"))
    )
    tagged = daily.select(
        "symbol", "date", "adjusted", "_lag", "_pct",
        F.explode(F.array(*[
            F.struct(F.lit(p).alias("period_type"), F.trunc("date", p).alias("period_start")) for p in PERIODS
        ])).alias("_p"),
    ).select("symbol", "date", "adjusted", "_lag", "_pct", "_p.*")
    per = tagged.groupBy("symbol", "period_type", "period_start").agg(
        F.coalesce(F.sum(F.when(F.col("_lag").isNotNull(), F.col("_pct"))), F.lit(0.0)).alias("return_sum"),
        F.count_if(F.col("_lag").isNotNull()).alias("n_days"),
        F.max_by("adjusted", "date").alias("_last"),
        F.min_by("adjusted", "date").alias("_first"),
    )
    prev = Window.partitionBy("symbol", "period_type").orderBy("period_start")
    return per.withColumn("_prev_last", F.lag("_last").over(prev)).select(
        "symbol", "period_type", "period_start", "return_sum", "n_days",
        (F.try_divide(F.col("_last"), F.coalesce(F.col("_prev_last"), F.col("_first"))) - 1).alias("period_return"),
    )


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly, quarterly and yearly returns per symbol."""
    return period_returns_frame(clean_prices(read_table(spark, data_dir, "stock_prices")))


def rolling_bands(spark: SparkSession, data_dir: str, width: int = 28) -> DataFrame:
    """Rolling mean, sample sd and two-sigma bands over full ``width``-row frames."""
    prices = clean_prices(read_table(spark, data_dir, "stock_prices"))
    frame = Window.partitionBy("symbol").orderBy("date").rowsBetween(-(width - 1), 0)
    full = F.count(F.lit(1)).over(frame) == width
    out = prices.withColumn("roll_mean", F.when(full, F.avg("adjusted").over(frame))).withColumn(
        "roll_sd", F.when(full, F.stddev_samp("adjusted").over(frame))
    )
    return out.select(
        "symbol", "date", "adjusted", "roll_mean", "roll_sd",
        (F.col("roll_mean") + 2 * F.col("roll_sd")).alias("hi_95"),
        (F.col("roll_mean") - 2 * F.col("roll_sd")).alias("lo_95"),
    )


def _guarded_corr(x: str, y: str, w) -> Column:
    """Pearson correlation over a window frame, null when either side is constant."""
    cov = F.covar_samp(x, y).over(w)
    sx, sy = F.stddev_samp(x).over(w), F.stddev_samp(y).over(w)
    return F.when((sx > 0) & (sy > 0), cov / (sx * sy))


def rolling_market_correlation(spark: SparkSession, data_dir: str, width: int = 30) -> DataFrame:
    """30-row rolling and whole-period correlation of each symbol with the equal-weight market.

    The market series has one row per trading day (bounded by the calendar,
    not by the data volume), so it is broadcast to the returns.
    """
    returns = load_returns(spark, data_dir).select("symbol", "date", "pct_diff_1")
    market = returns.groupBy("date").agg(F.avg("pct_diff_1").alias("market"))
    joined = returns.join(F.broadcast(market), "date")
    by_date = Window.partitionBy("symbol").orderBy("date")
    frame = by_date.rowsBetween(-(width - 1), 0)
    whole = Window.partitionBy("symbol")
    return joined.select(
        "symbol", "date", "pct_diff_1", "market",
        F.when(F.row_number().over(by_date) >= width, _guarded_corr("pct_diff_1", "market", frame)).alias("rolling_corr"),
        _guarded_corr("pct_diff_1", "market", whole).alias("static_corr"),
    )


def rolling_regression(df: DataFrame, key: str, order: str, y: str, x: tuple[str, str], width: int) -> DataFrame:
    """Least squares of ``y`` on two columns and an intercept over each row and the ``width - 1`` before it.

    Adds a coefficient per column, the ``fitted`` value of the current row and
    ``r_squared``. The sums are centred within each frame, so large levels such as
    volumes or day numbers cost no precision. Coefficients are null where the two
    columns do not determine them.
    """
    by_order = Window.partitionBy(key).orderBy(order)
    frame = by_order.rowsBetween(-(width - 1), 0)
    a, b = x
    moments = {"_n": F.count(F.lit(1)).over(frame)}
    moments |= {f"_m_{c}": F.avg(c).over(frame) for c in (a, b, y)}
    moments |= {f"_{p}_{q}": F.covar_pop(p, q).over(frame) for p, q in ((a, a), (b, b), (y, y), (a, b), (a, y), (b, y))}
    full = df.withColumns(moments).where(F.col("_n") == width)
    aa, bb, yy, ab, ay, by = (F.col(f"_{p}_{q}") for p, q in ((a, a), (b, b), (y, y), (a, b), (a, y), (b, y)))
    det = aa * bb - ab * ab
    solved = det > 1e-11 * aa * bb
    slopes = {f"{a}_coef": F.when(solved, (bb * ay - ab * by) / det), f"{b}_coef": F.when(solved, (aa * by - ab * ay) / det)}
    sa, sb = F.col(f"{a}_coef"), F.col(f"{b}_coef")
    return full.withColumns(slopes).withColumns({
        "fitted": F.col(f"_m_{y}") + sa * (F.col(a) - F.col(f"_m_{a}")) + sb * (F.col(b) - F.col(f"_m_{b}")),
        "r_squared": F.when(yy > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), (sa * ay + sb * by) / yy)) + sa * 0),
    }).drop(*moments)


def rolling_price_regression(spark: SparkSession, data_dir: str, width: int = 90) -> DataFrame:
    """How each symbol's price moves with volume and time over the last ``width`` trading days."""
    prices = distinct_rows(read_table(spark, data_dir, "stock_prices")).where(F.col("adjusted").isNotNull())
    prices = prices.select("symbol", "date", "adjusted", F.col("volume").cast("double").alias("volume"), F.unix_date("date").cast("double").alias("day"))
    fitted = rolling_regression(prices, "symbol", "date", "adjusted", ("volume", "day"), width)
    return fitted.select("symbol", "date", "volume_coef", "day_coef", "fitted", "r_squared")


def pair_moments(series: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Common-time sums for every ordered pair of series (blocked, no per-date pair lists)."""
    vals = {
        "x": F.col(value),
        "x2": F.col(value) * F.col(value),
        "one": F.lit(1.0),
    }
    prods = {"sa": ("x", "one"), "sb": ("one", "x"), "saa": ("x2", "one"), "sbb": ("one", "x2"), "sab": ("x", "x")}
    return pairwise_products(series.where(F.col(value).isNotNull()), time, key, vals, prods)


def _pair_stats(m: DataFrame, a: str, b: str) -> DataFrame:
    n = F.col("n_common")
    cov = (F.col("sab") - F.col("sa") * F.col("sb") / n) / (n - 1)
    va = (F.col("saa") - F.col("sa") * F.col("sa") / n) / (n - 1)
    vb = (F.col("sbb") - F.col("sb") * F.col("sb") / n) / (n - 1)
    return m.select(
        F.col(a + "_i").alias(a), F.col(a + "_j").alias(b), n.alias("n_days"),
        F.when((n >= 2) & (va > 0) & (vb > 0), cov / F.sqrt(va * vb)).alias("correlation"),
        F.when(n >= 2, cov).alias("covariance"),
    )


def return_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation and sample covariance of daily returns for every symbol pair."""
    returns = load_returns(spark, data_dir)
    m = pair_moments(returns, "symbol", "date", "pct_diff_1")
    return _pair_stats(m.where(F.col("symbol_i") < F.col("symbol_j")), "symbol", "symbol_b").withColumnRenamed(
        "symbol", "symbol_a"
    )


def yearly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_returns(spark, data_dir).where(F.col("period_type") == "year").select(
        "symbol", F.year("period_start").alias("year"), "period_return"
    )


def pair_portfolio_risk(spark: SparkSession, data_dir: str, weights=(0.25, 0.5, 0.75)) -> DataFrame:
    """Return, variance, risk and Sharpe ratio of two-stock portfolios at fixed weights."""
    yearly = yearly_returns(spark, data_dir).cache()
    single = yearly.groupBy("symbol").agg(
        F.avg("period_return").alias("mu"), F.var_samp("period_return").alias("var")
    )
    m = pair_moments(yearly, "symbol", "year", "period_return").where(F.col("symbol_i") < F.col("symbol_j"))
    n = F.col("n_common")
    pairs = m.select(
        F.col("symbol_i").alias("symbol_a"), F.col("symbol_j").alias("symbol_b"),
        F.when(n >= 2, (F.col("sab") - F.col("sa") * F.col("sb") / n) / (n - 1)).alias("cov"),
    )
    a = single.select(F.col("symbol").alias("symbol_a"), F.col("mu").alias("mu_a"), F.col("var").alias("var_a"))
    b = single.select(F.col("symbol").alias("symbol_b"), F.col("mu").alias("mu_b"), F.col("var").alias("var_b"))
    # A pair without two common years has no covariance and hence no risk figures.
    full = a.join(b, F.col("symbol_a") < F.col("symbol_b")).join(pairs, ["symbol_a", "symbol_b"], "left")
    wa = F.explode(F.array(*[F.lit(float(w)) for w in weights])).alias("weight_a")
    staged = full.select("*", wa)
    wb = 1 - F.col("weight_a")
    var = (F.col("weight_a") ** 2 * F.col("var_a") + wb**2 * F.col("var_b")
           + 2 * F.col("weight_a") * wb * F.col("cov"))
    ret = F.col("weight_a") * F.col("mu_a") + wb * F.col("mu_b")
    return staged.select(
        "symbol_a", "symbol_b", "weight_a", ret.alias("exp_return"), var.alias("variance"),
        F.sqrt(var).alias("sd"),
    ).withColumn("sharpe", F.when(F.col("sd") > 0, F.col("exp_return") / F.col("sd")))


def efficient_frontier(spark: SparkSession, data_dir: str, n_targets: int = 20) -> DataFrame:
    """Least-variance long-only portfolio for a grid of target yearly returns.

    The covariances of all pairs stay in Spark; the driver solves small quadratic
    programmes for the symbols that matter. Output: one row per (target_return, symbol)
    with its weight, plus the portfolio's return, sd and Sharpe ratio repeated.
    """
    yearly = yearly_returns(spark, data_dir).cache()
    single = yearly.groupBy("symbol").agg(F.avg("period_return").alias("mu"), F.var_samp("period_return").alias("var")).dropna()
    single = store(single, run_path(spark, "symbol_risks"))
    n = F.col("n_common")
    pairs = pair_moments(yearly, "symbol", "year", "period_return").where(n >= 2)
    cov = pairs.select("symbol_i", "symbol_j", ((F.col("sab") - F.col("sa") * F.col("sb") / n) / (n - 1)).alias("c"))
    return long_only_frontier(single, store(cov, run_path(spark, "symbol_covariances")), n_targets)


STOCK_RETURNS_SQL = """
WITH p AS (SELECT DISTINCT symbol, date, adjusted FROM stock_prices WHERE adjusted IS NOT NULL),
s AS (SELECT symbol, date, adjusted,
             row_number() OVER (PARTITION BY symbol ORDER BY date) AS n,
             lag(adjusted) OVER (PARTITION BY symbol ORDER BY date) AS lag_1,
             avg(adjusted) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 90 PRECEDING AND CURRENT ROW)
               AS roll_avg
      FROM p),
d AS (SELECT *, adjusted - lag_1 AS diff_1,
             CASE WHEN lag_1 <> 0 THEN (adjusted - lag_1) / lag_1 END AS pct_diff_1 FROM s WHERE n > 1)
SELECT symbol, date, adjusted, lag_1, diff_1, pct_diff_1,
       1 + sum(pct_diff_1) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS growth, roll_avg
FROM d
"""

PERIOD_RETURNS_SQL = """
WITH p AS (SELECT DISTINCT symbol, date, adjusted FROM stock_prices WHERE adjusted IS NOT NULL),
d AS (SELECT *, lag(adjusted) OVER (PARTITION BY symbol ORDER BY date) AS lg FROM p),
t AS (SELECT d.*, k.period_type, CAST(date_trunc(k.period_type, date) AS DATE) AS period_start
      FROM d, (VALUES ('month'), ('quarter'), ('year')) k(period_type)),
a AS (SELECT symbol, period_type, period_start,
             coalesce(sum(CASE WHEN lg IS NOT NULL AND lg <> 0 THEN (adjusted - lg) / lg END), 0) AS return_sum,
             count(lg) AS n_days, arg_max(adjusted, date) AS last_p, arg_min(adjusted, date) AS first_p
      FROM t GROUP BY ALL)
SELECT symbol, period_type, period_start, return_sum, n_days,
       last_p / coalesce(lag(last_p) OVER (PARTITION BY symbol, period_type ORDER BY period_start), first_p) - 1
         AS period_return
FROM a
"""

ROLLING_BANDS_SQL = """
WITH p AS (SELECT DISTINCT symbol, date, adjusted FROM stock_prices WHERE adjusted IS NOT NULL),
r AS (SELECT symbol, date, adjusted,
             count(*) OVER w AS n, avg(adjusted) OVER w AS m, stddev_samp(adjusted) OVER w AS s
      FROM p WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW))
SELECT symbol, date, adjusted, CASE WHEN n = 28 THEN m END AS roll_mean, CASE WHEN n = 28 THEN s END AS roll_sd,
       CASE WHEN n = 28 THEN m + 2 * s END AS hi_95, CASE WHEN n = 28 THEN m - 2 * s END AS lo_95
FROM r
"""

RETURN_CORRELATION_MATRIX_SQL = f"""
WITH r AS ({STOCK_RETURNS_SQL}),
x AS (SELECT symbol, date, pct_diff_1 FROM r WHERE pct_diff_1 IS NOT NULL),
j AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.pct_diff_1 AS xa, b.pct_diff_1 AS xb
      FROM x a JOIN x b ON a.date = b.date AND a.symbol < b.symbol)
SELECT symbol_a, symbol_b, count(*) AS n_days,
       CASE WHEN count(*) >= 2 AND var_samp(xa) > 0 AND var_samp(xb) > 0
            THEN covar_samp(xa, xb) / sqrt(var_samp(xa) * var_samp(xb)) END AS correlation,
       CASE WHEN count(*) >= 2 THEN covar_samp(xa, xb) END AS covariance
FROM j GROUP BY symbol_a, symbol_b
"""

PAIR_PORTFOLIO_RISK_SQL = f"""
WITH pr AS ({PERIOD_RETURNS_SQL}),
y AS (SELECT symbol, year(period_start) AS yr, period_return FROM pr WHERE period_type = 'year'),
s AS (SELECT symbol, avg(period_return) AS mu, var_samp(period_return) AS v FROM y GROUP BY symbol),
c AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b,
             CASE WHEN count(*) >= 2 THEN covar_samp(a.period_return, b.period_return) END AS cov
      FROM y a JOIN y b ON a.yr = b.yr AND a.symbol < b.symbol GROUP BY ALL),
w AS (SELECT * FROM (VALUES (0.25), (0.5), (0.75)) t(weight_a)),
f AS (SELECT sa.symbol AS symbol_a, sb.symbol AS symbol_b, w.weight_a,
             w.weight_a * sa.mu + (1 - w.weight_a) * sb.mu AS exp_return,
             w.weight_a ^ 2 * sa.v + (1 - w.weight_a) ^ 2 * sb.v + 2 * w.weight_a * (1 - w.weight_a) * c.cov AS variance
      FROM s sa JOIN s sb ON sa.symbol < sb.symbol LEFT JOIN c ON c.symbol_a = sa.symbol AND c.symbol_b = sb.symbol CROSS JOIN w)
SELECT *, sqrt(variance) AS sd, CASE WHEN sqrt(variance) > 0 THEN exp_return / sqrt(variance) END AS sharpe FROM f
"""

ROLLING_MARKET_CORRELATION_SQL = f"""
WITH r AS ({STOCK_RETURNS_SQL}),
m AS (SELECT date, avg(pct_diff_1) AS market FROM r GROUP BY date),
j AS (SELECT r.symbol, r.date, r.pct_diff_1, m.market FROM r JOIN m USING (date)),
w AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn,
             covar_samp(pct_diff_1, market) OVER f AS c, stddev_samp(pct_diff_1) OVER f AS sx,
             stddev_samp(market) OVER f AS sy,
             covar_samp(pct_diff_1, market) OVER (PARTITION BY symbol) AS c2,
             stddev_samp(pct_diff_1) OVER (PARTITION BY symbol) AS sx2,
             stddev_samp(market) OVER (PARTITION BY symbol) AS sy2
      FROM j WINDOW f AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT symbol, date, pct_diff_1, market,
       CASE WHEN rn >= 30 AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS rolling_corr,
       CASE WHEN sx2 > 0 AND sy2 > 0 THEN c2 / (sx2 * sy2) END AS static_corr
FROM w
"""
