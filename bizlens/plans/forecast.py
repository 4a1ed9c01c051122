"""Forecasting many weekly sales series: one global learned model and per-series models.

The global model is one MLlib regressor over all series (calendar facts,
lags of at least 13 weeks and training-week level). Per-series models
(exponential smoothing, autoregressive integrated models) run in
``applyInPandas``: a series is bounded by its calendar length (143 weeks
here), so each group is small, and the many series spread over all tasks.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.plans.sales import SERIES, backtest_forecasts, gap_fill, indexed_series, load_sales
from bizlens.session import run_path, ship_package

HORIZON = 13


def _calendar(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    weeks = sales.groupBy("week_date").agg(F.max(F.col("is_holiday").cast("double")).alias("holiday"))
    stores = sales.groupBy("store").agg(F.first("store_type").alias("store_type"), F.max("store_size").cast("double").alias("store_size"))
    return weeks, stores


def _features(frame: DataFrame, weeks: DataFrame, stores: DataFrame) -> DataFrame:
    w = Window.partitionBy(*SERIES).orderBy("i")
    f = frame
    for k in (13, 26, 52):
        f = f.withColumn(f"lag_{k}", F.coalesce(F.lag("y", k).over(w), F.col("level")))
    f = f.join(F.broadcast(weeks), "week_date", "left").join(F.broadcast(stores), "store", "left")
    return f.withColumn("woy", F.weekofyear("week_date").cast("double")).withColumn("month", F.month("week_date").cast("double")).withColumn(
        "year", F.year("week_date").cast("double")
    ).withColumn("holiday", F.coalesce("holiday", F.lit(0.0))).withColumn("dept_d", F.col("dept").cast("double"))


FEATURES = ["woy", "month", "year", "holiday", "store_size", "store_type_i", "dept_d", "level", "lag_13", "lag_26", "lag_52"]


def _model():
    return Pipeline(stages=[
        StringIndexer(inputCol="store_type", outputCol="store_type_i", handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(labelCol="target", maxIter=30, maxDepth=5, stepSize=0.2, seed=5),
    ])


def holdout_forecast(filled: DataFrame, weeks: DataFrame, stores: DataFrame) -> DataFrame:
    """Each series' last 13 weeks by one model that learned from the earlier weeks of all series."""
    s = indexed_series(filled).where(F.col("n") >= HORIZON + 1).withColumn("r", F.col("n") - F.col("i"))
    s = s.withColumn("y", F.col("filled_sales"))
    level = s.groupBy(*SERIES).agg(F.avg(F.when(F.col("r") > HORIZON, F.col("y"))).alias("level"))
    f = _features(s.join(level, SERIES), weeks, stores).withColumn("target", F.col("y") - F.col("level")).cache()
    model = _model().fit(f.where((F.col("r") > HORIZON) & F.col("target").isNotNull()))
    return model.transform(f.where(F.col("r") <= HORIZON)).select(
        *SERIES, "week_date", F.col("y").alias("actual"), (F.col("level") + F.col("prediction")).alias("forecast")
    )


def sales_model_forecast(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Global boosted-tree forecast of each series' last 13 weeks; refit and forecast 13 weeks ahead."""
    sales = load_sales(spark, data_dir).cache()
    weeks, stores = _calendar(sales)
    filled = gap_fill(sales)
    hold = holdout_forecast(filled, weeks, stores)
    s = indexed_series(filled).where(F.col("n") >= HORIZON + 1).withColumn("y", F.col("filled_sales"))
    # Refit on every week and forecast the 13 weeks after each series ends.
    full_level = s.groupBy(*SERIES).agg(F.avg("y").alias("level"), F.max("week_date").alias("_end"), F.max("i").alias("_last"))
    future = full_level.select(*SERIES, "level", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("_h"), "_end", "_last").select(
        *SERIES, "level", F.date_add("_end", F.col("_h") * 7).alias("week_date"), (F.col("_last") + F.col("_h")).alias("i"),
        F.lit(None).cast("double").alias("y"),
    )
    past = s.join(full_level.select(*SERIES, "level"), SERIES).select(*SERIES, "level", "week_date", "i", "y")
    allf = _features(past.unionByName(future), weeks, stores).withColumn("target", F.col("y") - F.col("level"))
    refit = _model().fit(allf.where(F.col("target").isNotNull()))
    ahead = refit.transform(allf.where(F.col("y").isNull())).select(*SERIES, "week_date", (F.col("level") + F.col("prediction")).alias("forecast"))
    ahead.write.mode("overwrite").parquet(output or run_path(spark, "sales_model_forecast_ahead"))
    return hold


def forecast_ensemble(sales: DataFrame) -> DataFrame:
    """Three forecasts of each series' last 13 weeks and their mean, median and accuracy-weighted combinations.

    A forecast weighs by the inverse of its error on the 13 weeks before, forecast from
    the weeks before those. Series too short for that, or without reported sales, are left out.
    """
    sales = sales.cache()
    weeks, stores = _calendar(sales)
    filled = gap_fill(sales).where("filled_sales IS NOT NULL").cache()
    earlier = indexed_series(filled).where(F.col("i") < F.col("n") - HORIZON).select(filled.columns)
    simple = backtest_forecasts(filled, HORIZON).where("slice <= 2 AND model <> 'drift'").select(
        *SERIES, "slice", "week_date", F.col("model").alias("method"), "actual", "forecast")
    learned = [holdout_forecast(part, weeks, stores).select(*SERIES, F.lit(k).alias("slice"), "week_date", F.lit("global_model").alias("method"), "actual", "forecast")
               for k, part in ((1, filled), (2, earlier))]
    every = simple.unionByName(learned[0]).unionByName(learned[1]).cache()
    error = F.sqrt(F.avg((F.col("actual") - F.col("forecast")) ** 2))
    judged = every.where("slice = 2").groupBy(*SERIES, "method").agg(error.alias("e"))
    of_series = Window.partitionBy(*SERIES)
    exact = F.sum((F.col("e") == 0).cast("int")).over(of_series)
    weight = F.when(exact > 0, (F.col("e") == 0).cast("int") / exact).otherwise(F.try_divide(F.lit(1.0), "e") / F.sum(F.try_divide(F.lit(1.0), "e")).over(of_series))
    judged = judged.withColumn("_members", F.count(F.lit(1)).over(of_series)).where("_members = 3").select(*SERIES, "method", weight.alias("weight"))
    members = every.where("slice = 1").join(judged, [*SERIES, "method"]).select(*SERIES, "week_date", "method", "actual", "forecast", "weight")
    weighted = F.sum(F.col("weight") * F.col("forecast"))
    combined = members.groupBy(*SERIES, "week_date").agg(
        F.first("actual").alias("actual"), F.avg("forecast").alias("mean"), F.median("forecast").alias("median"), weighted.alias("weighted"))
    combined = combined.unpivot([*SERIES, "week_date", "actual"], ["mean", "median", "weighted"], "method", "forecast")
    return members.unionByName(combined.withColumn("weight", F.lit(None).cast("double")))


def sales_forecast_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving average, last year's value and the global model combined for each series' last 13 weeks."""
    return forecast_ensemble(load_sales(spark, data_dir))


def _holt_winters(x: np.ndarray, alpha: float, beta: float | None, gamma: float | None, period: int, judged: int = 1):
    """Mean squared one-step error from week ``judged`` on, and the 13-week forecast, of additive exponential smoothing."""
    n = len(x)
    level = x[0]
    trend = (x[1] - x[0]) if beta is not None and n > 1 else 0.0
    season = np.zeros(period)
    start = 1
    if gamma is not None:
        level = x[:period].mean()
        season = x[:period] - level
        start = period
    sse = 0.0
    for t in range(start, n):
        s_idx = t % period
        pred = level + trend + (season[s_idx] if gamma is not None else 0.0)
        if t >= judged:
            sse += (x[t] - pred) ** 2
        prev = level
        seasonal = season[s_idx] if gamma is not None else 0.0
        level = alpha * (x[t] - seasonal) + (1 - alpha) * (level + trend)
        if beta is not None:
            trend = beta * (level - prev) + (1 - beta) * trend
        if gamma is not None:
            season[s_idx] = gamma * (x[t] - level) + (1 - gamma) * seasonal
    fc = [level + (h + 1) * trend + (season[(n + h) % period] if gamma is not None else 0.0) for h in range(HORIZON)]
    return sse / max(1, n - judged), np.array(fc)


GRID = (0.1, 0.3, 0.5, 0.8)


def _smooth_series(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("week_date")
    x = pdf["filled_sales"].to_numpy(float)
    if len(x) < 4 or np.isnan(x).all():
        return pd.DataFrame(columns=["store", "dept", "week_date", "forecast", "model", "alpha", "beta", "gamma", "mse"])
    x = np.where(np.isnan(x), np.nanmean(x), x)
    best = None
    options = [("simple", a, None, None) for a in GRID] + [("trend", a, b, None) for a in GRID for b in GRID]
    judged = 1
    if len(x) >= 2 * 52 + 2:
        options += [("trend_season", a, b, g) for a in GRID for b in (0.1, 0.3) for g in GRID]
        judged = 52  # the seasonal settings need the first year to start, so none is judged on it
    for name, a, b, g in options:
        mse, fc = _holt_winters(x, a, b, g, 52, judged)
        if best is None or mse < best[0]:
            best = (mse, fc, name, a, b, g)
    mse, fc, name, a, b, g = best
    last = pd.Timestamp(pdf["week_date"].iloc[-1])
    dates = [(last + pd.Timedelta(days=7 * (h + 1))).date() for h in range(HORIZON)]
    return pd.DataFrame({
        "store": pdf["store"].iloc[0], "dept": pdf["dept"].iloc[0], "week_date": dates, "forecast": fc,
        "model": name, "alpha": a, "beta": b, "gamma": g, "mse": mse,
    })


def sales_exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series exponential smoothing (level, trend, 52-week season) chosen by one-step error."""
    ship_package(spark)
    filled = gap_fill(load_sales(spark, data_dir)).select(*SERIES, "week_date", "filled_sales")
    schema = "store bigint, dept int, week_date date, forecast double, model string, alpha double, beta double, gamma double, mse double"
    return filled.groupBy(*SERIES).applyInPandas(_smooth_series, schema)


def level_shifts(z: np.ndarray) -> bool:
    """Whether a series wanders instead of staying around its mean, by the KPSS test at 5%."""
    e, n = z - z.mean(), len(z)
    lags = int(3 * math.sqrt(n) / 13)
    spread = e @ e + 2 * sum((1 - k / (lags + 1)) * (e[k:] @ e[:-k]) for k in range(1, lags + 1))
    return spread > 1e-9 and (np.cumsum(e) ** 2).sum() / (n * spread) > 0.463


def _lagged(z: np.ndarray, k: int, start: int) -> np.ndarray:
    return np.column_stack([np.ones(len(z) - start)] + [z[start - j:len(z) - j] for j in range(1, k + 1)])


def fit_orders(z: np.ndarray, max_p: int = 3, max_q: int = 2) -> tuple[float, int, int, np.ndarray, np.ndarray]:
    """The autoregressive and moving-average orders of least AIC, all fitted on the same weeks.

    Shocks are the residuals of a long autoregression; with them every model is linear.
    Returns the AIC, both orders, the coefficients and the shocks.
    """
    long = min(6, len(z) // 5)
    x = _lagged(z, long, long)
    shocks = np.concatenate([np.zeros(long), z[long:] - x @ np.linalg.lstsq(x, z[long:], rcond=None)[0]])
    start = long + max_q
    y, best = z[start:], None
    for p, q in itertools.product(range(min(max_p, long) + 1), range(max_q + 1)):
        x = np.column_stack([_lagged(z, p, start), _lagged(shocks, q, start)[:, 1:]])
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        rss = float(((y - x @ beta) ** 2).sum())
        aic = len(y) * math.log(max(rss, 1e-12) / len(y)) + 2 * (p + q + 1)
        if best is None or aic < best[0]:
            best = (aic, p, q, beta, shocks)
    return best


def _arima_series(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("week_date")
    x = pdf["filled_sales"].to_numpy(float)
    cols = ["store", "dept", "week_date", "forecast", "p", "d", "q", "seasonal_d", "aic"]
    if len(x) < 15 or np.isnan(x).all():
        return pd.DataFrame(columns=cols)
    x = np.where(np.isnan(x), np.nanmean(x), x)
    # Seasonal differences are taken where they vary less than the series itself.
    yearly = len(x) >= 2 * 52 + 15 and (x[52:] - x[:-52]).var() < x[52:].var()
    z = x[52:] - x[:-52] if yearly else x
    wanders = level_shifts(z)
    steps = np.diff(z) if wanders else z
    aic, p, q, beta, shocks = fit_orders(steps)
    path, shocks = list(steps), list(shocks)
    for _ in range(HORIZON):
        path.append(beta[0] + sum(beta[k] * path[-k] for k in range(1, p + 1)) + sum(beta[p + k] * shocks[-k] for k in range(1, q + 1)))
        shocks.append(0.0)
    ahead = np.array(path[-HORIZON:])
    if wanders:
        ahead = z[-1] + np.cumsum(ahead)
    if yearly:
        ahead = ahead + x[len(x) - 52:len(x) - 52 + HORIZON]
    last = pd.Timestamp(pdf["week_date"].iloc[-1])
    return pd.DataFrame({
        "store": pdf["store"].iloc[0], "dept": pdf["dept"].iloc[0],
        "week_date": [(last + pd.Timedelta(days=7 * (h + 1))).date() for h in range(HORIZON)],
        "forecast": ahead, "p": p, "d": int(wanders), "q": q, "seasonal_d": int(yearly), "aic": aic,
    }, columns=cols)


def sales_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA forecast of each series for the 13 weeks after its end.

    Differencing is settled first, by variance and a test of stationarity; only then are
    orders compared by AIC. Models are fitted by least squares, not by exact likelihood.
    """
    ship_package(spark)
    filled = gap_fill(load_sales(spark, data_dir)).select(*SERIES, "week_date", "filled_sales")
    schema = "store bigint, dept int, week_date date, forecast double, p int, d int, q int, seasonal_d int, aic double"
    return filled.groupBy(*SERIES).applyInPandas(_arima_series, schema)
