"""Weekly store-department sales: padding, diagnostics, decomposition and baselines.

A series is one (store, dept). Per-series work is a window partitioned by
the series key, so each series is sorted once inside one task and the many
series spread over all tasks. Departments pooled over all stores use the
distributed order statistics of :mod:`bizlens.operators.quantiles`.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import distributions as dist
from bizlens.session import result_path, ship_package, store
from bizlens.operators.quantiles import exact_quantiles, group_positions
from bizlens.sources import distinct_rows, read_table

SERIES = ["store", "dept"]


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, data_dir, "store_sales"))


def monthly_summary(sales: DataFrame) -> DataFrame:
    weekly = sales.groupBy("store", "week_date").agg(F.sum("weekly_sales").alias("week_sales"))
    return weekly.groupBy("store", F.trunc("week_date", "month").alias("month_start")).agg(
        F.sum("week_sales").alias("total_sales"),
        F.count(F.lit(1)).alias("n_weeks"),
        F.min_by("week_sales", "week_date").alias("first_week_sales"),
    ).select(
        "store", "month_start", "total_sales", "n_weeks",
        F.try_divide("total_sales", "n_weeks").alias("mean_weekly_sales"), "first_week_sales",
    )


def sales_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly total, weekly average and first-week sales per store."""
    return monthly_summary(load_sales(spark, data_dir))


def gap_fill(sales: DataFrame) -> DataFrame:
    """Every week between a series' first and last report, with linear interpolation.

    The calendar of each series is generated with ``sequence`` (output-sized
    work) and left-joined to the reports on the series key and week.
    """
    span = sales.groupBy(*SERIES).agg(F.min("week_date").alias("_a"), F.max("week_date").alias("_b"))
    grid = span.select(*SERIES, "_a", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 7 DAYS"))).alias("week_date"))
    reported = sales.select(*SERIES, "week_date", "weekly_sales", F.lit(True).alias("_seen"))
    full = grid.join(reported, [*SERIES, "week_date"], "left").withColumn(
        "_i", (F.datediff("week_date", "_a") / 7).cast("int")
    )
    w = Window.partitionBy(*SERIES).orderBy("_i")
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    after = w.rowsBetween(0, Window.unboundedFollowing)
    known_i = F.when(F.col("weekly_sales").isNotNull(), F.col("_i"))
    full = (
        full.withColumn("_pv", F.last("weekly_sales", ignorenulls=True).over(before))
        .withColumn("_pi", F.last(known_i, ignorenulls=True).over(before))
        .withColumn("_nv", F.first("weekly_sales", ignorenulls=True).over(after))
        .withColumn("_ni", F.first(known_i, ignorenulls=True).over(after))
    )
    interp = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (F.col("_i") - F.col("_pi")) / (F.col("_ni") - F.col("_pi"))
    filled = (
        F.when(F.col("weekly_sales").isNotNull(), F.col("weekly_sales"))
        .when(F.col("_pv").isNotNull() & F.col("_nv").isNotNull(), interp)
        .otherwise(F.coalesce("_pv", "_nv"))
    )
    return full.select(
        *SERIES, "week_date", "weekly_sales", filled.alias("filled_sales"),
        F.col("_seen").isNull().alias("padded"), F.col("weekly_sales").isNull().alias("imputed"),
    )


def sales_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad each series to a full weekly calendar and interpolate missing sales."""
    return gap_fill(load_sales(spark, data_dir))


def indexed_series(filled: DataFrame) -> DataFrame:
    """Gap-filled series with week index ``i`` from 0 and series length ``n``."""
    w = Window.partitionBy(*SERIES).orderBy("week_date")
    return filled.withColumn("i", F.row_number().over(w) - 1).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(*SERIES))
    )


def autocorrelation(filled: DataFrame, max_lag: int = 52) -> DataFrame:
    """ACF about the series mean at lags 1..min(max_lag, n - 1), for series of 3+ weeks.

    One sort per series yields all ``max_lag`` leads at once; the lagged
    products are then summed by (series, lag).
    """
    s = indexed_series(filled).where(F.col("n") >= 3)
    whole = Window.partitionBy(*SERIES)
    s = s.withColumn("_d", F.col("filled_sales") - F.avg("filled_sales").over(whole))
    s = s.withColumn("_den", F.sum(F.col("_d") * F.col("_d")).over(whole))
    w = Window.partitionBy(*SERIES).orderBy("i")
    s = s.select(*SERIES, "n", "_d", "_den", *[F.lead("_d", k).over(w).alias(f"_n{k}") for k in range(1, max_lag + 1)])
    leads = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_n{k}").alias("nd")) for k in range(1, max_lag + 1)])
    long = s.select(*SERIES, "n", "_d", "_den", F.explode(leads).alias("_l")).where(F.col("_l.lag") <= F.col("n") - 1)
    return long.groupBy(*SERIES, F.col("_l.lag").cast("int").alias("lag")).agg(
        F.try_divide(F.sum(F.col("_d") * F.col("_l.nd")), F.first("_den")).alias("acf")
    ).select(*SERIES, "lag", F.when(F.col("acf").isNotNull() & ~F.isnan("acf"), F.col("acf")).alias("acf"))


def sales_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of every gap-filled sales series at lags 1 to 52 weeks."""
    return autocorrelation(gap_fill(load_sales(spark, data_dir)))


def sales_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each step between consecutive reported weeks occurs per series."""
    weeks = load_sales(spark, data_dir).select(*SERIES, "week_date").distinct()
    w = Window.partitionBy(*SERIES).orderBy("week_date")
    steps = weeks.withColumn("step_days", F.datediff("week_date", F.lag("week_date").over(w)))
    return steps.where(F.col("step_days").isNotNull()).groupBy(*SERIES, "step_days").agg(
        F.count(F.lit(1)).alias("n")
    )


def sales_control_chart(spark: SparkSession, data_dir: str, run_length: int = 7) -> DataFrame:
    """Individuals chart per series: centre, three-sigma limits and runs on one side."""
    s = load_sales(spark, data_dir).where(F.col("weekly_sales").isNotNull())
    whole = Window.partitionBy(*SERIES)
    s = s.withColumn("centre", F.avg("weekly_sales").over(whole)).withColumn(
        "_sd", F.stddev_samp("weekly_sales").over(whole)
    )
    s = s.withColumn("ucl", F.col("centre") + 3 * F.col("_sd")).withColumn("lcl", F.col("centre") - 3 * F.col("_sd"))
    w = Window.partitionBy(*SERIES).orderBy("week_date")
    s = s.withColumn("_side", F.signum(F.col("weekly_sales") - F.col("centre")))
    s = s.withColumn("_new", F.when(F.lag("_side").over(w).eqNullSafe(F.col("_side")), 0).otherwise(1))
    s = s.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    s = s.withColumn("_k", F.row_number().over(Window.partitionBy(*SERIES, "_run").orderBy("week_date")))
    return s.select(
        *SERIES, "week_date", F.col("weekly_sales").alias("value"), "centre", "lcl", "ucl",
        F.coalesce((F.col("weekly_sales") > F.col("ucl")) | (F.col("weekly_sales") < F.col("lcl")), F.lit(False)).alias("beyond_limits"),
        ((F.col("_side") != 0) & (F.col("_k") >= run_length)).alias("run_violation"),
    )


def outlier_fence(sales: DataFrame, k: float = 3.0):
    """Rows strictly inside per-department quartile fences, and removed counts per department."""
    valued = sales.where(F.col("weekly_sales").isNotNull())
    q = exact_quantiles(valued, ["dept"], "weekly_sales", {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("dept", (F.col("q1") - k * iqr).alias("_lo"), (F.col("q3") + k * iqr).alias("_hi"))
    tagged = valued.join(fences, "dept").withColumn(
        "_keep", (F.col("weekly_sales") > F.col("_lo")) & (F.col("weekly_sales") < F.col("_hi"))
    )
    kept = tagged.where("_keep").select(*SERIES, "week_date", "weekly_sales")
    removed = tagged.groupBy("dept").agg(F.count_if(~F.col("_keep")).alias("removed"))
    return kept, removed


def sales_outlier_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales kept inside quartile fences three IQRs wide; how many rows each department lost is written."""
    kept, removed = outlier_fence(load_sales(spark, data_dir))
    store(removed, result_path(spark, data_dir, "sales_outliers_removed"))
    return kept


def sales_type_year_pivot(spark: SparkSession, data_dir: str, years=(2021, 2022, 2023)) -> DataFrame:
    """Total sales per store type, one column per year, with the holiday-week share."""
    s = load_sales(spark, data_dir).withColumn("_year", F.year("week_date"))
    wide = s.groupBy("store_type").pivot("_year", list(years)).agg(F.sum("weekly_sales"))
    share = s.groupBy("store_type").agg(
        F.try_divide(
            F.sum(F.when(F.col("is_holiday"), F.col("weekly_sales")).otherwise(0.0)),
            F.nullif(F.sum("weekly_sales"), F.lit(0.0)),
        ).alias("holiday_share")
    )
    return wide.join(share, "store_type").select(
        "store_type", *[F.coalesce(F.col(str(y)), F.lit(0.0)).alias(f"sales_{y}") for y in years], "holiday_share"
    )


def decomposition(filled: DataFrame, period: int = 52) -> DataFrame:
    """Classical additive decomposition with a centred 2 x ``period`` moving average."""
    half = period // 2
    s = indexed_series(filled).where(F.col("n") >= 2 * period)
    w = Window.partitionBy(*SERIES).orderBy("i")
    inner = F.sum("filled_sales").over(w.rowsBetween(-(half - 1), half - 1))
    ends = (F.lag("filled_sales", half).over(w) + F.lead("filled_sales", half).over(w)) / 2
    valid = (F.col("i") >= half) & (F.col("i") <= F.col("n") - 1 - half)
    s = s.withColumn("trend", F.when(valid, (inner + ends) / period)).withColumn("position", F.col("i") % period)
    figures = s.where(F.col("trend").isNotNull()).groupBy(*SERIES, "position").agg(
        F.avg(F.col("filled_sales") - F.col("trend")).alias("_fig")
    )
    figures = figures.withColumn("seasonal", F.col("_fig") - F.avg("_fig").over(Window.partitionBy(*SERIES)))
    out = s.join(figures.select(*SERIES, "position", "seasonal"), [*SERIES, "position"], "left")
    return out.select(
        *SERIES, "week_date", F.col("filled_sales").alias("observed"), "trend", "seasonal",
        (F.col("filled_sales") - F.col("trend") - F.col("seasonal")).alias("remainder"),
    )


def sales_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, 52-week seasonal pattern and remainder of every series with two years of data."""
    return decomposition(gap_fill(load_sales(spark, data_dir)))


def baseline_forecast(filled: DataFrame, horizon: int = 13, window: int = 92) -> DataFrame:
    """Moving-average backtest on each series' last ``horizon`` weeks with residual intervals."""
    s = indexed_series(filled).where(F.col("n") >= horizon + 1).withColumn("r", F.col("n") - F.col("i"))
    level = s.groupBy(*SERIES).agg(
        F.avg(F.when((F.col("r") > horizon) & (F.col("r") <= horizon + window), F.col("filled_sales"))).alias("forecast")
    )
    hold = s.where(F.col("r") <= horizon).join(level, SERIES)
    hold = hold.withColumn("_res", F.col("filled_sales") - F.col("forecast"))
    hold = hold.withColumn("_s", F.stddev_samp("_res").over(Window.partitionBy(*SERIES)))
    return hold.select(
        *SERIES, "week_date", F.col("filled_sales").alias("actual"), "forecast",
        (F.col("forecast") - 1.28 * F.col("_s")).alias("lo80"), (F.col("forecast") + 1.28 * F.col("_s")).alias("hi80"),
        (F.col("forecast") - 1.96 * F.col("_s")).alias("lo95"), (F.col("forecast") + 1.96 * F.col("_s")).alias("hi95"),
    )


def sales_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of a 92-week moving-average baseline with 80% and 95% intervals."""
    return baseline_forecast(gap_fill(load_sales(spark, data_dir)))


def backtest_forecasts(filled: DataFrame, horizon: int = 13, least: int = 52, window: int = 92) -> DataFrame:
    """Three simple forecasts for every week of successive holdouts of every series.

    The last ``horizon`` weeks of a series are slice 1, those before them slice 2, and so
    on while ``least`` weeks remain for training. The last training week of a slice, its
    origin, carries all that the forecasts need: one window hands it on to the weeks
    assessed, so every series is sorted and read once for all slices.
    """
    series = indexed_series(filled)
    by_week = Window.partitionBy(*SERIES).orderBy("i")
    origin = F.struct(
        (F.col("i") + 1).alias("n_train"), F.col("filled_sales").alias("last"),
        F.first("filled_sales").over(by_week.rowsBetween(Window.unboundedPreceding, 0)).alias("first"),
        F.avg("filled_sales").over(by_week.rowsBetween(1 - window, 0)).alias("level"),
    )
    is_origin = (F.col("i") + 1 >= least) & ((F.col("n") - F.col("i") - 1) % horizon == 0)
    assessed = series.withColumns({"_origin": F.when(is_origin, origin), "_year_ago": F.lag("filled_sales", 52).over(by_week)})
    assessed = assessed.withColumn("o", F.last("_origin", ignorenulls=True).over(by_week.rowsBetween(Window.unboundedPreceding, -1)))
    assessed = assessed.where(F.col("o").isNotNull()).withColumn("_h", F.col("i") + 1 - F.col("o.n_train"))
    forecasts = {
        "moving_average": F.col("o.level"),
        "seasonal_naive": F.col("_year_ago"),
        "drift": F.col("o.last") + F.col("_h") * (F.col("o.last") - F.col("o.first")) / (F.col("o.n_train") - 1),
    }
    return assessed.select(
        *SERIES, ((F.col("n") - F.col("o.n_train")) / horizon).cast("int").alias("slice"), F.col("o.n_train").cast("int").alias("n_train"),
        "week_date", F.col("filled_sales").alias("actual"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("model"), f.alias("forecast")) for m, f in forecasts.items()])),
    )


def rolling_backtest(filled: DataFrame, horizon: int = 13, least: int = 52, window: int = 92) -> DataFrame:
    """Errors of the simple forecasts on each holdout."""
    error = F.col("actual") - F.col("forecast")
    return backtest_forecasts(filled, horizon, least, window).groupBy(*SERIES, "slice", "model").agg(
        F.min("week_date").alias("first_week"), F.first("n_train").alias("n_train"),
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def sales_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest simple forecasts of every sales series from successive origins."""
    return rolling_backtest(gap_fill(load_sales(spark, data_dir)))


def next_quarter(filled: DataFrame, horizon: int = 13, window: int = 92) -> DataFrame:
    """Forecast the weeks after each series' end with the simple model whose backtests had the least mean error.

    Series too short for a backtest take the moving average and get no interval. Series
    without any reported sales are left out.
    """
    judged = rolling_backtest(filled, horizon, window=window).groupBy(*SERIES, "model").agg(
        F.round(F.avg("rmse"), 6).alias("mean_rmse"), F.sqrt(F.avg(F.col("rmse") * F.col("rmse"))).alias("error"))
    best = judged.groupBy(*SERIES).agg(F.min(F.struct("mean_rmse", "model", "error")).alias("best"))
    series = indexed_series(filled.where("filled_sales IS NOT NULL"))
    step = F.col("i") - F.col("n") + 53  # the forecast week that lies 52 weeks after this one
    ends = series.groupBy(*SERIES).agg(
        F.max("week_date").alias("end"), F.max("n").alias("n"), F.min_by("filled_sales", "i").alias("first"),
        F.max_by("filled_sales", "i").alias("last"), F.avg(F.when(F.col("i") >= F.col("n") - window, F.col("filled_sales"))).alias("level"),
        F.map_from_entries(F.collect_list(F.when(step.between(1, horizon), F.struct(step, "filled_sales")))).alias("year_ago"),
    )
    ahead = ends.join(best, SERIES, "left").withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    model, error = F.coalesce("best.model", F.lit("moving_average")), F.col("best.error")
    forecast = F.when(model == "seasonal_naive", F.try_element_at("year_ago", "h")).when(
        model == "drift", F.col("last") + F.col("h") * (F.col("last") - F.col("first")) / F.nullif(F.col("n") - 1, F.lit(0))
    ).otherwise(F.col("level"))
    return ahead.select(*SERIES, F.date_add("end", F.col("h") * 7).alias("week_date"), model.alias("model"), forecast.alias("forecast"), error.alias("error"),
                        (forecast - 1.96 * error).alias("low"), (forecast + 1.96 * error).alias("high"))


def sales_next_quarter(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Forecasts for the 13 weeks after every sales series, each by the simple model that served it best; written as a table."""
    return store(next_quarter(gap_fill(load_sales(spark, data_dir))), output or result_path(spark, data_dir, "sales_next_quarter"))


def holiday_uplifts(sales: DataFrame) -> DataFrame:
    """Sales of each holiday week above the mean of the ordinary weeks right before and after it."""
    by_week = Window.partitionBy(*SERIES).orderBy("week_date")
    week = F.struct("week_date", "is_holiday", "weekly_sales")
    beside = sales.where("weekly_sales IS NOT NULL").withColumns({"_a": F.lag(week).over(by_week), "_b": F.lead(week).over(by_week)})

    def ordinary(w: str) -> Column:
        near = (F.abs(F.datediff(f"{w}.week_date", "week_date")) == 7) & ~F.col(f"{w}.is_holiday")
        return F.when(near, F.col(f"{w}.weekly_sales"))

    a, b = ordinary("_a"), ordinary("_b")
    level = F.coalesce((a + b) / 2, a, b)
    return beside.where("is_holiday").select(*SERIES, "week_date", (F.col("weekly_sales") - level).alias("uplift")).where("uplift IS NOT NULL")


def _one_sample_t(batches):
    """The t test of a mean of 0 from n, mean_uplift and sd."""
    for stats in batches:
        rows = []
        for dept, n, mean, sd in stats.itertuples(index=False):
            if n < 2 or not sd > 0:
                rows.append((dept, n, mean, None, n - 1, None, None, None, None))
                continue
            error = sd / math.sqrt(n)
            t, reach = mean / error, dist.t_ppf(0.975, n - 1) * error
            rows.append((dept, n, mean, t, n - 1, dist.t_two_sided(t, n - 1), dist.t_sf(t, n - 1), mean - reach, mean + reach))
        yield pd.DataFrame(rows, columns=["dept", "n", "mean_uplift", "t", "df", "p_two_sided", "p_greater", "ci_low", "ci_high"])


def uplift_tests(uplifts: DataFrame) -> DataFrame:
    ship_package(uplifts.sparkSession)
    stats = uplifts.groupBy("dept").agg(F.count("*").alias("n"), F.avg("uplift").alias("mean_uplift"), F.coalesce(F.stddev_samp("uplift"), F.lit(0.0)).alias("sd"))
    return stats.mapInPandas(_one_sample_t, "dept int, n bigint, mean_uplift double, t double, df int, p_two_sided double, p_greater double, ci_low double, ci_high double")


def holiday_sales_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test per department whether holiday weeks sell more than the weeks around them."""
    return uplift_tests(holiday_uplifts(load_sales(spark, data_dir)))


def sales_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's sales by month and by week of the year, relative to the level of each series."""
    sales = load_sales(spark, data_dir).where("weekly_sales IS NOT NULL")
    level = F.avg("weekly_sales").over(Window.partitionBy(*SERIES))
    parts = F.array(F.struct(F.lit("month").alias("feature"), F.month("week_date").alias("value")), F.struct(F.lit("week").alias("feature"), F.weekofyear("week_date").alias("value")))
    indexed = sales.withColumn("_level", level).where("_level > 0").select("dept", (F.col("weekly_sales") / F.col("_level")).alias("index"), F.inline(parts)).cache()
    keys = ["dept", "feature", "value"]
    spread = exact_quantiles(indexed, keys, "index", {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    ends = indexed.groupBy(*keys).agg(F.count("*").alias("n"), F.avg("index").alias("mean"), F.min("index").alias("min"), F.max("index").alias("max"))
    return ends.join(spread, keys).select(*keys, "n", "mean", "min", "q1", "median", "q3", "max")


def forecast_accuracy(filled: DataFrame, forecasts: DataFrame, horizon: int = 13) -> DataFrame:
    """MAE, RMSE, MAPE, SMAPE, MASE and squared correlation of holdout forecasts per series."""
    e = F.col("actual") - F.col("forecast")
    den = F.abs("actual") + F.abs("forecast")
    hold = forecasts.groupBy(*SERIES).agg(
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (100 * F.avg(F.when(F.col("actual") != 0, F.abs(e) / F.abs("actual")))).alias("mape"),
        (100 * F.avg(F.when(den != 0, 2 * F.abs(e) / den).otherwise(0.0))).alias("smape"),
        F.covar_samp("actual", "forecast").alias("_c"),
        F.var_samp("actual").alias("_va"),
        F.var_samp("forecast").alias("_vf"),
    )
    s = indexed_series(filled).withColumn("r", F.col("n") - F.col("i"))
    w = Window.partitionBy(*SERIES).orderBy("i")
    train = s.where(F.col("r") > horizon).withColumn("_step", F.abs(F.col("filled_sales") - F.lag("filled_sales").over(w)))
    scale = train.groupBy(*SERIES).agg(F.avg("_step").alias("_scale"), F.count(F.lit(1)).alias("_nt"))
    out = hold.join(scale, SERIES, "left")
    return out.select(
        *SERIES, "mae", "rmse", "mape", "smape",
        F.when((F.col("_nt") >= 2) & (F.col("_scale") != 0), F.col("mae") / F.col("_scale")).alias("mase"),
        F.when((F.col("_va") > 0) & (F.col("_vf") > 0), F.col("_c") ** 2 / (F.col("_va") * F.col("_vf"))).alias("rsq"),
    )


def sales_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the moving-average baseline per series."""
    filled = gap_fill(load_sales(spark, data_dir)).cache()
    return forecast_accuracy(filled, baseline_forecast(filled))


def calendar_features(sales: DataFrame) -> DataFrame:
    """Calendar signature, next-week holiday flag, 52-week lag and 13-week delayed as-of value.

    Lags are range frames over the day number, so a missing week never
    shifts a lag onto a neighbouring week and no self-join is needed.
    """
    day = F.datediff("week_date", F.lit("1970-01-01").cast("date"))
    s = sales.withColumn("_day", day)
    w = Window.partitionBy(*SERIES).orderBy("_day")
    doy = F.dayofyear("week_date")
    return s.select(
        *SERIES, "week_date",
        F.year("week_date").alias("year"),
        F.when(F.month("week_date") <= 6, 1).otherwise(2).alias("half"),
        F.quarter("week_date").alias("quarter"),
        F.month("week_date").alias("month"),
        F.weekofyear("week_date").alias("iso_week"),
        (F.floor((doy - 1) / 7) + 1).cast("int").alias("week_block"),
        doy.alias("day_of_year"),
        "is_holiday",
        F.coalesce(F.max(F.col("is_holiday").cast("int")).over(w.rangeBetween(7, 7)) == 1, F.lit(False)).alias("pre_holiday"),
        F.first("weekly_sales").over(w.rangeBetween(-364, -364)).alias("lag_52"),
        F.last("weekly_sales", ignorenulls=True).over(w.rangeBetween(Window.unboundedPreceding, -91)).alias("asof_13"),
    )


def sales_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and lag features for every store-department week."""
    return calendar_features(load_sales(spark, data_dir))


def _adf_batch(batches):
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            xtx = np.array([[row.m, row.st, row.sx], [row.st, row.stt, row.stx], [row.sx, row.stx, row.sxx]], dtype=float)
            xty = np.array([row.sy, row.sty, row.sxy], dtype=float)
            stat = None
            if row.m > 3:
                try:
                    inv = np.linalg.inv(xtx)
                    beta = inv @ xty
                    rss = row.syy - beta @ xty
                    s2 = rss / (row.m - 3)
                    if s2 > 0 and inv[2, 2] > 0:
                        stat = float(beta[2] / np.sqrt(s2 * inv[2, 2]))
                except np.linalg.LinAlgError:
                    stat = None
            out.append(stat)
        yield pdf[["store", "dept"]].assign(adf_stat=pd.Series(out, dtype="float64"))


def stationarity_checks(filled: DataFrame, acf: DataFrame) -> DataFrame:
    """Per-series span, Dickey-Fuller t statistic (constant and trend) and PACF at lags 1-3.

    The regression is reduced to its cross-product sums by one aggregate per
    series; the 3 x 3 solves run vectorised per batch on the executors.
    """
    ship_package(filled.sparkSession)
    s = indexed_series(filled).where(F.col("n") >= 10)
    w = Window.partitionBy(*SERIES).orderBy("i")
    s = s.withColumn("x1", F.lag("filled_sales").over(w)).withColumn("y", F.col("filled_sales") - F.col("x1"))
    reg = s.where(F.col("y").isNotNull()).withColumn("t", F.col("i").cast("double"))
    sums = reg.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("double").alias("m"), F.sum("t").alias("st"), F.sum("x1").alias("sx"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("x1")).alias("stx"),
        F.sum(F.col("x1") * F.col("x1")).alias("sxx"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"), F.sum(F.col("x1") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )
    adf = sums.mapInPandas(_adf_batch, "store bigint, dept int, adf_stat double")
    span = s.groupBy(*SERIES).agg(
        F.min("week_date").alias("start_week"), F.max("week_date").alias("end_week"), F.count(F.lit(1)).alias("n_weeks")
    )
    r = acf.where(F.col("lag") <= 3).groupBy(*SERIES).pivot("lag", [1, 2, 3]).agg(F.first("acf"))
    r1, r2, r3 = F.col("1"), F.col("2"), F.col("3")
    p2 = (r2 - r1 * r1) / (1 - r1 * r1)
    phi21 = r1 - p2 * r1
    p3 = (r3 - phi21 * r2 - p2 * r1) / (1 - phi21 * r1 - p2 * r2)
    pac = r.select(*SERIES, r1.alias("pacf_1"), p2.alias("pacf_2"), p3.alias("pacf_3"))
    return span.join(adf, SERIES, "left").join(pac, SERIES, "left").select(
        *SERIES, "start_week", "end_week", "n_weeks", "adf_stat", "pacf_1", "pacf_2", "pacf_3"
    )


def sales_stationarity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, Dickey-Fuller statistic and first partial autocorrelations of every series."""
    filled = gap_fill(load_sales(spark, data_dir)).cache()
    return stationarity_checks(filled, autocorrelation(filled))


def robust_moments(sales: DataFrame, trim: float = 0.05):
    """Per-department trimmed mean, winsorised sd and median; plus each row's robust z-score."""
    valued = sales.where(F.col("weekly_sales").isNotNull())
    q = exact_quantiles(valued, ["dept"], "weekly_sales", {"lo": trim, "hi": 1 - trim, "median": 0.5})
    pos = group_positions(valued.select("dept", "store", "week_date", "weekly_sales"), ["dept"], ["weekly_sales", "store", "week_date"])
    staged = pos.join(q, "dept")
    cut = F.floor(F.col("n") * trim)
    inside = (F.col("pos") > cut) & (F.col("pos") <= F.col("n") - cut)
    clipped = F.least(F.greatest(F.col("weekly_sales"), F.col("lo")), F.col("hi"))
    stats = staged.groupBy("dept").agg(
        F.first("n").alias("n"),
        F.avg(F.when(inside, F.col("weekly_sales"))).alias("trimmed_mean"),
        F.stddev_samp(clipped).alias("winsor_sd"),
        F.first("median").alias("median"),
    )
    scored = valued.join(stats.select("dept", "trimmed_mean", "winsor_sd"), "dept").withColumn(
        "robust_z", F.try_divide(F.col("weekly_sales") - F.col("trimmed_mean"), F.col("winsor_sd"))
    )
    return stats.select("dept", F.col("n").cast("bigint").alias("n"), "trimmed_mean", "winsor_sd", "median"), scored


def sales_robust_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust centre and spread of weekly sales per department; every week's robust z-score is written."""
    moments, scored = robust_moments(load_sales(spark, data_dir))
    store(scored, result_path(spark, data_dir, "sales_robust_scores"))
    return moments


# Reference SQL (DuckDB) for the exact sales reports.
SALES_MONTHLY_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_sales),
w AS (SELECT store, week_date, sum(weekly_sales) AS ws FROM s GROUP BY store, week_date)
SELECT store, CAST(date_trunc('month', week_date) AS DATE) AS month_start, sum(ws) AS total_sales,
       count(*) AS n_weeks, sum(ws) / count(*) AS mean_weekly_sales, arg_min(ws, week_date) AS first_week_sales
FROM w GROUP BY ALL
"""

SALES_GAP_FILL_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_sales),
span AS (SELECT store, dept, min(week_date) AS a, max(week_date) AS b FROM s GROUP BY store, dept),
g AS (SELECT store, dept, a, CAST(unnest(generate_series(a, b, INTERVAL 7 DAY)) AS DATE) AS week_date FROM span),
f AS (SELECT g.store, g.dept, g.week_date, s.weekly_sales, s.store IS NULL AS padded,
             CAST(date_diff('day', g.a, g.week_date) / 7 AS INTEGER) AS i
      FROM g LEFT JOIN s ON s.store = g.store AND s.dept = g.dept AND s.week_date = g.week_date),
x AS (SELECT *,
        last_value(weekly_sales IGNORE NULLS) OVER (PARTITION BY store, dept ORDER BY i ROWS UNBOUNDED PRECEDING) AS pv,
        last_value(CASE WHEN weekly_sales IS NOT NULL THEN i END IGNORE NULLS)
          OVER (PARTITION BY store, dept ORDER BY i ROWS UNBOUNDED PRECEDING) AS pi,
        first_value(weekly_sales IGNORE NULLS)
          OVER (PARTITION BY store, dept ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
        first_value(CASE WHEN weekly_sales IS NOT NULL THEN i END IGNORE NULLS)
          OVER (PARTITION BY store, dept ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ni
      FROM f)
SELECT store, dept, week_date, weekly_sales,
       CASE WHEN weekly_sales IS NOT NULL THEN weekly_sales
            WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (i - pi) / (ni - pi)
            ELSE coalesce(pv, nv) END AS filled_sales,
       padded, weekly_sales IS NULL AS imputed
FROM x
"""

SALES_AUTOCORRELATION_SQL = f"""
WITH f AS ({SALES_GAP_FILL_SQL}),
s AS (SELECT store, dept, filled_sales AS x, row_number() OVER (PARTITION BY store, dept ORDER BY week_date) AS t,
             count(*) OVER (PARTITION BY store, dept) AS n,
             filled_sales - avg(filled_sales) OVER (PARTITION BY store, dept) AS d FROM f),
v AS (SELECT *, sum(d * d) OVER (PARTITION BY store, dept) AS den FROM s WHERE n >= 3),
l AS (SELECT a.store, a.dept, k.lag, sum(a.d * b.d) AS num, any_value(a.den) AS den
      FROM v a, range(1, 53) k(lag), v b
      WHERE b.store = a.store AND b.dept = a.dept AND b.t = a.t + k.lag AND k.lag <= a.n - 1
      GROUP BY ALL)
SELECT store, dept, CAST(lag AS INTEGER) AS lag, CASE WHEN den <> 0 THEN num / den END AS acf FROM l
"""

SALES_CALENDAR_GAPS_SQL = """
WITH w AS (SELECT DISTINCT store, dept, week_date FROM store_sales),
d AS (SELECT store, dept,
             CAST(date_diff('day', lag(week_date) OVER (PARTITION BY store, dept ORDER BY week_date), week_date) AS INTEGER)
               AS step_days FROM w)
SELECT store, dept, step_days, count(*) AS n FROM d WHERE step_days IS NOT NULL GROUP BY ALL
"""

SALES_CONTROL_CHART_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_sales),
v AS (SELECT store, dept, week_date, weekly_sales AS value,
             avg(weekly_sales) OVER (PARTITION BY store, dept) AS centre,
             stddev_samp(weekly_sales) OVER (PARTITION BY store, dept) AS sd
      FROM s WHERE weekly_sales IS NOT NULL),
g AS (SELECT *, sign(value - centre) AS side FROM v),
g2 AS (SELECT *, CASE WHEN lag(side) OVER (PARTITION BY store, dept ORDER BY week_date) IS NOT DISTINCT FROM side
                       THEN 0 ELSE 1 END AS new_run FROM g),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY store, dept ORDER BY week_date ROWS UNBOUNDED PRECEDING) AS run FROM g2),
k AS (SELECT *, row_number() OVER (PARTITION BY store, dept, run ORDER BY week_date) AS pos FROM r)
SELECT store, dept, week_date, value, centre, centre - 3 * sd AS lcl, centre + 3 * sd AS ucl,
       coalesce(value > centre + 3 * sd OR value < centre - 3 * sd, false) AS beyond_limits,
       side <> 0 AND pos >= 7 AS run_violation
FROM k
"""

SALES_OUTLIER_FENCE_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_sales WHERE weekly_sales IS NOT NULL),
q AS (SELECT dept, quantile_cont(weekly_sales, 0.25) AS q1, quantile_cont(weekly_sales, 0.75) AS q3 FROM s GROUP BY dept)
SELECT store, s.dept, week_date, weekly_sales FROM s JOIN q USING (dept)
WHERE weekly_sales > q1 - 3 * (q3 - q1) AND weekly_sales < q3 + 3 * (q3 - q1)
"""

SALES_TYPE_YEAR_PIVOT_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_sales)
SELECT store_type,
       coalesce(sum(CASE WHEN year(week_date) = 2021 THEN weekly_sales END), 0) AS sales_2021,
       coalesce(sum(CASE WHEN year(week_date) = 2022 THEN weekly_sales END), 0) AS sales_2022,
       coalesce(sum(CASE WHEN year(week_date) = 2023 THEN weekly_sales END), 0) AS sales_2023,
       sum(CASE WHEN is_holiday THEN weekly_sales ELSE 0 END) / nullif(sum(weekly_sales), 0) AS holiday_share
FROM s GROUP BY store_type
"""

SALES_DECOMPOSITION_SQL = f"""
WITH f AS ({SALES_GAP_FILL_SQL}),
s AS (SELECT store, dept, week_date, filled_sales AS x,
             row_number() OVER (PARTITION BY store, dept ORDER BY week_date) - 1 AS i,
             count(*) OVER (PARTITION BY store, dept) AS n FROM f),
t AS (SELECT *, i % 52 AS position,
             CASE WHEN i >= 26 AND i <= n - 27 THEN
               (sum(x) OVER (PARTITION BY store, dept ORDER BY i ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING)
                + (lag(x, 26) OVER (PARTITION BY store, dept ORDER BY i)
                   + lead(x, 26) OVER (PARTITION BY store, dept ORDER BY i)) / 2) / 52 END AS trend
      FROM s WHERE n >= 104),
fig AS (SELECT store, dept, position, avg(x - trend) AS fg FROM t WHERE trend IS NOT NULL GROUP BY ALL),
sea AS (SELECT *, fg - avg(fg) OVER (PARTITION BY store, dept) AS seasonal FROM fig)
SELECT t.store, t.dept, week_date, x AS observed, trend, seasonal, x - trend - seasonal AS remainder
FROM t LEFT JOIN sea USING (store, dept, position)
"""

SALES_BASELINE_FORECAST_SQL = f"""
WITH f AS ({SALES_GAP_FILL_SQL}),
s AS (SELECT store, dept, week_date, filled_sales AS x,
             count(*) OVER (PARTITION BY store, dept) - row_number() OVER (PARTITION BY store, dept ORDER BY week_date) + 1
               AS r, count(*) OVER (PARTITION BY store, dept) AS n FROM f),
l AS (SELECT store, dept, avg(CASE WHEN r > 13 AND r <= 105 THEN x END) AS fc FROM s WHERE n >= 14 GROUP BY ALL),
h AS (SELECT s.store, s.dept, week_date, x AS actual, fc AS forecast FROM s JOIN l USING (store, dept) WHERE r <= 13),
e AS (SELECT *, stddev_samp(actual - forecast) OVER (PARTITION BY store, dept) AS sd FROM h)
SELECT store, dept, week_date, actual, forecast, forecast - 1.28 * sd AS lo80, forecast + 1.28 * sd AS hi80,
       forecast - 1.96 * sd AS lo95, forecast + 1.96 * sd AS hi95
FROM e
"""

SALES_FORECAST_ACCURACY_SQL = f"""
WITH b AS ({SALES_BASELINE_FORECAST_SQL}),
f AS ({SALES_GAP_FILL_SQL}),
s AS (SELECT store, dept, filled_sales AS x, week_date,
             count(*) OVER (PARTITION BY store, dept) - row_number() OVER (PARTITION BY store, dept ORDER BY week_date) + 1
               AS r FROM f),
tr AS (SELECT store, dept, abs(x - lag(x) OVER (PARTITION BY store, dept ORDER BY week_date)) AS step
       FROM s WHERE r > 13),
sc AS (SELECT store, dept, avg(step) AS scale, count(*) AS nt FROM tr GROUP BY ALL),
a AS (SELECT store, dept, avg(abs(actual - forecast)) AS mae, sqrt(avg((actual - forecast) ^ 2)) AS rmse,
             100 * avg(CASE WHEN actual <> 0 THEN abs(actual - forecast) / abs(actual) END) AS mape,
             100 * avg(CASE WHEN abs(actual) + abs(forecast) <> 0
                            THEN 2 * abs(actual - forecast) / (abs(actual) + abs(forecast)) ELSE 0 END) AS smape,
             covar_samp(actual, forecast) AS c, var_samp(actual) AS va, var_samp(forecast) AS vf
      FROM b GROUP BY ALL)
SELECT a.store, a.dept, mae, rmse, mape, smape,
       CASE WHEN nt >= 2 AND scale <> 0 THEN mae / scale END AS mase,
       CASE WHEN va > 0 AND vf > 0 THEN c * c / (va * vf) END AS rsq
FROM a LEFT JOIN sc USING (store, dept)
"""

SALES_CALENDAR_FEATURES_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_sales)
SELECT a.store, a.dept, a.week_date, year(a.week_date) AS year,
       CASE WHEN month(a.week_date) <= 6 THEN 1 ELSE 2 END AS half, quarter(a.week_date) AS quarter,
       month(a.week_date) AS month, weekofyear(a.week_date) AS iso_week,
       CAST(floor((dayofyear(a.week_date) - 1) / 7) + 1 AS INTEGER) AS week_block,
       dayofyear(a.week_date) AS day_of_year, a.is_holiday,
       coalesce((SELECT bool_or(b.is_holiday) FROM s b WHERE b.store = a.store AND b.dept = a.dept
                 AND b.week_date = a.week_date + 7), false) AS pre_holiday,
       (SELECT any_value(b.weekly_sales) FROM s b WHERE b.store = a.store AND b.dept = a.dept
          AND b.week_date = a.week_date - 364) AS lag_52,
       (SELECT arg_max(b.weekly_sales, b.week_date) FROM s b WHERE b.store = a.store AND b.dept = a.dept
          AND b.week_date <= a.week_date - 91 AND b.weekly_sales IS NOT NULL) AS asof_13
FROM s a
"""

SALES_ROBUST_MOMENTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_sales WHERE weekly_sales IS NOT NULL),
p AS (SELECT dept, weekly_sales AS x, row_number() OVER (PARTITION BY dept ORDER BY weekly_sales) AS pos,
             count(*) OVER (PARTITION BY dept) AS n FROM s),
q AS (SELECT dept, quantile_cont(weekly_sales, 0.05) AS lo, quantile_cont(weekly_sales, 0.95) AS hi,
             quantile_cont(weekly_sales, 0.5) AS med FROM s GROUP BY dept)
SELECT p.dept, any_value(n) AS n,
       avg(CASE WHEN pos > floor(n * 0.05) AND pos <= n - floor(n * 0.05) THEN x END) AS trimmed_mean,
       stddev_samp(least(greatest(x, lo), hi)) AS winsor_sd, any_value(med) AS median
FROM p JOIN q USING (dept) GROUP BY p.dept
"""

ASSESSED_WEEKS_SQL = f"""
WITH f AS (SELECT store, dept, week_date, filled_sales AS y,
                  row_number() OVER (PARTITION BY store, dept ORDER BY week_date) AS i,
                  count(*) OVER (PARTITION BY store, dept) AS n FROM ({SALES_GAP_FILL_SQL})),
o AS (SELECT DISTINCT store, dept, n, k AS slice, n - 13 * k AS n_train FROM f, range(1, 1000) r(k) WHERE n - 13 * k >= 52)
SELECT a.store, a.dept, o.slice, o.n_train, a.week_date, a.y,
       (SELECT avg(t.y) FROM f t WHERE t.store = a.store AND t.dept = a.dept AND t.i <= o.n_train AND t.i > o.n_train - 92) AS moving_average,
       b.y AS seasonal_naive, l.y + (a.i - o.n_train) * (l.y - s.y) / (o.n_train - 1) AS drift
FROM o JOIN f a ON a.store = o.store AND a.dept = o.dept AND a.i > o.n_train AND a.i <= o.n_train + 13
JOIN f b ON b.store = a.store AND b.dept = a.dept AND b.i = a.i - 52
JOIN f l ON l.store = a.store AND l.dept = a.dept AND l.i = o.n_train
JOIN f s ON s.store = a.store AND s.dept = a.dept AND s.i = 1
"""

SALES_ROLLING_BACKTEST_SQL = f"""
SELECT store, dept, CAST(slice AS INTEGER) AS slice, model, min(week_date) AS first_week, CAST(min(n_train) AS INTEGER) AS n_train,
       avg(abs(y - forecast)) AS mae, sqrt(avg((y - forecast) ** 2)) AS rmse
FROM (UNPIVOT ({ASSESSED_WEEKS_SQL}) ON moving_average, seasonal_naive, drift INTO NAME model VALUE forecast)
GROUP BY store, dept, slice, model
"""

SALES_NEXT_QUARTER_SQL = f"""
WITH j AS (SELECT store, dept, model, round(avg(rmse), 6) AS m, sqrt(avg(rmse ** 2)) AS error FROM ({SALES_ROLLING_BACKTEST_SQL}) GROUP BY ALL),
best AS (SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY store, dept ORDER BY m, model) = 1),
f AS (SELECT store, dept, week_date, filled_sales AS y, row_number() OVER (PARTITION BY store, dept ORDER BY week_date) AS i,
             count(*) OVER (PARTITION BY store, dept) AS n FROM ({SALES_GAP_FILL_SQL}) WHERE filled_sales IS NOT NULL),
e AS (SELECT store, dept, max(n) AS n, max(week_date) AS ended, arg_min(y, i) AS first, arg_max(y, i) AS last,
             avg(y) FILTER (WHERE i > n - 92) AS level FROM f GROUP BY store, dept),
r AS (SELECT e.*, coalesce(b.model, 'moving_average') AS model, b.error, h, y.y AS year_ago
      FROM e CROSS JOIN range(1, 14) t(h) LEFT JOIN best b ON b.store = e.store AND b.dept = e.dept
      LEFT JOIN f y ON y.store = e.store AND y.dept = e.dept AND y.i = e.n + h - 52),
p AS (SELECT *, CASE model WHEN 'seasonal_naive' THEN year_ago WHEN 'drift' THEN last + h * (last - first) / (n - 1) ELSE level END AS forecast FROM r)
SELECT store, dept, CAST(ended + CAST(7 * h AS INTEGER) AS DATE) AS week_date, model, forecast, error,
       forecast - 1.96 * error AS low, forecast + 1.96 * error AS high
FROM p
"""
