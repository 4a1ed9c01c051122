import numpy as np
from conftest import duck

from bizlens.plans import forecast, sales


def test_global_model_beats_baseline(spark, mid_dir):
    got = forecast.sales_model_forecast(spark, mid_dir).toPandas()
    base = duck(mid_dir, sales.SALES_BASELINE_FORECAST_SQL)
    base["week_date"] = base.week_date.astype("datetime64[us]")
    got["week_date"] = got.week_date.astype("datetime64[us]")
    j = got.merge(base[["store", "dept", "week_date", "forecast"]], on=["store", "dept", "week_date"], suffixes=("", "_base"))
    assert len(j) == len(base)
    mae = (j.actual - j.forecast).abs().mean()
    mae_base = (j.actual - j.forecast_base).abs().mean()
    assert mae <= 0.9 * mae_base, (mae, mae_base)


def test_per_series_models_forecast_13_weeks(spark, mid_dir):
    es = forecast.sales_exponential_smoothing(spark, mid_dir).toPandas()
    ar = forecast.sales_arima(spark, mid_dir).toPandas()
    for df in (es, ar):
        assert (df.groupby(["store", "dept"]).size() == 13).all()
        assert np.isfinite(df.forecast).all()


def test_arima_recovers_a_seasonal_random_walk():
    rng = np.random.default_rng(1)
    n = 143
    season = np.sin(np.arange(n) * 2 * np.pi / 52) * 10
    x = 100 + season + np.cumsum(rng.normal(0, 0.1, n))
    import pandas as pd

    pdf = pd.DataFrame({"store": 1, "dept": 1, "week_date": pd.date_range("2021-01-01", periods=n, freq="7D").date, "filled_sales": x})
    out = forecast._arima_series(pdf)
    want = 100 + np.sin(np.arange(n, n + 13) * 2 * np.pi / 52) * 10 + (x[-1] - 100 - season[-1])
    assert np.abs(out.forecast.to_numpy() - want).max() < 2.0


def test_orders_of_a_known_process_and_a_test_of_wandering():
    rng = np.random.default_rng(3)
    shocks = rng.normal(0, 1, 3000)
    moving = shocks[1:] + 0.7 * shocks[:-1]
    _, p, q, beta, _ = forecast.fit_orders(moving, max_p=0)
    assert (p, q) == (0, 1) and abs(beta[1] - 0.7) < 0.1
    assert forecast.level_shifts(np.cumsum(shocks[:200])) and not forecast.level_shifts(shocks[:200])
    assert not forecast.level_shifts(np.ones(50))


def test_smoothing_settings_are_judged_on_the_same_weeks():
    x = np.concatenate([np.arange(52) % 2 * 100.0, np.ones(60)])
    assert forecast._holt_winters(x, 0.5, None, None, 52, judged=100)[0] < 1e-6
