import numpy as np
import pytest
from conftest import duck
from pyspark.sql import functions as F

from bizlens.plans import campaign, churn, churn_models, forecast


def test_campaign_offers_the_change_that_lowers_the_risk_most(spark, mid_dir, tmp_path):
    saved = str(tmp_path / "model")
    churn_models.train_churn_model(spark, mid_dir, saved)
    got = campaign.retention_campaign(spark, mid_dir, saved, str(tmp_path / "list")).toPandas().set_index("customer_id")
    assert len(spark.read.parquet(str(tmp_path / "list")).columns) == 7
    subs = churn.load_subscribers(spark, mid_dir).cache()
    assert len(got) == subs.where("churn <> 'Yes'").count()
    model = churn_models.load_or_train(spark, mid_dir, saved)

    def risk(frame):
        return churn_models.score_subscribers(model, frame).toPandas().set_index("customer_id")["churn_probability"].reindex(got.index)

    lowest = now = risk(subs)
    np.testing.assert_allclose(got["churn_probability"], now, atol=1e-12)
    options = {c: [r[0] for r in subs.select(c).distinct().collect() if r[0]] for c in campaign.TERMS}
    for column, values in {**options, **dict.fromkeys(campaign.EXTRAS, ["Yes"])}.items():
        for value in values:
            fits = F.lit(True) if column in options else F.col(column) == "No"
            lowest = np.minimum(lowest, risk(subs.withColumn(column, F.when(fits, F.lit(value)).otherwise(F.col(column)))))
    np.testing.assert_allclose(got["new_probability"], lowest, atol=1e-12)
    assert (got["best_change"].isna() == (lowest >= now)).all()
    order = got["revenue_protected"].rank(method="min", ascending=False)
    assert (order == got["campaign_rank"]).all() and (got["revenue_protected"] >= 0).all()


def test_weighted_forecast_is_no_worse_than_the_moving_average(spark, mid_dir):
    got = forecast.sales_forecast_ensemble(spark, mid_dir).toPandas()
    wide = got.pivot(index=["store", "dept", "week_date"], columns="method", values="forecast")
    members = ["moving_average", "seasonal_naive", "global_model"]
    assert sorted(wide.columns) == sorted([*members, "mean", "median", "weighted"]) and not wide.isna().any().any()
    np.testing.assert_allclose(wide["median"], wide[members].median(axis=1))
    weights = got.dropna(subset=["weight"]).pivot(index=["store", "dept", "week_date"], columns="method", values="weight")
    np.testing.assert_allclose(weights.sum(axis=1), 1)
    np.testing.assert_allclose(wide["weighted"], (wide[members] * weights[members]).sum(axis=1))
    errors = (got["actual"] - got["forecast"]).abs().groupby(got["method"]).mean()
    assert errors["weighted"] <= errors["moving_average"]
    slices = duck(mid_dir, "SELECT store, dept FROM store_sales GROUP BY ALL HAVING date_diff('day', min(week_date), max(week_date)) / 7 + 1 >= 78 AND count(weekly_sales) > 0")
    assert len(wide) == 13 * len(slices)


@pytest.mark.parametrize("rows", [[], [(1, 1, None)]])
def test_no_sales_give_no_forecast(spark, rows):
    from bizlens.plans.sales import next_quarter

    filled = spark.createDataFrame(rows, "store long, dept int, filled_sales double").withColumn("week_date", F.lit("2024-01-05").cast("date"))
    assert next_quarter(filled).count() == 0
