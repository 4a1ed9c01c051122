import pandas as pd
import pytest

from bizlens.plans import offers
from bizlens.plans.retail import load_clean_lines
from bizlens.session import result_path


def test_segments_are_offered_best_sellers_of_their_leading_category(spark, mid_dir):
    got = offers.segment_offers(spark, mid_dir).toPandas()
    categories = spark.read.parquet(result_path(spark, mid_dir, "product_categories")).toPandas()
    lines = load_clean_lines(spark, mid_dir).toPandas().merge(categories, on="description")
    assert categories["description"].is_unique and sorted(categories["category"].unique()) == [0, 1, 2, 3, 4]
    assert set(lines["description"]) == set(categories["description"])
    cluster = got.drop_duplicates("customer_id").set_index("customer_id")["cluster"]
    spent = lines.pivot_table(index="customer_id", columns="category", values="line_value", aggfunc="sum", fill_value=0).reindex(columns=range(5), fill_value=0)
    shares = spent[spent.sum(axis=1) > 0].pipe(lambda t: t.div(t.sum(axis=1), axis=0))
    leading = shares.groupby(cluster.reindex(shares.index)).mean().idxmax(axis=1)
    sold = lines.groupby(["category", "description"])["quantity"].sum().reset_index()
    want = {c: g.sort_values(["quantity", "description"], ascending=[False, True]).head(3) for c, g in sold.groupby("category")}
    assert cluster.nunique() == 4
    for number, rows in got.groupby("cluster"):
        each = rows.sort_values("position").groupby("customer_id")["item"].agg(tuple)
        assert each.nunique() == 1 and each.iloc[0] == tuple(want[leading[number]]["description"])
        assert (rows["category"] == leading[number]).all()


def test_too_few_products_make_no_categories(spark):
    with pytest.raises(ValueError):
        offers.product_categories(spark.createDataFrame(pd.DataFrame({"description": ["RED MUG", "BLUE MUG"]})))
