import pytest
from conftest import assert_same_rows, duck

from bizlens.plans import retail


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_clean_lines_match_reference(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = retail.load_clean_lines(spark, data_dir)
    assert_same_rows(got, duck(data_dir, retail.CLEAN_LINES_SQL))


@pytest.mark.parametrize(
    "job, sql",
    [
        (retail.item_pareto_share, retail.PRODUCT_POPULARITY_SQL),
        (retail.top_sellers, retail.TOP_SELLERS_SQL),
        (retail.customer_value_ranks, retail.CUSTOMER_VALUE_RANKS_SQL),
        (retail.customer_habits, retail.CUSTOMER_HABITS_SQL),
        (retail.basket_statistics, retail.BASKET_STATISTICS_SQL),
    ],
)
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_retail_reports_match_reference(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))


def test_ingest_writes_clean_table(spark, small_dir, tmp_path):
    out = str(tmp_path / "clean")
    written = retail.retail_lines_ingest(spark, small_dir, out)
    assert written.count() == retail.load_clean_lines(spark, small_dir).count()
    counts = retail.cleaning_counts(retail.read_table(spark, small_dir, "invoice_lines"))
    steps = list(counts.values())
    assert steps == sorted(steps, reverse=True)


def test_quantiles_within_rank_error(spark, mid_dir):
    got = retail.order_value_quantiles_approx(spark, mid_dir).toPandas()
    values = retail.invoice_values(retail.load_clean_lines(spark, mid_dir)).toPandas()
    for (country, p), row in got.set_index(["country", "p"]).iterrows():
        v = values[values.country == country].invoice_value
        n = len(v)
        assert row.n_invoices == n
        assert (v <= row.value).mean() >= p - 0.01
        assert (v < row.value).mean() <= p + 0.01


def test_a_group_without_a_name_has_quantiles_and_positions(spark):
    from bizlens.operators.quantiles import exact_quantiles, group_positions

    rows = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0)], "g string, v double")
    assert {(r.g, r.mid, r.n) for r in exact_quantiles(rows, ["g"], "v", {"mid": 0.5}).collect()} == {(None, 2.0, 2), ("a", 5.0, 1)}
    assert {(r.g, r.v, r.pos) for r in group_positions(rows, ["g"], ["v"]).collect()} == {(None, 1.0, 1), (None, 3.0, 2), ("a", 5.0, 1)}
