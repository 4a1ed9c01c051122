import os
import zipfile

import pandas as pd
from conftest import duck

from bizlens.operators.joins import asof_join, calendar_lag_join
from bizlens.sources import files, read_table

SCHEMA = "symbol STRING, date DATE, close DOUBLE"


def test_csv_round_trip_and_dialects(spark, small_dir, tmp_path):
    prices = read_table(spark, small_dir, "stock_prices").select("symbol", "date", "close")
    files.write_csv(prices, str(tmp_path / "p"))
    back = files.read_csv(spark, str(tmp_path / "p"), SCHEMA)
    assert back.exceptAll(prices).count() == 0 and prices.exceptAll(back).count() == 0
    files.write_csv(prices, str(tmp_path / "semi"), sep=";")
    semi = files.read_csv(spark, str(tmp_path / "semi"), SCHEMA, sep=";")
    assert semi.count() == prices.count()
    tagged = files.read_folder(spark, str(tmp_path / "p" / "*.csv"), SCHEMA)
    assert tagged.where(tagged.source_file.isNull()).count() == 0


def test_decimal_commas_and_lines_above_the_header(spark, tmp_path):
    for name, close in (("a", "1,5"), ("b", "NA"), ("c", "1234,25")):
        rows = f"symbol;date;close\n{name};2020-01-02;{close}\n"
        for folder, top in (("plain", ""), ("noted", "exported by hand\n\n")):
            (tmp_path / folder).mkdir(exist_ok=True)
            (tmp_path / folder / f"{name}.csv").write_text(top + rows)
    for folder, skipped in (("plain", 0), ("noted", 2)):
        got = files.read_csv(spark, str(tmp_path / folder), SCHEMA, sep=";", skip_lines=skipped, decimal_comma=True)
        assert sorted((r.symbol, str(r.date), r.close) for r in got.collect()) == [
            ("a", "2020-01-02", 1.5), ("b", "2020-01-02", None), ("c", "2020-01-02", 1234.25)
        ]


def test_zipped_csv(spark, small_dir, tmp_path):
    pdf = duck(small_dir, "SELECT symbol, CAST(date AS VARCHAR) AS date, close FROM stock_prices")
    z = tmp_path / "a.zip"
    with zipfile.ZipFile(z, "w") as zf:
        zf.writestr("prices.csv", pdf.to_csv(index=False))
    got = files.read_zipped_csv(spark, str(z), ".csv", SCHEMA)
    assert got.count() == len(pdf)


def test_asof_and_lag_joins(spark, small_dir):
    sales = read_table(spark, small_dir, "store_sales").dropDuplicates()
    weekly = sales.select("store", "dept", "week_date", "weekly_sales")
    lagged = calendar_lag_join(weekly, ["store", "dept"], "week_date", "weekly_sales", 364, "lag_52").toPandas()
    p = weekly.toPandas().set_index(["store", "dept", "week_date"])
    for r in lagged.dropna(subset=["lag_52"]).head(20).itertuples():
        assert p.loc[(r.store, r.dept, r.week_date - pd.Timedelta(days=364).to_pytimedelta())].weekly_sales == r.lag_52
    pub = weekly.where("weekly_sales IS NOT NULL").withColumnRenamed("week_date", "published")
    got = asof_join(weekly, pub, ["store", "dept"], "week_date", "published", ["weekly_sales"], delay_days=91).toPandas()
    assert len(got) == weekly.count()
    known = pub.toPandas()
    for r in got.head(25).itertuples():
        prior = known[(known.store == r.store) & (known.dept == r.dept)
                      & (known.published <= r.week_date - pd.Timedelta(days=91).to_pytimedelta())]
        want = prior.sort_values("published").weekly_sales.iloc[-1] if len(prior) else None
        assert (want is None and pd.isna(r.weekly_sales_asof)) or want == r.weekly_sales_asof


def test_box_join_brute_force(spark):
    import numpy as np

    from bizlens.operators.joins import box_join

    rng = np.random.default_rng(9)
    pts = rng.uniform(0, 1, size=(400, 2))
    sites = rng.uniform(0, 1, size=(30, 2))
    p = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "pid int, lat double, lon double")
    s = spark.createDataFrame([(j, float(a), float(b)) for j, (a, b) in enumerate(sites)], "sid int, lat double, lon double")
    got = {(r.pid, r.site_sid) for r in box_join(p, s, "lat", "lon", 0.05).collect()}
    want = {(i, j) for i in range(400) for j in range(30)
            if abs(pts[i, 0] - sites[j, 0]) <= 0.05 and abs(pts[i, 1] - sites[j, 1]) <= 0.05}
    assert got == want
