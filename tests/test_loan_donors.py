"""Donor imputation against a plain search."""

import hashlib

import numpy as np
import pandas as pd

from bizlens.plans import loan_donors
from bizlens.session import result_path
from bizlens.sources import read_table


def plain_neighbours(donors, p, k=5):
    off = (donors.p - p).abs().round(6)
    return donors.assign(off=off).sort_values(["off", "id"]).id.head(k).tolist()


def test_nearest_donors_with_ties_and_few_donors(spark):
    rng = np.random.default_rng(9)
    near = np.concatenate([np.round(rng.normal(size=60), 1), 5 + 1e-8 * rng.integers(0, 40, 40), [9.0] * 30])
    donors = pd.DataFrame({"id": [f"d{i:03}" for i in rng.permutation(130)], "column_name": "many", "p": near})
    few = pd.DataFrame({"id": ["x", "y"], "column_name": "few", "p": [1.0, 2.0]})
    gaps = pd.DataFrame({"id": [f"g{i}" for i in range(30)], "p": np.concatenate([np.linspace(-4, 12, 24), [5, 5 + 2e-7, 4.999999, 9, 9.0000004, 0.05]])})
    every = pd.concat([gaps.assign(column_name=c) for c in ("many", "few", "none")])
    found = loan_donors.nearest_donors(spark.createDataFrame(pd.concat([donors, few])), spark.createDataFrame(every)).toPandas()
    got = found.sort_values("position").groupby(["column_name", "id"]).donor_id.agg(list)
    assert len(got) == 60
    for (column, gap), ids in got.items():
        p = gaps.set_index("id").p[gap]
        assert ids == plain_neighbours(donors if column == "many" else few, p), (column, gap)


def test_loans_are_filled_with_donors_values(spark, small_dir):
    filled = loan_donors.loan_donor_imputation(spark, small_dir).toPandas()
    loans = read_table(spark, small_dir, "loans").toPandas().set_index("loan_id")
    gaps = loans[loan_donors.IMPUTE_COLUMNS].isna().sum().sum()
    assert len(filled) == 5 * gaps > 0
    predictors = loans[loan_donors.DISTANCE_COLUMNS].astype(float)
    x = np.column_stack([np.ones(len(loans)), (predictors - predictors.mean()) / predictors.std()])
    for column, rows in filled.groupby("column_name"):
        known = loans[column].notna()
        p = pd.Series(x @ np.linalg.lstsq(x[known], loans[column][known].astype(float), rcond=None)[0], loans.index)
        donors = pd.DataFrame({"id": loans.index[known], "p": p[known].to_numpy()})
        for r in rows.itertuples():
            near = plain_neighbours(donors, p[r.loan_id])
            h = int(hashlib.md5(f"{r.loan_id}|{column}|{r.draw}".encode()).hexdigest()[:8], 16)
            assert r.donor_id == near[h % len(near)] and r.filled_value == loans[column][r.donor_id]
    tables = spark.read.parquet(result_path(spark, small_dir, "completed_loans"))
    assert tables.groupBy("draw").count().toPandas()["count"].tolist() == [len(loans)] * 5
    assert tables.where(" OR ".join(f"{c} IS NULL" for c in loan_donors.IMPUTE_COLUMNS)).isEmpty()
