"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and the ``odd`` copy with nulls and repeated keys).
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "invoice_lines", "subscribers", "loans", "loan_history", "web_sessions", "experiment_log",
    "store_sales", "stock_prices", "outbreak_counts", "indicator_values", "card_transactions", "essays",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("bizlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="bizlens-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    """Run reference SQL in DuckDB with every raw table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-9):
    """Order-insensitive comparison of a Spark result with a pandas frame."""
    cols = spark_df.columns
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in row) for row in expected.itertuples(index=False, name=None)]
    assert len(got) == len(exp), (len(got), len(exp))

    def key(row):
        return tuple((x is None, round(x, 6) if isinstance(x, float) else (str(x) if x is not None else "")) for x in row)

    got.sort(key=key)
    exp.sort(key=key)
    for g, e in zip(got, exp):
        for c, x, y in zip(cols, g, e):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, g, e)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, g, e)
            elif hasattr(y, "date") and not isinstance(x, type(y)) and x is not None:
                assert str(x) == str(y.date() if hasattr(y, "hour") and not hasattr(x, "hour") else y), (c, g, e)
            else:
                assert x == y, (c, g, e)
