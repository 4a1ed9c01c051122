"""Declared schemas of the raw business tables and their readers.

Every job reads its input through :func:`read_table`, so a schema drift in
the files fails fast instead of silently changing types. Parquet gives
column pruning and predicate push-down for free; only the columns a job
selects are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column name and type of each raw table, as delivered (one Parquet file
# or folder per table).
SCHEMAS: dict[str, str] = {
    "invoice_lines": (
        "invoice_no STRING, stock_code STRING, description STRING, quantity INT, "
        "invoice_date TIMESTAMP_NTZ, unit_price DOUBLE, customer_id STRING, country STRING"
    ),
    "subscribers": (
        "customer_id STRING, gender STRING, senior_citizen INT, partner STRING, "
        "dependents STRING, tenure INT, phone_service STRING, multiple_lines STRING, "
        "internet_service STRING, online_security STRING, online_backup STRING, "
        "device_protection STRING, tech_support STRING, streaming_tv STRING, "
        "streaming_movies STRING, contract STRING, paperless_billing STRING, "
        "payment_method STRING, monthly_charges DOUBLE, total_charges DOUBLE, churn STRING"
    ),
    "loans": (
        "loan_id STRING, channel STRING, seller_name STRING, orig_interest_rate DOUBLE, "
        "orig_upb DOUBLE, orig_loan_term INT, orig_date DATE, first_pay_date DATE, "
        "orig_ltv DOUBLE, orig_cltv DOUBLE, num_borrowers INT, dti DOUBLE, credit_score INT, "
        "first_time_home_buyer STRING, loan_purpose STRING, property_type STRING, "
        "num_units INT, occupancy_status STRING, property_state STRING, zip3 STRING, "
        "mortgage_insurance_pct DOUBLE"
    ),
    "loan_history": (
        "loan_id STRING, monthly_reporting_period DATE, servicer_name STRING, "
        "current_interest_rate DOUBLE, current_upb DOUBLE, loan_age INT, "
        "current_loan_delinquency_status DOUBLE, zero_balance_code STRING"
    ),
    "web_sessions": (
        "date STRING, full_visitor_id STRING, visit_id BIGINT, visit_number INT, "
        "visit_start_time BIGINT, channel_grouping STRING, "
        "totals STRUCT<visits: BIGINT, hits: BIGINT, pageviews: BIGINT, bounces: BIGINT, "
        "time_on_site: BIGINT, transactions: BIGINT, transaction_revenue: BIGINT>, "
        "traffic_source STRUCT<source: STRING, medium: STRING, campaign: STRING>, "
        "device STRUCT<browser: STRING, device_category: STRING, is_mobile: BOOLEAN>, "
        "hits ARRAY<STRUCT<hit_number: INT, time: BIGINT, type: STRING, "
        "page: STRUCT<page_path: STRING, page_title: STRING, hostname: STRING>>>"
    ),
    "experiment_log": (
        "user_id BIGINT, timestamp TIMESTAMP_NTZ, `group` STRING, landing_page STRING, converted INT"
    ),
    "store_sales": (
        "store BIGINT, dept INT, week_date DATE, weekly_sales DOUBLE, is_holiday BOOLEAN, "
        "store_type STRING, store_size INT"
    ),
    "stock_prices": (
        "symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
        "volume BIGINT, adjusted DOUBLE"
    ),
    "outbreak_counts": (
        "country STRING, province STRING, date DATE, cases BIGINT, deaths BIGINT, "
        "recovered BIGINT, population BIGINT, report_time TIMESTAMP_NTZ"
    ),
    "indicator_values": (
        "ind_id INT, indicator STRING, code STRING, areatype STRING, parent_code STRING, "
        "year INT, numerator DOUBLE, measure DOUBLE, lowci DOUBLE, upci DOUBLE, "
        "interpret STRING, supression STRING, supress_less_than INT, type_id STRING, "
        "extract STRING"
    ),
    "card_transactions": (
        "time DOUBLE, "
        + ", ".join(f"v{i} DOUBLE" for i in range(1, 29))
        + ", amount DOUBLE, class INT"
    ),
    "essays": "profile BIGINT, class STRING, essays STRING, where_town STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` under its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Count exact repeated rows once (a hash aggregate on all columns)."""
    return df.dropDuplicates()
