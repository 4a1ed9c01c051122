"""Online-retail invoice lines: cleaning, product popularity and customer value.

The clean line table is the input of every retail, segmentation and
recommendation job. Cleaning is a chain of filters (pushed into the Parquet
scan where Spark can) and one hash aggregate that keeps a single line per
(invoice, description).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.operators.ordering import average_rank, running_totals
from bizlens.session import run_path
from bizlens.sources import read_table

log = logging.getLogger(__name__)

# Stock codes of postage, fees and other non-product services; a line is
# dropped when its stock code contains any of them (case-sensitive).
SERVICE_CODES = [
    "AMAZONFEE", "BANK CHARGES", "C2", "DCGSSBOY", "DCGSSGIRL", "DOT", "gift_0001_", "PADS", "POST",
]

# Descriptions that are stock-keeping notes rather than products, matched
# exactly (case and spaces count).
JUNK_DESCRIPTIONS = [
    "?", "??", "check", "check?", "damaged", "found", "adjustment", "Adjustment", "test",
    "returned", "mailout", "Manual", "SAMPLES", "had been put aside",
]


def _filters():
    """The cleaning predicates, in the order they are applied."""
    no_service = ~F.greatest(*[F.col("stock_code").contains(c) for c in SERVICE_CODES])
    return [
        ("not_cancelled", ~F.col("invoice_no").contains("C")),
        ("positive_quantity", F.col("quantity") > 0),
        ("product_code", no_service),
        ("real_description", F.col("description").isNotNull() & ~F.col("description").isin(JUNK_DESCRIPTIONS)),
    ]


def clean_invoice_lines(lines: DataFrame) -> DataFrame:
    """Drop cancellations, returns, service codes and junk notes; one line per (invoice, description).

    Among lines sharing (invoice_no, description) the kept one has the
    earliest date, then the smallest stock code, the largest quantity and
    the smallest price (then a known customer first). That choice is a ``min`` over a struct, so Spark
    combines partial minima map-side before the shuffle.
    """
    kept = lines
    for _, cond in _filters():
        kept = kept.where(cond)
    pick = F.min(
        F.struct(
            F.col("invoice_date"),
            F.col("stock_code"),
            (-F.col("quantity")).alias("neg_quantity"),
            F.col("unit_price"),
            F.col("customer_id").isNull().alias("no_customer"),
            F.col("customer_id"),
            F.col("country"),
        )
    ).alias("pick")
    one = kept.groupBy("invoice_no", "description").agg(pick)
    return one.select(
        "invoice_no",
        F.col("pick.stock_code").alias("stock_code"),
        "description",
        (-F.col("pick.neg_quantity")).cast("int").alias("quantity"),
        F.col("pick.invoice_date").alias("invoice_date"),
        F.col("pick.unit_price").alias("unit_price"),
        F.col("pick.customer_id").alias("customer_id"),
        F.col("pick.country").alias("country"),
        F.to_date("pick.invoice_date").alias("invoice_day"),
        (-F.col("pick.neg_quantity") * F.col("pick.unit_price")).alias("line_value"),
    )


def cleaning_counts(lines: DataFrame) -> dict[str, int]:
    """Row count after each cleaning step, from one scan of the raw lines."""
    conds, aggs, cum = _filters(), [F.count(F.lit(1)).alias("raw")], None
    for name, cond in conds:
        cum = cond if cum is None else (cum & cond)
        aggs.append(F.count_if(F.coalesce(cum, F.lit(False))).alias(name))
    row = lines.agg(*aggs).first().asDict()
    return {k: int(v) for k, v in row.items()}


def load_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_invoice_lines(read_table(spark, data_dir, "invoice_lines"))


def retail_lines_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Read raw lines under the declared schema, clean them and write the clean table.

    Logs the row count after each filter and after de-duplication, writes
    Parquet to ``output`` (a fresh folder below the shared folder by
    default) and returns the written table.
    """
    raw = read_table(spark, data_dir, "invoice_lines")
    counts = cleaning_counts(raw)
    clean = clean_invoice_lines(raw)
    target = output or run_path(spark, "clean_invoice_lines")
    clean.write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target)
    counts["one_per_invoice_description"] = written.count()
    for step, n in counts.items():
        log.info("invoice lines after %s: %d", step, n)
    return written


def product_popularity(clean: DataFrame) -> DataFrame:
    """Lines per description with share, global position, running share and the popular flag."""
    counts = clean.groupBy("description").agg(F.count(F.lit(1)).alias("line_count"))
    total = clean.agg(F.count(F.lit(1)).alias("_total"))
    ranked = running_totals(
        counts,
        [F.col("line_count").desc(), F.col("description").asc()],
        {"position": None, "_cum_lines": "line_count"},
    )
    return (
        ranked.crossJoin(F.broadcast(total))
        .select(
            "description",
            "line_count",
            (F.col("line_count") / F.col("_total")).alias("share"),
            F.col("position").cast("bigint").alias("position"),
            (F.col("_cum_lines") / F.col("_total")).alias("cumulative_share"),
        )
        .withColumn("popular", F.col("cumulative_share") <= 0.5)
    )


def item_pareto_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products by line count with share, running share and the top-half flag."""
    return product_popularity(load_clean_lines(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most often ordered descriptions, ties at the last place kept.

    The n-th largest count is found with a distributed top-k (``limit`` after
    ``orderBy`` plans as a per-partition top-k plus a final merge); only
    descriptions at or above it are ranked.
    """
    clean = load_clean_lines(spark, data_dir)
    counts = clean.groupBy("description").agg(F.count(F.lit(1)).alias("line_count")).cache()
    total = clean.agg(F.count(F.lit(1)).alias("_total"))
    cut = counts.select("line_count").orderBy(F.col("line_count").desc()).limit(n).agg(F.min("line_count").alias("_cut"))
    top = counts.crossJoin(F.broadcast(cut)).where(F.col("line_count") >= F.col("_cut"))
    w = Window.orderBy(F.col("line_count").desc())
    return top.crossJoin(F.broadcast(total)).select(
        "description",
        "line_count",
        (F.lit(100.0) * F.col("line_count") / F.col("_total")).alias("pct"),
        F.rank().over(w).cast("int").alias("rank"),
    )


def customer_value(clean: DataFrame, cutoff: str = "2023-12-01 00:00:00") -> DataFrame:
    """Total sales, order count (distinct invoice times) and average order value per customer."""
    lines = clean.where(F.col("customer_id").isNotNull() & (F.col("invoice_date") < F.lit(cutoff).cast("timestamp_ntz")))
    return lines.groupBy("customer_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("total_sales"),
        F.count_distinct("invoice_date").alias("order_count"),
    ).withColumn("avg_order_value", F.try_divide("total_sales", "order_count"))


def customer_value_ranks_frame(clean: DataFrame) -> DataFrame:
    value = customer_value(clean).cache()
    ranked = average_rank(value, "total_sales", "total_sales_rank")
    ranked = average_rank(ranked, "avg_order_value", "avg_order_value_rank")
    ranked = running_totals(ranked, ["order_count", "customer_id"], {"order_count_rank": None})
    ranked = ranked.withColumn("order_count_rank", F.col("order_count_rank").cast("double"))
    rank_cols = ["total_sales_rank", "order_count_rank", "avg_order_value_rank"]
    stats = ranked.agg(
        *[F.avg(c).alias(c + "_mean") for c in rank_cols],
        *[F.stddev_samp(c).alias(c + "_sd") for c in rank_cols],
    )
    out = ranked.crossJoin(F.broadcast(stats))
    for c in rank_cols:
        out = out.withColumn(c.replace("_rank", "_z"), F.try_divide(F.col(c) - F.col(c + "_mean"), F.col(c + "_sd")))
    return out.select(
        "customer_id", "total_sales", "order_count", "avg_order_value",
        *rank_cols, "total_sales_z", "order_count_z", "avg_order_value_z",
    )


def customer_value_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer value before the incomplete last month, with mid-ranks and their z-scores."""
    return customer_value_ranks_frame(load_clean_lines(spark, data_dir))


def customer_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, order-value spread, recency and countries per customer."""
    clean = load_clean_lines(spark, data_dir)
    last_day = clean.agg(F.max("invoice_day").alias("_last_day"))
    known = clean.where(F.col("customer_id").isNotNull())
    orders = known.groupBy("customer_id", "invoice_no").agg(
        F.sum("line_value").alias("order_value"),
        F.min("invoice_day").alias("first_day"),
        F.max("invoice_day").alias("last_day"),
    )
    countries = (
        known.select("customer_id", "country").distinct()
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_countries"))
    )
    per = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("order_value").alias("total_value"),
        F.avg("order_value").alias("mean_order_value"),
        F.min("order_value").alias("min_order_value"),
        F.max("order_value").alias("max_order_value"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ).join(countries, "customer_id")
    return per.crossJoin(F.broadcast(last_day)).select(
        "customer_id", "n_orders", "total_value", "mean_order_value", "min_order_value", "max_order_value",
        F.datediff("_last_day", "first_day").alias("first_purchase_days"),
        F.datediff("_last_day", "last_day").alias("last_purchase_days"),
        "n_countries",
    )


def basket_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-invoice size, mean quantity and value, weekday and hour."""
    clean = load_clean_lines(spark, data_dir)
    per = clean.groupBy("invoice_no").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("country").alias("country"),
        F.min("invoice_date").alias("invoice_date"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.avg("quantity").alias("mean_quantity"),
        F.avg("line_value").alias("mean_line_value"),
        F.sum("line_value").alias("invoice_value"),
    )
    return per.withColumn("weekday", ((F.dayofweek("invoice_date") + 5) % 7 + 1).cast("int")).withColumn(
        "hour", F.hour("invoice_date").cast("int")
    )


def invoice_values(clean: DataFrame) -> DataFrame:
    return clean.groupBy("invoice_no").agg(
        F.sum("line_value").alias("invoice_value"), F.min("country").alias("country")
    )


def order_value_quantiles_approx(
    spark: SparkSession, data_dir: str, probs=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Approximate invoice-value quantiles per country from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per partition and country
    and merges them, so the cost is one aggregate however long the history;
    the rank error is at most ``n / accuracy``.
    """
    inv = invoice_values(load_clean_lines(spark, data_dir))
    per = inv.groupBy("country").agg(
        F.percentile_approx("invoice_value", list(probs), accuracy).alias("qs"),
        F.count(F.lit(1)).alias("n_invoices"),
    )
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return per.select(
        "country", F.explode(F.arrays_zip(ps.alias("p"), F.col("qs").alias("value"))).alias("z"), "n_invoices"
    ).select("country", F.col("z.p").alias("p"), F.col("z.value").alias("value"), "n_invoices")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase, with those who buy again in each later month and their spending.

    Lines are reduced to one row per customer and month before customers are followed, so
    a customer with very many lines costs no more than one with a line a month.
    """
    month = F.trunc("invoice_day", "month")
    monthly = lines.where("customer_id IS NOT NULL").groupBy("customer_id", month.alias("month")).agg(F.sum("line_value").alias("spent"))
    monthly = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    months = monthly.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("spent").alias("revenue"))
    sizes = months.where("month = cohort").select("cohort", F.col("active").alias("customers"))
    last = months.agg(F.max("month").alias("last"))
    grid = sizes.crossJoin(F.broadcast(last)).select("cohort", "customers", F.explode(F.sequence("cohort", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    active = F.coalesce("active", F.lit(0))
    return grid.join(months, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("month_number"), "customers", active.alias("active"),
        (active / F.col("customers")).alias("retention"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month come back in later months, and what they spend."""
    return cohort_retention(load_clean_lines(spark, data_dir))


# Reference SQL (DuckDB) for the clean line table and the exact retail reports.
CLEAN_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       CAST(invoice_date AS DATE) AS invoice_day, quantity * unit_price AS line_value
FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_no, description
                               ORDER BY invoice_date, stock_code, quantity DESC, unit_price, customer_id NULLS LAST, country) AS rn
  FROM invoice_lines
  WHERE strpos(invoice_no, 'C') = 0 AND quantity > 0
    AND strpos(stock_code, 'AMAZONFEE') = 0 AND strpos(stock_code, 'BANK CHARGES') = 0
    AND strpos(stock_code, 'C2') = 0 AND strpos(stock_code, 'DCGSSBOY') = 0
    AND strpos(stock_code, 'DCGSSGIRL') = 0 AND strpos(stock_code, 'DOT') = 0
    AND strpos(stock_code, 'gift_0001_') = 0 AND strpos(stock_code, 'PADS') = 0
    AND strpos(stock_code, 'POST') = 0
    AND description IS NOT NULL
    AND description NOT IN ('?', '??', 'check', 'check?', 'damaged', 'found', 'adjustment', 'Adjustment',
                            'test', 'returned', 'mailout', 'Manual', 'SAMPLES', 'had been put aside')
) WHERE rn = 1
"""

PRODUCT_POPULARITY_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
c AS (SELECT description, count(*) AS line_count FROM clean GROUP BY description),
t AS (SELECT count(*) AS total FROM clean),
r AS (SELECT description, line_count, line_count / total AS share,
             row_number() OVER (ORDER BY line_count DESC, description) AS position,
             sum(line_count) OVER (ORDER BY line_count DESC, description ROWS UNBOUNDED PRECEDING) / total
               AS cumulative_share
      FROM c, t)
SELECT description, line_count, share, position, cumulative_share, cumulative_share <= 0.5 AS popular FROM r
"""

TOP_SELLERS_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
c AS (SELECT description, count(*) AS line_count FROM clean GROUP BY description),
r AS (SELECT description, line_count, 100.0 * line_count / (SELECT count(*) FROM clean) AS pct,
             CAST(rank() OVER (ORDER BY line_count DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""

CUSTOMER_VALUE_RANKS_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
v AS (SELECT customer_id, sum(quantity * unit_price) AS total_sales, count(DISTINCT invoice_date) AS order_count
      FROM clean WHERE customer_id IS NOT NULL AND invoice_date < TIMESTAMP '2023-12-01 00:00:00'
      GROUP BY customer_id),
r AS (SELECT *, total_sales / order_count AS avg_order_value FROM v),
k AS (SELECT *,
        (rank() OVER (ORDER BY total_sales) + count(*) OVER (PARTITION BY total_sales) * 0.5 - 0.5)::DOUBLE
          AS total_sales_rank,
        (row_number() OVER (ORDER BY order_count, customer_id))::DOUBLE AS order_count_rank,
        (rank() OVER (ORDER BY avg_order_value) + count(*) OVER (PARTITION BY avg_order_value) * 0.5 - 0.5)::DOUBLE
          AS avg_order_value_rank
      FROM r)
SELECT customer_id, total_sales, order_count, avg_order_value, total_sales_rank, order_count_rank,
       avg_order_value_rank,
       (total_sales_rank - avg(total_sales_rank) OVER ()) / stddev_samp(total_sales_rank) OVER () AS total_sales_z,
       (order_count_rank - avg(order_count_rank) OVER ()) / stddev_samp(order_count_rank) OVER () AS order_count_z,
       (avg_order_value_rank - avg(avg_order_value_rank) OVER ()) / stddev_samp(avg_order_value_rank) OVER ()
         AS avg_order_value_z
FROM k
"""

CUSTOMER_HABITS_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
o AS (SELECT customer_id, invoice_no, sum(line_value) AS order_value FROM clean
      WHERE customer_id IS NOT NULL GROUP BY customer_id, invoice_no),
c AS (SELECT customer_id, min(invoice_day) AS first_day, max(invoice_day) AS last_day,
             count(DISTINCT country) AS n_countries
      FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id),
m AS (SELECT max(invoice_day) AS d FROM clean)
SELECT o.customer_id, count(*) AS n_orders, sum(order_value) AS total_value, avg(order_value) AS mean_order_value,
       min(order_value) AS min_order_value, max(order_value) AS max_order_value,
       CAST(date_diff('day', any_value(c.first_day), any_value(m.d)) AS INTEGER) AS first_purchase_days,
       CAST(date_diff('day', any_value(c.last_day), any_value(m.d)) AS INTEGER) AS last_purchase_days,
       any_value(c.n_countries) AS n_countries
FROM o JOIN c USING (customer_id), m GROUP BY o.customer_id
"""

BASKET_STATISTICS_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL})
SELECT invoice_no, min(customer_id) AS customer_id, min(country) AS country, min(invoice_date) AS invoice_date,
       count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS total_quantity, avg(quantity) AS mean_quantity,
       avg(line_value) AS mean_line_value, sum(line_value) AS invoice_value,
       CAST(isodow(min(invoice_date)) AS INTEGER) AS weekday, CAST(hour(min(invoice_date)) AS INTEGER) AS hour
FROM clean GROUP BY invoice_no
"""

COHORT_RETENTION_SQL = f"""
WITH l AS (SELECT customer_id, date_trunc('month', invoice_day) AS month, line_value FROM ({CLEAN_LINES_SQL}) WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM l GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS customers FROM c GROUP BY cohort),
g AS (SELECT cohort, customers, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM l), INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
m AS (SELECT cohort, month, count(DISTINCT customer_id) AS active, sum(line_value) AS revenue
      FROM l JOIN c USING (customer_id) GROUP BY cohort, month)
SELECT CAST(g.cohort AS DATE) AS cohort, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS month_number, customers,
       coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention, coalesce(revenue, 0) AS revenue
FROM g LEFT JOIN m ON m.cohort = g.cohort AND m.month = g.month
"""
