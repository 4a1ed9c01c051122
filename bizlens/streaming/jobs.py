"""Streaming and incremental versions of the retail, outbreak, experiment and loan jobs.

Streams read the raw Parquet tables with the file source under declared
schemas. Exact repeats are dropped by comparison with the rows already
counted in the same months, and each micro-batch is merged into a
versioned result table (:class:`VersionedTable`) keyed by the batch id, so
a restart from the checkpoint neither loses nor double-counts rows.
"""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizlens.plans.models import load_fraud_model
from bizlens.session import run_path, store
from bizlens.sources.tables import SCHEMAS, table_path
from bizlens.streaming.versioned import PartedTable, VersionedTable


def read_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """Stream the files of table ``name`` in arrival order (a folder, or a single local file).

    Files are taken together up to ``batch_bytes``, since each batch has costs that do not
    depend on its rows, such as merging it into the tables kept.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    local = path[5:] if path.startswith("file:") else path
    if os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def new_rows(batch: DataFrame, batch_id: int, done: list[int], event: str, path: str) -> DataFrame:
    """Rows of a batch that no earlier batch held, each once, however late they arrive.

    Counted rows are kept by the month of ``event``, so a batch is compared only with the
    months it touches. They are dealt by month before they are written, in parts of even
    size, so that a month is a few files and not one from every task.
    """
    month, columns = F.trunc(event, "month"), list(batch.columns)
    counted = batch.sparkSession.read.schema(StructType(list(batch.schema)).add("batch", "long").add("month", "date"))
    new = batch.distinct()
    if done:
        months = [r["month"] for r in batch.select(month.alias("month")).distinct().collect()]  # bounded by the calendar
        touched = F.col("month").isin([m for m in months if m]) | F.col("month").isNull()
        new = new.subtract(counted.parquet(path).where((F.col("batch") < batch_id) & touched).select(columns))
    new.withColumn("month", month).hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{path}/batch={batch_id}")
    return counted.parquet(path).where(F.col("batch") == batch_id).select(columns)


def _run(stream: DataFrame, merge, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


REVENUE_STATE = "country string, invoice_day date, invoice_no string, value double, lines long"
REVENUE_OUT = "country string, invoice_day date, net_revenue double, n_invoices long, n_cancelled long, n_lines long"


def daily_revenue(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("country", "invoice_day").agg(
        F.sum("value").alias("net_revenue"), F.count(F.lit(1)).alias("n_invoices"),
        F.count_if(F.col("invoice_no").contains("C")).alias("n_cancelled"), F.sum("lines").alias("n_lines"),
    )


def retail_revenue_stream(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Daily net revenue and invoice counts per country, kept current from a stream of lines.

    State is per (country, day, invoice), so an invoice whose lines arrive in several
    batches is counted once. Lines count in their own day however late they arrive. Every
    batch also brings the result table up to date.
    """
    base = output or run_path(spark, "retail_revenue_stream")
    state = VersionedTable(spark, f"{base}/invoices", REVENUE_STATE)
    result = VersionedTable(spark, f"{base}/daily", REVENUE_OUT)

    def merge(batch: DataFrame, batch_id: int) -> None:
        done = state.committed()
        if batch_id not in done:
            fresh = new_rows(batch, batch_id, done, "invoice_date", f"{base}/counted")
            part = fresh.groupBy("country", F.to_date("invoice_date").alias("invoice_day"), "invoice_no").agg(
                F.sum(F.col("quantity") * F.col("unit_price")).alias("value"), F.count(F.lit(1)).alias("lines")
            )
            merged = state.latest().unionByName(part).groupBy("country", "invoice_day", "invoice_no").agg(
                F.sum("value").alias("value"), F.sum("lines").alias("lines")
            )
            state.commit(merged, batch_id)
        result.commit(daily_revenue(state.latest()), batch_id)

    _run(read_stream(spark, data_dir, "invoice_lines"), merge, f"{base}/_checkpoint")
    return result.latest()


OUTBREAK_STATE = (
    "country string, province string, date date, cases long, deaths long, recovered long, population long, report_time timestamp_ntz"
)


def _latest_per_key(df: DataFrame) -> DataFrame:
    cols = ["cases", "deaths", "recovered", "population", "report_time"]
    picked = df.groupBy("country", "province", "date").agg(F.max_by(F.struct(*cols), "report_time").alias("_r"))
    return picked.select("country", "province", "date", *[F.col(f"_r.{c}").alias(c) for c in cols])


def outbreak_latest_stream(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Current table of the latest publication per (country, province, date) from a stream."""
    base = output or run_path(spark, "outbreak_latest_stream")
    state = VersionedTable(spark, f"{base}/latest", OUTBREAK_STATE)
    pubs = read_stream(spark, data_dir, "outbreak_counts")

    def merge(batch: DataFrame, batch_id: int) -> None:
        state.commit(_latest_per_key(state.latest().unionByName(batch)), batch_id)

    _run(pubs, merge, f"{base}/_checkpoint")
    return state.latest()


AB_STATE = "label string, day date, count long, conversion long"


def ab_conversion_stream(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Daily conversion per arm and page, kept current from a stream of the experiment log.

    Rows count in their own day however late they arrive. Counted rows are
    kept by day, so a batch is compared only with the days it touches to
    leave out repeats.
    """
    base = output or run_path(spark, "ab_conversion_stream")
    state = VersionedTable(spark, f"{base}/daily", AB_STATE)
    log = read_stream(spark, data_dir, "experiment_log")

    def merge(batch: DataFrame, batch_id: int) -> None:
        done = state.committed()
        if batch_id in done:
            return
        fresh = new_rows(batch, batch_id, done, "timestamp", f"{base}/counted")
        part = fresh.groupBy(F.concat_ws("-", "group", "landing_page").alias("label"), F.to_date("timestamp").alias("day")).agg(
            F.count(F.lit(1)).alias("count"), F.sum("converted").cast("long").alias("conversion")
        )
        merged = state.latest().unionByName(part).groupBy("label", "day").agg(
            F.sum("count").alias("count"), F.sum("conversion").alias("conversion")
        )
        state.commit(merged, batch_id)

    _run(log, merge, f"{base}/_checkpoint")
    return state.latest().withColumn("prop", F.col("conversion") / F.col("count"))


LOAN_MONTHS = "loan_id string, period date, status double, upb double, zero_balance_code string"


def loan_months(rows: DataFrame) -> DataFrame:
    """One row per loan and reporting period with the largest known values; merging rows again changes nothing."""
    return rows.groupBy("loan_id", "period").agg(*[F.max(c).alias(c) for c in ("status", "upb", "zero_balance_code")])


def merge_loan_history(state: PartedTable, history: DataFrame) -> None:
    """Merge the months of ``history`` that are new or restated into ``state``, in order and one commit each.

    A month whose rows were merged before is left alone, so a stopped run goes on at the
    first month it had not merged. The number of months is bounded by the calendar.
    """
    months = loan_months(history.select(
        "loan_id", F.col("monthly_reporting_period").alias("period"), F.col("current_loan_delinquency_status").alias("status"),
        F.col("current_upb").alias("upb"), "zero_balance_code",
    ))
    staged = store(months.withColumn("month", F.date_format("period", "yyyy-MM")), run_path(history.sparkSession, "loan_months"), "month")
    row = F.xxhash64("loan_id", "period", "status", "upb", F.coalesce("zero_balance_code", F.lit("")))
    digests = staged.groupBy("month").agg(F.bit_xor(row).alias("digest")).orderBy("month").collect()
    for month, digest in digests:
        if state.parts.get(month, (0, None))[1] != digest:
            batch = staged.where(F.col("month") == month).drop("month")
            known = state.read(month) if month in state.parts else None
            state.commit(month, loan_months(known.unionByName(batch)) if known else batch, digest)


def loan_current_state_upsert(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One current-state row per loan, kept by merging the monthly performance rows month by month.

    The months merged are kept one row per loan, so a row restated after its month still
    reaches its loan, and a rerun changes nothing.
    """
    base = output or run_path(spark, "loan_current_state")
    state = PartedTable(spark, f"{base}/months", LOAN_MONTHS)
    merge_loan_history(state, spark.read.schema(SCHEMAS["loan_history"]).parquet(table_path(data_dir, "loan_history")))
    current = state.read().groupBy("loan_id").agg(
        F.max("period").alias("last_period"), F.max_by("status", "period").alias("status"),
        F.max_by("upb", F.when(F.col("upb").isNotNull(), F.col("period"))).alias("current_upb"),
        F.count("period").alias("months_reported"), F.coalesce(F.bool_or(F.col("status") >= 1), F.lit(False)).alias("ever_delinquent"),
        F.max("zero_balance_code").alias("zero_balance_code"),
    )
    return store(current.withColumn("closed", F.col("zero_balance_code").isNotNull()), f"{base}/current")


ALERTS = "time double, amount double, fraud_probability double"


def fraud_alert_stream(spark: SparkSession, data_dir: str, output: str | None = None, cut: float = 0.5, path: str | None = None) -> DataFrame:
    """Card payments whose fraud probability by the saved model is at least ``cut``, appended to a table as they arrive.

    Each payment is scored on its own and repeats are payments too, so no state is kept:
    the file sink and the checkpoint see to it that a restart neither loses nor repeats alerts.
    """
    base = output or run_path(spark, "fraud_alert_stream")
    scored = load_fraud_model(spark, data_dir, path).transform(read_stream(spark, data_dir, "card_transactions"))
    alerts = scored.select("time", "amount", vector_to_array("probability")[1].alias("fraud_probability")).where(F.col("fraud_probability") >= cut)
    sink = alerts.writeStream.format("parquet").option("path", f"{base}/alerts").option("checkpointLocation", f"{base}/_checkpoint")
    sink.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(ALERTS).parquet(f"{base}/alerts")
