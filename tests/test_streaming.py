import pytest
from conftest import assert_same_rows, duck

from bizlens.plans import experiments, outbreak
from bizlens.streaming import jobs
from bizlens.streaming.versioned import PartedTable, VersionedTable

REVENUE_SQL = """
SELECT country, CAST(invoice_date AS DATE) AS invoice_day, sum(quantity * unit_price) AS net_revenue,
       count(DISTINCT invoice_no) AS n_invoices, count(DISTINCT CASE WHEN strpos(invoice_no, 'C') > 0 THEN invoice_no END)
       AS n_cancelled, count(*) AS n_lines
FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY ALL
"""

LOAN_STATE_SQL = """
WITH h AS (SELECT DISTINCT * FROM loan_history),
p AS (SELECT loan_id, monthly_reporting_period AS m, max(current_loan_delinquency_status) AS s, max(current_upb) AS u,
             max(zero_balance_code) AS z FROM h GROUP BY ALL),
l AS (SELECT loan_id, max(m) AS last_period, count(*) AS months_reported, bool_or(coalesce(s >= 1, false)) AS ever_delinquent,
             max(z) AS zero_balance_code, arg_max(u, m) FILTER (WHERE u IS NOT NULL) AS current_upb FROM p GROUP BY loan_id)
SELECT l.loan_id, l.last_period, p.s AS status, l.current_upb, l.months_reported, l.ever_delinquent, l.zero_balance_code,
       l.zero_balance_code IS NOT NULL AS closed
FROM l JOIN p ON p.loan_id = l.loan_id AND p.m = l.last_period
"""


def test_revenue_stream_equals_batch(spark, mid_dir, tmp_path):
    got = jobs.retail_revenue_stream(spark, mid_dir, str(tmp_path / "rev"))
    assert_same_rows(got, duck(mid_dir, REVENUE_SQL))


def test_outbreak_stream_keeps_latest(spark, mid_dir, tmp_path):
    got = jobs.outbreak_latest_stream(spark, mid_dir, str(tmp_path / "ob"))
    assert_same_rows(got, duck(mid_dir, outbreak.LATEST_SQL))


def test_ab_stream_equals_batch_and_restart_is_idempotent(spark, mid_dir, tmp_path):
    out = str(tmp_path / "ab")
    first = jobs.ab_conversion_stream(spark, mid_dir, out)
    assert_same_rows(first, duck(mid_dir, experiments.DAILY_CONVERSION_SQL))
    again = jobs.ab_conversion_stream(spark, mid_dir, out)
    assert_same_rows(again, duck(mid_dir, experiments.DAILY_CONVERSION_SQL))


def test_loan_upsert_equals_batch_and_reruns_change_nothing(spark, small_dir, tmp_path):
    out = str(tmp_path / "loans")
    got = jobs.loan_current_state_upsert(spark, small_dir, out)
    assert_same_rows(got, duck(small_dir, LOAN_STATE_SQL))
    again = jobs.loan_current_state_upsert(spark, small_dir, out)
    assert_same_rows(again, duck(small_dir, LOAN_STATE_SQL))


LOAN_ROWS = "loan_id string, monthly_reporting_period date, current_loan_delinquency_status double, current_upb double, zero_balance_code string"


def test_restated_loan_rows_and_two_dates_in_a_month_reach_the_loan(spark, tmp_path):
    from datetime import date

    first = [("a", date(2020, 1, 1), 0.0, 90.0, None), ("a", date(2020, 1, 31), 0.0, 80.0, None)]
    restated = [("a", date(2020, 1, 1), 2.0, 90.0, None)]
    for rows in (first, restated, restated):
        state = PartedTable(spark, str(tmp_path / "state"), jobs.LOAN_MONTHS)
        jobs.merge_loan_history(state, spark.createDataFrame(rows, LOAN_ROWS))
    assert sorted((r.period.day, r.status) for r in state.read().collect()) == [(1, 2.0), (31, 0.0)]
    assert state.parts["2020-01"][0] == 2


def test_a_stopped_merge_goes_on_at_the_first_month_not_merged(spark, tmp_path, monkeypatch):
    from datetime import date

    history = spark.createDataFrame([(i, date(2020, m, 1), 0.0, 90.0 - m, None) for m in range(1, 7) for i in "ab"], LOAN_ROWS)
    merged, commit = [], PartedTable.commit

    def stop_in_april(self, part, df, digest):
        if part == "2020-04" and part not in merged:
            merged.append(part)
            raise RuntimeError("executor lost")
        merged.append(part)
        commit(self, part, df, digest)

    monkeypatch.setattr(PartedTable, "commit", stop_in_april)
    with pytest.raises(RuntimeError):
        jobs.merge_loan_history(PartedTable(spark, str(tmp_path / "state"), jobs.LOAN_MONTHS), history)
    state = PartedTable(spark, str(tmp_path / "state"), jobs.LOAN_MONTHS)
    assert sorted(state.parts) == ["2020-01", "2020-02", "2020-03"]
    merged.remove("2020-01")
    jobs.merge_loan_history(state, history)
    assert merged == ["2020-02", "2020-03", "2020-04", "2020-04", "2020-05", "2020-06"]
    assert state.read().count() == 12


def test_invoice_lines_count_however_late_and_update_the_result(spark, tmp_path):
    from datetime import datetime

    schema = "invoice_no string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, unit_price double, customer_id string, country string"
    new = ("2", "s", "cup", 1, datetime(2020, 6, 1, 9), 2.0, None, "France")
    late = ("1", "s", "cup", 3, datetime(2020, 1, 1, 8), 2.0, None, "France")
    for rows in ([new], [late], [late, new]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "invoice_lines.parquet"))
        got = jobs.retail_revenue_stream(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted((r.invoice_day.month, r.net_revenue, r.n_lines) for r in got) == [(1, 6.0, 1), (6, 2.0, 1)]


def test_experiment_rows_count_however_late_and_repeats_once(spark, tmp_path):
    from datetime import datetime

    schema = "user_id long, timestamp timestamp_ntz, `group` string, landing_page string, converted int"
    late = (2, datetime(2020, 1, 1, 8), "control", "old_page", 1)
    new = (1, datetime(2020, 6, 1, 9), "control", "old_page", 0)
    for rows in ([new], [late], [late, new]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "experiment_log.parquet"))
    got = jobs.ab_conversion_stream(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted((r.day.month, r["count"], r.conversion) for r in got) == [(1, 1, 1), (6, 1, 0)]


def test_files_that_wait_together_are_merged_together(spark, mid_dir, tmp_path):
    lines = spark.read.parquet(f"{mid_dir}/invoice_lines.parquet")
    lines.repartition(12).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    got = jobs.retail_revenue_stream(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(got, duck(mid_dir, REVENUE_SQL))
    assert VersionedTable(spark, str(tmp_path / "out/daily"), jobs.REVENUE_OUT).committed() == [0]
    months = list((tmp_path / "out/counted/batch=0").glob("month=*"))
    assert len(months) > 12 and all(len(list(m.glob("*.parquet"))) == 1 for m in months)


def test_experiment_files_that_wait_together_are_merged_together(spark, mid_dir, tmp_path):
    log = spark.read.parquet(f"{mid_dir}/experiment_log.parquet")
    log.repartition(12).write.parquet(str(tmp_path / "experiment_log.parquet"))
    got = jobs.ab_conversion_stream(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(got, duck(mid_dir, experiments.DAILY_CONVERSION_SQL))
    assert VersionedTable(spark, str(tmp_path / "out/daily"), jobs.AB_STATE).committed() == [0]


def test_outbreak_files_that_wait_together_are_merged_together(spark, mid_dir, tmp_path):
    counts = spark.read.parquet(f"{mid_dir}/outbreak_counts.parquet")
    counts.repartition(12).write.parquet(str(tmp_path / "outbreak_counts.parquet"))
    got = jobs.outbreak_latest_stream(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(got, duck(mid_dir, outbreak.LATEST_SQL))
    assert VersionedTable(spark, str(tmp_path / "out/latest"), jobs.OUTBREAK_STATE).committed() == [0]
