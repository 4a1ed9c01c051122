"""Outbreak counts: latest publications, daily indicators, hierarchy totals and checks.

Reports may be republished with revised counts; every job first keeps the
latest publication per (country, province, date) with a ``max_by`` hash
aggregate (a null province is its own key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.session import result_path, store
from bizlens.sources import read_table

KEY = ["country", "province", "date"]
MEASURES = ["cases", "deaths", "recovered", "population", "report_time"]


def latest_publications(counts: DataFrame) -> DataFrame:
    """One row per key: the publication with the largest report time."""
    latest = counts.groupBy(*KEY).agg(F.max_by(F.struct(*MEASURES), "report_time").alias("_r"))
    return latest.select(*KEY, *[F.col(f"_r.{m}").alias(m) for m in MEASURES])


def load_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_publications(read_table(spark, data_dir, "outbreak_counts"))


def daily_indicators(latest: DataFrame) -> DataFrame:
    """New counts, 7- and 30-row means, rates per million and days since the 100th case per country."""
    per = latest.groupBy("country", "date").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"),
        F.sum("recovered").alias("recovered"), F.sum("population").alias("population"),
    )
    w = Window.partitionBy("country").orderBy("date")

    def new(c):
        change = F.when(F.row_number().over(w) == 1, F.col(c)).otherwise(F.col(c) - F.lag(c).over(w))
        return F.when(change < 0, 0).otherwise(change)  # an unknown change stays null

    per = per.select(
        "country", "date", "cases", "deaths", "recovered", "population",
        new("cases").alias("new_cases"), new("deaths").alias("new_deaths"), new("recovered").alias("new_recovered"),
    )

    def rolling(k):
        frame = w.rowsBetween(-(k - 1), 0)
        return F.when(F.count(F.lit(1)).over(frame) == k, F.bround(F.avg("new_cases").over(frame), 0).cast("bigint"))

    per_million = F.col("population") / 1e6
    reached = F.col("cases") >= 100
    return per.select(
        "country", "date", "cases", "deaths", "recovered", "new_cases", "new_deaths", "new_recovered",
        (F.col("cases") - F.col("deaths") - F.col("recovered")).alias("active"),
        rolling(7).alias("new_cases_rolling7"), rolling(30).alias("new_cases_rolling30"),
        F.bround(F.try_divide(F.col("cases"), per_million), 1).alias("cases_per_million"),
        F.bround(F.try_divide(F.col("new_cases"), per_million), 1).alias("new_cases_per_million"),
        F.bround(F.try_divide(F.col("deaths"), per_million), 1).alias("deaths_per_million"),
        F.when(reached, F.count_if(reached).over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1)
        .otherwise(0).cast("int").alias("days_since_case100"),
    )


def check_country_totals(latest: DataFrame, daily: DataFrame) -> DataFrame:
    """Dates where the country totals do not add up to the latest rows (empty when consistent)."""
    a = latest.groupBy("date").agg(F.sum("cases").alias("rows_cases"), F.sum("deaths").alias("rows_deaths"))
    b = daily.groupBy("date").agg(F.sum("cases").alias("country_cases"), F.sum("deaths").alias("country_deaths"))
    return a.join(b, "date", "full").where(
        ~F.col("rows_cases").eqNullSafe(F.col("country_cases")) | ~F.col("rows_deaths").eqNullSafe(F.col("country_deaths"))
    )


def outbreak_daily_indicators(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Daily indicators per country; the totals are checked and the table is replaced."""
    latest = load_latest(spark, data_dir).cache()
    daily = daily_indicators(latest).cache()
    bad = check_country_totals(latest, daily).count()
    if bad:
        raise ValueError(f"country totals differ from the reports on {bad} dates")
    return store(daily, output or result_path(spark, data_dir, "outbreak_daily"))


def outbreak_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and deaths per date at province, country and global level (one rollup)."""
    latest = load_latest(spark, data_dir)
    rolled = latest.rollup("date", "country", "province").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "province").when(F.col("_g") == 1, "country").when(F.col("_g") == 3, "global")
    return rolled.where(F.col("_g").isin(0, 1, 3)).select(
        level.alias("level"), "country", "province", "date", "cases", "deaths"
    )


def outbreak_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Falling cumulative counts and revised publications, one row per violation."""
    counts = read_table(spark, data_dir, "outbreak_counts")
    latest = latest_publications(counts)
    w = Window.partitionBy("country", "province").orderBy("date")
    falls = []
    for measure, check in [("cases", "cases_decreased"), ("deaths", "deaths_decreased")]:
        prev = F.lag(measure).over(w)
        staged = latest.select("country", "province", "date", F.col(measure).alias("_now"), prev.alias("_prev"))
        falls.append(staged.where(F.col("_now") < F.col("_prev")).select(
            F.lit(check).alias("check"), "country", "province", "date",
            F.concat_ws("->", F.col("_prev").cast("string"), F.col("_now").cast("string")).alias("detail"),
        ))
    versions = counts.groupBy(*KEY).agg(
        F.count_distinct(F.struct("cases", "deaths", "recovered", "population")).alias("_v")
    )
    revised = versions.where(F.col("_v") >= 2).select(
        F.lit("revised").alias("check"), "country", "province", "date", F.col("_v").cast("string").alias("detail")
    )
    return falls[0].unionByName(falls[1]).unionByName(revised)


LATEST_SQL = """
SELECT country, province, date, arg_max(cases, report_time) AS cases, arg_max(deaths, report_time) AS deaths,
       arg_max(recovered, report_time) AS recovered, arg_max(population, report_time) AS population,
       max(report_time) AS report_time
FROM outbreak_counts GROUP BY country, province, date
"""

OUTBREAK_DAILY_INDICATORS_SQL = f"""
WITH l AS ({LATEST_SQL}),
c AS (SELECT country, date, sum(cases) AS cases, sum(deaths) AS deaths, sum(recovered) AS recovered,
             sum(population) AS population FROM l GROUP BY country, date),
n AS (SELECT *,
        CASE WHEN row_number() OVER w = 1 THEN cases WHEN cases < lag(cases) OVER w THEN 0 ELSE cases - lag(cases) OVER w END AS new_cases,
        CASE WHEN row_number() OVER w = 1 THEN deaths WHEN deaths < lag(deaths) OVER w THEN 0 ELSE deaths - lag(deaths) OVER w END AS new_deaths,
        CASE WHEN row_number() OVER w = 1 THEN recovered WHEN recovered < lag(recovered) OVER w THEN 0 ELSE recovered - lag(recovered) OVER w END
          AS new_recovered,
        sum(CASE WHEN cases >= 100 THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS reached
      FROM c WINDOW w AS (PARTITION BY country ORDER BY date)),
r AS (SELECT *,
        CASE WHEN count(*) OVER (w ROWS 6 PRECEDING) = 7
             THEN CAST(round_even(avg(new_cases) OVER (w ROWS 6 PRECEDING), 0) AS BIGINT) END AS r7,
        CASE WHEN count(*) OVER (w ROWS 29 PRECEDING) = 30
             THEN CAST(round_even(avg(new_cases) OVER (w ROWS 29 PRECEDING), 0) AS BIGINT) END AS r30
      FROM n WINDOW w AS (PARTITION BY country ORDER BY date))
SELECT country, date, cases, deaths, recovered, new_cases, new_deaths, new_recovered,
       cases - deaths - recovered AS active, r7 AS new_cases_rolling7, r30 AS new_cases_rolling30,
       round_even(cases / (population / 1e6), 1) AS cases_per_million,
       round_even(new_cases / (population / 1e6), 1) AS new_cases_per_million,
       round_even(deaths / (population / 1e6), 1) AS deaths_per_million,
       CAST(CASE WHEN cases >= 100 THEN reached - 1 ELSE 0 END AS INTEGER) AS days_since_case100
FROM r
"""

OUTBREAK_HIERARCHY_TOTALS_SQL = f"""
WITH l AS ({LATEST_SQL})
SELECT 'province' AS level, country, province, date, cases, deaths FROM l
UNION ALL
SELECT 'country', country, NULL, date, sum(cases), sum(deaths) FROM l GROUP BY country, date
UNION ALL
SELECT 'global', NULL, NULL, date, sum(cases), sum(deaths) FROM l GROUP BY date
"""

OUTBREAK_RECONCILIATION_SQL = f"""
WITH l AS ({LATEST_SQL}),
p AS (SELECT *, lag(cases) OVER w AS pc, lag(deaths) OVER w AS pd
      FROM l WINDOW w AS (PARTITION BY country, province ORDER BY date)),
v AS (SELECT country, province, date, count(DISTINCT (cases, deaths, recovered, population)) AS nv
      FROM outbreak_counts GROUP BY ALL)
SELECT 'cases_decreased' AS "check", country, province, date, pc || '->' || cases AS detail FROM p WHERE cases < pc
UNION ALL
SELECT 'deaths_decreased', country, province, date, pd || '->' || deaths FROM p WHERE deaths < pd
UNION ALL
SELECT 'revised', country, province, date, CAST(nv AS VARCHAR) FROM v WHERE nv >= 2
"""
