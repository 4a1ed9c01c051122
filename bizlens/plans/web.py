"""Web-analytics sessions: converting paths, flattened hits, daily traffic and transitions.

Sessions arrive nested (totals, traffic source, an array of hits). Most
work happens on the arrays inside each row (filter, sort, zip) so no
shuffle is needed until the final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.operators.quantiles import exact_quantiles
from bizlens.session import result_path, shared_dir, store
from bizlens.sources import distinct_rows, read_table

SESSION = ["full_visitor_id", "visit_id"]


def load_sessions(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Distinct session rows, optionally limited to dates ``start``..``end`` (yyyyMMdd, inclusive).

    The date predicate is pushed into the scan, so on a table partitioned by
    ``date`` only the shards in range are read.
    """
    s = read_table(spark, data_dir, "web_sessions")
    if start is not None:
        s = s.where(F.col("date") >= start)
    if end is not None:
        s = s.where(F.col("date") <= end)
    return distinct_rows(s)


def converting_page_paths(spark: SparkSession, data_dir: str, start: str = "20240401", end: str = "20240430") -> DataFrame:
    """Page hits in sessions with revenue: count, median hit number and median visit number per path."""
    s = load_sessions(spark, data_dir, start, end).cache()
    revenue = s.groupBy(*SESSION).agg(F.sum(F.coalesce(F.col("totals.transaction_revenue"), F.lit(0))).alias("_rev"))
    buyers = revenue.where(F.col("_rev") > 0).select(*SESSION)
    hits = s.join(buyers, SESSION, "left_semi").select(
        "visit_number", F.explode(F.filter("hits", lambda h: h["type"] == "PAGE")).alias("h")
    ).select(F.col("h.page.page_path").alias("page_path"), F.col("h.hit_number").cast("double").alias("hit_number"),
             F.col("visit_number").cast("double").alias("visit_number")).cache()
    n = hits.groupBy("page_path").agg(F.count(F.lit(1)).alias("n"))
    mh = exact_quantiles(hits.where(F.col("page_path").isNotNull()), ["page_path"], "hit_number", {"median_hit_number": 0.5}).drop("n")
    mv = exact_quantiles(hits.where(F.col("page_path").isNotNull()), ["page_path"], "visit_number", {"median_visit_number": 0.5}).drop("n")
    return n.join(mh, "page_path", "left").join(mv, "page_path", "left").select(
        "page_path", "n", "median_hit_number", "median_visit_number"
    )


def flatten_hits(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "date", "full_visitor_id", "visit_id", "visit_number", "visit_start_time",
        F.col("totals.transactions").alias("transactions"), F.col("totals.transaction_revenue").alias("transaction_revenue"),
        F.col("traffic_source.medium").alias("medium"), F.explode_outer("hits").alias("h"),
    ).select(
        "date", "full_visitor_id", "visit_id", "visit_number", "visit_start_time", "transactions", "transaction_revenue",
        "medium", F.col("h.hit_number").alias("hit_number"), F.col("h.type").alias("hit_type"),
        F.col("h.page.page_path").alias("page_path"), F.col("h.page.page_title").alias("page_title"),
    )


def session_hits_flatten(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row per hit (sessions without hits keep one row), written partitioned by date."""
    flat = flatten_hits(load_sessions(spark, data_dir))
    return store(flat, output or result_path(spark, data_dir, "session_hits"), "date")


def daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, unique visitors, transactions, revenue and conversion rate per day."""
    s = load_sessions(spark, data_dir)
    tx = F.coalesce(F.col("totals.transactions"), F.lit(0))
    return s.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("full_visitor_id").alias("unique_visitors"),
        F.sum(tx).cast("bigint").alias("transactions"),
        (F.sum(F.coalesce(F.col("totals.transaction_revenue"), F.lit(0))) / 1e6).alias("revenue"),
        (F.count_if(tx > 0) / F.count(F.lit(1))).alias("conversion_rate"),
    )


def daily_visitors_approx(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate unique visitors per day and overall, the total merged from the daily sketches."""
    s = load_sessions(spark, data_dir)
    days = s.groupBy("date").agg(F.hll_sketch_agg("full_visitor_id", lg_k).alias("sk")).cache()
    per_day = days.select("date", F.hll_sketch_estimate("sk").alias("approx_visitors"))
    total = days.agg(F.hll_union_agg("sk").alias("sk")).select(F.lit("all").alias("date"), F.hll_sketch_estimate("sk").alias("approx_visitors"))
    return per_day.unionByName(total)


def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, buying sessions, conversion rate and revenue per channel and medium."""
    s = load_sessions(spark, data_dir)
    rev = F.sum(F.coalesce(F.col("totals.transaction_revenue"), F.lit(0))) / 1e6
    out = s.groupBy("channel_grouping", F.col("traffic_source.medium").alias("medium")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.coalesce(F.col("totals.transactions"), F.lit(0)) > 0).alias("buying_sessions"),
        rev.alias("revenue"),
    )
    return out.select(
        "channel_grouping", "medium", "sessions", "buying_sessions",
        (F.col("buying_sessions") / F.col("sessions")).alias("conversion_rate"), "revenue",
        (F.col("revenue") / F.col("sessions")).alias("revenue_per_session"),
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and probabilities of moving from one page to the next within a session."""
    s = load_sessions(spark, data_dir)
    pages = F.array_sort(
        F.transform(F.filter("hits", lambda h: h["type"] == "PAGE"), lambda h: F.struct(h["hit_number"].alias("k"), h["page"]["page_path"].alias("p")))
    )
    staged = s.select(pages.alias("pg")).where(F.size("pg") >= 2)
    pairs = staged.select(F.explode(F.arrays_zip(F.slice("pg", 1, F.size("pg") - 1).alias("a"), F.slice("pg", 2, F.size("pg")).alias("b"))).alias("z"))
    counts = pairs.groupBy(F.col("z.a.p").alias("from_path"), F.col("z.b.p").alias("to_path")).agg(F.count(F.lit(1)).alias("n"))
    leaving = Window.partitionBy("from_path")
    return counts.select("from_path", "to_path", "n", (F.col("n") / F.sum("n").over(leaving)).alias("probability"))


def likeliest_routes(transitions: DataFrame, clicks: int = 4) -> DataFrame:
    """The likeliest route of up to ``clicks`` transitions between every two pages, and the clicks of the shortest.

    ``transitions`` needs from_path, to_path and probability. Each round makes the best
    routes so far one click longer and keeps one route per pair of pages: a likeliest
    route starts with a likeliest one, so all others can go.
    """
    shared_dir(transitions.sparkSession)
    steps = transitions.where("from_path IS NOT NULL AND to_path IS NOT NULL AND from_path <> to_path")
    steps = steps.select("from_path", "to_path", "probability").checkpoint()
    onward = steps.select(F.col("from_path").alias("to_path"), F.col("to_path").alias("_next"), F.col("probability").alias("_p"))
    best = steps.select("from_path", "to_path", F.lit(1).alias("n_clicks"), "probability", F.array("from_path", "to_path").alias("route"))
    for n in range(2, clicks + 1):
        longer = best.join(onward, "to_path").where(F.col("_next") != F.col("from_path")).select(
            "from_path", F.col("_next").alias("to_path"), F.lit(n).alias("n_clicks"), (F.col("probability") * F.col("_p")).alias("probability"),
            F.concat("route", F.array("_next")).alias("route"),
        )
        likeliest = F.max(F.struct("probability", -F.size("route"), "route"))
        best = best.union(longer).groupBy("from_path", "to_path").agg(F.min("n_clicks").alias("n_clicks"), likeliest.alias("r"))
        best = best.select("from_path", "to_path", "n_clicks", "r.probability", "r.route")
    return best


def page_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every page, the pages reached within four clicks and the likeliest route to each."""
    return likeliest_routes(page_transitions(spark, data_dir))


SESSIONS_SQL = "SELECT DISTINCT * FROM web_sessions"

CONVERTING_PATHS_SQL = f"""
WITH s AS (SELECT * FROM ({SESSIONS_SQL}) WHERE date BETWEEN '20240401' AND '20240430'),
r AS (SELECT full_visitor_id, visit_id FROM s GROUP BY ALL HAVING sum(coalesce(totals.transaction_revenue, 0)) > 0),
h AS (SELECT s.visit_number, unnest(s.hits) AS h FROM s SEMI JOIN r USING (full_visitor_id, visit_id))
SELECT h.page.page_path AS page_path, count(*) AS n, CAST(median(h.hit_number) AS DOUBLE) AS median_hit_number,
       CAST(median(visit_number) AS DOUBLE) AS median_visit_number
FROM h WHERE h.type = 'PAGE' GROUP BY ALL
"""

DAILY_VISITORS_SQL = f"""
SELECT date, count(*) AS sessions, count(DISTINCT full_visitor_id) AS unique_visitors,
       CAST(sum(coalesce(totals.transactions, 0)) AS BIGINT) AS transactions,
       sum(coalesce(totals.transaction_revenue, 0)) / 1e6 AS revenue,
       count(CASE WHEN coalesce(totals.transactions, 0) > 0 THEN 1 END) / count(*) AS conversion_rate
FROM ({SESSIONS_SQL}) GROUP BY date
"""

CHANNEL_CONVERSION_SQL = f"""
SELECT channel_grouping, traffic_source.medium AS medium, count(*) AS sessions,
       count(CASE WHEN coalesce(totals.transactions, 0) > 0 THEN 1 END) AS buying_sessions,
       count(CASE WHEN coalesce(totals.transactions, 0) > 0 THEN 1 END) / count(*) AS conversion_rate,
       sum(coalesce(totals.transaction_revenue, 0)) / 1e6 AS revenue,
       sum(coalesce(totals.transaction_revenue, 0)) / 1e6 / count(*) AS revenue_per_session
FROM ({SESSIONS_SQL}) GROUP BY ALL
"""

PAGE_TRANSITIONS_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS sid, hits FROM ({SESSIONS_SQL})),
h AS (SELECT sid, unnest(hits) AS h FROM s),
p AS (SELECT sid, h.hit_number AS k, h.page.page_path AS path FROM h WHERE h.type = 'PAGE'),
t AS (SELECT path AS from_path, lead(path) OVER (PARTITION BY sid ORDER BY k, path) AS to_path,
             lead(k) OVER (PARTITION BY sid ORDER BY k, path) AS nk FROM p),
c AS (SELECT from_path, to_path, count(*) AS n FROM t WHERE nk IS NOT NULL GROUP BY ALL)
SELECT from_path, to_path, n, n / sum(n) OVER (PARTITION BY from_path) AS probability FROM c
"""

FLAT_HITS_SQL = f"""
WITH s AS ({SESSIONS_SQL})
SELECT date, full_visitor_id, visit_id, visit_number, visit_start_time, totals.transactions AS transactions,
       totals.transaction_revenue AS transaction_revenue, traffic_source.medium AS medium,
       h.hit_number AS hit_number, h.type AS hit_type, h.page.page_path AS page_path, h.page.page_title AS page_title
FROM s LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(coalesce(s.hits, [])) = 0 THEN [NULL] ELSE s.hits END) AS h) ON true
"""
