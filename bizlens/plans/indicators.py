"""Public-health indicator profiles: source precedence, suppression, scaling and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.session import result_path, store
from bizlens.sources import distinct_rows, read_table

OUT_COLS = [
    "ind_id", "code", "areatype", "parent_code", "year", "numerator", "measure", "lowci", "upci",
    "interpret", "type_id", "extract",
]


def prepare_profiles(values: DataFrame) -> DataFrame:
    """Current extracts replace legacy ones, small numbers are hidden, measures scaled 0-1 by polarity."""
    rows = distinct_rows(values)
    current = rows.where(F.col("extract") == "current").select("ind_id").distinct()
    legacy = rows.where(F.col("extract") == "legacy").join(current, "ind_id", "left_anti")
    kept = rows.where(F.col("extract") != "legacy").unionByName(legacy)
    hide = (F.col("supression") == "Y") & (F.col("numerator") < F.col("supress_less_than"))
    hide = F.coalesce(hide, F.lit(False))
    hide_rate = hide & F.col("type_id").isin("cr", "%")
    kept = kept.select(
        "ind_id", "code", "areatype", "parent_code", "year",
        F.when(~hide, F.col("numerator")).alias("numerator"),
        *[F.when(~hide_rate, F.col(c)).alias(c) for c in ["measure", "lowci", "upci"]],
        "interpret", "type_id", "extract",
    )
    g = Window.partitionBy("ind_id", "year", "areatype")
    lo, hi = F.min("measure").over(g), F.max("measure").over(g)
    scaled = (
        F.when(F.col("measure").isNull(), None)
        .when(F.col("interpret") == "O", 0.0)
        .when(hi == lo, 0.5)
        .when(F.col("interpret") == "H", (hi - F.col("measure")) / (hi - lo))
        .when(F.col("interpret") == "L", (F.col("measure") - lo) / (hi - lo))
    )
    return kept.select(*OUT_COLS, scaled.alias("measure_sc"))


def duplicate_keys(prepared: DataFrame) -> DataFrame:
    """(ind_id, code, year) keys held by more than one prepared row (empty when unique)."""
    return prepared.groupBy("ind_id", "code", "year").count().where(F.col("count") > 1)


def load_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_profiles(read_table(spark, data_dir, "indicator_values"))


def indicator_profile_preparation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Prepared indicator table, checked for key uniqueness and written."""
    prepared = load_prepared(spark, data_dir).cache()
    if not duplicate_keys(prepared).isEmpty():
        raise ValueError("(ind_id, code, year) is not unique after source precedence")
    return store(prepared, output or result_path(spark, data_dir, "indicator_profiles"))


def _with_region(prepared: DataFrame) -> DataFrame:
    regions = prepared.where(F.col("areatype") == "Region").select(
        "ind_id", "year", F.col("code").alias("parent_code"), F.col("measure").alias("_region_measure")
    )
    hoods = prepared.where(F.col("areatype") == "Neighbourhood")
    return hoods.join(regions, ["ind_id", "year", "parent_code"], "left")


def indicator_comparator_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each neighbourhood value flagged better, worse or not different from its region."""
    j = _with_region(load_prepared(spark, data_dir))
    comp = F.col("_region_measure")
    flag = (
        F.when(F.col("interpret") == "O", "no polarity")
        .when(F.col("lowci").isNull() | F.col("upci").isNull() | comp.isNull() | F.col("measure").isNull()
              | (F.col("measure") == 0), "unknown")
        .when((F.col("lowci") <= comp) & (comp <= F.col("upci")), "not different")
        .when(((F.col("lowci") > comp) & (F.col("interpret") == "H")) | ((F.col("upci") < comp) & (F.col("interpret") == "L")), "better")
        .otherwise("worse")
    )
    return j.select("ind_id", "code", "year", "measure", comp.alias("comp_value"), flag.alias("flag"))


def indicator_spine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-year neighbourhood score against the region, positive meaning better."""
    prepared = load_prepared(spark, data_dir)
    latest = prepared.groupBy("ind_id").agg(F.max("year").alias("year"))
    j = _with_region(prepared.join(latest, ["ind_id", "year"], "left_semi"))
    j = j.where(F.col("measure").isNotNull() & F.col("_region_measure").isNotNull() & (F.col("_region_measure") != 0))
    ratio = F.col("measure") / F.col("_region_measure")
    return j.select(
        "ind_id", "code", "year", "measure", F.col("_region_measure").alias("comp"),
        F.when(F.col("interpret") == "L", 1 - ratio).otherwise(ratio - 1).alias("score"),
    )


PREPARED_SQL = """
WITH d AS (SELECT DISTINCT * FROM indicator_values),
k AS (SELECT * FROM d WHERE extract <> 'legacy'
      OR ind_id NOT IN (SELECT ind_id FROM d WHERE extract = 'current')),
s AS (SELECT *, coalesce(supression = 'Y' AND numerator < supress_less_than, false) AS hide FROM k),
t AS (SELECT ind_id, code, areatype, parent_code, year,
             CASE WHEN NOT hide THEN numerator END AS numerator,
             CASE WHEN NOT (hide AND type_id IN ('cr', '%')) THEN measure END AS measure,
             CASE WHEN NOT (hide AND type_id IN ('cr', '%')) THEN lowci END AS lowci,
             CASE WHEN NOT (hide AND type_id IN ('cr', '%')) THEN upci END AS upci,
             interpret, type_id, extract FROM s),
m AS (SELECT *, min(measure) OVER g AS lo, max(measure) OVER g AS hi FROM t
      WINDOW g AS (PARTITION BY ind_id, year, areatype))
SELECT ind_id, code, areatype, parent_code, year, numerator, measure, lowci, upci, interpret, type_id, extract,
       CASE WHEN measure IS NULL THEN NULL WHEN interpret = 'O' THEN 0.0 WHEN hi = lo THEN 0.5
            WHEN interpret = 'H' THEN (hi - measure) / (hi - lo)
            WHEN interpret = 'L' THEN (measure - lo) / (hi - lo) END AS measure_sc
FROM m
"""

COMPARATOR_FLAGS_SQL = f"""
WITH p AS ({PREPARED_SQL}),
j AS (SELECT h.*, r.measure AS comp FROM p h LEFT JOIN p r
      ON r.areatype = 'Region' AND r.code = h.parent_code AND r.ind_id = h.ind_id AND r.year = h.year
      WHERE h.areatype = 'Neighbourhood')
SELECT ind_id, code, year, measure, comp AS comp_value,
       CASE WHEN interpret = 'O' THEN 'no polarity'
            WHEN lowci IS NULL OR upci IS NULL OR comp IS NULL OR measure IS NULL OR measure = 0 THEN 'unknown'
            WHEN lowci <= comp AND comp <= upci THEN 'not different'
            WHEN (lowci > comp AND interpret = 'H') OR (upci < comp AND interpret = 'L') THEN 'better'
            ELSE 'worse' END AS flag
FROM j
"""

SPINE_SCORES_SQL = f"""
WITH p AS ({PREPARED_SQL}),
ly AS (SELECT ind_id, max(year) AS year FROM p GROUP BY ind_id),
j AS (SELECT h.ind_id, h.code, h.year, h.measure, r.measure AS comp, h.interpret
      FROM p h JOIN ly USING (ind_id, year)
      JOIN p r ON r.areatype = 'Region' AND r.code = h.parent_code AND r.ind_id = h.ind_id AND r.year = h.year
      WHERE h.areatype = 'Neighbourhood' AND h.measure IS NOT NULL AND r.measure IS NOT NULL AND r.measure <> 0)
SELECT ind_id, code, year, measure, comp,
       CASE WHEN interpret = 'L' THEN 1 - measure / comp ELSE measure / comp - 1 END AS score FROM j
"""
