"""Exact order statistics per group without gathering a group into one task.

``F.percentile`` keeps a map of distinct values per group in one aggregation
buffer, so one huge group lands in one task's memory. Here values are first
counted per (group, value), then a globally range-partitioned running sum
(:func:`bizlens.operators.ordering.running_totals`) gives every distinct value
its rank interval within its group; a quantile picks the values at the two
ranks around ``1 + (n - 1) p`` (linear interpolation, "type 7").
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.operators.ordering import running_totals


def _join_groups(left: DataFrame, right: DataFrame, group_cols: list[str]) -> DataFrame:
    """Attach one row per group; groups with a null in their key are groups like any other."""
    if not group_cols:
        return left.crossJoin(right)
    keys = {c: f"_key{i}" for i, c in enumerate(group_cols)}
    same = [F.col(c).eqNullSafe(F.col(k)) for c, k in keys.items()]
    return left.join(right.withColumnsRenamed(keys), same).drop(*keys.values())


def value_ranks(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Distinct (group, value) rows with rank interval ``[lo, hi]`` and the group size ``n``."""
    counts = df.select(*group_cols, value).where(F.col(value).isNotNull()).groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = running_totals(counts, [*group_cols, value], {"_cum": "_cnt"})
    bounds = ranked.groupBy(*group_cols).agg(
        F.min(F.col("_cum") - F.col("_cnt")).alias("_off"), F.max("_cum").alias("_end")
    )
    joined = _join_groups(ranked, bounds, group_cols)
    return joined.select(
        *group_cols, value,
        (F.col("_cum") - F.col("_cnt") - F.col("_off") + 1).alias("lo"),
        (F.col("_cum") - F.col("_off")).alias("hi"),
        (F.col("_end") - F.col("_off")).alias("n"),
    )


def exact_quantiles(df: DataFrame, group_cols: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """One row per group with a column per entry of ``probs`` (name -> probability) and ``n``."""
    ranks = value_ranks(df, group_cols, value).cache()
    sizes = ranks.select(*group_cols, "n").distinct()
    wanted = sizes.select(
        *group_cols, "n",
        F.explode(F.array(*[F.struct(F.lit(k).alias("q"), F.lit(float(p)).alias("p")) for k, p in probs.items()])).alias("_q"),
    ).select(*group_cols, "n", "_q.q", (F.lit(1.0) + (F.col("n") - 1) * F.col("_q.p")).alias("pos"))
    wanted = wanted.withColumn("k_lo", F.floor("pos")).withColumn("k_hi", F.ceil("pos"))
    picks = wanted.select(*group_cols, "q", "pos", "k_lo", F.explode(F.array("k_lo", "k_hi")).alias("k")).distinct()
    pk, rk = picks.alias("pk"), ranks.alias("rk")
    cond = [F.col(f"pk.{c}").eqNullSafe(F.col(f"rk.{c}")) for c in group_cols] + [
        F.col("pk.k") >= F.col("rk.lo"), F.col("pk.k") <= F.col("rk.hi")
    ]
    located = pk.join(rk, cond).select(
        *[F.col(f"pk.{c}").alias(c) for c in group_cols], "pk.q", "pk.pos", "pk.k_lo", "pk.k",
        F.col(f"rk.{value}").alias("v"),
    )
    per_q = located.groupBy(*group_cols, "q", "pos", "k_lo").agg(
        F.max_by("v", F.col("k") == F.col("k_lo")).alias("v_lo"),
        F.max_by("v", F.col("k") != F.col("k_lo")).alias("v_hi_raw"),
        F.count(F.lit(1)).alias("_m"),
    )
    per_q = per_q.withColumn("v_hi", F.when(F.col("_m") > 1, F.col("v_hi_raw")).otherwise(F.col("v_lo")))
    per_q = per_q.withColumn("qv", F.col("v_lo") + (F.col("pos") - F.col("k_lo")) * (F.col("v_hi") - F.col("v_lo")))
    wide = per_q.groupBy(*group_cols).pivot("q", list(probs)).agg(F.first("qv"))
    return _join_groups(wide, sizes, group_cols)


def group_positions(df: DataFrame, group_cols: list[str], order_cols: list, out: str = "pos") -> DataFrame:
    """1-based row position within each group under a total order, spread over many tasks."""
    ranked = running_totals(df, [*group_cols, *order_cols], {"_cum": None})
    start = ranked.groupBy(*group_cols).agg(F.min("_cum").alias("_start"))
    joined = _join_groups(ranked, start, group_cols)
    return joined.withColumn(out, F.col("_cum") - F.col("_start") + 1).drop("_cum", "_start")
