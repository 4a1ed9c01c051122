"""Joins Spark lacks as one operator: as-of, calendar lag and range (box) joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str,
              values: list[str], delay_days: int = 0) -> DataFrame:
    """Attach ``<value>_asof``: the latest right value published at or before ``left_time - delay``.

    Left and right rows are unioned and ordered by time within each key; a
    running ``last(ignorenulls)`` carries the latest right values forward, so
    there is no range join and each key is one sorted run.
    """
    l = left.withColumn("_t", F.date_sub(F.col(left_time).cast("date"), delay_days)).withColumn("_side", F.lit(1))
    r = right.select(*keys, F.col(right_time).cast("date").alias("_t"), *[F.col(v).alias(f"_v_{v}") for v in values]).withColumn("_side", F.lit(0))
    both = l.unionByName(r, allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    for v in values:
        both = both.withColumn(f"{v}_asof", F.last(f"_v_{v}", ignorenulls=True).over(w))
    return both.where(F.col("_side") == 1).drop("_t", "_side", *[f"_v_{v}" for v in values])


def calendar_lag_join(df: DataFrame, keys: list[str], date_col: str, value: str, days: int, name: str) -> DataFrame:
    """``value`` of the same key exactly ``days`` earlier (an equi-join on the shifted date; gaps give null)."""
    past = df.select(*keys, F.date_add(F.col(date_col), days).alias(date_col), F.col(value).alias(name))
    return df.join(past, [*keys, date_col], "left")


def box_join(points: DataFrame, sites: DataFrame, lat: str, lon: str, half_width: float) -> DataFrame:
    """Pairs of points and sites whose coordinates differ by at most ``half_width`` on both axes.

    Both sides are bucketed into cells of ``half_width``; each point probes
    its own and the eight neighbouring cells with an equi-join, then the
    exact box condition filters. No cross join.
    """
    cell = F.lit(half_width)
    p = points.withColumn("_cx", F.floor(F.col(lat) / cell)).withColumn("_cy", F.floor(F.col(lon) / cell))
    offs = F.explode(F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy")) for a in (-1, 0, 1) for b in (-1, 0, 1)]))
    p = p.select("*", offs.alias("_o")).withColumn("_cx", F.col("_cx") + F.col("_o.dx")).withColumn("_cy", F.col("_cy") + F.col("_o.dy")).drop("_o")
    s = sites.select(*[F.col(c).alias(f"site_{c}") for c in sites.columns])
    s = s.withColumn("_cx", F.floor(F.col(f"site_{lat}") / cell)).withColumn("_cy", F.floor(F.col(f"site_{lon}") / cell))
    j = p.join(s, ["_cx", "_cy"])
    inside = (F.abs(F.col(lat) - F.col(f"site_{lat}")) <= half_width) & (F.abs(F.col(lon) - F.col(f"site_{lon}")) <= half_width)
    return j.where(inside).drop("_cx", "_cy")
