"""Global orderings without a single-task window.

A window with an ``orderBy`` but no ``partitionBy`` runs in one task. The
operators here spread a global ordering over many tasks instead:

1. range-partition the rows on the ordering key (equal keys share a
   partition, and Spark samples the key to balance partitions);
2. pin that layout with a reliable checkpoint, so the partition totals and
   the per-partition running sums come from the same materialisation;
3. add to every row the total of all earlier partitions (a tiny table of
   one row per partition, broadcast) to its running sum within its own
   partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.session import shared_dir


def _ordered(cols):
    return [c if isinstance(c, Column) else F.col(c) for c in cols]


def running_totals(
    df: DataFrame,
    order_cols: list,
    weights: dict,
    partitions: int | None = None,
    how: str = "sum",
) -> DataFrame:
    """Add one running sum per entry of ``weights`` (output name -> column).

    Each output is the sum of its weight over all rows up to and including
    this one in the global order. ``order_cols`` must order rows totally
    (add a tie-breaker). A weight of ``None`` counts rows, giving the
    1-based global position. ``how="max"`` gives running maxima instead.
    """
    agg = F.max if how == "max" else F.sum
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = _ordered(order_cols)
    tmp = {out: f"_w_{i}" for i, out in enumerate(weights)}
    staged = df
    for out, wcol in weights.items():
        w = F.lit(1).cast("bigint") if wcol is None else (F.col(wcol) if isinstance(wcol, str) else wcol)
        staged = staged.withColumn(tmp[out], w)
    staged = (
        staged.repartitionByRange(n, *ordered)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = staged.groupBy("_part").agg(*[agg(t).alias(t + "_tot") for t in tmp.values()])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        *[agg(t + "_tot").over(before).alias(t + "_off") for t in tmp.values()],
    )
    local = Window.partitionBy("_part").orderBy(*ordered).rowsBetween(Window.unboundedPreceding, 0)
    result = staged.join(F.broadcast(offsets), "_part")
    for out, t in tmp.items():
        inside = agg(t).over(local)
        if how == "max":
            result = result.withColumn(out, F.greatest(F.col(t + "_off"), inside))
        else:
            result = result.withColumn(out, F.coalesce(F.col(t + "_off"), F.lit(0)) + inside)
    return result.drop("_part", *tmp.values(), *[t + "_off" for t in tmp.values()])


def running_total(df: DataFrame, order_cols: list, weight=None, out: str = "running_total") -> DataFrame:
    """Single running sum; see :func:`running_totals`."""
    return running_totals(df, order_cols, {out: weight})


def average_rank(df: DataFrame, value: str, out: str) -> DataFrame:
    """Rank ``value`` ascending from 1, ties sharing their average rank.

    Rows are first aggregated by value, so the ordering runs over distinct
    values only; the mid-rank of a value is the count of strictly smaller
    rows plus ``(ties + 1) / 2``.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_ties"))
    ranked = running_total(counts, [value], "_ties", "_upto")
    ranked = ranked.select(
        value, (F.col("_upto") - F.col("_ties") + (F.col("_ties") + 1) / 2.0).alias(out)
    )
    return df.join(ranked, value, "left")
