"""Connected components of a table of links, without bringing links to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.session import run_path


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node, as (node, root); nodes that are their own root are left out.

    ``links`` has two long columns, ``a`` and ``b``. Each round points the larger
    neighbours of a node, then its smaller ones, at the smallest node it knows,
    until nothing changes. The number of links never grows, and a round is
    written to the shared folder so that a lost executor repeats only that round.
    """
    spark = links.sparkSession
    path = run_path(spark, "components")

    def stored(edges: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        edges.distinct().write.parquet(f"{path}/{step}")
        edges = spark.read.parquet(f"{path}/{step}")
        return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def repoint(pairs: DataFrame, larger_only: bool) -> DataFrame:
        """Pairs (node, near): link every near node to the smallest one around ``node``."""
        least = pairs.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        moved = pairs.join(least, "node")
        if larger_only:
            moved = moved.where(F.col("near") > F.col("node"))
            return moved.select(F.col("near").alias("a"), F.col("least").alias("b"))
        ends = moved.select("near", "least").union(least.select("node", "least"))
        return ends.where(F.col("near") != F.col("least")).select(F.col("near").alias("a"), F.col("least").alias("b"))

    down = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(down, 0)
    step = 0
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
        large = repoint(both, larger_only=True)
        small = repoint(large.select(F.col("a").alias("node"), F.col("b").alias("near")), larger_only=False)
        step += 1
        edges, after = stored(small, step)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
