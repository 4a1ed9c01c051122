"""Mixing text sources to target weights, exact to the word.

Every document gets a hash-random key. A distributed running sum of word counts
in (source, key) order says where each document lies within its source. A source
is read in whole passes as often as its target asks for, and the last pass is cut
exactly at the budget. The same input always gives the same mixture.

Null sources form a source of their own, ordered last. Null and empty texts count
no words and are never taken. Rows with equal ids are told apart by size and by any
further column, such as a hash of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.exprs import read_table, whole, word_count
from bizlens.operators.ordering import running_totals


def by_source() -> Column:
    return F.col("source").asc_nulls_last()


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """Word budget of every source: source, source_size, source_start, target.

    Sources in code-point order take ``weights`` in turn and share the words of
    all sources. None may exceed ``most_epochs`` times its own size; what is over
    is shared again. Ordered by size per weight, a source is capped exactly if the
    rate left for it and those after it would exceed its cap, so two running
    sums replace the repeated sharing.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = running_totals(sizes, [by_source()], {"_rank": None, "_upto": "source_size"})
    ranked = ranked.select(
        "source", "source_size", (F.col("_upto") - F.col("source_size")).alias("source_start"),
        F.element_at(F.array(*[F.lit(w) for w in weights]), (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int")).alias("_weight"),
    )
    ranked = ranked.withColumn("_level", F.col("source_size") / F.col("_weight"))
    filled = running_totals(ranked, ["_level", by_source()], {"_size_upto": "source_size", "_weight_upto": "_weight"})
    totals = sizes.join(ranked.select("source", "_weight"), sizes["source"].eqNullSafe(ranked["source"])).agg(
        F.sum("source_size").alias("_size"), F.sum("_weight").alias("_weights")
    )
    rate = (F.col("_size") - most_epochs * (F.col("_size_upto") - F.col("source_size"))) / (
        F.col("_weights") - (F.col("_weight_upto") - F.col("_weight"))
    )
    rated = filled.join(F.broadcast(totals)).withColumn("_rate", rate)
    rated = rated.withColumn("_capped", most_epochs * F.col("_level") <= F.col("_rate"))
    common = rated.agg(F.min(F.when(~F.col("_capped"), F.struct("_level", "_rate")))["_rate"].alias("_common"))
    target = F.when(F.col("_capped"), most_epochs * F.col("source_size").cast("double")).otherwise(F.col("_common") * F.col("_weight"))
    return rated.join(F.broadcast(common)).select("source", "source_size", "source_start", target.cast("double").alias("target"))


def mix_sources(sized: DataFrame, seed: int = 7, **options) -> DataFrame:
    """Add source_size, target and ``taken``, the words the mixture takes from each row.

    ``sized`` needs doc_id, source and size (its words); it should hold no more than
    tells rows apart, because the running sum stores a sorted copy.
    """
    apart = [c for c in sized.columns if c != "source"]
    targets = source_targets(sized, **options)
    keyed = sized.withColumn("_key", F.xxhash64(*apart, F.lit(seed)))
    summed = running_totals(keyed, [by_source(), "_key", *apart], {"_upto": "size"})
    mixed = summed.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    rest = budget - passes * F.col("source_size") - (F.col("_upto") - F.col("size") - F.col("source_start"))
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return mixed.withColumn("taken", taken.cast("long")).drop("_key", "_upto", "_source", "source_start")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mixture of all sources takes."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs.select("doc_id", "source", word_count(whole()).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
