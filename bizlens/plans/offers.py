"""Offers for customer segments: the best sellers of the kind of product a segment spends most on."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.plans.retail import load_clean_lines
from bizlens.plans.segments import customer_segments_kmeans
from bizlens.session import result_path, store


def product_categories(descriptions: DataFrame, k: int = 5, starts: int = 5) -> DataFrame:
    """Descriptions grouped into ``k`` categories by their words, rare words weighing more.

    Of several starts the tightest grouping with no empty category is taken; where none
    has ``k`` categories, or too few descriptions differ, an error is raised.
    """
    words = Pipeline(stages=[
        RegexTokenizer(inputCol="description", outputCol="words", pattern="[^a-z]+", minTokenLength=3),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=1 << 12),
        IDF(inputCol="counts", outputCol="weighted"), Normalizer(inputCol="weighted", outputCol="features"),
    ])
    points = words.fit(descriptions).transform(descriptions).select("description", "words", "features").cache()
    if points.select(F.sort_array("words")).distinct().count() < k:
        raise ValueError(f"the descriptions do not fall into {k} categories")
    fits = [KMeans(k=k, seed=seed, predictionCol="category").fit(points) for seed in range(starts)]
    full = [m for m in fits if len(m.summary.clusterSizes) == k and min(m.summary.clusterSizes) > 0]
    if not full:
        raise ValueError(f"the descriptions do not fall into {k} categories")
    best = min(full, key=lambda m: m.summary.trainingCost)
    return best.transform(points).select("description", "category")


def category_shares(lines: DataFrame, categories: DataFrame, segments: DataFrame) -> DataFrame:
    """Mean share of their spending that each segment's customers put into each category."""
    spent = lines.where("customer_id IS NOT NULL").groupBy("customer_id", "description").agg(F.sum("line_value").alias("v"))
    spent = spent.join(categories, "description").groupBy("customer_id", "category").agg(F.sum("v").alias("v"))
    total = F.sum("v").over(Window.partitionBy("customer_id"))
    shares = spent.withColumn("total", total).where("total > 0").join(segments.select("customer_id", "cluster"), "customer_id")
    shares = shares.select("customer_id", "cluster", "category", (F.col("v") / F.col("total")).alias("share")).cache()
    sizes = shares.groupBy("cluster").agg(F.count_distinct("customer_id").alias("customers"))
    sums = shares.groupBy("cluster", "category").agg(F.sum("share").alias("share"))
    return sums.join(sizes, "cluster").select("cluster", "category", (F.col("share") / F.col("customers")).alias("mean_share"))


def best_sellers(lines: DataFrame, categories: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` descriptions of each category with the largest quantity sold."""
    sold = lines.groupBy("description").agg(F.sum("quantity").alias("total_quantity")).join(categories, "description")
    place = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("total_quantity"), "description"))
    return sold.withColumn("position", place).where(F.col("position") <= n).select(
        "category", "position", F.col("description").alias("item"), "total_quantity")


def segment_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three best sellers for each segmented customer, from the category their segment spends most on.

    The categories of all products and each segment's mean shares are written as tables.
    """
    lines = load_clean_lines(spark, data_dir).cache()
    grouped = product_categories(lines.select("description").distinct())
    categories = store(grouped, result_path(spark, data_dir, "product_categories"))
    segments = customer_segments_kmeans(spark, data_dir)
    shares = store(category_shares(lines, categories, segments), result_path(spark, data_dir, "segment_category_shares"))
    leading = shares.groupBy("cluster").agg(F.min(F.struct(-F.col("mean_share"), "category"))["category"].alias("category"))
    offers = leading.join(best_sellers(lines, categories), "category")
    return segments.join(F.broadcast(offers), "cluster").select("customer_id", "cluster", "category", "position", "item", "total_quantity")
