"""Segments of subscribers around medoids: real customers that stand for all who are most like them.

Customers are compared by Gower distance, which takes numbers and categories together.
Medoids are first searched in a bounded sample. Exchanges of a medoid for another sampled
customer are then judged over all customers, one pass for all possible exchanges, until
none lowers the sum of distances.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.plans.churn import load_subscribers
from bizlens.session import ship_package

NUMBERS = ["senior_citizen", "tenure", "monthly_charges", "total_charges"]
SAMPLE = 1000


def encoded(df: DataFrame, key: str) -> DataFrame:
    """``id``, numbers scaled by their range, and a hash of every category; missing values stay null."""
    categories = [c for c in df.columns if c not in (key, *NUMBERS)]
    spans = df.agg(*[(F.max(c) - F.min(c)).cast("double").alias(c) for c in NUMBERS]).first()
    numbers = [F.col(c).cast("double") / spans[c] if spans[c] else F.when(F.col(c).isNotNull(), 0.0) for c in NUMBERS]
    return df.select(F.col(key).alias("id"), F.array(*numbers).alias("numbers"), F.array(*[F.when(F.col(c).isNotNull(), F.xxhash64(c)) for c in categories]).alias("categories"))


def columns(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers (missing ones not a number), category hashes, and which of those are there."""
    def flat(name: str) -> pa.Array:
        held = batch.column(name)
        return (held.combine_chunks() if isinstance(held, pa.ChunkedArray) else held).flatten()

    n, categories = batch.num_rows, flat("categories")
    numbers = flat("numbers").to_numpy(zero_copy_only=False).astype(float).reshape(n, -1)
    return numbers, categories.fill_null(0).to_numpy(zero_copy_only=False).reshape(n, -1), categories.is_valid().to_numpy(zero_copy_only=False).reshape(n, -1)


def gower(a: tuple, b: tuple) -> np.ndarray:
    """Mean difference over the attributes that both rows hold, for all rows of ``a`` and ``b``."""
    total, shared = np.zeros((len(a[0]), len(b[0]))), np.zeros((len(a[0]), len(b[0])))
    for i in range(a[0].shape[1]):
        off = np.abs(a[0][:, i, None] - b[0][:, i])
        total += np.nan_to_num(off)
        shared += ~np.isnan(off)
    for i in range(a[1].shape[1]):
        both = a[2][:, i, None] & b[2][:, i]
        total += both & (a[1][:, i, None] != b[1][:, i])
        shared += both
    return total / np.maximum(shared, 1)


def exchange_gains(distances: np.ndarray, medoids: np.ndarray) -> np.ndarray:
    """Change of the sum of distances for putting each column in each medoid's place (medoids x columns)."""
    near = np.sort(distances[:, medoids], axis=1)
    nearest, first = distances[:, medoids].argmin(axis=1), near[:, 0]
    second = near[:, 1] if len(medoids) > 1 else np.full(len(near), np.inf)
    closer = np.minimum(distances - first[:, None], 0)
    lost = np.minimum(distances, second[:, None]) - first[:, None] - closer
    own = nearest == np.arange(len(medoids))[:, None]
    return closer.sum(axis=0) + own @ lost


def sample_medoids(distances: np.ndarray, k: int, starts: int = 10, seed: int = 1) -> np.ndarray:
    """The best of several searches within the sample, each exchanging medoids while that helps."""
    rng, best = np.random.default_rng(seed), (np.inf, None)
    for _ in range(starts):
        medoids = rng.choice(len(distances), k, replace=False)
        while (gains := exchange_gains(distances, medoids)).min() < -1e-9:
            place, new = np.unravel_index(gains.argmin(), gains.shape)
            medoids[place] = new
        best = min(best, (distances[:, medoids].min(axis=1).sum(), medoids.tolist()))
    return np.array(best[1])


def medoid_segments(df: DataFrame, key: str, k: int = 8, sample_rows: int = SAMPLE) -> DataFrame:
    """Every row's medoid and its distance: ``key``, medoid_id, distance. ``df`` has one row per key."""
    ship_package(df.sparkSession)
    rows = encoded(df, key).cache()
    sample = rows.orderBy(F.md5("id"), "id").limit(sample_rows).toArrow()
    names, held = sample.column("id").to_pylist(), columns(sample)
    if len(names) <= k:
        return rows.select(F.col("id").alias(key), F.col("id").alias("medoid_id"), F.lit(0.0).alias("distance"))
    medoids = sample_medoids(gower(held, held), k)

    while True:
        current = medoids.copy()

        def gains(batches):
            total = sum(exchange_gains(gower(columns(b), held), current) for b in batches if b.num_rows)
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "gain": total.ravel()})

        best = rows.mapInArrow(gains, "place long, gain double").groupBy("place").agg(F.sum("gain").alias("gain")).orderBy("gain", "place").first()
        if best["gain"] >= -1e-9:
            break
        medoids[best["place"] // len(names)] = best["place"] % len(names)

    chosen, points = [names[m] for m in medoids], tuple(part[medoids] for part in held)

    def assign(batches):
        for b in batches:
            if b.num_rows:
                distances = gower(columns(b), points)
                own = np.array([[i == c for c in chosen] for i in b.column("id").to_pylist()])
                nearest = np.where(own, -1, distances).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([b.column("id"), pa.array([chosen[m] for m in nearest]), pa.array(distances[np.arange(len(nearest)), nearest])], [key, "medoid_id", "distance"])

    return rows.mapInArrow(assign, f"{key} string, medoid_id string, distance double")


def subscriber_medoid_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight segments of subscribers, each around a typical customer."""
    return medoid_segments(load_subscribers(spark, data_dir).drop("churn"), "customer_id")
