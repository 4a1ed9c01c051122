"""Whitening of embeddings: projection on principal components scaled to unit variance.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred rows X.
A pass over the rows multiplies a block of right vectors by X and the result by its
transpose. The driver makes the new left and right vectors orthogonal to all earlier
ones and collects the small block-bidiagonal matrix, whose singular values and vectors
give the deviations and components. A left vector is as long as the table, so it is kept
as the weights ``w`` of u = Xw; nothing longer than a row leaves the executors.

Components are fitted on fixed-point vectors, ``scale`` steps to one, each distinct one
counted once, so copies have no weight. The fit list is a written table: a lost executor
costs one task of one pass.

Rows whose vector is null or holds null or non-finite entries take no part. Vectors of
different lengths are fitted apart. Directions without variance give no component, so a
table of equal vectors, like an empty one, gives no rows. Repeated rows are each
returned. Entries may reach 2**20; a deviation beyond the long range is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.exprs import read_table
from bizlens.session import run_path, ship_package

SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def fixed_point(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of a list column as a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def summed(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of the small arrays that ``part`` makes of blocks of rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(b.column("x"))).ravel() for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    sums = fit.mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sums.orderBy("place").collect()])


def bidiagonalise(
    product: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int, block: int = 8, exact: float = 1e-13, seed: int = 3
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X and their right vectors, given v -> X'Xv.

    Ends when the right vectors span all dimensions, or the wanted ones solve X'u = sv
    to ``exact``. Directions that run out are replaced by random ones, so repeated
    singular values are all found.
    """
    rng = np.random.default_rng(seed)
    right = np.zeros((dims, 0))
    weights, images, small = np.zeros((dims, 0)), np.zeros((dims, 0)), np.zeros((0, 0))
    new = np.zeros((dims, 0))
    while True:
        new = np.column_stack([new, rng.standard_normal((dims, max(0, block - new.shape[1])))])
        new = orthonormal(new, right)
        right = np.column_stack([right, new])
        for w, image in zip(new.T, product(new).T, strict=True):
            size, column = np.sqrt(max(w @ image, 0)), np.zeros(len(small))
            for _ in range(2):
                shares = weights.T @ image
                w, image, column = w - weights @ shares, image - images @ shares, column + shares
            length = np.sqrt(max(w @ image, 0))
            small = np.column_stack([small, column])
            if length > 1e-7 * max(size, np.abs(small).max(initial=0)):
                small = np.vstack([small, np.append(np.zeros(small.shape[1] - 1), length)])
                weights, images = np.column_stack([weights, w / length]), np.column_stack([images, image / length])
        left, values, inner = np.linalg.svd(small, full_matrices=False)
        rest = images - right @ (right.T @ images)
        off = np.linalg.norm(rest @ left[:, :wanted], axis=0)
        if right.shape[1] == dims or (len(values) >= wanted and (off <= exact * values[0]).all()):
            return values[:wanted], right @ inner[:wanted].T
        new = orthonormal(rest[:, -new.shape[1] :], right)


def orthonormal(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """What ``vectors`` add to the span of ``others``, as unit vectors orthogonal to those and each other."""
    found = others
    for v in vectors.T:
        size = np.linalg.norm(v)
        for _ in range(3):
            v = v - found @ (found.T @ v)
        if np.linalg.norm(v) > 1e-10 * size:
            found = np.column_stack([found, v / np.linalg.norm(v)])
    return found[:, others.shape[1] :]


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Every vector's place on the first principal components, each of unit variance.

    ``vectors`` needs vec_id and embedding. One row per vector and component: n distinct
    fixed-point vectors x with sum S; deviation, the sum of (n*x-S)^2 over the dimensions;
    whitened; explained, the component's share of all variance; identity_error, how far
    the covariance of the whitened fit list is from the identity.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.where(finite(F.col("embedding"))).select(F.col("vec_id").cast("long"), fixed_point(F.col("embedding"), scale).alias("x"))
    path = run_path(spark, "whitening")
    rows.select("x").distinct().write.parquet(path)
    every = spark.read.schema("x array<long>").parquet(path)
    lengths = [row[0] for row in every.select(F.size("x")).distinct().collect() if row[0]]
    parts = [_whiten(rows.where(F.size("x") == dims), every.where(F.size("x") == dims), dims, components) for dims in sorted(lengths)]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], SCHEMA)


def _whiten(rows: DataFrame, fit: DataFrame, dims: int, components: int) -> DataFrame:
    sums = summed(fit, lambda x: np.concatenate([[len(x)], x.sum(axis=0), [(x * x).sum()]]), "long").astype(object)
    n, total, squares = sums[0], sums[1:-1], sums[-1]
    mean = np.array([s / n for s in total])
    variance = (n * squares - (total * total).sum()) / n**2

    def product(directions: np.ndarray) -> np.ndarray:
        def both_ways(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ directions)

        return summed(fit, both_ways, "double").reshape(dims, -1)

    deviations, axes = bidiagonalise(product, dims, min(components, dims)) if variance else (np.zeros(0), np.zeros((dims, 0)))
    varied = deviations**2 / n > 1e-12 * variance
    deviations, axes = deviations[varied] / np.sqrt(n), axes[:, varied]
    found = len(deviations)
    scaled = axes / deviations
    error = float(np.abs(scaled.T @ product(scaled) / n - np.eye(found)).max()) if found else None
    explained = deviations**2 / variance if found else deviations

    exact = np.int64 if np.abs(total).sum() < 2**42 else object

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows or not found:
                continue
            x = matrix(b.column("x"))
            spread = n * n * (x * x).sum(axis=1).astype(object) - 2 * n * (x.astype(exact) @ total.astype(exact)).astype(object) + (total * total).sum()
            spread = pa.array([s if s < 2**63 else None for s in spread], pa.int64())
            each = np.repeat(np.arange(len(x)), found)
            yield pa.RecordBatch.from_pydict({
                "vec_id": b.column("vec_id").take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(each), n, dtype=np.int64)),
                "deviation": spread.take(pa.array(each)),
                "whitened": pa.array(((x - mean) @ scaled).ravel()),
                "explained": pa.array(np.tile(explained, len(x))),
                "identity_error": pa.array(np.full(len(each), error)),
            })

    return rows.mapInArrow(place, SCHEMA)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their first four whitened components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
