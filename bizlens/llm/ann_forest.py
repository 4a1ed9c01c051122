"""Approximate nearest neighbours by inner product with a forest of hash prefixes.

Each tree gives every vector a long bit string, one bit per random hyperplane, and
keeps the strings sorted. Vectors that share a prefix with a query are one range of
that order. A query first descends to its longest matches and then ascends in all
trees at once, a bit at a time, until the ranges hold enough candidates. Candidates
are scored exactly.

Vectors are dealt into blocks with a forest each, queries into blocks too, and every
pair of blocks is one task's work. One more coordinate makes all vectors of a block
equally long, so that the largest inner product is the smallest angle.

Vectors that are null, zero, or hold null or non-finite components take no part.
Vectors are compared with those of the same length only. Repeated rows are separate
candidates. Without queries or candidates the result is empty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.exprs import read_table
from bizlens.session import ship_package

TREES, BITS = 24, 32
BLOCK_ROWS, BLOCK_QUERIES = 16384, 4096
STEP = 512
LEAST = 8000


def usable(vector: Column) -> Column:
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _codes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Bit strings (rows x trees) of the sides of all hyperplanes a vector lies on."""
    bits = (vectors @ planes > 0).reshape(len(vectors), TREES, BITS)
    return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


class PrefixForest:
    """Sorted bit strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        norms = (vectors**2).sum(axis=1)
        extra = np.sqrt(np.maximum(norms.max() - norms, 0))
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, TREES * BITS))
        codes = _codes(np.column_stack([vectors, extra]), self.planes)
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=0)

    def candidates(self, queries: np.ndarray, breadth: float) -> np.ndarray:
        """Which vectors each query considers (queries x vectors).

        The ascent ends where the ranges of all trees together hold ``breadth``
        times the block, and ``LEAST`` vectors, repeats included. One range counts at most twice its share of that, so that
        a crowd of near copies in a few trees does not end it early.
        """
        codes = _codes(np.column_stack([queries, np.zeros(len(queries))]), self.planes)
        n = len(self.order)
        enough = max(breadth * n, min(LEAST, TREES * n))
        low, high = np.zeros(codes.shape, np.int64), np.full(codes.shape, n)
        climbing = np.ones(len(queries), dtype=bool)
        for level in range(BITS, -1, -1):
            rest = (1 << (BITS - level)) - 1
            at = np.flatnonzero(climbing)
            for t in range(TREES):
                low[at, t] = np.searchsorted(self.sorted[:, t], codes[at, t] & ~rest, side="left")
                high[at, t] = np.searchsorted(self.sorted[:, t], codes[at, t] | rest, side="right")
            held = np.minimum(high[at] - low[at], 2 * enough / TREES).sum(axis=1)
            climbing[at[held >= enough]] = False
            if not climbing.any():
                break
        found = np.zeros((len(queries), n), dtype=bool)
        for q in range(len(queries)):
            for t in range(TREES):
                found[q, self.order[low[q, t] : high[q, t], t]] = True
        return found


def search_block(rows: pd.DataFrame, queries: pd.DataFrame, k: int, breadth: float) -> pd.DataFrame:
    """The ``k`` best candidates of each query within one block."""
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    ids, row_ids = rows["vec_id"].to_numpy(), rows["row"].to_numpy()
    forest, out = PrefixForest(vectors), []
    for first in range(0, len(queries), STEP):
        part = queries.iloc[first : first + STEP]
        wanted = np.stack(part["vector"].to_numpy()).astype(np.float64)
        scores = np.where(forest.candidates(wanted, breadth), wanted @ vectors.T, -np.inf)
        for q, (row, vec_id) in enumerate(zip(part["row"], part["vec_id"], strict=True)):
            line = scores[q]
            line[row_ids == row] = -np.inf
            best = np.partition(line, -k)[-k] if len(line) > k else -np.inf
            near = np.flatnonzero((line >= best - 1e-9 * max(1.0, abs(best))) & (line > -np.inf) if best > -np.inf else line > -np.inf)
            exact = (vectors[near] * wanted[q]).sum(axis=1)
            top = np.lexsort((ids[near], -exact))[:k]
            out.append(pd.DataFrame({"query_row": row, "query_id": vec_id, "vec_id": ids[near[top]], "score": exact[top]}))
    return pd.concat(out) if out else pd.DataFrame(columns=["query_row", "query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, breadth: float = 1.0) -> DataFrame:
    """The ``k`` nearest rows found for every row where ``is_query`` holds.

    ``vectors`` needs vec_id and embedding. Returns query_id, rank, vec_id and
    score, nearest first, ties to the smaller vec_id. A larger ``breadth`` looks
    at more candidates.
    """
    ship_package(vectors.sparkSession)
    valid = vectors.where(usable(F.col("embedding")))
    counts = valid.agg(F.count("*").alias("n"), F.count_if(is_query).alias("q")).first()
    blocks, query_blocks = -(-counts["n"] // BLOCK_ROWS) or 1, -(-counts["q"] // BLOCK_QUERIES) or 1
    rows = valid.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("_query"),
    )

    def places(own: Column, others: int, query: bool) -> Column:
        pair = (lambda i: (i, own)) if query else (lambda i: (own, i))
        names = ("block", "query_block")
        return F.transform(
            F.sequence(F.lit(0), F.lit(others - 1)),
            lambda i: F.struct(*[c.cast("int").alias(n) for c, n in zip(pair(i), names, strict=True)], F.lit(query).alias("is_query")),
        )

    as_row = places(F.pmod(F.xxhash64("row"), F.lit(blocks)), query_blocks, False)
    as_query = places(F.pmod(F.xxhash64("row"), F.lit(query_blocks)), blocks, True)
    dealt = rows.withColumn("_place", F.explode(F.when(F.col("_query"), F.concat(as_row, as_query)).otherwise(as_row)))
    dealt = dealt.select("row", "vec_id", "vector", "_place.*", F.size("vector").alias("dims"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        held = group[~group["is_query"]]
        return search_block(held, group[group["is_query"]], k, breadth) if len(held) else pd.DataFrame(columns=["query_row", "query_id", "vec_id", "score"])

    found = dealt.groupBy("block", "query_block", "dims").applyInPandas(search, "query_row long, query_id long, vec_id long, score double")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
