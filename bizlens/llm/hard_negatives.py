"""Hard negatives for contrastive training: rows of another label that score close to a true match.

Each anchor's positives are its best-scoring rows of the same label. For every positive,
the best rows of other labels are wanted whose score lies in a window below the
positive's. Scores are inner products of fixed-point vectors, so they are exact.

Rows lie in a multiway tree (see ``split_tree``). Its first level is shared by all
executors: a row goes to the cell of its nearest split point, and a cell with more rows
than a task should hold, for example many copies of one vector, is cut into pieces. An
anchor visits the pieces whose distances can meet its windows, and each task searches the
tree of one piece exactly. No piece holds fewer rows than there are anchors unless it
reaches its limit, so copies of anchors do not outgrow the table.

Rows with a null id, label or vector, or any null or non-finite entry, take no part.
Vectors are compared with those of the same length only. Repeated rows are candidates of
their own, ties go to the smaller id. Anchors without positives, and positives without
negatives, give no rows. Entries may reach 2**20.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.exprs import read_table
from bizlens.llm.split_tree import Split, SplitTree, extended
from bizlens.llm.whitening import finite, fixed_point, matrix
from bizlens.session import run_path, ship_package

PIECE_ROWS = (16384, 262144)
CELLS, SAMPLE = 64, 4096
ANY = 1 << 52
FOUND = "anchor long, window int, vec_id long, score long"


class Cells:
    """The first level of the tree over a table of rows: row, vec_id, label, x.

    ``split`` holds one split point per cell and its ranges of distances, ``pieces`` the
    number of pieces each cell is cut into, ``sample`` up to SAMPLE rows of the table.
    """

    def __init__(self, rows: DataFrame, anchors: int, piece_rows: tuple[int, int]):
        length = F.aggregate("x", F.lit(0).cast("long"), lambda s, x: s + x * x)
        total = rows.agg(F.count("*").alias("n"), F.max(length).alias("most")).first()
        self.reach = float(np.sqrt(total["most"]))
        piece = min(max(piece_rows[0], anchors), piece_rows[1])
        self.sample = rows.orderBy(F.xxhash64("row")).limit(SAMPLE).toArrow().combine_chunks()
        points = extended(vectors(self.sample), self.reach)
        self.split = split = Split.choose(points, self.reach, min(CELLS, -(-total["n"] // piece)))
        reach, shape = self.reach, (len(split.points),) * 2

        def measure(batches):
            n, low, high = np.zeros(shape[0], np.int64), np.full(shape, np.inf), np.full(shape, -np.inf)
            for b in batches:
                distances = split.distances(extended(vectors(b), reach))
                home = distances.argmin(axis=1)
                np.add.at(n, home, 1)
                np.minimum.at(low.T, home, distances)
                np.maximum.at(high.T, home, distances)
            point, cell = (place.ravel() for place in np.indices(shape))
            yield pa.RecordBatch.from_pydict({"point": point, "cell": cell, "n": n[cell], "low": low.ravel(), "high": high.ravel()})

        parts = rows.select("x").mapInArrow(measure, "point long, cell long, n long, low double, high double")
        parts = parts.groupBy("point", "cell").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
        parts = parts.orderBy("point", "cell").toPandas()
        split.low, split.high = (parts[name].to_numpy().reshape(shape) for name in ("low", "high"))
        self.pieces = -(-parts["n"].to_numpy()[: shape[0]] // piece)
        self.starts = np.cumsum(self.pieces) - self.pieces

    def deal(self, rows: DataFrame) -> DataFrame:
        """Rows with their piece: the cell of the nearest split point, cut by row number."""
        split, reach, pieces, starts = self.split, self.reach, self.pieces, self.starts

        def place(batches):
            for b in batches:
                if b.num_rows:
                    home = split.distances(extended(vectors(b), reach)).argmin(axis=1)
                    yield b.append_column("piece", pa.array(starts[home] + column(b, "row") % pieces[home], pa.int64()))

        return rows.mapInArrow(place, "row long, vec_id long, label long, x array<long>, piece long")

    def visits(self, queries: DataFrame) -> DataFrame:
        """Queries once for every piece whose distances can meet one of their windows."""
        split, pieces, starts = self.split, self.pieces, self.starts

        def choose(batches):
            for b in batches:
                if not b.num_rows:
                    continue
                points, low, high = vectors(b), matrix(b.column("low")), matrix(b.column("high"))
                sizes = (points**2).sum(axis=1)
                distances = split.from_queries(points, sizes)
                near, far = split.ring(sizes, low.min(axis=1), high.max(axis=1))
                held = [np.flatnonzero(split.may_hold(distances, near, far, cell)) if pieces[cell] else [] for cell in range(len(pieces))]
                query = np.concatenate([np.repeat(q, pieces[cell]) for cell, q in enumerate(held)]).astype(np.int64)
                piece = np.concatenate([np.tile(starts[cell] + np.arange(pieces[cell]), len(q)) if len(q) else [] for cell, q in enumerate(held)])
                yield b.take(pa.array(query)).append_column("piece", pa.array(piece.astype(np.int64)))

        return queries.mapInArrow(choose, "row long, label long, x array<long>, low array<long>, high array<long>, piece long")

    def search(self, rows: DataFrame, queries: DataFrame, k: int, same: bool) -> DataFrame:
        """The ``k`` best rows of every window, by the tree of each piece and then over all pieces."""
        reach = self.reach

        def search_piece(held: pa.Table, asked: pa.Table) -> pa.Table:
            if not held.num_rows or not asked.num_rows:
                return pa.Table.from_pydict({"anchor": [], "window": [], "vec_id": [], "score": []}, schema=FOUND_ARROW)
            tree = SplitTree(vectors(held), column(held, "vec_id"), column(held, "label"), column(held, "row"), reach)
            low, high = matrix(asked.column("low")), matrix(asked.column("high"))
            query, *found = tree.search(vectors(asked), column(asked, "label"), column(asked, "row"), low, high, k, same)
            return pa.Table.from_arrays([pa.array(v, t) for v, t in zip([column(asked, "row")[query], *found], FOUND_ARROW.types, strict=True)], schema=FOUND_ARROW)

        pairs = self.deal(rows).groupBy("piece").cogroup(self.visits(queries).groupBy("piece"))
        best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
        return pairs.applyInArrow(search_piece, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    def least_positive(self, anchors: DataFrame, k: int) -> DataFrame:
        """Anchors with one window from the ``k``-th best score in the sample up: no better rows lie below it."""
        others, labels, numbers = vectors(self.sample), column(self.sample, "label"), column(self.sample, "row")

        def bound(batches):
            for b in batches:
                if b.num_rows:
                    scores = vectors(b) @ others.T
                    fits = (column(b, "label")[:, None] == labels) & (column(b, "row")[:, None] != numbers)
                    scores = np.where(fits, scores, -ANY)
                    low = np.partition(scores, -k, axis=1)[:, -k] if len(others) >= k else np.full(len(scores), -ANY)
                    ends = [pa.array([[int(v)] for v in low], pa.list_(pa.int64())), pa.array([[ANY]] * len(low), pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays([*(b.column(c) for c in ("row", "label", "x")), *ends], ["row", "label", "x", "low", "high"])

        return anchors.select("row", "label", "x").mapInArrow(bound, "row long, label long, x array<long>, low array<long>, high array<long>")


FOUND_ARROW = pa.schema([("anchor", pa.int64()), ("window", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


def column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return table.column(name).to_numpy() if isinstance(table, pa.Table) else table.column(name).to_numpy(zero_copy_only=False)


def vectors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return matrix(table.column("x")).astype(np.float64)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
    scale: int = 256, piece_rows: tuple[int, int] = PIECE_ROWS,
) -> DataFrame:
    """For every anchor and positive, the best rows of other labels scoring ``window`` percent of the positive.

    ``rows`` needs vec_id, embedding and label. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.
    """
    spark = rows.sparkSession
    ship_package(spark)
    valid = rows.where(finite(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    valid = valid.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("long"),
        fixed_point(F.col("embedding"), scale).alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    path = run_path(spark, "hard-negatives")
    valid.write.parquet(f"{path}/rows")
    valid = spark.read.schema(valid.schema).parquet(f"{path}/rows")
    lengths = {r["dims"]: r["anchors"] for r in valid.groupBy(F.size("x").alias("dims")).agg(F.count_if("is_anchor").alias("anchors")).collect() if r["dims"]}
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for dims, anchors in sorted(lengths.items()):
        if not anchors:
            continue
        every = valid.where(F.size("x") == dims)
        held, asked = every.select("row", "vec_id", "label", "x"), every.where("is_anchor")
        cells = Cells(held, anchors, piece_rows)
        found = cells.search(held, cells.least_positive(asked, positives), positives, same=True)
        ids = asked.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
        found = found.join(ids, "anchor").select("anchor", "anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        found.write.parquet(f"{path}/positives-{dims}")
        found = spark.read.schema(found.schema).parquet(f"{path}/positives-{dims}")
        below = cells.search(held, _windows_below(asked, found, positives, window), negatives, same=False)
        below = below.join(found, ["anchor", "window"])
        result = result.union(below.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return result


def _windows_below(anchors: DataFrame, found: DataFrame, positives: int, percent: tuple[int, int]) -> DataFrame:
    """Anchors with a window of scores for each positive; missing ones are windows that nothing meets."""
    low, high = F.ceil(F.col("positive_score") * percent[0] / 100), F.floor(F.col("positive_score") * percent[1] / 100)
    each = found.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list(F.struct("window", low.alias("low"), high.alias("high")))).alias("w"))

    def filled(end: str, missing: int) -> Column:
        ends = [F.coalesce(F.get("w", F.lit(i))[end], F.lit(missing)) for i in range(positives)]
        return F.array(*ends).alias(end)

    return anchors.join(each, "row").select("row", "label", "x", filled("low", ANY), filled("high", -ANY))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh row first moves to the next of the ten labels."""
    rows = read_table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
