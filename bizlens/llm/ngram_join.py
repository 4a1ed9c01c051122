"""Exact similarity join of texts on the Jaccard index of their word n-grams.

Texts with equal shingle sets are joined first; one set stands for all copies.
Shingles have one global order, frequent ones last. Two sets as similar as asked
share at least two of the first ``n - c + 2`` shingles of each, where n is a set's
size and c the least overlap it needs. Only shingles found in two or more of these
beginnings, of sets near enough in size, matter. Small sets list all pairs of theirs and meet in equal pairs.
Large sets, which would list too many, meet in the inverted list of each shingle.
The boundary between them is the size with the least estimated data to move.

Sets that meet are gathered by the first of their number. The first fifth of each
set comes first: similar sets have to share about half of it, so most others go.
Only what is left is compared whole, as blocked matrix products. No pairs are
written out, only links that connect a group. Groups too large for a task are dealt
out in pairs of blocks.

Null, empty and blank texts have no shingles and are linked to nothing. A text
with fewer words than a shingle is one shingle. Sets are told apart by 64-bit
hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.components import connected_components
from bizlens.llm.exprs import read_table, whole
from bizlens.llm.words import byte_slices, hash_words, mix, shingle_hashes
from bizlens.session import run_path, ship_package

MOST_FREQUENT = 1 << 19
BLOCK_SETS, BLOCK_BYTES = 4096, 32 << 20
TOP = np.uint64(1 << 63)
#: Rows of two numbers that may be sent to all workers (about 30 MB); more are joined by shuffling.
MOST_SENT = 1_000_000


def least_overlap(n: int, percent: int) -> int:
    """Fewest shingles that a set of ``n`` shares with any set that similar."""
    return -(-percent * n // 100)


def screen_size(n: int, percent: int) -> int:
    """How many first shingles of a set are compared before the whole set: twice what it may lack, and two."""
    return min(n, 2 * (n - least_overlap(n, percent)) + 2)


def frequent_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """The most frequent shingles, at most ``MOST_FREQUENT``, sorted; they only influence the order.

    Tasks report shingles that at least four of some thousand texts share.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys[counts > 3].view(np.int64)), pa.array(counts[counts > 3])], ["shingle", "n"])

        for batch in batches:
            for _, _, raw, offsets in byte_slices(batch.column(0)):
                hashes, at = hash_words(raw, offsets)
                held.extend(np.unique(shingle_hashes(hashes[a:b], words)) for a, b in zip(at[:-1], at[1:], strict=True))
                if sum(map(len, held)) > 4_000_000:
                    yield flush()
        if held:
            yield flush()

    counted = texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).select("shingle").toArrow()
    return np.sort(top.column(0).to_numpy().view(np.uint64))


def shingle_sets(texts: pa.Array, words: int, frequent: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted shingle set of every text. The top bit marks frequent shingles, which puts them last."""
    for first, end, raw, offsets in byte_slices(texts):
        hashes, at = hash_words(raw, offsets)
        sets = [shingle_hashes(hashes[a:b], words) for a, b in zip(at[:-1], at[1:], strict=True)]
        flat = np.concatenate(sets) if sets else hashes
        marked = flat >> np.uint64(1)
        if len(frequent):
            near = np.minimum(np.searchsorted(frequent, flat), len(frequent) - 1)
            marked |= np.where(frequent[near] == flat, TOP, np.uint64(0))
        cuts = np.cumsum([0, *map(len, sets)])
        for i in range(end - first):
            yield np.unique(marked[cuts[i] : cuts[i + 1]])


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit value for a set, as a signed number."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def sketch_sets(texts: DataFrame, words: int, percent: int, frequent: Broadcast) -> DataFrame:
    """doc_id, text_key, set_key (null without shingles), n_shingles, ``begin`` and ``screen`` of each text.

    ``begin`` holds the first shingles by which similar sets meet, ``screen`` two
    bytes of each of the first shingles by which they are compared next.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, begins, screens = [], [], [], []
            for s in shingle_sets(batch.column("text"), words, frequent.value):
                n = len(s)
                keys.append(set_key(s) if n else None)
                sizes.append(n)
                c = least_overlap(n, percent)
                links = c > 1 and 100 * n >= percent * (n + 1)  # smaller sets are only similar to equal ones
                begins.append(s[: n - c + 2 if links else 0].view(np.int64))
                screens.append(s[: screen_size(n, percent) if links else 0].astype("<u2").tobytes())
            cuts = pa.array(np.cumsum([0, *map(len, begins)]), pa.int32())
            begin = pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(begins) if begins else np.zeros(0, np.int64)))
            columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), begin, pa.array(screens, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "set_key", "n_shingles", "begin", "screen"])

    return texts.mapInArrow(sketch, "doc_id long, text_key long, set_key long, n_shingles long, begin array<long>, screen binary")


def light_limit(shared: DataFrame) -> int:
    """The set size up to which pairs are listed, by estimated bytes to move.

    A listed pair is moved three times, 16 bytes each. A set in lists moves twice as
    many rows as it has shared shingles, and its beginning goes to about three more
    groups. Sizes are grouped by tenths.
    """
    band = F.floor(F.log("n_shingles") / F.log(F.lit(1.1)))
    m = F.size("shared").cast("double")
    costs = shared.groupBy(band.alias("band")).agg(
        F.max("n_shingles").alias("n"), F.sum(24 * m * (m - 1)).alias("pairs"), F.sum(80 * m + 5.0 * F.col("n_shingles")).alias("lists")
    )
    rows = sorted(costs.collect())  # a few hundred size classes at most
    totals = [sum(r["pairs"] for r in rows[:i]) + sum(r["lists"] for r in rows[i:]) for i in range(len(rows) + 1)]
    cut = totals.index(min(totals))
    return rows[cut - 1]["n"] if cut else 0


def meeting_groups(sets: DataFrame, percent: int, path: str) -> DataFrame:
    """(leader, set_key): every two sets that may be similar enough share a leader."""
    spark = sets.sparkSession
    begins = sets.select("set_key", "n_shingles", F.explode("begin").alias("shingle"))
    # Of all sets with a shingle, those next in size tell whether any is near enough in size to be similar.
    by_size = Window.partitionBy("shingle").orderBy("n_shingles")
    near = begins.select("set_key", "n_shingles", "shingle", F.lag("n_shingles").over(by_size).alias("_less"), F.lead("n_shingles").over(by_size).alias("_more"))
    near = near.where((100 * F.col("_less") >= percent * F.col("n_shingles")) | (percent * F.col("_more") <= 100 * F.col("n_shingles")))
    shared = near.groupBy("set_key").agg(F.array_sort(F.collect_list("shingle")).alias("shared"), F.first("n_shingles").alias("n_shingles"))
    shared = shared.where(F.size("shared") > 1)
    shared.write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    limit = light_limit(shared)
    rest = F.slice("shared", F.col("_i") + 2, F.size("shared"))
    pairs = shared.where(F.col("n_shingles") <= limit).select("set_key", "shared", F.posexplode("shared").alias("_i", "_x"))
    pairs = pairs.select("set_key", F.explode(F.transform(rest, lambda y: F.xxhash64("_x", y))).alias("place"))
    band = F.floor(F.log("n_shingles") / F.log(F.lit(100 / percent))).cast("int")
    lists = shared.where(100 * F.col("n_shingles") >= percent * limit).select("set_key", F.explode("shared").alias("_x"), band.alias("_b"))
    lists = lists.select("set_key", F.explode(F.array(F.xxhash64("_x", "_b", F.lit("list")), F.xxhash64("_x", F.col("_b") + 1, F.lit("list")))).alias("place"))
    places = pairs.union(lists)
    leaders = places.groupBy("place").agg(F.min("set_key").alias("leader"), F.max("set_key").alias("_last")).where("leader < _last")
    return places.join(leaders.select("place", "leader"), "place").select("leader", "set_key").distinct()


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets share, from products of 0/1 matrices over the values that several hold."""
    flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    several = times[column] > 1
    number = np.cumsum(times > 1) - 1
    row, column = row[several], number[column[several]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 2048
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        held = np.zeros((len(sets), min(width, int(column[-1]) + 1 - low)), dtype=np.float32)
        held[row[a:b], column[a:b] - low] = 1
        overlap += held @ held.T
    return overlap


def may_link(begins: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs share enough first shingles to be similar.

    With the least overlap o of two sets, a shared shingle's ranks in them differ by
    no more than the other set has of its own, so min(f, g - (m - o)) - (n - o) of the
    f and g first shingles of sets of sizes n and m have to be the same. Shingles cut
    to two bytes can fall together in a set; as many are granted on top.
    """
    shared, firsts = overlaps(begins), np.array([len(b) for b in begins])
    shared += firsts[:, None] - np.array([len(np.unique(b)) for b in begins])[:, None]
    out = np.empty(shared.shape, dtype=bool)
    for i, (n, f) in enumerate(zip(sizes, firsts, strict=True)):
        least = -(-percent * (n + sizes) // (100 + percent))
        need = np.minimum(f, firsts - (sizes - least)) - (n - least)
        out[i] = (shared[i] >= need) & (100 * np.minimum(n, sizes) >= percent * np.maximum(n, sizes))
    np.fill_diagonal(out, False)
    return out


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs are at least ``percent`` similar."""
    sizes, overlap = np.array([len(s) for s in sets], dtype=np.float64), overlaps(sets)
    linked = np.empty(overlap.shape, dtype=bool)
    for i in range(len(sets)):
        linked[i] = 100.0 * overlap[i] >= percent * (sizes[i] + sizes - overlap[i])
    np.fill_diagonal(linked, False)
    return linked


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all that are reachable from each other."""
    links, unseen = [], np.ones(len(linked), dtype=bool)
    for start in range(len(linked)):
        stack = [start] if unseen[start] else []
        unseen[start] = False
        while stack:
            at = stack.pop()
            found = np.flatnonzero(linked[at] & unseen)
            unseen[found] = False
            links += [(at, int(x)) for x in found]
            stack += found.tolist()
    return links


def deal_groups(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Send (set_key, n_shingles, values) to every group the set is in, large groups in pairs of blocks.

    Adds leader, ``low`` and ``high`` (the two blocks compared) and ``mine``, the
    set's own. Groups are many and mostly small, so each ``bucket`` holds several.
    """
    buckets = 4 * int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    loads = groups.groupBy("leader").agg(F.ceil(F.greatest(F.count("*") / BLOCK_SETS, 8 * F.sum("n_shingles") / BLOCK_BYTES)).cast("int").alias("_blocks"))
    mine = F.pmod(F.xxhash64("set_key"), F.col("_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    dealt = groups.join(loads, "leader").select("leader", "set_key", "n_shingles", mine.alias("mine"), other.alias("_other"))
    low, high = F.least("mine", "_other").alias("low"), F.greatest("mine", "_other").alias("high")
    dealt = dealt.select("leader", "set_key", "n_shingles", "mine", low, high)
    return dealt.withColumn("bucket", F.pmod(F.xxhash64("leader", "low", "high"), F.lit(buckets))).join(sets, "set_key")


def _each_group(bucket: pd.DataFrame) -> Iterator[np.ndarray]:
    """Row positions of every group in a bucket."""
    keys = [bucket[c].to_numpy() for c in ("high", "low", "leader")]
    order = np.lexsort(keys)
    new = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    yield from np.split(order, np.flatnonzero(new) + 1)


def _across(pairs: np.ndarray, mine: np.ndarray) -> np.ndarray:
    """With two blocks, only pairs between them; each block also meets itself in a task of its own."""
    return pairs & (mine[:, None] != mine[None, :]) if (mine != mine[0]).any() else pairs


def screen_groups(groups: DataFrame, begins: DataFrame, percent: int) -> DataFrame:
    """The groups without members that cannot be similar to any other."""

    def screen(bucket: pd.DataFrame) -> pd.DataFrame:
        held = np.array([np.frombuffer(b, "<u2") for b in bucket["screen"]] + [None], dtype=object)
        sizes, mine, keep = bucket["n_shingles"].to_numpy(), bucket["mine"].to_numpy(), np.zeros(len(bucket), dtype=bool)
        for at in _each_group(bucket):
            keep[at] = _across(may_link(held[at], sizes[at], percent), mine[at]).any(axis=1)
        return bucket.loc[keep, ["leader", "set_key", "n_shingles"]]

    screened = deal_groups(groups, begins).groupBy("bucket").applyInPandas(screen, "leader long, set_key long, n_shingles long")
    return screened.distinct()


def compare_groups(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between set keys that connect similar sets of each group."""

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.drop_duplicates(["leader", "low", "high", "set_key"])
        held = np.array([np.frombuffer(b, "<u8") for b in bucket["shingles"]] + [None], dtype=object)
        keys, mine, links = bucket["set_key"].to_numpy(), bucket["mine"].to_numpy(), []
        for at in _each_group(bucket):
            links += [(keys[at[i]], keys[at[j]]) for i, j in spanning_links(_across(link_sets(held[at], percent), mine[at]))]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return deal_groups(groups, sets).groupBy("bucket").applyInPandas(compare, "a long, b long")


def link_documents(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """doc_id, text_key, n_shingles, ``component`` and ``component_id`` of every row.

    Rows are linked where the Jaccard index of their shingles is at least
    ``percent``. ``component_id`` is the smallest doc_id reachable by links,
    ``component`` a key of the group (null without shingles). ``text_key`` is the
    64-bit hash of the text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = run_path(spark, "ngram-join")
    text = whole()
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts, words))
    sketch_sets(texts, words, percent, frequent).write.parquet(f"{path}/sketches")
    sketches = spark.read.parquet(f"{path}/sketches")

    one = F.min(F.struct("text_key", "doc_id", "n_shingles", "begin", "screen")).alias("one")
    distinct = sketches.where(F.size("begin") > 0).groupBy("set_key").agg(one).select("set_key", "one.*")
    distinct.write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    met = meeting_groups(distinct, percent, path).join(distinct.select("set_key", "n_shingles"), "set_key")
    begins = distinct.select("set_key", "screen")
    screen_groups(met, begins, percent).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")

    wanted = distinct.join(groups.select("set_key").distinct(), "set_key").select(F.col("text_key").alias("_text"), F.col("doc_id").alias("_doc"))
    if wanted.count() <= MOST_SENT:
        wanted = F.broadcast(wanted)
    chosen = texts.join(wanted, (F.col("text_key") == F.col("_text")) & F.col("doc_id").eqNullSafe(F.col("_doc")), "left_semi")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                sets = list(shingle_sets(batch.column(0).slice(first, 1000), words, frequent.value))
                keys, data = pa.array([set_key(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([keys, data], ["set_key", "shingles"])

    links = compare_groups(groups, chosen.select("text").mapInArrow(full, "set_key long, shingles binary"), percent)
    roots = connected_components(links).select(F.col("node").alias("set_key"), "root")

    rows = sketches.drop("begin", "screen").join(roots, "set_key", "left").withColumn("component", F.coalesce("root", "set_key"))
    least = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("_least"))
    rows = rows.join(least, "component", "left")
    return rows.select("doc_id", "text_key", "n_shingles", "component", F.coalesce("_least", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and group of near copies for every document."""
    return link_documents(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")
