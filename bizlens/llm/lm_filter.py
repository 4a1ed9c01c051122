"""Scoring texts with a bigram model held in log-frequency Bloom filters.

A count is stored as its power of two: an n-gram seen c times enters the filter
once for every level up to 1 + floor(log2 c). A probe climbs the levels until one
is missing, which gives back the count to within a factor of two. Three filters
hold how often a word occurs, how often it follows another, and how many
different words follow it. Witten-Bell smoothing turns these into probabilities:

    p(w | h) = (c(h w) + t(h) p(w)) / (c(h) + t(h)),   p(w) = (c(w) + 1) / (N + V + 1)

Counting covers every training text. Each task sorts its n-grams into buckets and
sends them as packed arrays; each bucket becomes one segment of a filter, sized by
what it holds. The filters are sent to all workers: about 10 bits for each
distinct n-gram and level.

Null and empty texts consist of the end mark alone. Repeated rows count and score
each on its own. With no training text all counts are zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.exprs import read_table, whole
from bizlens.llm.words import byte_slices, hash_words, mix
from bizlens.session import run_path, ship_package

END = np.uint64(0x5851F42D4C957F2D)
HIGH, LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(32)
BITS_PER_ITEM, PROBES, MOST_BITS = 10, 5, 1 << 32
FLUSH = 4_000_000
WORDS, PAIRS, FOLLOWERS = 1, 2, 3


def tokens_of(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with an end mark after each text, the token before each, and where each text begins."""
    words, at = hash_words(raw, offsets)
    tokens = np.insert(words, at[1:], END)
    begin = at[:-1] + np.arange(len(at) - 1)
    before = np.roll(tokens, 1)
    before[begin] = END
    return tokens, before, begin


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Half of each word's hash, the earlier word in the upper bits."""
    return (before & HIGH) | (tokens >> LOW)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def _buckets(kind: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    where = mix(keys) % np.uint64(buckets)
    order = np.argsort(where, kind="stable")
    cuts = np.searchsorted(where[order], np.arange(buckets + 1, dtype=np.uint64))
    for b in range(buckets):
        part = order[cuts[b] : cuts[b + 1]]
        if len(part):
            yield kind, b, keys[part].tobytes(), counts[part].astype("<u4").tobytes()


def _batch(rows: list[tuple[int, int, bytes, bytes]]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], ["kind", "bucket", "keys", "counts"])


def _hashes(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """First hash of one level of each key, and the step to its next one."""
    first = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
    return first, mix(first) | np.uint64(1)


def _position(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bit a hash stands for in a segment of ``sizes`` bits, at most ``MOST_BITS``."""
    return (hashes >> LOW) * sizes >> LOW


def build_segment(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The filter bits of distinct keys with their counts."""
    levels = np.frexp(counts.astype(np.float64))[1]
    size = -(-max(64, int(levels.sum()) * BITS_PER_ITEM) // 8) * 8
    if size > MOST_BITS:
        raise ValueError("a filter segment is too large: raise spark.sql.shuffle.partitions")
    bits = np.zeros(size, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        hashes, step = _hashes(keys[levels >= level], level)
        for _ in range(PROBES):
            bits[_position(hashes, np.uint64(size))] = True
            hashes = hashes + step
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass
class CountFilter:
    """The segments of one kind of n-gram, end to end."""

    bits: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @classmethod
    def join(cls, segments: dict[int, bytes], buckets: int) -> CountFilter:
        parts = [segments.get(b, bytes(8)) for b in range(buckets)]
        size = np.array([8 * len(p) for p in parts], dtype=np.uint64)
        return cls(np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum(size)[:-1]]).astype(np.uint64), size)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Approximate counts: the middle of the highest level that is present, 0 if none is."""
        where = mix(keys) % np.uint64(len(self.size))
        out = np.zeros(len(keys))
        live = np.arange(len(keys))
        level = 1
        while len(live):
            hashes, step = _hashes(keys[live], level)
            for _ in range(PROBES):
                segment = where[live]
                at = _position(hashes, self.size[segment]) + self.start[segment]
                held = np.flatnonzero((self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1)
                live, step = live[held], step[held]
                hashes = hashes[held] + step
            out[live] = 1.0 if level == 1 else 1.5 * 2.0 ** (level - 1) - 0.5
            level += 1
        return out


@dataclass
class NgramModel:
    filters: dict[int, CountFilter]
    total: int
    distinct: int

    def log_probability(self, words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        """log10 p(token | token before), both given as places in the distinct ``words``.

        Every distinct word and pair is looked up once.
        """
        count = self.filters[WORDS].counts(words)
        alone = ((count + 1) / (self.total + self.distinct + 1))[at]
        seen = count[before]
        pairs, pair_at = np.unique(pair_keys(words[before], words[at]), return_inverse=True)
        pair = np.minimum(self.filters[PAIRS].counts(pairs)[pair_at], seen)
        kinds = np.maximum(self.filters[FOLLOWERS].counts(words >> LOW), 1)[before]
        return np.log10((pair + kinds * alone) / (seen + kinds))


def count_ngrams(texts: DataFrame, path: str, buckets: int) -> None:
    """Count words and word pairs of the column ``text`` and write filter segments and exact word counts below ``path``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            tokens, pairs = (np.concatenate([h[i] for h in held]) for i in (0, 1))
            held.clear()
            for kind, keys in ((WORDS, tokens), (PAIRS, pairs)):
                yield _batch(list(_buckets(kind, *np.unique(keys, return_counts=True), buckets)))

        for batch in batches:
            for _, _, raw, offsets in byte_slices(batch.column(0)):
                tokens, before, _ = tokens_of(raw, offsets)
                held.append((tokens, pair_keys(before, tokens)))
                if sum(len(h[0]) for h in held) >= FLUSH:
                    yield from flush()
        if held:
            yield from flush()

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(group["keys"]), "<u8")
        keys, counts = sum_by_key(keys, np.frombuffer(b"".join(group["counts"]), "<u4").astype(np.int64))
        segment = build_segment(keys, counts)
        if key[0] == PAIRS:
            keys, counts = np.unique(keys >> LOW, return_counts=True)
        return pd.DataFrame({"kind": [key[0]], "bucket": [key[1]], "segment": [segment], "keys": [keys.tobytes()], "counts": [counts.astype("<i8").tobytes()]})

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(*(batch.column(c).to_pylist() for c in ("keys", "counts")), strict=True):
                yield _batch(list(_buckets(FOLLOWERS, np.frombuffer(keys, "<u8"), np.frombuffer(counts, "<i8"), buckets)))

    packed, merged = "kind int, bucket int, keys binary, counts binary", "kind int, bucket int, segment binary, keys binary, counts binary"
    spark = texts.sparkSession
    texts.mapInArrow(count, packed).groupBy("kind", "bucket").applyInPandas(merge, merged).write.parquet(f"{path}/ngrams")
    pairs = spark.read.parquet(f"{path}/ngrams").where(F.col("kind") == PAIRS).select("keys", "counts")
    pairs.mapInArrow(spread, packed).groupBy("kind", "bucket").applyInPandas(merge, merged).write.parquet(f"{path}/followers")


def word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Exact training count ``n`` of every ``token`` hash."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(*(batch.column(c).to_pylist() for c in ("keys", "counts")), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(keys, "<i8")), pa.array(np.frombuffer(counts, "<i8"))], ["token", "n"])

    return spark.read.parquet(f"{path}/ngrams").where(F.col("kind") == WORDS).select("keys", "counts").mapInArrow(rows, "token long, n long")


def load_filters(spark: SparkSession, path: str, buckets: int) -> dict[int, CountFilter]:
    segments: dict[int, dict[int, bytes]] = {WORDS: {}, PAIRS: {}, FOLLOWERS: {}}
    for name in ("ngrams", "followers"):
        for row in spark.read.parquet(f"{path}/{name}").select("kind", "bucket", "segment").toLocalIterator():
            segments[row["kind"]][row["bucket"]] = bytes(row["segment"])
    return {kind: CountFilter.join(found, buckets) for kind, found in segments.items()}


def score_texts(docs: DataFrame, training: Column, most_exact: int = 4_000_000) -> DataFrame:
    """Learn from the rows where ``training`` holds and score every row.

    ``docs`` needs doc_id and text. ``score`` is the model's log10 probability;
    ``base_score`` that of single words with exact counts. The most frequent
    words, ``most_exact`` at most, are looked up in a table sent to all workers;
    the counts of all others are joined to the texts that hold them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = run_path(spark, "lm")
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    count_ngrams(docs.where(training).select(whole().alias("text")), path, buckets)

    words = word_counts(spark, path)
    by_level = {r["level"]: r for r in words.groupBy(F.floor(F.log2("n")).alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()}
    total, distinct = (sum(r[c] for r in by_level.values()) for c in ("n", "words"))
    least, kept = 64, 0
    for level in sorted(by_level, reverse=True):
        kept += by_level[level]["words"]
        if kept > most_exact:
            break
        least = level
    known = words.where(F.floor(F.log2("n")) >= least).toArrow()
    tokens = known.column("token").to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    table = spark.sparkContext.broadcast((tokens[order], known.column("n").to_numpy()[order]))
    model = spark.sparkContext.broadcast(NgramModel(load_filters(spark, path, buckets), total, distinct))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact, counts = table.value
        for batch in batches:
            for first, end, raw, offsets in byte_slices(batch.column("text")):
                tokens, _, begin = tokens_of(raw, offsets)
                words, at = np.unique(tokens, return_inverse=True)
                before = np.roll(at, 1)
                before[begin] = np.searchsorted(words, END)
                place = np.minimum(np.searchsorted(exact, words), max(len(exact) - 1, 0))
                held = exact[place] == words if len(exact) else np.zeros(len(words), dtype=bool)
                logs = np.zeros(len(words))
                logs[held] = np.log10(counts[place[held]] + 1.0)
                found = held[at]
                sums = [np.add.reduceat(x, begin) for x in (found.astype(np.int64), logs[at], model.value.log_probability(words, before, at))]
                open_at = np.concatenate([[0], np.cumsum(np.add.reduceat(~found, begin, dtype=np.int64))])
                other = pa.ListArray.from_arrays(pa.array(open_at, pa.int32()), pa.array(tokens[~found].view(np.int64)))
                rows = batch.slice(first, end - first)
                columns = [rows.column("row"), rows.column("doc_id"), rows.column("held_out"), pa.array(np.diff([*begin, len(tokens)])), *map(pa.array, sums), other]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "other"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), (~training).alias("held_out"), whole().alias("text"))
    scored = rows.mapInArrow(score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, other array<long>")
    scored.write.parquet(f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")
    rare = words.where(F.floor(F.log2("n")) < least)
    late = scored.select("row", F.explode("other").alias("token")).join(rare, "token").groupBy("row")
    late = late.agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("_logs"))
    known_all = F.col("n_known") + F.coalesce("_known", F.lit(0))
    base = F.col("logs") + F.coalesce("_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return scored.join(late, "row", "left").select(
        "doc_id", "held_out", "n_tokens", known_all.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    return score_texts(read_table(spark, data_dir, "documents"), fold != 2)
