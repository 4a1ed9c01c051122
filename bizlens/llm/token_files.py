"""Token files in a byte-aligned variable-length code.

Ids are replaced by their rank in order of frequency, so common ones are small.
A rank takes one to four bytes; two bits in a separate control column say how
many, four ranks to a control byte. Reading is a few table lookups per block.
The files hold the documents in ascending order of their ids, one row each, and
the rank table lies beside them.

Null and empty texts hold just the end id. Rows with equal document ids are
ordered by a hash of their ids, null ids come first. An empty table gives empty files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.exprs import read_table, whole
from bizlens.llm.packing import encode_documents, wide_ids, with_start
from bizlens.llm.tokens import tokenizer_path
from bizlens.session import run_path, ship_package

#: Code lengths (1 to 4) of the four ranks of each control byte.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def write_code(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    quads = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    quads[: len(ranks)] = size - 1
    control = quads.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)
    four = ranks.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)
    return np.bitwise_or.reduce(control, axis=1).astype(np.uint8).tobytes(), four[np.arange(4) < size[:, None]].tobytes()


def read_code(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks of :func:`write_code`."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    four = np.zeros((count, 4), dtype=np.uint8)
    four[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return four.view("<u4").reshape(-1)


def count_ids(encoded: DataFrame) -> DataFrame:
    """How often each token id occurs in encoded documents: at most one row per vocabulary entry."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.int64)
        for batch in batches:
            ids = wide_ids(b"".join(batch.column("ids").to_pylist()), int(batch.column("n_tokens").to_numpy().sum()))
            found = np.bincount(ids, minlength=len(seen))
            found[: len(seen)] += seen
            seen = found
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["id", "n"])

    counted = encoded.select("ids", "n_tokens").mapInArrow(count, "id long, n long")
    return counted.groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2) -> None:
    """Write ``path/ranks`` and ``path/documents`` for a table with doc_id and text.

    Texts are encoded once, into the shared folder; counting and ordering read the stored ids.
    """
    spark = docs.sparkSession
    scratch = run_path(spark, "token-ids")
    encode_documents(docs.select(F.col("doc_id").cast("long"), whole().alias("text")), tokenizer_file, end_id).write.parquet(scratch)
    encoded = spark.read.parquet(scratch)
    counts = count_ids(encoded).collect()  # no more rows than the vocabulary has entries
    by_rank = np.array([r["id"] for r in sorted(counts, key=lambda r: (-r["n"], r["id"]))], dtype=np.int64)
    spark.createDataFrame([(i, int(x)) for i, x in enumerate(by_rank)], "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, dtype="<u4")
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = spark.sparkContext.broadcast(rank_of)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            counts = batch.column("n_tokens").to_numpy()
            coded = [write_code(ranks.value[wide_ids(x, n)]) for x, n in zip(batch.column("ids").to_pylist(), counts, strict=True)]
            control, data = (pa.array([c[k] for c in coded], pa.binary()) for k in (0, 1))
            places = pa.array(before + np.cumsum(counts) - counts)
            before += int(counts.sum())
            columns = [batch.column("doc_id"), batch.column("n_tokens"), pa.array(np.full(len(counts), part, np.int32)), places, control, data]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "part", "before", "control", "data"])

    # Beyond the document id, the order only splits many rows that share one.
    order = ["doc_id", "_hash", "part", "before"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = encoded.withColumn("_hash", F.xxhash64("ids")).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    coded = ordered.select("doc_id", "ids", "n_tokens").mapInArrow(code, "doc_id long, n_tokens long, part int, before long, control binary, data binary")
    coded.write.parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and ids (little-endian unsigned 32-bit) of every document."""
    ship_package(spark)
    by_rank = np.array([r["id"] for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], dtype="<u4")
    ids = spark.sparkContext.broadcast(by_rank)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("control", "data", "n_tokens")), strict=True)
            plain = pa.array([ids.value[read_code(*row)].tobytes() for row in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), plain], ["doc_id", "start", "n_tokens", "ids"])

    stored = with_start(spark.read.parquet(f"{path}/documents"))
    return stored.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document as read back from its token files."""
    path = run_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
