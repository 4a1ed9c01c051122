"""Packing documents into token sequences of fixed length: concatenate and cut.

The first pass encodes every document, stores its ids and the number of ids before
it in its partition. Running totals over the partitions, one row each, turn those
into places in one long stream. The second pass cuts the stream into windows; a
document that crosses a border leaves a piece on both sides. Only the last sequence
can be short.

Null and empty texts hold just the end id. Repeated rows are packed each on its
own. Of a table without rows nothing is packed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.exprs import read_table, whole
from bizlens.llm.tokens import tokenizer_path, word_encoder
from bizlens.session import run_path, ship_package

ROWS = 2000


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Replace ``text`` by ``ids`` (little-endian, 2 or 4 bytes each) and add n_tokens, part and before.

    ``before`` counts the ids of earlier rows in the same partition ``part``.
    The other columns must be simple ones; they stay as they are.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    keys = [c for c in docs.columns if c != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(source.value)
        end = end_id.to_bytes(encoder.width, "little")
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                ids = [encoder.encode(t or "") + end for t in rows.column("text").to_pylist()]
                counts = np.array([len(x) // encoder.width for x in ids], dtype=np.int64)
                upto = np.cumsum(counts)
                columns = [rows.column(k) for k in keys]
                columns += [pa.array(ids, pa.binary()), pa.array(counts), pa.array(np.full(len(ids), part, np.int32)), pa.array(before + upto - counts)]
                before += int(upto[-1])
                yield pa.RecordBatch.from_arrays(columns, [*keys, "ids", "n_tokens", "part", "before"])

    schema = ", ".join(f"`{n}` {t}" for n, t in docs.select(*keys).dtypes)
    return docs.mapInArrow(encode, f"{schema}, ids binary, n_tokens long, part int, before long")


def with_start(encoded: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids before a row over all partitions in their order.

    The joined table has one row per partition, whatever the size of the data.
    """
    totals = encoded.groupBy("part").agg(F.sum("n_tokens").alias("_total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    joined = encoded.join(F.broadcast(offsets), "part")
    return joined.withColumn("start", F.col("_offset") + F.col("before")).drop("_offset", "before", "part")


def wide_ids(ids: bytes, count: int) -> np.ndarray:
    """Stored ids as unsigned 32-bit integers."""
    return np.frombuffer(ids, dtype="<u2" if len(ids) == 2 * count else "<u4").astype("<u4", copy=False)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of all documents in sequences of ``length`` ids.

    ``docs`` needs doc_id and text. Returns doc_id, start (ids of the document
    before the piece), length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset (place of the piece in its sequence).
    """
    spark = docs.sparkSession
    path = run_path(spark, "packing")
    encode_documents(docs.select("doc_id", whole().alias("text")), tokenizer_file, end_id).write.parquet(path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS).to_pydict()
                out: list[tuple] = []
                for doc, ids, n, place in zip(rows["doc_id"], rows["ids"], rows["n_tokens"], rows["start"], strict=True):
                    wide, at = wide_ids(ids, n), 0
                    while at < n:
                        sequence, offset = divmod(place + at, length)
                        size = min(n - at, length - offset)
                        out.append((doc, at, size, wide[at : at + size].tobytes(), n, sequence, offset))
                        at += size
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    stored = with_start(spark.read.parquet(path)).select(F.col("doc_id").cast("long"), "ids", "n_tokens", "start")
    return stored.mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies in sequences of 4096 ids, with a checksum of each piece."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
