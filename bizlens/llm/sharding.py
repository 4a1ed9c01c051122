"""Spreading records over shards of near equal bytes through fixed virtual slots.

Records are hashed into a fixed number of virtual slots. Only the bytes of each
slot are gathered; the largest slots go first, each to the shard that is least
full. The slot-to-shard map is a small table with a version. Adding a shard edits
the map: slots move to the new shard, all others stay, and records never need to
be hashed anew.

A record's slot is drawn from its key and its place in the table, so that equal rows
spread as well, and is stored with the record. Null keys and texts hash like any other
value. An empty table gives an empty result and a map without load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.exprs import read_table, whole
from bizlens.session import run_path

SLOTS = 4096


def virtual_slot(*keys: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def store_records(sized: DataFrame, path: str, slots: int = SLOTS) -> DataFrame:
    """Write every record with its virtual slot, and read them back."""
    slot = virtual_slot(*[F.col(c) for c in sized.columns], F.monotonically_increasing_id(), slots=slots)
    dealt = sized.withColumn("virtual_slot", slot)
    dealt.write.parquet(path)
    return sized.sparkSession.read.schema(dealt.schema).parquet(path)


def slot_loads(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Rows and bytes of every virtual slot, empty ones included: always ``slots`` rows."""
    used = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("size").alias("n_bytes"))
    every = records.sparkSession.range(0, slots, 1, 1).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(used, "virtual_slot", "left").fillna(0, ["n_rows", "n_bytes"])


def assign_slots(loads: DataFrame, shards: int) -> DataFrame:
    """Version 1 of the map: largest slots first, each to the shard with the fewest bytes so far.

    The table has a fixed number of rows, so the sequential choice is one fold
    over an array of that length.
    """
    order = F.sort_array(F.collect_list(F.struct((-F.col("n_bytes")).alias("b"), F.col("virtual_slot").alias("s"))))
    zero = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("full"),
        F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("map"),
    )

    def place(acc: Column, slot: Column) -> Column:
        least = F.array_position(acc["full"], F.array_min(acc["full"])).cast("int") - 1
        full = F.transform(acc["full"], lambda b, i: F.when(i == least, b - slot["b"] + 1).otherwise(b))
        placed = F.struct(slot["s"].alias("virtual_slot"), least.alias("shard"))
        return F.struct(full.alias("full"), F.concat(acc["map"], F.array(placed)).alias("map"))

    packed = loads.agg(F.aggregate(order, zero, place, lambda a: a["map"]).alias("map"))
    return packed.select(F.explode("map").alias("m")).select("m.virtual_slot", "m.shard")


def add_shard(slot_map: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The map for one more shard: every old shard hands over slots worth its excess over the new fair share."""
    loaded = slot_map.join(loads, "virtual_slot")
    by_shard = Window.partitionBy("shard")
    upto = F.sum("n_bytes").over(by_shard.orderBy(F.xxhash64("virtual_slot"), "virtual_slot"))
    excess = F.sum("n_bytes").over(by_shard) / F.lit(shards + 1)
    return loaded.select("virtual_slot", F.when(upto - F.col("n_bytes") / 2 <= excess, F.lit(shards)).otherwise(F.col("shard")).alias("shard"))


def store_map(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Write one version of the map below ``path`` and read it back."""
    target = f"{path}/version={version}"
    slot_map.coalesce(1).write.parquet(target)
    return slot_map.sparkSession.read.parquet(target)


def place_records(records: DataFrame, slot_map: DataFrame, loads: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, gapless from 0.

    Places are numbered within each virtual slot and shifted by the rows of the
    slots before it in the same shard, so no task sees a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(loads, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    numbered = records.withColumn("_place", F.row_number().over(within).cast("long") - 1)
    placed = numbered.join(F.broadcast(starts), "virtual_slot")
    return placed.withColumn("slot", F.col("_start") + F.col("_place")).drop("_start", "_place")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """A shard of near equal bytes for every document, and the one it has after a shard is added."""
    text = whole()
    path = run_path(spark, "slot-map")
    sized = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    records = store_records(sized, f"{path}/records")
    slot_loads(records).coalesce(1).write.parquet(f"{path}/loads")
    loads = spark.read.parquet(f"{path}/loads")
    first = store_map(assign_slots(loads, shards), f"{path}/map", 1)
    grown = store_map(add_shard(first, loads, shards), f"{path}/map", 2)
    placed = place_records(records, first, loads)
    placed = placed.join(F.broadcast(grown.withColumnRenamed("shard", "shard_after_growth")), "virtual_slot")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "shard_after_growth",
    )
