"""The text corpus pipeline: clean, remove near copies, mix sources, pack into sequences.

Each stage takes (spark, docs, data_dir) and returns a table. It is written to the
shared folder and read again as the documents of the next stage, so a lost executor
never repeats an earlier stage. All stages but the last return the columns of the
documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.exprs import whole, word_count
from bizlens.llm.line_rules import judge_lines
from bizlens.llm.mixing import mix_sources
from bizlens.llm.ngram_join import link_documents
from bizlens.llm.packing import pack_documents
from bizlens.llm.tokens import tokenizer_path
from bizlens.session import run_path


def clean_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the line rules, without the lines that fail."""
    kept = judge_lines(docs).where("kept")
    return kept.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}).select(docs.columns)


def deduplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; texts without words stay.

    Near copies share at least 80 percent of their runs of five words.
    """
    linked = link_documents(docs, words=5, percent=80)
    alone = F.when(F.col("component").isNull(), F.col("doc_id"))
    first = linked.groupBy("component", alone.alias("_alone")).agg(F.min(F.struct(F.col("doc_id").isNull().alias("_no"), "doc_id", "text_key")).alias("one"))
    first = first.select(F.col("one.doc_id").alias("_doc"), F.col("one.text_key").alias("_text"))
    same = docs["doc_id"].eqNullSafe(F.col("_doc")) & (F.xxhash64(whole()) == F.col("_text"))
    return docs.join(first, same, "left_semi").dropDuplicates(["doc_id", "text"])


def mix_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mixture takes them; the one cut by a budget counts as taken whole.

    Ids may be null or shared by different texts, so a hash of the text tells documents apart.
    """
    text_key = F.xxhash64(whole())
    mixed = mix_sources(docs.select("doc_id", "source", word_count(whole()).alias("size"), text_key.alias("text_key")))
    key = [F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), F.col("text_key").alias("_text")]
    times = mixed.where("taken > 0").groupBy(*key).agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("_times"))
    same = docs["doc_id"].eqNullSafe(F.col("_doc")) & docs["source"].eqNullSafe(F.col("_source")) & (text_key == F.col("_text"))
    joined = docs.join(times, same)
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns)


def pack_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 4096 ids and the place of every document in them."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [("quality rules", clean_stage), ("near duplicates", deduplicate_stage), ("source mixture", mix_stage), ("packing", pack_stage)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = run_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
