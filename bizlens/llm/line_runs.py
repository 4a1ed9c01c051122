"""Removing lines that many documents share, with levelled sorted runs of line hashes.

Documents are taken in batches, the largest ids first. The lines of a batch are reduced
to one entry per line: its hash, how many documents hold it and the largest id among
them. A line that a run already knows as shared needs no further entry, so the batch is
merge-anti-joined with the runs, and what remains becomes a new sorted run. When a level
holds ``fanout`` runs they are merged into one run of the next level. At the end all
runs are merged, and every document loses the shared lines that a later one keeps.

Runs are bucketed by hash: joining a batch moves the batch, never the runs.

Lines are compared by their 128-bit hash. A null or empty text is one empty line. Every
row counts as a document, repeated rows too. Rows without an id count, but lose a shared
line only if a document with an id holds it. Texts may be of any length, as the work on
one is linear in its lines. Input columns with the names of results are replaced; an
empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.exprs import BLANK_CHARS, ascii_lower, let, read_table, whole
from bizlens.session import run_path


def long_lines(text: Column, min_chars: int) -> Column:
    """The lines of ``min_chars`` characters or more, blanks at their ends not counted: line, place, first.

    ``line`` is a hash in which A-Z and a-z are the same, ``first`` marks one of equal lines.
    """
    placed = F.transform(F.split(text, "\n"), lambda line, i: F.struct(F.btrim(line, F.lit(BLANK_CHARS)).alias("key"), i.alias("place")))
    hashed = F.transform(
        F.filter(placed, lambda x: F.length(x["key"]) >= min_chars),
        lambda x: F.struct(F.unhex(F.md5(ascii_lower(x["key"]).cast("binary"))).alias("line"), x["place"].alias("place")),
    )
    return let(
        F.sort_array(hashed),
        lambda s: F.transform(s, lambda x, i: F.struct(x["line"].alias("line"), x["place"].alias("place"), ((i == 0) | (x["line"] != F.get(s, i - 1)["line"])).alias("first"))),
    )


class LineRuns:
    """Sorted runs of (line, n_docs, last_doc) in levels; ``fanout`` runs of a level become one of the next."""

    def __init__(self, spark: SparkSession, min_docs: int = 5, fanout: int = 3):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.path = run_path(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (line, first, doc_id). No later batch may hold a larger id."""
        fresh = lines.groupBy("line").agg(F.count_if("first").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        for run in self._runs():
            known = self.spark.table(run).where((F.col("n_docs") >= self.min_docs) & F.col("last_doc").isNotNull())
            fresh = fresh.join(known.select("line").hint("merge"), "line", "left_anti")
        self._put(fresh, 0)

    def shared_lines(self) -> DataFrame:
        """All lines that ``min_docs`` documents hold, with the largest id among them."""
        return self._merged(self._runs()).where(F.col("n_docs") >= self.min_docs).select("line", "last_doc")

    def forget(self) -> None:
        """Take the runs out of the session's catalogue; their files stay."""
        for run in self._runs():
            self.spark.sql(f"DROP TABLE {run}")
        self.levels = []

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _put(self, entries: DataFrame, level: int) -> None:
        """Store sorted entries as a run, and merge its level if that is full."""
        run = f"line_run_{uuid.uuid4().hex}"
        entries.write.bucketBy(self.buckets, "line").sortBy("line").option("path", f"{self.path}/{run}").saveAsTable(run)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(self._merged(full), level + 1)
            for old in full:
                self.spark.sql(f"DROP TABLE {old}")

    def _merged(self, runs: list[str]) -> DataFrame:
        entries = self.spark.read.schema("line binary, n_docs long, last_doc long").parquet(*[f"{self.path}/{run}" for run in runs])
        return entries.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


def drop_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 6) -> DataFrame:
    """Remove every long line that ``min_docs`` documents hold, except in the one with the largest id.

    ``docs`` needs doc_id and text. Its text becomes the lines that stay; n_lines counts
    the lines before, n_dropped those removed.
    """
    spark = docs.sparkSession
    runs = LineRuns(spark, min_docs)
    body = whole()
    shares = [i / batches for i in range(1, batches + 1)]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] or []))[:-1]
    batch = sum((F.coalesce(F.col("doc_id") <= cut, F.lit(True)).cast("int") for cut in cuts), F.lit(0))
    lines = docs.select("doc_id", F.xxhash64(body).alias("text_key"), batch.alias("batch"), F.inline(long_lines(body, min_chars)))
    lines.write.partitionBy("batch").parquet(f"{runs.path}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{runs.path}/lines")
    for number in range(len(cuts) + 1):
        runs.add(lines.where(F.col("batch") == number))
    runs.shared_lines().write.parquet(f"{runs.path}/shared")
    runs.forget()
    shared = spark.read.parquet(f"{runs.path}/shared")

    kept_later = F.coalesce(F.col("doc_id") < F.col("last_doc"), F.col("last_doc").isNotNull())
    gone = lines.join(shared, "line").where(kept_later).groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("place")).alias("gone"))
    gone.write.parquet(f"{runs.path}/gone")
    gone = spark.read.parquet(f"{runs.path}/gone").select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text"), F.col("gone").alias("_gone"))
    joined = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64(body) == F.col("_text")), "left")

    def between(parts: Column) -> Column:
        """The lines between those removed, one stretch after the other."""
        ends = F.concat("_gone", F.array(F.size(parts)))
        stretch = F.transform(ends, lambda end, i: let(F.when(i > 0, F.get(F.col("_gone"), i - 1) + 1).otherwise(0), lambda at: F.slice(parts, at + 1, end - at)))
        return F.array_join(F.flatten(stretch), "\n")

    split = F.split(body, "\n")
    new = {
        "n_lines": F.size(split).cast("long"),
        "n_dropped": F.coalesce(F.size("_gone"), F.lit(0)).cast("long"),
        "text": F.when(F.col("_gone").isNull(), body).otherwise(let(split, between)),
    }
    return joined.withColumns(new).drop("_doc", "_text", "_gone")


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lines before, those removed, and a digest of the text that stays."""
    cleaned = drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
