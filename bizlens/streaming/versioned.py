"""A small versioned Parquet table with an append-only commit log.

Each merge writes the whole new state to ``v=<version>`` and only then
records ``version`` in ``_commits``. Readers see the highest committed
version; a merge interrupted before its commit is simply redone (its
folder is overwritten), and a version that is already committed is never
applied twice. This gives exactly-once upserts from ``foreachBatch`` (the
batch id is the version) and from month-by-month batch merges, using only
the DataFrame reader and writer.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._versions: list[int] | None = None

    def committed(self) -> list[int]:
        """Committed versions; read from the log once, then kept current by this (single) writer."""
        if self._versions is None:
            try:
                rows = self.spark.read.schema("version long").json(f"{self.path}/_commits").collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._versions = sorted({int(r["version"]) for r in rows})
        return list(self._versions)

    def latest(self) -> DataFrame:
        versions = self.committed()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={versions[-1]}")

    def commit(self, df: DataFrame, version: int) -> bool:
        """Write ``df`` as ``version`` unless already committed; returns whether it was written."""
        if version in self.committed():
            return False
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        self.spark.createDataFrame([(version,)], "version long").coalesce(1).write.mode("append").json(f"{self.path}/_commits")
        self._versions = sorted(set(self.committed()) | {version})
        return True


class PartedTable:
    """A table kept in parts, such as months, so that a merge rewrites only the part it touches.

    The log holds a line for each merged part: its newest version and the digest of the
    rows merged. A part counts as merged once its line is written.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.parts: dict[str, tuple[int, int]] = {}
        log = VersionedTable(spark, path, schema)
        if log.committed():
            rows = spark.read.schema(self.LOG).json(f"{self.path}/_commits").orderBy("version").collect()
            self.parts = {r["part"]: (r["version"], r["digest"]) for r in rows}

    LOG = "part string, version long, digest long"

    def read(self, *parts: str) -> DataFrame:
        """The newest rows of the named parts, or of all."""
        paths = [f"{self.path}/v={version}" for part, (version, _) in self.parts.items() if not parts or part in parts]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def commit(self, part: str, df: DataFrame, digest: int) -> None:
        version = max((v for v, _ in self.parts.values()), default=0) + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        line = [F.lit(part).alias("part"), F.lit(version).alias("version"), F.lit(digest).alias("digest")]
        self.spark.range(1, numPartitions=1).select(*line).write.mode("append").json(f"{self.path}/_commits")
        self.parts[part] = (version, digest)
