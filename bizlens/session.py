"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured like the cluster profile (UTC, AQE, no UI)."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("bizlens")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is the only place every executor can
    reach). In local mode an unset value is replaced by a fresh folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="bizlens-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. for saved models and sink tables."""
    return "/".join([shared_dir(spark), "bizlens", *parts])


def result_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job over ``data_dir`` keeps its table ``name``; the next run of the job replaces it."""
    return work_path(spark, "tables", hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16], name)


def store(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a result table, replacing an earlier one, and read it back."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def run_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared folder for one run of a job."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def local_fs(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with ``os``."""
    return path[5:] if path.startswith("file:") else path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``bizlens`` importable by the Python workers that run its pandas functions.

    Checked once per application with a one-task job. If the workers cannot
    import the package and the shared folder is on a local file system
    (local mode), the package is zipped there and added with ``addPyFile``;
    on a cluster it must be installed or passed with ``--py-files``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return

    def can_import(_unused):
        import importlib.util

        return importlib.util.find_spec("bizlens") is not None

    if not sc.parallelize([0], 1).map(can_import).first():
        import io
        import zipfile

        import bizlens

        folder = work_path(spark, "pyfiles")
        local = local_fs(folder)
        if "://" in local:
            raise RuntimeError("install bizlens on the executors or pass it with --py-files")
        os.makedirs(local, exist_ok=True)
        root = os.path.dirname(os.path.abspath(bizlens.__file__))
        target = os.path.join(local, f"bizlens-{uuid.uuid4().hex[:8]}.zip")
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _, files in os.walk(root):
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(base, f)
                        zf.write(full, os.path.relpath(full, os.path.dirname(root)))
        with open(target, "wb") as fh:
            fh.write(buf.getvalue())
        sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
