"""Text-file sources and sinks: declared-schema CSV, dialects, ragged logs, folders and archives.

The readers keep Spark's scan (splittable, column-pruned where the format
allows) and declare schemas instead of inferring them, so types never
depend on which rows were sampled.
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ",", null_value: str = "NA",
             date_format: str = "yyyy-MM-dd", skip_lines: int = 0, decimal_comma: bool = False) -> DataFrame:
    """CSV with a header under a declared schema; optional separator, NA token, skipped lines, decimal comma.

    With ``decimal_comma`` numeric columns are read as text, the comma is
    turned into a point and the text is cast with ``try_cast`` (bad text
    becomes null instead of failing the job). ``skip_lines`` are left out at
    the top of every file, before its header.
    """
    if skip_lines or decimal_comma:
        fields = [f.strip().split(" ", 1) for f in schema.split(",")]
        string_schema = ", ".join(f"{n} STRING" for n, _ in fields)
        options = {"sep": sep, "nullValue": null_value}
        if skip_lines:
            lines = _without_top_lines(spark.read.text(path), skip_lines + 1)
            parsed = lines.select(F.from_csv("value", string_schema, options).alias("r")).select("r.*")
        else:
            parsed = spark.read.options(header=True, **options).schema(string_schema).csv(path)
        out = []
        for name, typ in fields:
            col = F.col(name)
            if decimal_comma and (typ.upper() in ("DOUBLE", "FLOAT") or typ.upper().startswith("DECIMAL")):
                col = F.translate(col, ",", ".")
            if typ.upper() == "DATE":
                out.append(F.try_to_date(col, date_format).alias(name))
            else:
                out.append((col if typ.upper() == "STRING" else col.try_cast(typ)).alias(name))
        return parsed.select(*out)
    return (
        spark.read.option("header", True).option("sep", sep).option("nullValue", null_value)
        .option("dateFormat", date_format).schema(schema).csv(path)
    )


def _without_top_lines(text: DataFrame, count: int) -> DataFrame:
    """The non-blank lines of text files without the first ``count`` lines of each.

    Lines of one file block are numbered without gaps, so the first number of
    each file (one row per file) tells which lines to leave out.
    """
    numbered = text.select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
    )
    tops = numbered.where(F.col("_block") == 0).groupBy("_file").agg(F.min("_line").alias("_first"))
    below = (F.col("_block") > 0) | (F.col("_line") >= F.col("_first") + count)
    return numbered.join(tops, "_file").where(below & (F.trim("value") != "")).select("value")


def read_ragged_log(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Ragged delimited lines: short rows are padded with nulls and bad rows kept in ``_corrupt_record``."""
    return (
        spark.read.option("header", True).option("sep", sep).option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record").schema(schema + ", _corrupt_record STRING").csv(path)
    )


def read_folder(spark: SparkSession, pattern: str, schema: str, fmt: str = "csv") -> DataFrame:
    """Every file matching ``pattern`` unioned, each row tagged with its source file name."""
    reader = spark.read.schema(schema)
    df = reader.option("header", True).csv(pattern) if fmt == "csv" else reader.format(fmt).load(pattern)
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def read_zipped_csv(spark: SparkSession, pattern: str, member_suffix: str, schema: str) -> DataFrame:
    """CSV members of many zip archives: archives are read as binary files and expanded per task."""
    names = [f.strip().split(" ", 1)[0] for f in schema.split(",")]

    def expand(batches):
        for pdf in batches:
            frames = []
            for blob in pdf["content"]:
                with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                    for m in zf.namelist():
                        if m.endswith(member_suffix):
                            frames.append(pd.read_csv(zf.open(m), dtype=str, keep_default_na=False, na_values=["NA", ""]))
            if frames:
                out = pd.concat(frames, ignore_index=True)
                yield out[names].astype(object).where(out[names].notna(), None)

    text_schema = ", ".join(f"{n} string" for n in names)
    raw = spark.read.format("binaryFile").load(pattern).select("content").mapInPandas(expand, text_schema)
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    return raw.select(*[F.expr(f"try_cast({n} AS {t})").alias(n) if t.upper() != "STRING" else F.col(n) for n, t in fields])


def write_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> None:
    """CSV export with a header (one file when ``single_file``, for small result tables)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)
