"""Splittable reads of delimited files with Spark's CSV source.

The files table (:mod:`stratalink.sources.files`) holds a file in one value,
which suits the many-small-files deliveries this project receives.  For very
large files this module reads straight from storage with ``spark.read.csv``,
which splits files across tasks:

* :func:`list_files` lists a folder at any depth without reading contents and
  keeps paths matching patterns on the path relative to the root.
* :func:`file_headers` takes each file's first line.
* :func:`read_family` runs one CSV scan per distinct header layout (never one
  per file), renames columns to safe unique names and stacks the layouts by
  name.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.functions.headers import blank_to_position, safe_header

SOURCE_FILE = "_source_file"


def list_files(spark: SparkSession, root: str, patterns: Sequence[str] | None = None) -> DataFrame:
    """Files under ``root`` at any depth as (path, relative_path, length,
    modified_at); contents are not read.  ``patterns`` are shell-style globs
    matched against the relative path (``*`` also crosses folders)."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    prefix = root.rstrip("/").lstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), "^(file:)?/*\\Q" + prefix + "\\E", "")
    out = df.select("path", rel.alias("relative_path"), "length", F.col("modificationTime").alias("modified_at"))
    if patterns:
        cond = None
        for p in patterns:
            c = F.col("relative_path").rlike(fnmatch.translate(p))
            cond = c if cond is None else cond | c
        out = out.filter(cond)
    return out


def file_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """First line of each non-empty file: (path, header).  Only rows of each
    file's first split are considered; the first of them by scan order is the
    header."""
    lines = spark.read.text(list(paths)).select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    )
    return (
        lines.filter(F.col("block") == 0)
        .groupBy("path")
        .agg(F.min_by("value", "pos").alias("header"))
        .select("path", F.regexp_replace("header", "\r$", "").alias("header"))
    )


def read_delimited(
    spark: SparkSession, paths: Sequence[str], sep: str, encoding: str = "UTF-8", header: bool = True
) -> DataFrame:
    """All-string read of files sharing one header layout.  Values are kept as
    written (no trimming, no type inference); an empty field is null; short
    lines are padded with nulls.  Each row records its file."""
    df = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
        .csv(list(paths))
    )
    return df.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE))


def safe_names(spark: SparkSession, names: Sequence[str]) -> list[str]:
    """Safe unique names for a header (blank names by position)."""
    arr = F.array(*[F.lit(n if n is not None else "") for n in names])
    return spark.range(1).select(safe_header(blank_to_position(arr)).alias("s")).first()["s"]


def read_family(
    spark: SparkSession,
    paths: Sequence[str],
    sep: str,
    encoding: str = "UTF-8",
    drop_unnamed: bool = True,
) -> DataFrame:
    """Stack files of one family by column name: one CSV scan per distinct
    header layout, columns renamed to safe unique names, layouts unioned by
    name ignoring case (first spelling kept), gaps null."""
    if not paths:
        return spark.createDataFrame([], f"{SOURCE_FILE} string")
    layouts = file_headers(spark, paths).groupBy("header").agg(F.collect_list("path").alias("paths")).collect()
    parts = []
    for row in sorted(layouts, key=lambda r: min(r["paths"])):
        df = read_delimited(spark, row["paths"], sep, encoding)
        data_cols = [c for c in df.columns if c != SOURCE_FILE]
        names = safe_names(spark, data_cols)
        renamed = df.toDF(*names, SOURCE_FILE)
        keep = [n for n in names if not (drop_unnamed and n.lower().startswith("unnamed"))]
        parts.append(renamed.select(*[F.col(f"`{n}`") for n in keep], SOURCE_FILE))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
