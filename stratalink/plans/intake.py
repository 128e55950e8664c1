"""Raw layer: delivered files to all-string tables, plus file-level checks.

The delivered files are read as a files table (see
:mod:`stratalink.sources.files`).  Each family is stacked by column name:
every file's header is made safe inside Spark, the distinct header layouts
(a handful of short string lists) are the only data the driver sees, and each
data line is projected onto the family's union of names by position lookup.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.functions.columns import quoted
from stratalink.functions.headers import is_dropped_name, safe_header
from stratalink.plans.presets import RATINGS_MAIN_HEADER, RAW_FAMILIES, RAW_TABLES
from stratalink.sinks.lake import Lake, materialize, write_table
from stratalink.sources.files import (
    Family,
    assign_family,
    data_lines,
    decode_content,
    delimited_only,
    field_values,
    file_line_stats,
    parsed_files,
    split_fields,
    split_lines,
)
from stratalink.sources.tables import read_table


def source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered files, stored as a table of (path, content, length,
    modified_at)."""
    return read_table(spark, tables_dir, "source_files")


def header_names(header_fields: F.Column) -> F.Column:
    """Decoded header names (quotes removed; a blank name is the empty
    string)."""
    return F.transform(field_values(header_fields), lambda x: F.coalesce(x, F.lit("")))


# --- file-level reports ----------------------------------------------------


def manifest(files: DataFrame) -> DataFrame:
    """Delimited files (``.csv``/``.tsv``) with their sizes, empty ones
    included."""
    return delimited_only(files).select("path", F.col("length").cast("bigint"))


def file_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest(source_files(spark, tables_dir))


FILE_MANIFEST_SQL = """
SELECT path, length FROM source_files WHERE path LIKE '%.csv' OR path LIKE '%.tsv'
"""


def header_inventory(files: DataFrame, families: Sequence[Family] = RAW_FAMILIES) -> DataFrame:
    """Each family file's header line, field count and data lines."""
    stats = file_line_stats(parsed_files(files, families), families)
    return stats.select("path", "family", "header", "fields", "data_lines")


def header_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_inventory(source_files(spark, tables_dir))


def quarantine_report(files: DataFrame, families: Sequence[Family] = RAW_FAMILIES) -> DataFrame:
    """Per family file: lines whose field count differs from the header's;
    such files are quarantined, the others loaded."""
    stats = file_line_stats(parsed_files(files, families), families)
    bad = F.col("bad_lines") > 0
    return stats.select(
        "path",
        "family",
        "bad_lines",
        F.when(bad, F.lit("quarantined")).otherwise(F.lit("loaded")).alias("status"),
        F.when(bad, F.lit(0).cast("bigint")).otherwise(F.col("data_lines")).alias("rows"),
    )


def load_with_quarantine(
    spark: SparkSession, files: DataFrame, lake: Lake, families: Sequence[Family] = RAW_FAMILIES
) -> DataFrame:
    """Write quarantined paths and bad line counts to a side table, load the
    other files into the raw tables, and return the per-file report."""
    report = materialize(quarantine_report(files, families), "quarantine-report")
    bad = report.filter(F.col("status") == "quarantined").select("path", "family", "bad_lines")
    write_table(spark, bad, lake, lake.raw_db, "quarantined_files")
    good = files.join(bad.select("path"), "path", "left_anti")
    load_raw_layer(spark, good, lake, families)
    return report


def bad_file_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_with_quarantine(spark, source_files(spark, tables_dir), Lake.scratch(spark, "quarantine"))


def safe_headers(files: DataFrame, families: Sequence[Family] = RAW_FAMILIES) -> DataFrame:
    """One row per header field of each non-empty family file: the decoded
    name, its safe unique column name, and whether the raw layer drops it."""
    parsed = parsed_files(files, families).filter(F.col("header").isNotNull())
    named = parsed.select("path", header_names(F.col("header_fields")).alias("names"))
    named = named.withColumn("safe", safe_header("names"))
    return named.select(
        "path",
        F.posexplode(F.arrays_zip("names", "safe")).alias("position", "z"),
    ).select(
        "path",
        F.col("position").cast("int"),
        F.col("z.names").alias("original"),
        F.col("z.safe").alias("safe"),
        is_dropped_name(F.col("z.safe")).alias("dropped"),
    )


def sanitize_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return safe_headers(source_files(spark, tables_dir))


def extension_scan(files: DataFrame) -> DataFrame:
    """Delimiter chosen by extension alone (tab for ``.tsv``, else comma);
    fields of the first line, data lines and lines with another field count.
    Text is read as UTF-8, leniently."""
    f = delimited_only(files)
    delim = F.when(F.col("path").endswith(".tsv"), F.lit("\t")).otherwise(F.lit(","))
    lines = F.when(F.col("length") > 0, split_lines(decode_content(F.col("content"), F.lit("UTF-8"), ["UTF-8"])))
    step = f.select("path", delim.alias("delimiter"), lines.alias("all_lines"))
    first = F.get(F.col("all_lines"), 0)
    rest = F.filter(F.coalesce(F.slice("all_lines", 2, F.size("all_lines")), F.array().cast("array<string>")), lambda x: x != "")
    step = step.select("path", "delimiter", first.alias("first"), rest.alias("rest"))
    n_first = F.size(split_fields(F.col("first"), F.col("delimiter"), ["\t", ","]))
    return step.select(
        "path",
        "delimiter",
        F.when(F.col("first").isNull(), F.lit(0)).otherwise(n_first).cast("int").alias("fields"),
        F.size("rest").cast("bigint").alias("rows"),
        F.size(
            F.filter("rest", lambda x: F.size(split_fields(x, F.col("delimiter"), ["\t", ","])) != n_first)
        ).cast("bigint").alias("mismatched"),
    )


def extension_dialect_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extension_scan(source_files(spark, tables_dir))


# --- stacking a family by column name ---------------------------------------


def _family_layouts(parsed: DataFrame) -> list[list[str]]:
    """Distinct safe header layouts of the parsed files, in first-seen path
    order.  Metadata only: one short list per distinct layout."""
    layouts = (
        parsed.filter(F.col("header").isNotNull())
        .select("path", safe_header(header_names(F.col("header_fields"))).alias("safe"))
        .groupBy("safe")
        .agg(F.min("path").alias("first_path"))
        .orderBy("first_path")
        .collect()
    )
    return [list(r["safe"]) for r in layouts]


def union_names(layouts: list[list[str]], drop_unnamed: bool = True) -> list[str]:
    """Union of column names across layouts, ignoring case, first spelling
    kept, in first-seen order."""
    seen: dict[str, str] = {}
    for layout in layouts:
        for n in layout:
            seen.setdefault(n.lower(), n)
    names = list(seen.values())
    if drop_unnamed:
        names = [n for n in names if not n.lower().startswith("unnamed")]
    return names


def stack_family(
    parsed: DataFrame, families: Sequence[Family], drop_unnamed: bool = True, carry_source: bool = False
) -> tuple[DataFrame, list[str]]:
    """All data lines of the parsed files as one all-string table stacked by
    column name (case ignored): a column a file lacks is null there.  With
    ``carry_source`` a ``_source_file`` column records each row's file."""
    names = union_names(_family_layouts(parsed), drop_unnamed)
    per_file = parsed.withColumn("lsafe", F.transform(safe_header(header_names(F.col("header_fields"))), F.lower))
    rows = data_lines(per_file, families, carry=("lsafe",)).select(
        "path", "lsafe", field_values(F.col("fields")).alias("vals")
    )
    cols = [F.get(F.col("vals"), F.array_position(F.col("lsafe"), n.lower()).cast("int") - 1).alias(n) for n in names]
    if carry_source:
        cols.append(F.col("path").alias("_source_file"))
    return rows.select(*cols), names


def positional_stack(
    files: DataFrame,
    family: str = "empregados",
    layout: Sequence[str] = RATINGS_MAIN_HEADER,
    families: Sequence[Family] = RAW_FAMILIES,
) -> DataFrame:
    """Stack a family's files by column position under one declared header
    layout: field i of any line goes to column i whatever the file's own
    header says; missing trailing fields are null."""
    spark = files.sparkSession
    names = spark.range(1).select(safe_header(F.array(*[F.lit(n) for n in layout])).alias("s")).first()["s"]
    parsed = parsed_files(files, families).filter(F.col("family") == family)
    vals = field_values(F.col("fields"))
    return data_lines(parsed, families).select(*[F.get(vals, i).alias(n) for i, n in enumerate(names)])


def positional_union_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positional_stack(source_files(spark, tables_dir))


def infer_types(df: DataFrame, keep_all: bool = False) -> DataFrame:
    """Per column: ``int`` if every non-empty value is an integer within 32
    bits, ``bigint`` if integers exceed that, ``double`` if every non-empty
    value is an integer or a number with one point, else ``string``.  With
    ``keep_all``, integers beyond 64 bits make a ``double``, so that a cast loses
    no value.  One aggregation pass computes the counts for every column."""
    aggs = []
    for c in df.columns:
        v = F.col(f"`{c}`")
        non_empty = v.isNotNull() & (v != "")
        is_int = v.rlike(r"^[+-]?[0-9]+\z")
        fits = is_int & v.try_cast("long").between(-(2**31), 2**31 - 1) & (F.length(F.regexp_replace(v, "^[+-]?0*", "")) <= 10)
        is_num = v.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z")
        aggs += [
            F.count(F.when(non_empty, 1)).alias(f"{c}#n"),
            F.count(F.when(non_empty & is_int, 1)).alias(f"{c}#i"),
            F.count(F.when(non_empty & fits, 1)).alias(f"{c}#f"),
            F.count(F.when(non_empty & is_int & v.try_cast("long").isNotNull(), 1)).alias(f"{c}#l"),
            F.count(F.when(non_empty & is_num, 1)).alias(f"{c}#d"),
        ]
    if not aggs:
        return df.sparkSession.createDataFrame([], "column string, type string")
    wide = df.agg(*aggs)
    rows = []
    for c in df.columns:
        n, i, f, d = (F.col(f"`{c}#{s}`") for s in ("n", "l" if keep_all else "i", "f", "d"))
        t = (
            F.when(n == 0, F.lit("string"))
            .when(f == n, F.lit("int"))
            .when(i == n, F.lit("bigint"))
            .when(d == n, F.lit("double"))
            .otherwise(F.lit("string"))
        )
        rows.append(F.struct(F.lit(c).alias("column"), t.alias("type")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def with_inferred_types(df: DataFrame) -> DataFrame:
    """An all-string table with every column cast to the type that all its values
    allow (:func:`infer_types`); empty values of number columns become null.
    Only the list of types, one per column, reaches the driver."""
    types = {r["column"]: r["type"] for r in infer_types(df, keep_all=True).collect()}
    return df.select(*[quoted(c) if types[c] == "string" else quoted(c).try_cast(types[c]).alias(c) for c in df.columns])


def stacked_family(files: DataFrame, family: str, families: Sequence[Family] = RAW_FAMILIES) -> DataFrame:
    """One family's delivered files as an all-string table stacked by column name."""
    parsed = parsed_files(files, families).filter(F.col("family") == family)
    return stack_family(parsed, families)[0]


def typed_raw_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type of every column of the complaint files."""
    return infer_types(stacked_family(source_files(spark, tables_dir), "reclamacoes"))


def typed_complaint_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the complaint files under their inferred types.  The stacked
    lines are written once, so that files are not parsed again for the second pass."""
    return with_inferred_types(materialize(stacked_family(source_files(spark, tables_dir), "reclamacoes"), "complaint-lines"))


def describe_typed(table: DataFrame) -> DataFrame:
    """One row per column: its name in lower case, type, the table's rows, non-null values and,
    for numbers, their sum."""
    kinds = dict(table.dtypes)
    total = lambda c: F.lit(None).cast("double") if kinds[c] == "string" else F.sum(quoted(c).cast("double"))
    figures = table.agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.struct(F.count(quoted(c)).alias("filled"), total(c).alias("total")) for c in table.columns]).alias("of"))
    names = F.array(*[F.struct(F.lit(c.lower()).alias("column"), F.lit(kinds[c]).alias("type")) for c in table.columns])
    found = figures.select("rows", F.explode(F.arrays_zip(names.alias("name"), "of")).alias("z"))
    return found.select("z.name.column", "z.name.type", "rows", "z.of.filled", "z.of.total")


def load_typed_layer(spark: SparkSession, files: DataFrame, lake: Lake, families: Sequence[Family] = RAW_FAMILIES) -> DataFrame:
    """Write one raw table per family present, replacing earlier data, with the column types that
    all of its text allows, and describe the tables written (:func:`describe_typed`)."""
    described = []
    for fam in families:
        parsed = parsed_files(files, families).filter(F.col("family") == fam.name)
        text, names = stack_family(parsed, families)
        if not names:
            continue
        text = materialize(text.select(*[F.nullif(quoted(c), F.lit("")).alias(c) for c in names]), "typed-lines")
        name = write_table(spark, with_inferred_types(text), lake, lake.raw_db, f"typed_{fam.name}")
        described.append(describe_typed(spark.table(name)).select(F.lit(fam.name).alias("family"), "*"))
    if not described:
        return spark.createDataFrame([], "family string, column string, type string, rows bigint, filled bigint, total double")
    return reduce(DataFrame.unionByName, described)


def typed_raw_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_typed_layer(spark, source_files(spark, tables_dir), Lake.scratch(spark, "typed"))


# --- raw layer ---------------------------------------------------------------


def stage_lines(parsed: DataFrame, families: Sequence[Family], path: str) -> DataFrame:
    """Parse every file once into a staging table under ``path``, partitioned
    by family: one row per file with its safe header (``line_no`` 0) and one
    row per data line with its field values.  Later steps read only the
    columns and family partitions they need, so file contents are decoded and
    split a single time however many tables are built from them."""
    per_file = parsed.filter(F.col("header").isNotNull()).withColumn(
        "safe", safe_header(header_names(F.col("header_fields")))
    )
    with_header_row = per_file.withColumn(
        "lines", F.concat(F.array(F.lit(None).cast("string")), F.col("lines"))
    )
    rows = data_lines(with_header_row, families, carry=("safe",)).select(
        "family",
        "path",
        (F.col("line_no") - 1).alias("line_no"),
        "safe",
        F.when(F.col("line_no") > 1, field_values(F.col("fields"))).alias("vals"),
    )
    rows.write.partitionBy("family").parquet(path)
    return rows.sparkSession.read.parquet(path)


def load_raw_layer(
    spark: SparkSession,
    files: DataFrame,
    lake: Lake,
    families: Sequence[Family] = RAW_FAMILIES,
    tables: dict[str, str] = RAW_TABLES,
) -> DataFrame:
    """Write one all-string raw table per family present (replacing earlier
    data and definition) and return files and rows per family.  A family
    without files, or whose files hold no header, gets no table.

    File contents are parsed once (:func:`stage_lines`); header layouts come
    from the staged header rows (a narrow column read), and each family's
    table is projected from its own staged partition.
    """
    staged = stage_lines(parsed_files(files, families), families, f"{lake.root}/_staging/raw-lines-{uuid.uuid4().hex[:12]}")
    for fam in families:
        part = staged.filter(F.col("family") == fam.name)
        layouts = (
            part.filter(F.col("line_no") == 0)
            .groupBy("safe")
            .agg(F.min("path").alias("first_path"))
            .orderBy("first_path")
            .collect()
        )
        names = union_names([list(r["safe"]) for r in layouts])
        if not names:
            continue
        lsafe = F.transform(F.col("safe"), F.lower)
        cols = [F.get(F.col("vals"), F.array_position(lsafe, n.lower()).cast("int") - 1).alias(n) for n in names]
        write_table(spark, part.filter(F.col("line_no") > 0).select(*cols), lake, lake.raw_db, tables[fam.name])
    family_files = assign_family(delimited_only(files.select("path")), families).groupBy("family").agg(
        F.count(F.lit(1)).alias("files")
    )
    family_rows = staged.filter(F.col("line_no") > 0).groupBy("family").agg(F.count(F.lit(1)).alias("rows"))
    return family_files.join(family_rows, "family", "left").select(
        "family", "files", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def raw_layer_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_raw_layer(spark, source_files(spark, tables_dir), Lake.scratch(spark, "raw"))
