"""Delivered delimited files, parsed with column expressions.

A *files table* has one row per file: ``path`` (relative to the delivery
root), ``content`` (bytes), ``length`` and ``modified_at`` -- the shape of
Spark's ``binaryFile`` source, so a folder of files (:func:`read_file_tree`)
and a table of stored files are handled alike.  Each file is split into lines
and fields inside Spark: the header travels with its file's lines (no join),
and lines are exploded across the cluster, so only metadata such as distinct
header layouts ever reaches the driver.

Files are grouped into *families* (registry, ratings, complaints) by their
path; each family has a delimiter and a charset.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PathTest = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Family:
    """A family of delivered files: name, delimiter, charset and the path test
    (given the full path and the file name) that selects its files."""

    name: str
    delimiter: str
    charset: str
    matches: PathTest


def read_file_tree(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List and load every file under ``root`` at any depth as a files table.
    Paths are made relative to ``root``.

    Spark's file sources skip zero-length files, so those (an empty delivery
    still counts as a delivered file) are listed separately from the file
    system's metadata and added with empty content.
    """
    r = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        r = r.option("pathGlobFilter", glob)
    df = r.load(root)
    prefix = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), "^(file:)?/*" + _regex_quote(prefix.lstrip("/")), "")
    loaded = df.select(
        rel.alias("path"),
        "content",
        F.col("length").cast("bigint"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )
    empty = [(p, m) for p, m in zero_length_files(spark, root) if glob is None or fnmatch.fnmatch(p.rsplit("/", 1)[-1], glob)]
    if not empty:
        return loaded
    extra = spark.createDataFrame(empty, "path string, modified_ms long").select(
        "path",
        F.lit(b"").cast("binary").alias("content"),
        F.lit(0).cast("bigint").alias("length"),
        F.timestamp_millis("modified_ms").cast("timestamp_ntz").alias("modified_at"),
    )
    return loaded.unionByName(extra)


def zero_length_files(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """Relative paths and modification times (ms) of empty files under
    ``root``, from the file system's listing (metadata only)."""
    jvm = spark.sparkContext._gateway.jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = fs.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    it = fs.listFiles(path, True)
    out = []
    while it.hasNext():
        st = it.next()
        if st.getLen() == 0:
            full = st.getPath().toUri().getPath()
            name = full.rsplit("/", 1)[-1]
            if name.startswith(".") or name.startswith("_"):
                continue
            out.append((full[len(base):] if full.startswith(base) else full, int(st.getModificationTime())))
    return out


def _regex_quote(s: str) -> str:
    return "\\Q" + s + "\\E"


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def delimited_only(files: DataFrame) -> DataFrame:
    """Keep files whose path ends ``.csv`` or ``.tsv`` (lower case, as
    written); empty files included."""
    p = F.col("path")
    return files.filter(p.endswith(".csv") | p.endswith(".tsv"))


def assign_family(files: DataFrame, families: Sequence[Family], keep_unmatched: bool = False) -> DataFrame:
    """Add ``family``, ``delimiter`` and ``charset`` columns; the first family
    whose test matches wins.  Files no family claims are dropped unless
    ``keep_unmatched``."""
    p, name = F.col("path"), file_name(F.col("path"))
    fam = delim = cs = None
    for f in families:
        cond = f.matches(p, name)
        fam = (F.when(cond, F.lit(f.name)) if fam is None else fam.when(cond, F.lit(f.name)))
        delim = (F.when(cond, F.lit(f.delimiter)) if delim is None else delim.when(cond, F.lit(f.delimiter)))
        cs = (F.when(cond, F.lit(f.charset)) if cs is None else cs.when(cond, F.lit(f.charset)))
    out = files.withColumns({"family": fam, "delimiter": delim, "charset": cs})
    return out if keep_unmatched else out.filter(F.col("family").isNotNull())


def decode_content(content: Column, charset: Column, charsets: Sequence[str]) -> Column:
    """Bytes to text in the file's charset.  UTF-8 is read leniently (invalid
    bytes become replacement characters) so a mislabelled file never fails a
    job; single-byte charsets decode every byte."""
    out = None
    for cs in dict.fromkeys(charsets):
        if cs.upper().replace("_", "-") in ("UTF-8", "UTF8"):
            expr = content.cast("string")
        else:
            expr = F.decode(content, cs)
        out = F.when(charset == cs, expr) if out is None else out.when(charset == cs, expr)
    return out


def split_lines(text: Column) -> Column:
    """Lines of a text; CRLF and LF both end a line."""
    return F.transform(F.split(text, "\n", -1), lambda x: F.regexp_replace(x, "\r$", ""))


def _split_regex(delimiter: str) -> str:
    # A delimiter splits only outside double quotes: an even number of quotes
    # must follow it up to the end of the line.
    return "\\Q" + delimiter + "\\E" + '(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_fields(line: Column, delimiter: Column, delimiters: Sequence[str]) -> Column:
    """Raw fields of a line: the delimiter splits outside double quotes only;
    a trailing delimiter adds one empty field."""
    out = None
    for d in dict.fromkeys(delimiters):
        plain = F.split(line, "\\Q" + d + "\\E", -1)
        quoted_aware = F.split(line, _split_regex(d), -1)
        expr = F.when(line.contains('"'), quoted_aware).otherwise(plain)
        out = F.when(delimiter == d, expr) if out is None else out.when(delimiter == d, expr)
    return out


def field_values(fields: Column) -> Column:
    """Field texts: surrounding quotes removed and doubled quotes undone; an
    unquoted empty field is null, a quoted empty one is the empty string."""
    return F.transform(fields, _unquote)


def _unquote(x: Column) -> Column:
    inner = F.regexp_replace(F.substring(x, 2, 2**30), '"$', "")
    inner = F.regexp_replace(inner, '""', '"')
    quoted = (F.length(x) >= 2) & x.startswith('"') & x.endswith('"')
    return F.when(quoted, inner).when(x == "", F.lit(None).cast("string")).otherwise(x)


def parsed_files(files: DataFrame, families: Sequence[Family]) -> DataFrame:
    """One row per family file with its decoded header and data lines.

    Columns: path, family, delimiter, length, modified_at, header (null for an
    empty file), header_fields (raw fields), lines (non-empty data lines).
    """
    fam = assign_family(delimited_only(files), families)
    text = decode_content(F.col("content"), F.col("charset"), [f.charset for f in families])
    lines = split_lines(text)
    with_lines = fam.select(
        "path", "family", "delimiter", "length", "modified_at", F.when(F.col("length") > 0, lines).alias("all_lines")
    )
    header = F.get(F.col("all_lines"), 0)
    delims = [f.delimiter for f in families]
    return with_lines.select(
        "path",
        "family",
        "delimiter",
        "length",
        "modified_at",
        header.alias("header"),
        F.when(header.isNotNull(), split_fields(header, F.col("delimiter"), delims)).alias("header_fields"),
        F.filter(
            F.coalesce(F.slice(F.col("all_lines"), 2, F.size("all_lines")), F.array().cast("array<string>")), lambda x: x != ""
        ).alias("lines"),
    )


def data_lines(
    parsed: DataFrame,
    families: Sequence[Family],
    carry: Sequence[str] = ("header_fields",),
    spread: bool = True,
) -> DataFrame:
    """One row per non-empty data line: path, family, line number (1 = first
    line after the header), the ``carry`` columns of its file (per-file
    values such as header arrays, computed once per file) and raw fields.

    With ``spread``, exploded lines are redistributed round-robin before the
    per-line parsing, so a single very large file is parsed by many tasks.
    """
    delims = [f.delimiter for f in families]
    exploded = parsed.select(
        "path", "family", "delimiter", *carry, F.posexplode("lines").alias("line_no", "line")
    )
    if spread:
        exploded = exploded.repartition(int(parsed.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return exploded.select(
        "path",
        "family",
        (F.col("line_no") + 1).alias("line_no"),
        *carry,
        split_fields(F.col("line"), F.col("delimiter"), delims).alias("fields"),
    )


def file_line_stats(parsed: DataFrame, families: Sequence[Family]) -> DataFrame:
    """Per file: header, header field count, data lines and lines whose field
    count differs from the header's.  Lines are counted after spreading, then
    summed per file (one partial row per task and file)."""
    per_file = parsed.select(
        "path",
        "family",
        "header",
        "modified_at",
        F.when(F.col("header").isNull(), F.lit(0)).otherwise(F.size("header_fields")).cast("int").alias("fields"),
    )
    counted = (
        data_lines(parsed, families, carry=("header_fields",))
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("data_lines"),
            F.count(F.when(F.size("fields") != F.size("header_fields"), 1)).alias("bad_lines"),
        )
    )
    return per_file.join(counted, "path", "left").select(
        "path",
        "family",
        "header",
        "fields",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        "modified_at",
    )
