"""Landing delimited files whose charset and delimiter nobody declared.

New sources arrive before anyone has described them.  Each file's own content decides how it
is read; its name and folder don't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.functions.headers import safe_header
from stratalink.plans.intake import header_names, source_files
from stratalink.sources.files import decode_content, delimited_only, field_values, split_fields, split_lines

#: Delimiters that are tried; of those that give equally many header fields, the first is taken.
DELIMITERS = ("\t", "|", ";", ",")
CHARSETS = ("UTF-8", "ISO-8859-1")
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def likely_delimiter(header: Column) -> Column:
    """The delimiter that splits ``header`` into most fields, double quotes respected."""
    tried = [F.struct(F.size(split_fields(header, F.lit(d), [d])).alias("fields"), F.lit(-i).alias("order"), F.lit(d).alias("delimiter")) for i, d in enumerate(DELIMITERS)]
    return F.array_max(F.array(*tried))["delimiter"]


def land_undeclared(files: DataFrame) -> DataFrame:
    """Every non-empty data line of the delimited ``files`` as a JSON object keyed by safe header names.

    A file that is valid UTF-8 throughout is read as such, any other as ISO-8859-1.  Empty and
    missing fields are null; fields beyond the header's have no name and are left out.  Lines
    are spread over all tasks before they are split into fields.
    """
    content = F.when(F.startswith("content", F.lit(BYTE_ORDER_MARK)), F.substr("content", F.lit(4))).otherwise(F.col("content"))
    charset = F.when(F.is_valid_utf8(F.col("content").cast("string")), CHARSETS[0]).otherwise(CHARSETS[1])
    read = delimited_only(files).filter("length > 0").select("path", charset.alias("charset"), content.alias("content"))
    read = read.select("path", "charset", split_lines(decode_content(F.col("content"), F.col("charset"), CHARSETS)).alias("lines"))
    read = read.withColumn("header", F.get("lines", F.lit(0))).withColumn("delimiter", likely_delimiter(F.col("header")))
    keys = safe_header(header_names(split_fields(F.col("header"), F.col("delimiter"), DELIMITERS)))
    lines = read.select("path", "charset", "delimiter", keys.alias("keys"), F.explode(F.slice("lines", 2, F.size("lines"))).alias("line")).filter("line <> ''")
    lines = lines.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    values = lines.withColumn("values", field_values(split_fields(F.col("line"), F.col("delimiter"), DELIMITERS)))
    aligned = F.transform("keys", lambda _, i: F.nullif(F.get("values", i), F.lit("")))
    return values.select("path", "charset", "delimiter", F.to_json(F.map_from_arrays("keys", aligned)).alias("raw_data"))


def undeclared_dialect_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_undeclared(source_files(spark, tables_dir))
