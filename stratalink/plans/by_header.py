"""Trusted columns fed by each file's, or each payload's, own header.

Deliveries of one family come under several header layouts.  Here every header decides
by itself which of its fields feeds a trusted column, so that no layout leaves a column
empty because another layout spells it differently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.functions.headers import safe_header
from stratalink.functions.periods import QUARTER_FILE
from stratalink.operators.conform import Contract, Field
from stratalink.plans.intake import header_names, source_files
from stratalink.plans.presets import BANKS, COMPLAINTS, LANDING_FAMILIES, RAW_FAMILIES, RAW_SCORE_COLUMNS, REVIEWS
from stratalink.sinks.lake import Lake, ensure_database, materialize, write_table
from stratalink.sources.files import assign_family, data_lines, field_values, file_name, parsed_files
from stratalink.sources.tables import read_parquet_or_empty, read_table

CONTRACTS = {"bancos": BANKS, "empregados": REVIEWS, "reclamacoes": COMPLAINTS}


def header_spellings(f: Field) -> list[str]:
    """Safe header names that may feed column ``f``, the usual one first."""
    names = [RAW_SCORE_COLUMNS.get(f.name, f.candidates()[0]), f.name]
    return list(dict.fromkeys([*names, "cnpj"] if f.name == "cnpj_if" else names))


def feeding_places(names: Column, contract: Contract) -> Column:
    """Per contract column the place, from 1, of the field that feeds it in a header of
    these names; null where none does."""
    lower = F.transform(safe_header(names), F.lower)
    place = lambda f: F.coalesce(*[F.nullif(F.array_position(lower, F.lit(n.lower())), F.lit(0).cast("bigint")) for n in header_spellings(f)])
    return F.array(*[place(f).cast("int") for f in contract.fields])


def converted(value: Column, f: Field) -> Column:
    return (f.convert(value) if f.convert else value).cast(f.type)


def delivered_values(contract: Contract) -> list[Column]:
    """The text of each contract column in a data line (``fields``, ``places``); empty is null."""
    values = field_values(F.col("fields"))
    return [F.nullif(F.get(values, F.get("places", i) - 1), F.lit("")) for i in range(len(contract.fields))]


# --- which field feeds which column -------------------------------------------


def column_coverage(files: DataFrame) -> DataFrame:
    """Per non-empty file and trusted column of its family: the header field that feeds it,
    the data lines that fill it, and those whose value the trusted conversion keeps."""
    parsed = parsed_files(files, RAW_FAMILIES).filter("header is not null")
    parts = []
    for family, contract in CONTRACTS.items():
        names = header_names(F.col("header_fields"))
        own = parsed.filter(F.col("family") == family).withColumn("places", feeding_places(names, contract))
        filled = [F.count(v) for v in delivered_values(contract)]
        kept = [F.count(converted(v, f)) for v, f in zip(delivered_values(contract), contract.fields)]
        counts = data_lines(own, RAW_FAMILIES, carry=("places",)).groupBy("path").agg(F.array(*filled).alias("filled"), F.array(*kept).alias("kept"))
        per_file = own.select("path", F.transform("places", lambda p: F.get(names, p - 1)).alias("headers")).join(counts, "path", "left")
        column = lambda i, f: F.struct(
            F.lit(f.name).alias("column"),
            F.get("headers", i).alias("header"),
            F.coalesce(F.get("filled", i), F.lit(0)).cast("bigint").alias("filled"),
            F.coalesce(F.get("kept", i), F.lit(0)).cast("bigint").alias("converted"),
        )
        parts.append(per_file.select("path", F.explode(F.array(*[column(F.lit(i), f) for i, f in enumerate(contract.fields)])).alias("c")).select("path", "c.*"))
    return reduce(DataFrame.unionByName, parts)


def trusted_column_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_coverage(source_files(spark, tables_dir))


# --- complaints of each quarter's latest file ---------------------------------


def refresh_quarters(spark: SparkSession, files: DataFrame, path: str) -> DataFrame:
    """Bring the table at ``path`` up to date with newly delivered complaint files.

    Each quarter, as named in the file name, holds the lines of its latest file that has
    any (by delivery time, then path).  The table is partitioned by quarter, and only
    quarters for which a later file came are replaced; others are not written to.  So
    files may be offered again without effect.
    """
    order = F.struct("modified_at", "path")
    quarter = F.regexp_extract(file_name(F.col("path")), QUARTER_FILE, 0)
    schema = f"path string, {', '.join(f'{f.name} {f.type}' for f in COMPLAINTS.fields)}, modified_at timestamp_ntz, quarter string"
    held = read_parquet_or_empty(spark, path, schema).groupBy("quarter").agg(F.max(order).alias("held"))
    named = assign_family(files, RAW_FAMILIES).filter("family = 'reclamacoes'").withColumn("quarter", quarter).filter("quarter <> ''")
    later = named.select("path", "modified_at", "quarter").join(held, "quarter", "left").filter(F.col("held").isNull() | (order > F.col("held")))
    places = feeding_places(header_names(F.col("header_fields")), COMPLAINTS)
    parsed = parsed_files(files.join(later.select("path"), "path", "left_semi"), RAW_FAMILIES).filter(F.size("lines") > 0)
    parsed = materialize(parsed.select("path", "family", "delimiter", "modified_at", quarter.alias("quarter"), places.alias("places"), "lines"), "quarter-files")
    latest = parsed.groupBy("quarter").agg(F.max(order).alias("latest")).select("latest.path")
    lines = data_lines(parsed.join(latest, "path", "left_semi"), RAW_FAMILIES, carry=("places", "modified_at", "quarter"))
    columns = [converted(v, f).alias(f.name) for v, f in zip(delivered_values(COMPLAINTS), COMPLAINTS.fields)]
    rows = lines.select("path", *columns, "modified_at", "quarter").hint("rebalance", "quarter")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("quarter").parquet(path)
    return read_parquet_or_empty(spark, path, schema).select("path", *COMPLAINTS.names)


def quarter_files_current_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "quarters")
    return refresh_quarters(spark, source_files(spark, tables_dir), lake.table_path(lake.trusted_db, "quarter_complaints"))


# --- landed payloads ----------------------------------------------------------


def first_landings(landing: DataFrame) -> DataFrame:
    """Of rows with the same file and payload, the one landed first (smallest id)."""
    same = landing.groupBy("data_file", F.sha2(F.col("raw_data").cast("binary"), 256).alias("digest"))
    return same.agg(F.min("id").alias("id"), F.any_value("raw_data").alias("raw_data")).drop("digest")


def payload_value(value: Column, f: Field) -> Column:
    """A JSON value as contract column ``f``: text is converted as delivered text is, a JSON
    number keeps its value."""
    text = F.try_variant_get(value, "$", "string")
    if f.type == "string":
        return text
    return F.when(F.schema_of_variant(value) == "STRING", converted(text, f)).otherwise(F.try_variant_get(value, "$", f.type))


def conform_payloads(routed: DataFrame, contract: Contract, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Columns ``keep`` and the contract's of landed rows with their ``payload``, a map of JSON values.

    Which key feeds which column is found once per distinct list of keys.  These are few, one
    per header layout, and go to the rows: dealt by layout, most rows would meet in one task."""
    keyed = routed.withColumn("keys", F.map_keys("payload"))
    layouts = keyed.select("keys").distinct().withColumn("places", feeding_places(F.col("keys"), contract))
    values = F.map_values("payload")
    return keyed.join(F.broadcast(layouts), "keys").select(*keep, *[payload_value(F.get(values, F.get("places", i) - 1), f).alias(f.name) for i, f in enumerate(contract.fields)])


def conform_landed(spark: SparkSession, landing: DataFrame, lake: Lake) -> DataFrame:
    """Write the trusted tables that landed rows fill, each row with its landing id, and return
    them stacked by column name.  Rows landed twice count once."""
    ensure_database(spark, lake.trusted_db, lake.layer_path(lake.trusted_db))
    routed = assign_family(first_landings(landing).withColumnRenamed("data_file", "path"), LANDING_FAMILIES)
    routed = materialize(routed.select("id", "family", "raw_data"), "landed-once")
    present = {r["family"] for r in routed.select("family").distinct().collect()}
    tables = []
    for family, contract in CONTRACTS.items():
        rows = routed.filter(F.col("family") == family).select("id", F.from_json("raw_data", "map<string, variant>").alias("payload"))
        out = conform_payloads(rows, contract)
        if family in present:
            out = spark.table(write_table(spark, out, lake, lake.trusted_db, contract.table))
        tables.append(out.select("id", F.lit(contract.table).alias("table"), *contract.names))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def landing_trusted_conform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_landed(spark, read_table(spark, tables_dir, "landing_rows"), Lake.scratch(spark, "landed-trusted"))
