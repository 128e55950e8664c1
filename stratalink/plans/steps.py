"""Single pipeline steps, each run on its own over the stored tables.

Every function applies one building block of the pipeline (a scan, a sink, a
column rule, a join) to whole tables, so each block can be inspected, tested
and timed in isolation.  They take ``(spark, tables_dir)`` like the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.functions import sqltext as q
from stratalink.functions.keys import digits_only, id_key, name_key
from stratalink.functions.numbers import decimal_ptbr, lenient_int
from stratalink.operators.conform import cast_all_string, conform, drop_incomplete_rows, stringify_values
from stratalink.operators.ids import add_load_timestamp, add_surrogate_id
from stratalink.operators.link import derive_keys, join_normalized
from stratalink.plans.delivery import link_banks
from stratalink.plans.intake import source_files, stack_family
from stratalink.plans.landing import family_keys, json_lines, route_landed, storage_names, wide_family
from stratalink.plans.presets import BANKS, COMPLAINTS, LANDING_FAMILIES, RAW_FAMILIES, RAW_SCORE_COLUMNS, REVIEWS, SCORES
from stratalink.sinks.lake import Lake, ensure_database, skip_empty, write_parquet, write_table
from stratalink.sources.files import delimited_only, parsed_files
from stratalink.sources.tables import (
    read_catalog_table,
    read_parquet_or_empty,
    read_parquet_recursive,
    read_table,
    read_with_fallback,
    table_path,
)

TOTAL = "quantidade_total_de_reclama__es"
CLIENTS = "quantidade_total_de_clientes___ccs_e_scr"


def _delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_banks(
        conform(read_table(spark, tables_dir, "bank_registry"), BANKS),
        conform(read_table(spark, tables_dir, "employer_ratings"), REVIEWS),
        conform(read_table(spark, tables_dir, "complaint_reports"), COMPLAINTS),
    )


# --- scans -------------------------------------------------------------------


def files_matching(files: DataFrame, patterns: list[str]) -> DataFrame:
    """Files whose relative path matches any of several shell-style globs."""
    import fnmatch

    cond = None
    for p in patterns:
        c = F.col("path").rlike(fnmatch.translate(p))
        cond = c if cond is None else cond | c
    return files.filter(cond)


def scan_multi_glob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint files matched by two name patterns (with and without a
    suffix after the quarter), read as one table stacked by name."""
    files = files_matching(source_files(spark, tables_dir), ["*/[0-9][0-9][0-9][0-9]_tri_[0-9][0-9].csv", "*/*_tri_*_*.csv"])
    fams = [f for f in RAW_FAMILIES if f.name == "reclamacoes"]
    stacked, _ = stack_family(parsed_files(files, fams), fams, carry_source=True)
    return stacked


def _family_scan(spark: SparkSession, tables_dir: str, family: str) -> DataFrame:
    fams = [f for f in RAW_FAMILIES if f.name == family]
    stacked, _ = stack_family(parsed_files(source_files(spark, tables_dir), fams), fams, carry_source=True)
    return stacked


def scan_tab_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry files: tab-delimited UTF-8, ``.tsv`` or ``.csv``."""
    return _family_scan(spark, tables_dir, "bancos")


def scan_pipe_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating files: vertical-bar-delimited UTF-8."""
    return _family_scan(spark, tables_dir, "empregados")


def scan_semicolon_latin1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint files: semicolon-delimited ISO-8859-1."""
    return _family_scan(spark, tables_dir, "reclamacoes")


def scan_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the registry as an external table, then read it by name."""
    lake = Lake.scratch(spark, "catalog")
    ensure_database(spark, lake.raw_db, lake.layer_path(lake.raw_db))
    spark.catalog.createTable(f"{lake.raw_db}.bank_registry", path=table_path(tables_dir, "bank_registry"), source="parquet")
    return read_catalog_table(spark, lake.raw_db, "bank_registry")


def scan_parquet_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parquet files at any depth under a table path."""
    return read_parquet_recursive(spark, table_path(tables_dir, "bank_registry"))


def scan_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read by catalog name when registered, else from the storage path."""
    lake = Lake.scratch(spark, "fallback")
    return read_with_fallback(spark, lake.raw_db, "bank_registry", table_path(tables_dir, "bank_registry"))


def scan_parquet_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read a table, or an empty table of the same schema when absent."""
    schema = read_table(spark, tables_dir, "bank_registry").schema
    present = read_parquet_or_empty(spark, table_path(tables_dir, "bank_registry"), schema)
    absent = read_parquet_or_empty(spark, table_path(tables_dir, "no_such_table"), schema)
    return present.unionByName(absent)


def tag_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every delimited file with the file each came from."""
    parsed = parsed_files(delimited_only(source_files(spark, tables_dir)), RAW_FAMILIES)
    return parsed.select(F.col("path").alias("source_file"), F.posexplode("lines").alias("line_no", "line"))


REGISTRY_SQL = "SELECT * FROM bank_registry"


# --- sinks ---------------------------------------------------------------------


def sink_parquet_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the delivery twice to one path; the second write replaces the
    first, so the rows read back are one copy."""
    path = f"{Lake.scratch(spark, 'overwrite').root}/delivery"
    rows = _delivery(spark, tables_dir)
    write_parquet(rows, path)
    write_parquet(rows, path)
    return spark.read.parquet(path)


def sink_external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the registry as an external table in a layer database created at
    its location, and read it back by name."""
    lake = Lake.scratch(spark, "external")
    name = write_table(spark, read_table(spark, tables_dir, "bank_registry"), lake, lake.raw_db, "raw_bancos")
    return spark.table(name)


def sink_skip_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the registry, then offer an empty frame to the same sink: the
    guard writes nothing, so the earlier rows survive."""
    lake = Lake.scratch(spark, "guard")
    reg = read_table(spark, tables_dir, "bank_registry")
    write_table(spark, reg, lake, lake.raw_db, "raw_bancos")
    empty = reg.limit(0)
    if skip_empty(empty):
        write_table(spark, empty, lake, lake.raw_db, "raw_bancos")
    return spark.table(f"`{lake.raw_db}`.`raw_bancos`")


# --- projections and row rules ---------------------------------------------------


def cast_all_string_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery column as text; null stays null."""
    return cast_all_string(_delivery(spark, tables_dir))


def stringify_values_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery values rendered as text for a text-only table; null stays null."""
    return stringify_values(_delivery(spark, tables_dir))


def derive_join_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows with their name key and tax-id key, originals kept."""
    reg = read_table(spark, tables_dir, "bank_registry")
    return derive_keys(reg, {"name_key": name_key("nome"), "id_key": id_key("cnpj")})


DERIVE_JOIN_KEYS_SQL = f"SELECT *, {q.name_key('nome')} AS name_key, {q.id_key('cnpj')} AS id_key FROM bank_registry"


def drop_incomplete_rows_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted rating rows with no null in any contract column."""
    return drop_incomplete_rows(conform(read_table(spark, tables_dir, "employer_ratings"), REVIEWS))


def add_surrogate_id_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery rows with a unique positive id (no order, gaps allowed)."""
    return add_surrogate_id(_delivery(spark, tables_dir))


def add_load_timestamp_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery rows stamped with one load time."""
    return add_load_timestamp(_delivery(spark, tables_dir))


def route_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with the landing table their source path routes them to
    (complaints, then registry, then ratings; others dropped)."""
    routed = route_landed(read_table(spark, tables_dir, "landing_rows"), LANDING_FAMILIES)
    return routed.select("id", "data_file", F.concat(F.lit("raw_"), F.col("family")).alias("target"))


ROUTE_BY_PATH_SQL = """
SELECT id, data_file, target FROM (
  SELECT id, data_file, CASE WHEN data_file LIKE '%Reclamacoes%' THEN 'raw_reclamacoes'
                             WHEN data_file LIKE '%Bancos%' THEN 'raw_bancos'
                             WHEN data_file LIKE '%Empregados%' THEN 'raw_empregados' END AS target
  FROM landing_rows) t WHERE target IS NOT NULL
"""


# --- joins and stacking -----------------------------------------------------------


def join_normalized_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows left-joined to rating rows on equal name keys."""
    reg = read_table(spark, tables_dir, "bank_registry").select("cnpj", "nome", "segmento")
    rat = read_table(spark, tables_dir, "employer_ratings").select(
        F.col("nome").alias("rating_nome"), "match_percent"
    )
    return join_normalized(reg, rat, "nome", "rating_nome", name_key, "left", "name_key")


JOIN_NORMALIZED_NAME_SQL = f"""
SELECT b.name_key, b.cnpj, b.nome, b.segmento, r.rating_nome, r.match_percent FROM
  (SELECT {q.name_key('nome')} AS name_key, cnpj, nome, segmento FROM bank_registry) b
LEFT JOIN (SELECT {q.name_key('nome')} AS name_key, nome AS rating_nome, match_percent FROM employer_ratings) r
  ON b.name_key = r.name_key
"""


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three landed families expanded and stacked by column name, gaps
    null, repeats kept."""
    routed = route_landed(read_table(spark, tables_dir, "landing_rows"), LANDING_FAMILIES)
    keys = family_keys(routed)
    names = storage_names(keys, spark)
    out = None
    for fam in ("reclamacoes", "bancos", "empregados"):
        if fam in keys:
            w = wide_family(routed, fam, keys[fam], names)
            out = w if out is None else out.unionByName(w, allowMissingColumns=True)
    return out if out is not None else spark.createDataFrame([], "x string")


# --- column rules -------------------------------------------------------------------


def parse_decimal_ptbr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven rating scores parsed as Brazilian decimals, next to their text."""
    rat = read_table(spark, tables_dir, "employer_ratings")
    return rat.select(
        *[F.col(RAW_SCORE_COLUMNS[s]).alias(f"{s}_text") for s in SCORES],
        *[decimal_ptbr(RAW_SCORE_COLUMNS[s]).alias(s) for s in SCORES],
    )


PARSE_DECIMAL_PTBR_SQL = (
    "SELECT "
    + ", ".join(f"{RAW_SCORE_COLUMNS[s]} AS {s}_text" for s in SCORES)
    + ", "
    + ", ".join(f"{q.decimal_ptbr(RAW_SCORE_COLUMNS[s])} AS {s}" for s in SCORES)
    + " FROM employer_ratings"
)


def normalize_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name keys of registry names and of complaint institution names."""
    reg = read_table(spark, tables_dir, "bank_registry").select(F.col("nome").alias("name"))
    com = read_table(spark, tables_dir, "complaint_reports").select(F.col("institui__o_financeira").alias("name"))
    return reg.unionByName(com).select("name", name_key("name").alias("name_key"))


NORMALIZE_NAME_SQL = f"""
SELECT name, {q.name_key('name')} AS name_key FROM (
  SELECT nome AS name FROM bank_registry UNION ALL SELECT institui__o_financeira FROM complaint_reports) t
"""


def normalize_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digits of every registry and complaint tax id, and their key."""
    reg = read_table(spark, tables_dir, "bank_registry").select(F.col("cnpj").alias("tax_id"))
    com = read_table(spark, tables_dir, "complaint_reports").select(F.col("cnpj_if").alias("tax_id"))
    return reg.unionByName(com).select("tax_id", digits_only("tax_id").alias("digits"), id_key("tax_id").alias("id_key"))


NORMALIZE_DIGITS_SQL = f"""
SELECT tax_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits, {q.id_key('tax_id')} AS id_key FROM (
  SELECT cnpj AS tax_id FROM bank_registry UNION ALL SELECT cnpj_if FROM complaint_reports) t
"""


def lenient_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint year and counts as integers under the lenient rule."""
    com = read_table(spark, tables_dir, "complaint_reports")
    return com.select(
        "ano",
        lenient_int("ano").alias("ano_int"),
        F.col(TOTAL).alias("total_text"),
        lenient_int(TOTAL).alias("total_int"),
        F.col(CLIENTS).alias("clients_text"),
        lenient_int(CLIENTS).alias("clients_int"),
    )


LENIENT_CAST_SQL = f"""
SELECT ano, {q.lenient_int('ano')} AS ano_int, {TOTAL} AS total_text, {q.lenient_int(TOTAL)} AS total_int,
       {CLIENTS} AS clients_text, {q.lenient_int(CLIENTS)} AS clients_int FROM complaint_reports
"""


def row_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of the delivered files as a JSON object keyed by its
    file's header, nulls kept."""
    rows = json_lines(parsed_files(source_files(spark, tables_dir), LANDING_FAMILIES), LANDING_FAMILIES)
    return rows.select("data_file", "line_no", "raw_data")


def json_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry payloads of the landing table expanded into one column per
    key seen."""
    routed = route_landed(read_table(spark, tables_dir, "landing_rows"), LANDING_FAMILIES)
    keys = family_keys(routed)
    names = storage_names(keys, spark)
    return wide_family(routed, "bancos", keys.get("bancos", []), names)
