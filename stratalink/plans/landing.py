"""JSON landing: delivered rows kept as JSON payloads with their source path.

Landing never interprets values: each data line of a well-formed family file
becomes one JSON object keyed by the file's own header, so files whose
headers drift can share one landing table.  Expansion later turns payloads
back into wide tables per family, taking the union of keys seen.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratalink.functions.headers import blank_to_unnamed, unique_names
from stratalink.operators.ids import dense_ids
from stratalink.operators.link import join_if_possible
from stratalink.plans.presets import LANDING_FAMILIES
from stratalink.sinks.lake import Lake, ensure_database, materialize, write_table
from stratalink.sources.files import Family, assign_family, data_lines, field_values, parsed_files
from stratalink.sources.tables import read_table

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("data_file", T.StringType()),
        T.StructField("raw_data", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
PAYLOAD = "map<string,string>"


def landing_table(family: str) -> str:
    return f"raw_{family}"


def payload_keys(header_fields: Column) -> Column:
    """JSON keys from a header as written: quotes removed, a blank name becomes
    ``Unnamed: N``, and a repeated name gets the first of ``.1``, ``.2``, ... that
    no other column has, so every key is unique."""
    names = blank_to_unnamed(F.transform(field_values(header_fields), lambda x: F.coalesce(x, F.lit(""))))
    numbers = F.sequence(F.lit(1), F.size(names) + 1)

    def add(done: Column, k: Column) -> Column:
        free = F.filter(
            F.transform(numbers, lambda n: F.concat(k, F.lit("."), n.cast("string"))),
            lambda x: ~F.array_contains(names, x) & ~F.array_contains(done, x),
        )
        return F.array_append(done, F.when(F.array_contains(done, k), F.get(free, F.lit(0))).otherwise(k))

    return F.aggregate(names, F.array().cast("array<string>"), add)


def json_lines(parsed: DataFrame, families: Sequence[Family] = LANDING_FAMILIES) -> DataFrame:
    """Every data line of parsed files as a JSON object keyed by its file's header:
    family, target, data_file, line_no, raw_data and whether the line has as many
    fields as the header (``whole``).  A short line's missing fields are null."""
    lines = data_lines(parsed.withColumn("keys", payload_keys(F.col("header_fields"))), families, carry=("keys",))
    vals, keys = field_values(F.col("fields")), F.col("keys")
    aligned = F.transform(keys, lambda k, i: F.get(vals, i))
    return lines.select(
        "family",
        F.concat(F.lit("raw_"), F.col("family")).alias("target"),
        F.col("path").alias("data_file"),
        "line_no",
        F.to_json(F.map_from_arrays(keys, aligned)).alias("raw_data"),
        (F.size("fields") == F.size(keys)).alias("whole"),
    )


def landed_rows(files: DataFrame, families: Sequence[Family] = LANDING_FAMILIES) -> tuple[DataFrame, DataFrame]:
    """Rows to land and files skipped.

    Returns (rows: target, data_file, line_no, raw_data) and (skipped: path,
    family, reason).  A file with any non-empty data line whose field count
    differs from its header's lands nothing.  Files are parsed once: both results
    read the written lines.
    """
    lines = materialize(json_lines(parsed_files(files, families), families), "landing-lines")
    bad = lines.filter(~F.col("whole")).groupBy("data_file", "family").agg(F.count(F.lit(1)).cast("string").alias("n"))
    skipped = bad.select(
        F.col("data_file").alias("path"),
        "family",
        F.concat("n", F.lit(" line(s) with a field count other than the header's")).alias("reason"),
    )
    return lines.join(bad.select("data_file"), "data_file", "left_anti").select("target", "data_file", "line_no", "raw_data"), skipped


def land_files(
    spark: SparkSession, files: DataFrame, lake: Lake, families: Sequence[Family] = LANDING_FAMILIES
) -> DataFrame:
    """Append landed rows to one landing table per family (created if absent),
    each row with an auto-increment id continuing after the table's largest
    and the run's load time; skipped files are recorded with their reason.
    A rerun appends again: nothing is de-duplicated."""
    ensure_database(spark, lake.raw_db, lake.layer_path(lake.raw_db))
    rows, skipped = landed_rows(files, families)
    write_table(spark, skipped, lake, lake.raw_db, "landing_skipped_files", mode="append")
    loaded_at = spark.range(1).select(F.localtimestamp().alias("t")).first()["t"]
    for fam in dict.fromkeys(f.name for f in families):
        table = landing_table(fam)
        fam_rows = rows.filter(F.col("target") == table)
        start = 1
        if spark.catalog.tableExists(f"{lake.raw_db}.{table}"):
            start = (spark.table(f"`{lake.raw_db}`.`{table}`").select(F.max("id")).first()[0] or 0) + 1
        numbered = dense_ids(fam_rows, [], "id", start)
        out = numbered.select(
            "id", "data_file", "raw_data", F.lit(loaded_at).cast("timestamp_ntz").alias("created_at")
        )
        write_table(spark, out, lake, lake.raw_db, table, mode="append")
    return skipped


def read_landed(spark: SparkSession, lake: Lake, families: Sequence[Family] = LANDING_FAMILIES) -> DataFrame:
    parts = []
    for fam in dict.fromkeys(f.name for f in families):
        table = landing_table(fam)
        if spark.catalog.tableExists(f"{lake.raw_db}.{table}"):
            parts.append(
                spark.table(f"`{lake.raw_db}`.`{table}`").select(F.lit(table).alias("target"), "data_file", "raw_data")
            )
    if not parts:
        return spark.createDataFrame([], "target string, data_file string, raw_data string")
    return reduce(lambda a, b: a.unionByName(b), parts)


def json_landing_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "landing")
    land_files(spark, read_table(spark, tables_dir, "source_files"), lake)
    return read_landed(spark, lake)


# --- expansion of landed payloads --------------------------------------------


def route_landed(landing: DataFrame, families: Sequence[Family] = LANDING_FAMILIES) -> DataFrame:
    """Landing rows with their family, by the case-sensitive path of the
    source file; rows of other folders are dropped."""
    routed = assign_family(landing.withColumn("path", F.col("data_file")), families).drop("path", "delimiter", "charset")
    return routed.withColumn("payload", F.from_json("raw_data", PAYLOAD))


def family_keys(routed: DataFrame) -> dict[str, list[str]]:
    """Distinct payload keys per family, sorted.  Metadata: the key sets are
    the union of headers seen, not data."""
    rows = (
        routed.select("family", F.explode(F.map_keys("payload")).alias("key"))
        .distinct()
        .orderBy("family", "key")
        .collect()
    )
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r["family"], []).append(r["key"])
    return out


def storage_names(keys: dict[str, list[str]], spark: SparkSession) -> dict[str, str]:
    """Column name per payload key, the same for every family: safe to store as a
    Parquet column and unique ignoring case (keys that differ only in case stay apart)."""
    every = sorted({k for family in keys.values() for k in family})
    if not every:
        return {}
    names = spark.range(1).select(unique_names(F.array(*[F.lit(k) for k in every])).alias("n")).first()["n"]
    return dict(zip(every, names, strict=True))


def wide_family(routed: DataFrame, family: str, keys: Sequence[str], names: dict[str, str]) -> DataFrame:
    """One family's payloads as a wide all-string table, one column per key
    (stored under its :func:`storage_names`)."""
    fam = routed.filter(F.col("family") == family)
    return fam.select(*[F.col("payload").getItem(k).alias(names[k]) for k in keys])


def complete_rows(wide: DataFrame) -> DataFrame:
    """Rows with no null in any column (an empty string counts as present)."""
    if not wide.columns:
        return wide
    cond = reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNotNull() for c in wide.columns])
    return wide.filter(cond)


def expand_landed(
    spark: SparkSession, landing: DataFrame, lake: Lake, families: Sequence[Family] = LANDING_FAMILIES
) -> DataFrame:
    """Write one Parquet table of complete rows per family that has landed
    rows (a family without rows writes nothing) and report keys, rows in and
    rows kept per family."""
    routed = route_landed(landing, families)
    keys = family_keys(routed)
    names = storage_names(keys, spark)
    ensure_database(spark, lake.trusted_db, lake.layer_path(lake.trusted_db))
    for fam in keys:
        write_table(spark, complete_rows(wide_family(routed, fam, keys[fam], names)), lake, lake.trusted_db, f"expanded_{fam}")
    # a row is complete when it has every key of its family with a value
    wanted = F.lit(0)
    for fam in keys:
        wanted = F.when(F.col("family") == fam, len(keys[fam])).otherwise(wanted)
    present = F.size(F.filter(F.map_values("payload"), lambda v: v.isNotNull()))
    return routed.groupBy("family").agg(
        F.max(wanted).cast("int").alias("keys"),
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(present == wanted, 1)).alias("rows_kept"),
    )


def json_trusted_expand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expand_landed(spark, read_table(spark, tables_dir, "landing_rows"), Lake.scratch(spark, "expand"))


def key_inventory(landing: DataFrame, families: Sequence[Family] = LANDING_FAMILIES) -> DataFrame:
    """Per family and payload key: rows having the key and rows where its
    value is JSON null."""
    routed = route_landed(landing, families)
    entries = routed.select("family", F.explode("payload").alias("key", "value"))
    return entries.groupBy("family", "key").agg(
        F.count(F.lit(1)).alias("rows_with_key"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("rows_null"),
    )


def json_payload_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_inventory(read_table(spark, tables_dir, "landing_rows"))


JSON_PAYLOAD_KEYS_SQL = """
WITH r AS (
  SELECT CASE WHEN data_file LIKE '%Reclamacoes%' THEN 'reclamacoes'
              WHEN data_file LIKE '%Bancos%' THEN 'bancos'
              WHEN data_file LIKE '%Empregados%' THEN 'empregados' END AS family,
         CAST(raw_data AS JSON) AS j
  FROM landing_rows
), k AS (
  SELECT family, j, unnest(json_keys(j)) AS key FROM r WHERE family IS NOT NULL
)
SELECT family, key, count(*) AS rows_with_key,
       count(CASE WHEN json_type(j, '$."' || replace(key, '"', '\\"') || '"') = 'NULL' THEN 1 END) AS rows_null
FROM k GROUP BY family, key
"""


# --- final dataset: join when keys allow, else stack --------------------------


def join_or_stack(complaints: DataFrame, banks: DataFrame, ratings: DataFrame, names: dict[str, str] | None = None) -> tuple[DataFrame, str]:
    """Complaints enriched by left joins (``banco = nome`` with banks, then
    ``empresa = company`` with ratings; nulls equal) when complaints and banks
    both have rows; otherwise the three stacked by column name.  ``names`` gives the
    columns' stored names where they differ.  Returns the result and its branch:
    joined, complaints_only, stacked or none."""
    at = lambda key: (names or {}).get(key, key)
    if not complaints.isEmpty() and not banks.isEmpty():
        out, joined = join_if_possible(complaints, banks, at("banco"), at("nome"))
        if at("empresa") in out.columns:
            out, j2 = join_if_possible(out, ratings, at("empresa"), at("company"))
            joined = joined or j2
        branch = "joined" if joined else "complaints_only"
    else:
        out = complaints.unionByName(banks, allowMissingColumns=True).unionByName(ratings, allowMissingColumns=True)
        branch = "stacked"
    if out.isEmpty():
        branch = "none"
    return out, branch


def final_dataset(spark: SparkSession, landing: DataFrame, lake: Lake) -> DataFrame:
    """Expand the landed payloads, build the final dataset and write it as
    Parquet (nothing is written when it is empty); report branch, rows and
    columns."""
    routed = route_landed(landing)
    keys = family_keys(routed)
    names = storage_names(keys, spark)

    def kept(fam: str) -> DataFrame:
        if fam not in keys:
            return spark.createDataFrame([], T.StructType([]))
        return complete_rows(wide_family(routed, fam, keys[fam], names))

    out, branch = join_or_stack(kept("reclamacoes"), kept("bancos"), kept("empregados"), names)
    if branch != "none":
        write_table(spark, out, lake, lake.delivery_db, "final_dataset")
    n_cols = len(out.columns)
    return out.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(branch).alias("branch"), "rows", F.lit(n_cols).cast("int").alias("columns")
    )


def join_or_stack_delivery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "final")
    ensure_database(spark, lake.delivery_db, lake.layer_path(lake.delivery_db))
    return final_dataset(spark, read_table(spark, tables_dir, "landing_rows"), lake)


def review_sample(landing: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each landed row independently with probability ``fraction``
    (Bernoulli sampling, repeatable with ``seed``), tagged with its family
    (``other`` for unrouted rows).  The per-row draw needs no grouping, so
    every family is sampled at the same rate without a shuffle."""
    routed = assign_family(landing.withColumn("path", F.col("data_file")), LANDING_FAMILIES, keep_unmatched=True)
    tagged = routed.select(
        "id", "data_file", "raw_data", "created_at", F.coalesce("family", F.lit("other")).alias("family")
    )
    return tagged.sample(withReplacement=False, fraction=fraction, seed=seed)


def review_sample_by_family_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_sample(read_table(spark, tables_dir, "landing_rows"))
