"""The bank registry over time: snapshots, history and spelling checks.

The registry arrives as monthly listings (``Enquadramento_YYYY_MM``); the
same institution is listed again and again, sometimes under another name,
segment or tax-id spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalink.functions import sqltext as q
from stratalink.functions.keys import id_key, name_key
from stratalink.functions.periods import listing_month
from stratalink.functions.taxid import cnpj_check_valid, cnpj_digits14, cnpj_format
from stratalink.sinks.lake import Lake, write_table
from stratalink.sources.tables import read_table


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_registry")


def keyed_listings(registry: DataFrame) -> DataFrame:
    """Registry rows with a tax id, with id key, listing month and name key."""
    return registry.filter(F.col("cnpj").isNotNull()).select(
        id_key("cnpj").alias("id_key"),
        listing_month("data_file").alias("month"),
        name_key("nome").alias("name_key"),
        F.col("segmento"),
    )


def latest_snapshot(registry: DataFrame) -> DataFrame:
    """The most recent listing per tax-id key.

    One aggregation: ``max`` over (month, name key, segment) picks the latest
    month and, within it, the greatest state (nulls lowest); the listing count
    comes from the same pass.
    """
    return (
        keyed_listings(registry)
        .groupBy("id_key")
        .agg(
            F.max(F.struct("month", "name_key", "segmento")).alias("s"),
            F.count(F.lit(1)).alias("listings"),
        )
        .select(
            "id_key",
            F.col("s.month").alias("listed_month"),
            F.col("s.name_key").alias("name_key"),
            F.col("s.segmento").alias("segmento"),
            "listings",
        )
    )


def latest_registry_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_snapshot(_registry(spark, tables_dir))


_LISTING_MONTH = (
    "CASE WHEN regexp_extract(data_file, 'Enquadramento_([0-9]{4})_([0-9]{2})', 1) <> '' THEN "
    "make_date(CAST(regexp_extract(data_file, 'Enquadramento_([0-9]{4})_([0-9]{2})', 1) AS INTEGER), "
    "CAST(regexp_extract(data_file, 'Enquadramento_([0-9]{4})_([0-9]{2})', 2) AS INTEGER), 1) END"
)
_KEYED = f"""
SELECT {q.id_key('cnpj')} AS id_key, {_LISTING_MONTH} AS month, {q.name_key('nome')} AS name_key, segmento
FROM bank_registry WHERE cnpj IS NOT NULL
"""

LATEST_REGISTRY_SNAPSHOT_SQL = f"""
SELECT id_key, month AS listed_month, name_key, segmento, listings FROM (
  SELECT *, count(*) OVER (PARTITION BY id_key) AS listings,
         row_number() OVER (PARTITION BY id_key ORDER BY month DESC NULLS LAST, name_key DESC NULLS LAST,
                            segmento DESC NULLS LAST) AS rn
  FROM ({_KEYED}) k) t WHERE rn = 1
"""


def monthly_states(registry: DataFrame) -> DataFrame:
    """One state (name key, segment) per tax-id key and listing month; when a
    month lists several, the greatest counts (nulls lowest)."""
    return (
        keyed_listings(registry)
        .filter(F.col("month").isNotNull())
        .groupBy("id_key", "month")
        .agg(F.max(F.struct("name_key", "segmento")).alias("s"))
        .select("id_key", "month", "s.name_key", "s.segmento")
    )


def history_versions(states: DataFrame) -> DataFrame:
    """Validity intervals from monthly states: a month whose state differs
    from the previous listed month's starts a version."""
    w = Window.partitionBy("id_key").orderBy("month")
    same = F.lag("name_key").over(w).eqNullSafe(F.col("name_key")) & F.lag("segmento").over(w).eqNullSafe(
        F.col("segmento")
    )
    starts = states.withColumn("start", F.lag("month").over(w).isNull() | ~same).filter("start")
    return starts.select(
        "id_key",
        F.col("month").alias("valid_from"),
        F.lead("month").over(w).alias("valid_to"),
        "name_key",
        "segmento",
        F.lead("month").over(w).isNull().alias("is_current"),
    )


def registry_history(registry: DataFrame) -> DataFrame:
    """Type-2 history of each tax id's name and segment."""
    return history_versions(monthly_states(registry))


def greatest_states(states: DataFrame) -> DataFrame:
    """One state per tax id and month: the greatest, as within one listing."""
    merged = states.groupBy("id_key", "month").agg(F.max(F.struct("name_key", "segmento")).alias("s"))
    return merged.select("id_key", "month", "s.name_key", "s.segmento")


REGISTRY_HISTORY_SCD2_SQL = f"""
WITH s AS (
  SELECT id_key, month, name_key, segmento FROM (
    SELECT *, row_number() OVER (PARTITION BY id_key, month ORDER BY name_key DESC NULLS LAST,
                                 segmento DESC NULLS LAST) AS rn
    FROM ({_KEYED}) k WHERE month IS NOT NULL) x WHERE rn = 1
), f AS (
  SELECT *, lag(month) OVER (PARTITION BY id_key ORDER BY month) AS pm,
         lag(name_key) OVER (PARTITION BY id_key ORDER BY month) AS pn,
         lag(segmento) OVER (PARTITION BY id_key ORDER BY month) AS ps
  FROM s
), v AS (
  SELECT id_key, month, name_key, segmento FROM f
  WHERE pm IS NULL OR pn IS DISTINCT FROM name_key OR ps IS DISTINCT FROM segmento
)
SELECT id_key, month AS valid_from, lead(month) OVER (PARTITION BY id_key ORDER BY month) AS valid_to,
       name_key, segmento, lead(month) OVER (PARTITION BY id_key ORDER BY month) IS NULL AS is_current
FROM v
"""


def key_conflicts(registry: DataFrame) -> DataFrame:
    """Tax-id keys listed under more than one name key or segment."""
    return (
        registry.filter(F.col("cnpj").isNotNull())
        .groupBy(id_key("cnpj").alias("id_key"))
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct(name_key("nome")).alias("names"),
            F.count_distinct("segmento").alias("segments"),
        )
        .filter((F.col("names") > 1) | (F.col("segments") > 1))
    )


def registry_key_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_conflicts(_registry(spark, tables_dir))


REGISTRY_KEY_CONFLICTS_SQL = f"""
SELECT id_key, listings, names, segments FROM (
  SELECT {q.id_key('cnpj')} AS id_key, count(*) AS listings, count(DISTINCT {q.name_key('nome')}) AS names,
         count(DISTINCT segmento) AS segments
  FROM bank_registry WHERE cnpj IS NOT NULL GROUP BY 1) t
WHERE names > 1 OR segments > 1
"""


def format_profile(registry: DataFrame) -> DataFrame:
    """How tax ids are written, with row counts per spelling."""
    return registry.groupBy(cnpj_format("cnpj").alias("format")).agg(F.count(F.lit(1)).alias("rows"))


def cnpj_format_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return format_profile(_registry(spark, tables_dir))


CNPJ_FORMAT_PROFILE_SQL = r"""
SELECT format, count(*) AS rows FROM (
  SELECT CASE WHEN cnpj IS NULL THEN 'null'
    WHEN regexp_full_match(cnpj, '[0-9]{2}\.[0-9]{3}\.[0-9]{3}') THEN 'root_dotted'
    WHEN regexp_full_match(cnpj, '[0-9]{8}') THEN 'root_digits'
    WHEN regexp_full_match(cnpj, '[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}') THEN 'full_dotted'
    WHEN regexp_full_match(cnpj, '[0-9]{14}') THEN 'full_digits'
    WHEN regexp_full_match(cnpj, '[0-9]{1,7}') THEN 'short_digits'
    ELSE 'other' END AS format
  FROM bank_registry) t GROUP BY format
"""


def check_digits(registry: DataFrame) -> DataFrame:
    """Full 14-digit tax ids with the validity of their two check digits."""
    return (
        registry.withColumn("digits", cnpj_digits14("cnpj"))
        .filter(F.col("digits").isNotNull())
        .select("cnpj", "nome", "digits", cnpj_check_valid("digits").alias("valid"))
    )


def cnpj_check_digit_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_digits(_registry(spark, tables_dir))


def _sql_check(weights: tuple[int, ...]) -> str:
    terms = " + ".join(f"CAST(substr(d, {i + 1}, 1) AS INTEGER) * {w}" for i, w in enumerate(weights))
    return f"(CASE WHEN ({terms}) % 11 < 2 THEN 0 ELSE 11 - ({terms}) % 11 END)"


CNPJ_CHECK_DIGIT_VALIDATION_SQL = f"""
SELECT cnpj, nome, d AS digits,
       CAST(substr(d, 13, 1) AS INTEGER) = {_sql_check((5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2))}
   AND CAST(substr(d, 14, 1) AS INTEGER) = {_sql_check((6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2))} AS valid
FROM (SELECT cnpj, nome, regexp_replace(cnpj, '[./-]', '', 'g') AS d FROM bank_registry) t
WHERE regexp_full_match(d, '[0-9]{{14}}')
"""
