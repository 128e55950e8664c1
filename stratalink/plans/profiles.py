"""Data-quality profiles of the raw tables.

Per-column statistics are computed on an unpivoted (table, column, value)
stream grouped by value first, so every statistic, exact distinct counts
included, comes from one shuffle with map-side combining, whatever the number
of columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.functions import sqltext as q
from stratalink.functions.columns import quoted
from stratalink.functions.numbers import decimal_ptbr, lenient_int, written_number
from stratalink.plans.presets import RAW_SCORE_COLUMNS, SCORES
from stratalink.sources.tables import read_table

RAW_TABLES = ("bank_registry", "employer_ratings", "complaint_reports")


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def duplicate_counts(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows (nulls equal) and exact repeats of one table."""
    groups = df.groupBy(*[quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(name).alias("table"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "distinct_rows",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
    )


def exact_duplicate_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([duplicate_counts(t, read_table(spark, tables_dir, t)) for t in RAW_TABLES])


EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in RAW_TABLES
)


def _unpivot(name: str, df: DataFrame) -> DataFrame:
    cols = [F.struct(F.lit(c).alias("column"), quoted(c).cast("string").alias("value")) for c in df.columns]
    return df.select(F.explode(F.array(*cols)).alias("cv")).select(
        F.lit(name).alias("table"), F.col("cv.column").alias("column"), F.col("cv.value").alias("value")
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, blank texts, exact distinct values."""
    long = _union([_unpivot(n, df) for n, df in tables.items()])
    per_value = long.groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("value").isNotNull() & F.col("value").rlike(r"^\s*$")
    found = per_value.groupBy("table", "column").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("bigint").alias("blanks"),
        F.count("value").alias("distinct"),
    )
    columns = long.sparkSession.createDataFrame([(n, c) for n, df in tables.items() for c in df.columns], "table string, column string")
    return columns.join(found, ["table", "column"], "left").fillna(0)


def column_null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile({t: read_table(spark, tables_dir, t) for t in RAW_TABLES})


CHECKED_DECIMALS = {
    "employer_ratings": [RAW_SCORE_COLUMNS[s] for s in SCORES],
    "complaint_reports": ["_ndice"],
}
CHECKED_INTEGERS = {
    "complaint_reports": ["ano", "quantidade_total_de_reclama__es", "quantidade_total_de_clientes___ccs_e_scr"],
}


def parse_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Per checked column: non-blank raw values and those the trusted
    conversion turns into null."""
    parts = []
    for table, df in tables.items():
        checks = [(c, decimal_ptbr) for c in CHECKED_DECIMALS.get(table, [])]
        checks += [(c, lenient_int) for c in CHECKED_INTEGERS.get(table, [])]
        if not checks:
            continue
        aggs = []
        for c, conv in checks:
            non_blank = quoted(c).isNotNull() & ~quoted(c).rlike(r"^\s*$")
            aggs.append(F.count(F.when(non_blank, 1)).alias(f"{c}__nb"))
            aggs.append(F.count(F.when(non_blank & conv(quoted(c)).isNull(), 1)).alias(f"{c}__f"))
        wide = df.agg(*aggs)
        rows = [
            F.struct(
                F.lit(table).alias("table"),
                F.lit(c).alias("column"),
                F.col(f"{c}__nb").alias("non_blank"),
                F.col(f"{c}__f").alias("failed"),
            )
            for c, _ in checks
        ]
        parts.append(wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    return _union(parts)


def number_parse_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_failures({t: read_table(spark, tables_dir, t) for t in CHECKED_DECIMALS})


def number_changes(tables: dict[str, DataFrame]) -> DataFrame:
    """Per checked column and delivered file: the texts that a reader takes for a number, those
    whose number the trusted conversion changes or loses, and the totals before and after.

    A conversion goes by one rule per column, so ``1.234`` complaints become 1 and a score of ``3.8``
    becomes 38 without any failure.  Each table is read once and shuffles one row per task and file.
    """
    parts = []
    for table, df in tables.items():
        checks = [(c, decimal_ptbr, False) for c in CHECKED_DECIMALS.get(table, [])]
        checks += [(c, lenient_int, True) for c in CHECKED_INTEGERS.get(table, [])]
        values = [F.struct(written_number(quoted(c), whole).alias("w"), conv(quoted(c)).cast("double").alias("c")).alias(c) for c, conv, whole in checks]
        w, c = (lambda name: F.col(f"`{name}`.w")), (lambda name: F.when(F.col(f"`{name}`.w").isNotNull(), F.col(f"`{name}`.c")))
        measures = [
            F.struct(
                F.lit(name).alias("column"),
                F.count(w(name)).alias("written"),
                F.count(F.when(w(name) != c(name), 1)).alias("changed"),
                F.count(F.when(w(name).isNotNull() & c(name).isNull(), 1)).alias("lost"),
                F.sum(w(name)).alias("written_total"),
                F.sum(c(name)).alias("converted_total"),
            )
            for name, *_ in checks
        ]
        per_file = df.select("data_file", *values).groupBy("data_file").agg(F.array(*measures).alias("columns"))
        parts.append(per_file.select(F.lit(table).alias("table"), "data_file", F.explode("columns").alias("m")))
    found = _union(parts).filter("m.written > 0")
    return found.select("table", "m.column", "data_file", "m.written", "m.changed", "m.lost", "m.written_total", "m.converted_total")


def silent_number_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_changes({t: read_table(spark, tables_dir, t) for t in CHECKED_DECIMALS})


def _changes_sql(table: str, column: str, whole: bool) -> str:
    converted = q.lenient_int(column) if whole else q.decimal_ptbr(column)
    return f"""
SELECT '{table}' AS "table", '{column}' AS "column", data_file, count(*) AS written, count(*) FILTER (w <> c) AS changed,
       count(*) FILTER (c IS NULL) AS lost, sum(w) AS written_total, sum(c) AS converted_total
FROM (SELECT data_file, {q.written_number(column, whole)} AS w, CAST({converted} AS DOUBLE) AS c FROM {table}) t
WHERE w IS NOT NULL GROUP BY data_file"""


SILENT_NUMBER_CHANGES_SQL = " UNION ALL ".join(
    _changes_sql(table, column, whole)
    for checked, whole in ((CHECKED_DECIMALS, False), (CHECKED_INTEGERS, True))
    for table, columns in checked.items()
    for column in columns
)
