"""Trusted tables kept up to date from newly arrived raw rows.

Conforming looks at one row at a time, so a raw table can be read as a stream and its
rows appended as they come.  Each table has its own checkpoint, which says what was
read, and the table's commit log says which files count: a run that stops anywhere and
starts again neither loses a row nor writes one twice, and repeated raw rows stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.operators.conform import Contract, conform
from stratalink.plans.presets import BANKS, COMPLAINTS, REVIEWS
from stratalink.plans.trusted import TRUSTED_BANKS_SQL, TRUSTED_COMPLAINTS_SQL, TRUSTED_REVIEWS_SQL
from stratalink.sinks.lake import Lake, ensure_database
from stratalink.streaming.loads import checkpoint_path, table_stream

SOURCES = (("bank_registry", BANKS), ("employer_ratings", REVIEWS), ("complaint_reports", COMPLAINTS))


def append_conformed(spark: SparkSession, raw: DataFrame, contract: Contract, lake: Lake) -> DataFrame:
    """Conform the rows of the stream ``raw`` that no earlier run read, append them to the
    contract's trusted table, and return the table.  Without new rows nothing is written."""
    ensure_database(spark, lake.trusted_db, lake.layer_path(lake.trusted_db))
    name = f"`{lake.trusted_db}`.`{contract.table}`"
    writer = (
        conform(raw, contract)
        .writeStream.format("parquet")
        .option("path", lake.table_path(lake.trusted_db, contract.table))
        .option("checkpointLocation", checkpoint_path(lake, contract.table))
        .trigger(availableNow=True)
    )
    writer.toTable(name).awaitTermination()
    spark.catalog.refreshTable(name)
    return spark.table(name)


def stack_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Tables stacked by column name, each row with its table's name."""
    named = [df.select(F.lit(name).alias("table"), "*") for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def incremental_trusted_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "incremental-trusted")
    return stack_tables({c.table: append_conformed(spark, table_stream(spark, tables_dir, source), c, lake) for source, c in SOURCES})


# The three trusted tables, stacked by name, stated as plain SQL (DuckDB dialect).
INCREMENTAL_TRUSTED_LOAD_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{contract.table}' AS \"table\", * FROM ({sql}) t"
    for contract, sql in ((BANKS, TRUSTED_BANKS_SQL), (REVIEWS, TRUSTED_REVIEWS_SQL), (COMPLAINTS, TRUSTED_COMPLAINTS_SQL))
)
