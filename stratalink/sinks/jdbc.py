"""Relational database sinks and sources over JDBC.

Connection settings always come from the caller.  Loads go through Spark's
JDBC writer in batches, with the number of concurrent connections capped by
coalescing to ``max_connections`` partitions; reads split an integer id range
into parallel queries.  Set-up statements (create database, drop and
recreate a typed table) run before the load; the delivery flow writes its
Parquet copy first, so a failed query never leaves the database as the only
copy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Execute = Callable[[Sequence[str]], None]


def quote_ident(name: str, quote: str = "`") -> str:
    return quote + name.replace(quote, quote * 2) + quote


def create_database_sql(database: str) -> str:
    """Database created if absent, with the server's own character rules."""
    return f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}"


def column_types(schema: T.StructType) -> dict[str, str]:
    """Database column types for rows of ``schema``.  Text has no width, so no value is cut."""
    names = {T.StringType: "TEXT", T.IntegerType: "INTEGER", T.LongType: "BIGINT", T.DoubleType: "DOUBLE PRECISION", T.TimestampType: "TIMESTAMP"}
    return {f.name: names[type(f.dataType)] for f in schema}


def refresh_table_sql(
    table: str,
    column_types: dict[str, str],
    id_column: str = "id",
    loaded_at_column: str = "created_at",
) -> list[str]:
    """Statements that drop and recreate a typed table with an auto-increment
    id and a load time filled in by the database."""
    cols = [f"{quote_ident(id_column)} BIGINT NOT NULL AUTO_INCREMENT PRIMARY KEY"]
    cols += [f"{quote_ident(c)} {t} NULL" for c, t in column_types.items()]
    cols.append(f"{quote_ident(loaded_at_column)} TIMESTAMP NOT NULL DEFAULT CURRENT_TIMESTAMP")
    return [
        f"DROP TABLE IF EXISTS {quote_ident(table)}",
        f"CREATE TABLE {quote_ident(table)} (\n  " + ",\n  ".join(cols) + "\n)",
    ]


def text_table_types(columns: Sequence[str]) -> dict[str, str]:
    """Column types for an all-text table whose columns come from the data."""
    return {c: "TEXT" for c in columns}


def jvm_execute(spark: SparkSession, url: str, properties: dict[str, str]) -> Execute:
    """Run statements on the driver through the JDBC driver on Spark's
    classpath (not available over Spark Connect; pass your own ``Execute``
    there)."""

    def run(statements: Sequence[str]) -> None:
        jvm = spark.sparkContext._gateway.jvm
        props = jvm.java.util.Properties()
        for k, v in properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(url, props)
        try:
            stmt = conn.createStatement()
            for s in statements:
                stmt.execute(s)
            stmt.close()
        finally:
            conn.close()

    return run


def writer_options(batch_size: int = 10_000, extra: dict[str, str] | None = None) -> dict[str, str]:
    opts = {"batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED"}
    opts.update(extra or {})
    return opts


def append_rows(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 10_000,
    max_connections: int = 8,
) -> None:
    """Append rows in batches of ``batch_size``, with at most
    ``max_connections`` concurrent connections."""
    out = df.coalesce(max_connections) if df.rdd.getNumPartitions() > max_connections else df
    out.write.mode("append").options(**writer_options(batch_size)).jdbc(url, table, properties=properties)


def refresh_typed_table(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    table: str,
    column_types: dict[str, str],
    properties: dict[str, str],
    execute: Execute | None = None,
    database: str | None = None,
    batch_size: int = 10_000,
    max_connections: int = 8,
) -> None:
    """Full refresh: ensure the database, drop and recreate the typed table
    (id and load time filled by the database), then append ``rows``.  Null
    stays null: values are sent as typed parameters, never as text."""
    run = execute or jvm_execute(spark, url, properties)
    statements = ([create_database_sql(database)] if database else []) + refresh_table_sql(table, column_types)
    run(statements)
    append_rows(rows.select(*column_types), url, table, properties, batch_size, max_connections)


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple[int, int]:
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    r = spark.read.jdbc(url, q, properties=properties).first()
    return int(r[0] or 0), int(r[1] or 0)


def read_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str = "id",
    partitions: int = 8,
) -> DataFrame:
    """Read a table back in ``partitions`` parallel id ranges."""
    lo, hi = id_bounds(spark, url, table, column, properties)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lo, upperBound=hi + 1, numPartitions=partitions, properties=properties
    )


def landing_rows_for_database(landing: DataFrame) -> DataFrame:
    """Landing rows in the column order of a database landing table."""
    return landing.select(
        F.col("id").cast("bigint"), "data_file", "raw_data", F.col("created_at").cast("timestamp")
    )
