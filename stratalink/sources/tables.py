"""Reading tables by catalog name or by storage path."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet table kept as ``<dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a Parquet table stored as ``<dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_catalog_table(spark: SparkSession, db: str, table: str) -> DataFrame:
    """Read a table by database and name."""
    return spark.table(f"`{db}`.`{table}`")


def read_parquet_recursive(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files at any depth under ``path``.  Partition discovery is
    off in this mode, so use it only for unpartitioned tables."""
    return spark.read.option("recursiveFileLookup", "true").parquet(path)


def read_with_fallback(spark: SparkSession, db: str, table: str, path: str) -> DataFrame:
    """Read by catalog name when the table is registered and has columns,
    otherwise from its storage path.  Raises when neither works."""
    if spark.catalog.tableExists(f"{db}.{table}"):
        df = read_catalog_table(spark, db, table)
        if df.columns:
            return df
    try:
        return read_parquet_recursive(spark, path)
    except AnalysisException as e:
        raise LookupError(f"table {db}.{table} not found in the catalog or at {path}") from e


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path``; an absent path gives an empty table, any other failure raises."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
