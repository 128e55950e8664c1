"""Layered storage: one root URI, one catalog database per layer.

Tables are external Parquet tables: data lives under ``<root>/<layer>/<table>``
and the session catalog maps ``<database>.<table>`` to that path, so a table
can be read by name or, when no catalog entry exists, by its path.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.functions.columns import quoted


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    In local mode (tests, a laptop) the setting may be unset; only then a fresh
    local folder is created and registered as the checkpoint folder.  On a
    cluster, where executors could not see such a folder, that is an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not (spark.conf.get("spark.master", "") or "").startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    d = tempfile.mkdtemp(prefix="stratalink-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: reuse the configured folder."""
    d = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


@dataclass(frozen=True)
class Lake:
    """Storage root plus one database name per layer."""

    root: str
    raw_db: str = "raw"
    trusted_db: str = "trusted"
    delivery_db: str = "delivery"

    @classmethod
    def scratch(cls, spark: SparkSession, name: str = "lake") -> Lake:
        """A fresh lake under the shared folder, with its own database names,
        so independent runs in one session never collide."""
        tag = uuid.uuid4().hex[:10]
        root = f"{shared_dir(spark)}/stratalink/{name}-{tag}"
        return cls(root, f"raw_{tag}", f"trusted_{tag}", f"delivery_{tag}")

    def layer_path(self, db: str) -> str:
        return f"{self.root}/{db}"

    def table_path(self, db: str, table: str) -> str:
        return f"{self.root}/{db}/{table}"


def ensure_database(spark: SparkSession, db: str, location: str) -> None:
    """Create the layer's database at its location if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Replace (or append to) the Parquet data at ``path``; Snappy-compressed."""
    w = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_table(
    spark: SparkSession,
    df: DataFrame,
    lake: Lake,
    db: str,
    table: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as an external Parquet table and register it by name.

    With ``overwrite`` the data and the table definition are both replaced, so
    the catalog always describes what is on storage.  Returns the full name.
    """
    ensure_database(spark, db, lake.layer_path(db))
    name = f"`{db}`.`{table}`"
    w = df.write.mode(mode).format("parquet").option("compression", "snappy").option("path", lake.table_path(db, table))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)
    spark.catalog.refreshTable(f"{db}.{table}")
    return name


def append_evolving(spark: SparkSession, df: DataFrame, lake: Lake, db: str, table: str) -> str:
    """Append ``df`` to a table, creating it on first write and widening its
    definition with columns it has not seen yet.

    Earlier files are never rewritten: they read null in the new columns.
    Columns are matched by name ignoring case; the table's order is kept and
    new columns go last.
    """
    ensure_database(spark, db, lake.layer_path(db))
    name = f"`{db}`.`{table}`"
    if not spark.catalog.tableExists(f"{db}.{table}"):
        return write_table(spark, df, lake, db, table, mode="append")
    existing = spark.table(name).schema
    have = {f.name.lower() for f in existing.fields}
    new = [f for f in df.schema.fields if f.name.lower() not in have]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    target = spark.table(name).schema
    lower = {c.lower(): c for c in df.columns}
    aligned = df.select(
        *[
            (quoted(lower[f.name.lower()]) if f.name.lower() in lower else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
    aligned.write.mode("append").format("parquet").option("compression", "snappy").option(
        "path", lake.table_path(db, table)
    ).saveAsTable(name)
    spark.catalog.refreshTable(f"{db}.{table}")
    return name


def skip_empty(df: DataFrame) -> bool:
    """True when ``df`` has rows; sinks guarded by it write nothing for empty
    input, so earlier output survives."""
    return not df.isEmpty()


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared checkpoint directory
    and read it back.

    This cuts the lineage like a reliable checkpoint (and survives lost
    executors), but computes the input a single time, where an eager
    ``checkpoint()`` runs it once to count and again to write.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/stratalink/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)
