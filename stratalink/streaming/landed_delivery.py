"""The bank delivery kept current from landed rows, whichever source comes first.

Registry, rating and complaint rows arrive in one stream.  Each batch stores its rows in the
trusted form and links again the banks that they bear on; the latest batch that stored a bank holds
its delivery rows.  A repeated batch replaces its own parts, so a run that stops anywhere can be
started again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratalink.functions.keys import id_key, name_key
from stratalink.operators.conform import Contract
from stratalink.plans.by_header import CONTRACTS, conform_payloads
from stratalink.plans.presets import BANKS, COMPLAINT_COLUMNS, COMPLAINTS, DELIVERY_COLUMNS, DELIVERY_SCHEMA, LANDING_FAMILIES, REVIEWS, SCORES
from stratalink.sinks.lake import Lake, materialize
from stratalink.sinks.merge import write_batch
from stratalink.sources.files import assign_family
from stratalink.sources.tables import read_parquet_or_empty
from stratalink.streaming.loads import checkpoint_path, run_until_caught_up, table_stream

#: What tells two complaint figures of one bank apart.
FIGURE = ("ano", "trimestre", "categoria", "tipo")
DELIVERED = T.StructType([T.StructField("id_key", T.StringType()), *DELIVERY_SCHEMA, T.StructField("batch", T.LongType())])


def link_key(contract: Contract) -> Column:
    """The key that links a trusted table's rows to banks: a tax id, or an employer's name."""
    return name_key("nome") if contract is REVIEWS else id_key("cnpj" if contract is BANKS else "cnpj_if")


def parts_path(lake: Lake, name: str) -> str:
    return f"{lake.root}/landed/{name}"


def stored(spark: SparkSession, lake: Lake, contract: Contract) -> DataFrame:
    """All landed rows of a trusted table so far, with their landing id, key and what marks a repeat."""
    columns = ", ".join(f"{f.name} {f.type}" for f in contract.fields)
    return read_parquet_or_empty(spark, parts_path(lake, contract.table), f"id bigint, copy string, key string, {columns}, batch bigint")


def latest(rows: DataFrame, *keys: str) -> DataFrame:
    """The row landed last per ``keys``.  A row landed again counts where it landed first."""
    value = F.struct(*[c for c in rows.columns if c not in ("id", "copy", "batch", *keys)])
    once = rows.groupBy(*keys, "copy").agg(F.min("id").alias("id"), F.any_value(value).alias("row"))
    return once.groupBy(*keys).agg(F.max_by("row", "id").alias("row")).select(*keys, "row.*")


def add_landed_rows(spark: SparkSession, lake: Lake, landed: DataFrame, batch: int) -> None:
    """Store a batch of landed rows, and the delivery rows of every bank that they bear on."""
    copy = F.sha2(F.concat(F.sha2(F.col("path").cast("binary"), 256), "raw_data").cast("binary"), 256)
    routed = assign_family(landed.withColumnRenamed("data_file", "path"), LANDING_FAMILIES).select("id", "family", copy.alias("copy"), F.from_json("raw_data", "map<string, variant>").alias("payload"))
    new = {}
    for family, contract in CONTRACTS.items():
        rows = conform_payloads(routed.filter(F.col("family") == family), contract, keep=("id", "copy")).withColumn("key", link_key(contract))
        write_batch(parts_path(lake, contract.table), batch, rows.filter("key <> ''"))
        new[contract.table] = stored(spark, lake, contract).filter(F.col("batch") == batch).select("key").distinct()

    banks = stored(spark, lake, BANKS)
    renamed = banks.withColumn("name", name_key("nome")).join(new[REVIEWS.table].withColumnRenamed("key", "name"), "name", "left_semi").select("key")
    touched = new[BANKS.table].unionByName(new[COMPLAINTS.table]).unionByName(renamed).distinct()
    again = materialize(latest(banks.join(touched, "key", "left_semi"), "key").withColumn("name", name_key("nome")), "banks-again")
    ratings = latest(stored(spark, lake, REVIEWS).join(again.select(F.col("name").alias("key")).distinct(), "key", "left_semi"), "key")
    figures = latest(stored(spark, lake, COMPLAINTS).join(again.select("key"), "key", "left_semi"), "key", *FIGURE)
    rated = again.join(ratings.select(F.col("key").alias("name"), "match_percent", *SCORES), "name", "left")
    linked = rated.join(figures.select("key", *COMPLAINT_COLUMNS), "key", "left")
    write_batch(parts_path(lake, "delivery"), batch, linked.select(F.col("key").alias("id_key"), *DELIVERY_COLUMNS))


def landed_delivery_stream(spark: SparkSession, landing: DataFrame, lake: Lake) -> DataFrame:
    """Take newly landed rows into the delivery and return its current rows.

    Of each bank (tax-id key), employer (name key) and complaint figure the row landed last is
    current; rows without their key are left out.  Every current registry row has one row per
    complaint figure, or one without."""
    writer = landing.writeStream.foreachBatch(lambda df, batch: add_landed_rows(spark, lake, df, batch))
    run_until_caught_up(writer.option("checkpointLocation", checkpoint_path(lake, "landed-delivery")))
    rows = read_parquet_or_empty(spark, parts_path(lake, "delivery"), DELIVERED)
    current = rows.groupBy("id_key").agg(F.max("batch").alias("batch"))
    return rows.join(current, ["id_key", "batch"], "left_semi").select("id_key", *DELIVERY_COLUMNS)


def stream_landing_delivery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_delivery_stream(spark, table_stream(spark, tables_dir, "landing_rows"), Lake.scratch(spark, "landed-delivery"))
