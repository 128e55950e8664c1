"""From newly delivered files to the bank delivery, updating only what they touch.

Three layers follow one another, each a stream with a checkpoint of its own: the lines of
new files are added to the raw table, new lines to the trusted tables, and new trusted
rows say which banks have to be linked again.  Every batch of a layer is stored as a
part of its own, which a repeated batch replaces, so a run that stops anywhere can be
started again, and a run without new files writes nothing.

The delivery is kept in versions per bank.  A batch stores the delivery rows of the banks that it
touches and a list of these banks; the latest batch that lists a bank holds its rows.  So
rows of other banks are neither read nor written again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratalink.functions.keys import id_key, name_key
from stratalink.operators.conform import Contract
from stratalink.plans.by_header import CONTRACTS, converted, delivered_values, feeding_places
from stratalink.plans.delivery import link_banks
from stratalink.plans.intake import header_names
from stratalink.plans.presets import BANKS, COMPLAINTS, DELIVERY_COLUMNS, DELIVERY_SCHEMA, DELIVERY_TABLE, RAW_FAMILIES, REVIEWS
from stratalink.plans.trusted import LayerFailed
from stratalink.sinks.lake import Lake, materialize
from stratalink.sinks.merge import write_batch
from stratalink.sources.files import data_lines, parsed_files
from stratalink.sources.tables import read_parquet_or_empty
from stratalink.streaming.loads import checkpoint_path, run_until_caught_up, table_stream

LINES = "path string, family string, names array<string>, fields array<string>"
PARTS = "batch bigint"


def bank(tax_id: Column, name: Column) -> Column:
    """What tells banks apart: all registry rows with the same two keys are linked alike."""
    return F.to_json(F.struct(id_key(tax_id).alias("id"), name_key(name).alias("name")))


def parts_path(lake: Lake, name: str) -> str:
    return f"{lake.root}/refresh/{name}"


def stored(spark: SparkSession, lake: Lake, contract: Contract) -> DataFrame:
    """All rows of a trusted table so far."""
    return read_parquet_or_empty(spark, parts_path(lake, contract.table), contract.schema()).select(*contract.names)


def add_raw_lines(spark: SparkSession, lake: Lake, files: DataFrame, batch: int) -> None:
    """Store the lines of files that no other batch brought."""
    loaded = read_parquet_or_empty(spark, parts_path(lake, "files"), f"path string, {PARTS}").filter(F.col("batch") != batch)
    new = files.join(loaded.select("path"), "path", "left_anti")
    parsed = parsed_files(new, RAW_FAMILIES).withColumn("names", header_names(F.col("header_fields")))
    write_batch(parts_path(lake, "lines"), batch, data_lines(parsed, RAW_FAMILIES, carry=("names",)).select("path", "family", "names", "fields"))
    write_batch(parts_path(lake, "files"), batch, new.select("path"))


def add_trusted_rows(spark: SparkSession, lake: Lake, lines: DataFrame, batch: int) -> None:
    """Bring raw lines into the trusted tables; each file's header says which field feeds a column."""
    for family, contract in CONTRACTS.items():
        own = lines.filter(F.col("family") == family).withColumn("places", feeding_places(F.col("names"), contract))
        write_batch(parts_path(lake, contract.table), batch, own.select(*[converted(v, f).alias(f.name) for v, f in zip(delivered_values(contract), contract.fields)]))


def relink_banks(spark: SparkSession, lake: Lake, keys: DataFrame, batch: int) -> None:
    """Store the delivery rows of every bank that new rows bear on.

    ``keys`` has one of three columns filled per new row: ``bank`` for a registry row, ``name`` (key)
    for a rating, ``id`` (key) for a complaint row."""
    keys = materialize(keys.distinct(), "new-keys")
    banks = stored(spark, lake, BANKS).withColumns({"bank": bank(F.col("cnpj"), F.col("nome")), "name": name_key("nome"), "id": id_key("cnpj")})
    met = [banks.join(keys.select(k).filter(F.col(k).isNotNull()), k, "left_semi").select("bank") for k in ("bank", "name", "id")]
    touched = materialize(reduce(DataFrame.unionByName, met).distinct(), "touched-banks")
    again = materialize(banks.join(touched, "bank", "left_semi"), "banks-again")
    reviews = stored(spark, lake, REVIEWS).join(again.select("name").distinct(), name_key("nome") == F.col("name"), "left_semi")
    complaints = stored(spark, lake, COMPLAINTS).join(again.select("id").distinct(), id_key("cnpj_if") == F.col("id"), "left_semi")
    write_batch(parts_path(lake, DELIVERY_TABLE), batch, link_banks(again, reviews, complaints))
    write_batch(parts_path(lake, "banks"), batch, touched)


def current_delivery(spark: SparkSession, lake: Lake) -> DataFrame:
    """The delivery: of each bank the rows that the latest batch stored."""
    latest = read_parquet_or_empty(spark, parts_path(lake, "banks"), f"bank string, {PARTS}").groupBy("bank").agg(F.max("batch").alias("batch"))
    rows = read_parquet_or_empty(spark, parts_path(lake, DELIVERY_TABLE), T.StructType([*DELIVERY_SCHEMA, T.StructField("batch", T.LongType())]))
    return rows.withColumn("bank", bank(F.col("cnpj"), F.col("nome"))).join(latest, ["bank", "batch"], "left_semi").select(*DELIVERY_COLUMNS)


def refresh(spark: SparkSession, files: DataFrame, lake: Lake) -> DataFrame:
    """Take the files of the stream ``files`` that no earlier run took through all layers, and
    return the delivery.  The first layer that fails stops the run and is named."""

    def parts(name: str, schema: str) -> DataFrame:
        return spark.readStream.schema(schema).parquet(parts_path(lake, name))

    def new_keys() -> DataFrame:
        made = {BANKS: ("bank", bank(F.col("cnpj"), F.col("nome"))), REVIEWS: ("name", name_key("nome")), COMPLAINTS: ("id", id_key("cnpj_if"))}
        texts = [parts(c.table, c.schema()).select(*[(key if k == name else F.lit(None).cast("string")).alias(k) for k in ("bank", "name", "id")]) for c, (name, key) in made.items()]
        return reduce(DataFrame.unionByName, texts)

    layers: dict[str, tuple[Callable[[], DataFrame], Callable[[SparkSession, Lake, DataFrame, int], None]]] = {
        "raw": (lambda: files, add_raw_lines),
        "trusted": (lambda: parts("lines", LINES), add_trusted_rows),
        "delivery": (new_keys, relink_banks),
    }
    for layer, (source, store) in layers.items():
        try:
            writer = source().writeStream.foreachBatch(lambda df, batch, store=store: store(spark, lake, df, batch))
            run_until_caught_up(writer.option("checkpointLocation", checkpoint_path(lake, f"refresh-{layer}")))
        except Exception as e:
            raise LayerFailed(f"{layer} layer failed: {e}") from e
        if layer == "raw" and not read_parquet_or_empty(spark, parts_path(lake, "files"), f"path string, {PARTS}").take(1):
            break  # no file has ever come
    return current_delivery(spark, lake)


def incremental_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh(spark, table_stream(spark, tables_dir, "source_files"), Lake.scratch(spark, "refresh"))
