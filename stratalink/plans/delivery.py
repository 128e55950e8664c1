"""Delivery layer: link banks to their ratings and complaint figures.

For every registry row, attach every rating row with the same name key and
every complaint row with the same tax-id key.  Unmatched banks are kept with
nulls; unmatched ratings and complaints are dropped; nothing is de-duplicated,
so a bank's row count is max(1, ratings) × max(1, complaints).

Plan shape (see :mod:`stratalink.operators.joins`): two left joins on the keys,
ratings first, so that the complaints, the big and skewed side (a single
institution can hold a large share of the rows), are shuffled once.  Institutions
with many complaint rows are spread over sub-keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.functions.keys import id_key, name_key
from stratalink.operators.conform import conform, project_typed
from stratalink.operators.joins import left_join_preserving_small
from stratalink.plans.presets import (
    BANKS,
    COMPLAINT_COLUMNS,
    COMPLAINTS,
    DELIVERY_SCHEMA,
    DELIVERY_TABLE,
    REVIEWS,
    SCORES,
)
from stratalink.sinks.lake import Lake, write_table
from stratalink.sources.tables import read_with_fallback, table_path

NAME_KEY = "__name_key"
ID_KEY = "__id_key"


def rate_banks(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every bank with each of its ratings, and its tax-id key; banks without one stay, with nulls."""
    b = banks.select("cnpj", "nome", "segmento", name_key("nome").alias(NAME_KEY), id_key("cnpj").alias(ID_KEY))
    r = reviews.select(name_key("nome").alias(NAME_KEY), "match_percent", *SCORES).filter(
        F.col(NAME_KEY).isNotNull()
    )
    return left_join_preserving_small(b, r, NAME_KEY, ["match_percent", *SCORES]).drop(NAME_KEY)


def link_banks(
    banks: DataFrame,
    reviews: DataFrame,
    complaints: DataFrame,
) -> DataFrame:
    """The 18-column delivery rows from the three trusted tables."""
    rated = rate_banks(banks, reviews)
    c = complaints.select(id_key("cnpj_if").alias(ID_KEY), *COMPLAINT_COLUMNS)
    linked = left_join_preserving_small(rated, c, ID_KEY, COMPLAINT_COLUMNS)
    return project_typed(linked, DELIVERY_SCHEMA)


def deliver(
    spark: SparkSession,
    banks: DataFrame,
    reviews: DataFrame,
    complaints: DataFrame,
    lake: Lake,
) -> DataFrame:
    """Write ``delivery_bancos`` (replacing earlier data) and return it as
    written, so later consumers (database load, reports) reuse the stored rows
    instead of recomputing the joins."""
    out = link_banks(banks, reviews, complaints)
    name = write_table(spark, out, lake, lake.delivery_db, DELIVERY_TABLE)
    return spark.table(name)


def bank_delivery_job(spark: SparkSession, tables_dir: str, db: str = "raw") -> DataFrame:
    """Delivery from the raw registry, ratings and complaint tables: conform each to
    its trusted contract, link, write.  A table registered in database ``db`` is read
    by name, any other from its path in ``tables_dir``."""
    read = lambda name: read_with_fallback(spark, db, name, table_path(tables_dir, name))
    banks = conform(read("bank_registry"), BANKS)
    reviews = conform(read("employer_ratings"), REVIEWS)
    complaints = conform(read("complaint_reports"), COMPLAINTS)
    return deliver(spark, banks, reviews, complaints, Lake.scratch(spark, "delivery"))


def _delivery_sql() -> str:
    from stratalink.functions import sqltext as q

    scores = {
        "geral": "geral",
        "cultura_e_valores": "cultura_e_valores",
        "diversidade_e_inclusao": "diversidade_e_inclus_o",
        "qualidade_de_vida": "qualidade_de_vida",
        "alta_lideranca": "alta_lideran_a",
        "remuneracao_e_beneficios": "remunera__o_e_benef_cios",
        "oportunidades_de_carreira": "oportunidades_de_carreira",
    }
    score_sel = ", ".join(f"{q.decimal_ptbr(src)} AS {dst}" for dst, src in scores.items())
    return f"""
WITH b AS (
  SELECT cnpj, nome, segmento, {q.name_key('nome')} AS nk, {q.id_key('cnpj')} AS ik FROM bank_registry
), r AS (
  SELECT {q.name_key('nome')} AS nk, match_percent, {score_sel} FROM employer_ratings
), c AS (
  SELECT {q.id_key('cnpj_if')} AS ik, {q.lenient_int('ano')} AS ano, trimestre, categoria, tipo,
         _ndice AS indice,
         {q.lenient_int('quantidade_total_de_reclama__es')} AS total_reclamacoes,
         {q.lenient_int('quantidade_total_de_clientes___ccs_e_scr')} AS total_clientes
  FROM complaint_reports
)
SELECT b.cnpj, b.nome, b.segmento, r.match_percent, {', '.join('r.' + s for s in scores)},
       c.ano, c.trimestre, c.categoria, c.tipo, c.indice, c.total_reclamacoes, c.total_clientes
FROM b LEFT JOIN r ON b.nk = r.nk LEFT JOIN c ON b.ik = c.ik
"""


# The delivery rows stated as plain SQL (DuckDB dialect) over the raw tables.
BANK_DELIVERY_SQL = _delivery_sql()
