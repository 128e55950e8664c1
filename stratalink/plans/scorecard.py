"""One line per bank and year: who it is, how employees rate it, how customers complain.

Each source is reduced to its keys before it is joined, so ratings and complaints do
not multiply each other as they do in the delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalink.functions import sqltext as q
from stratalink.functions.keys import id_key, name_key
from stratalink.functions.numbers import lenient_int
from stratalink.operators.conform import conform
from stratalink.plans.complaints import COMPLAINTS_LATEST_UPSERT_SQL, latest_figures
from stratalink.plans.presets import REVIEWS
from stratalink.plans.registry import LATEST_REGISTRY_SNAPSHOT_SQL, latest_snapshot
from stratalink.plans.trusted import TRUSTED_REVIEWS_SQL
from stratalink.sources.tables import read_table


def scorecard(registry: DataFrame, ratings: DataFrame, complaints: DataFrame) -> DataFrame:
    """Banks as last listed, with their mean score and, per year, the current complaint figures.

    ``rate`` is complaints per million customers over rows that give both; ``segment_rank`` counts the
    banks of the segment with a higher rate that year.  A bank without complaints has one row.
    """
    banks = latest_snapshot(registry).select("id_key", "name_key", "segmento")
    scores = conform(ratings, REVIEWS).groupBy(name_key("nome").alias("name_key")).agg(F.count(F.lit(1)).alias("rating_rows"), F.avg("geral").alias("geral"))
    both = F.col("total_reclamacoes").isNotNull() & F.col("total_clientes").isNotNull()
    counted = F.sum(F.when(both, F.col("total_reclamacoes"))), F.sum(F.when(both, F.col("total_clientes")))
    yearly = latest_figures(complaints).filter("cnpj_if is not null").groupBy(id_key("cnpj_if").alias("id_key"), lenient_int("ano").alias("year"))
    yearly = yearly.agg(F.sum("total_reclamacoes").alias("total_reclamacoes"), (1_000_000 * counted[0] / F.nullif(counted[1], F.lit(0).cast("bigint"))).alias("rate"))
    rows = banks.join(scores, "name_key", "left").join(yearly.filter("year is not null"), "id_key", "left")
    rank = F.rank().over(Window.partitionBy("segmento", "year").orderBy(F.desc_nulls_last("rate")))
    return rows.select(
        "id_key",
        "name_key",
        "segmento",
        "year",
        F.coalesce("rating_rows", F.lit(0)).cast("bigint").alias("rating_rows"),
        "geral",
        "total_reclamacoes",
        "rate",
        F.when(F.col("rate").isNotNull(), rank).alias("segment_rank"),
    )


def bank_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard(*[read_table(spark, tables_dir, t) for t in ("bank_registry", "employer_ratings", "complaint_reports")])


BANK_SCORECARD_SQL = f"""
WITH b AS ({LATEST_REGISTRY_SNAPSHOT_SQL}), r AS (
  SELECT {q.name_key('nome')} AS name_key, count(*) AS rating_rows, avg(geral) AS geral FROM ({TRUSTED_REVIEWS_SQL}) t GROUP BY 1
), c AS (
  SELECT {q.id_key('cnpj_if')} AS id_key, {q.lenient_int('ano')} AS year, total_reclamacoes AS tr, total_clientes AS tc
  FROM ({COMPLAINTS_LATEST_UPSERT_SQL}) t WHERE cnpj_if IS NOT NULL
), y AS (
  SELECT id_key, year, CAST(sum(tr) AS BIGINT) AS total_reclamacoes,
         1000000 * sum(tr) FILTER (tc IS NOT NULL) / nullif(sum(tc) FILTER (tr IS NOT NULL), 0) AS rate
  FROM c WHERE year IS NOT NULL GROUP BY ALL
), a AS (
  SELECT b.id_key, b.name_key, b.segmento, y.year, coalesce(rating_rows, 0) AS rating_rows, geral, total_reclamacoes, rate
  FROM b LEFT JOIN r ON b.name_key = r.name_key LEFT JOIN y ON b.id_key = y.id_key
)
SELECT a.*, CASE WHEN rate IS NOT NULL THEN 1 + (SELECT count(*) FROM a o WHERE o.rate > a.rate AND o.year = a.year
       AND o.segmento IS NOT DISTINCT FROM a.segmento) END AS segment_rank FROM a
"""
