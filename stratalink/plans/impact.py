"""What the bank delivery owes to each delivered file.

Before a faulty file is withdrawn, this tells how many delivery rows and banks would change.  The
delivery itself is not built for it: its rows are counted from how often each key occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.functions import sqltext as q
from stratalink.functions.keys import id_key, name_key
from stratalink.sinks.lake import materialize
from stratalink.sources.tables import read_table


def rows_per_key(rows: DataFrame, key: Column, label: str) -> DataFrame:
    """Rows ``n`` per file and key, and the key's rows ``total`` in all files."""
    counts = materialize(rows.groupBy("data_file", key.alias("key")).agg(F.count(F.lit(1)).alias("n")), label)
    totals = counts.filter("key IS NOT NULL").groupBy("key").agg(F.sum("n").alias("total"))
    return counts.join(totals, "key", "left")


def reach(counts: DataFrame, linked: DataFrame, key: str, lines: Column) -> DataFrame:
    """Per file the rows that banks use, the delivery rows made from them, and these banks.

    ``lines`` is how many delivery rows one matching row gives per bank."""
    users = linked.groupBy(F.col(key).alias("key")).agg(F.sum("banks").alias("banks"), F.sum(F.col("banks") * lines).alias("lines"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return counts.join(users, "key", "left").groupBy("data_file").agg(
        total("n").alias("rows"),
        total(F.when(F.col("banks").isNotNull(), F.col("n"))).alias("used_rows"),
        total(F.col("n") * F.col("lines")).alias("delivery_rows"),
        total("banks").alias("banks"),
        total(F.when(F.col("n") == F.col("total"), F.col("banks"))).alias("sole_banks"),
    )


def file_impact(registry: DataFrame, ratings: DataFrame, complaints: DataFrame) -> DataFrame:
    """Per table and file: its rows, those used by the delivery, the delivery rows built from them, the
    banks these describe, and the banks that have no other file's rows of this table."""
    rated = rows_per_key(ratings, name_key("nome"), "rating-keys")
    reported = rows_per_key(complaints, id_key("cnpj_if"), "complaint-keys")
    banks = registry.groupBy("data_file", name_key("nome").alias("name"), id_key("cnpj").alias("id")).agg(F.count(F.lit(1)).alias("banks"))
    per_key = lambda counts, key, total: counts.filter("key IS NOT NULL").groupBy(F.col("key").alias(key)).agg(F.max("total").alias(total))
    linked = materialize(banks.join(per_key(rated, "name", "ratings"), "name", "left").join(per_key(reported, "id", "complaints"), "id", "left"), "linked-banks")
    ratings_each, complaints_each = (F.coalesce(c, F.lit(1)) for c in ("ratings", "complaints"))

    own = F.sum("banks").alias
    listed = linked.groupBy("data_file").agg(own("rows"), own("used_rows"), F.sum(F.col("banks") * ratings_each * complaints_each).alias("delivery_rows"), own("banks"), own("sole_banks"))
    parts = {"bank_registry": listed, "employer_ratings": reach(rated, linked, "name", complaints_each), "complaint_reports": reach(reported, linked, "id", ratings_each)}
    first, *others = [df.select(F.lit(table).alias("table"), "*") for table, df in parts.items()]
    return first.unionByName(others[0]).unionByName(others[1])


def delivery_file_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_impact(*[read_table(spark, tables_dir, t) for t in ("bank_registry", "employer_ratings", "complaint_reports")])


# The same from the delivery rows themselves, each with the source rows that it is built from.
DELIVERY_FILE_IMPACT_SQL = f"""
WITH b AS MATERIALIZED (SELECT row_number() OVER () AS row, data_file, {q.name_key('nome')} AS nk, {q.id_key('cnpj')} AS ik FROM bank_registry),
r AS MATERIALIZED (SELECT row_number() OVER () AS row, data_file, {q.name_key('nome')} AS nk FROM employer_ratings),
c AS MATERIALIZED (SELECT row_number() OVER () AS row, data_file, {q.id_key('cnpj_if')} AS ik FROM complaint_reports),
d AS MATERIALIZED (
  SELECT b.row AS bank, b.data_file AS bf, r.row AS rr, r.data_file AS rf, c.row AS cr, c.data_file AS cf
  FROM b LEFT JOIN r ON b.nk = r.nk LEFT JOIN c ON b.ik = c.ik
), used AS (
  SELECT 'bank_registry' AS t, bf AS f, bank AS row, bank FROM d
  UNION ALL SELECT 'employer_ratings', rf, rr, bank FROM d WHERE rr IS NOT NULL
  UNION ALL SELECT 'complaint_reports', cf, cr, bank FROM d WHERE cr IS NOT NULL
), files AS (
  SELECT t, bank, count(DISTINCT f) AS n FROM used GROUP BY t, bank
), reach AS (
  SELECT t, f, count(DISTINCT row) AS used_rows, count(*) AS delivery_rows, count(DISTINCT bank) AS banks, count(DISTINCT CASE WHEN n = 1 THEN bank END) AS sole_banks
  FROM used JOIN files USING (t, bank) GROUP BY t, f
), every AS (
  SELECT 'bank_registry' AS t, data_file AS f FROM b UNION ALL SELECT 'employer_ratings', data_file FROM r UNION ALL SELECT 'complaint_reports', data_file FROM c
)
SELECT t AS "table", f AS data_file, e.rows, coalesce(used_rows, 0) AS used_rows, coalesce(delivery_rows, 0) AS delivery_rows,
       coalesce(banks, 0) AS banks, coalesce(sole_banks, 0) AS sole_banks
FROM (SELECT t, f, count(*) AS rows FROM every GROUP BY t, f) e LEFT JOIN reach USING (t, f)
"""
