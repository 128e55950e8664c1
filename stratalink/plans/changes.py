"""Changes of the delivery table as a feed of rows to delete and insert.

A new complaint file changes few delivery rows: those of the banks it names.  The
feed is worked out from these alone, and applying it touches only the rows that it
deletes, so a published table is brought up to date without being written again.
Tables are compared as multisets: rows may repeat, and nulls are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.functions.columns import quoted
from stratalink.functions.keys import id_key
from stratalink.functions.periods import QUARTER_FILE
from stratalink.operators.conform import conform, project_typed
from stratalink.operators.joins import skew_safe_join
from stratalink.plans.delivery import BANK_DELIVERY_SQL, ID_KEY, link_banks, rate_banks
from stratalink.plans.presets import BANKS, COMPLAINT_COLUMNS, COMPLAINTS, DELIVERY_COLUMNS, DELIVERY_SCHEMA, REVIEWS
from stratalink.sinks.lake import materialize
from stratalink.sources.tables import read_table

_COPIES, _ROW = "__copies", "__row"


def counted_difference(inserted: DataFrame, deleted: DataFrame) -> DataFrame:
    """Rows that occur more often on one side: ``change`` ('insert' or 'delete'), the
    columns of ``inserted``, and ``copies``, by how many."""
    columns = inserted.columns
    signed = inserted.withColumn(_COPIES, F.lit(1)).unionByName(deleted.withColumn(_COPIES, F.lit(-1)))
    totals = signed.groupBy(*[quoted(c) for c in columns]).agg(F.sum(_COPIES).alias(_COPIES)).filter(F.col(_COPIES) != 0)
    change = F.when(F.col(_COPIES) > 0, "insert").otherwise("delete")
    return totals.select(change.alias("change"), *[quoted(c) for c in columns], F.abs(_COPIES).alias("copies"))


def _copied(df: DataFrame, copies: Column, columns: list[str]) -> DataFrame:
    return df.withColumn(_COPIES, F.explode(F.sequence(F.lit(1), copies))).select(*[quoted(c) for c in columns])


def apply_changes(table: DataFrame, feed: DataFrame) -> DataFrame:
    """``table`` after ``feed``.  Rows that the feed does not delete pass through as they are."""
    columns = table.columns
    row = F.xxhash64(*[quoted(c) for c in columns])
    deletes = feed.filter("change = 'delete'").withColumn(_ROW, row)
    keyed, hit = table.withColumn(_ROW, row), deletes.select(_ROW).distinct()
    signed = keyed.join(hit, _ROW, "left_semi").withColumn("copies", F.lit(1)).unionByName(deletes.drop("change").withColumn("copies", -F.col("copies")))
    left = signed.groupBy(*[quoted(c) for c in columns]).agg(F.sum("copies").alias("copies")).filter("copies > 0")
    untouched = keyed.join(hit, _ROW, "left_anti").drop(_ROW)
    return untouched.unionByName(_copied(left, F.col("copies"), columns)).unionByName(_copied(feed.filter("change = 'insert'"), F.col("copies"), columns))


def delivery_changes(banks: DataFrame, reviews: DataFrame, earlier: DataFrame, arrived: DataFrame) -> DataFrame:
    """How the delivery changes when the complaints ``arrived`` join the ``earlier`` ones.

    Every new complaint adds a row for each rated bank with its tax id.  A bank that had
    no complaint yet loses its row without one."""
    added = arrived.select(id_key("cnpj_if").alias(ID_KEY), *COMPLAINT_COLUMNS)
    named = added.select(ID_KEY).distinct()
    rated = rate_banks(banks, reviews).join(named, ID_KEY, "left_semi")
    first = rated.join(earlier.select(id_key("cnpj_if").alias(ID_KEY)), ID_KEY, "left_anti")
    bare = first.select("*", *[F.lit(None).alias(c) for c in COMPLAINT_COLUMNS])
    return counted_difference(project_typed(skew_safe_join(added, rated, [ID_KEY]), DELIVERY_SCHEMA), project_typed(bare, DELIVERY_SCHEMA))


def split_latest_file(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw complaint rows of all earlier quarter files, and those of the latest quarter's."""
    quarter = F.regexp_extract("data_file", QUARTER_FILE, 0)
    latest = reports.select(F.max(quarter)).first()[0] or None
    is_latest = F.coalesce(quarter == F.lit(latest), F.lit(False))
    return reports.filter(~is_latest), reports.filter(is_latest)


def delivery_change_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed that the latest quarter file causes.  It is applied to the earlier delivery, and
    the outcome compared with a delivery built anew; a difference is an error."""
    banks = conform(read_table(spark, tables_dir, "bank_registry"), BANKS)
    reviews = conform(read_table(spark, tables_dir, "employer_ratings"), REVIEWS)
    reports = read_table(spark, tables_dir, "complaint_reports")
    earlier, arrived = (conform(part, COMPLAINTS) for part in split_latest_file(reports))
    feed = materialize(delivery_changes(banks, reviews, earlier, arrived), "delivery-changes")
    updated = apply_changes(link_banks(banks, reviews, earlier), feed)
    if not counted_difference(updated, link_banks(banks, reviews, conform(reports, COMPLAINTS))).isEmpty():
        raise RuntimeError("the earlier delivery and its changes do not make the later one")
    return feed


def _feed_sql() -> str:
    columns = ", ".join(DELIVERY_COLUMNS)
    quarter = f"regexp_extract(data_file, '{QUARTER_FILE}')"
    before = BANK_DELIVERY_SQL.replace("FROM complaint_reports", "FROM earlier_reports")
    return f"""
WITH earlier_reports AS (
    SELECT * FROM complaint_reports
    WHERE {quarter} = '' OR {quarter} < (SELECT max({quarter}) FROM complaint_reports)
), signed AS (
    SELECT *, 1 AS n FROM ({BANK_DELIVERY_SQL}) later UNION ALL SELECT *, -1 FROM ({before}) earlier
)
SELECT CASE WHEN sum(n) > 0 THEN 'insert' ELSE 'delete' END AS change, {columns}, CAST(abs(sum(n)) AS BIGINT) AS copies
FROM signed GROUP BY {columns} HAVING sum(n) <> 0
"""


# The feed stated as plain SQL (DuckDB dialect): both deliveries in full, and their difference.
DELIVERY_CHANGE_FEED_SQL = _feed_sql()
