"""Reports over the quarterly complaint figures.

Every report aggregates first (partial, map-side aggregation), so an
institution holding a large share of the rows costs one partial row per task;
windows then run over per-institution period totals, whose size is bounded by
the number of quarters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalink.functions import sqltext as q
from stratalink.functions.keys import entity_key, id_key, name_key
from stratalink.functions.numbers import decimal_ptbr, lenient_int
from stratalink.functions.periods import file_quarter, file_year, period_index, quarter_of, year_of
from stratalink.plans.registry import latest_snapshot
from stratalink.sinks.lake import Lake
from stratalink.sinks.merge import merge_versioned
from stratalink.sources.tables import read_table

TOTAL = "quantidade_total_de_reclama__es"
CLIENTS = "quantidade_total_de_clientes___ccs_e_scr"


def _complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "complaint_reports")


def with_period(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``quarter``; rows without a valid period are left out."""
    return df.withColumns({"year": year_of("ano"), "quarter": quarter_of("trimestre")}).filter(
        F.col("year").isNotNull() & F.col("quarter").isNotNull()
    )


# --- ranking ---------------------------------------------------------------


def index_top_rows(df: DataFrame, k: int = 10) -> DataFrame:
    """Per year and quarter, the ``k`` rows with the highest complaint index.

    ``row_number() <= k`` lets the optimiser insert a partial group limit
    before the shuffle, so each task ships at most ``k`` rows per period.
    """
    rows = with_period(df).withColumns({"indice_v": decimal_ptbr("_ndice"), "id_key": id_key("cnpj_if")}).filter(
        F.col("indice_v").isNotNull()
    )
    w = Window.partitionBy("year", "quarter").orderBy(
        F.col("indice_v").desc(),
        F.col("id_key").asc_nulls_last(),
        F.col("institui__o_financeira").asc_nulls_last(),
        F.col("categoria").asc_nulls_last(),
        F.col("tipo").asc_nulls_last(),
    )
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "year",
            "quarter",
            F.col("rank").cast("int"),
            "id_key",
            F.col("institui__o_financeira").alias("instituicao_financeira"),
            "categoria",
            "tipo",
            F.col("indice_v").alias("indice"),
        )
    )


def complaint_index_top_banks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_top_rows(_complaints(spark, tables_dir))


_PERIOD_ROWS = f"""
SELECT *, {q.lenient_int('ano')} AS year, {q.quarter('trimestre')} AS quarter
FROM complaint_reports
WHERE {q.lenient_int('ano')} IS NOT NULL AND {q.quarter('trimestre')} IS NOT NULL
"""

COMPLAINT_INDEX_TOP_BANKS_SQL = f"""
SELECT year, quarter, CAST(rank AS INTEGER) AS rank, id_key, instituicao_financeira, categoria, tipo, indice FROM (
  SELECT year, quarter, {q.id_key('cnpj_if')} AS id_key, institui__o_financeira AS instituicao_financeira,
         categoria, tipo, {q.decimal_ptbr('_ndice')} AS indice,
         row_number() OVER (PARTITION BY year, quarter ORDER BY {q.decimal_ptbr('_ndice')} DESC,
            {q.id_key('cnpj_if')} ASC NULLS LAST, institui__o_financeira ASC NULLS LAST,
            categoria ASC NULLS LAST, tipo ASC NULLS LAST) AS rank
  FROM ({_PERIOD_ROWS}) p WHERE {q.decimal_ptbr('_ndice')} IS NOT NULL
) t WHERE rank <= 10
"""


def institution_share(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` institutions with the most complaint rows and their share."""
    counts = df.groupBy(entity_key("cnpj_if", "institui__o_financeira").alias("entity")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = df.select(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("rows").desc(), F.col("entity").asc()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("entity").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "entity",
        "rows",
        (F.col("rows") / total).alias("share"),
    )


def institution_complaint_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return institution_share(_complaints(spark, tables_dir))


INSTITUTION_COMPLAINT_SHARE_SQL = f"""
WITH c AS (SELECT {q.entity('cnpj_if', 'institui__o_financeira')} AS entity, count(*) AS rows
           FROM complaint_reports GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, entity ASC) AS INTEGER) AS rank, entity, rows,
       rows / (SELECT count(*) FROM complaint_reports) AS share
FROM c ORDER BY rows DESC, entity ASC LIMIT 20
"""

# --- per-institution period totals ---------------------------------------


def period_totals(df: DataFrame) -> DataFrame:
    """Per tax-id key and period: summed complaints (null when all null)."""
    return (
        with_period(df)
        .filter(F.col("cnpj_if").isNotNull())
        .groupBy(id_key("cnpj_if").alias("id_key"), "year", "quarter")
        .agg(F.sum(lenient_int(TOTAL)).alias("total"))
    )


def quarter_change(df: DataFrame) -> DataFrame:
    """Each institution's quarterly total and its change from the calendar
    quarter just before (null when that quarter has no rows)."""
    t = period_totals(df).withColumn("p", period_index("year", "quarter"))
    w = Window.partitionBy("id_key").orderBy("p")
    prev = F.when(F.lag("p").over(w) == F.col("p") - 1, F.lag("total").over(w))
    return t.select(
        "id_key",
        "year",
        "quarter",
        F.col("total").cast("bigint").alias("total"),
        prev.cast("bigint").alias("prev_total"),
        (F.col("total") - prev).cast("bigint").alias("change"),
    )


def quarter_over_quarter_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarter_change(_complaints(spark, tables_dir))


_PERIOD_TOTALS = f"""
SELECT {q.id_key('cnpj_if')} AS id_key, year, quarter, sum({q.lenient_int(TOTAL)}) AS total
FROM ({_PERIOD_ROWS}) p WHERE cnpj_if IS NOT NULL GROUP BY 1, 2, 3
"""

QUARTER_OVER_QUARTER_CHANGE_SQL = f"""
SELECT a.id_key, a.year, a.quarter, CAST(a.total AS BIGINT) AS total, CAST(b.total AS BIGINT) AS prev_total,
       CAST(a.total - b.total AS BIGINT) AS change
FROM ({_PERIOD_TOTALS}) a LEFT JOIN ({_PERIOD_TOTALS}) b
  ON a.id_key = b.id_key AND b.year * 4 + b.quarter = a.year * 4 + a.quarter - 1
"""


def running_totals(df: DataFrame) -> DataFrame:
    """Each institution's totals accumulated over quarters in time order."""
    t = period_totals(df).withColumn("total", F.coalesce(F.col("total"), F.lit(0)).cast("bigint"))
    w = Window.partitionBy("id_key").orderBy("year", "quarter").rowsBetween(Window.unboundedPreceding, 0)
    return t.select("id_key", "year", "quarter", "total", F.sum("total").over(w).cast("bigint").alias("running_total"))


def running_complaint_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_totals(_complaints(spark, tables_dir))


RUNNING_COMPLAINT_TOTALS_SQL = f"""
SELECT id_key, year, quarter, CAST(coalesce(total, 0) AS BIGINT) AS total,
       CAST(sum(coalesce(total, 0)) OVER (PARTITION BY id_key ORDER BY year, quarter
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM ({_PERIOD_TOTALS}) t
"""


def quarter_pivot(df: DataFrame) -> DataFrame:
    """One row per institution and year, one total column per quarter."""
    rows = with_period(df).filter(F.col("cnpj_if").isNotNull())
    p = (
        rows.groupBy(id_key("cnpj_if").alias("id_key"), "year")
        .pivot("quarter", [1, 2, 3, 4])
        .agg(F.sum(lenient_int(TOTAL)))
    )
    return p.select(
        "id_key", "year", *[F.col(str(i)).cast("bigint").alias(f"q{i}") for i in (1, 2, 3, 4)]
    )


def bank_year_quarter_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarter_pivot(_complaints(spark, tables_dir))


BANK_YEAR_QUARTER_PIVOT_SQL = f"""
SELECT id_key, year,
  CAST(max(CASE WHEN quarter = 1 THEN total END) AS BIGINT) AS q1,
  CAST(max(CASE WHEN quarter = 2 THEN total END) AS BIGINT) AS q2,
  CAST(max(CASE WHEN quarter = 3 THEN total END) AS BIGINT) AS q3,
  CAST(max(CASE WHEN quarter = 4 THEN total END) AS BIGINT) AS q4
FROM ({_PERIOD_TOTALS}) t GROUP BY id_key, year
"""


def spike_flags(df: DataFrame, min_periods: int = 4, z_limit: float = 3.0) -> DataFrame:
    """Institution-quarters whose total exceeds mean + 3 standard deviations
    (population) of that institution's quarterly totals."""
    t = period_totals(df).filter(F.col("total").isNotNull())
    w = Window.partitionBy("id_key")
    s = t.withColumns(
        {
            "n": F.count(F.lit(1)).over(w),
            "mean": F.avg("total").over(w),
            "stddev": F.stddev_pop("total").over(w),
        }
    )
    return s.filter(
        (F.col("n") >= min_periods) & (F.col("stddev") > 0) & (F.col("total") > F.col("mean") + z_limit * F.col("stddev"))
    ).select(
        "id_key",
        "year",
        "quarter",
        F.col("total").cast("bigint"),
        "mean",
        "stddev",
        ((F.col("total") - F.col("mean")) / F.col("stddev")).alias("z"),
    )


def complaint_spike_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spike_flags(_complaints(spark, tables_dir))


COMPLAINT_SPIKE_FLAGS_SQL = f"""
WITH t AS (SELECT * FROM ({_PERIOD_TOTALS}) x WHERE total IS NOT NULL),
s AS (SELECT *, count(*) OVER (PARTITION BY id_key) AS n, avg(total) OVER (PARTITION BY id_key) AS mean,
             stddev_pop(total) OVER (PARTITION BY id_key) AS stddev FROM t)
SELECT id_key, year, quarter, CAST(total AS BIGINT) AS total, mean, stddev, (total - mean) / stddev AS z
FROM s WHERE n >= 4 AND stddev > 0 AND total > mean + 3 * stddev
"""

# --- grouped totals --------------------------------------------------------


def category_cube(df: DataFrame) -> DataFrame:
    """Rows and totals over every grouping set of (categoria, tipo, year)."""
    return (
        df.withColumns({"year": year_of("ano"), "t": lenient_int(TOTAL)})
        .cube("categoria", "tipo", "year")
        .agg(
            F.grouping_id().cast("int").alias("mask"),
            F.count(F.lit(1)).alias("complaint_rows"),
            F.sum("t").cast("bigint").alias("total_reclamacoes"),
        )
        .select("mask", "categoria", "tipo", "year", "complaint_rows", "total_reclamacoes")
    )


def category_type_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_cube(_complaints(spark, tables_dir))


CATEGORY_TYPE_CUBE_SQL = f"""
SELECT CAST(grouping(categoria, tipo, year) AS INTEGER) AS mask, categoria, tipo, year,
       count(*) AS complaint_rows, CAST(sum(t) AS BIGINT) AS total_reclamacoes
FROM (SELECT categoria, tipo, {q.lenient_int('ano')} AS year, {q.lenient_int(TOTAL)} AS t FROM complaint_reports) c
GROUP BY CUBE (categoria, tipo, year)
"""


def segment_rollup(complaints: DataFrame, registry: DataFrame) -> DataFrame:
    """Totals by registry segment, year and quarter, rolled up to segment-year,
    segment and overall.  Complaint rows are pre-aggregated per tax-id key and
    period before they meet the registry snapshot."""
    pre = (
        with_period(complaints)
        .groupBy(id_key("cnpj_if").alias("id_key"), "year", "quarter")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(lenient_int(TOTAL)).alias("t"))
    )
    snap = latest_snapshot(registry).select("id_key", "segmento")
    joined = pre.join(snap, "id_key")
    return (
        joined.rollup("segmento", "year", "quarter")
        .agg(
            F.grouping_id().alias("gid"),
            F.sum("n").cast("bigint").alias("complaint_rows"),
            F.sum("t").cast("bigint").alias("total_reclamacoes"),
        )
        .select(
            F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
            .cast("int")
            .alias("level"),
            "segmento",
            "year",
            "quarter",
            "complaint_rows",
            "total_reclamacoes",
        )
    )


def segment_quarter_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_rollup(_complaints(spark, tables_dir), read_table(spark, tables_dir, "bank_registry"))


def conglomerates_by_name(df: DataFrame) -> DataFrame:
    """Complaint rows without a tax id, by normalised name and year."""
    return (
        df.filter(F.col("cnpj_if").isNull())
        .groupBy(name_key("institui__o_financeira").alias("name_key"), year_of("ano").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("complaint_rows"),
            F.sum(lenient_int(TOTAL)).cast("bigint").alias("total_reclamacoes"),
        )
    )


def conglomerate_complaints_by_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conglomerates_by_name(_complaints(spark, tables_dir))


CONGLOMERATE_COMPLAINTS_BY_NAME_SQL = f"""
SELECT {q.name_key('institui__o_financeira')} AS name_key, {q.lenient_int('ano')} AS year,
       count(*) AS complaint_rows, CAST(sum({q.lenient_int(TOTAL)}) AS BIGINT) AS total_reclamacoes
FROM complaint_reports WHERE cnpj_if IS NULL GROUP BY 1, 2
"""


def index_check(df: DataFrame, abs_tol: float = 0.005, rel_tol: float = 0.001) -> DataFrame:
    """Per quarter file: rows, rows whose index can be recomputed, and those
    whose reported index differs from complaints / clients × 1e6."""
    reported = decimal_ptbr("_ndice")
    tr, tc = lenient_int(TOTAL), lenient_int(CLIENTS)
    checked = reported.isNotNull() & tr.isNotNull() & tc.isNotNull() & (tc > 0)
    recomputed = F.try_divide(tr.cast("double"), tc.cast("double")) * F.lit(1_000_000.0)
    mismatch = checked & (F.abs(reported - recomputed) > F.lit(abs_tol) + F.lit(rel_tol) * recomputed)
    return df.groupBy("data_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(checked, 1)).alias("checked"),
        F.count(F.when(mismatch, 1)).alias("mismatches"),
    )


def index_recompute_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_check(_complaints(spark, tables_dir))


_REP, _TR, _TC = q.decimal_ptbr("_ndice"), q.lenient_int(TOTAL), q.lenient_int(CLIENTS)
INDEX_RECOMPUTE_CHECK_SQL = f"""
SELECT data_file, count(*) AS rows,
  count(CASE WHEN rep IS NOT NULL AND tr IS NOT NULL AND tc IS NOT NULL AND tc > 0 THEN 1 END) AS checked,
  count(CASE WHEN rep IS NOT NULL AND tr IS NOT NULL AND tc IS NOT NULL AND tc > 0
              AND abs(rep - tr / tc * 1000000.0) > 0.005 + 0.001 * (tr / tc * 1000000.0) THEN 1 END) AS mismatches
FROM (SELECT data_file, {_REP} AS rep, {_TR} AS tr, {_TC} AS tc FROM complaint_reports) c GROUP BY data_file
"""


def late_rows(df: DataFrame) -> DataFrame:
    """Rows delivered in the file of a later quarter than the one they report."""
    rows = with_period(df).withColumns({"fy": file_year("data_file"), "fq": file_quarter("data_file")})
    late = (F.col("fy") * 4 + F.col("fq")) > (F.col("year") * 4 + F.col("quarter"))
    return (
        rows.filter(late)
        .groupBy(
            F.col("year").alias("row_year"),
            F.col("quarter").alias("row_quarter"),
            F.col("fy").alias("file_year"),
            F.col("fq").alias("file_quarter"),
        )
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def late_complaint_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_rows(_complaints(spark, tables_dir))


_FY = "CAST(NULLIF(regexp_extract(data_file, '([0-9]{4})_tri_([0-9]{2})', 1), '') AS INTEGER)"
_FQ = "CAST(NULLIF(regexp_extract(data_file, '([0-9]{4})_tri_([0-9]{2})', 2), '') AS INTEGER)"
LATE_COMPLAINT_ROWS_SQL = f"""
SELECT year AS row_year, quarter AS row_quarter, fy AS file_year, fq AS file_quarter, count(*) AS rows
FROM (SELECT *, {_FY} AS fy, {_FQ} AS fq FROM ({_PERIOD_ROWS}) p) x
WHERE fy * 4 + fq > year * 4 + quarter GROUP BY 1, 2, 3, 4
"""


def bank_quarter_totals(complaints: DataFrame, registry: DataFrame) -> DataFrame:
    """Totals per registered tax-id key, year and quarter text; each complaint
    row counts once however often the bank is listed.  Aggregates first, then
    keeps keys the registry lists (a semi-join on distinct keys)."""
    pre = complaints.groupBy(
        id_key("cnpj_if").alias("id_key"), lenient_int("ano").alias("ano"), F.col("trimestre")
    ).agg(
        F.count(F.lit(1)).alias("complaint_rows"),
        F.sum(lenient_int(TOTAL)).cast("bigint").alias("total_reclamacoes"),
        F.sum(lenient_int(CLIENTS)).cast("bigint").alias("total_clientes"),
    )
    banks = registry.filter(F.col("cnpj").isNotNull()).select(id_key("cnpj").alias("id_key")).distinct()
    return pre.filter(F.col("id_key").isNotNull()).join(banks, "id_key", "left_semi")


def bank_quarter_complaints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bank_quarter_totals(_complaints(spark, tables_dir), read_table(spark, tables_dir, "bank_registry"))


BANK_QUARTER_COMPLAINTS_SQL = f"""
SELECT {q.id_key('cnpj_if')} AS id_key, {q.lenient_int('ano')} AS ano, trimestre, count(*) AS complaint_rows,
       CAST(sum({_TR}) AS BIGINT) AS total_reclamacoes, CAST(sum({_TC}) AS BIGINT) AS total_clientes
FROM complaint_reports
WHERE {q.id_key('cnpj_if')} IN (SELECT {q.id_key('cnpj')} FROM bank_registry WHERE cnpj IS NOT NULL)
GROUP BY 1, 2, 3
"""

# --- latest figures --------------------------------------------------------

_LATEST_KEY = ["entity", "ano", "trimestre", "categoria", "tipo"]
_BIG = 9_223_372_036_854_775_807


def figure_rows(df: DataFrame) -> DataFrame:
    """Complaint rows in the shape of the current-figures table."""
    return df.select(
        entity_key("cnpj_if", "institui__o_financeira").alias("entity"),
        "ano",
        "trimestre",
        "categoria",
        "tipo",
        "cnpj_if",
        F.col("institui__o_financeira").alias("instituicao_financeira"),
        F.col("_ndice").alias("indice"),
        lenient_int(TOTAL).alias("total_reclamacoes"),
        lenient_int(CLIENTS).alias("total_clientes"),
        "data_file",
    )


def pick_latest(rows: DataFrame) -> DataFrame:
    """One row per institution, period, category and type: the row of the
    latest quarter file wins; ties go to the greatest complaint count, then
    client count (nulls lowest), then the smallest tax id, name and index
    text.

    A single ``min`` over an ordering struct picks the winner, so the merge is
    an aggregation with map-side combine, not a window over each key's rows.
    Idempotent: picking again from a result plus the same rows changes
    nothing.
    """
    fo = file_year("data_file") * 4 + file_quarter("data_file")
    order = F.struct(
        F.coalesce(-fo.cast("long"), F.lit(_BIG)).alias("o1"),
        F.coalesce(-F.col("total_reclamacoes").cast("long"), F.lit(_BIG)).alias("o2"),
        F.coalesce(-F.col("total_clientes").cast("long"), F.lit(_BIG)).alias("o3"),
        "cnpj_if",
        "instituicao_financeira",
        "indice",
        "data_file",
        "total_reclamacoes",
        "total_clientes",
    )
    best = rows.groupBy(*_LATEST_KEY).agg(F.min(order).alias("w"))
    return best.select(
        *_LATEST_KEY,
        "w.cnpj_if",
        "w.instituicao_financeira",
        "w.indice",
        "w.total_reclamacoes",
        "w.total_clientes",
        "w.data_file",
    )


def latest_figures(df: DataFrame) -> DataFrame:
    """Current figures computed in one pass over raw complaint rows."""
    return pick_latest(figure_rows(df))


def merge_latest_figures(spark: SparkSession, lake: Lake, complaints: DataFrame, table: str = "complaints_current"):
    """Merge raw complaint rows into the current-figures table: changed keys
    are updated, new keys inserted; a rerun on the same rows changes nothing."""
    return merge_versioned(spark, lake, lake.trusted_db, table, figure_rows(complaints), pick_latest)


def complaints_latest_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_latest_figures(spark, Lake.scratch(spark, "current"), _complaints(spark, tables_dir))


COMPLAINTS_LATEST_UPSERT_SQL = f"""
SELECT entity, ano, trimestre, categoria, tipo, cnpj_if, instituicao_financeira, indice,
       total_reclamacoes, total_clientes, data_file FROM (
  SELECT {q.entity('cnpj_if', 'institui__o_financeira')} AS entity, ano, trimestre, categoria, tipo, cnpj_if,
         institui__o_financeira AS instituicao_financeira, _ndice AS indice,
         {_TR} AS total_reclamacoes, {_TC} AS total_clientes, data_file,
         row_number() OVER (PARTITION BY {q.entity('cnpj_if', 'institui__o_financeira')}, ano, trimestre, categoria, tipo
           ORDER BY {_FY} * 4 + {_FQ} DESC NULLS LAST, {_TR} DESC NULLS LAST, {_TC} DESC NULLS LAST,
                    cnpj_if ASC NULLS FIRST, institui__o_financeira ASC NULLS FIRST, _ndice ASC NULLS FIRST,
                    data_file ASC NULLS FIRST) AS rn
  FROM complaint_reports) t WHERE rn = 1
"""

# --- estimates -------------------------------------------------------------


def distinct_institutions(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct institutions per period."""
    return (
        with_period(df)
        .groupBy("year", "quarter")
        .agg(
            F.approx_count_distinct(entity_key("cnpj_if", "institui__o_financeira"), rsd)
            .cast("double")
            .alias("distinct_institutions")
        )
    )


def approx_distinct_institutions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_institutions(_complaints(spark, tables_dir))


def index_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the index per year
    (rank error at most rows / accuracy)."""
    rows = df.withColumns({"year": year_of("ano"), "v": decimal_ptbr("_ndice")}).filter(
        F.col("year").isNotNull() & F.col("v").isNotNull()
    )
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("v", [0.5, 0.9], accuracy).alias("p"),
    ).select("year", "rows", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


def approx_index_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_quantiles(_complaints(spark, tables_dir))


def heavy_hitters(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Institutions holding at least ``share`` of all rows, with estimated counts.

    One pass with a sketch of frequent items, merged from one sketch per task.  It
    tracks so many institutions that counts are off by far less than a tenth of the
    limit; those estimated less than a twentieth below it are reported too, so
    that none at the limit is missed.
    """
    entities = df.select(entity_key("cnpj_if", "institui__o_financeira").alias("entity"))
    most, tracked = int(2 / share), min(1_000_000, int(400 / share))
    top = entities.select(F.expr(f"approx_top_k(entity, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    found = top.select(F.explode("top").alias("t"), "n").filter(F.col("t.count") >= F.lit(0.95 * share) * F.col("n"))
    return found.select(F.col("t.item").alias("entity"), F.col("t.count").cast("double").alias("est_rows"))


def approx_heavy_hitters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitters(_complaints(spark, tables_dir))


SEGMENT_QUARTER_ROLLUP_SQL = f"""
WITH k AS (
  SELECT {q.id_key('cnpj')} AS id_key, segmento,
         regexp_extract(data_file, 'Enquadramento_([0-9]{{4}})_([0-9]{{2}})', 1) AS y,
         regexp_extract(data_file, 'Enquadramento_([0-9]{{4}})_([0-9]{{2}})', 2) AS m,
         {q.name_key('nome')} AS name_key
  FROM bank_registry WHERE cnpj IS NOT NULL
), snap AS (
  SELECT id_key, segmento FROM (
    SELECT *, row_number() OVER (PARTITION BY id_key ORDER BY
      CASE WHEN y <> '' THEN make_date(CAST(y AS INTEGER), CAST(m AS INTEGER), 1) END DESC NULLS LAST,
      name_key DESC NULLS LAST, segmento DESC NULLS LAST) AS rn FROM k) t WHERE rn = 1
), c AS (
  SELECT {q.id_key('cnpj_if')} AS id_key, year, quarter, {q.lenient_int(TOTAL)} AS t FROM ({_PERIOD_ROWS}) p
)
SELECT CAST(CASE grouping(segmento, year, quarter) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER)
         AS level, segmento, year, quarter, count(*) AS complaint_rows, CAST(sum(t) AS BIGINT) AS total_reclamacoes
FROM c JOIN snap ON c.id_key = snap.id_key
GROUP BY ROLLUP (segmento, year, quarter)
"""
