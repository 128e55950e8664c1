"""Single steps over whole tables equal their SQL statements."""

import pytest

from stratalink.plans import delivery, steps

from oracle import assert_same_rows

CASES = [
    (steps.scan_catalog_table, steps.REGISTRY_SQL),
    (steps.scan_parquet_recursive, steps.REGISTRY_SQL),
    (steps.scan_with_fallback, steps.REGISTRY_SQL),
    (steps.scan_parquet_or_empty, steps.REGISTRY_SQL),
    (steps.sink_external_table, steps.REGISTRY_SQL),
    (steps.sink_skip_empty, steps.REGISTRY_SQL),
    (steps.sink_parquet_overwrite, delivery.BANK_DELIVERY_SQL),
    (steps.derive_join_keys, steps.DERIVE_JOIN_KEYS_SQL),
    (steps.route_by_path, steps.ROUTE_BY_PATH_SQL),
    (steps.join_normalized_name, steps.JOIN_NORMALIZED_NAME_SQL),
    (steps.parse_decimal_ptbr, steps.PARSE_DECIMAL_PTBR_SQL),
    (steps.normalize_name, steps.NORMALIZE_NAME_SQL),
    (steps.normalize_digits, steps.NORMALIZE_DIGITS_SQL),
    (steps.lenient_cast, steps.LENIENT_CAST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_surrogate_ids_unique_and_load_time_shared(spark, sf001):
    ids = [r.id for r in steps.add_surrogate_id_step(spark, sf001).select("id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > 0
    stamps = steps.add_load_timestamp_step(spark, sf001).select("created_at").distinct().count()
    assert stamps == 1


def test_stringify_keeps_nulls(spark, odd):
    out = steps.stringify_values_step(spark, odd)
    assert all(t == "string" for _, t in out.dtypes)
    assert out.filter("ano IS NULL").count() == delivery.bank_delivery_job(spark, odd).filter("ano IS NULL").count()
    assert out.filter("ano = 'None' OR ano = 'nan'").count() == 0


def test_family_scans_and_globs(spark, sf01):
    glob = steps.scan_multi_glob(spark, sf01)
    fam = steps.scan_semicolon_latin1(spark, sf01)
    assert glob.exceptAll(fam).isEmpty() and fam.exceptAll(glob).isEmpty()
    assert steps.scan_tab_utf8(spark, sf01).count() > 0 and steps.scan_pipe_utf8(spark, sf01).count() > 0
