from pyspark.sql import functions as F

from stratalink.plans.delivery import BANK_DELIVERY_SQL, bank_delivery_job, link_banks
from stratalink.plans.presets import BANKS, COMPLAINTS, DELIVERY_COLUMNS, REVIEWS
from stratalink.operators.conform import conform
from stratalink.operators.joins import skew_safe_join
from stratalink.sinks.lake import Lake, write_table

from oracle import assert_same_rows


def test_bank_delivery_matches_sql(spark, sf01):
    out = bank_delivery_job(spark, sf01)
    assert out.columns == DELIVERY_COLUMNS
    n = assert_same_rows(out, sf01, BANK_DELIVERY_SQL)
    assert n > 0


def test_bank_delivery_odd_rows(spark, odd):
    assert_same_rows(bank_delivery_job(spark, odd), odd, BANK_DELIVERY_SQL)


def test_fanout_and_unmatched(spark):
    banks = spark.createDataFrame(
        [("11.111.111", "Banco A - Prudencial", "S1"), ("22222222", "Banco B", "S2"), (None, None, "S3")],
        "cnpj string, nome string, segmento string",
    )
    reviews = spark.createDataFrame(
        [("BANCO A", "S1", "90", "3,8"), ("banco a", None, "80", "n/d"), ("ORPHAN", None, "70", "1")],
        "nome string, segmento string, match_percent string, geral string",
    )
    complaints = spark.createDataFrame(
        [("2021", "1º", "011111111"), ("2021", "2º", "11111111"), ("2022", "3º", "11.111.111"), ("2021", "1º", "999")],
        "ano string, trimestre string, cnpj_if string",
    )
    out = link_banks(conform(banks, BANKS), conform(reviews, REVIEWS), conform(complaints, COMPLAINTS))
    counts = {r["nome"]: r["n"] for r in out.groupBy("nome").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"Banco A - Prudencial": 6, "Banco B": 1, None: 1}


def test_hot_keys_are_split_without_changing_the_join(spark):
    small = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", None)], "k string, v string")
    # one key holds most rows of the big side
    big = spark.createDataFrame([("a", i) for i in range(300)] + [("b", 1), (None, 2), ("c", 3)], "k string, i int")
    for how in ("inner", "left"):
        salted, plain = skew_safe_join(big, small, ["k"], how, salt_buckets=4), big.join(small, "k", how)
        assert salted.count() == plain.count()
        assert salted.exceptAll(plain).isEmpty()


def test_registered_tables_are_read_by_name(spark, odd):
    lake = Lake.scratch(spark, "named")
    one = spark.createDataFrame([("1", "ONLY BANK", "S1", "f")], "cnpj string, nome string, segmento string, data_file string")
    write_table(spark, one, lake, lake.raw_db, "bank_registry")
    assert {r.nome for r in bank_delivery_job(spark, odd, lake.raw_db).select("nome").collect()} == {"ONLY BANK"}
