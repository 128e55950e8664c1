"""Values that are rare but ordinary give their defined result, never an error."""

import datetime

import pytest
from pyspark.sql import functions as F

from stratalink.functions.numbers import count_ptbr, decimal_ptbr, lenient_int
from stratalink.functions.periods import listing_month
from stratalink.functions.taxid import cnpj_format
from stratalink.plans import complaints, intake, landing, profiles
from stratalink.sinks.lake import Lake

FIGURES = "data_file string, _ndice string, quantidade_total_de_reclama__es string, quantidade_total_de_clientes___ccs_e_scr string"


def test_index_check_with_zero_clients(spark):
    rows = spark.createDataFrame([("f", "1,00", "5", "0"), ("f", "5.000.000,00", "5", "1")], FIGURES)
    assert tuple(complaints.index_check(rows).first()) == ("f", 2, 1, 0)


def test_months_that_do_not_exist(spark):
    names = spark.createDataFrame([("Enquadramento_2023_13",), ("Enquadramento_2023_00",), ("Enquadramento_2023_12",)], "f string")
    assert [r[0] for r in names.select(listing_month("f")).collect()] == [None, None, datetime.date(2023, 12, 1)]


def test_trailing_line_end_is_not_part_of_a_number(spark):
    row = spark.createDataFrame([("12\n",)], "t string")
    assert tuple(row.select(decimal_ptbr("t"), lenient_int("t"), count_ptbr("t"), cnpj_format("t")).first()) == (None, None, None, "other")


def test_columns_of_an_empty_table_are_profiled(spark):
    got = profiles.null_profile({"t": spark.createDataFrame([], "a string, b int")}).orderBy("column").collect()
    assert [tuple(r) for r in got] == [("t", "a", 0, 0, 0, 0), ("t", "b", 0, 0, 0, 0)]


def test_repeated_headers_get_free_names(spark):
    row = spark.createDataFrame([(["a", "a", "a.1", "a"],)], "h array<string>")
    assert row.select(landing.payload_keys(F.col("h"))).first()[0] == ["a", "a.2", "a.1", "a.3"]


def test_families_of_empty_payloads_and_keys_by_case(spark):
    rows = spark.createDataFrame(
        [("Bancos/a", "{}"), ("Reclamacoes/b", '{"cnpj": "1", "CNPJ": "2"}'), ("Reclamacoes/b", '{"cnpj": "1"}')], "data_file string, raw_data string"
    )
    got = {tuple(r) for r in landing.expand_landed(spark, rows, Lake.scratch(spark, "expand")).collect()}
    assert got == {("bancos", 0, 1, 1), ("reclamacoes", 2, 2, 1)}


def test_inferred_types_are_applied(spark):
    text = spark.createDataFrame([("007", "1.5", "x", "3000000000", None), ("", "2", "1", "1", ""), (None, None, "12\n", "2", None)], "`a.b` string, d string, s string, l string, none string")
    got = intake.with_inferred_types(text)
    assert [kind for _, kind in got.dtypes] == ["int", "double", "string", "bigint", "string"]
    assert [tuple(r) for r in got.collect()] == [(7, 1.5, "x", 3_000_000_000, None), (None, 2.0, "1", 1, ""), (None, None, "12\n", 2, None)]
