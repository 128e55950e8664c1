"""Edge cases of the key and number rules."""

import pytest
from pyspark.sql import functions as F

from stratalink.functions.keys import digits_only, id_key, name_key
from stratalink.functions.numbers import decimal_ptbr, lenient_int
from stratalink.functions.periods import quarter_of
from stratalink.functions.taxid import cnpj_check_valid, cnpj_format
from stratalink.operators.conform import select_by_alias


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_decimal_ptbr(spark):
    got = _apply(spark, decimal_ptbr, ["1.234,56", "-0,5", "3.8", "1,2,3", "abc", "", None, " 3,8 ", "4", "n/d", "1e3"])
    assert got == [1234.56, -0.5, 38.0, None, None, None, None, 3.8, 4.0, None, None]


def test_lenient_int(spark):
    values = ["12", " 12 ", "12.0", "12.", "1.234", "-7.9", "1,5", " ", "1e3", "1.0E7", "1.234.567", "3000000000", ".5", None, "-0.5", "2147483647", "-2147483648"]
    got = _apply(spark, lenient_int, values)
    assert got == [12, 12, 12, 12, 1, -7, None, None, None, None, None, None, 0, None, 0, 2147483647, -2147483648]


def test_name_key(spark):
    values = ["Aurora - Prudencial", "São-José S.A.", "Prudencial X", "A Prudencialx", "A & B", "***", None, "  banco  x  "]
    assert _apply(spark, name_key, values) == ["AURORA", "SOJOS SA", "PRUDENCIAL X", "AX", "A  B", "", None, "BANCO  X"]


def test_id_key_and_digits(spark):
    assert _apply(spark, digits_only, ["01.234.567/0001-89", "n/a"]) == ["01234567000189", ""]
    assert _apply(spark, id_key, ["00416968", "416968", "000", "n/a", None, "11.651.021/0001-93"]) == [
        "416968",
        "416968",
        "0",
        "",
        None,
        "11651021000193",
    ]


def test_quarter(spark):
    assert _apply(spark, quarter_of, ["1º", "4", "5º", "", None, "2º trimestre"]) == [1, 4, None, None, None, 2]


def test_cnpj_rules(spark):
    fmts = _apply(spark, cnpj_format, ["11.101.482", "11101482", "11.651.021/0001-93", "11651021000193", "416968", None, " 11101482", "abc"])
    assert fmts == ["root_dotted", "root_digits", "full_dotted", "full_digits", "short_digits", "null", "other", "other"]
    # a valid full tax id (made up for the test): digits 11.222.333/0001-81
    assert _apply(spark, cnpj_check_valid, ["11222333000181", "11222333000182"]) == [True, False]


@pytest.mark.parametrize(
    "columns,candidates,expected",
    [(["Funcionario", "NOME"], ["nome", "funcionario"], "NOME"), (["x"], ["nome"], None), (["A", "a"], ["a"], "A")],
)
def test_select_by_alias(columns, candidates, expected):
    assert select_by_alias(columns, candidates) == expected
