"""Reporting periods carried as text in raw rows and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratalink.functions.columns import as_column
from stratalink.functions.numbers import lenient_int

QUARTER_FILE = r"([0-9]{4})_tri_([0-9]{2})"
LISTING_FILE = r"Enquadramento_([0-9]{4})_([0-9]{2})"


def year_of(ano: Column | str) -> Column:
    """Reported year under the lenient integer rule."""
    return lenient_int(ano)


def quarter_of(trimestre: Column | str) -> Column:
    """Quarter 1..4 from text such as ``3º`` or ``3``; other text gives null."""
    first = F.substring(as_column(trimestre), 1, 1)
    return F.when(first.isin("1", "2", "3", "4"), first.cast("int"))


def period_index(year: Column | str, quarter: Column | str) -> Column:
    """Consecutive integer per calendar quarter (Q1 of year y is 4*y)."""
    return as_column(year) * 4 + as_column(quarter) - 1


def file_year(data_file: Column | str) -> Column:
    """Year of a quarter file named ``.../YYYY_tri_QQ...``."""
    y = F.regexp_extract(as_column(data_file), QUARTER_FILE, 1)
    return F.when(y != "", y.cast("int"))


def file_quarter(data_file: Column | str) -> Column:
    """Quarter of a quarter file named ``.../YYYY_tri_QQ...``."""
    q = F.regexp_extract(as_column(data_file), QUARTER_FILE, 2)
    return F.when(q != "", q.cast("int"))


def listing_month(data_file: Column | str) -> Column:
    """First day of the month of a registry listing ``Enquadramento_YYYY_MM``;
    null for other names and for months that do not exist."""
    df = as_column(data_file)
    y = F.regexp_extract(df, LISTING_FILE, 1)
    m = F.regexp_extract(df, LISTING_FILE, 2)
    real = (y != "") & (y != "0000") & m.between("01", "12")
    return F.when(real, F.make_date(y.cast("int"), m.cast("int"), F.lit(1)))
