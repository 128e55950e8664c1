"""Company tax id (CNPJ) spelling and check digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratalink.functions.columns import as_column

# Spellings of a tax id, tested in this order on the text as written.
CNPJ_FORMATS = (
    ("root_dotted", r"^[0-9]{2}\.[0-9]{3}\.[0-9]{3}\z"),
    ("root_digits", r"^[0-9]{8}\z"),
    ("full_dotted", r"^[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}\z"),
    ("full_digits", r"^[0-9]{14}\z"),
    ("short_digits", r"^[0-9]{1,7}\z"),
)

# Check-digit weights of the CNPJ: the first digit weighs digits 1-12, the
# second digits 1-13.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def cnpj_format(c: Column | str) -> Column:
    """Classify how a tax id is written: null, one of ``CNPJ_FORMATS`` or other."""
    c = as_column(c)
    out = F.when(c.isNull(), F.lit("null"))
    for name, pattern in CNPJ_FORMATS:
        out = out.when(c.rlike(pattern), F.lit(name))
    return out.otherwise(F.lit("other"))


def cnpj_digits14(c: Column | str) -> Column:
    """The 14 digits of a full tax id after removing ``.``, ``/`` and ``-``;
    null when the rest is not exactly 14 ASCII digits."""
    d = F.regexp_replace(as_column(c), "[./-]", "")
    return F.when(d.rlike(r"^[0-9]{14}\z"), d)


def _check_digit(digits: Column, weights: tuple[int, ...]) -> Column:
    total = None
    for i, w in enumerate(weights):
        term = F.substring(digits, i + 1, 1).cast("int") * F.lit(w)
        total = term if total is None else total + term
    r = total % 11
    return F.when(r < 2, F.lit(0)).otherwise(11 - r)


def cnpj_check_valid(digits14: Column | str) -> Column:
    """True when digits 13 and 14 equal the computed check digits."""
    d = as_column(digits14)
    first = _check_digit(d, FIRST_CHECK_WEIGHTS)
    second = _check_digit(d, SECOND_CHECK_WEIGHTS)
    return (F.substring(d, 13, 1).cast("int") == first) & (F.substring(d, 14, 1).cast("int") == second)
