"""Lenient number parsing for raw text columns.

Raw values arrive as text written by people and spreadsheets.  The rules here
never raise, whatever the session's ANSI setting: text that does not fit the
rule gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratalink.functions.columns import as_column

# A plain decimal: optional sign, digits with an optional fraction, or a bare
# fraction.  No exponent, no thousands separator, no NaN/Infinity.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# A number as people write it: optional sign, digits, which points may group by threes,
# and an optional fraction after a point or comma.  As many groups as fit are read.
WRITTEN_NUMBER = r"([+-]?)([0-9]{1,3}(?:\.[0-9]{3})*|[0-9]+)(?:[.,]([0-9]+))?"

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def decimal_ptbr(c: Column | str) -> Column:
    """Parse Brazilian-format decimals: ``1.234,56`` gives 1234.56.

    Removes every ``.``, turns ``,`` into ``.`` and reads the result as a
    double when it is a plain decimal number; anything else, or blank text,
    gives null.  A value written with a decimal point (``3.8``) therefore
    reads as 38.0: the rule is applied per column, never guessed per value.
    """
    t = F.trim(F.translate(as_column(c), ",.", "."))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def decimal_plain(c: Column | str) -> Column:
    """Parse decimals written with a point (``3.8``); other text gives null."""
    t = F.trim(as_column(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def written_number(c: Column | str, whole: bool = False) -> Column:
    """The number that a text stands for to its reader, as a double.

    ``1.234`` is 1234, ``9.841.0`` is 9841, and ``3.8`` and ``3,8`` are both 3.8: unlike the
    conversions of the trusted tables, this reads each text by itself.  ``whole`` drops the
    fraction.  Other text gives null.
    """
    t = F.trim(as_column(c))
    part = lambda i: F.regexp_extract(t, f"^{WRITTEN_NUMBER}\\z", i)
    number = F.concat(part(1), F.replace(part(2), F.lit("."), F.lit("")), *([] if whole else [F.lit("."), part(3), F.lit("0")]))
    return F.when(t.rlike(f"^{WRITTEN_NUMBER}\\z"), number.try_cast("double"))


def lenient_int(c: Column | str) -> Column:
    """Read integers the way a lenient (non-ANSI) cast does.

    Trims spaces; an optional sign, digits and an optional ``.`` with digits
    give the whole part truncated toward zero (``12.0`` and ``12.`` give 12,
    ``1.234`` gives 1, ``-7.9`` gives -7, ``.5`` gives 0).  Anything else
    (``1,5``, ``1e3``, ``1.234.567``, blanks) or a value outside the 32-bit
    range gives null.
    """
    t = F.trim(as_column(c))
    whole = F.regexp_replace(t, r"\.[0-9]*$", "")
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    as_long = whole.try_cast("long")
    in_range = as_long.between(INT32_MIN, INT32_MAX)
    # most values are short plain integers, which one test settles
    return F.when(t.rlike(r"^[0-9]{1,9}\z"), t.try_cast("int")).when(t.rlike(PLAIN_DECIMAL) & in_range, as_long.cast("int"))


def count_ptbr(c: Column | str) -> Column:
    """Read a count as written in Brazilian figures, as a 64-bit integer.

    ``1.234`` and ``1.234.567`` carry thousands separators (1234, 1234567);
    plain digits, optionally with a zero fraction (``12.0``), give their
    whole value.  Anything else, or blank text, gives null.
    """
    t = F.trim(as_column(c))
    grouped = t.rlike(r"^[0-9]{1,3}(\.[0-9]{3})+\z")
    plain = t.rlike(r"^[0-9]+(\.0*)?\z")
    return F.when(grouped, F.regexp_replace(t, r"\.", "").try_cast("long")).when(
        plain, F.regexp_replace(t, r"\.0*$", "").try_cast("long")
    )


def lenient_long(c: Column | str) -> Column:
    """Like :func:`lenient_int` but for the 64-bit range."""
    t = F.trim(as_column(c))
    whole = F.regexp_replace(t, r"\.[0-9]*$", "")
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(t.rlike(PLAIN_DECIMAL), whole.try_cast("long"))


def to_type(c: Column | str, type_name: str) -> Column:
    """Convert text to a contract type without ever raising."""
    c = as_column(c)
    if type_name in ("string",):
        return c.cast("string")
    if type_name in ("int", "integer"):
        return lenient_int(c)
    if type_name in ("bigint", "long"):
        return lenient_long(c)
    if type_name == "double":
        return decimal_plain(c)
    return c.try_cast(type_name)
