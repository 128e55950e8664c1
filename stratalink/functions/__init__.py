"""Column expressions: keys, number parsing, periods, tax ids, header names."""

from stratalink.functions.keys import digits_only, entity_key, id_key, name_key
from stratalink.functions.numbers import decimal_plain, decimal_ptbr, lenient_int, lenient_long
from stratalink.functions.periods import file_quarter, file_year, listing_month, quarter_of, year_of

__all__ = [
    "decimal_plain",
    "decimal_ptbr",
    "digits_only",
    "entity_key",
    "file_quarter",
    "file_year",
    "id_key",
    "lenient_int",
    "lenient_long",
    "listing_month",
    "name_key",
    "quarter_of",
    "year_of",
]
