"""Safe column names for delivered headers, as array expressions.

A header is an array of field names.  The rules run inside Spark (one header
per file), so headers never need to travel to the driver to be renamed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratalink.functions.columns import as_column

MAX_NAME = 60
SUFFIX_STEM = 57


def blank_to_position(names: Column | str, template: str = "_c") -> Column:
    """Name blank header fields after their zero-based position (``_c3``)."""
    return F.transform(
        as_column(names),
        lambda n, i: F.when(F.coalesce(F.trim(n), F.lit("")) == "", F.concat(F.lit(template), i.cast("string"))).otherwise(n),
    )


def blank_to_unnamed(names: Column | str) -> Column:
    """Name blank header fields ``Unnamed: N`` (N zero-based), as spreadsheet
    readers do."""
    return blank_to_position(names, "Unnamed: ")


def safe_name(name: Column) -> Column:
    """Each character other than an ASCII letter, digit or ``_`` becomes ``_``;
    case is kept; the result is cut to 60 characters."""
    return F.substring(F.regexp_replace(name, "[^A-Za-z0-9_]", "_"), 1, MAX_NAME)


def unique_names(names: Column | str) -> Column:
    """Left to right, a name equal (ignoring case) to one already taken becomes
    its first 57 characters plus ``_1``, ``_2``, ... the lowest suffix not
    taken."""
    names = as_column(names)
    init = F.struct(
        F.array().cast("array<string>").alias("taken"),
        F.array().cast("array<string>").alias("out"),
    )

    def step(acc: Column, x: Column) -> Column:
        stem = F.substring(x, 1, SUFFIX_STEM)

        def candidate(k: Column) -> Column:
            return F.concat(stem, F.lit("_"), k.cast("string"))

        free = F.filter(
            F.sequence(F.lit(1), F.size(acc["taken"]) + 1),
            lambda k: ~F.array_contains(acc["taken"], F.lower(candidate(k))),
        )
        chosen = F.when(F.array_contains(acc["taken"], F.lower(x)), candidate(F.get(free, 0))).otherwise(x)
        return F.struct(
            F.concat(acc["taken"], F.array(F.lower(chosen))).alias("taken"),
            F.concat(acc["out"], F.array(chosen)).alias("out"),
        )

    return F.aggregate(names, init, step, lambda acc: acc["out"])


def safe_header(names: Column | str) -> Column:
    """Full header rule: blanks named by position, unsafe characters replaced,
    cut to 60, then made unique ignoring case."""
    return unique_names(F.transform(blank_to_position(names), safe_name))


def is_dropped_name(name: Column) -> Column:
    """Raw loads drop spreadsheet index columns: lower-cased name starts with
    ``unnamed``."""
    return F.lower(name).startswith("unnamed")
