"""The key and number rules written as portable SQL text.

Used to state what a query returns as plain SQL (DuckDB dialect, views named
after the tables), next to the query's Spark code.  The expressions mirror
:mod:`stratalink.functions.keys` and :mod:`stratalink.functions.numbers`.
"""

from __future__ import annotations

from stratalink.functions.numbers import WRITTEN_NUMBER

PLAIN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def name_key(x: str) -> str:
    return f"trim(regexp_replace(replace(upper({x}), ' PRUDENCIAL', ''), '[^A-Z0-9 ]', '', 'g'))"


def id_key(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN {d} = '' THEN '' ELSE coalesce(nullif(ltrim({d}, '0'), ''), '0') END)"


def decimal_ptbr(x: str) -> str:
    t = f"trim(replace(replace({x}, '.', ''), ',', '.'))"
    return f"(CASE WHEN regexp_full_match({t}, '{PLAIN}') THEN TRY_CAST({t} AS DOUBLE) END)"


def lenient_int(x: str) -> str:
    t = f"trim({x})"
    w = f"regexp_replace({t}, '\\.[0-9]*$', '')"
    w = f"(CASE WHEN {w} IN ('', '+', '-') THEN '0' ELSE {w} END)"
    v = f"TRY_CAST({w} AS BIGINT)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{PLAIN}') AND {v} BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST({v} AS INTEGER) END)"
    )


def written_number(x: str, whole: bool = False) -> str:
    t, part = f"trim({x})", lambda i: f"regexp_extract(trim({x}), '^{WRITTEN_NUMBER}$', {i})"
    fraction = "" if whole else f" || '.' || {part(3)} || '0'"
    return f"(CASE WHEN regexp_full_match({t}, '{WRITTEN_NUMBER}') THEN TRY_CAST({part(1)} || replace({part(2)}, '.', ''){fraction} AS DOUBLE) END)"


def quarter(x: str) -> str:
    return f"(CASE WHEN substr({x}, 1, 1) IN ('1', '2', '3', '4') THEN CAST(substr({x}, 1, 1) AS INTEGER) END)"


def entity(tax_id: str, name: str) -> str:
    return f"(CASE WHEN {tax_id} IS NOT NULL THEN 'id:' || {id_key(tax_id)} ELSE 'name:' || {name} END)"
