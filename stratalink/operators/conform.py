"""Project loosely named raw tables onto fixed, typed contracts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratalink.functions.columns import quoted
from stratalink.functions.numbers import to_type

Converter = Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """One contract column: its name, Spark type, the source names it may come
    from (tried in order, ignoring case) and an optional text converter."""

    name: str
    type: str = "string"
    aliases: tuple[str, ...] = ()
    convert: Converter | None = None

    def candidates(self) -> tuple[str, ...]:
        return self.aliases or (self.name,)


@dataclass(frozen=True)
class Contract:
    """An ordered list of fields; the output has exactly these columns."""

    table: str
    fields: tuple[Field, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, _spark_type(f.type), True) for f in self.fields])


def _spark_type(name: str) -> T.DataType:
    return T._parse_datatype_string(name)


def select_by_alias(columns: Sequence[str], candidates: Sequence[str]) -> str | None:
    """The first candidate the table has, ignoring case; None if it has none.

    The choice is made once per table, never per row: rows of a stacked table
    whose layout used another spelling read null in the chosen column.
    """
    by_lower: dict[str, str] = {}
    for c in columns:
        by_lower.setdefault(c.lower(), c)
    for cand in candidates:
        hit = by_lower.get(cand.lower())
        if hit is not None:
            return hit
    return None


def conform_column(df: DataFrame, f: Field) -> Column:
    """Expression for one contract column over ``df``."""
    source = select_by_alias(df.columns, f.candidates())
    if source is None:
        return F.lit(None).cast(f.type).alias(f.name)
    c = quoted(source)
    if f.convert is not None:
        c = f.convert(c)
    elif f.type != "string":
        c = to_type(c, f.type)
    return c.cast(f.type).alias(f.name)


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """One projection onto the contract: rename, convert, typed null for an
    absent column, drop every other column.  Keeps the row count."""
    return df.select(*[conform_column(df, f) for f in contract.fields])


def project_typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Strict projection: every schema column must exist; cast and order."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[quoted(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def cast_all_string(df: DataFrame) -> DataFrame:
    """Every column as text in one projection; null stays null."""
    return df.select(*[quoted(c).cast("string").alias(c) for c in df.columns])


def drop_incomplete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no null (or NaN) in ``subset`` (all columns by default);
    an empty string counts as present."""
    cols = list(subset) if subset is not None else df.columns
    if not cols:
        return df
    cond = None
    for c in cols:
        term = quoted(c).isNotNull()
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            term = term & ~F.isnan(quoted(c))
        cond = term if cond is None else cond & term
    return df.filter(cond)


def stringify_values(df: DataFrame, null_token: str | None = None) -> DataFrame:
    """Render every value as text for a text-only sink.  Null stays null unless
    a token is given."""
    out = []
    for c in df.columns:
        v = quoted(c).cast("string")
        if null_token is not None:
            v = F.coalesce(v, F.lit(null_token))
        out.append(v.alias(c))
    return df.select(*out)
