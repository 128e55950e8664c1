"""Record linkage on normalised keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalink.functions.columns import quoted


def derive_keys(df: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Add normalised key columns, keeping the originals."""
    return df.withColumns(keys)


def join_normalized(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    normalizer: Callable[[Column], Column],
    how: str = "left",
    key_name: str = "__key",
) -> DataFrame:
    """Join on ``normalizer(left_on) == normalizer(right_on)``.

    Null keys never match and repeated keys multiply rows.  The derived key is
    kept once, as ``key_name``; drop it when it is no longer needed.
    """
    lk = left.withColumn(key_name, normalizer(quoted(left_on)))
    rk = right.withColumn(key_name, normalizer(quoted(right_on)))
    return lk.join(rk, key_name, how)


def _suffix_shared(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    shared = (set(left.columns) & set(right.columns)) - {lo for lo, ro in on if lo == ro}
    lsel = [quoted(c).alias(c + "_x" if c in shared else c) for c in left.columns]
    rsel = [quoted(c).alias(c + "_y" if c in shared else c) for c in right.columns if (c, c) not in on]
    return left.select(*lsel), right.select(*rsel)


def join_if_possible(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> tuple[DataFrame, bool]:
    """Left-join ``right`` on ``left_on == right_on`` (nulls equal) when both
    sides have rows and both key columns exist; otherwise pass ``left``
    through.  Column names present on both sides take suffixes ``_x``/``_y``.
    Returns the result and whether the join ran."""
    if left_on not in left.columns or right_on not in right.columns:
        return left, False
    if left.isEmpty() or right.isEmpty():
        return left, False
    pairs = [(left_on, right_on)]
    lx, ry = _suffix_shared(left, right, pairs)
    lkey = left_on + "_x" if left_on in right.columns and left_on != right_on else left_on
    rkey = right_on + "_y" if right_on in left.columns and left_on != right_on else right_on
    if left_on == right_on:
        ry = ry.withColumnRenamed(right_on, "__rkey") if right_on in ry.columns else ry.select(
            "*", quoted(right_on).alias("__rkey")
        )
        joined = lx.join(ry, lx[lkey].eqNullSafe(F.col("__rkey")), "left").drop("__rkey")
        return joined, True
    joined = lx.join(ry, lx[lkey].eqNullSafe(ry[rkey]), "left")
    return joined, True
