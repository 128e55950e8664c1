"""Equi-joins that stay fast when one key holds a large share of the rows.

Both sides are shuffled on the key, and the hot keys of the big side are
salted: their rows spread over sub-keys, and the matching rows of the other side
are repeated once per sub-key.  A key is hot when it holds more than
1/``max_hot_keys`` of the rows, so there are few of them, and a sketch of frequent
items finds them in one pass over the key column without a shuffle.  Without hot
keys the join is an ordinary one.  Broadcasting a whole side is left to Spark,
which knows its measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalink.functions.columns import quoted

DEFAULT_SALT_BUCKETS = 64
DEFAULT_MAX_HOT_KEYS = 200
_SALT, _ITEM, _FOUND = "__salt", "__item", "__found"


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that is shuffled, never broadcast.

    For sides that grow with the input: names and lists of words take few bytes in a
    shuffle, by which Spark judges, and many times as much in a broadcast, which the
    driver builds.
    """
    return df.hint("merge")


def hot_values(df: DataFrame, item: Column, max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> list:
    """Non-null values of ``item`` that more than 1/max_hot_keys of its rows hold.

    The sketch tracks fifty times as many values as can be hot, so it misses none;
    a value a little below the limit may come too.
    """
    rows = df.select(item.alias(_ITEM)).filter(F.col(_ITEM).isNotNull())
    top = rows.select(F.expr(f"approx_top_k({_ITEM}, {max_hot_keys}, {50 * max_hot_keys})").alias("top"), F.count(_ITEM).alias("n")).first()
    return [t["item"] for t in top["top"] or () if t["count"] * max_hot_keys > top["n"]]


def _row_salt(df: DataFrame, buckets: int) -> Column:
    """A sub-key per row that is the same when a task runs again.  It depends on the row
    and its partition, so repeats of one row spread too."""
    return F.pmod(F.xxhash64(*[quoted(c) for c in df.columns], F.spark_partition_id()), F.lit(buckets)).cast("int")


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """Join ``big`` (possibly skewed) with ``small`` on equal ``keys``.

    ``how`` is ``inner`` or ``left`` (keeping every ``big`` row).  Null keys
    never match.  The output holds the key columns once.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports inner and left joins")
    keys = list(keys)
    item = F.when(~F.array_contains(F.array(*[quoted(k).isNull() for k in keys]), True), F.xxhash64(*[quoted(k) for k in keys]))
    hot = hot_values(big, item, max_hot_keys)
    if not hot:
        return big.join(small, keys, how)
    is_hot = F.coalesce(item.isin(hot), F.lit(False))
    big = big.withColumn(_SALT, F.when(is_hot, _row_salt(big, salt_buckets)).otherwise(0))
    every = F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    return big.join(small.withColumn(_SALT, F.explode(every)), [*keys, _SALT], how).drop(_SALT)


def left_join_preserving_small(
    small: DataFrame, big: DataFrame, key: str, big_columns: Sequence[str], salt_buckets: int = DEFAULT_SALT_BUCKETS
) -> DataFrame:
    """``small LEFT JOIN big`` with the hot keys of ``big`` split.

    A row of ``small`` with a hot key is sent to every sub-key.  ``big`` has rows of
    that key, so at least one copy finds a match, and copies that find none are
    dropped.  Each side is read once, and ``big``'s key column once more.
    """
    columns = small.columns + [c for c in big_columns if c not in small.columns]
    hot = hot_values(big, quoted(key))
    big = big.select(key, *big_columns)
    if not hot:
        return small.join(big, key, "left").select(*columns)
    is_hot = F.coalesce(quoted(key).isin(hot), F.lit(False))
    big = big.withColumns({_SALT: F.when(is_hot, _row_salt(big, salt_buckets)).otherwise(0), _FOUND: F.lit(True)})
    every = F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    joined = small.withColumn(_SALT, F.explode(every)).join(big, [key, _SALT], "left")
    return joined.filter(F.col(_FOUND).isNotNull() | ~is_hot).select(*columns)
