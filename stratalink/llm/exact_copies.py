"""Exact copies of texts, found with two passes over a Bloom filter.

Most texts occur once, and need not be compared with anything.  The first pass
sets a few filter positions per text and keeps those that were set more than once;
the second finds the texts all of whose positions were.  Every repeated text is
among these.  Only they are shuffled to meet their equals; all other rows go
straight to the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.llm.frames import quoted, table, without
from stratalink.llm.texts import mix
from stratalink.sinks.lake import materialize

POSITIONS = 3
BITS_PER_TEXT = 16
#: The filter is broadcast, so its size is bounded: 64 MB by default.  A larger corpus
#: fills it, more single texts take the way of the repeated ones, and results stay the same.
MOST_BITS = 1 << 29
SLICE = 1 << 18

EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), ranked AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM ranked
"""


def digest() -> Column:
    """SHA-256 of the column ``text`` without white space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "").cast("binary"), 256))


def length() -> Column:
    return F.char_length(F.coalesce("text", F.lit(""))).cast("bigint")


def positions(keys: np.ndarray, bits: int) -> np.ndarray:
    """The filter positions of 64-bit keys, one row per key; ``bits`` is a power of two.
    The positions of one key differ."""
    step = mix(keys) | np.uint64(1)
    return (keys[:, None] + np.arange(POSITIONS, dtype=np.uint64) * step[:, None]) & np.uint64(bits - 1)


def positions_set_twice(keys: DataFrame, rows: int, most_bits: int) -> np.ndarray:
    """First pass: a bit array of the positions that more than one row of ``keys`` (column ``key``) sets.

    Tasks send their positions, four bytes each, to the slice of the filter they
    fall in.  A slice is counted batch by batch, so its memory is fixed.
    """
    bits = min(most_bits, max(SLICE, 1 << (rows * BITS_PER_TEXT - 1).bit_length()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.sort(positions(batch.column(0).to_numpy().view(np.uint64), bits).ravel())
            slices, first = np.unique(at // np.uint64(SLICE), return_index=True)
            parts = np.split((at % np.uint64(SLICE)).astype(np.uint32), first[1:])
            yield pa.RecordBatch.from_pydict({"slice": pa.array(slices.astype(np.int32)), "places": pa.array([p.tobytes() for p in parts], pa.binary())})

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLICE, dtype=np.uint8)
        for batch in batches:
            for places in batch.column("places"):
                found = np.bincount(np.frombuffer(places.as_buffer(), dtype=np.uint32), minlength=SLICE)
                seen = np.minimum(seen + np.minimum(found, 2), 2).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"slice": pa.array([key[0].as_py()], pa.int32()), "twice": pa.array([np.packbits(seen > 1).tobytes()], pa.binary())})

    slices = keys.select("key").mapInArrow(deal, "slice int, places binary").groupBy("slice").applyInArrow(count, "slice int, twice binary")
    twice = np.zeros((bits // SLICE, SLICE // 8), dtype=np.uint8)
    for part in slices.toLocalIterator():
        twice[part["slice"]] = np.frombuffer(part["twice"], dtype=np.uint8)
    return twice.ravel()


def maybe_repeated(spark: SparkSession, twice: np.ndarray, key: Column) -> Column:
    """Second pass: true where all positions of ``key`` were set more than once."""
    shared = spark.sparkContext.broadcast(twice)

    @F.pandas_udf("boolean")
    def test(keys: pd.Series) -> pd.Series:
        at = positions(keys.to_numpy().view(np.uint64), len(shared.value) * 8)
        held = shared.value[(at >> np.uint64(3)).astype(np.int64)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))
        return pd.Series((held & 1).all(axis=1))

    return test(key)


def find_exact_copies(docs: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``docs``.

    Texts are equal if they are the same without their white space; null and blank
    texts are all equal.  Of equal texts the longest original stays, of these the one
    with the smallest doc_id, rows without doc_id last; of repeated rows exactly one.

    A group's size and first row are found by partial sums, so copies cost one
    row per task.  Groups of more than a thousandth of all rows, of which there are
    fewer than a thousand, are broadcast to their rows; the others are joined.
    """
    spark = docs.sparkSession
    marks = docs.select("doc_id", length().alias("n_chars"), digest().alias("digest"), F.monotonically_increasing_id().alias("row"))
    marks = materialize(marks.withColumn("key", F.xxhash64("digest")), "digests")
    rows = marks.count()
    maybe = maybe_repeated(spark, positions_set_twice(marks, rows, most_bits), F.col("key"))
    marks = materialize(marks.withColumn("maybe", maybe).drop("key"), "candidates")

    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = marks.filter("maybe").groupBy("digest").agg(F.count("row").alias("group_size"), F.min(order).alias("first"))
    groups = groups.select("digest", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"))
    groups = materialize(groups.filter("group_size > 1"), "copies")
    is_large = F.col("group_size") * 1000 > rows
    met = marks.filter("maybe").join(F.broadcast(groups.filter(is_large)), "digest", "left")
    rest = met.filter("group_size is null").select(*marks.columns).join(groups.filter(~is_large), "digest", "left")
    single = marks.filter("not maybe").selectExpr("*", "1L AS group_size", "doc_id AS keep_id", "row AS keep_row")
    alone = F.col("group_size").isNull()
    return met.filter("group_size is not null").unionByName(rest).unionByName(single).select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as ``find_exact_copies`` does.

    Rows whose text cannot be repeated are passed on without a shuffle.  Of the
    others each task sends one row per text.
    """
    keyed = docs.select(F.struct(*[quoted(c) for c in docs.columns]).alias("doc"), "text", "doc_id").withColumn("digest", digest())
    keyed = keyed.withColumn("key", F.xxhash64("digest"))
    keys = materialize(keyed.select("key"), "keys")
    keyed = keyed.withColumn("maybe", maybe_repeated(docs.sparkSession, positions_set_twice(keys, keys.count(), most_bits), F.col("key")))
    order = F.struct(-length(), F.col("doc_id").isNull(), "doc_id", "text")
    kept = keyed.filter("maybe").groupBy("digest").agg(F.min_by("doc", order).alias("doc")).select("doc")
    return keyed.filter("not maybe").select("doc").unionByName(kept).select("doc.*")


def document_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy group of every document."""
    return find_exact_copies(table(spark, tables_dir, "documents"))
