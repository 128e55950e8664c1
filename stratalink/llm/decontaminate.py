"""Benchmark passages in documents, found by winnowing.

A passage is ten consecutive words of a benchmark item.  Of every ten words,
which hold six overlapping 5-grams, the 5-gram with the least hash is kept as a
fingerprint, in documents and items alike; a shared passage therefore always
shares a fingerprint.  Fingerprints carry the word hashes around them, so after
the join each match is extended in place to the words it really covers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.llm.frames import add_columns, quoted, table
from stratalink.llm.texts import ALNUM, Words, mix
from stratalink.sinks.lake import materialize

PASSAGE = 10
GRAM = 5
REACH = PASSAGE - GRAM
FILTER_BITS = 22
PRINTS = "array<struct<gram: bigint, at: int, size: int, around: array<bigint>>>"


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, wherever texts begin."""
    total = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for j in range(size):
        total = mix(total + hashes[j : j + len(total)] + np.uint64(size))
    return total


def winnowed(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each fingerprint: the least 5-grams of every passage-long window."""
    values = grams(hashes, GRAM)
    windows = len(hashes) - PASSAGE + 1
    if windows < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    whole = np.zeros(windows, dtype=bool)  # windows that lie in one text
    ends = np.repeat(words.first[1:], words.counts())
    whole[:] = np.arange(windows) + PASSAGE <= ends[:windows]
    least = values[:windows].copy()
    for j in range(1, REACH + 1):
        np.minimum(least, values[j : j + windows], out=least)
    chosen = np.zeros(len(values), dtype=bool)
    for j in range(REACH + 1):
        chosen[j : j + windows] |= whole & (values[j : j + windows] == least)
    at = np.flatnonzero(chosen)
    return at, values[at]


def short_runs(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words within a text."""
    values = grams(hashes, size)
    at = np.flatnonzero(np.arange(len(values)) + size <= np.repeat(words.first[1:], words.counts())[: len(values)])
    return at, values[at]


def fingerprints(column: pa.Array, sizes: list[int], wanted: np.ndarray | None, edge: int) -> list:
    """Word count and fingerprints per text.

    ``sizes`` are the lengths of items shorter than a passage, which match as a
    whole; None stands for the text's own length.  Fingerprints whose low bits
    are not ``wanted`` cannot match and are left out.  ``edge`` fills the
    surroundings beyond the text.
    """
    words = Words(column, ALNUM)
    counts, hashes = words.counts(), words.hashes()
    found = [(*winnowed(words, hashes), GRAM)]
    for size in sizes if sizes is not None else range(1, PASSAGE):
        at, values = short_runs(words, hashes, size)
        if sizes is None:
            own = counts[np.searchsorted(words.first, at, side="right") - 1] == size
            at, values = at[own], values[own]
        found.append((at, values, -size))
    at = np.concatenate([f[0] for f in found])
    values = np.concatenate([f[1] for f in found])
    size = np.concatenate([np.full(len(f[0]), f[2]) for f in found])
    if wanted is not None:
        kept = wanted[(values & np.uint64(len(wanted) - 1)).astype(np.int64)]
        at, values, size = at[kept], values[kept], size[kept]
    text = np.searchsorted(words.first, at, side="right") - 1
    order = np.argsort(text, kind="stable")
    at, values, size, text = at[order], values[order], size[order], text[order]
    near = at[:, None] + np.arange(-REACH, PASSAGE)
    inside = (near >= words.first[text][:, None]) & (near < words.first[text + 1][:, None])
    around = np.full(near.shape, edge, dtype=np.uint64)
    around[inside] = hashes[near[inside]]
    rows = pa.StructArray.from_arrays(
        [
            pa.array(values.view(np.int64)),
            pa.array((at - words.first[text]).astype(np.int32)),
            pa.array(size.astype(np.int32)),
            pa.ListArray.from_arrays(np.arange(0, near.size + 1, near.shape[1], dtype=np.int32), pa.array(around.ravel().view(np.int64))),
        ],
        names=["gram", "at", "size", "around"],
    )
    return [counts, pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32), rows)]


def extended(prints: DataFrame, *columns: str) -> DataFrame:
    """``columns``, and every passage that holds the fingerprint: its words ``start`` to
    ``stop`` and a hash of them (``passage``).  A short item is one passage."""
    around = f"transform(sequence(0, {REACH}), i -> struct(at + i - {REACH} AS start, at + i + {GRAM - 1} AS stop, xxhash64(size, slice(around, i + 1, {PASSAGE})) AS passage))"
    whole = "array(struct(at AS start, at - size - 1 AS stop, xxhash64(size, gram) AS passage))"
    return prints.select(*columns, "gram", F.expr(f"inline(if(size < 0, {whole}, {around}))"))


def matches(prints: DataFrame, items: DataFrame) -> DataFrame:
    """Per ``__row`` of ``prints`` with a benchmark passage: the words covered (``spans``, ``n_hit``)
    and the items (``items``, ``n_items``, ``items_sha256``).

    Fingerprints that documents and items share are extended to the passages around
    them, and these are looked up among the items' distinct passages.  So a phrase that many
    items hold costs a document no more than any other.  Item ids are attached last, once for
    all documents with the same passages.
    """
    own = items.select("item_id", F.inline("prints"))
    shared = prints.select("__row", F.inline("prints")).join(own.select("gram", "size").distinct(), ["gram", "size"], "left_semi")
    held = extended(own, "item_id").select("item_id", "gram", "passage").distinct()
    found = extended(shared, "__row").join(held.select("gram", "passage").distinct(), ["gram", "passage"])
    found = found.groupBy("__row").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"), F.array_sort(F.collect_set("passage")).alias("passages"))
    found = materialize(found.withColumn("alike", F.sha2(F.array_join(F.col("passages").cast("array<string>"), ","), 256)), "hits")
    names = found.select("alike", "passages").dropDuplicates(["alike"]).select("alike", F.explode("passages").alias("passage"))
    names = names.join(held.select("passage", "item_id").distinct(), "passage").groupBy("alike").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    names = names.select("*", F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    # spans come in order, so each adds its words beyond the furthest one so far
    covered = "aggregate(spans, struct(0L AS n, -1 AS last), (a, s) -> struct(a.n + greatest(0, s.stop - greatest(a.last, s.start - 1)) AS n, greatest(a.last, s.stop) AS last), a -> a.n)"
    return found.join(names, "alike").select("__row", "spans", F.expr(covered).alias("n_hit"), "items", "n_items", "items_sha256")


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and, per document, ``n_words``, ``n_hit`` (words inside a benchmark passage),
    ``n_items``, ``items_sha256`` (of the matching item_ids as text, sorted, comma-joined),
    ``contaminated``, ``items`` (these ids) and ``spans`` (``start`` and ``stop`` of every passage, by
    word number from 0; they overlap where an item's text goes on).

    An item of fewer than ten words is one passage; items without words, or
    without an item_id, are left out.  Null texts have no words, and no items or spans (null).
    Repeated rows get equal results.  Only a fixed-size filter of the items' fingerprints is
    sent to every task; the fingerprints themselves meet in a join, so neither
    side's size is bounded.
    """
    own = lambda column: fingerprints(column, None, None, 1)
    items = materialize(add_columns(benchmark.filter("item_id is not null").select("item_id", "text"), f"n_words bigint, prints {PRINTS}", own, keep=["item_id"]), "items")
    sizes = [r[0] for r in items.filter(f"n_words between 1 and {PASSAGE - 1}").select("n_words").distinct().collect()]
    wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
    low = items.select(F.explode("prints.gram").alias("gram")).select(F.col("gram").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("low")).distinct()
    wanted[low.toPandas()["low"].to_numpy(np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))
    prints = add_columns(docs, f"n_words bigint, prints {PRINTS}", lambda column: fingerprints(column, sizes, np.unpackbits(shared.value).view(bool), 0), keep=keep)
    prints = materialize(prints.withColumn("__row", F.monotonically_increasing_id()), "passages")
    hits = matches(prints.filter(F.size("prints") > 0), items)
    zero = F.lit(0).cast("bigint")
    return prints.drop("prints").join(hits, "__row", "left").select(
        *[quoted(c) for c in keep],
        "n_words",
        F.coalesce("n_hit", zero).alias("n_hit"),
        F.coalesce("n_items", zero).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        "items",
        "spans",
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), ["doc_id"]).drop("items", "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with their columns."""
    key = F.xxhash64(F.col("doc_id"), F.col("text"))
    hit = find_contamination(docs.select(key.alias("hit row"), "text"), benchmark, ["hit row"]).filter("contaminated")
    return docs.join(hit.select("hit row").distinct(), key == F.col("hit row"), "left_anti")
