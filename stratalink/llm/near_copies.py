"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint takes the majority vote of its word shingles' hashes on each of 64
bits.  Two fingerprints that differ in few bits must almost agree in one of a
few segments, so every fingerprint looks up its segments, and their neighbours
at one bit, in an index of all segments, and whole distances are checked on the
matches only.  Linked fingerprints form components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.llm.components import components
from stratalink.llm.frames import add_columns, table
from stratalink.llm.texts import text_buffers
from stratalink.sinks.lake import materialize

SEED = 42
#: Fingerprints with one segment in common that are still compared each with each.
CROWD = 256


def fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """Signed 64-bit fingerprint per text.

    Words are separated by ASCII white space, A-Z count as a-z.  A text of fewer
    words than a shingle is one shingle; without words (or null) it gives 0.
    """
    data, offsets = text_buffers(column)
    out = np.zeros(len(column), dtype=np.uint64)
    weights = np.uint64(1) << np.arange(63, -1, -1, dtype=np.uint64)
    digest = xxhash.xxh64_digest
    for i in range(len(column)):
        words = data[offsets[i] : offsets[i + 1]].tobytes().lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        k = min(shingle, len(words))
        starts = np.concatenate(([0], ends[: len(words) - k] + 1))
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[k - 1 :].tolist())])
        votes = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        out[i] = weights[2 * votes > len(starts)].sum(dtype=np.uint64)
    return out.view(np.int64)


def add_fingerprint(docs: DataFrame, shingle: int, keep: list[str] | None = None) -> DataFrame:
    return add_columns(docs, "simhash bigint", lambda column: [fingerprints(column, shingle)], keep=keep)


def segment(at: int, size: int) -> str:
    return f"(shiftrightunsigned(simhash, {at}) & {(1 << size) - 1 if size < 64 else -1}L)"


def split_crowds(cuts: list[tuple[int, int]], near: bool) -> str:
    """SQL array of the ``piece``s into which a fingerprint's other segments fall, given the crowded
    segment ``part``: as many pieces as there are segments.  With ``near``, each also one bit apart."""
    cases = []
    for i in range(len(cuts)):
        (at, size), *rest = [c for j, c in enumerate(cuts) if j != i]
        pieces = [segment(*c) for c in [(at, size // 2), (at + size // 2, size - size // 2), *rest]]
        widths = [size // 2, size - size // 2, *[c[1] for c in rest]]
        beside = lambda v, w: f"concat(array({v}), transform(sequence(0, {w - 1}), b -> {v} ^ shiftleft(1L, b)))"
        rows = [f"struct({k} AS piece, {beside(v, w) if near else v} AS own)" for k, (v, w) in enumerate(zip(pieces, widths))]
        cases.append(f"WHEN {i} THEN array({', '.join(rows)})")
    return f"CASE part {' '.join(cases)} END"


def links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints (column ``simhash``) at most ``most_bits`` apart.

    With ``most_bits // 2 + 1`` segments, some segment differs in at most one
    bit.  Of two segments one bit apart only the one with the bit unset asks.

    Many variants of one template may share a segment.  Such a crowd is not compared
    each with each: its other bits are cut into as many pieces, of which again one
    differs in at most one bit, and only fingerprints that meet there too are compared.
    """
    parts = most_bits // 2 + 1
    width = 64 // parts
    cuts = [(i * width, width if i < parts - 1 else 64 - i * width) for i in range(parts)]
    entries = ", ".join(f"struct({i} AS part, {segment(*c)} AS value)" for i, c in enumerate(cuts))
    flips = ", ".join(
        f"struct({i} AS part, concat(array({segment(*c)}), transform(filter(sequence(0, {c[1] - 1}), b -> shiftrightunsigned({segment(*c)}, b) & 1L = 0),"
        f" b -> ({segment(*c)}) | shiftleft(1L, b))) AS near)"
        for i, c in enumerate(cuts)
    )
    index = prints.selectExpr("simhash", f"inline(array({entries}))")
    asked = prints.selectExpr("simhash", f"inline(array({flips}))").selectExpr("simhash", "part", "posexplode(near) AS (flip, value)")
    close = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits) & ((F.col("flip") > 0) | (F.col("a") < F.col("b")))
    segments, named = ["part", "value"], lambda df, name: df.withColumnRenamed("simhash", name)
    crowds = materialize(index.groupBy(*segments).count().filter(F.col("count") > CROWD).select(*segments), "crowds")
    if parts == 1 or crowds.isEmpty():
        return named(asked, "a").join(named(index, "b"), segments).filter(close).select("a", "b")
    usual = named(asked, "a").join(named(index.join(crowds, segments, "left_anti"), "b"), segments).filter(close).select("a", "b")
    held = index.join(crowds, segments, "left_semi").selectExpr("simhash AS b", *segments, f"inline({split_crowds(cuts, near=False)})")
    wanted = asked.join(crowds, segments, "left_semi").selectExpr("simhash AS a", "flip", *segments, f"inline({split_crowds(cuts, near=True)})")
    wanted = wanted.select("a", "flip", *segments, "piece", F.explode("own").alias("own"))
    return usual.unionByName(wanted.join(held, [*segments, "piece", "own"]).filter(close).select("a", "b").distinct())


def classes(prints: DataFrame, most_bits: int) -> DataFrame:
    """``component_id`` per distinct ``simhash`` of ``prints`` (columns ``doc_id``, ``simhash``):
    the smallest doc_id that its fingerprint reaches over links.

    Equal fingerprints meet in a map-side aggregation before any join, so a
    large group of copies costs one row.
    """
    groups = materialize(prints.groupBy("simhash").agg(F.min("doc_id").alias("least")), "fingerprints")
    reached = components(links(groups, most_bits)).withColumnRenamed("node", "simhash")
    rooted = groups.join(reached, "simhash", "left").withColumn("root", F.coalesce("label", "simhash"))
    roots = rooted.filter("label is not null").groupBy("root").agg(F.min("least").alias("first"))
    return rooted.join(roots, "root", "left").select("simhash", F.coalesce("first", "least").alias("component_id"))


def find_near_copies(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` per document.

    Texts without words, null ones included, share fingerprint zero and are
    linked like any other.  Repeated rows fall into one component; documents
    without a doc_id take part, but never name a component.
    """
    prints = materialize(add_fingerprint(docs, shingle, keep=["doc_id"]), "simhash")
    return prints.join(classes(prints, most_bits), "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """Keep one document of each component, the one with the smallest doc_id, with its columns."""
    row = F.xxhash64(F.col("doc_id"), F.col("text"))
    prints = materialize(add_fingerprint(docs.select("doc_id", "text", row.alias("row")), shingle, keep=["doc_id", "row"]), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    per_print = prints.groupBy("simhash").agg(first)
    # one candidate per fingerprint, then one per component
    kept = per_print.join(classes(prints, most_bits), "simhash").groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("simhash"))).agg(F.min("first").alias("first"))
    kept = kept.select(F.col("first.row").alias("kept row"))
    return docs.join(kept, row == F.col("kept row")).dropDuplicates(["kept row"]).drop("kept row")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy component of every document."""
    return find_near_copies(table(spark, tables_dir, "documents"))
