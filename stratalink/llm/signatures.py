"""Document fingerprints by consistent weighted sampling.

Every word of a text weighs as often as it occurs.  For each of ``SAMPLES``
random orders a gamma-based draw per word and weight gives the text's sample;
two texts draw the same one with a chance equal to the generalised Jaccard
similarity of their weighted words, so the share of equal places estimates it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.llm.frames import TASK_BYTES, table
from stratalink.llm.texts import SPACED, Words, mix, slices

SAMPLES = 64
ROWS = 1 << 12
STEP = 4096


@cache
def draws() -> list[np.ndarray]:
    """Random parts of the draws.  A word picks one row of each half; the sum of two
    exponentials is the gamma variate wanted, of two uniforms modulo 1 a uniform."""
    rng = np.random.default_rng(20)
    shape = (ROWS, SAMPLES)
    kinds = (rng.standard_exponential, rng.standard_exponential, rng.random)
    return [kind(shape, dtype=np.float32) for kind in kinds for _ in range(2)]


def sampled(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per word and order, the draw's value (upper half, comparable as an integer) and
    what was drawn (lower half): the word with its weight's quantised level."""
    pick = lambda k: ((hashes >> np.uint64(10 * k)) & np.uint64(ROWS - 1)).astype(np.int64)
    parts = draws()
    r, c = parts[0][pick(0)] + parts[1][pick(1)], parts[2][pick(2)] + parts[3][pick(3)]
    beta = parts[4][pick(4)] + parts[5][pick(5)]
    beta -= np.floor(beta)
    level = np.floor(np.log(weights.astype(np.float32))[:, None] / r + beta)
    value = c * np.exp(r * (beta - level - 1))
    drawn = (hashes >> np.uint64(32)).astype(np.uint32)[:, None] + level.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1)
    return value.view(np.uint32).astype(np.uint64) << np.uint64(32) | drawn


def signatures(column: pa.Array) -> np.ndarray:
    """``SAMPLES`` 16-bit values per text; a text without words has zeros throughout."""
    words = Words(column, SPACED)
    out = np.full((len(words.first) - 1, SAMPLES), np.uint64(2**64 - 1))
    if len(words):
        # equal words of one text lie side by side after sorting
        hashes, owner = words.hashes(), words.owner().astype(np.uint64)
        order = np.argsort(mix(hashes + owner * np.uint64(0x9E3779B97F4A7C15)))
        hashes, owner = hashes[order], owner[order]
        new = np.flatnonzero((np.diff(hashes, prepend=~hashes[0]) != 0) | (np.diff(owner, prepend=owner[0]) != 0))
        weights = np.diff(new, append=len(hashes))
        hashes, owner = hashes[new], owner[new].astype(np.int64)
        order = np.argsort(owner, kind="stable")
        hashes, owner, weights = hashes[order], owner[order], weights[order]
        for lo in range(0, len(hashes), STEP):
            own = owner[lo : lo + STEP]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            least = np.minimum.reduceat(sampled(hashes[lo : lo + STEP], weights[lo : lo + STEP]), first, axis=0)
            out[own[first]] = np.minimum(out[own[first]], least)
    drawn = (mix(out & np.uint64(0xFFFFFFFF)) >> np.uint64(48)).astype(np.uint16)
    drawn[words.counts() == 0] = 0
    return drawn


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal places: the estimated generalised Jaccard similarity."""
    return (a == b).mean(axis=1)


def followed(docs: DataFrame, parts: int) -> DataFrame:
    """Documents in descending doc_id, dealt over partitions of equal size, each with the
    row that follows its last one (``ahead``); after the very last comes the first.

    Only one doc_id per partition passes the driver.  Rows of equal doc_id are
    ordered by text; rows without one come last.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    # a double tells large ids apart only roughly, which is enough to cut them into parts
    docs = docs.withColumn("place", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    cuts = sorted(set(docs.filter("doc_id is not null").approxQuantile("place", [i / parts for i in range(1, parts)], 0.2 / parts)))
    cuts = cuts or [0.0]
    dealt = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="place", outputCol="part").transform(docs)
    dealt = dealt.withColumn("part", F.col("part").cast("int"))
    tops = [tuple(r) for r in dealt.groupBy("part").agg(F.max("doc_id")).orderBy("part").collect()]
    # the first row of each part also closes the part above it, that of the highest part the lowest
    above = [(part, top, tops[(i + 1) % len(tops)][0]) for i, (part, top) in enumerate(tops)]
    closing = docs.sparkSession.createDataFrame(above, "part int, top bigint, above int")
    closes = (dealt["part"] == closing["part"]) & dealt["doc_id"].eqNullSafe(closing["top"])
    copies = dealt.join(F.broadcast(closing), closes, "left").drop(closing["part"])
    both = F.array(F.struct("part", F.lit(False).alias("ahead")), F.struct(F.col("above").alias("part"), F.lit(True).alias("ahead")))
    rows = copies.select("doc_id", "text", F.inline(F.when(F.col("above").isNull(), F.slice(both, 1, 1)).otherwise(both)))
    return rows.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions("part", "ahead", F.desc_nulls_last("doc_id"), "text")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy whose last half is the next document's beginning.

    The next document is the one before it by doc_id (after the smallest: the
    largest).  Columns: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint`` (hex), ``near_edited`` and
    ``near_next``, the fingerprint's likeness to the edited copy's and to the next
    document's.  Null texts count as empty; texts without words are all alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far: part, ahead, doc_id, text, signature
        for batch in (part for whole in batches for part in slices(whole, "text", TASK_BYTES)):
            prints = signatures(batch.column("text"))
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("part", "ahead", "doc_id", "text")), prints, strict=True))
            rows = [held, *rows] if held else rows
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if a[0] == b[0] and not a[1]]
            held = rows[-1]
            if not pairs:
                continue
            own, after = np.stack([a[4] for a, _ in pairs]), np.stack([b[4] for _, b in pairs])
            sizes = [len(a[3]) for a, _ in pairs]
            edited = [a[3][: n - n // 2] + b[3][: n // 2] for (a, b), n in zip(pairs, sizes, strict=True)]
            changed = signatures(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array([a[2] for a, _ in pairs], pa.int64()),
                    "n_chars": pa.array(sizes, pa.int64()),
                    "edited_sha256": [hashlib.sha256(t.encode("utf-8")).hexdigest() for t in edited],
                    "fingerprint": [p.tobytes().hex() for p in own],
                    "edited_fingerprint": [p.tobytes().hex() for p in changed],
                    "near_edited": likeness(own, changed),
                    "near_next": likeness(own, after),
                }
            )

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return followed(docs, parts).select("part", "ahead", "doc_id", "text").mapInArrow(
        run,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy."""
    return fingerprint_edits(table(spark, tables_dir, "documents"))
