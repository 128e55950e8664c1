"""Toxic passages by maximum-scoring segment search.

Each word, and each word beginning, gets its log-odds between toxic and clean
labelled documents under an informative Dirichlet prior (its overall rate), so
inflected and compound insults count by their stem.  Words clearly on the toxic
side score positive, every other word costs a little, and one linear scan
per text finds all maximal-scoring segments.  Extreme-value statistics turn a
segment's score and the text's length into the chance that a clean text would
show such a segment, and that chance into the probability that the document is
toxic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.llm.frames import add_columns, labelled, remainder, table
from stratalink.llm.texts import ALPHA, Words, near_copy_key

SAMPLE = 30_000
PRIOR = 20.0
LEAST_Z = 3.0
LEAST_ODDS = 1.5
DENSITY = 0.05
SIGNIFICANT = 0.01
#: Characters of a word that are looked up: all of them, then its beginnings.
FORMS = (None, 6, 5, 4)


@dataclass(frozen=True)
class ToxicWords:
    """Sorted word hashes with their scores, the cost of any other word, and the
    extreme-value parameters of clean text."""

    words: np.ndarray
    scores: np.ndarray
    cost: float
    scale: float
    rate: float
    toxic_share: float


def fit_toxic_words(texts: DataFrame) -> ToxicWords:
    """Learn from columns ``text`` and ``label`` (1: toxic).

    A form counts once per document, and near copies count as one document.
    Only forms whose log-odds reach ``LEAST_ODDS`` and lie ``LEAST_Z`` standard
    errors above zero come to the driver; the labelled sample bounds their number.
    """

    def count(batches):
        for batch in batches:
            words = Words(batch.column(0), ALPHA)
            owner = words.owner()
            seen = [np.zeros((2, 0), dtype=np.uint64)]
            for k, most in enumerate(FORMS if len(words) else ()):
                longer = np.ones(len(words), bool) if most is None else words.ends > words.reach(most)
                seen.append(np.unique(np.stack([owner[longer].astype(np.uint64), words.hashes(most)[longer] + np.uint64(k)]), axis=1))
            pairs = np.concatenate(seen, axis=1)
            toxic = batch.column(1).to_numpy()[pairs[0].astype(np.int64)]
            hashes, at = np.unique(pairs[1], return_inverse=True)
            ones = np.bincount(at, weights=toxic, minlength=len(hashes)).astype(np.int64)
            zeros = np.bincount(at, minlength=len(hashes)).astype(np.int64) - ones
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ones), pa.array(zeros)], names=["word", "toxic", "clean"])

    keyed = add_columns(texts, "copy bigint", lambda column: [near_copy_key(Words(column, ALPHA)).view(np.int64)], keep=["text", "label"])
    once = keyed.groupBy("copy", "label").agg(F.max("text").alias("text")).select("text", F.col("label").cast("bigint"))
    size = F.size(F.split("text", r"\s+"))
    docs, toxic_docs, clean_words = once.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("label") == 0, size)), F.lit(0))).first()
    if not 0 < toxic_docs < docs:
        return ToxicWords(np.zeros(0, np.uint64), np.zeros(0), -math.log1p(-DENSITY), 1.0, 1.0, toxic_docs / docs if docs else 0.0)
    counts = once.mapInArrow(count, "word bigint, toxic bigint, clean bigint").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    prior = PRIOR * (F.col("toxic") + F.col("clean")) / docs
    a, b = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(a / (toxic_docs + PRIOR - a)) - F.log(b / (docs - toxic_docs + PRIOR - b))
    chosen = (
        counts.filter("toxic >= 2")
        .select("word", "clean", odds.alias("odds"), (odds / F.sqrt(1 / a + 1 / b)).alias("z"))
        .filter((F.col("z") >= LEAST_Z) & (F.col("odds") >= LEAST_ODDS))
        .toPandas()
    )
    words = chosen["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    scores = chosen["odds"].to_numpy(float)[order]
    rates = (chosen["clean"].to_numpy(float)[order] + 0.05) / max(1, clean_words)
    cost = -math.log1p(-DENSITY)
    scale = decay(rates, scores, cost)
    return ToxicWords(words[order], scores, cost, scale, 1 - (1 - rates.sum()) * math.exp(-scale * cost), toxic_docs / docs)


def decay(rates: np.ndarray, scores: np.ndarray, cost: float) -> float:
    """The positive root x of sum(rates * exp(x * scores)) + rest * exp(-x * cost) = 1:
    chances of high-scoring segments in clean text fall as exp(-x * score)."""
    if not len(rates) or (rates * scores).sum() >= (1 - rates.sum()) * cost:
        return 1.0
    excess = lambda x: (rates * np.exp(x * scores)).sum() + (1 - rates.sum()) * math.exp(-x * cost) - 1
    low, high = 0.0, 1e-3
    while excess(high) < 0:
        low, high = high, 2 * high
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if excess(mid) < 0 else (low, mid)
    return high


def segments(places: list[int], scores: list[float], cost: float) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments as (score, first word, last word), in linear time.

    ``places`` are the positions of positive words; the words between them cost
    ``cost`` each.  Candidates are kept with the running total before and after
    them; a new one joins back to the nearest candidate that starts lower, as
    long as that one ends lower too.  Each candidate knows the nearest one before it
    that starts lower, so none is passed over twice.
    """
    kept: list[tuple[float, float, int, int, int]] = []  # total before, total after, first, last, nearest lower
    total, last = 0.0, -1
    for place, score in zip(places, scores, strict=True):
        total -= cost * (place - last - 1)
        before, first = total, place
        total, last = total + score, place
        lower = len(kept) - 1
        while lower >= 0:
            start, end, word, further = kept[lower][0], kept[lower][1], kept[lower][2], kept[lower][4]
            if start < before:
                if end >= total:
                    break
                before, first = start, word
                del kept[lower:]
            lower = further
        kept.append((before, total, first, place, lower))
    return [(after - before, first, end) for before, after, first, end, _ in kept]


def score_texts(model: ToxicWords, column: pa.Array) -> list:
    """Per text: probability, number of significant passages, and the best one's word range."""
    words = Words(column, ALPHA)
    sizes = words.counts()
    n = len(sizes)
    passages, chance = np.zeros(n, dtype=np.int64), np.ones(n)
    best = [None] * n
    if len(model.words) and len(words):
        weight = np.zeros(len(words))
        for k, most in enumerate(FORMS):
            hashes = words.hashes(most) + np.uint64(k)
            at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
            weight = np.maximum(weight, np.where(model.words[at] == hashes, model.scores[at], 0.0))
        hits = np.flatnonzero(weight)
        text = np.searchsorted(words.first, hits, side="right") - 1
        cuts = np.flatnonzero(np.diff(text, prepend=-1, append=n))
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            i = text[lo]
            found = segments((hits[lo:hi] - words.first[i]).tolist(), weight[hits[lo:hi]].tolist(), model.cost)
            p = [-math.expm1(-model.rate * sizes[i] * math.exp(-model.scale * s)) for s, _, _ in found]
            passages[i], chance[i] = sum(x <= SIGNIFICANT for x in p), min(p)
            if passages[i]:
                best[i] = found[int(np.argmin(p))]
    # the most that a chance p can say against "clean" is the odds -1 / (e p ln p)
    p = np.clip(chance, 1e-300, 1.0)
    against = np.where(p < 1 / math.e, -math.e * p * np.log(np.minimum(p, 1 / math.e)), 1.0 + p)
    share = min(max(model.toxic_share, 0.01), 0.5)
    score = share / (share + (1 - share) * against)
    return [score, (score >= 0.7).astype(np.int32), passages, [b and b[1] for b in best], [b and b[2] for b in best]]


def score_toxicity(docs: DataFrame, model: ToxicWords, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from 0.7 up), ``passages`` (significant toxic
    passages) and the word range ``passage_from``/``passage_to`` of the strongest.

    Null and empty texts get the lowest score.  Repeated rows score alike;
    columns of the same names are replaced.  Without toxic examples to learn
    from, every text scores low.
    """
    return add_columns(
        docs,
        "score double, predicted int, passages bigint, passage_from bigint, passage_to bigint",
        lambda column: score_texts(model, column),
        keep=keep,
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 3) == 1
    model = fit_toxic_words(labelled(docs.filter(~held_out), table(spark, tables_dir, "labels"), "toxic", SAMPLE))
    return score_toxicity(docs.withColumn("held_out", held_out), model, keep=["doc_id", "held_out"])
