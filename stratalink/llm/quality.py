"""Document quality by a sparse ensemble of rules.

Plain statistics of a text (symbol shares, repetition, word lengths) go through
a small forest; every path from a root to a node is a rule, a conjunction of
thresholds.  A logistic regression with lasso penalty keeps the few rules that
matter.  The result is a Spark column expression over the statistics, readable
and free of any model object.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.llm.frames import add_columns, labelled, quoted, remainder, table
from stratalink.llm.texts import SPACED, Words, mix

SAMPLE = 20_000
TREES, DEPTH = 20, 3
PENALTY = 0.002

STATISTICS = [
    "stat_words", "stat_word_bytes", "stat_longest", "stat_capitals", "stat_digits", "stat_symbols",
    "stat_ends_in_symbol", "stat_lone_symbols", "stat_distinct", "stat_repeats", "stat_distinct_pairs", "stat_lines",
]
_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SYMBOL = (_BYTES < 128) & (_BYTES > 32) & ~np.isin(_BYTES, [ord(c) for c in ".,;:'\"?()-"]) & ~np.array([chr(b).isalnum() for b in range(256)])


def statistics(column: pa.Array) -> list:
    """The values of ``STATISTICS`` per text; all are 0 for null, empty and blank texts.

    Shares are of bytes or words; ``distinct`` and ``distinct_pairs`` are low
    for looping text, ``repeats`` is the share of words that equal the one before.
    """
    words = Words(column, SPACED)
    texts, n = len(words.first) - 1, words.counts()
    if not len(words):
        return [np.zeros(texts)] * len(STATISTICS)
    owner, hashes, sizes = words.owner(), words.hashes(), words.ends - words.starts
    some, most = np.maximum(n, 1), np.maximum(np.diff(words.offsets), 1)
    per_text = lambda flags: np.bincount(owner, weights=flags, minlength=texts)

    def bytes_of(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(kind[words.data])))[words.offsets])

    def distinct(values: np.ndarray) -> np.ndarray:
        keys = np.sort((mix(values) >> np.uint64(1)) // np.uint64(texts) * np.uint64(texts) + owner.astype(np.uint64))
        return np.bincount((keys[np.diff(keys, prepend=keys[0] + np.uint64(1)) != 0] % np.uint64(texts)).astype(np.int64), minlength=texts)

    same = np.zeros(len(words), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    last = _SYMBOL[words.data[words.ends - 1]]
    longest = np.zeros(texts)
    longest[n > 0] = np.maximum.reduceat(sizes, words.first[:-1][n > 0])
    return [
        n.astype(float), per_text(sizes) / some, longest, bytes_of(_CAPITAL) / most, bytes_of(_DIGIT) / most, bytes_of(_SYMBOL) / most,
        per_text(last) / some, per_text(last & (sizes == 1)) / some, distinct(hashes) / some, per_text(same) / some,
        distinct(hashes + np.roll(hashes, 1) * np.uint64(3)) / some, bytes_of(_BYTES == 10) / some,
    ]


def add_statistics(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return add_columns(docs, ", ".join(f"{s} double" for s in STATISTICS), statistics, keep=keep)


def paths(node, so_far: tuple = ()) -> list[tuple]:
    """Every path below a tree node, as (statistic, is at most, threshold) conditions."""
    out = [so_far] if so_far else []
    if node.numDescendants():
        split = node.split()
        for child, below in ((node.leftChild(), True), (node.rightChild(), False)):
            out += paths(child, (*so_far, (STATISTICS[split.featureIndex()], below, round(split.threshold(), 6))))
    return out


def condition(path: tuple) -> Column:
    return reduce(Column.__and__, [F.col(s) <= t if below else F.col(s) > t for s, below, t in path])


def fit_rules(texts: DataFrame) -> Column:
    """Learn from columns ``text`` and ``label`` (1: good); gives the probability of
    label 1 as an expression over the statistics.  With one class only, or no
    rows, the expression is that class's share (0.5 without rows)."""
    features = add_statistics(texts, keep=["label"]).persist()
    try:
        rows, ones = features.agg(F.count("label"), F.coalesce(F.avg("label"), F.lit(0.5))).first()
        if not rows or ones in (0.0, 1.0):
            return F.lit(float(ones))
        balance = F.when(F.col("label") == 1, 0.5 / ones).otherwise(0.5 / (1 - ones))
        inputs = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(features.withColumn("weight", balance))
        forest = RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=TREES, maxDepth=DEPTH, seed=7).fit(inputs)
        rules = sorted({p for tree in forest.trees for p in paths(tree._call_java("rootNode"))})
        if not rules:
            return F.lit(float(ones))
        marks = features.select("label", F.array(*[condition(p).cast("double") for p in rules]).alias("marks"))
        lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False)
        model = lasso.fit(marks.select("label", array_to_vector("marks").alias("features")))
        terms = [F.when(condition(p), float(w)).otherwise(0.0) for p, w in zip(rules, model.coefficients.toArray(), strict=True) if abs(w) > 1e-6]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(float(model.intercept)))))
    finally:
        features.unpersist()


def score_quality(docs: DataFrame, probability: Column, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.7 up) to documents.

    Null and empty texts are scored as texts without words.  Columns of the
    same names, and of the statistics' names, are replaced.
    """
    scored = add_statistics(docs, keep).withColumn("score", probability)
    kept = [c for c in scored.columns if c not in STATISTICS and c.lower() not in ("score", "predicted")]
    return scored.select(*[quoted(c) for c in kept], "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of them is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 4) == 2
    rules = fit_rules(labelled(docs.filter(~held_out), table(spark, tables_dir, "labels"), "quality", SAMPLE))
    return score_quality(docs.withColumn("held_out", held_out), rules, keep=["doc_id", "held_out"])
