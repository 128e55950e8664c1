"""Mixing sources to target weights.

Iterative proportional fitting rakes the token counts of the cells source x
language x topic until every margin has its target share, and each document is
then sampled with its cell's probability.  Every source and language is a
category of its own.  Up to ``CELLS`` cell totals are raked on the driver, more of
them by the same steps as a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.llm.frames import TASK_BYTES, add_columns, quoted, table, without
from stratalink.llm.texts import ALPHA, Words, slices
from stratalink.sinks.lake import materialize

TOPICS = 8
WIDTH = 512
CELLS = 200_000
POWER = 0.7
OTHER = "(other)"
MARGINS = ["mix_source", "mix_lang", "topic"]


@dataclass(frozen=True)
class Topics:
    centres: np.ndarray
    rarity: np.ndarray


def profiles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words per text, and counts of its words hashed to ``WIDTH`` places."""
    words = Words(column, ALPHA)
    place = (words.hashes() % np.uint64(WIDTH)).astype(np.int64) if len(words) else np.zeros(0, np.int64)
    texts = len(words.first) - 1
    return words.counts(), np.bincount(words.owner() * WIDTH + place, minlength=texts * WIDTH).reshape(texts, WIDTH).astype(np.float32)


def scaled(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    rows = np.sqrt(counts) * rarity
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def learn_topics(docs: DataFrame, topics: int = TOPICS) -> Topics:
    """Spherical k-means on the hashed words of all texts."""

    def compute(column: pa.Array) -> list:
        sizes, counts = profiles(column)
        return [sizes, pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * WIDTH, np.sqrt(counts).ravel())]

    texts = materialize(add_columns(docs.select("text"), "n_words bigint, profile array<float>", compute, keep=[]).filter("n_words > 0").select("profile"), "profiles")
    if texts.isEmpty():
        return Topics(np.zeros((1, WIDTH), np.float32), np.ones(WIDTH, np.float32))
    vectors = texts.select(array_to_vector("profile").alias("counts"))
    rarity = IDF(inputCol="counts").fit(vectors).idf.toArray() + 0.01
    rows = ElementwiseProduct(scalingVec=Vectors.dense(rarity), inputCol="counts", outputCol="features").transform(vectors).select("features")
    centres = np.array(KMeans(k=topics, distanceMeasure="cosine", maxIter=15, seed=3).fit(rows).clusterCenters())
    return Topics((centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)).astype(np.float32), rarity.astype(np.float32))


def add_topic(docs: DataFrame, model: Topics, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens`` (words) and ``topic`` (nearest centre; 0 for texts without words).

    Only the two numbers come back from Python; the texts stay in Spark's rows."""

    def compute(texts: pa.Array) -> pa.Array:
        sizes, nearest = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for part in slices(pa.record_batch([texts], ["text"]), 0, TASK_BYTES):
            words, counts = profiles(part.column(0))
            sizes.append(words)
            nearest.append((scaled(counts, model.rarity) @ model.centres.T).argmax(axis=1).astype(np.int32))
        return pa.StructArray.from_arrays([np.concatenate(sizes), np.concatenate(nearest)], ["n_tokens", "topic"])

    # not deterministic: Spark would otherwise compute it once more to filter by it
    marks = F.arrow_udf(compute, "n_tokens bigint, topic int").asNondeterministic()
    kept = without(docs if keep is None else docs.select(*map(quoted, keep), *([] if "text" in keep else ["text"])), ["n_tokens", "topic", "mix_marks"])
    marked = kept.withColumn("mix_marks", marks("text"))
    return marked.select(*[quoted(c) for c in kept.columns if keep is None or c in keep], "mix_marks.n_tokens", "mix_marks.topic")


def category(column: str) -> Column:
    return F.coalesce(quoted(column).cast("string"), F.lit(OTHER))


def tempered(cells: pd.DataFrame, margin: str, power: float = POWER) -> dict:
    """Target shares between the present ones (power 1) and equal ones (power 0)."""
    totals = cells.groupby(margin)["tokens"].sum()
    shares = totals[totals > 0] ** power
    return (shares / shares.sum()).to_dict()


def rake(cells: pd.DataFrame, targets: dict[str, dict], share: float, rounds: int = 500, within: float = 1e-6) -> np.ndarray:
    """Sampling probability per cell (rows of ``cells`` with ``tokens``).

    Each step scales one margin's categories to their target part of ``share``
    of all tokens; a probability never exceeds 1.  Where targets ask for more
    than a category has, it is kept whole.
    """
    tokens = cells["tokens"].to_numpy(float)
    probability = np.full(len(cells), share)
    steps = []
    for margin, wanted in targets.items():
        codes, names = pd.factorize(cells[margin])
        steps.append((codes, np.array([wanted.get(n, 0.0) for n in names]) * share * tokens.sum()))
    for _ in range(rounds):
        before = probability
        for codes, goal in steps:
            now = np.bincount(codes, weights=probability * tokens, minlength=len(goal))
            probability = np.minimum(1.0, probability * np.divide(goal, now, out=np.ones_like(goal), where=now > 0)[codes])
        if len(probability) == 0 or np.abs(probability - before).max() < within:
            break
    return probability


def rake_table(cells: DataFrame, targets: dict[str, dict] | None, share: float, rounds: int = 500, within: float = 1e-6) -> DataFrame:
    """``rake`` for any number of cells: ``cells`` with their ``probability``.  Without
    ``targets``, every margin is tempered."""
    total = cells.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    raked = cells.withColumn("probability", F.lit(float(share)))
    margins = MARGINS if targets is None else list(targets)
    for margin in margins:
        if targets is None:
            goals = cells.groupBy(margin).agg(F.pow(F.sum("tokens").cast("double"), F.lit(POWER)).alias("part"))
            whole = goals.agg(F.sum("part")).first()[0] or 1.0
        else:
            kind = cells.schema[margin].dataType.simpleString()
            goals, whole = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in targets[margin].items()], f"{margin} {kind}, part double"), 1.0
        goals = goals.select(margin, (F.col("part") / whole * share * total).alias(f"goal {margin}"))
        raked = raked.join(goals, margin, "left").fillna(0.0, [f"goal {margin}"])
    for _ in range(rounds if margins else 0):
        raked = raked.withColumn("before", F.col("probability"))
        for margin in margins:
            now = raked.groupBy(margin).agg(F.sum(F.col("probability") * F.col("tokens")).alias("now"))
            scale = F.when(F.col("now") > 0, F.col(f"goal {margin}") / F.col("now")).otherwise(1.0)
            raked = raked.join(now, margin).withColumn("probability", F.least(F.lit(1.0), F.col("probability") * scale)).drop("now")
        # each margin reads the table twice, so a plan of several rounds would double with every step
        raked = materialize(raked, "raked")
        if (raked.agg(F.max(F.abs(F.col("probability") - F.col("before")))).first()[0] or 0.0) < within:
            break
    return raked.select(*cells.columns, "probability")


def mix_sources(docs: DataFrame, share: float = 0.6, targets: dict[str, dict] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Sample documents so that token shares by source, language and topic meet their targets.

    ``targets`` maps ``mix_source``, ``mix_lang`` and ``topic`` to shares by
    category (default: tempered towards equal shares; a margin left out is not raked); ``share`` is the part of
    all tokens to keep.  Added columns: ``n_tokens``, ``topic``,
    ``probability`` and ``weight``, its inverse.  Null sources and languages
    count as ``(other)``; texts without words are sampled like the rest of their
    cell.  The choice hangs on doc_id and text, so equal rows share their fate.
    """
    model = learn_topics(docs)
    columns = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("probability", "weight", *MARGINS[:2], "mix_draw")]
    marked = without(docs, [*MARGINS[:2], "mix_draw"]).withColumns(
        {
            "mix_source": category("source"),
            "mix_lang": category("lang"),
            "mix_draw": F.xxhash64(F.col("doc_id"), F.col("text"), F.lit("mix")).bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52),
        }
    )
    extra = [*MARGINS[:2], "mix_draw"]
    cells = materialize(add_topic(marked, model, keep=extra[:2]).groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), "cells")
    if cells.count() > CELLS:
        chances = rake_table(cells, targets, share).drop("tokens")
    else:
        known = cells.toPandas().sort_values(MARGINS, ignore_index=True)
        known["probability"] = rake(known, {m: tempered(known, m) for m in MARGINS} if targets is None else targets, share)
        chances = F.broadcast(
            docs.sparkSession.createDataFrame(list(known[[*MARGINS, "probability"]].itertuples(index=False, name=None)), "mix_source string, mix_lang string, topic int, probability double")
        )
    sampled = add_topic(marked, model, keep=[*columns, *extra]).join(chances, MARGINS).filter("mix_draw < probability")
    return sampled.select(*[quoted(c) for c in columns if c.lower() not in ("n_tokens", "topic")], "n_tokens", "topic", "probability", (1 / F.col("probability")).alias("weight"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampled mixture of all documents."""
    return mix_sources(table(spark, tables_dir, "documents"), keep=["doc_id", "source", "lang"])
