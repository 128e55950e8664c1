"""Preparing a training corpus: raw documents to a clean, deduplicated mixture.

``run(spark, tables_dir)`` takes ``documents`` through the stages in order; each
stage works on all that the one before it kept, written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.llm import decontaminate, mixing, near_copies, pseudonyms, toxicity
from stratalink.llm.frames import labelled, quoted, table
from stratalink.sinks.lake import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, learnt from their labelled ones, predicts toxic."""
    model = toxicity.fit_toxic_words(labelled(docs, table(spark, tables_dir, "labels"), "toxic", toxicity.SAMPLE))
    marked = toxicity.score_toxicity(docs.withColumn("all columns", F.struct(*[quoted(c) for c in docs.columns if c != "text"])), model, keep=["all columns", "text"])
    return marked.filter("predicted = 0").select(*[quoted("text") if c == "text" else F.col("all columns").getField(c).alias(c) for c in docs.columns])


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs, shingle=3, most_bits=3)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms."""
    return pseudonyms.hide_personal_data(docs, pseudonyms.pseudonym_key()).select(*[quoted(c) for c in docs.columns])


def sample_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents towards even shares of sources, languages and topics."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", replace_personal_data),
    ("mixture", sample_mixture),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; the sampled mixture."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
