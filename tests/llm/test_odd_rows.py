"""Every operator gives odd rows, and empty tables, a defined result."""

import json

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stratalink.llm import (
    decontaminate,
    exact_copies,
    language_id,
    mixing,
    near_copies,
    ngram_model,
    periodic_runs,
    pseudonyms,
    quality,
    signatures,
    spelling,
    token_counts,
    toxicity,
)
from stratalink.llm.frames import labelled


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    """A made-up vocabulary of single bytes with two merges."""
    letters = token_counts.byte_letters()
    ids = {c: i for i, c in enumerate([*letters, "th", "the"])}
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.json"
    path.write_text(json.dumps({"model": {"vocab": ids, "merges": ["t h", "th e"]}, "added_tokens": []}))
    return str(path)


def operators(spark, vocabulary):
    labels = spark.createDataFrame([(3, 1, 0), (4, 0, 1), (6, None, 1)], "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([(1, "same text"), (2, None), (None, "word")], "item_id bigint, text string")
    return {
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxic_words(labelled(d, labels, "toxic", 100))),
        "quality": lambda d: quality.score_quality(d, quality.fit_rules(labelled(d, labels, "quality", 100))),
        "fingerprints": signatures.fingerprint_edits,
        "contamination": lambda d: decontaminate.find_contamination(d, items, ["doc_id"]),
        "near copies": near_copies.find_near_copies,
        "model scores": lambda d: ngram_model.learn_and_score(d, F.lit(True)),
        "language": lambda d: language_id.identify(d, language_id.learn_languages(d)),
        "pseudonyms": lambda d: pseudonyms.hide_personal_data(d, b"test key"),
        "exact copies": exact_copies.find_exact_copies,
        "periodic runs": periodic_runs.find_periodic_runs,
        "run summary": periodic_runs.summarise_runs,
        "tokens": lambda d: token_counts.count_tokens(d, vocabulary),
    }


def test_one_row_out_for_each_in(spark, odd_rows, vocabulary):
    for name, operator in operators(spark, vocabulary).items():
        assert len(operator(odd_rows).collect()) == odd_rows.count(), name
        assert operator(odd_rows.limit(0)).collect() == [], name


def test_pipeline_stages(spark, odd_rows, sf001):
    for rows in (odd_rows, odd_rows.limit(0)):
        docs = rows
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, sf001)
            assert {c.lower() for c in docs.columns} <= {c.lower() for c in out.columns}, name
            docs = spark.createDataFrame(out.collect(), out.schema)
        assert docs.count() <= rows.count()


def test_mixture_keeps_all_when_asked(spark, odd_rows):
    assert mixing.mix_sources(odd_rows, share=1.0, targets={}).count() == odd_rows.count()


def test_copies_runs_and_variants_of_odd_rows(spark, odd_rows):
    copies = exact_copies.find_exact_copies(odd_rows).collect()
    blank = [r for r in copies if r.group_size == 3]  # null, empty and white space only: the longest stays
    assert {(r.doc_id, r.keep_id, r.kept) for r in blank} == {(0, 2, False), (1, 2, False), (2, 2, True)}
    repeated = [r for r in copies if r.doc_id == 4]
    assert [r.group_size for r in repeated] == [2, 2] and sum(r.kept for r in repeated) == 1
    assert exact_copies.find_exact_copies(odd_rows.limit(0)).collect() == []
    kept = exact_copies.drop_exact_copies(odd_rows)
    assert kept.columns == odd_rows.columns and kept.count() == odd_rows.count() - 3
    assert exact_copies.drop_exact_copies(odd_rows.limit(0)).collect() == []
    assert spelling.find_spelling_variants(odd_rows).collect() == []
    assert spelling.find_spelling_variants(odd_rows.limit(0)).collect() == []
