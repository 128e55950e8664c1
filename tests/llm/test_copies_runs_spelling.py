"""Exact copies, periodic runs and spelling variants against brute force, on made-up texts."""

import hashlib
import random

import duckdb
import numpy as np
from pyspark.sql import functions as F

from stratalink.llm import exact_copies, periodic_runs, spelling


def plain_lyndon_lengths(values):
    """The longest range from each place that is smaller than all its own endings."""
    n = len(values)
    return [max(j - i for j in range(i + 1, n + 1) if all(values[i:j] < values[k:j] for k in range(i + 1, j))) for i in range(n)]


def plain_runs(values, repeats, least):
    found = []
    for p in range(1, len(values)):
        i = 0
        while i < len(values) - p:
            j = i
            while j < len(values) - p and values[j] == values[j + p]:
                j += 1
            length = j - i + p
            shorter = any(all(values[k] == values[k + q] for k in range(i, i + length - q)) for q in range(1, p))
            if j > i and length >= max(least, repeats * p) and not shorter:
                found.append((i, length, p))
            i = j + 1
    return sorted(found)


def test_runs_match_plain_search():
    r = random.Random(4)
    for turn in range(1500):
        values = [r.randrange(r.choice([1, 2, 3])) for _ in range(r.randrange(18))]
        if turn % 2:
            values = values[:4] * r.randrange(1, 6) + values[4:7] * r.randrange(1, 5)
        assert periodic_runs.lyndon_lengths(values) == plain_lyndon_lengths(values)
        for repeats, least in ((2, 2), (4, 6), (3, 1)):
            assert periodic_runs.find_runs(np.array(values, dtype=np.int64), repeats, least) == plain_runs(values, repeats, least)


def test_repeated_lines_collapse(spark):
    line = "subscribe to our letter "
    docs = spark.createDataFrame([(1, "Hello " + line * 50_000 + "bye"), (2, "no no no no no no"), (3, "a b\ta  b")], "doc_id int, text string")
    got = {r.doc_id: r for r in periodic_runs.find_periodic_runs(docs).collect()}
    assert got[1].collapsed == "Hello subscribe to our letter bye" and got[1].n_words == 200_002
    assert [tuple(x) for x in got[1].runs] == [(1, 200_000, 4)]
    assert got[2].collapsed == "no" and got[3].collapsed == "a b a b" and got[3].runs == []
    row = next(r for r in periodic_runs.summarise_runs(docs).collect() if r.doc_id == 2)
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 0, 6, 1, 6000)
    assert row.runs_sha256 == hashlib.sha256(b"0,6,1\n").hexdigest() and row.collapsed_sha256 == hashlib.sha256(b"no").hexdigest()


def plain_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_match_all_pairs(spark):
    r = random.Random(5)
    kinds = ["".join(r.choice("abé") for _ in range(r.randrange(1, 9))) for _ in range(900)]
    counts = {w: r.choice([1, 2, 3, 20, 200]) for w in kinds}
    got = {x.word: x for x in spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()}
    near = {w: [v for v in counts if plain_near(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}
    assert got.keys() == counts.keys()
    for w, x in got.items():
        root = w
        while form[root]:
            root = form[root]
        assert (x.form, x.root, x.n, x.n_near, x.form_n) == (form[w], root, counts[w], len(near[w]), counts.get(form[w])), w


def test_variants_come_from_whole_texts(spark):
    text = "Weather! " * 30 + "wether, " * 5 + "weathr " * 4 + "Étérnel étérnel " * 3
    got = {x.word: (x.n, x.root) for x in spelling.find_spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()}
    assert got == {"weather": (30, "weather"), "wether": (5, "weather")}  # only A-Z are lower-cased


def test_copies_match_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        want = con.execute(exact_copies.EXACT_COPIES_SQL).fetchall()
        assert sorted(want) == sorted(tuple(r) for r in exact_copies.document_exact_copies(spark, folder).collect())


def test_a_full_filter_changes_nothing(spark):
    """With far more texts than filter positions every row takes the way of repeated ones."""
    docs = spark.range(400_000).select("id", F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 300_000).alias("text"))
    kept = exact_copies.find_exact_copies(docs, most_bits=exact_copies.SLICE).filter("kept")
    assert kept.agg(F.count("doc_id"), F.max("doc_id"), F.sum("group_size")).first() == (300_000, 299_999, 400_000)
    assert exact_copies.drop_exact_copies(docs, most_bits=exact_copies.SLICE).agg(F.count("id"), F.max("id")).first() == (300_000, 299_999)
