"""Spelling variants: words one letter apart, the rare led to the frequent.

One changed letter leaves the first or the last half of a word as it was, and alters
few of its letter counts: an added letter gives one group of letters a surplus of
one, a dropped letter a deficit, a replaced letter at most one of each.  Words with a
half in common meet in one task.  There they are kept in a trie by their successive
counts, searched depth first through all branches that a word can reach with a surplus
and a deficit of one.  Words found in the leaves are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.llm.frames import table
from stratalink.sinks.lake import materialize

#: Letters fall into groups by code point modulo 16; the groups in the order of the
#: trie's levels, those of the commonest letters first.
LEVELS = [5, 4, 1, 14, 9, 15, 3, 2, 8, 12, 13, 0, 7, 6, 11, 10]
LEAF = 32
#: Rows that a task compares at a time, about.
BUCKET = 200_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, letters: str = r"[A-Za-zÀ-ÿ]+", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over whole texts, A-Z read as a-z.

    Words shorter than ``least_letters`` characters or with fewer than ``least_count``
    occurrences are left out.
    """
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(letters), F.lit(0))).alias("word"))
    spelt = found.filter(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("word").alias("n"))
    lower = F.translate("word", CAPITALS, CAPITALS.lower()).alias("word")
    return spelt.groupBy(lower).agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """Counts of letter groups: one row per level, one column per word; counts above 255 are 255."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    counts = np.bincount(owner * 16 + codes % 16, minlength=16 * len(words)).reshape(-1, 16)
    return np.minimum(counts[:, LEVELS].T, 255).astype(np.int16)


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def within_budget(change: np.ndarray) -> np.ndarray:
    """Whether count changes, one level per row, hold at most one surplus and one deficit."""
    return (np.abs(change).sum(axis=0, dtype=np.int16) <= 2) & (np.abs(change.sum(axis=0, dtype=np.int16)) <= 1)


def leaf_pairs(counts: np.ndarray, leaves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words within budget that lie in the same leaf; ``leaves`` gives each word's, in order."""
    for ahead in range(1, LEAF):
        a = np.flatnonzero(leaves[:-ahead] == leaves[ahead:])
        if not len(a):
            return
        a = a[within_budget(counts[:, a + ahead] - counts[:, a])]
        yield a, a + ahead


def trie_pairs(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words within budget, the later one second.

    Words are sorted by their counts, so a branch of the trie is a range of words and
    its children are the ranges of one next count.  All words search together: each
    branch is entered with those that still can reach it and what they have spent.
    """
    none = np.zeros(counts.shape[1], dtype=np.int16)
    branches = [(0, len(none), 0, np.arange(len(none)), none, none)]
    while branches:
        lo, hi, level, who, surplus, deficit = branches.pop()
        if hi - lo <= LEAF or level == len(LEVELS):
            for at in range(lo, hi, LEAF):
                some = np.arange(at, min(hi, at + LEAF))
                close = within_budget(counts[:, some, None] - counts[:, None, who]) & (who < some[:, None])
                later, earlier = np.nonzero(close)
                yield who[earlier], some[later]
            continue
        cuts = [lo, *(np.flatnonzero(np.diff(counts[level, lo:hi])) + lo + 1).tolist(), hi]
        for a, b in zip(cuts, cuts[1:]):
            # words after the branch meet its words from the other side
            ahead = np.searchsorted(who, b)
            change = counts[level, a] - counts[level, who[:ahead]]
            more, less = surplus[:ahead] + np.maximum(change, 0), deficit[:ahead] + np.maximum(-change, 0)
            alive = (more <= 1) & (less <= 1)
            if alive.any():
                branches.append((a, b, level + 1, who[:ahead][alive], more[alive], less[alive]))


def close_pairs(halves: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words with the same half and counts within budget.  Words are sorted by half,
    then counts; a half with few words is a leaf of its own."""
    first = np.flatnonzero(np.diff(halves, prepend=-1))
    sizes = np.diff(first, append=len(halves))
    small = np.flatnonzero(np.repeat(sizes <= LEAF, sizes))
    for a, b in leaf_pairs(counts[:, small], halves[small]):
        yield small[a], small[b]
    for at, size in zip(first[sizes > LEAF].tolist(), sizes[sizes > LEAF].tolist()):
        for a, b in trie_pairs(counts[:, at : at + size]):
            yield at + a, at + b


def near_in_bucket(rows: pa.Table) -> pa.Table:
    """For words with a ``half`` in common: how many near words each has met, and the most
    frequent one."""
    keys, halves = np.unique(np.array(rows.column("half").to_pylist(), dtype=object), return_inverse=True)
    counts = letter_counts(rows.column("word").to_pylist())
    order = np.lexsort([*counts[::-1], halves])
    words, n = np.array(rows.column("word").to_pylist(), dtype=object)[order].tolist(), rows.column("n").to_numpy()[order].tolist()
    halves, counts = halves[order], counts[:, order]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    sizes = np.fromiter(map(len, keys), np.int64, len(keys)) - 1
    met: dict[str, tuple[int, int, str]] = {}
    for one, other in close_pairs(halves, counts):
        # a pair with several halves in common counts at the first that fits its shorter word
        fits = sizes[halves[one]] == np.minimum(lengths[one], lengths[other]) // 2
        for i, j in zip(one[fits].tolist(), other[fits].tolist()):
            a, b, half = words[i], words[j], keys[halves[i]]
            if (half[0] == ">" and a[: len(half) - 1] == b[: len(half) - 1]) or not one_letter_apart(a, b):
                continue
            for word, near, near_n in ((a, b, n[j]), (b, a, n[i])):
                many, most, best = met.get(word, (0, 0, ""))
                met[word] = many + 1, *min((most, best), (-near_n, near))
    return pa.table(
        {
            "word": pa.array(list(met), pa.string()),
            "n_near": pa.array([many for many, _, _ in met.values()], pa.int64()),
            "near": pa.array([best for _, _, best in met.values()], pa.string()),
            "near_n": pa.array([-most for _, most, _ in met.values()], pa.int64()),
        }
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, and the most frequent near word with its count (``near``, ``near_n``; of
    equals the first in code-point order) for each of ``words`` (``word``, ``n``) that has any.

    Two near words share the first or last half of the shorter one.  A word is sent with
    each half that it may share with a word as long, longer or shorter: four at most.
    Halves are dealt over buckets of about equal size, whose number grows with the words.
    """
    ends = "array(concat('<', left(word, {0})), concat('>', right(word, {0})))"
    both = [ends.format(f"int({size} div 2)") for size in ("char_length(word)", "(char_length(word) - 1)")]
    halves = words.select("word", "n", F.explode(F.expr(f"array_distinct(concat({both[0]}, {both[1]}))")).alias("half"))
    buckets = 1 + 4 * words.count() // BUCKET
    met = halves.groupBy(F.pmod(F.xxhash64("half"), F.lit(buckets))).applyInArrow(near_in_bucket, "word string, n_near bigint, near string, near_n bigint")
    best = F.min(F.struct(-F.col("near_n"), "near", "near_n")).alias("best")
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", "best.near_n")


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Lead each of ``words`` (``word``, ``n``) to the spelling it most likely stands for.

    ``form`` is the most frequent word one letter away, if it occurs at least ``times``
    times as often; ``root`` is where following forms ends.  A form's count grows by
    that factor at each step, which bounds the number of steps, and every join doubles
    the steps taken.  Words without a form are their own root.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent")
    near = words.join(near_words(words), "word", "left").withColumn("frequent", F.col("near_n") >= times * F.col("n"))
    found = materialize(
        near.select(
            "word",
            F.when(F.col("frequent"), F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("frequent"), F.col("near_n")).alias("form_n"),
        ),
        "near-words",
    )
    steps = found.filter("form is not null").select("word", F.col("form").alias("root"))
    reach, span = times, found.agg(F.max("n")).first()[0] or 0
    while reach < span:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        reach *= reach
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def find_spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Spelling variants among the words of all texts: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Null and empty texts have no words, so they and empty tables give no rows.  Repeated
    rows count as often as they occur.  Columns other than ``text`` play no part.
    """
    words = materialize(count_words(docs, least_letters=least_letters, least_count=least_count), "vocabulary")
    return group_variants(words, times)


def document_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return find_spelling_variants(table(spark, tables_dir, "documents"))
