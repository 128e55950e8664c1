"""Periodic runs of words: the same few words, or lines, repeated on end.

The first phase of Baier's suffix sorter groups the suffixes of a word sequence
by the Lyndon word that each starts with.  Done under an order of the words and
under its reverse, it gives for every run one of its repeated blocks; comparing
the sequence with itself one block further on extends that block into the run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.llm.frames import add_columns

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def lyndon_lengths(values: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of ``values``.

    Suffixes start out grouped by first value, and groups are taken from the
    highest down.  A member's word continues that of the nearest place before it
    which lies in a lower group; places continued equally often move up together
    into a new group right above their old one.  ``order`` holds the suffixes group
    by group, and a group is named by where it begins there.
    """
    n = len(values)
    order = sorted(range(n), key=values.__getitem__)
    at, group, ends = [0] * n, [0] * n, [0] * n
    first = 0
    for k, i in enumerate(order):
        if values[i] != values[order[first]]:
            first = k
        at[i], group[i], ends[first] = k, first, k + 1
    lengths, before = [1] * n, [-1] * n
    high = n
    while high:
        low = group[order[high - 1]]
        size = lengths[order[low]]
        continued: dict[int, int] = {}
        for i in sorted(order[low:high]):
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = before[j]
            before[i] = j
            if j >= 0:
                continued[j] = continued.get(j, 0) + 1
        alike: dict[tuple[int, int], list[int]] = {}
        for j, times in continued.items():
            alike.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(alike, reverse=True):
            members = alike[times, old]
            new = ends[old] - len(members)
            for k, j in enumerate(members, new):
                other = order[k]
                order[at[j]], at[other] = other, at[j]
                order[k], at[j] = j, k
                group[j] = new
                lengths[j] += times * size
            ends[new], ends[old] = ends[old], new if new > old else ends[old]
        high = low
    return lengths


def agreement(codes: bytes, a: int, b: int, most: int, way: int) -> int:
    """For how many steps, up to ``most``, the four-byte values from ``a`` on equal those from
    ``b`` on; ``way`` is 1 for onwards and -1 for backwards.  Compares ever longer blocks, then
    ever shorter ones."""
    done, block = 0, 8
    while block and done < most:
        k = min(block, most - done)
        x, y = (a + done, b + done) if way > 0 else (a - done - k + 1, b - done - k + 1)
        if codes[4 * x : 4 * (x + k)] == codes[4 * y : 4 * (y + k)]:
            done += k
            block *= 2
        else:
            most = done + k - 1
            block = k // 2 or (1 if most > done else 0)
    return done


def crowded(values: np.ndarray, repeats: int, least: int) -> list[tuple[int, int]]:
    """Ranges of ``values`` that hold every run of at least ``least`` values and ``repeats`` periods.

    Each value of such a run occurs ``repeats`` times in it.  So a range is cut at values
    that occur in it less often, until none is left.
    """
    found, open_ranges = [], [(0, len(values))]
    while open_ranges:
        lo, hi = open_ranges.pop()
        if hi - lo < least:
            continue
        _, kind, counts = np.unique(values[lo:hi], return_inverse=True, return_counts=True)
        often = counts[kind] >= repeats
        if often.all():
            found.append((lo, hi))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([False], often, [False])).astype(np.int8))) + lo
        open_ranges += [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a >= least]
    return found


def find_runs(values: np.ndarray, repeats: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run with at least ``repeats`` periods (two or more)
    and ``least`` values, by start, then period."""
    runs = set()
    for lo, hi in crowded(values, repeats, least):
        _, kinds = np.unique(values[lo:hi], return_inverse=True)
        codes, n = kinds.astype(np.int32).tobytes(), hi - lo
        for ranks in (kinds.tolist(), (-kinds).tolist()):
            reached: dict[int, int] = {}  # by period: the end of the last stretch that was compared
            for i, period in enumerate(lyndon_lengths(ranks)):
                after = i + period
                if after >= n or ranks[i] != ranks[after] or after < reached.get(period, 0):
                    continue
                end = after + agreement(codes, i, after, n - after, 1)
                start = i - (agreement(codes, i - 1, after - 1, i, -1) if i else 0)
                reached[period] = end
                if end - start >= max(least, repeats * period):
                    runs.add((lo + start, end - start, period))
    return sorted(runs)


def word_runs(text: str | None, repeats: int, least: int) -> tuple[int, list[dict[str, int]], str]:
    """Number of words, runs, and the text with each run cut to its first period."""
    words = (text or "").encode("utf-8").split()
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64), repeats, least)
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()]
    return len(words), [{"start": s, "length": n, "period": p} for s, n, p in runs], b" ".join(kept).decode("utf-8")


def find_periodic_runs(docs: DataFrame, repeats: int = 4, least: int = 6, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to documents.

    Words are separated by ASCII white space.  A run is a stretch of at least
    ``least`` words that repeats its shortest period ``repeats`` times or more and
    goes on as far as it can; ``runs`` lists start (word number from 0), length and
    period.  ``collapsed`` is the text, words joined by one space, without the words
    that any run repeats.  Null texts count as empty: no words, no runs.  Every row is
    treated by itself, whole, so repeated rows get equal results; columns of the
    same names are replaced.
    """
    return add_columns(
        docs,
        f"n_words bigint, runs array<{RUN}>, collapsed string",
        lambda column: list(zip(*(word_runs(t, repeats, least) for t in column.to_pylist()), strict=True)) or [[], [], []],
        keep=keep,
    )


def summarise_runs(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest run, and digests of all runs
    and of the collapsed text."""
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length AS length, r.start AS start, r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = find_periodic_runs(docs, keep=["doc_id"]).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.length")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
