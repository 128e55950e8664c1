"""Language identification by cross-parsing.

For every language a suffix automaton holds all substrings of a small labelled
sample.  A text is parsed against each automaton into the fewest phrases, every
phrase the longest match that the sample has; text of the same language matches
in long phrases, so the language with the lowest normalised phrase count wins.
The automata are dense arrays, and all texts of a batch are parsed side by side.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.llm.frames import add_columns, remainder, table
from stratalink.llm.texts import ALPHA, text_buffers

SAMPLE_CHARS = 120_000
EXCERPT = 300
BLOCK = 256
UNKNOWN = "und"


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


@dataclass(frozen=True)
class Languages:
    """``steps[state + symbol]`` is twice the next state, plus one where a phrase ends;
    states of all languages lie in one array, in steps of the alphabet's size."""

    names: list[str]
    starts: np.ndarray
    steps: np.ndarray
    symbols: np.ndarray
    weights: np.ndarray


def squeezed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes with each run of non-letters as one space, and the new offsets."""
    letter = ALPHA[data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    out = np.where(letter, data, 32)[keep]
    return out, np.concatenate(([0], np.cumsum(keep)))[offsets]


def learn_languages(texts: DataFrame) -> Languages:
    """Learn from columns ``text`` and ``lang``; rows lacking either are left out.

    The sample is bounded: about ``SAMPLE_CHARS`` characters shared by all
    languages, taken as short excerpts of hash-chosen texts.  A text counts once
    per language however often it is repeated.
    """
    texts = texts.filter("lang is not null and text is not null and length(text) > 0")
    found = texts.groupBy("lang").agg(F.count("lang").alias("rows"), F.approx_count_distinct("text").alias("n")).collect()
    names = [r["lang"] for r in sorted(found, key=lambda r: (-r["rows"], r["lang"]))]
    counts = {r["lang"]: max(1, r["n"]) for r in found}
    pieces = max(8, SAMPLE_CHARS // EXCERPT // max(1, len(names)))
    spread = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    share = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for k in names for x in (k, min(1.0, 3 * pieces / counts[k]))]), F.col("lang")), F.lit(0.0)) if names else F.lit(0.0)
    start = 1 + F.pmod(spread, F.greatest(F.lit(1), F.length("text") - EXCERPT))
    sample = texts.filter(spread < share * (1 << 30)).select("lang", F.lower(F.substr("text", start.cast("int"), F.lit(EXCERPT))).alias("text")).distinct().toPandas()
    names = [k for k in names if (sample["lang"] == k).any()]
    chosen = [sample.loc[sample["lang"] == k, "text"].sort_values(key=lambda s: s.map(hash_of))[:pieces] for k in names]
    joined = [squeezed(*text_buffers(pa.array([" ".join(part) + " "])))[0] for part in chosen]
    used = np.unique(np.concatenate([*joined, [np.uint8(32)]]))
    symbols = np.full(256, len(used) + 1, dtype=np.int32)  # unseen in any sample
    symbols[used] = np.arange(1, len(used) + 1)
    width = len(used) + 2  # symbol 0 pads
    tables, starts, at = [], [], 0
    for part in joined:
        moves = suffix_automaton(symbols[part].tolist())
        steps = np.full((len(moves), width), -1, dtype=np.int64)
        for state, row in enumerate(moves):
            steps[state, list(row)] = [at + width * to for to in row.values()]
        root = np.where(steps[0] < 0, at, steps[0])  # the new phrase starts with the symbol that ended the last
        steps = np.where(steps < 0, 2 * root + 1, 2 * steps)
        steps[:, 0] = 2 * at
        tables.append(steps.astype(np.int32).ravel())
        starts.append(at)
        at += len(moves) * width
    # a phrase costs a place in the sample, but never less than the byte it could be spelt with
    weights = np.array([math.log(max(256, len(part))) for part in joined])
    return Languages(names, np.array(starts, dtype=np.int32), np.concatenate([*tables, np.zeros(0, np.int32)]), symbols, weights)


def hash_of(text: str) -> int:
    return sum((i + 1) * b for i, b in enumerate(text.encode("utf-8"))) * 0x9E3779B1 & 0xFFFFFFFF


def phrases(model: Languages, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Phrases per language and text.

    Texts are cut into blocks of ``BLOCK`` bytes that are parsed side by side: first each from
    the start of a phrase, then from where the block before it ended.  The two parses
    nearly always meet within the block.  Where they don't, as in a text that repeats on end,
    the blocks after it are parsed in turn, until the parse meets an earlier one.
    """
    data, offsets = squeezed(data, offsets)
    sizes = np.diff(offsets)
    blocks = -(-sizes // BLOCK)
    first = np.concatenate(([0], np.cumsum(blocks)))
    grid = np.zeros(first[-1] * BLOCK, dtype=np.int32)
    grid[np.arange(len(data)) + np.repeat(first[:-1] * BLOCK - offsets[:-1], sizes)] = model.symbols[data]
    grid = grid.reshape(-1, BLOCK)

    def parse(state: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that end in each block, and the state after it."""
        ended = np.zeros(state.shape, dtype=np.int32)
        for symbols in np.ascontiguousarray(rows.T):
            step = model.steps[state + symbols]
            ended += step & 1
            state = step >> 1
        return ended, state

    start = np.repeat(model.starts[:, None], len(grid), axis=1)
    ended, after = parse(start, grid)
    later = np.ones(len(grid) + 1, dtype=bool)
    later[first] = False
    again = np.flatnonzero(later)
    start[:, again] = after[:, again - 1]
    ended[:, again], after[:, again] = parse(start[:, again], grid[again])
    for k, i in zip(*np.nonzero(start[:, again] != after[:, again - 1])):
        i = again[i]
        while later[i] and start[k, i] != after[k, i - 1]:
            start[k, i] = state = int(after[k, i - 1])
            ended[k, i] = 0
            for symbol in grid[i].tolist():
                step = int(model.steps[state + symbol])
                ended[k, i] += step & 1
                state = step >> 1
            after[k, i] = state
            i += 1
    total = np.concatenate([np.zeros((len(model.names), 1), np.int64), np.cumsum(ended, axis=1, dtype=np.int64)], axis=1)
    return total[:, first[1:]] - total[:, first[:-1]] + (sizes > 0)


def identify(docs: DataFrame, model: Languages, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0.5: two languages alike, 1: no other comes near).

    Texts that are null or have no letter give ``und`` with score 0, as does
    everything if nothing was learnt.  Ties go to the language with more
    training documents.  Columns of the same names are replaced.
    """

    def compute(column: pa.Array) -> list:
        letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not model.names:
            return [[UNKNOWN] * len(column), np.zeros(len(column))]
        cost = phrases(model, *text_buffers(pc.utf8_lower(column))) * model.weights[:, None]
        best = np.argmin(cost, axis=0)
        least = cost[best, np.arange(len(best))]
        cost[best, np.arange(len(best))] = np.inf
        other = cost.min(axis=0) if len(model.names) > 1 else np.full(len(best), np.inf)
        score = np.where(letters, 1 - least / np.maximum(least + other, 1), 0.0)
        return [[model.names[b] if ok else UNKNOWN for b, ok in zip(best, letters)], score]

    return add_columns(docs, "lang_pred string, score double", compute, keep=keep)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 3) == 1
    model = learn_languages(docs.filter(~held_out).select("text", "lang"))
    return identify(docs.withColumn("held_out", held_out), model, keep=["doc_id", "held_out"])
