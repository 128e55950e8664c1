"""Token counts of a byte-level BPE vocabulary by rank-synchronous array merging.

A text is cut where a word character meets white space, and every distinct
piece is encoded once.  The pre-tokens of all new pieces lie in one ragged
numpy array; each round finds every sequence's lowest-ranked neighbouring pair
and merges it everywhere at once, until no sequence has a pair left.  The
symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
import re
import regex
from pyspark.sql import DataFrame, SparkSession

from stratalink.llm.frames import add_columns, table

#: Unicode white space, as the split pattern's \s has it.
SPACE = "\t-\r \x85\xa0  -     　"
PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: The published split pattern of byte-level BPE vocabularies.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NONE = np.int32(2**31 - 1)
REMEMBERED = 400_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file:
    printable Latin-1 characters for themselves, the others from 256 up."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Merges:
    """Merge table of a vocabulary file, and counting by it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank = keys[order], order.astype(np.int32)
        self.made = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        self.letters = np.array([ids[c] for c in byte_letters()], dtype=np.int64)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.known: dict[str, int] = {}

    def surviving(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens per sequence; ``data`` holds the bytes of all, one after another."""
        counts = lengths.astype(np.int64)
        symbols = self.letters[data]
        owner = np.repeat(np.arange(len(lengths)), lengths)
        while len(symbols) > 1:
            keys = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rank = np.where((self.keys[at] == keys) & (owner[:-1] == owner[1:]), self.rank[at], NONE)
            rank = np.append(rank, NONE)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(owner)))
            live = lowest < NONE
            hit = live & (rank == lowest)
            # in a run such as aaa the pairs overlap: every second one counts, from the left
            where = np.flatnonzero(hit)
            run = np.maximum.accumulate(np.where(np.diff(where, prepend=-2) > 1, np.arange(len(where)), 0))
            where = where[(np.arange(len(where)) - run) % 2 == 0]
            symbols[where] = self.made[rank[where]]
            counts -= np.bincount(owner[where], minlength=len(counts))
            live[where + 1] = False
            symbols, owner = symbols[live], owner[live]
        return counts

    def learn(self, pieces: list[str]) -> None:
        """Count the tokens of new pieces and remember them."""
        split = [PRE_TOKENS.findall(p) for p in pieces]
        encoded = [t.encode("utf-8") for tokens in split for t in tokens]
        counts = self.surviving(np.frombuffer(b"".join(encoded), dtype=np.uint8), np.fromiter(map(len, encoded), np.int64, len(encoded)))
        total = np.concatenate(([0], np.cumsum(counts)))
        ends = list(accumulate(map(len, split), initial=0))
        self.known.update(zip(pieces, (total[ends[1:]] - total[ends[:-1]]).tolist(), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; an added token's string in a text is one token."""
        parts, extra = [], []
        for text in texts:
            runs = [text]
            for mark in self.special:
                if mark in text:
                    runs = [r for run in runs for r in run.split(mark)]
            extra.append(len(runs) - 1)
            parts.append([p for run in runs for p in PIECES.findall(run)])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(dict.fromkeys(p for words in parts for p in set(words).difference(self.known)))
        if new:
            self.learn(new)
        return [sum(map(self.known.__getitem__, words)) + n for words, n in zip(parts, extra, strict=True)]


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to documents.

    ``vocabulary`` is the path of a byte-level BPE file in the tokenizers JSON
    format, readable by every executor.  Null texts count as empty: 0 tokens.
    Repeated rows each get their count; columns of the same names are replaced.
    """
    merges: list[Merges] = []

    def compute(column: pa.Array) -> list:
        if not merges:
            merges.append(Merges(vocabulary))
        texts = [t or "" for t in column.to_pylist()]
        tokens = merges[0].count(texts)
        return [[len(t.encode("utf-8")) for t in texts], tokens, [n > limit for n in tokens]]

    return add_columns(docs, "n_bytes bigint, n_tokens bigint, over_limit boolean", compute, keep=keep)


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document; the vocabulary defaults to byte_bpe_50k.json in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(table(spark, tables_dir, "documents"), path, keep=["doc_id"])
