"""Words of many texts as flat numpy arrays.

A batch of texts arrives from Spark as one Arrow string column: one run of
UTF-8 bytes plus offsets.  The functions here find and hash every word of the
batch without making a Python string per word, so tasks stay vectorised
whatever the number of words.  Which bytes belong to words is given as a table
of 256 flags; bytes from 0x80 up (parts of non-ASCII characters) always do, so
a rule that names only ASCII separators holds exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20

_rng = np.random.default_rng(0x5EED)
_CODES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]  # capitals hash as small letters
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1
#: Bytes of the UTF-8 character that a byte opens.
_WIDTHS = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])


def byte_flags(separators: str) -> np.ndarray:
    """256 flags: true for bytes inside words, false for the ASCII separators."""
    flags = np.ones(256, dtype=bool)
    flags[[ord(c) for c in separators]] = False
    return flags


#: Words are runs of anything but space, tab and line ends.
SPACED = byte_flags(" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALNUM = byte_flags("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
#: Words are runs of ASCII letters and non-ASCII characters.
ALPHA = byte_flags("".join(chr(c) for c in range(128) if not chr(c).isalpha()))


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[int, np.ndarray] = {}


def powers(base: int) -> np.ndarray:
    if base not in _tables:
        _tables[base] = _powers(base)
    return _tables[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct stay distinct)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets (one more than texts) of a string column; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, dtype=np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str | int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most_bytes`` of text (one row at least)."""
    _, offsets = text_buffers(batch.column(column))
    at, rows = 0, batch.num_rows
    while at < rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


class Words:
    """Words of a string column: byte ranges ``starts``/``ends`` and ``first``,
    where word numbers ``first[i]:first[i + 1]`` are those of text ``i``."""

    def __init__(self, column: pa.Array, inside: np.ndarray):
        self.data, self.offsets = text_buffers(column)
        n = len(self.data)
        flags = np.zeros(n + 2, dtype=bool)
        flags[1:-1] = inside[self.data]
        opens = flags[1:] & ~flags[:-1]  # position i opens a word
        closes = flags[:-1] & ~flags[1:]  # position i is just past a word
        seams = self.offsets[1:-1]
        seams = seams[(seams > 0) & (seams < n)]
        seams = seams[flags[seams] & flags[seams + 1]]  # two texts that touch inside a word
        opens[seams] = closes[seams] = True
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes)
        self.first = np.searchsorted(self.starts, self.offsets)
        self.first[-1] = len(self.starts)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """Text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def reach(self, most: int) -> np.ndarray:
        """Where the first ``most`` characters of each word end."""
        at = self.starts
        for _ in range(most if len(at) else 0):
            at = np.minimum(self.ends, at + _WIDTHS[self.data[np.minimum(at, len(self.data) - 1)]])
        return at

    def hashes(self, most: int | None = None) -> np.ndarray:
        """64-bit hash per word, the same in every process; A-Z count as a-z.

        With ``most``, of the word's first characters only.  Polynomial sums over the
        bytes, taken as differences of a running sum that is built block by block.
        """
        up, down = powers(_BASE), powers(_INVERSE)
        ends = self.ends if most is None else self.reach(most)
        at = np.empty((2, len(self.starts)), dtype=np.uint64)
        scale = np.empty(len(self.starts), dtype=np.uint64)
        total, shift, back = 0, 1, 1
        for lo in range(0, max(len(self.data), 1), BLOCK):
            hi = min(lo + BLOCK, len(self.data))
            run = np.zeros(hi - lo + 1, dtype=np.uint64)
            np.cumsum(_CODES[self.data[lo:hi]] * up[: hi - lo], out=run[1:])
            for k, where in enumerate((self.starts, ends)):
                a, b = np.searchsorted(where, (lo, hi + (hi == len(self.data))))
                at[k, a:b] = np.uint64(total) + np.uint64(shift) * run[where[a:b] - lo]
                if not k:
                    scale[a:b] = np.uint64(back) * down[where[a:b] - lo]
            total = (total + shift * int(run[-1])) & _MASK
            shift = shift * int(up[BLOCK]) & _MASK
            back = back * int(down[BLOCK]) & _MASK
        return mix((at[1] - at[0]) * scale)


def near_copy_key(words: Words) -> np.ndarray:
    """One value per text that near copies mostly share and other texts do not:
    the least hashes of its word pairs under three orders, combined."""
    h = words.hashes()
    pairs = mix(h ^ np.append(h[1:], np.uint64(0)) * np.uint64(3))
    key = np.zeros(len(words.first) - 1, dtype=np.uint64)
    full = np.flatnonzero(words.counts())
    for turn in (1, 2, 3) if len(full) else ():
        key[full] = mix(key[full] + np.minimum.reduceat(mix(pairs + np.uint64(turn)), words.first[full]))
    return key
