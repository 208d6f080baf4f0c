"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Texts arrive as one Arrow column of UTF-8 bytes; the
words of the whole column are found and hashed in a few array operations, so
the cost is per byte and not per Python object. Two words with one 64-bit hash
count as the same word.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BLOCK = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _table(seed: int, lower: bool) -> np.ndarray:
    """A random 64-bit value for each byte; 0 for white space."""
    table = np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    if lower:
        table[65:91] = table[97:123]
    table[SPACE] = 0
    return table


_AS_IS, _LOWER = _table(7, False), _table(7, True)
_POWERS = np.empty(_BLOCK, np.uint64)
_INVERSE = np.empty(_BLOCK, np.uint64)


def _fill_powers() -> None:
    for out, base in ((_POWERS, _BASE), (_INVERSE, pow(_BASE, -1, 2**64))):
        out[:] = np.uint64(base)
        out[0] = 1
        np.multiply.accumulate(out, out=out)


_fill_powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order is random."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """data: all bytes; texts: byte offsets of the texts; start, end: byte
    offsets of the words; first: for each text its first word, then the number
    of all words."""

    data: np.ndarray
    texts: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool) -> np.ndarray:
        """The hash of each word; with ``lower``, A-Z count as a-z."""
        out = np.empty(len(self.start), np.uint64)
        table, i = _LOWER if lower else _AS_IS, 0
        while i < len(out):
            begin = self.start[i]
            j = int(np.searchsorted(self.end, begin + _BLOCK, "right"))
            if j <= i:  # one word longer than a block
                word = self.data[begin : self.end[i]].tobytes()
                digest = hashlib.blake2b(word.lower() if lower else word, digest_size=8).digest()
                out[i], i = int.from_bytes(digest, "little"), i + 1
                continue
            values = table[self.data[begin : self.end[j - 1]]]
            values *= _POWERS[: len(values)]
            at = self.start[i:j] - begin
            out[i:j] = np.add.reduceat(values, at) * _INVERSE[at]
            i = j
        return mix(out)


def words_of(column: pa.Array) -> Words:
    """The words of a column of texts as bytes; a null text has none."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    texts = offsets - offsets[0]
    solid = ~SPACE[data]
    before = np.zeros_like(solid)
    before[1:] = solid[:-1]
    before[texts[texts < len(data)]] = False
    after = np.zeros_like(solid)
    after[:-1] = solid[1:]
    after[texts[texts > 0] - 1] = False
    start, end = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    return Words(data, texts, start, end, np.searchsorted(start, texts))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` words in a row, ignoring where texts end."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word windows,
    lower-cased; a shorter text has one of all its words, an empty one none."""
    hashes = words.hashes(lower=True)
    every, out = windows(hashes, size), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(every[a : b - size + 1]))
        else:
            out.append(windows(hashes[a:b], b - a) if b > a else np.empty(0, np.uint64))
    return out


def slices(batches, column: str, most: int = 1 << 22):
    """Cut record batches so that ``column`` holds at most ``most`` bytes in
    each, or one row: what numpy needs for a text is a multiple of its size."""
    for batch in batches:
        sizes = np.cumsum(np.asarray(pa.compute.binary_length(batch.column(column)).fill_null(0)), dtype=np.int64)
        i = 0
        while i < batch.num_rows:
            base = sizes[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(sizes, base + most, "right")))
            yield batch.slice(i, j - i)
            i = j
