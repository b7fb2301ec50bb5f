"""Words of many texts at once, as 64-bit hashes.

Works on the bytes of a whole Arrow column with numpy, so that no Python
object is made for a word. Words are runs of characters other than space, tab,
line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
# Bytes hashed at once; texts are not cut, only the work on them.
_BLOCK = 1 << 20


@dataclass
class Words:
    """Words of several texts; text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    starts: np.ndarray  # first byte of each word in ``data``
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray  # first byte of each text
    hashes: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text starts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, lower: bool = False, hashed: bool = True) -> Words:
    """The words of every text of an Arrow string column; ``lower`` folds A-Z."""
    data, text_starts = text_bytes(column)
    if lower:
        data = data + (((data >= 65) & (data <= 90)) * np.uint8(32)).astype(np.uint8)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = text_starts[(text_starts > 0) & (text_starts < len(data))]
    first[cuts] = inside[cuts]  # a word does not run on into the next text
    starts = np.flatnonzero(first)
    last = np.zeros(len(data) + 1, bool)
    last[1:] = inside[:-1] & ~inside[1:]
    last[cuts] = inside[cuts - 1]
    words = Words(np.searchsorted(starts, text_starts), starts, np.flatnonzero(last), data, text_starts)
    if hashed:
        words.hashes = hash_spans(words.data, words.starts, words.ends)
    return words


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of the bytes in each span, from differences of running sums; spans are in order."""
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(out):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + _BLOCK, "right")))
        low, high = int(starts[a]), int(ends[b - 1])
        n = max(_BLOCK, high - low) + 1
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high] + np.uint64(1)) * _powers(int(_BASE), n)[: high - low], out=sums[1:])
        begin = starts[a:b] - low
        out[a:b] = (sums[ends[a:b] - low] - sums[begin]) * _powers(int(_INVERSE), n)[begin]
        a = b
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and each text's offsets into them.

    A text with fewer words has one shingle, all its words; a text without
    words has none.
    """
    counts = words.counts
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(n)])
    at = np.repeat(words.offsets[:-1] - offsets[:-1], n) + np.arange(offsets[-1])
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    out = padded[at] if len(at) else np.zeros(0, np.uint64)
    left = np.repeat(np.minimum(counts, size), n)
    short = np.flatnonzero(left < size)
    for j in range(1, size):
        before = out[short]
        out = out * _BASE + padded[at + j]
        done = left[short] <= j
        out[short[done]] = before[done]
    return mix(out + left.astype(np.uint64)), offsets


def pieces(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``max_bytes`` of text each; a longer text is a slice of its own."""
    if not batch.num_rows:
        return
    _, starts = text_bytes(batch.column(batch.schema.get_field_index(column)))
    a = 0
    while a < batch.num_rows:
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + max_bytes, "right")) - 1)
        yield batch.slice(a, b - a)
        a = b
