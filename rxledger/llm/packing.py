"""Packing tokenized documents into sequences of fixed length.

Documents are tokenized and cut into pieces of at most one sequence. The
pieces are dealt at random into shards of bounded size, and each shard is
packed by local search: best fit gives the start, then pieces move or change
places between underfull sequences, so that full ones get fuller and the
emptiest run dry. With thousands of pieces in a shard, at most about one
sequence per shard stays partly empty.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.common import map_batches, materialize, ship_package
from rxledger.llm.words import pieces, split_words

SEQUENCE_LENGTH = 4096
PIECES_PER_SHARD = 4000
SEARCH_STEPS = 1000  # tries of the local search in each shard
PAIR_REACH = 6
END_OF_DOCUMENT = 1
REMEMBERED_WORDS = 1_000_000  # by each Python worker
_TEXT_BYTES = 4 << 20  # text whose distinct words are tokenized together
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordTokens:
    """Token ids of single words, tokenized once and remembered by hash.

    This gives the ids of whole texts for a tokenizer that drops white space
    and never joins characters across it.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.begins = np.zeros(0, np.int64)  # into ids
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def places(self, hashes: np.ndarray, text_of: Callable[[np.ndarray], list[str]]) -> np.ndarray:
        """Where the given words stand in ``begins`` and ``sizes``; ``text_of`` gives the texts of new ones."""
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(text_of(new), add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, sizes.sum())])
        known = np.concatenate([self.hashes, hashes[new]])
        order = np.argsort(known, kind="stable")
        self.hashes = known[order]
        self.begins = np.concatenate([self.begins, begins])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        return np.searchsorted(self.hashes, hashes)


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """One memory of words for all tasks that a Python worker runs."""
    return WordTokens(definition)


def token_ids(texts: pa.Array, known: WordTokens, end_id: int = END_OF_DOCUMENT) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, each followed by ``end_id``, and each text's offsets into them."""
    words = split_words(texts)
    distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)

    def text_of(new: np.ndarray) -> list[str]:
        starts, ends = words.starts[first[new]].tolist(), words.ends[first[new]].tolist()
        return [words.data[a:b].tobytes().decode() for a, b in zip(starts, ends)]

    place = known.places(distinct, text_of)[which]
    lengths = known.sizes[place]
    before = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(texts)), words.counts)
    step = np.arange(lengths.sum()) - np.repeat(before, lengths)
    # Each word's ids go after those of earlier words and one end id per earlier text.
    out = np.full(lengths.sum() + len(texts), end_id, np.uint32)
    out[np.repeat(before + owner, lengths) + step] = known.ids[np.repeat(known.begins[place], lengths) + step]
    per_text = np.bincount(owner, weights=lengths, minlength=len(texts)).astype(np.int64) + 1
    return out, np.concatenate([[0], np.cumsum(per_text)])


def tokenize(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, length: int) -> DataFrame:
    """Pieces of at most ``length`` tokens: ``doc_id``, ``piece``, ``start``, ``length`` and the ids' CRC-32."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_tokens(definition)
        for batch in batches:
            for part in pieces(batch, "text", _TEXT_BYTES):
                ids, offsets = token_ids(part.column(1), known)
                ids = ids.astype("<u4")
                sizes = np.diff(offsets)
                n = -(-sizes // length)
                owner = np.repeat(np.arange(len(sizes)), n)
                number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start = number * length
                size = np.minimum(length, sizes[owner] - start)
                at = offsets[owner] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + size).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), pa.array(number.astype(np.int32)), pa.array(start),
                     pa.array(size), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(texts, cut, _PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each piece: longest first, each into the fullest bin that has room."""
    bins = np.zeros(len(lengths), np.int64)
    free: list[tuple[int, int]] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        at = bisect_left(free, (size, -1))
        room, bins[i] = free.pop(at) if at < len(free) else (capacity, len(free))
        insort(free, (room - size, int(bins[i])))
    return bins


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int, steps: int = SEARCH_STEPS) -> np.ndarray:
    """Improve a packing by moving and exchanging pieces.

    A piece of the emptiest bin moves to another bin, or takes the place of
    one or two shorter pieces there. Each step makes the fuller bin fuller, so
    the sum of squared fills grows and the search ends. It stops early when no
    packing could use fewer bins, or after ``steps`` tries.
    """
    order = np.argsort(bins, kind="stable")
    fills = np.bincount(bins, weights=lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    stuck = np.zeros(len(fills), bool)
    bins = bins.copy()
    for _ in range(steps):
        if np.count_nonzero(fills) <= least or np.all(stuck | (fills == 0)):
            break
        low = int(np.argmin(np.where(stuck | (fills == 0), capacity + 1, fills)))
        step = _exchange(lengths, bins, fills, capacity, low, order)
        if step is None:
            stuck[low] = True
            continue
        piece, target, back = step
        bins[piece], bins[back] = target, low
        change = lengths[piece] - lengths[back].sum()
        fills[target] += change
        fills[low] -= change
        stuck[:] = False
        order = np.argsort(bins, kind="stable")
    return bins


def _exchange(lengths, bins, fills, capacity, low, order):
    """A piece of bin ``low``, the fuller bin it goes to, and the pieces that come back; None if there is no step.

    ``order`` lists the pieces by bin. Pairs are sought among pieces that
    stand within ``PAIR_REACH`` of each other there.
    """
    free = np.where((fills >= fills[low]) & (np.arange(len(fills)) != low), capacity - fills, -1)
    own = np.flatnonzero(bins == low)
    own = own[np.argsort(-lengths[own], kind="stable")]
    for piece in own:
        fitting = np.flatnonzero(free >= lengths[piece])
        if len(fitting):
            return piece, int(fitting[np.argmin(free[fitting])]), np.zeros(0, np.int64)
    best, found = 0, None
    for reach in range(PAIR_REACH + 1):
        first, second = order[: len(order) - reach], order[reach:]
        back = lengths[first] + (lengths[second] if reach else 0)
        room = np.where(bins[first] == bins[second], free[bins[first]], -1)
        for piece in own:
            gain = np.where(lengths[piece] - back <= room, lengths[piece] - back, 0)
            at = int(np.argmax(gain)) if len(gain) else 0
            if len(gain) and gain[at] > best:
                best, found = gain[at], (piece, int(bins[first[at]]), np.unique([first[at], second[at]]))
        if found and not reach:
            break
    return found


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document in sequences of at most ``length`` tokens; one row per piece.

    A document is the token ids of its text and an end id. Only documents
    longer than a sequence are cut. Returns ``doc_id``, ``piece`` (from 0),
    ``start`` (the document's tokens before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` (its place in the sequence, without gaps).
    A null or empty text is a document of one token. Repeated ids are packed
    as documents of their own. An empty table gives an empty result, and other
    columns are ignored.
    """
    cut = materialize(tokenize(docs, tokenizer_path, id_col, text_col, length), "token_pieces")
    shards = -(-cut.count() // PIECES_PER_SHARD)

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "doc_id", "piece"], ignore_index=True)
        lengths = shard["length"].to_numpy()
        bins = empty_bins(lengths, best_fit(lengths, length), length)
        shard["sequence_id"] = (shard["shard"].to_numpy(np.int64) << 32) + bins
        shard["offset"] = shard.groupby("sequence_id")["length"].cumsum() - shard["length"]
        return shard.drop(columns="shard")

    ship_package(docs.sparkSession)
    dealt = cut.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(max(shards, 1))))
    return dealt.groupBy("shard").applyInPandas(pack, f"{_PIECES}, sequence_id bigint, offset bigint")
