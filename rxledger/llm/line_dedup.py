"""Removing lines that a document shares with earlier documents.

Documents that overlap are found through equal line hashes: each line leads
to the first document that has it, so that a line in many documents makes one
pair for each, not one for every two. The lines of a pair are aligned as in a
patience diff: lines that are unique in both documents come first, in the
longest run that has the same order in both, and repeated lines are fitted
into the gaps between them. Aligned blocks go from the later document.

The first document with a line may have it in another order than later ones.
Each two neighbouring lines therefore also lead to the first document that has
them as neighbours, so that a block of any length is aligned with a document
that has it, whichever earlier documents hold its lines.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.llm.common import join_by_key, map_batches, materialize, unused_name

# Shorter blocks agree by chance and stay.
MIN_BLOCK_WORDS = 5
_LINES = (
    "doc_id bigint, version bigint, place int, rank int, line_a bigint, line_b bigint, nth int, single boolean, n_words int, "
    "pair_a bigint, pair_b bigint, next_place int, next_single boolean, next_words int"
)
_LINE_KEY = ["line_a", "line_b", "nth"]
_PAIR_KEY = ["pair_a", "pair_b"]


def _digest(value: bytes) -> bytes:
    return blake2b(value, digest_size=16).digest()


def _read_lines(text: str) -> list[tuple]:
    """The columns of ``_LINES`` from the place on, for each line with words.

    ``rank`` is the place without blank lines, and ``nth`` counts equal lines.
    ``pair_a`` and ``pair_b`` are a hash of the line, the next one with words,
    and how often the two have followed each other so far.
    """
    found = []
    for place, line in enumerate(text.encode().split(b"\n")):
        words = line.split()
        if words:
            found.append((place, _digest(b" ".join(words)), len(words)))
    total, seen, followed = Counter(digest for _, digest, _ in found), Counter(), Counter()
    rows = []
    for rank, (place, digest, n_words) in enumerate(found):
        seen[digest] += 1
        a, b = np.frombuffer(digest, np.int64).tolist()
        pair = (None,) * 5
        if rank + 1 < len(found):
            next_place, next_digest, next_words = found[rank + 1]
            followed[digest + next_digest] += 1
            key = _digest(digest + next_digest + followed[digest + next_digest].to_bytes(8))
            pair = (*np.frombuffer(key, np.int64).tolist(), next_place, total[next_digest] == 1, next_words)
        rows.append((place, rank, a, b, seen[digest], total[digest] == 1, n_words, *pair))
    return rows


def document_lines(docs: DataFrame) -> DataFrame:
    """Every line with words of ``(doc_id, version, text)``, by a 128-bit hash of its words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, version, *row)
                for doc_id, version, text in zip(*(column.to_pylist() for column in batch.columns))
                for row in _read_lines(text or "")
            ]
            for i in range(0, len(rows), 100_000):
                columns = zip(*rows[i : i + 100_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], names=_NAMES)

    return map_batches(docs, read, _LINES)


_NAMES = [field.split()[0] for field in _LINES.split(", ")]
_TYPES = [{"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}[f.split()[1]] for f in _LINES.split(", ")]


def increasing(values: list[int]) -> list[int]:
    """Indexes of a longest strictly increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []  # index of each pile's top card
    under = [-1] * len(values)
    for i, value in enumerate(values):
        at = bisect_left(tops, value)
        under[i] = piles[at - 1] if at else -1
        if at == len(tops):
            tops.append(value)
            piles.append(i)
        else:
            tops[at], piles[at] = value, i
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = under[i]
    return out[::-1]


def align(common: list[tuple[int, int, bool]]) -> list[int]:
    """Places in the later document of lines aligned with the earlier one.

    ``common`` has the places of each common line in the later and in the
    earlier document, and whether the line is unique in both.
    """
    common = sorted(common)
    unique = [c for c in common if c[2]]
    anchors = [unique[i][:2] for i in increasing([c[1] for c in unique])]
    ends = [*anchors, (float("inf"), float("inf"))]
    aligned, gap, at = [place for place, _ in anchors], [], 0
    low = -1
    for place, other, single in [*common, (float("inf"), 0, True)]:
        while at < len(ends) and place >= ends[at][0]:
            aligned += [gap[i][0] for i in increasing([g[1] for g in gap])]
            gap, low, at = [], ends[at][1], at + 1
        if not single and at < len(ends) and low < other < ends[at][1]:
            gap.append((place, other))
    return sorted(aligned)


def _blocks(lines: Iterable[tuple[int, int, int]], min_words: int) -> list[int]:
    """Places of ``(rank, place, n_words)`` that lie in runs of neighbouring ranks with enough words."""
    out, run = [], []
    for line in [*sorted(lines), (None, None, 0)]:
        if run and line[0] != run[-1][0] + 1:
            if sum(n for _, _, n in run) >= min_words:
                out += [place for _, place, _ in run]
            run = []
        run.append(line)
    return out


def shared_lines(docs: DataFrame, min_block_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """Places of the lines to remove (``removed``) for each ``(doc_id, version, text)`` that has any."""
    lines = materialize(document_lines(docs), "document_lines")
    holder = F.struct("doc_id", "version", "place", "single")
    first = lines.groupBy(*_LINE_KEY).agg(F.min(holder).alias("first"), F.count(F.lit(1)).alias("n"))
    lone = (
        join_by_key(lines, materialize(first.filter("n > 1"), "first_lines"), _LINE_KEY, "n")
        .filter("doc_id > first.doc_id")
        .select("doc_id", "version", "first", F.array(_common("", "first.")).alias("common"))
    )
    neighbours = lines.filter("pair_a is not null")
    first = neighbours.groupBy(*_PAIR_KEY).agg(
        F.min(F.struct("doc_id", "version", "place", "single", "next_place", "next_single")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    two = (
        join_by_key(neighbours, materialize(first.filter("n > 1"), "first_neighbours"), _PAIR_KEY, "n")
        .filter("doc_id > first.doc_id")
        .select("doc_id", "version", "first", F.array(_common("", "first."), _common("next_", "first.next_", 1)).alias("common"))
    )
    earlier = [F.col("first.doc_id").alias("earlier_id"), F.col("first.version").alias("earlier_version")]
    overlaps = (
        lone.select("doc_id", "version", *earlier, "common").unionByName(two.select("doc_id", "version", *earlier, "common"))
        .groupBy("doc_id", "version", "earlier_id", "earlier_version").agg(F.flatten(F.collect_list("common")).alias("common"))
        .groupBy("doc_id", "version").agg(F.collect_list("common").alias("overlaps"))
    )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = []
            for overlaps in batch.column(2).to_pylist():
                lines = {c["place"]: (c["rank"], c["place"], c["n_words"]) for common in overlaps for c in common}
                aligned = {p for common in overlaps for p in align(list({(c["place"], c["other"], c["unique"]) for c in common}))}
                removed.append(_blocks([lines[place] for place in aligned], min_block_words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(removed, pa.list_(pa.int32()))], names=["doc_id", "version", "removed"]
            )

    return map_batches(overlaps, choose, "doc_id bigint, version bigint, removed array<int>").filter(F.size("removed") > 0)


def _common(own: str, other: str, after: int = 0) -> Column:
    """A line that both documents have: the columns with the prefix ``own`` and those with ``other``."""
    return F.struct(
        F.col(f"{own}place").alias("place"), F.col(f"{other}place").alias("other"),
        (F.col(f"{own}single") & F.col(f"{other}single")).alias("unique"), (F.col("rank") + after).alias("rank"),
        F.col(f"{own}words" if own else "n_words").alias("n_words"),
    )


def remove_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_block_words: int = MIN_BLOCK_WORDS
) -> DataFrame:
    """The documents without the lines that an earlier document (smaller id) has in the same order.

    Each document is aligned with the first document that has one of its lines,
    for all lines, and with the first that has two neighbouring ones as neighbours.
    Lines are equal when they have the same words. Neighbouring shared lines
    go together if they have at least ``min_block_words`` words; blank lines
    between them do not count and stay. Returns all
    rows and columns of ``docs``, with the text shortened, and
    ``removed_lines``, their number, in place of any column of that name. Null
    and empty texts stay as they are, and so do rows without an id. Rows with
    the same id are not compared with each other, and each loses only lines of
    its own text.
    """
    version = F.xxhash64(text_col)  # tells texts with the same id apart
    texts = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc_id"), version.alias("version"), F.col(text_col).alias("text")
    )
    places, key, key_version = (unused_name(docs, name) for name in ("removed_places", "line_id", "line_version"))
    removed = materialize(shared_lines(texts, min_block_words), "shared_lines").toDF(key, key_version, places)
    # A merge join at every size: the list of lines grows with the corpus and must not be broadcast.
    same = (F.col(id_col) == F.col(key)) & (version == F.col(key_version))
    marked = docs.join(removed.hint("merge"), same, "left").drop(key, key_version)
    kept = [column for column in docs.columns if column.lower() != "removed_lines"]
    return _without(marked, text_col, places).select(*kept, F.coalesce(F.size(places), F.lit(0)).alias("removed_lines"))


def _without(marked: DataFrame, text_col: str, places_col: str) -> DataFrame:
    """Take the lines at the places in ``places_col`` out of the text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_at, removed_at = (batch.schema.get_field_index(name) for name in (text_col, places_col))
            texts = batch.column(text_at).to_pylist()
            for i in np.flatnonzero(batch.column(removed_at).is_valid().to_numpy(zero_copy_only=False)).tolist():
                gone = set(batch.column(removed_at)[i].as_py())
                texts[i] = "\n".join(line for place, line in enumerate(texts[i].split("\n")) if place not in gone)
            yield batch.set_column(text_at, text_col, pa.array(texts, batch.schema.field(text_at).type))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in marked.schema)
    return map_batches(marked, cut, schema)
