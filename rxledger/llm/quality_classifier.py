"""Quality selection by importance resampling.

Two generative models count hashed n-grams: one over texts that people judged
clean, one over the whole corpus. A document's importance weight is the ratio
of its probabilities under the two. Adding Gumbel noise to the logarithm of
the weights and taking the largest sums draws documents without replacement in
proportion to their weights, so that the selection follows the clean texts.

N-grams are runs of bytes, which see spelling, symbols and capitals, and whole
words, where a word that repeats the one before it counts as a word of its own
kind, which sees stuttering.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.llm.common import map_batches, materialize, unused_name
from rxledger.llm.words import mix, pieces, split_words

BUCKETS = 1 << 16  # for each of the two kinds of n-gram
SPELLING_BYTES = 3
PRIOR = 5.0  # n-grams that each bucket is taken to have seen beforehand
# Share of the clean examples whose weight may lie below the cut that sets how many documents to draw.
CLEAN_TAIL = 0.001
# Noise lowers a score by more than this for one document in 10**64.
NOISE_BELOW = 5.0
_COUNTS = "bucket int, n bigint"


def _ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram, and the number of the text it is in."""
    words = split_words(column)
    owner = np.repeat(np.arange(len(column)), words.counts)
    repeated = np.zeros(len(owner), bool)
    repeated[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    word = np.where(repeated, np.uint64(0), words.hashes) % np.uint64(BUCKETS)
    data = words.data.astype(np.uint32)
    # Each n-gram starts at a byte of a word; past the end of its text come zeros, whatever text follows.
    span = words.ends - words.starts
    at = np.repeat(words.starts - np.concatenate([[0], np.cumsum(span)[:-1]]), span) + np.arange(span.sum()) if len(span) else span
    text_end = np.repeat(words.text_starts[owner + 1], span)
    code = np.zeros(len(at), np.uint32)
    padded = np.concatenate([data, np.zeros(SPELLING_BYTES, np.uint32)])
    for j in range(SPELLING_BYTES):
        code = code << np.uint32(8) | np.where(at + j < text_end, padded[at + j], np.uint32(0))
    spelling = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return (
        np.concatenate([word.astype(np.int64), spelling.astype(np.int64) + BUCKETS]),
        np.concatenate([owner, np.repeat(owner, span)]),
    )


def count_ngrams(docs: DataFrame, text_col: str) -> np.ndarray:
    """N-grams per bucket over all texts (an array of fixed size)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * BUCKETS, np.int64)
        for batch in batches:
            for part in pieces(batch, "text"):
                total += np.bincount(_ngrams(part.column(0))[0], minlength=2 * BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(2 * BUCKETS)
    found = map_batches(docs.select(F.col(text_col).alias("text")), count, _COUNTS)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        quality_col: str = "quality") -> np.ndarray:
    """Log ratio of clean to corpus probability for each bucket (an array of fixed size)."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    clean = count_ngrams(only_clean(texts, labels, id_col, quality_col), "text")
    if not clean.any():
        return np.zeros(2 * BUCKETS)
    corpus, clean = (counts.reshape(2, BUCKETS) for counts in (count_ngrams(texts, "text"), clean))
    share = clean.sum(axis=1, keepdims=True) / np.maximum(corpus.sum(axis=1, keepdims=True), 1)
    # Both models start from the corpus average, so that rare n-grams say little.
    return np.log((clean + PRIOR * share) / ((corpus + PRIOR) * np.maximum(share, 1e-300))).ravel()


def only_clean(rows: DataFrame, labels: DataFrame, id_col: str, quality_col: str) -> DataFrame:
    """The rows whose ``doc_id`` is labelled clean.

    There may be as many labels as documents, so both sides are shuffled and
    neither has to fit in memory.
    """
    ids = labels.filter((F.col(quality_col) == 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("__id"))
    return rows.filter(F.col("doc_id").isNotNull()).join(ids.hint("merge"), F.col("doc_id") == F.col("__id"), "left_semi")


def with_weights(docs: DataFrame, ratios: np.ndarray, text_col: str = "text", weight_col: str = "log_weight") -> DataFrame:
    """Add each document's log importance weight. Texts without words get 0."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, text_col):
                buckets, owner = _ngrams(part.column(part.schema.get_field_index(text_col)))
                weights = np.bincount(owner, weights=ratios[buckets], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(weights)], names=[*part.schema.names, weight_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + f", `{weight_col}` double"
    return map_batches(docs, score, schema)


def gumbel(id_col: str = "doc_id", seed: int = 0) -> Column:
    """Standard Gumbel noise drawn from the id, the same on every run."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def top_k_cut(scores: DataFrame, column: str, k: int, bins: int = 1024, at_most: int = 10_000) -> float:
    """The ``k``-th largest value; minus infinity when there are no more than ``k`` values."""
    if scores.agg(F.count(column)).first()[0] <= k:
        return -np.inf
    return kth_largest(scores, column, k, bins, at_most) if k > 0 else np.inf


def kth_largest(scores: DataFrame, column: str, k: int, bins: int = 1024, at_most: int = 10_000) -> float:
    """The ``k``-th largest of at least ``k`` values, found by counting in ever finer bins.

    Only counts per bin, and at last the ``at_most`` values of one bin, reach
    the driver.
    """
    low, high, n = scores.agg(F.min(column), F.max(column), F.count(column)).first()
    while n > at_most and low < high:
        position = (F.col(column) - low) / (high - low)
        bins_inside = (
            scores.filter(F.col(column).between(low, high))
            .groupBy(F.least(F.lit(bins - 1), F.floor(position * bins)).alias("bin"))
            .agg(F.count(column).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        )
        for row in sorted(bins_inside.collect(), reverse=True):
            low, high, n = row["low"], row["high"], row["n"]
            if n >= k:
                break
            k -= n
    if low == high:
        return low
    inside = scores.filter(F.col(column).between(low, high)).select(column).orderBy(F.desc(column))
    return inside.limit(k).collect()[-1][0]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    quality_col: str = "quality",
    n_keep: int | None = None,
    ratios: np.ndarray | None = None,
) -> DataFrame:
    """Draw ``n_keep`` documents by importance; one row per document.

    Returns ``doc_id``, ``log_weight``, ``score`` (with the noise) and
    ``kept``. Without ``n_keep``, as many documents are drawn as weigh about as
    much as clean examples or more. A null text counts as empty, with weight 0
    like every text without words. Without clean labels all weights are 0 and
    every document stays. Equal scores at the cut all stay. Other columns are
    ignored, and an empty table gives an empty result.
    """
    if ratios is None:
        ratios = fit(docs, labels, id_col, text_col, quality_col)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    scores = materialize(
        with_weights(texts, ratios).select("doc_id", "log_weight", (F.col("log_weight") + gumbel()).alias("score")),
        "quality_scores",
    )
    if n_keep is None:
        clean = materialize(only_clean(scores, labels, id_col, quality_col).select("log_weight"), "clean_weights")
        n_clean = clean.count()
        least = kth_largest(clean, "log_weight", n_clean - max(math.ceil(CLEAN_TAIL * n_clean), 1) + 1) if n_clean else 0.0
        n_keep = scores.filter(F.col("log_weight") >= F.lit(least - NOISE_BELOW)).count()
    return scores.withColumn("kept", F.col("score") >= top_k_cut(scores, "score", n_keep))


def select_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", quality_col: str = "quality"
) -> DataFrame:
    """The documents that ``score_quality`` keeps, with all their columns.

    Weights are computed again while filtering, which costs less than moving
    every text through a join with the verdicts.
    """
    ratios = fit(docs, labels, id_col, text_col, quality_col)
    verdicts = score_quality(docs, labels, id_col, text_col, quality_col, ratios=ratios)
    cut = verdicts.filter("kept").agg(F.min("score")).first()[0]
    weight = unused_name(docs, "log_weight")
    return with_weights(docs, ratios, text_col, weight).filter(F.col(weight) + gumbel(id_col) >= F.lit(cut)).select(*docs.columns)
