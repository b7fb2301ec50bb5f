"""Toxic passages by a linear-chain conditional random field.

The field gives every word the probability of lying in a toxic passage, from
the word itself, its first letters and its neighbours' state. Their sum, the
expected number of toxic words, is set against the number of words to give the
document's score. People label whole documents, not words, so
the labelled words that the field learns from are derived: a word of a toxic
document is toxic if it, or its beginning, occurs in toxic documents far more
often than chance allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.common import map_batches
from rxledger.llm.words import Words, hash_spans, mix, pieces, split_words

# The field is fitted on at most this many labelled documents of each kind and length.
MAX_TOXIC_EXAMPLES = 1_500
MAX_CLEAN_EXAMPLES = 4_000
MAX_EXAMPLE_CHARS = 20_000
MAX_FITTED_DOCUMENTS = 600  # of each kind, for the field itself; word evidence uses all examples
PREFIX_BYTES = (4, 5, 6)
EVIDENCE = 3.0  # with this margin, 1 corpus in 20 makes one word telling by chance
STEPS = 40
SHRINKAGE = 0.5  # how strongly weights without much evidence stay near 0
LEAST_WEIGHT = 0.05  # features that weigh less are left out of the fitted field
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?\"'()[]"))


@dataclass
class Field:
    """Weight of each known feature for the toxic state, and log frequencies of the next word's state."""

    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    changes: np.ndarray  # [from, to], 0 is clean and 1 is toxic
    document: np.ndarray  # log odds of a toxic document: constant, per log expected toxic words, per log words

    def word_scores(self, words: Words) -> np.ndarray:
        """Probability that each word lies in a toxic passage."""
        return marginals(self.evidence(features(words)), self.changes, words.offsets)

    def document_scores(self, words: Words, word_scores: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic; 0 without words."""
        odds = _document_inputs(words, word_scores) @ self.document
        return np.where(words.counts > 0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))), 0.0)

    def evidence(self, hashes: np.ndarray) -> np.ndarray:
        """Summed weights of each word's features; unknown ones weigh nothing."""
        if not len(self.features):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        return np.where(self.features[at] == hashes, self.weights[at], 0.0).sum(axis=1)


def _document_inputs(words: Words, word_scores: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(word_scores)])
    expected = np.maximum(sums[words.offsets[1:]] - sums[words.offsets[:-1]], 0)
    return np.stack([np.ones(len(expected)), np.log(expected + 0.01), np.log(words.counts + 1.0)], axis=1)


def features(words: Words) -> np.ndarray:
    """Hashes of each word without its punctuation, whole and by its first bytes; one row per word."""
    ends = words.ends.copy()
    for _ in range(3):
        ends -= _PUNCTUATION[words.data[ends - 1]] & (ends - words.starts > 1)
    spans = [ends, *(np.minimum(ends, words.starts + n) for n in PREFIX_BYTES)]
    return np.stack([mix(hash_spans(words.data, words.starts, end) + np.uint64(i)) for i, end in enumerate(spans)], axis=1)


def _run(steps: np.ndarray, start: np.ndarray) -> np.ndarray:
    """``start @ steps[0] @ ... @ steps[t]`` for every ``t``, scaled to sum 1.

    The chain is cut into about as many parts as each part has steps. All
    parts are multiplied out side by side, then joined, then run through.
    """
    n = len(steps)
    width = int(np.ceil(np.sqrt(max(n, 1))))
    padded = np.broadcast_to(np.eye(2), (width * width, 2, 2)).copy()
    padded[:n] = steps
    columns = np.ascontiguousarray(padded.reshape(width, width, 2, 2).transpose(1, 2, 3, 0))
    scaled = lambda x: x / x.sum(axis=-2, keepdims=True)
    times = lambda row, m: np.stack([row[0] * m[0, 0] + row[1] * m[1, 0], row[0] * m[0, 1] + row[1] * m[1, 1]])
    product = np.stack([np.stack([np.ones(width), np.zeros(width)]), np.stack([np.zeros(width), np.ones(width)])])
    for m in columns:
        product = np.stack([times(product[0], m), times(product[1], m)])
        product /= product.sum(axis=(0, 1))
    entry = np.empty((2, width))
    state = start / start.sum()
    for i in range(width):
        entry[:, i] = state
        state = state @ product[:, :, i]
        state /= state.sum()
    out = np.empty((width, 2, width))
    row = entry
    for i, m in enumerate(columns):
        row = out[i] = scaled(times(row, m))
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n]


def marginals(evidence: np.ndarray, changes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of the toxic state for each word, by a forward and a backward pass.

    All texts run as one chain; the first word of each does not depend on the word before it.
    """
    n = len(evidence)
    if not n:
        return np.zeros(0)
    steps = np.empty((n, 2, 2))
    steps[:] = np.exp(changes)
    steps[offsets[:-1][np.diff(offsets) > 0]] = np.exp(changes[0])
    steps[:, :, 1] *= np.exp(np.clip(evidence, -30, 30))[:, None]
    forward = _run(steps, np.ones(2))
    backward = np.full((n, 2), 0.5)
    if n > 1:
        backward[:-1] = _run(steps[:0:-1].transpose(0, 2, 1), np.ones(2))[::-1]
    both = forward * backward
    return both[:, 1] / both.sum(axis=1)


def derive_labels(rows: np.ndarray, before: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words of toxic documents are toxic.

    ``rows`` numbers the features of each word, ``before`` is a hash of the
    word before it, and ``toxic`` says if its document is. A feature is telling
    if it follows many different words in toxic documents, more than chance
    allows, and hardly any in others. Counting what stands before it, copies of
    one document are one witness.
    """
    size, labels = int(rows.max()) + 1, np.zeros(len(rows), bool)
    context = (before >> np.uint64(34)).astype(np.int64) << 1 | toxic
    chance = toxic.mean()
    for column in rows.T:  # one kind of feature at a time, to save memory
        seen = np.unique(column.astype(np.int64) << 31 | context)
        feature, hit = seen >> 31, seen & 1
        n = np.bincount(feature, minlength=size)
        share = np.bincount(feature, weights=hit, minlength=size) / np.maximum(n, 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            rest = np.nan_to_num((1 - share) * np.log((1 - share) / (1 - chance)))
            surprise = n * (np.nan_to_num(share * np.log(share / chance), neginf=0.0) + rest)
        labels |= ((share > 0.9) & (surprise > np.log(size) + EVIDENCE))[column]
    return labels & (toxic == 1)


def fit(texts: list[str], toxic: np.ndarray) -> Field:
    """Fit the field to documents labelled toxic (1) or not (0), by damped Newton steps on the likelihood."""
    words = split_words(pa.array(texts, pa.large_string()), lower=True)
    if not len(words.starts) or toxic.min() == toxic.max():
        return Field(np.zeros(0, np.uint64), np.zeros(0), np.array([[0.0, -20.0], [0.0, -20.0]]), np.array([-20.0, 0, 0]))
    hashes = features(words)
    used = np.unique(np.concatenate([np.unique(column) for column in hashes.T]))
    rows = np.stack([np.searchsorted(used, column).astype(np.int32) for column in hashes.T], axis=1)
    del hashes
    owner = np.repeat(np.arange(len(texts)), words.counts)
    labels = derive_labels(rows, np.concatenate([words.hashes[:1], words.hashes[:-1]]), toxic[owner])
    chosen = np.zeros(len(texts), bool)
    for kind in (0, 1):
        chosen[np.flatnonzero(toxic == kind)[:MAX_FITTED_DOCUMENTS]] = True
    inside = chosen[owner]
    rows, labels, owner = rows[inside], labels[inside], owner[inside]
    offsets = np.concatenate([[0], np.cumsum(words.counts[chosen])])
    follows = owner[1:] == owner[:-1]
    seen = np.ones((2, 2))
    np.add.at(seen, (labels[:-1][follows].astype(int), labels[1:][follows].astype(int)), 1)
    changes = np.log(seen) - np.log(seen.sum(axis=1, keepdims=True))
    weights = np.zeros(len(used))
    total = lambda values: np.bincount(rows.ravel(), weights=np.repeat(values, rows.shape[1]), minlength=len(used))
    for _ in range(STEPS):
        probability = marginals(weights[rows].sum(axis=1), changes, offsets)
        slope = total(labels - probability) - SHRINKAGE * weights
        weights += slope / (total(probability * (1 - probability)) + SHRINKAGE) / rows.shape[1]
    known = np.abs(weights) > LEAST_WEIGHT
    field = Field(used[known], weights[known], changes, np.zeros(3))
    inputs = []
    for i in range(0, len(texts), 200):
        part = split_words(pa.array(texts[i : i + 200], pa.large_string()), lower=True, hashed=False)
        inputs.append(_document_inputs(part, field.word_scores(part)))
    field.document = _logistic(np.concatenate(inputs), toxic)
    return field


def _logistic(inputs: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Weights of a slightly shrunk logistic regression, by Newton's method."""
    weights, shrink = np.zeros(inputs.shape[1]), 0.1 * np.eye(inputs.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (hits - chance) - shrink @ weights
        step = np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + shrink, slope)
        weights += step * min(1.0, 2 / np.abs(step).max())
    return weights




def labelled_examples(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, toxic_col: str) -> DataFrame:
    """``(text, toxic)`` of a bounded choice of labelled documents, the same ones each time."""
    known = labels.filter(F.col(toxic_col).isin(0, 1) & F.col(id_col).isNotNull())
    chosen = [
        known.filter(F.col(toxic_col) == kind).orderBy(F.xxhash64(id_col), id_col).limit(most)
        for kind, most in ((1, MAX_TOXIC_EXAMPLES), (0, MAX_CLEAN_EXAMPLES))
    ]
    ids = chosen[0].unionByName(chosen[1]).select(F.col(id_col).alias("__id"), F.col(toxic_col).alias("toxic"))
    texts = docs.filter(F.length(text_col) <= MAX_EXAMPLE_CHARS).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(ids), F.col("doc_id") == F.col("__id")).select("doc_id", "text", "toxic")


def _spans(words: Words, toxic: np.ndarray) -> list[list[dict]]:
    """Character spans of each text's runs of toxic words."""
    out: list[list[dict]] = [[] for _ in words.counts]
    hits = np.flatnonzero(toxic)
    if not len(hits):
        return out
    chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    owner = np.searchsorted(words.offsets, hits, "right") - 1
    for word, text in zip(hits.tolist(), owner.tolist()):
        base = chars[words.text_starts[text]]
        start, end = int(chars[words.starts[word]] - base), int(chars[words.ends[word]] - base)
        if out[text] and word - 1 == last:
            out[text][-1]["end"] = end
        else:
            out[text].append({"start": start, "end": end})
        last = word
    return out


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    toxic_col: str = "toxic",
) -> DataFrame:
    """Score every document; one row each.

    ``labels`` names documents that people judged toxic (1) or not (0). Returns
    ``doc_id``, ``score`` (0 to 1) and ``spans``, the character offsets
    (``start``, ``end``, end exclusive) of passages whose words are more likely
    toxic than not. Only the text counts. A null or empty text scores 0.
    Without labels of both kinds every score is near 0. An empty table gives an
    empty result, and other columns are ignored.
    """
    examples = sorted(labelled_examples(docs, labels, id_col, text_col, toxic_col).collect())
    field = fit([row["text"] for row in examples], np.array([row["toxic"] for row in examples]))
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                words = split_words(part.column(1), lower=True, hashed=False)
                toxic = field.word_scores(words)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(field.document_scores(words, toxic)), pa.array(_spans(words, toxic >= 0.5), span)],
                    names=["doc_id", "score", "spans"],
                )

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(texts, score, "doc_id bigint, score double, spans array<struct<start:int,end:int>>")
