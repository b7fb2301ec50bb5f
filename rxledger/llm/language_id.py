"""Language of texts by multinomial logistic regression on character n-grams.

A text is a sparse vector: the share of each n-gram among its n-grams, times
how rare that n-gram is among labelled texts (TF-IDF). The regression is
trained with follow-the-regularised-leader steps, whose elastic-net penalty
leaves most weights at exactly zero. Labelled texts kept from training then set
the temperature that turns its outputs into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.common import map_batches
from rxledger.llm.words import mix, pieces

ORDERS = (1, 2, 3)
BUCKETS = 1 << 16  # n-grams are told apart by as many hash values
UNDETERMINED = "und"
# Follow-the-regularised-leader: step size, its smoothing, and the two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.001
SCALE = 10.0  # brings the vectors to a length that suits these steps
EPOCHS = 4
CALIBRATION_SHARE = 5  # one in so many examples sets the temperature


@dataclass
class LanguageModel:
    """Languages, and for each bucket its weight for every language with the n-gram's rarity multiplied in."""

    languages: list[str]
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Chance of each language, one row per text; texts without letters get zeros."""
        buckets, bounds = ngrams(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            values = np.append(self.weights[i][buckets], np.float32(0))
            sums[:, i] = _sums(values, bounds)
        sizes = (bounds[:, :, 1] - bounds[:, :, 0]).sum(axis=1)
        chances = _softmax(sums / np.maximum(sizes, 1)[:, None])
        chances[sizes == 0] = 0
        return chances


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values in each text's ranges."""
    filled = np.flatnonzero(bounds[:, 0, 1] > bounds[:, 0, 0])
    out = np.zeros(len(bounds))
    if len(filled):
        for order in range(bounds.shape[1]):
            out[filled] += np.add.reduceat(values, bounds[filled, order].ravel(), dtype=np.float64)[::2]
    return out


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, and the range of each text and order in them.

    Texts are lower-cased, and whatever stands between two runs of letters
    counts as one space. A text without letters has no n-grams.
    """
    plain = pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), r"[^\pL\pM]+", " "), " ").to_pylist()
    codes = np.frombuffer("".join(f" {text} " for text in plain).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(text) + 2 for text in plain], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    padded = np.concatenate([codes, np.zeros(max(ORDERS), np.uint64)])
    hashes, bounds = np.zeros(len(codes), np.uint64), np.zeros((len(plain), len(ORDERS), 2), np.int64)
    buckets = np.empty(len(ORDERS) * len(codes), np.uint16)
    for i, n in enumerate(ORDERS):
        hashes = hashes * np.uint64(0x110000) + padded[n - 1 : n - 1 + len(codes)]  # one value for every n-gram of up to 3
        buckets[i * len(codes) : (i + 1) * len(codes)] = mix(hashes + np.uint64(n)).astype(np.uint16)
        bounds[:, i, 0] = i * len(codes) + starts
        bounds[:, i, 1] = bounds[:, i, 0] + np.where(lengths > 2, lengths - n + 1, 0)
    return buckets, bounds


def _vector(buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One text's buckets, from the ranges of all orders."""
    return np.concatenate([buckets[a:b] for a, b in bounds.tolist()])


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """How many texts have an n-gram of each bucket; the last value counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, seen = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS + 1, bool)
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20):
                buckets, bounds = ngrams(part.column(0))
                for ranges in bounds:
                    seen[:] = False
                    seen[_vector(buckets, ranges)] = True
                    seen[-1] = True
                    totals += seen
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(totals[used])], names=["bucket", "texts"])

    found = np.zeros(BUCKETS + 1)
    for row in map_batches(texts, count, "bucket int, texts bigint").groupBy("bucket").sum("texts").collect():
        found[row[0]] = row[1]
    return found


def _examples(texts: DataFrame, per_language: int) -> list:
    """``lang``, ``buckets`` and ``shares`` of about ``per_language`` texts of each language, chosen by a hash of the row."""
    counts = texts.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) * F.col("count") < F.lit(per_language << 30)
    chosen = texts.join(F.broadcast(counts), "lang").filter(draw).select("text", "lang")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20):
                buckets, bounds = ngrams(part.column(0))
                vectors = [np.unique(_vector(buckets, ranges), return_counts=True) for ranges in bounds]
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.array([v.tobytes() for v, _ in vectors], pa.binary()),
                     pa.array([(n / max(n.sum(), 1)).astype(np.float32).tobytes() for _, n in vectors], pa.binary())],
                    names=["lang", "buckets", "shares"],
                )

    # The limit only matters if equal rows make up much of a language.
    most = 2 * per_language * counts.count()
    return sorted(map_batches(chosen, describe, "lang string, buckets binary, shares binary").limit(most).collect())


def train(vectors: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, n_classes: int) -> np.ndarray:
    """Weights ``[bucket, class]`` of the regression, one example at a time in a fixed random order.

    Each coordinate keeps the sum of its slopes, corrected for past steps, and
    of their squares. Its weight is what minimises that sum plus the penalties.
    """
    slopes, squares = np.zeros((BUCKETS, n_classes)), np.zeros((BUCKETS, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(vectors)):
            at, values = vectors[i]
            z, n = slopes[at], squares[at]
            w = weights(z, n)
            error = _softmax(values @ w)
            error[targets[i]] -= 1
            slope = values[:, None] * error
            more = n + slope**2
            slopes[at] = z + slope - (np.sqrt(more) - np.sqrt(n)) / ALPHA * w
            squares[at] = more
    return weights(slopes, squares)


def temperature(outputs: np.ndarray, targets: np.ndarray) -> float:
    """The divisor of the outputs under which the true classes are likeliest.

    One more example that could be of any class keeps outputs without a single
    mistake from being taken for certain.
    """
    choices = np.exp(np.linspace(np.log(0.02), np.log(20), 200))
    chances = []
    for t in choices:
        logs = np.log(_softmax(outputs / t) + 1e-300)
        chances.append(logs[np.arange(len(targets)), targets].sum() + logs.mean())
    return float(choices[int(np.argmax(chances))])


def fit(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 1000
) -> LanguageModel:
    """Train on the rows of ``docs`` that have a text and a language.

    How rare n-grams are is counted over all of them. The regression itself
    learns from about ``per_language`` texts of each language.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    ).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    examples = _examples(texts, per_language)
    languages = sorted({row["lang"] for row in examples})
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32))
    frequencies = document_frequencies(texts.select("text"))
    rarity = SCALE * np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))
    vectors = []
    for row in examples:
        at = np.frombuffer(row["buckets"], np.uint16)
        vectors.append((at, np.frombuffer(row["shares"], np.float32) * rarity[at]))
    targets = np.array([languages.index(row["lang"]) for row in examples])
    kept = np.random.default_rng(1).permutation(len(vectors)) % CALIBRATION_SHARE == 0
    if len(np.unique(targets[~kept])) < len(languages) or not kept.any():
        kept[:] = False  # too few examples to spare any
    weights = train([v for v, k in zip(vectors, kept) if not k], targets[~kept], len(languages))
    if kept.any():
        outputs = np.array([values @ weights[at] for (at, values), k in zip(vectors, kept) if k])
        weights = weights / temperature(outputs, targets[kept])
    return LanguageModel(languages, (weights * rarity[:, None]).T.astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Likeliest language of every row; one row each, repeated ids included.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the probability of that
    language. Texts that are null or have no letter get ``und`` and 0, as do all
    texts if the model knows no language. Only the text counts. An empty table
    gives an empty result, and other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20):
                letters = part.column(2).to_numpy(zero_copy_only=False).astype(bool)
                chances = model.probabilities(part.column(1)) if model.languages else np.zeros((part.num_rows, 1))
                best = chances.argmax(axis=1)
                known = letters & (chances.max(axis=1) > 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                     pa.array(np.where(known, chances.max(axis=1), 0.0))],
                    names=["doc_id", "lang_pred", "score"],
                )

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), has_letter.alias("letters"))
    return map_batches(texts, predict, "doc_id bigint, lang_pred string, score double")
