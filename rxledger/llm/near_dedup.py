"""Near duplicates by SetSketch registers.

A document is the set of its five-word shingles. Each register of its sketch
holds the smallest of one exponentially distributed value per shingle, rounded
on an exponential scale and cut to 16 bits. Sketches can be merged by taking
maxima, and equal registers become likelier the more two sets overlap.

Documents that agree in a whole band of registers are compared: first the two
sketches, by the overlap that makes their registers likeliest, then the full
sets. A group of such documents is not compared pair by pair. In each round one
member of the largest component so far is compared with those outside it, which
joins most of them. Once a round joins only few, those still apart are compared where they
share one of their rarest shingles. Linked sets always do, and sets that have
much in common without being linked differ in just these.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.llm.common import join_by_key, map_batches, materialize
from rxledger.llm.components import connected_components
from rxledger.llm.words import mix, pieces, shingles, split_words

SHINGLE_WORDS = 5
PERCENT = 75  # least similarity of linked documents
REGISTERS = 128
BAND = 4  # registers a band; similarity 0.75 shares one of 32 bands except in 5 of a million cases
BASE = 1.001
RATE = 20.0
# Pairs estimated this far below the threshold, five standard errors, are not compared in full.
MARGIN = 0.19
WORTHWHILE = 0.1  # rounds go on while they join this share of the members that they compare
SIZE_CLASS = 1.05  # sizes of one class differ by up to this factor
_SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sketch of every non-empty set of hashes; one row per set."""
    starts = offsets[:-1]
    least = np.empty((len(starts), REGISTERS), np.uint64)
    for i, seed in enumerate(_SEEDS):
        least[:, i] = np.minimum.reduceat(hashes * seed, starts)
    value = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 65535).astype(np.uint16)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity that makes the order of the registers of each pair likeliest."""
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - more - less
    u = size_a / (size_a + size_b)
    v = 1 - u
    # Chance that a register is larger in one sketch, given what only that set holds.
    larger = lambda x: -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)
    best, found = np.full(len(a), -np.inf), np.zeros(len(a))
    for share in np.linspace(0, 1, 101):
        similarity = share * np.minimum(u / v, v / u)
        p, q = larger(u - v * similarity), larger(v - u * similarity)
        chance = sum(n * np.log(np.maximum(x, 1e-12)) for n, x in ((more, p), (less, q), (same, 1 - p - q)))
        found = np.where(chance > best, similarity, found)
        best = np.maximum(best, chance)
    return found


def _distinct(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes of each text, sorted."""
    sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum(sizes)])


def text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of shingles, without regard to A-Z or a-z."""
    return _distinct(*shingles(split_words(texts, lower=True), SHINGLE_WORDS))


def sketch(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit digest of the set (``set_a``, ``set_b``) and its ``registers``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20):
                hashes, offsets = text_shingles(part.column(1))
                sizes = np.diff(offsets)
                filled = np.flatnonzero(sizes)
                digests = np.zeros((2, len(sizes)), np.uint64)
                sketches = np.zeros((len(sizes), REGISTERS), np.uint16)
                if len(filled):
                    bounds = np.append(offsets[filled], offsets[-1])
                    digests[0, filled] = np.add.reduceat(hashes, bounds[:-1])
                    digests[1, filled] = np.add.reduceat(mix(hashes + np.uint64(1)), bounds[:-1])
                    sketches[filled] = registers(hashes, bounds)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests),
                     pa.array([row.tobytes() for row in sketches], pa.binary())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "registers"],
                )

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(texts, describe, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def bands(sketches: DataFrame) -> DataFrame:
    """One row per sketch and band: ``band`` (hash of its registers and place) and ``doc_id``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = _matrix(batch.column(1)).reshape(batch.num_rows, -1, BAND).copy().view(np.uint64)[:, :, 0]
                keys = mix(mix(values) + np.arange(values.shape[1], dtype=np.uint64))
                ids = np.repeat(batch.column(0).to_numpy(), values.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], names=["band", "doc_id"])

    return map_batches(sketches.select("doc_id", "registers"), cut, "band bigint, doc_id bigint")


def _sizes_allow(a: str, b: str) -> Column:
    """Whether sets of these sizes can be similar enough for a link."""
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` whose sizes and sketches allow a link."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = [batch.column(i).to_numpy().astype(float) for i in (2, 3)]
                found = estimate_similarity(_matrix(batch.column(4)), _matrix(batch.column(5)), *sizes)
                yield batch.filter(pa.array(found >= PERCENT / 100 - MARGIN)).select(["a", "b"])

    side = lambda name: sketches.select(
        F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("registers").alias(f"r_{name}")
    )
    sized = (
        pairs.join(side("b"), "b").join(side("a"), "a")
        .filter(_sizes_allow("n_a", "n_b"))
    )
    return map_batches(sized.select("a", "b", "n_a", "n_b", "r_a", "r_b"), judge, "a bigint, b bigint")


def _compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Exact sizes of each pair's shared and joint sets: ``a``, ``b``, ``shared``, ``joint``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text_b", 1 << 20):
                left, right = text_shingles(part.column(2)), text_shingles(part.column(3))
                shared = np.array([
                    len(np.intersect1d(left[0][a:b], right[0][c:d], assume_unique=True))
                    for a, b, c, d in zip(left[1], left[1][1:], right[1], right[1][1:])
                ], np.int64)
                joint = np.diff(left[1]) + np.diff(right[1]) - shared
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(shared), pa.array(joint)], names=["a", "b", "shared", "joint"]
                )

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")
    return map_batches(both, measure, "a bigint, b bigint, shared bigint, joint bigint")


def _with_component(rows: DataFrame, components: DataFrame | None, column: str) -> DataFrame:
    """Add the component of the id in ``column``; an id without links is one of its own."""
    if components is None:
        return rows.withColumn(f"c_{column}", F.col(column))
    found = components.select(F.col("id").alias(column), F.col("component").alias(f"c_{column}"))
    return rows.join(found, column, "left").withColumn(f"c_{column}", F.coalesce(f"c_{column}", column))


def shingle_rows(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` (size of the set) and ``shingle`` for every shingle of every text."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20):
                hashes, offsets = text_shingles(part.column(1))
                sizes = np.diff(offsets)
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.repeat(sizes, sizes)), pa.array(hashes.view(np.int64))], names=["doc_id", "n", "shingle"]
                )

    return map_batches(texts.select("doc_id", "text"), spread, "doc_id bigint, n bigint, shingle bigint")


def sharing_rare_shingles(shingled: DataFrame, components: DataFrame | None) -> DataFrame:
    """Pairs ``(a, b)`` from different components, among them all that are linked.

    Each set's shingles are put in order, from rare to common. Up to the first
    one that two sets share, neither has any of the other's, so the places of
    that shingle limit what they can share at all. A link needs
    ``PERCENT / (100 + PERCENT)`` of the sum of both sizes.
    """
    shared = shingled.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    common = join_by_key(shingled, shared, ["shingle"], "holders").filter("holders > 1")
    by_rarity = Window.partitionBy("doc_id").orderBy("holders", "shingle")
    own = F.col("n") - F.count(F.lit(1)).over(Window.partitionBy("doc_id"))  # shingles that no other set has come first
    left = F.col("n") - own - F.row_number().over(by_rarity) + 1  # this shingle and those after it
    need = PERCENT / (100 + PERCENT)
    # The smallest partner has PERCENT of a set's own size.
    first = common.withColumn("left", left).filter(F.col("left") >= F.col("n") * (PERCENT / 100) - 1e-6)
    placed = materialize(_with_component(first, components, "doc_id").withColumnRenamed("c_doc_id", "component"), "rare_shingles")
    # Most holders of a shingle are often of one component, and need not meet each other.
    several = placed.groupBy("shingle").agg(
        F.mode("component", True).alias("main"), (F.min("component") < F.max("component")).alias("several")
    )
    placed = materialize(placed.join(several.filter("several"), "shingle").withColumn("outside", F.col("component") != F.col("main")),
                         "rare_shingles")
    size_class = lambda size: F.floor(F.log(size) / np.log(SIZE_CLASS) + 1e-9).cast("int")
    smaller = placed.filter(F.col("left") >= 2 * need * F.col("n") - 1e-6).select(
        "shingle", size_class(F.col("n")).alias("size_class"), F.col("doc_id").alias("b"), F.col("n").alias("n_b"),
        F.col("left").alias("left_b"), F.col("component").alias("c_b"), "outside",
    )
    largest = F.least(F.col("n"), F.col("left") / need - F.col("n") + 1e-6)
    classes = F.sequence(size_class(F.col("n") * (PERCENT / 100)), size_class(F.greatest(largest, F.lit(1))))
    larger = placed.filter(largest >= F.col("n") * (PERCENT / 100) - 1e-6).select(
        "shingle", F.explode(classes).alias("size_class"), F.col("doc_id").alias("a"), F.col("n").alias("n_a"),
        F.col("left").alias("left_a"), F.col("component").alias("c_a"), F.col("outside").alias("outside_a"),
    )
    possible = (
        (F.col("n_b") <= F.col("n_a")) & (F.col("c_a") != F.col("c_b"))
        & (F.least("left_a", "left_b") >= need * (F.col("n_a") + F.col("n_b")) - 1e-6)
    )
    met = larger.join(smaller.filter("outside"), ["shingle", "size_class"]).filter(possible).select("a", "b").unionByName(
        larger.filter("outside_a").join(smaller.filter("not outside"), ["shingle", "size_class"]).filter(possible).select("a", "b")
    )
    return met.distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by similar sets of shingles; one row per document.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to, the document's own included) and ``kept`` (true for that
    smallest id). Two documents are linked when their sets share at least
    ``PERCENT`` percent of their union. A text with fewer than five words is
    one shingle. Null texts and texts without words are linked with nothing.
    Other columns are ignored, and an empty table gives an empty result.
    """
    sketches = materialize(sketch(docs, id_col, text_col), "sketches")
    set_key = ["set_a", "set_b"]
    classes = materialize(
        sketches.filter("n_shingles > 0").groupBy(*set_key)
        .agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("copies")),
        "equal_sets",
    )
    # One document stands for all with the same set.
    different = materialize(
        sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", "n_shingles", "registers"),
        "different_sets",
    )
    members = materialize(bands(different), "bands")
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    apart = materialize(members.join(sizes, "band").select("band", "doc_id"), "band_members")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    # Texts and sketches of all members move once, whatever the number of rounds.
    ids = apart.select("doc_id").distinct()
    candidates = materialize(
        texts.join(different.join(ids, "doc_id", "left_semi").hint("merge"), "doc_id"), "candidate_texts"
    )

    def compare(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return materialize(_compare(materialize(_likely(ordered, candidates), "likely_pairs"), candidates), "compared_pairs")

    linked = F.expr(f"100 * shared >= {PERCENT} * joint")
    components = None

    def joined(links: DataFrame) -> DataFrame:
        """The components after adding links."""
        if components is not None:
            links = links.unionByName(components.select(F.col("component").alias("a"), F.col("id").alias("b")))
        return connected_components(links)

    for turn in count():
        members = _with_component(apart, components, "doc_id")
        # A band's largest component is represented by one member, another one each round, which all outside it meet.
        parts = members.groupBy("band", F.col("c_doc_id").alias("component")).agg(
            F.count(F.lit(1)).alias("n"), F.min_by("doc_id", F.struct(F.xxhash64(F.lit(turn), "doc_id"), "doc_id")).alias("pick")
        )
        largest = parts.groupBy("band").agg(
            F.max_by(F.struct("component", "pick"), F.struct("n", -F.col("component"))).alias("main"), F.count(F.lit(1)).alias("components")
        )
        met = materialize(members.join(largest.filter("components > 1").select("band", "main.*"), "band"), "members_met")
        pairs = met.filter("c_doc_id <> component").select(F.col("pick").alias("a"), F.col("doc_id").alias("b"))
        found = materialize(compare(pairs).filter(linked).select("a", "b"), "links_found")
        apart = met.filter("doc_id <> pick").select("band", "doc_id")
        n_found = found.count()
        if n_found:
            components = joined(found)
        if n_found <= WORTHWHILE * pairs.select("b").distinct().count():
            break
    members = _with_component(apart, components, "doc_id")
    bands_apart = members.groupBy("band").agg(F.min("c_doc_id").alias("low"), F.max("c_doc_id").alias("high")).filter("low < high")
    still_apart = apart.join(bands_apart, "band", "left_semi").select("doc_id").distinct()
    shingled = materialize(shingle_rows(candidates.join(still_apart.hint("merge"), "doc_id", "left_semi")), "shingles")
    components = joined(compare(sharing_rare_shingles(shingled, components)).filter(linked).select("a", "b"))
    reached = components.select(F.col("id").alias("class_id"), "component")
    named = materialize(
        classes.join(reached, "class_id", "left")
        .select(*set_key, "copies", F.coalesce("component", "class_id").alias("component")),
        "named_sets",
    )
    found = join_by_key(sketches.drop("registers"), named, set_key, "copies")
    component_id = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component_id.alias("component_id"), (F.col("doc_id") == component_id).alias("kept"))
