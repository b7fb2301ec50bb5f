"""Runnable document jobs: each takes ``(spark, tables_dir)`` and covers whole tables.

``tables_dir`` holds ``documents`` (``doc_id``, ``text``, ``lang``,
``source``), ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``embeddings``
(``vec_id``, ``embedding``).
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm import (
    exact_dedup, language_id, line_dedup, merkle, mixing, near_dedup, packing, passages, quality_classifier, quality_rules, secrets,
    toxicity, whitening,
)
from rxledger.sources.catalog import read_table


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document by a mix of the sources at weights 1, 2, 3."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row that stays for every document's text."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based quality verdict of every document, with cutoffs certified per language."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return quality_rules.apply_quality_rules(documents, labels)


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn by how much they resemble texts that people judged clean."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return quality_classifier.score_quality(documents, labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and toxic passages of every document.

    A fifth of the documents, chosen by a checksum of the id, is held out from
    learning, so that the labels among them measure the scores.
    """
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity.score_toxicity(documents, labels.filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted, "spans")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likeliest language of every document, learned from four fifths of them.

    The others are chosen by a checksum of the id, so that their languages
    measure the predictions.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language_id.predict_language(documents, language_id.fit(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 32 leading components, each scaled to variance 1."""
    found = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest and proof of every document in a Merkle tree over all, and a drill of the verification.

    In the drill, the text of about a third of the documents is put in lower
    case. Their proofs must no longer lead to the root; all others must.
    """
    documents = read_table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(tampered, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    proofs = merkle.manifest(documents, fields, presented=merkle.row_digest([*fields[:-1], text]))
    folded = merkle.fold(F.col("presented"), F.col("siblings"))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", merkle.sibling_digest(F.col("siblings")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default the environment
    variable ``TOKENIZER_DIR`` names it.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), path)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def shared_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents have."""
    return line_dedup.remove_shared_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "removed_lines", "text")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of at least 50 words that documents repeat from earlier ones."""
    return passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a checksum of their spans, and all spans."""
    base = [rule.kind for rule in secrets.BASE_RULES]
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
