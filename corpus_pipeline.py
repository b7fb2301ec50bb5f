"""Prepares a table of documents for training, stage by stage.

Every stage takes what the one before it kept, written as Parquet and read
again, so that a lost executor never costs more than one stage. Verdicts meet
the texts in merge joins, since both grow with the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.llm import line_dedup, mixing, near_dedup, packing, quality_classifier
from rxledger.llm.common import materialize
from rxledger.sources.catalog import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble texts judged clean."""
    return quality_classifier.select_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines of earlier ones; those of which no word is left go."""
    shortened = line_dedup.remove_shared_lines(docs)
    emptied = (F.col("removed_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return (
        shortened.filter(~emptied)
        .withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")))
        .select(*docs.columns)
    )


def _one_row_per_id(docs: DataFrame) -> DataFrame:
    """The rows with an id; of those that repeat one, the row with the longest text."""
    known = docs.filter("doc_id is not null")
    repeated = materialize(known.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated_ids")
    longest = Window.partitionBy("doc_id").orderBy(F.desc(F.length("text")), *docs.columns)
    chosen = known.join(repeated, "doc_id", "left_semi").withColumn("__nth", F.row_number().over(longest)).filter("__nth = 1")
    return known.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(chosen.select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates.

    Rows with the same id count as one document, of which the longest text
    stays. Rows without an id are not compared and all stay.
    """
    single = _one_row_per_id(docs)
    kept = near_dedup.near_duplicates(single).filter("kept").select("doc_id")
    return single.join(kept.hint("merge"), "doc_id", "left_semi").select(*docs.columns).unionByName(docs.filter("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them; copies keep their document's id.

    Rows without an id are no part of the mix and are taken once.
    """
    copies = mixing.mix_sources(docs.filter("doc_id is not null")).select("doc_id", "copies")
    return (
        docs.join(copies.hint("merge"), "doc_id")
        .select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("__copy"))
        .drop("__copy")
        .unionByName(docs.filter("doc_id is null"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("lines", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"stage_{name}")
    return docs
