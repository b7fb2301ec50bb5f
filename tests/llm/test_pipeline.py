import os
import random

import corpus_pipeline
from corpus import prose
from pyspark.sql import functions as F


def test_every_stage(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(small_dir, "labels.parquet"))
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns
        assert docs.join(before, "doc_id", "left_anti").isEmpty()
        seen[name] = docs
    clean = labels.filter("quality = 1").join(before, "doc_id", "left_semi")
    assert seen["quality"].join(clean, "doc_id", "left_semi").count() >= 0.99 * clean.count()
    assert seen["near_duplicates"].groupBy("doc_id").count().agg(F.max("count")).first()[0] == 1
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.filter("piece = 0").count() == docs.count()


def test_missing_and_repeated_ids(spark, small_dir):
    rng = random.Random(8)
    ids = [*range(30), None, None, 3, 3, 4]
    texts = [prose(rng, 50, 10**6) for _ in ids]
    texts[32] = texts[3]
    docs = spark.createDataFrame(
        [(i, text, "en", f"s{n % 3}", len(text)) for n, (i, text) in enumerate(zip(ids, texts))],
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    single = corpus_pipeline.drop_near_duplicates(spark, docs, small_dir).checkpoint()
    found = [row["doc_id"] for row in single.collect()]
    assert sorted(i for i in found if i is not None) == list(range(30)) and found.count(None) == 2
    mixed = corpus_pipeline.mix_sources(spark, single, small_dir).checkpoint()
    assert {row["text"] for row in mixed.filter("doc_id is null").collect()} == set(texts[30:32])
    assert mixed.groupBy("text").count().agg(F.max("count")).first()[0] <= 3
    assert corpus_pipeline.pack(spark, mixed, small_dir).filter("piece = 0").count() == mixed.count()


def test_no_rows(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.isEmpty()
        docs = docs if "text" in docs.columns else None
