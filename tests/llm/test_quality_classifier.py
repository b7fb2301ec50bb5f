import math
import random

from corpus import by_id, documents, prose
from pyspark.sql import functions as F

from rxledger.llm.quality_classifier import fit, score_quality, select_quality, top_k_cut


def corpus(spark):
    rng = random.Random(8)
    clean = [prose(rng, rng.choice([5, 60, 300])) for _ in range(300)]
    symbols = ["### ".join(prose(rng, 80).split()) for _ in range(60)]
    stutter = [" ".join(w for w in prose(rng, 8).split() for _ in range(12)) for _ in range(60)]
    texts = clean + symbols + stutter + [None, ""]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 420, 2)], "doc_id bigint, quality int")
    return documents(spark, texts), labels


def test_unlabelled_junk_goes_and_clean_texts_stay(spark):
    docs, labels = corpus(spark)
    rows = by_id(score_quality(docs, labels))
    assert len(rows) == 422
    odd = [rows[i]["kept"] for i in range(1, 420, 2)]
    assert all(odd[:150]) and not any(odd[150:])
    assert rows[420]["log_weight"] == rows[421]["log_weight"] == 0
    kept = select_quality(docs, labels)
    assert kept.columns == docs.columns
    assert set(by_id(kept)) == {i for i, row in rows.items() if row["kept"]}


def test_learns_from_every_clean_text(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.col("id") % 997).alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert not fit(docs, labels).any()  # both models have seen the same texts


def test_draws_the_number_asked_for(spark):
    docs, labels = corpus(spark)
    assert score_quality(docs, labels, n_keep=100).filter("kept").count() == 100


def test_without_labels_or_rows(spark):
    docs, labels = corpus(spark)
    assert score_quality(docs, labels.limit(0)).filter("kept").count() == 422
    assert score_quality(docs.limit(0), labels).count() == 0
    assert select_quality(docs.limit(0), labels).count() == 0


def test_cut_is_the_kth_largest_value(spark):
    rng = random.Random(2)
    values = [rng.choice([rng.gauss(0, 1), -1e5 * rng.random(), 3.0]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").filter(F.lit(True))
    for k in (1, 2, 900, 1500, 2999):
        assert top_k_cut(df, "x", k, bins=16, at_most=50) == sorted(values, reverse=True)[k - 1]
    assert top_k_cut(df, "x", 3000) == -math.inf
