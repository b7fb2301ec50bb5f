import random

import numpy as np
import pyarrow as pa
from corpus import by_id, documents
from pyspark.sql import functions as F

from rxledger.llm.language_id import LanguageModel, fit, ngrams, predict_language, train

SOUNDS = {"aa": ["ka", "ti", "mo", "ru"], "bb": ["sche", "ung", "ein", "ö"], "cc": ["θε", "λο", "γι", "α"]}


def text_in(rng, lang, words):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=3)) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(4)
    langs = [rng.choice(list(SOUNDS)) for _ in range(300)]
    texts = [text_in(rng, lang, rng.choice([2, 30, 400])) for lang in langs]
    texts[:4] = [None, "", " \n ", "12 + 34 = 46!"]
    docs = documents(spark, texts, lang=lambda i: None if i % 7 == 0 else langs[i])
    # Both are names that an operator uses inside.
    docs = docs.withColumn("letters", F.lit("x")).withColumn("count", F.lit("x"))
    rows = by_id(predict_language(docs, fit(docs.filter("doc_id % 5 <> 0"))))
    assert len(rows) == 300
    for i, row in rows.items():
        if i < 4:
            assert (row["lang_pred"], row["score"]) == ("und", 0.0)
        else:
            assert row["lang_pred"] == langs[i] and 1 / 3 < row["score"] <= 1


def test_ngrams_match_cutting_each_text():
    texts = ["Ab", "", None, "x1y", "Éa b", "7"]
    buckets, bounds = ngrams(pa.array(texts))
    plain = [" ab ", "", "", " x y ", " éa b ", ""]
    pieces = [[text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)] for text in plain]
    found = [np.concatenate([buckets[a:b] for a, b in ranges]).tolist() for ranges in bounds]
    assert [len(f) for f in found] == [len(p) for p in pieces]
    names = {}
    assert all(names.setdefault(piece, bucket) == bucket for p, f in zip(pieces, found) for piece, bucket in zip(p, f))
    assert len(set(names.values())) == len(names)


def test_penalty_leaves_useless_weights_at_zero():
    rng = np.random.default_rng(0)
    targets = rng.integers(0, 2, 400)
    vectors = [(np.array([t, *rng.choice(np.arange(2, 300), 5, replace=False)]), np.array([3.0, *rng.random(5) * 0.05])) for t in targets]
    weights = train(vectors, targets, 2)
    assert (weights[[0, 1], [0, 1]] > 0.5).all()
    assert (weights[2:300] == 0).mean() > 0.9


def test_without_labels_or_rows(spark):
    docs = documents(spark, ["some text"], lang=lambda i: None)
    assert by_id(predict_language(docs, fit(docs)))[0]["lang_pred"] == "und"
    model = LanguageModel(["a"], np.zeros((1, 1 << 16), np.float32))
    assert predict_language(docs.limit(0), model).count() == 0
    one = documents(spark, ["some text", "more text"])
    assert {row["lang_pred"] for row in predict_language(one, fit(one)).collect()} == {"en"}
