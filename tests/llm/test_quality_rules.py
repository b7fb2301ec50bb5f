import math
import random
import re

import pytest
from corpus import by_id, documents, prose
from pyspark.sql import functions as F

from rxledger.llm.quality_rules import apply_quality_rules, binomial_tail

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_match_brute_force(spark):
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(1, 150), rng.choice([2, 5, 50])) for _ in range(60)]
    texts += [None, "", " \n\t ", "a", "a b", "a b c", "a b c a b c", "a a a a a", "x|y #\x0b**\nx|y #\x0b**\n \n ", "é😀 ñ\né😀 ñ"]
    # The hashes of the first and the second three words agree in their lowest 37 bits.
    texts += ["w532297 x y w657727 x y w532297 x y"]
    rows = by_id(apply_quality_rules(documents(spark, texts), labels(spark, [])))
    for i, text in enumerate(texts):
        counts = expected_counts(text)
        assert tuple(rows[i])[1:6] == counts
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        assert rows[i]["base_failed"] == failed and rows[i]["kept"] == (not failed)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_only_certified_cutoffs_reject(spark):
    rng = random.Random(6)
    texts = [prose(rng, 60) for _ in range(900)] + ["$$$ ".join(prose(rng, 60).split()) for _ in range(40)]
    # The few documents in "xx" prove nothing about that language, so its junk stays.
    lang = lambda i: "xx" if i % 20 == 0 else "en"
    judged = labels(spark, [(i, int(i < 900)) for i in range(940)])
    rows = by_id(apply_quality_rules(documents(spark, texts, lang=lang), judged))
    assert all(rows[i]["kept"] for i in range(900))
    assert all(rows[i]["kept"] == (i % 20 == 0) for i in range(900, 940))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 400), (1, 20), (11, 1000), (0, 3000), (40, 5000)]
    p = 0.0125
    df = spark.createDataFrame(cases, "k int, n int").select("k", "n", binomial_tail(F.col("k"), F.col("n"), p).alias("t"))
    for k, n, tail in df.collect():
        exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert tail == pytest.approx(exact if k < n * p else 1.0, rel=1e-8)


def test_empty_tables(spark):
    assert apply_quality_rules(documents(spark, ["a"]).limit(0), labels(spark, [])).count() == 0
