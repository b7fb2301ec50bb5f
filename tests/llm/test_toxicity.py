import itertools
import random

import numpy as np
from corpus import by_id, documents, prose

from rxledger.llm.toxicity import marginals, score_toxicity


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(4)
    evidence = rng.normal(size=12) * 2
    changes = np.log([[0.9, 0.1], [0.3, 0.7]])
    offsets = np.array([0, 4, 4, 12])  # the second text is empty
    expected = []
    for a, b in ((0, 4), (4, 12)):
        weights = {}
        for states in itertools.product((0, 1), repeat=b - a):
            score = sum(e for e, s in zip(evidence[a:b], states) if s)
            weights[states] = np.exp(score + sum(changes[i, j] for i, j in zip((0, *states), states)))
        total = sum(weights.values())
        expected += [sum(w for s, w in weights.items() if s[t]) / total for t in range(b - a)]
    assert np.allclose(marginals(evidence, changes, offsets), expected)


def corpus(spark):
    """Made-up texts; a few invented words stand for insults."""
    rng = random.Random(9)
    texts, toxic = [], []
    for i in range(600):
        words = prose(rng, 60).split()
        if i % 5 == 0:
            for at in sorted(rng.sample(range(60), 3)):
                words[at] = rng.choice(["zgrumbl", "Vlork.", "pfuizen" + rng.choice("abcdefgh")])
        texts.append("é " + " ".join(words))
        toxic.append(int(i % 5 == 0))
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 3], "doc_id bigint, toxic int")
    return documents(spark, texts + [None, "", "  "]), labels, texts, toxic


def test_held_out_documents(spark):
    docs, labels, texts, toxic = corpus(spark)
    rows = by_id(score_toxicity(docs, labels))
    assert len(rows) == 603 and all(rows[i]["score"] == 0 and rows[i]["spans"] == [] for i in (600, 601, 602))
    wrong = [i for i in range(0, 600, 3) if (rows[i]["score"] >= 0.5) != toxic[i]]
    assert len(wrong) <= 2
    marked = {texts[i][s["start"] : s["end"]].split()[0][:5].lower() for i in range(600) for s in rows[i]["spans"]}
    assert marked == {"zgrum", "vlork", "pfuiz"}


def test_without_labels_or_rows(spark):
    docs, labels, _, _ = corpus(spark)
    assert score_toxicity(docs, labels.limit(0)).filter("score >= 0.5").count() == 0
    assert score_toxicity(docs.limit(0), labels).count() == 0
