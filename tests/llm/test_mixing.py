import random
import re
from collections import defaultdict

import pytest
from corpus import by_id, documents, prose

from rxledger.llm.mixing import mix_sources


def expected_targets(sizes):
    """Raise the share per unit of weight until all is given out, source by source."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        weights = sum(weight[s] for s in order if s not in full)
        target = {s: 3.0 * sizes[s] if s in full else rest * weight[s] / weights for s in order}
        over = {s for s in order if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    texts = [prose(rng, rng.choice([1, 5, 40, 200, 900])) for _ in range(700)] + [None, "", " \n "]
    names = ["big"] * 12 + ["é", "b", "a", "tiny", None, "Z"]
    sources = [names[rng.randrange(len(names))] for _ in texts]
    sources[:3] = ["one document"] * 3
    return texts, sources


def test_sources_reach_their_targets(spark, corpus):
    texts, sources = corpus
    rows = by_id(mix_sources(documents(spark, texts, source=lambda i: sources[i])))
    assert len(rows) == len(texts)
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, row in rows.items():
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[i] or ""))
        assert 0 <= row["taken"] <= 3 * row["size"] and row["taken"] == row["copies"] * row["size"]
        sizes[sources[i]] += row["size"]
        taken[sources[i]] += row["taken"]
    targets = expected_targets(sizes)
    for i, row in rows.items():
        assert row["source_size"] == sizes[sources[i]]
        assert row["target"] == pytest.approx(targets[sources[i]])
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, abs=max(10, 0.01 * target))


def test_reruns_agree_and_ignore_partitioning(spark, corpus):
    texts, sources = corpus
    docs = documents(spark, texts, source=lambda i: sources[i])
    first, second = (sorted(mix_sources(d).collect(), key=lambda row: row["doc_id"]) for d in (docs, docs.repartition(7)))
    assert first == second


def test_tables_without_words(spark):
    docs = documents(spark, [None, "", " "])
    assert [row["taken"] for row in mix_sources(docs).collect()] == [0, 0, 0]
    assert mix_sources(docs.limit(0)).count() == 0
