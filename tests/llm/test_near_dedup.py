import random

import numpy as np
from corpus import by_id, documents, prose

from rxledger.llm.components import connected_components
from rxledger.llm.near_dedup import estimate_similarity, near_duplicates, registers, sharing_rare_shingles
from rxledger.llm.words import mix


def expected(texts):
    """Smallest linked id of every text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    changed = True
    links = [(i, j) for i in range(len(texts)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(component[i], component[j])
            changed |= component[i] != component[j]
            component[i] = component[j] = low
    return {i: (len(sets[i]), component[i], component[i] == i) for i in range(len(texts))}


def test_matches_comparing_all_pairs(spark):
    rng = random.Random(12)
    texts = [None, "", "  ", "a", "A", "a b", "A  b", "a b c d e", "A b c d e"]
    for _ in range(12):
        # Copies of copies: the ends of a chain are linked only through its middle.
        words = prose(rng, 120).split()
        for _ in range(rng.choice([1, 3, 12])):
            texts.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 2, 3])):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
    texts += [texts[20]] * 40
    rng.shuffle(texts)
    rows = by_id(near_duplicates(documents(spark, texts)))
    assert {i: tuple(row)[1:] for i, row in rows.items()} == expected(texts)


def similar(a, b):
    return 100 * len(a & b) >= 75 * len(a | b)


def rare_pairs(spark, sets, component):
    rows = [(i, len(s), shingle) for i, s in enumerate(sets) for shingle in s]
    shingled = spark.createDataFrame(rows, "doc_id bigint, n bigint, shingle bigint").repartition(3)
    components = spark.createDataFrame([(i, component(i)) for i in range(len(sets))], "id bigint, component bigint")
    return {tuple(sorted(row)) for row in sharing_rare_shingles(shingled, components).collect()}


def test_rare_shingles_lead_to_every_link_between_components(spark):
    rng = random.Random(3)
    sets = []
    for base in range(6):  # versions of one text that grow, and others that lose and gain shingles
        common = [base * 10_000 + i for i in range(200)]
        sets += [set(common[: int(40 * 1.05**i)]) for i in range(33)]
        sets += [set(rng.sample(common, 200 - k)) | {rng.randrange(10**9) for _ in range(k)} for k in range(0, 60, 3)]
    sets += [{1}, {1, 2}, {1, 2, 3}, {1, 2, 3, 4}]
    for component in (lambda i: i, lambda i: i % 3, lambda i: 0 if i % 5 else i):
        linked = {(i, j) for j in range(len(sets)) for i in range(j) if similar(sets[i], sets[j]) and component(i) != component(j)}
        assert rare_pairs(spark, sets, component) >= linked


def test_copies_too_different_for_a_link_form_few_pairs(spark):
    rng = random.Random(4)
    # Of each set, a fifth is its own, so that no two are similar enough.
    sets = [set(rng.sample(range(400), 320)) | {rng.randrange(10**9) for _ in range(80)} for _ in range(300)]
    assert len(rare_pairs(spark, sets, lambda i: i)) < 300


def test_large_group_of_near_copies(spark):
    rng = random.Random(8)
    base = prose(rng, 120).split()
    texts = []
    for _ in range(400):
        words = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 4, 6, 9])):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        texts.append(" ".join(words))
    rows = by_id(near_duplicates(documents(spark, texts)))
    assert {i: tuple(row)[1:] for i, row in rows.items()} == expected(texts)


def test_empty_table(spark):
    assert near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_estimate_is_near_the_true_similarity():
    rng = np.random.default_rng(5)
    for shared, left, right in ((300, 0, 0), (300, 50, 50), (300, 0, 200), (0, 200, 300)):
        items = mix(rng.integers(1, 2**60, size=shared + left + right).astype(np.uint64))
        sets = [items[: shared + left], np.concatenate([items[:shared], items[shared + left :]])]
        a, b = (registers(s, np.array([0, len(s)])) for s in sets)
        found = estimate_similarity(a, b, *(np.array([float(len(s))]) for s in sets))[0]
        assert abs(found - shared / len(items)) < 0.15


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 3), (3, 4)], "a bigint, b bigint")
    found = {row["id"]: row["component"] for row in connected_components(links).collect()}
    assert found == {**{i: 10 for i in range(10, 61)}, 3: 3, 4: 3, 5: 3}


def test_components_of_random_links(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] + [(5, 5), (299, 7)] + [(i, 250) for i in range(0, 60, 2)]
    label = list(range(300))
    for _ in range(300):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    found = {row["id"]: row["component"] for row in connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert found == {i: label[i] for pair in pairs for i in pair}
