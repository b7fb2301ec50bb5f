import hashlib
import random

import pytest
from corpus import DOCUMENTS, documents
from pyspark.sql import functions as F

from rxledger.llm.merkle import fold, manifest, row_digest, sibling_digest

FIELDS = ("doc_id", "source", "lang", "text")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[f] for f in FIELDS)))


def climb(nodes):
    """Root of the digests, and for each of them its siblings' digests in order."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for leaf, place in enumerate(at):
            run = runs[place // 8]
            proofs[leaf] += run[: place % 8] + run[place % 8 + 1 :]
            at[leaf] = place // 8
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    """Every row's leaf, subroot, root and digest of all siblings, sorted."""
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append(row)
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    found = []
    for name in names:
        ordered = sorted(groups[name], key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row)))
        leaves = [leaf_of(row) for row in ordered]
        found.append((leaves, *climb(leaves)))
    root, above = climb([subroot for _, subroot, _ in found])
    return sorted(
        (leaf, subroot, root, digest("".join(proof + rest)))
        for (leaves, subroot, proofs), rest in zip(found, above) for leaf, proof in zip(leaves, proofs)
    )


def found(df):
    return sorted(map(tuple, df.select("leaf", "subroot", "root", sibling_digest(F.col("siblings"))).collect()))


@pytest.mark.parametrize("sizes", [[1], [2], [1, 1, 1], [700, 65, 64, 9, 1], [8], [3] * 30])
def test_matches_building_the_trees_by_hand(spark, sizes):
    rng = random.Random(len(sizes))
    langs = [None, "", "é", "z", "en", *(f"l{i}" for i in range(30))]
    rows = [(rng.randrange(10**6), rng.choice([None, "", "ß:1", "a" * 3000, "-"]), langs[i], rng.choice([None, "s"]), None)
            for i, n in enumerate(sizes) for _ in range(n)]
    if len(rows) > 20:  # missing, repeated and equal ones
        rows += [(None, "x", "en", "s", None), (None, None, "en", None, None), (5, "x", "en", "s", None), (5, "y", "en", "s", None), *rows[:2]]
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    assert found(manifest(docs, FIELDS)) == expected([row.asDict() for row in docs.collect()])


def test_proofs_lead_to_the_root_only_for_unchanged_rows(spark):
    texts = [f"Text {i}" for i in range(200)]
    changed = row_digest(["doc_id", "source", "lang", F.lower("text")])
    proofs = manifest(documents(spark, texts, lang=lambda i: "en" if i % 3 else "de"), FIELDS, changed=changed)
    rows = proofs.select("root", fold(F.col("leaf"), F.col("siblings")).alias("same"),
                         fold(F.col("changed"), F.col("siblings")).alias("other")).collect()
    assert len(rows) == 200
    assert all(row["same"] == row["root"] != row["other"] for row in rows)


def test_empty_table(spark):
    assert manifest(documents(spark, ["a"]).limit(0), FIELDS).collect() == []
