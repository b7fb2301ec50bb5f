import random
from itertools import combinations

from corpus import by_id, documents, prose

from rxledger.llm.line_dedup import align, increasing, remove_shared_lines


def test_increasing_is_longest():
    rng = random.Random(1)
    for _ in range(200):
        values = [rng.randrange(9) for _ in range(rng.randrange(8))]
        found = [values[i] for i in increasing(values)]
        assert found == sorted(set(found))
        longest = max(k for k in range(len(values) + 1) for c in combinations(values, k) if list(c) == sorted(set(c)))
        assert len(found) == longest


def test_unique_lines_anchor_the_alignment():
    # "b" moved to the front of the later document; the repeated "x" fits only between its neighbours.
    earlier, later = "a x b c x d", "b a x c x d"
    common = []
    for letter in set(later.split()):
        here, there = ([i for i, w in enumerate(t.split()) if w == letter] for t in (later, earlier))
        common += [(i, j, len(here) == len(there) == 1) for i, j in zip(here, there)]
    assert align(common) == [1, 2, 3, 4, 5]


def test_later_documents_lose_shared_blocks(spark):
    rng = random.Random(2)
    lines = [prose(rng, 8) for _ in range(12)]
    own = [prose(rng, 8) for _ in range(6)]
    texts = [
        "\n".join(lines[:6]),
        "\n".join([own[0], *lines[2:5], own[1]]),  # a block of document 0
        "\n".join([lines[4], own[2], lines[2]]),  # in another order: one of the two stays
        "short\n" + own[3],
        "short\n" + own[4],  # too short to tell
        "\n".join(lines[:6]),  # a copy of document 0
        None, "", "\n\n", lines[7] + "  \n" + own[5], " " + lines[7],
    ] + [f"{lines[8]}\n{prose(rng, 9)}" for _ in range(60)]
    rows = by_id(remove_shared_lines(documents(spark, texts)))
    kept = {i: row["text"] for i, row in rows.items()}
    assert len(rows) == len(texts) and kept[0] == texts[0]
    assert kept[1] == f"{own[0]}\n{own[1]}" and rows[1]["removed_lines"] == 3
    assert rows[2]["removed_lines"] == 1 and own[2] in kept[2]
    assert [kept[i] for i in (3, 4, 6, 7, 8, 9)] == [texts[i] for i in (3, 4, 6, 7, 8, 9)]
    assert kept[5] == "" and kept[10] == ""
    assert kept[11] == texts[11] and all(lines[8] not in kept[i] and kept[i] for i in range(12, 71))


def test_blocks_lead_to_the_first_document_with_their_order(spark):
    rng = random.Random(5)
    a, b, c, d, e, own = (prose(rng, 8) for _ in range(6))
    texts = [
        [a, b, c],
        [c, b, a],
        [c, b, a],  # its lines stand first in document 0, in another order
        [own, c, b, a],
        [d, e, a, b],
        [a, b, d, e, c],  # blocks of document 4 that changed places
        [b, d],  # the end of one block and the start of another
    ]
    rows = by_id(remove_shared_lines(documents(spark, ["\n".join(lines) for lines in texts])))
    assert rows[2]["text"] == "" and rows[2]["removed_lines"] == 3
    assert rows[3]["text"] == own
    assert rows[5]["text"] == "" and rows[6]["text"] == ""


def test_blank_lines_do_not_end_a_block(spark):
    rng = random.Random(6)
    text = "\n\n".join(["Title", prose(rng, 9), "Part two", "- one", "", "- two", prose(rng, 9), "End"])
    rows = by_id(remove_shared_lines(documents(spark, [text, text, f"Title\n\n{prose(rng, 9)}"])))
    assert rows[0]["text"] == text
    assert rows[1]["text"].strip() == "" and rows[1]["removed_lines"] == 7
    assert rows[2]["removed_lines"] == 0


def test_only_borrowed_lines_go(spark):
    rng = random.Random(9)
    texts, own, ids = [], [], []
    for i in range(60):
        fresh = [prose(rng, 7) for _ in range(rng.choice([0, 1, 4]))]
        parts = [[line] for line in fresh]
        # A block of a text whose id is smaller; ids repeat, and every tenth is missing.
        source = rng.randrange(len(texts)) if i else None
        if source is not None and ids[source] is not None and ids[source] < i // 2:
            lines = texts[source].split("\n")
            at = rng.randrange(len(lines))
            parts.append([line for line in lines[at : at + 3] if line])
        rng.shuffle(parts)
        texts.append("\n".join(line for part in parts for line in part))
        own.append(fresh)
        ids.append(None if i % 10 == 9 else i // 2)
    rows = [(doc_id, text, "en", "s", "x", "y", i) for i, (doc_id, text) in enumerate(zip(ids, texts))]
    # Columns that the operator adds or uses inside.
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, removed_lines string, line_id string, n int")
    found = remove_shared_lines(docs.repartition(4))
    assert found.columns == ["doc_id", "text", "lang", "source", "line_id", "n", "removed_lines"]
    result = {row["n"]: row for row in found.collect()}
    assert len(result) == 60
    for i, row in result.items():
        kept = [line for line in row["text"].split("\n") if line]
        if ids[i] is None:
            assert row["text"] == texts[i]
        else:
            assert sorted(kept) == sorted(own[i])


def test_no_rows(spark):
    docs = documents(spark, ["a"]).limit(0)
    result = remove_shared_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines"] and result.count() == 0
