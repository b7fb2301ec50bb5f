import hashlib
import re
from collections import defaultdict

from corpus import by_id, documents

from rxledger.llm.exact_dedup import exact_duplicates

TEXTS = ["a b", "a  b", "a\tb", " a b", "a\n\nb", None, "", "  ", " ", "é b", "é b", "long " * 5000]


def expected(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    return {
        i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }


def test_matches_grouping_by_normalized_text(spark):
    # A third of the rows are one text, which takes the broadcast path.
    texts = TEXTS * 3 + ["very frequent text"] * 60 + [f"text {i % 40}" for i in range(80)]
    result = by_id(exact_duplicates(documents(spark, texts)))
    assert {i: tuple(row)[1:] for i, row in result.items()} == expected(texts)


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, TEXTS).limit(0)).count() == 0
