import random
import re

import numpy as np
import pyarrow as pa

from rxledger.llm.words import shingles, split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_words_and_shingles_match_python():
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab é\n\tÀ😀\x85") for _ in range(rng.randrange(40))) for _ in range(300)]
    texts += [None, "", "a", "a", "x" * 3_000_000 + " b", "b c d e f", "b c d e f g"]
    words = split_words(pa.array(texts).slice(2), lower=True)
    seen, sets = {}, {}
    hashes, offsets = shingles(words, 5)
    for i, text in enumerate(texts[2:]):
        expected = [w.encode().lower() for w in WORD.findall(text or "")]
        a, b = words.offsets[i], words.offsets[i + 1]
        assert [words.data[s:e].tobytes() for s, e in zip(words.starts[a:b], words.ends[a:b])] == expected
        for word, value in zip(expected, words.hashes[a:b]):
            assert seen.setdefault(word, value) == value
        runs = [tuple(expected[j : j + 5]) for j in range(max(1, len(expected) - 4))] if expected else []
        assert len(runs) == offsets[i + 1] - offsets[i]
        for run, value in zip(runs, hashes[offsets[i] : offsets[i + 1]]):
            assert sets.setdefault(run, value) == value
    assert len(np.unique(list(seen.values()))) == len(seen) and len(set(sets.values())) == len(sets)


def test_no_texts():
    words = split_words(pa.array([], pa.string()))
    assert len(words.counts) == 0 and len(shingles(words, 5)[0]) == 0
