import os
import random
import zlib
from collections import defaultdict

import numpy as np
from corpus import documents, prose
from tokenizers import Tokenizer

from rxledger.llm.packing import best_fit, empty_bins, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "don't  I'LL 'S", "a<|endoftext|>b c", "Ünï̈ x", "́a ́", "x\x85y 123", "ΟΔΟΣ", "😀!"]


def test_round_trip(spark):
    rng = random.Random(11)
    texts = ODD + ["same text"] * 5 + [prose(rng, rng.choice([3, 100, 700, 3000])) for _ in range(60)]
    rows = pack_documents(documents(spark, texts), PATH, length=512).collect()
    tokenizer = Tokenizer.from_file(PATH)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected = [(n, a, len(ids[a : a + 512]), zlib.crc32(ids[a : a + 512])) for n, a in enumerate(range(0, len(ids), 512))]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in pieces[i]) == expected
    for members in sequences.values():
        end = 0
        for row in sorted(members, key=lambda r: r["offset"]):
            assert row["offset"] == end
            end += row["length"]
        assert end <= 512
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 512) + 1


def test_local_search_improves_best_fit():
    rng = np.random.default_rng(3)
    better = 0
    for _ in range(200):
        # Pieces that fill 12 sequences exactly.
        cuts = np.sort(rng.choice(np.arange(1, 100), size=(12, 2)), axis=1)
        lengths = np.diff(cuts, axis=1, prepend=0, append=100).ravel()
        lengths = lengths[lengths > 0]
        start = best_fit(lengths, 100)
        improved = empty_bins(lengths, start, 100)
        assert np.bincount(improved, weights=lengths).max() <= 100
        assert len(np.unique(improved)) <= len(np.unique(start))
        better += len(np.unique(improved)) < len(np.unique(start))
    assert better > 0


def test_empty_table(spark):
    assert pack_documents(documents(spark, ["a"]).limit(0), PATH).count() == 0
