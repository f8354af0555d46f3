"""Packed sequences give back every document, and hold next to no padding."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ordermill.llm import byte_bpe, packing


def test_windows_are_nearly_equal():
    sizes = np.random.default_rng(2).integers(1, 2000, 400)
    sums = np.bincount(packing.balanced(sizes, 100), sizes)
    assert len(sums) == 100 and sums.sum() == sizes.sum()
    assert sums.max() - sums.min() < 0.05 * sums.mean()


def test_more_windows_if_one_gets_too_much():
    pieces = [packing.Piece(i, 1200, 0, np.arange(1200)) for i in range(10)]  # two of them don't fit
    windows = packing.spread(pieces, 2048)
    assert len(windows) == 10
    full, rest = packing.fill(windows, 2048)
    assert len(full) == 5 and sum(len(p.ids) for p in rest) == 12_000 - 5 * 2048


def test_sequences_hold_every_token_once(spark):
    random = np.random.default_rng(1)
    texts = [" ".join(map(str, random.integers(0, 10**6, n))) for n in random.integers(0, 900, 400)]
    texts += [None, "", "<|endoftext|>", "é\n" * 40_000, " " * 199_999, "\n" * 300_000 + "^" * 300_000, texts[0]]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id int, text string, length int").repartition(3)
    ranks = byte_bpe.read_ranks()
    pieces = packing.pack(docs, ranks).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    of_document, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0
        of_document[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        found = sorted(of_document[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in found), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in found] == [0, *np.cumsum([p.length for p in found])[:-1]]
        assert {p.doc_tokens for p in found} == {len(ids)}
    for found in of_sequence.values():
        found.sort(key=lambda p: p.offset)
        assert [p.offset for p in found] == [0, *np.cumsum([p.length for p in found])[:-1]]
        size = sum(p.length for p in found)
        assert size == 2048 or size < 2048 and size & (size - 1) == 0
    assert packing.pack(docs.limit(0), ranks).count() == 0
