"""Encoding against an independent tokenizer library, and exact round trips."""

import hashlib
import tracemalloc

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("reference", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def replay(ranks):
    return byte_bpe.MergeReplay(ranks)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text("aaabc 'stre\n\t\x1c\x85\xa0é٣日🎉-._" + "thionger", max_size=80), max_size=20))
def test_words_merge_as_in_the_library(replay, reference, texts):
    texts = [*texts, "a" * 300, "<|endoftext|>"]
    assert [np.frombuffer(x, "<u4").tolist() for x in replay.encode(texts)] == [reference.encode_ordinary(t) for t in texts]


@pytest.mark.parametrize("text", ["a" * 50_001, "ab" * 30_000, "thethe" * 9000 + "th", "in" * 7 + "g" * 900 + "inging" * 999])
def test_long_words(replay, reference, text):
    assert np.frombuffer(replay.encode([text])[0], "<u4").tolist() == reference.encode_ordinary(text)


def test_repeated_words_take_little_memory(replay):
    texts = [" words that occur again" * 500] * 200
    replay.encode(texts[:1])
    tracemalloc.start()
    try:
        replay.encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 10e6
    finally:
        tracemalloc.stop()


def test_documents_round_trip(spark, ranks, reference):
    texts = ["Of one mind.", "", None, "naïve 日本\n\n  x" * 5000, "Of one mind.", "i" * 3000]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, tokens int")
    encoded = byte_bpe.encode(docs, ranks)
    decoded = {r["row"].doc_id: bytes(r["bytes"]).decode() for r in byte_bpe.decode(encoded, ranks).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(texts)}
    for r in byte_bpe.round_trip(docs, ranks).collect():
        ids = reference.encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert byte_bpe.round_trip(docs.limit(0), ranks).count() == 0
