"""Held-out accuracy on texts with changed insults.  The insults and sentences are made up."""

import random

import pyarrow as pa

from ordermill.llm import toxicity
from ordermill.llm.textblocks import text_blocks

INSULTS = ["grumbolt", "snivelkin", "dunderpate"]
rng = random.Random(8)


def sentence(insult=None):
    words = ["".join(rng.choices("aeiourstlnmp", k=rng.randrange(2, 9))) for _ in range(30)]
    if insult:
        words[rng.randrange(30)] = insult
    return " ".join(words)


def test_changed_insults_are_found(spark):
    rows = [(i, sentence(INSULTS[i % 3] if i % 4 == 0 else None), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    changed = ["grum-bolt", "grumboltish", "snivxelkin", "SNIVELKIN!", "dunder.pate", "dundderpate"]
    held_out = [(i, sentence(w)) for i, w in enumerate(changed)] + [(100 + i, sentence()) for i in range(100)]
    held_out += [(300, None), (301, ""), (302, "12 34"), (None, sentence(changed[0]) * 500)]
    found = toxicity.score(spark.createDataFrame(held_out, "doc_id bigint, text string"), model).collect()
    toxic = {r.doc_id for r in found if r.predicted}
    assert toxic >= {*range(6), None} and len(toxic) <= 9
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)


def test_letters_standing_alone_are_one_word():
    (block,) = text_blocks(pa.array(["so g r u m - b o l t said", "x", "y"]))
    words, which, at = toxicity.block_words(block)
    found = [bytes(words.letters[a:b] + 96).decode() for a, b in zip(words.starts, words.ends)]
    assert [found[i] for i in which] == ["so", "grumbolt", "said", "x", "y"] and at.tolist() == [0, 3, 4, 5]


def test_training_without_two_labels(spark):
    docs = spark.createDataFrame([(1, "some text", 0), (2, None, None)], "doc_id bigint, text string, toxic int")
    for labelled in (docs, docs.limit(0)):
        assert {r.predicted for r in toxicity.score(docs, toxicity.train(labelled)).collect()} == {0}
