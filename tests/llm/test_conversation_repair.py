"""Repairs against trying every choice of edits.  All conversations here are made up for the test."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from ordermill.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest_by_trying(messages):
    """messages: (role initial, fault); returns (cost, edits) over all edits with up to two inserts in a row."""
    inserts = [("", ""), ("I", "u"), ("I", "a"), ("II", "ua"), ("II", "au")]
    cost_of = {"K": 0, "R": 3, "D": 4, "I": 3}
    choices = []
    for role, fault in messages:
        gone = [("D", "")]
        choices += [inserts, gone if fault in (1, 2) else [*gone, ("K", role), ("R", "u"), ("R", "a")]]
    best = None
    for edits in product(*choices, inserts):
        if re.fullmatch("(s?(ua)+)?", "".join(e[1] for e in edits)):
            letters = "".join(e[0] for e in edits)
            kept = (e[0] in "KR" for e in edits[1::2])
            cost = sum(map(cost_of.get, letters)) + 3 * sum(k and fault == 3 for k, (_, fault) in zip(kept, messages))
            best = min(best or (cost, letters), (cost, letters))
    return best


def symbols_of(messages):
    roles = [" sua".index(role) for role, _ in messages]
    return [8 if fault in (1, 2) else role + 4 * (fault == 3) for role, (_, fault) in zip(roles, messages)]


def random_messages(random, n):
    return [(" sua"[random.choice(4, p=[0.1, 0.1, 0.4, 0.4])], int(random.choice(4, p=[0.6, 0.1, 0.1, 0.2]))) for _ in range(n)]


def test_edits_are_the_cheapest_and_first():
    random, grammar = np.random.default_rng(3), repair.Grammar()
    conversations = [random_messages(random, n) for n in (1, 1, 2, 2, 2, 3, 3, 3, 3, 3, 3, 3)] * 2
    symbols = np.concatenate([symbols_of(c) for c in conversations])
    starts = np.cumsum([0, *(len(c) for c in conversations[:-1])])
    assert grammar.repair(symbols, starts) == [cheapest_by_trying(c) for c in conversations]


def test_rules_change_nothing_about_long_conversations():
    random, grammar = np.random.default_rng(4), repair.Grammar()
    conversations = [np.array(symbols_of(random_messages(random, n))) for n in (3000, 1, 40, 800)]
    conversations.append(np.full(501, 2))
    found = grammar.repair(np.concatenate(conversations), np.cumsum([0, *map(len, conversations[:-1])]))
    assert len(grammar.matrices) > 100
    assert found == [repair.Grammar().cheapest(c.tolist()) for c in conversations]


def rows(*messages, conv_id=1):
    return [(conv_id, turn, role, text, "extra") for turn, role, text in messages]


def digest(*messages):
    return hashlib.sha256("\n".join(messages).encode()).hexdigest()


@pytest.mark.parametrize(("messages", "expected"), [
    ([(0, "user", "Hi."), (1, "assistant", "Yes!")], (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.", "assistant:Yes!"))),
    # Turn 2 is missing, and the user speaks twice.
    ([(0, "user", "Hi."), (1, "user", "Hm?"), (3, "assistant", "Yes")], (1, 0, 0, 1, 1, 6, "KIKK", digest("user:Hi.", "assistant:", "user:Hm?", "assistant:Yes"))),
    ([(0, "user", "Hi."), (0, "user", "Hi."), (1, "assistant", " \n")], (0, 1, 1, 0, 1, 11, "DIKD", None)),
    ([(None, None, None)], (0, 1, 0, 0, 0, 4, "D", digest())),
    ([(None, "system", "Be kind."), (7, "user", "a."), (7, "user", "b.")], (0, 0, 0, 0, 1, 3, "KKR", None)),
])
def test_reports(spark, messages, expected):
    found = repair.report(spark.createDataFrame(rows(*messages), SCHEMA)).collect()
    assert len(found) == 1
    if expected[-1] is None:
        assert tuple(found[0])[1:6] == expected[:5] and found[0].cost == expected[5]
    else:
        assert tuple(found[0])[1:] == expected


def test_repaired_messages(spark):
    long = "word " * 300_000 + "end."
    given = rows((0, "assistant", "Hello."), (1, "assistant", long)) + rows((0, "user", "So?"), conv_id=2)
    found = repair.repaired(spark.createDataFrame(given, SCHEMA)).orderBy("conv_id", "turn").collect()
    assert [tuple(r) for r in found] == [(1, 0, "user", "Hello."), (1, 1, "assistant", long), (2, 0, "user", "So?"), (2, 1, "assistant", "")]


def test_a_conversation_over_many_batches(spark):
    given = rows(*((i, "user" if i % 2 else "assistant", f"{i}.") for i in range(1, 4001)))
    given += rows((0, "user", "a."), (1, "assistant", "b."), conv_id=7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    try:
        found = {r.conv_id: r for r in repair.report(spark.createDataFrame(given, SCHEMA)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found[1].audit == "K" * 4000 and found[1].cost == 0 and found[7].audit == "KK"
    assert found[1].repaired_sha256 == digest(*(f"{'user' if i % 2 else 'assistant'}:{i}." for i in range(1, 4001)))


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair.report(nothing).count() == repair.repaired(nothing).count() == 0


def test_named_conversations(spark):
    given = spark.createDataFrame([("x", 0, "user", "a.")], "conv_id string, turn int, role string, text string")
    assert repair.audits(given).first().asDict()["audit"] == "KI"
