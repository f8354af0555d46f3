"""Removed bytes against a set of all 100-byte strings seen so far."""

import random

import pyarrow as pa
import pytest

from ordermill.llm import repeated_passages
from ordermill.llm.tables import written


def expected(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc_id] = (len(data), sum(gone), sum(g and not before for g, before in zip(gone, [False, *gone])), kept)
    return out


def test_removal_equals_brute_force(spark):
    rng = random.Random(6)
    prose = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    passages = [prose(n) for n in (99, 100, 101, 160, 400)]
    rows = [(i, prose(rng.randrange(200)) + rng.choice(passages) + prose(rng.randrange(300)) + rng.choice(passages)) for i in range(60)]
    edited = list(rows[7][1] + prose(900))
    for i in range(100, 108):
        edited[rng.randrange(len(edited))] = "Z"
        rows.append((i, "".join(edited)))
    rows += [(200, rows[3][1]), (201, rows[3][1]), (201, rows[3][1]), (202, None), (203, ""), (204, "x" * 1000), (205, "ab" * 300 + "x" * 150), (206, "short"), (207, "short")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, kept string")
    found = repeated_passages.without_repeats(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected(rows)
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("together", [1000, 3])
def test_one_anchor_with_many_surroundings(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_passages, "TOGETHER", together)
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    # Made-up texts: one passage with neighbours of different lengths in common.
    passage, before, after = prose(80), [prose(60) for _ in range(4)], [prose(60) for _ in range(4)]
    rows = [
        (i, prose(150) + rng.choice(before)[rng.randrange(60) :] + passage + rng.choice(after)[: rng.randrange(60)] + prose(150)) for i in range(80)
    ]
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected(rows)


def test_surroundings_of_an_anchor_are_compared_at_once():
    text = bytes(range(120))
    rows = lambda anchors, shared: pa.RecordBatch.from_pydict({
        "anchor": pa.array(anchors, pa.int64()), "is_shared": [shared] * len(anchors), "doc_id": pa.array(range(len(anchors)), pa.int64()),
        "text_key": pa.array(anchors, pa.int64()), "start": pa.array([0] * len(anchors), pa.int64()), "bytes": [text] * len(anchors),
    })
    batches = [rows([1, 1, 2], False), rows([2, 2, 2], False), rows([2, 3], False)]
    assert [b["anchor"].to_pylist() for b in repeated_passages._gathered(iter(batches), 1)] == [[1, 1], [2] * 5, [3]]
    # Only strings of shared anchors leave the task; of the others only the repeats do.
    runs, both = (list(repeated_passages._strings(iter([rows([5, 5], shared)])))[0] for shared in (False, True))
    assert (runs["other"].to_pylist(), runs["doc_id"].to_pylist(), runs["end"].to_pylist()) == ([None], [1], [120])
    assert len(both) == 21 + 1


def test_written_tables_leave_no_shuffle_files(spark):
    files = lambda: spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ").count("shuffle_")
    before = files()
    table = written(spark.range(1000).groupBy("id").count(), "counts")
    assert files() <= before
    assert table.count() == 1000
