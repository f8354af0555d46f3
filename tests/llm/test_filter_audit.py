"""Filters in every order, against counting document by document."""

from itertools import permutations

import numpy as np

from ordermill.llm import filter_audit


def test_galloping_merges_equal_set_operations():
    random = np.random.default_rng(5)
    for size in (0, 1, 40, 3000):
        a, b = (np.unique(random.integers(0, 4000, n)) for n in (size, 500))
        assert filter_audit.difference(a, b).tolist() == sorted(set(a) - set(b))
        assert filter_audit.union(a, b).tolist() == filter_audit.union(b, a).tolist() == sorted({*a, *b})


def plain_audit(docs, filters, marks):
    """docs: (part, failed letters, marks) per document."""
    rows, removed_by = {}, {}
    for part in {d[0] for d in docs}:
        for order in map("".join, permutations(filters)):
            left = [d for d in docs if d[0] == part]
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                failing = sum(d[0] == part and name in d[1] for d in docs)
                alone = sum(d[0] == part and d[1] == {name} for d in docs)
                lost = [sum(mark in d[2] for d in gone) for mark in marks]
                rows[part, order, step] = [len(left), len(gone), failing - len(gone), alone, *lost]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
    return {(*key, *row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_audit_counts_every_order(spark):
    random = np.random.default_rng(7)
    docs = [
        (("en", "de", "")[random.integers(3)], {c for c in "ABC" if random.random() < 0.4}, {"good"} if random.random() < 0.5 else set())
        for _ in range(300)
    ]
    rows = [(i, part or None, *(c in failed for c in "ABC"), "good" in marks or None) for i, (part, failed, marks) in enumerate(docs)]
    rows.append(rows[0])  # a repeated row is the same document
    judged = spark.createDataFrame(rows, "doc_id long, part string, A boolean, B boolean, C boolean, good boolean")
    found = filter_audit.audit(judged, "ABC", ["good"])
    assert {tuple(row) for row in found.collect()} == plain_audit(docs, "ABC", ["good"])
    assert filter_audit.audit(judged.limit(0), "ABC", ["good"]).count() == 0


def test_text_filters(spark):
    varied = " ".join(f"w{i}" for i in range(200))
    texts = [None, "", varied, varied, "A b " * 100, "a " * 200, varied + " #", varied + " x", "x" * 97 + "ABC", "x" * 96 + "ABCD"]
    docs = spark.createDataFrame([(i, t, None, "mine") for i, t in enumerate(texts)], "doc_id long, text string, lang string, first string")
    found = {r.doc_id: "".join(c for c in "ABCDE" if r[c]) for r in filter_audit.text_failures(docs).collect()}
    assert found == {0: "A", 1: "AE", 2: "", 3: "E", 4: "BC", 5: "B", 6: "D", 7: "", 8: "A", 9: "AC"}
