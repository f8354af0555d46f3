"""Groups of near copies against all pairs compared by brute force."""

import random
import re

from ordermill.llm import near_duplicates

DOCS = "doc_id bigint, text string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    return {(r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group)}


def corpus():
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(60)]
    rows = []

    def add(words):
        rows.append((len(rows), rng.choice([" ", "\n", " \t "]).join(words)))

    for g in range(25):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([2, 4, 5, 9, 40, 90, 400]))]
        if g % 3 == 0:
            base[len(base) // 2 : len(base) // 2] = passage
        for _ in range(rng.choice([1, 2, 3, 12])):
            add([w if rng.random() > 0.02 else "X" + w for w in base])
    for _ in range(40):  # different documents that share most of their words
        add(passage + [f"u{rng.randrange(10**6)}" for _ in range(30)])
    rows += [(900, None), (901, ""), (902, " \n"), (903, "One Two"), (904, "one  two"), (905, "one two three")]
    return rows


def test_groups_equal_brute_force(spark):
    rows = corpus()
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == expected(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(3, text, "a", 1), (2, text.upper(), "b", 2), (2, text.upper(), "b", 2), (7, "other words", None, 3), (None, text, "a", 4), (8, None, "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, component bigint")
    out = near_duplicates.keep_one_of_each_group(docs)
    assert out.columns == docs.columns
    assert sorted(r.component for r in out.collect()) == [2, 3, 5]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0
