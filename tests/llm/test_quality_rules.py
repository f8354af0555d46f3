"""Quality counts against a plain statement of them, and line removal on small corpora."""

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa

from ordermill.llm import near_duplicates, quality_rules
from ordermill.llm.textblocks import text_blocks

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def expected(text: str) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab é\n\t#&\x1f 日", max_size=60), max_size=6))
def test_counts_of_any_texts(texts):
    found = []
    for block in text_blocks(pa.array(texts, pa.string()), 40):
        counts = quality_rules._profile_block(block)[0]
        found += [{c: int(counts[c][i]) for c in counts} for i in range(len(block))]
    assert found == [expected(t) for t in texts]


def prose(i: int, n: int = 60) -> str:
    return " ".join(f"w{i}x{j}" for j in range(n)).translate(str.maketrans("0123456789", "abcdefghij"))


def test_boilerplate_goes_and_depleted_documents_are_rejected(spark):
    banner = prose(999, 55)
    rows = [(i, f"{prose(i)}\n{banner.upper()}!", "en", "a", 1) for i in range(6)]
    rows += [(10, banner, None, "a", 0), (11, banner, "en", "b", 0), (12, None, "en", None, None), (13, "", "en", "a", 0)]
    rows += [(20 + i, prose(77), "en", "a", 0) for i in range(9)]  # copies of one text are no boilerplate
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()}
    assert kept == {**dict.fromkeys(range(6), True), 10: False, 11: True, 12: False, 13: False, **dict.fromkeys(range(20, 29), True)}

    out = {r.doc_id: r for r in quality_rules.keep_good(docs).collect()}
    assert set(out) == {i for i, k in kept.items() if k}
    assert out[2].text == prose(2) + "\n" and out[2].n_chars == len(prose(2)) + 1
    assert out[11].text == banner


def test_large_group_of_near_copies_leaves_its_original(spark):
    rng = random.Random(3)
    lines = [prose(100 + i, 15).split() for i in range(20)]
    # Made-up edits: one word in a hundred is changed.
    edited = lambda i: "\n".join(" ".join(f"edit{i}" if rng.random() < 0.01 else w for w in line) for line in lines)
    original = "\n".join(map(" ".join, lines))
    rows = [(0, original, "a")] + [(i, edited(i), "a") for i in range(1, 400)] + [(1000 + i, prose(1000 + i), "a") for i in range(40)]
    good = quality_rules.keep_good(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert good.count() == len(rows)
    left = {r.doc_id: r.text for r in near_duplicates.keep_one_of_each_group(good).collect()}
    assert left == {0: original, **{i: text for i, text, _ in rows[400:]}}


def test_the_same_share_counts_in_sources_of_any_size(spark):
    banner = prose(999, 5)
    sizes = {"small": 30, "large": 3000}
    # A tenth of each source holds the banner, a twenty-fifth an ordinary short line.
    text = lambda i: prose(i, 50) + (f"\n{banner}" if i % 10 == 0 else "") + ("\nYes." if i % 25 == 1 else "")
    rows = [(i, text(i), source) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = quality_rules.boilerplate(quality_rules.profile(docs), docs).collect()
    assert Counter(r.of_source for r in found) == {"small": 3, "large": 300}
    assert {(len(r.frequent), r.words_removed) for r in found} == {(1, 5)}


def test_clashing_columns_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, prose(1), "x", 3)] * 2, "doc_id bigint, text string, source string, kept int")
    assert [(r.doc_id, r.kept) for r in quality_rules.keep_good(docs).collect()] == [(1, 3)] * 2
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_large_batches_are_cleaned_in_parts():
    texts = [f"{prose(i, 20_000)}\nkept" for i in range(6)]
    batch = pa.RecordBatch.from_pydict({"row": pa.array([{"doc_id": i} for i in range(6)]), "text": texts, "frequent": pa.nulls(6, pa.list_(pa.int64()))})
    parts = list(quality_rules._without_lines(iter([batch])))
    assert max(part["clean"].nbytes for part in parts) < batch["text"].nbytes / 2
    assert [(r["row"]["doc_id"], r["clean"]) for part in parts for r in part.to_pylist()] == list(enumerate(texts))
