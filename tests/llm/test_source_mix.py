"""Targets and budgets of the source mix."""

from itertools import product

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import source_mix

DOCS = "doc_id bigint, text string, source string, size int"


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(1, 3)), min_size=1, max_size=5, unique_by=lambda x: x[0]), st.floats(0, 1))
def test_budgets_are_met_as_well_as_any_choice_meets_the_rest(groups, share):
    lengths, counts = (np.array(x, np.int64) for x in zip(*groups))
    budget = int(share * (lengths * counts).sum())
    taken = source_mix.fit_budget(lengths, counts, budget)
    assert ((0 <= taken) & (taken <= counts)).all()
    sums = {sum(n * int(length) for n, length in zip(ns, lengths)) for ns in product(*(range(c + 1) for c in counts))}
    assert max(s for s in sums if s <= budget) - (taken * lengths).sum() <= lengths.max()


def test_targets_stop_at_three_times_a_source():
    targets = source_mix.share_targets(pd.Series([1, 100, 900]), np.array([5.0, 2.0, 1.0]))
    assert targets.tolist() == [3, 300, 698]


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), "big", 1) for i in range(800)]
    rows += [(1000 + i, "w " * (i % 9), "a", 1) for i in range(40)] + [(2000 + i, "x y", None, 1) for i in range(300)]
    rows += [(3000, None, "a", 1), (None, "one two", "a", 1), (3001, "same", "a", 1), (3001, "same", "a", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    found = source_mix.mix_report(docs).toPandas()
    assert len(found) == len(rows)
    for _, of in found.groupby("source", dropna=False):
        assert of["source_size"].iloc[0] == of["size"].sum()
        assert abs(of["taken"].sum() - of["target"].iloc[0]) <= 2
        assert (of["taken"] <= 3 * of["size"]).all()
    again = source_mix.mix_report(docs.repartition(5)).toPandas()
    key = ["doc_id", "size", "taken"]
    assert found[key].sort_values(key).reset_index(drop=True).equals(again[key].sort_values(key).reset_index(drop=True))
    out = source_mix.mixed(docs)
    assert out.columns == docs.columns
    assert out.select(source_mix.text_size(out.text).alias("n")).toPandas()["n"].sum() == found["taken"].sum()
    assert source_mix.mix_report(docs.limit(0)).count() == 0
