"""Mixing sources to target weights by subset-sum budget fitting.

Sources in code-point order, null last, weigh 5, 2, 1 and so on in turn and share the words of the
whole corpus by weight.  No source is taken more than ``MAX_TIMES`` times; what it can't use goes to
the others by weight.  Within a source every document is taken as often as fits whole, and the
budget that remains is fitted from the numbers of documents of each exact length: the same share of
every length first, then a bounded-knapsack dynamic program for the last words.  Which documents of
a length are taken depends on a seeded hash of the row, so reruns agree.

A null text has size 0.  Identical rows share a hash and are taken together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.tables import packed, unpacked, written

WEIGHTS = (5, 2, 1)
MAX_TIMES = 3
SEED = 17
#: Rows of one length that are ranked together at most, on average.
RANKED = 500


def text_size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint"), F.lit(0).cast("bigint"))


def share_targets(sizes: pd.Series, weights: np.ndarray, max_times: int = MAX_TIMES) -> np.ndarray:
    """The words each source should give, in the order of ``sizes``."""
    sizes = sizes.to_numpy(float)
    most, targets, left = max_times * sizes, np.zeros(len(sizes)), sizes.sum()
    free = np.ones(len(sizes), bool)
    while free.any():
        share = left * weights / weights[free].sum()
        above = free & (share > most)
        if not above.any():
            targets[free] = share[free]
            break
        targets[above] = most[above]
        left -= most[above].sum()
        free &= ~above
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, so that their words come as near below ``budget`` as possible."""
    total = int((lengths * counts).sum())
    taken = (counts * (budget / total)).astype(np.int64) if total else np.zeros_like(counts)
    budget -= int((taken * lengths).sum())
    small = int(lengths.max(initial=0))
    order = np.argsort(-lengths)
    for i in order:  # whole documents, longest first, until the dynamic program can do the rest
        if lengths[i] and budget > small:
            more = min(int(counts[i] - taken[i]), (budget - small) // int(lengths[i]))
            taken[i] += more
            budget -= more * int(lengths[i])
    reached, by = np.zeros(budget + 1, bool), np.zeros(budget + 1, np.int64)
    reached[0] = True
    parts: list[tuple[int, int]] = []
    for i in order[::-1]:
        left, batch = int(counts[i] - taken[i]), 1
        while left > 0 and 0 < lengths[i] * min(batch, left) <= budget and not reached[budget]:
            n = min(batch, left)
            step = n * int(lengths[i])
            new = reached[:-step] & ~reached[step:]
            by[step:][new] = len(parts)
            reached[step:] |= new
            parts.append((i, n))
            left, batch = left - n, 2 * batch
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, n = parts[by[at]]
        taken[i] += n
        at -= n * int(lengths[i])
    return taken


def _with_targets(sources: pd.DataFrame) -> pd.DataFrame:
    order = sorted(range(len(sources)), key=lambda i: (sources["source"][i] is None, sources["source"][i] or ""))
    sources = sources.iloc[order].reset_index(drop=True)
    weights = np.resize(np.array(WEIGHTS, float), len(sources))
    return sources.assign(target=share_targets(sources["source_size"], weights))[["source", "source_size", "target"]]


def _fitted(group: pd.DataFrame) -> pd.DataFrame:
    size, target = int(group["source_size"].iloc[0]), group["target"].iloc[0]
    whole = int(target // size) if size else 0
    more = fit_budget(group["size"].to_numpy(np.int64), group["n"].to_numpy(np.int64), int(round(target)) - whole * size)
    return group[["source", "size", "n", "source_size", "target"]].assign(whole=whole, more=more)


def _same_group() -> Column:
    return F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size"))


def _last_taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """For each length of which a part is taken, the largest hash taken."""
    part = plan.where("more > 0 and more < n").select(F.col("source").alias("of_source"), F.col("size").alias("of_size"), "n", "more")
    bins = F.ceil(F.col("n") / RANKED)
    # Hashes are spread evenly, so equal ranges of them hold about equally many rows.
    bin_of = F.floor((F.col("hash") / 2.0**64 + 0.5) * bins)
    rows = sized.join(part, _same_group()).select("source", "size", "hash", "more", bin_of.alias("bin"))
    before = Window.partitionBy("source", "size").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("source", "size", "bin", "more").agg(F.count(F.lit(1)).alias("in_bin"))
    edge = (
        counts.withColumn("before", F.coalesce(F.sum("in_bin").over(before), F.lit(0)))
        .where("before < more and more <= before + in_bin")
        .select(F.col("source").alias("of_source"), F.col("size").alias("of_size"), F.col("bin").alias("of_bin"), (F.col("more") - F.col("before")).alias("rank"))
    )
    ranked = Window.partitionBy("source", "size").orderBy("hash")
    return (
        rows.join(edge, _same_group() & (F.col("bin") == F.col("of_bin")))
        .withColumn("at", F.row_number().over(ranked))
        .where("at = rank")
        .select(F.col("source").alias("of_source"), F.col("size").alias("of_size"), F.col("hash").alias("last"))
    )


def _row_hash(doc_id: Column, text: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id, text)


def plan_mix(docs: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The sized documents, and per source and size how often to take them.

    A document is taken ``whole`` times, and once more if its hash is at most ``last``.
    """
    sized = written(docs.select("doc_id", "source", text_size(F.col("text")).alias("size"), _row_hash(F.col("doc_id"), F.col("text"), seed).alias("hash")), "sized")
    lengths = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = sources.groupBy().applyInPandas(_with_targets, "source string, source_size bigint, target double")
    targets = targets.withColumnRenamed("source", "of_source")
    plan = written(
        lengths.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source").groupBy("source").applyInPandas(
            _fitted, "source string, size bigint, n bigint, source_size bigint, target double, whole bigint, more bigint"
        ),
        "mix-plan",
    )
    last = F.when(F.col("more") == F.col("n"), F.lit(2**63 - 1)).otherwise(F.col("last"))
    joined = plan.join(_last_taken(sized, plan), _same_group(), "left")
    return sized, written(joined.select(F.col("source").alias("of_source"), F.col("size").alias("of_size"), "source_size", "target", "whole", last.alias("last")), "mix")



def _times() -> Column:
    return F.col("whole") + F.coalesce(F.col("hash") <= F.col("last"), F.lit(False)).cast("bigint")


def mix_report(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    sized, plan = plan_mix(docs, seed)
    return sized.join(plan, _same_group()).select("doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken"), "source")


def mixed(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The documents of the mix, each as many times as it is taken."""
    plan = plan_mix(docs, seed)[1]
    rows = packed(docs).select(
        "row", F.col("row.source").alias("source"), text_size(F.col("row.text")).alias("size"), _row_hash(F.col("row.doc_id"), F.col("row.text"), seed).alias("hash")
    )
    taken = rows.join(plan, _same_group()).select("row", F.explode(F.array_repeat(F.lit(0), _times().cast("int"))))
    return unpacked(taken, docs)
