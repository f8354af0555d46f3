"""What each filter of a chain removes, in every order in which the filters could be applied.

Each filter keeps a posting list: the sorted ids of the documents that fail it.  A document is
removed by the first filter that it fails, so what a filter removes is its list without the union of
the lists before it.  Lists are kept for one stretch of ids at a time and merged by galloping; their
sizes add up over the stretches, so no list is ever whole in one place.

Rows with the same doc_id are one document, which fails a filter if any of its rows does.  A document
without a part belongs to the part ''.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tables import written

#: Characters between words, as a regular expression.
SPACE = r"[\x20\x09-\x0D]+"
#: Every search of this many neighbouring ids starts at the place of the first.
RUN = 32


def places(held: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How many ids of the sorted ``held`` are smaller than each of the sorted ``wanted``.

    A search gallops: from the place of an id shortly before, its step doubles until the id is
    passed; the last step is then halved.
    """
    low = np.repeat(np.searchsorted(held, wanted[::RUN]), RUN)[: len(wanted)]
    high, step = low.copy(), 1
    behind = np.arange(len(wanted))
    while len(behind := behind[high[behind] < len(held)]) and len(behind := behind[held[high[behind]] < wanted[behind]]):
        low[behind] = high[behind] + 1
        high[behind] += step
        step *= 2
    high = np.minimum(high, len(held))
    while len(unsure := np.flatnonzero(low < high)):
        middle = (low[unsure] + high[unsure]) // 2
        smaller = held[middle] < wanted[unsure]
        low[unsure[smaller]] = middle[smaller] + 1
        high[unsure[~smaller]] = middle[~smaller]
    return low


def difference(ids: np.ndarray, without: np.ndarray) -> np.ndarray:
    """The sorted ``ids`` that the sorted list ``without`` doesn't hold."""
    if not len(without):
        return ids
    found = np.minimum(places(without, ids), len(without) - 1)
    return ids[without[found] != ids]


def union(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Both sorted lists as one."""
    new = difference(second, first)
    return np.insert(first, places(first, new), new)


def _removed(lists: Sequence[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray]]:
    """For every set of earlier filters (as bits) and every later filter: what the later one removes."""
    unions = [np.empty(0, np.int64)]
    for earlier in range(1, 1 << len(lists)):
        newest = earlier.bit_length() - 1
        unions.append(union(unions[earlier ^ 1 << newest], lists[newest]))
    for earlier, gone in enumerate(unions):
        for i, failing in enumerate(lists):
            if not earlier >> i & 1:
                yield earlier, i, difference(failing, gone)


def _stretch(part: str, ids: np.ndarray, lists: Sequence[np.ndarray], marked: Sequence[np.ndarray]) -> Iterator[tuple]:
    """Counts over one stretch of ids of a part, for every set of earlier filters and every next one."""
    removed = {(earlier, i): gone for earlier, i, gone in _removed(lists)}
    every = (1 << len(lists)) - 1
    left = {0: len(ids)}
    for (earlier, i), gone in removed.items():
        left[earlier | 1 << i] = left[earlier] - len(gone)
        yield (
            part, earlier, i, left[earlier | 1 << i], len(gone), len(lists[i]) - len(gone), len(removed[every ^ 1 << i, i]),
            *(len(gone) - len(difference(gone, ids_marked)) for ids_marked in marked),
        )


def audit(judged: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """Counts per part, order of the filters and step.

    ``judged`` holds ``doc_id`` (an integer), ``part`` and a boolean column per filter (true: the
    document fails it) and per mark; null is false.  ``filters`` are single letters, few enough that
    all their orders can be listed.  The result names an order by its letters.  ``kept`` documents are
    left after the step, which ``removed`` some; ``redundant`` ones fail its filter but were gone
    already, and ``unique_fails`` fail no other filter.  ``<mark>_lost`` counts the marked ones among
    those removed.  ``shapley`` is what the filter removes, summed over all orders.
    """
    lost = [f"{mark}_lost" for mark in marks]
    counts = ["kept", "removed", "redundant", "unique_fails", *lost]
    documents = judged.groupBy("doc_id").agg(
        F.coalesce(F.max("part"), F.lit("")).alias("part"), *(F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in (*filters, *marks))
    )
    names = ["part", "earlier", "filter", *counts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            of, ids = parts.indices.to_numpy(), batch["doc_id"].to_numpy()
            flags = [batch[c].to_numpy(zero_copy_only=False) for c in (*filters, *marks)]
            for i, part in enumerate(parts.dictionary.to_pylist()):
                inside = of == i
                listed = [ids[inside & flag] for flag in flags]
                rows = _stretch(part, ids[inside], listed[: len(filters)], listed[len(filters) :])
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

    # Every batch of sorted rows is a stretch of ids.
    stretches = documents.where("doc_id is not null").sortWithinPartitions("part", "doc_id").mapInArrow(
        run, "part string, earlier long, filter long, " + ", ".join(f"{c} long" for c in counts)
    )
    totals = written(stretches.groupBy("part", "earlier", "filter").agg(*(F.sum(c).alias(c) for c in counts)), "filter-totals")
    steps = [
        ("".join(filters[i] for i in order), step + 1, sum(1 << i for i in order[:step]), order[step])
        for order in permutations(range(len(filters)))
        for step in range(len(filters))
    ]
    orders = judged.sparkSession.createDataFrame(steps, "filter_order string, step int, earlier long, filter long")
    # An order names each filter once, so a filter's rows over all orders and steps make its sum.
    shares = totals.join(F.broadcast(orders.groupBy("earlier", "filter").count()), ["earlier", "filter"])
    shares = shares.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("count")).alias("shapley"))
    return (
        totals.join(F.broadcast(orders), ["earlier", "filter"])
        .join(shares, ["part", "filter"])
        .select("part", "filter_order", "step", *counts, "shapley")
    )


def text_failures(docs: DataFrame) -> DataFrame:
    """Which of five text filters each document fails: ``doc_id``, ``part`` (its language) and A to E.

    A: fewer than 200 words.  B: under half of the words are different.  C: over 3 % of the characters
    are capitals A-Z.  D: it holds one of ``#$%&*|``.  E: a document with a smaller id has the same
    text.  A null text is an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    read = read.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    n_words = F.size("words")
    judged = written(
        read.select(
            "doc_id", "part",
            (n_words < 200).alias("A"),
            (100 * F.size(F.array_distinct("words")) < 50 * n_words).alias("B"),
            (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 3 * F.length("text")).alias("C"),
            F.col("text").rlike(r"[#$%&*|]").alias("D"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        ),
        "filter-failures",
    )
    # Marking the first of each text needs no join on texts, of which one may be very common.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(True).alias("first"))
    return judged.drop("digest").join(first, "doc_id", "left").withColumn("E", F.col("first").isNull()).drop("first")
