"""Removal of every byte that lies in a 100-byte string seen earlier in the corpus.

Texts are UTF-8 bytes and follow each other by doc_id; "earlier" means in a text before or further
left in the same text.  Strings are judged on the input, not on what is left.

1. Of all 32-byte runs in a 100-byte string the one with the smallest hash is its anchor.  Equal
   strings have equal anchors, so only strings with an anchor that occurs twice can repeat.
2. The surroundings of repeated anchors, all strings with that anchor, are told apart by digest.
   Whoever has the same surroundings as an earlier place repeats them whole.
3. Where an anchor has different surroundings, the earliest place of each kind is looked at again if it
   shares the anchor and 34 bytes before or after it with another; equal strings share one of the two.
   Prefix sums of a polynomial give the hashes of all its strings.  Equal strings have equal anchors, so all
   surroundings of an anchor are compared in one task.  Only those of very frequent anchors are shared out;
   there the earliest place of each string leaves the task, to be compared with those of other tasks.  All
   places of a string but the earliest are repeats.
4. The repeats of each text are joined to spans and cut out.

Of texts that are equal as a whole only the first takes part; the others, if long enough, are removed
completely.  Null and short texts lose nothing.  Repeated rows count as one document and get equal
results; null ids come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.tables import written
from ordermill.llm.textblocks import SpanHash, TextBlock, list_array, mix, text_blocks

LENGTH = 100
ANCHOR = 32
#: Places at which a string's anchor may begin.
PLACES = LENGTH - ANCHOR + 1
#: A string holds so many bytes at least before or after its anchor.
HALF = (LENGTH - ANCHOR) // 2

SURROUNDINGS = """offset bigint, left bigint, right bigint, anchor bigint, doc_id bigint, text_key bigint,
    start bigint, end bigint, bytes binary"""
STRINGS = "hash bigint, other bigint, doc_id bigint, text_key bigint, start bigint, end bigint"
#: Surroundings whose strings are compared at once in a task.
STRINGS_BYTES = 4 << 20
#: An anchor with more different surroundings than these is shared out over tasks.
TOGETHER = 1000


def _sliding(x: np.ndarray, best: np.ufunc) -> np.ndarray:
    """The best of each ``PLACES`` neighbours, beginning at every place that has so many."""
    width = 1
    while 2 * width <= PLACES:
        x, width = best(x[:-width], x[width:]), 2 * width
    rest = PLACES - width
    return best(x[: len(x) - rest], x[rest:]) if rest else x


def anchors(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs, the anchor's hash of each string (0 where none fits), and where anchors begin."""
    n = len(block.data)
    if n < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
    at = np.arange(n - ANCHOR + 1)
    runs = SpanHash(block.data)(at, at + ANCHOR) | np.uint64(1)
    least = _sliding(runs, np.minimum)
    text_ends = np.repeat(block.offsets[1:], np.diff(block.offsets))
    least[np.arange(len(least)) + LENGTH > text_ends[: len(least)]] = 0
    edge = np.zeros(PLACES - 1, np.uint64)
    chosen = _sliding(np.concatenate([edge, least, edge]), np.maximum)
    return runs, least, np.flatnonzero(runs == chosen)


def _anchor_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            runs, _, at = anchors(block)
            cuts = np.searchsorted(at, block.offsets)
            lists = [runs[at[a:b]].view(np.int64) for a, b in zip(cuts[:-1], cuts[1:])]
            own = batch.slice(block.first_row, len(block))
            yield pa.RecordBatch.from_arrays([own["doc_id"], own["text_key"], list_array(lists, pa.int64())], ["doc_id", "text_key", "anchors"])


def _digest(data: np.ndarray) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def _surroundings(batches: Iterator[pa.RecordBatch], content: Callable[[np.ndarray], bytes]) -> Iterator[pa.RecordBatch]:
    """Where the strings stand that have a repeated anchor, one row per anchor, and ``content`` of their bytes."""
    for batch in batches:
        for block in text_blocks(batch["text"]):
            runs, least, at = anchors(block)
            text = np.searchsorted(block.offsets, at, "right") - 1
            repeated = [np.isin(runs[at[text == i]].view(np.int64), batch["repeated"][block.first_row + i].values.to_numpy()) for i in np.unique(text)]
            at, text = (x[np.concatenate(repeated)] for x in (at, text)) if repeated else (at, text)
            if not len(at):
                continue
            strings = np.concatenate([least, np.zeros(PLACES, np.uint64)])
            places = at[:, None] - np.arange(PLACES)[::-1]
            own = (places >= 0) & (strings[places] == runs[at][:, None])
            first = places[np.arange(len(at)), own.argmax(axis=1)]
            last = places[np.arange(len(at)), PLACES - 1 - own[:, ::-1].argmax(axis=1)]
            starts = batch["starts"]
            if pc.any(starts.is_valid()).as_py():
                asked = [np.isin((first - block.offsets[text])[text == i], starts[block.first_row + i].values.to_numpy()) for i in np.unique(text)]
                at, text, first, last = (x[np.concatenate(asked)] for x in (at, text, first, last))
            rows = pa.array(block.first_row + text)
            spans, end = SpanHash(block.data), last + LENGTH
            # An odd hash is that of a left half, an even one that of a right half.
            left = spans(np.maximum(at - HALF, 0), at + ANCHOR) | np.uint64(1)
            right = spans(at, np.minimum(at + ANCHOR + HALF, len(block.data))) & ~np.uint64(1)
            yield pa.RecordBatch.from_pydict({
                "offset": pa.array(at - first),
                "left": pa.array(left.view(np.int64), mask=first > at - HALF),
                "right": pa.array(right.view(np.int64), mask=end < at + ANCHOR + HALF),
                "anchor": pa.array(runs[at].view(np.int64)),
                "doc_id": batch["doc_id"].take(rows),
                "text_key": batch["text_key"].take(rows),
                "start": pa.array(first - block.offsets[text]),
                "end": pa.array(end - block.offsets[text]),
                "bytes": pa.array([content(block.data[a : b + LENGTH]) for a, b in zip(first, last)], pa.binary()),
            })


def _gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows, which come in the order of their anchors, in batches of about ``size`` bytes.

    Rows with one anchor stay together, unless the anchor is shared out.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            rows = pa.concat_batches(held)
            anchor = rows["anchor"].to_numpy()
            whole = len(rows) if rows["is_shared"][-1].as_py() else int(np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]))[-1])
            if whole:
                yield rows.slice(0, whole)
            held = [rows.slice(whole)] if whole < len(rows) else []
    if held:
        yield pa.concat_batches(held)


def _text_numbers(batch: pa.RecordBatch) -> np.ndarray:
    """Numbers for the texts that the rows of a batch come from, in the order of the corpus."""
    ids, keys = pc.fill_null(batch["doc_id"], np.iinfo(np.int64).min).to_numpy(), batch["text_key"].to_numpy()
    order = np.lexsort((keys, ids))
    number = np.zeros(len(order), np.int64)
    number[order[1:]] = np.cumsum((np.diff(ids[order]) != 0) | (np.diff(keys[order]) != 0))
    return number


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated strings in the bytes of surroundings, one row without a second hash for each run of neighbours.

    Where an anchor is shared out, other tasks may hold earlier places.  Then every string becomes a row too, with
    128 bits of hash and its earliest place among the rows at hand: once per ``STRINGS_BYTES``, however frequent it is.
    """
    for batch in _gathered(batches, STRINGS_BYTES):
        for block in text_blocks(batch["bytes"], batch.nbytes):
            sizes = np.diff(block.offsets) - LENGTH + 1
            row = np.repeat(np.arange(len(sizes)), sizes)
            step = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            at = block.offsets[row] + step
            hashes, others = (SpanHash(data)(at, at + LENGTH) for data in (block.data, ~block.data))
            start = batch["start"].to_numpy()[block.first_row + row] + step
            place = (_text_numbers(batch)[block.first_row + row] << 32) + start
            order = np.argsort(hashes)
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(others[order]) != 0)
            groups = np.flatnonzero(new)
            later = np.empty(len(order), bool)
            later[order] = place[order] != np.minimum.reduceat(place[order], groups)[np.cumsum(new) - 1]
            begins = later & ~np.append(False, later[:-1] & (row[1:] == row[:-1]))
            ends = later & ~np.append(later[1:] & (row[1:] == row[:-1]), False)
            asked = ~later & batch["is_shared"].to_numpy(zero_copy_only=False)[block.first_row + row]
            # A run needs no partner; any evenly spread number sends it on.
            spread = mix(hashes[begins] + mix(place[begins].view(np.uint64)))
            rows = pa.array(block.first_row + np.concatenate([row[asked], row[begins]]))
            yield pa.RecordBatch.from_pydict({
                "hash": pa.array(np.concatenate([hashes[asked], spread]).view(np.int64)),
                "other": pa.array(np.concatenate([others[asked], spread]).view(np.int64), mask=np.repeat([False, True], [np.count_nonzero(asked), len(spread)])),
                "doc_id": batch["doc_id"].take(rows), "text_key": batch["text_key"].take(rows),
                "start": pa.array(np.concatenate([start[asked], start[begins]])),
                "end": pa.array(np.concatenate([start[asked], start[ends]]) + LENGTH),
            })


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            kept, removed, spans = [], [], []
            for i in range(len(block)):
                text = block.data[block.offsets[i] : block.offsets[i + 1]]
                change = np.zeros(len(text) + 1, np.int64)
                if batch["is_copy"][block.first_row + i].as_py() and len(text) >= LENGTH:
                    change[0] = 1
                elif (gone := batch["gone"][block.first_row + i]).is_valid:
                    np.add.at(change, gone.values.field("start").to_numpy(), 1)
                    np.add.at(change, gone.values.field("end").to_numpy(), -1)
                out = np.cumsum(change)[:-1] > 0
                kept.append(text[~out].tobytes())
                removed.append(int(out.sum()))
                spans.append(int(np.count_nonzero(np.diff(out.astype(np.int8), prepend=0) == 1)))
            own = batch.slice(block.first_row, len(block))
            yield pa.RecordBatch.from_pydict({
                "doc_id": own["doc_id"], "n_bytes": pa.array(np.diff(block.offsets)), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary()),
            })


def _same_document() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_key"))


def _near_anchors(docs: DataFrame, places: DataFrame, content: Callable[[np.ndarray], bytes]) -> DataFrame:
    """The surroundings of the anchors at ``places``, only those with the given starts if ``places`` has any."""
    starts = F.collect_set("start") if "start" in places.columns else F.lit(None).cast("array<bigint>")
    asked = places.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_key")).agg(F.collect_set("anchor").alias("repeated"), starts.alias("starts"))
    rows = docs.join(asked.hint("shuffle_hash"), _same_document()).drop("of_doc", "of_key")
    return rows.mapInArrow(partial(_surroundings, content=content), SURROUNDINGS)


def _with_several(rows: DataFrame) -> DataFrame:
    """The rows whose anchor has another row."""
    return rows.join(rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "anchor")


def _with_shared_half(kinds: DataFrame) -> DataFrame:
    """The surroundings that have the anchor and ``HALF`` bytes on one side of it in common with others."""
    halves = kinds.select("anchor", "offset", "earliest", F.explode(F.array("left", "right")).alias("half")).where("half is not null")
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return halves.join(shared, "half").select("anchor", "earliest").distinct()


def _by_anchor(near: DataFrame, compared: DataFrame) -> DataFrame:
    """Surroundings in the order of their anchors, those of an anchor in one task unless it ``is_shared``."""
    frequent = compared.groupBy(F.col("anchor").alias("of_anchor")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TOGETHER).select("of_anchor")
    rows = near.join(F.broadcast(frequent), F.col("anchor") == F.col("of_anchor"), "left").withColumn("is_shared", F.col("of_anchor").isNotNull())
    part = F.when(F.col("is_shared"), F.xxhash64("doc_id", "text_key", "start"))
    return rows.select("anchor", "is_shared", "doc_id", "text_key", "start", "bytes").repartition("anchor", part).sortWithinPartitions("anchor")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document: its length, the bytes and spans removed, and the bytes ``kept``."""
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    firsts = docs.groupBy(F.col("text_key").alias("of_key")).agg(F.min(F.struct("doc_id")).alias("first")).select("of_key", F.col("first.doc_id").alias("of_doc"))
    lists = docs.mapInArrow(_anchor_lists, "doc_id bigint, text_key bigint, anchors array<bigint>").join(firsts, _same_document()).dropDuplicates(["doc_id", "text_key"])
    places = written(lists.select("doc_id", "text_key", F.explode("anchors").alias("anchor")), "anchors")
    near = written(_near_anchors(docs, _with_several(places), _digest), "surroundings")
    place = F.struct("doc_id", "text_key", "start")
    kinds = written(near.groupBy("anchor", "offset", "bytes", "left", "right").agg(F.min(place).alias("earliest")), "kinds")
    copied = near.join(kinds.select("anchor", "offset", "bytes", "earliest"), ["anchor", "offset", "bytes"]).where(~place.eqNullSafe(F.col("earliest")))
    copied = written(copied.select("doc_id", "text_key", "start", "end"), "copied")
    compared = written(_with_shared_half(kinds).select("anchor", "earliest.*"), "compared")
    strings = _by_anchor(_near_anchors(docs, compared, np.ndarray.tobytes), compared).mapInArrow(_strings, STRINGS)
    earliest = F.min(place).over(Window.partitionBy("hash", "other"))
    repeated = strings.withColumn("earliest", earliest).where(F.col("other").isNull() | ~place.eqNullSafe(F.col("earliest")))
    spans = repeated.select("doc_id", "text_key", "start", "end").union(copied)
    gone = written(spans.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_key")).agg(F.collect_list(F.struct("start", "end")).alias("gone")), "repeats")
    # Which texts are copies is found without moving the texts themselves.
    copies = docs.select("doc_id", "text_key").join(firsts.withColumnRenamed("of_doc", "first_id"), F.col("text_key") == F.col("of_key"))
    copies = copies.where(~F.col("doc_id").eqNullSafe(F.col("first_id"))).select(F.col("doc_id").alias("of_doc"), "of_key").distinct()
    changes = gone.withColumn("is_copy", F.lit(False)).unionByName(copies.withColumn("is_copy", F.lit(True)), allowMissingColumns=True)
    rows = docs.join(changes, _same_document(), "left").select("doc_id", "text", "gone", F.coalesce("is_copy", F.lit(False)).alias("is_copy"))
    return rows.mapInArrow(_cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
