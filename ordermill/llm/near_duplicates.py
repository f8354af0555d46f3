"""Near-duplicate documents by bottom-k sketches from one hash function.

A document's set holds its distinct five-word shingles (the whole word sequence if it has fewer
words), A to Z in lower case.  Two documents are linked if their sets have a Jaccard similarity of
0.75 or more.  Groups of linked documents are found in these steps:

1. Documents with equal sets form one class.  A class keeps a sketch: the ``SKETCH`` smallest
   hashes of its set.
2. Inverted lists: a class enters the lists of its rarest retained values only.  Two linked classes
   share so much of their sketches that they meet in one of them; a passage that many otherwise
   different documents hold is among the frequent values and makes no list.
3. In each list every member is paired with two leaders: the class whose retained values are the most
   common, and one by hash.  So a group of n copies gives a few times n pairs.  The overlap of the two
   sketches estimates the similarity; the most similar leader is verified on the full sets.
4. Pairs with enough overlap join classes into clusters.  Members of a cluster that are still in
   different components are compared on full sets, in tiles of bounded size.
5. Members of a list that are in different clusters and components are paired with each other,
   filtered by their sketches and verified.

Step 2 misses a linked pair with a probability below 1 in 100,000 where sets are larger than a
sketch, and never where both are smaller.  Sets are identified by 64-bit digests.

Texts that are null or have no word are linked with nothing.  Rows without a doc_id take part; their
component is the smallest doc_id in reach, null if there is none.  Repeated rows fall in one class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.components import connected_components
from ordermill.llm.tables import packed, unpacked, written
from ordermill.llm.textblocks import LOWER, TextBlock, list_array, text_blocks, window_hashes

WORDS = 5
SKETCH = 48
#: Retained values that linked sets larger than a sketch have in common (of 36 expected at 0.75).
SHARED = 22
#: The same for smaller sets, as a share of the set.
SHARED_OF_SMALL = 0.65
#: Classes on each side of a tile in which full sets are compared, and shingles handled at once there.
TILE = 512
COLUMNS = 4096


def shingle_sets(block: TextBlock) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text."""
    words, at = block.word_hashes(LOWER), block.word_offsets
    windows = window_hashes(words, WORDS)
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= WORDS:
            yield np.unique(windows[a : b - WORDS + 1])
        else:
            yield window_hashes(words[a:b], b - a) if b > a else windows[:0]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            sets = list(shingle_sets(block))
            own = batch.slice(block.first_row, len(block))
            digests = [int.from_bytes(hashlib.md5(s.data).digest()[:8], "little", signed=True) for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": own["doc_id"],
                "text_key": own["text_key"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array(digests, pa.int64()),
                "sketch": list_array([s[:SKETCH].view(np.int64) for s in sets], pa.int64()),
            })


def _shared_at_least(n: Column) -> Column:
    """Retained values that a class of ``n`` shingles shares with any class it is linked with."""
    return F.when(n > SKETCH, F.lit(SHARED)).otherwise(F.ceil(SHARED_OF_SMALL * n).cast("int"))


def _sizes_allow(a: Column, b: Column) -> Column:
    return (4 * a >= 3 * b) & (4 * b >= 3 * a)


def inverted_lists(classes: DataFrame) -> DataFrame:
    """``value``, ``set_id``, ``n_shingles``: each class under its rarest retained values.

    ``centrality`` tells how often other classes hold the class's retained values.  Of a text and its
    edited copies, the text itself has the highest.
    """
    values = classes.select("set_id", "n_shingles", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    retained = F.least(F.col("n_shingles"), F.lit(SKETCH))
    # Values that no other class has come first in the order and make no list.
    listed = retained - _shared_at_least(F.col("n_shingles")) + 1 - (retained - F.size("common"))
    return (
        values.join(shared, "value")
        .groupBy("set_id", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("common"))
        .withColumn("centrality", F.aggregate("common", F.lit(0).cast("bigint"), lambda total, x: total + x["n"]))
        .select("set_id", "n_shingles", "centrality", F.explode(F.slice("common", F.lit(1), F.greatest(listed, F.lit(0)).cast("int"))).alias("at"))
        .select(F.col("at.value").alias("value"), "set_id", "n_shingles", "centrality")
    )


def _similar(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs whose sketches overlap enough, with that overlap."""
    of = {x: classes.select(F.col("set_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab"}
    overlap = F.size(F.array_intersect("sketch_a", "sketch_b"))
    return (
        pairs.join(of["a"], "a").join(of["b"], "b")
        .select("a", "b", overlap.alias("overlap"), F.least(_shared_at_least(F.col("n_a")), _shared_at_least(F.col("n_b"))).alias("least"))
        .where("overlap >= least").drop("least")
    )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            sets = list_array([s.view(np.int64) for s in shingle_sets(block)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["set_id"].slice(block.first_row, len(block)), sets], ["set_id", "shingles"])


def _sets_of(asked: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The full sets of the classes ``asked`` for, from the text of one document each."""
    samples = classes.join(asked, "set_id").select("set_id", F.col("sample.doc_id").alias("of_doc"), F.col("sample.text_key").alias("of_key"))
    sets = (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
        .join(samples.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_key")))
        .select("set_id", "text")
        .mapInArrow(_full_sets, "set_id bigint, shingles array<bigint>")
        .dropDuplicates(["set_id"])
    )
    return written(sets, "shingle-sets")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets have the similarity asked for."""
    common = F.size(F.array_intersect("in_a", "in_b"))
    return (
        pairs.select("a", "b")
        .join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("in_a")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("in_b")), "b")
        .select("a", "b", common.alias("common"), (F.size("in_a") + F.size("in_b")).alias("sizes"))
        .where("100 * common >= 75 * (sizes - common)")
        .select("a", "b")
    )


def _tile_links(table: pa.Table) -> pa.Table:
    """Links between the open and the other classes of a tile, one per class and component."""
    sets = table["shingles"].combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    rows, values = np.repeat(np.arange(len(sizes)), sizes), sets.flatten().to_numpy()
    _, columns, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    rows, columns = rows[shared], np.unique(columns[shared], return_inverse=True)[1]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    ids, component = table["set_id"].to_numpy(), table["component"].to_numpy()
    is_open = table["is_open"].to_numpy()
    left, right = np.flatnonzero(is_open), np.flatnonzero(~is_open)
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(columns.max(initial=-1)) + 1, COLUMNS):
        part = slice(*np.searchsorted(columns, [first, first + COLUMNS]))
        held = np.zeros((len(ids), COLUMNS), np.float32)
        held[rows[part], columns[part] - first] = 1
        common += held[left] @ held[right].T
    linked = 100 * common >= 75 * (sizes[left][:, None] + sizes[right] - common)
    linked &= component[left][:, None] != component[right]
    a, b = np.nonzero(linked)
    _, first = np.unique(np.stack([a, component[right][b]]), axis=1, return_index=True)
    return pa.table({"a": ids[left][a[first]], "b": ids[right][b[first]]})


def _links_in_clusters(clusters: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between classes of one cluster that are in different components so far.

    All outside the cluster's largest component are open and meet the whole cluster in tiles of
    bounded size; only links leave a tile.
    """
    largest = clusters.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    placed = clusters.join(largest, "cluster").withColumn("is_open", F.col("component") != F.col("main"))
    tiles = placed.groupBy("cluster").agg(
        F.ceil(F.count_if("is_open") / TILE).cast("int").alias("n_open"), F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("n_all")
    ).where("n_open > 0")
    rows = placed.join(tiles, "cluster")
    own = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    open_rows = rows.where("is_open").select("cluster", own("n_open").alias("i"), each("n_all").alias("j"), "set_id", "component", "is_open")
    all_rows = rows.select("cluster", each("n_open").alias("i"), own("n_all").alias("j"), "set_id", "component", F.lit(False).alias("is_open"))
    return open_rows.union(all_rows).join(sets, "set_id").groupBy("cluster", "i", "j").applyInArrow(_tile_links, "a bigint, b bigint")


def _leader_pairs(lists: DataFrame) -> DataFrame:
    first = [F.max(F.struct(order.alias("order"), "set_id", "n_shingles")) for order in (F.col("centrality"), F.xxhash64("set_id"))]
    leaders = lists.groupBy("value").agg(F.array(*first).alias("leaders")).select("value", F.explode("leaders").alias("leader"))
    return (
        lists.join(leaders, "value")
        .where((F.col("set_id") != F.col("leader.set_id")) & _sizes_allow(F.col("n_shingles"), F.col("leader.n_shingles")))
        .select(F.col("set_id").alias("a"), F.col("leader.set_id").alias("b"))
        .distinct()
    )


def _pairs_across_clusters(lists: DataFrame, clusters: DataFrame) -> DataFrame:
    """Pairs from one list that are in different clusters and components so far."""
    placed = lists.join(clusters, "set_id", "left").select(
        "value", "set_id", "n_shingles", F.coalesce("cluster", "set_id").alias("cluster"), F.coalesce("component", "set_id").alias("component")
    )
    split = placed.groupBy("value").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min("cluster").alias("first"), F.max("cluster").alias("last")
    ).where("low < high and first < last")
    placed = written(placed.join(split, "value", "left_semi"), "open-lists")
    other = placed.select("value", F.col("set_id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("component").alias("other"), F.col("cluster").alias("beside"))
    return (
        placed.join(other, "value")
        .where((F.col("component") < F.col("other")) & (F.col("cluster") != F.col("beside")) & _sizes_allow(F.col("n_shingles"), F.col("n_b")))
        .select(F.col("set_id").alias("a"), "b")
        .distinct()
    )


def _links_across_clusters(lists: DataFrame, clusters: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between classes of one list that candidate pairs have not brought together."""
    pairs = written(_similar(_pairs_across_clusters(lists, clusters), classes), "pairs")
    return pairs.select("a", "b") if pairs.isEmpty() else _verified(pairs, _sets_of(_ends(pairs), classes, docs))


def _clusters(candidates: DataFrame, linked: DataFrame) -> DataFrame:
    """``set_id``, the ``cluster`` that candidate pairs join it to, and its ``component`` by links so far."""
    rows = candidates.withColumnsRenamed({"node": "set_id", "component": "cluster"})
    return rows.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: its set size, its component and whether it is the one to keep."""
    sketches = written(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
            _sketch, "doc_id bigint, text_key bigint, n_shingles bigint, set_id bigint, sketch array<bigint>"
        ),
        "sketches",
    )
    classes = written(
        sketches.where("n_shingles > 0").groupBy("set_id").agg(
            F.min(F.struct("doc_id", "text_key")).alias("sample"), F.min("doc_id").alias("first_id"),
            F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"),
        ),
        "classes",
    )
    lists = written(inverted_lists(classes), "inverted-lists")
    candidates = written(_similar(_leader_pairs(lists), classes), "pairs")
    sets = _sets_of(_ends(candidates), classes, docs)
    best = candidates.groupBy("a").agg(F.max_by("b", F.struct("overlap", "b")).alias("b"))
    links = written(_verified(best, sets), "links")
    joined, linked = connected_components(candidates), connected_components(links)
    for more in (
        lambda: _links_in_clusters(_clusters(joined, linked), sets),
        lambda: _links_across_clusters(lists, _clusters(joined, linked), classes, docs),
    ):
        found = written(more(), "links")
        if not found.isEmpty():
            links = links.union(found)
            linked = connected_components(links)
    placed = classes.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "first_id", F.coalesce("component", "set_id").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(smallest, "component").select("set_id", "component_id", F.lit(True).alias("grouped"))
    component_id = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
        .join(groups, "set_id", "left")
        .select("doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept"), "text_key")
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id.

    Of repeated rows one stays.  Texts without words all stay, as they are linked with nothing.
    """
    kept = near_duplicate_groups(docs).where("kept").groupBy("doc_id", "text_key").agg(F.max("n_shingles").alias("n_shingles"))
    kept = kept.select(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_key"), "n_shingles")
    rows = packed(docs).withColumns({"doc_id": F.col("row.doc_id"), "text_key": F.xxhash64("row.text")})
    joined = rows.join(kept.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_key")))
    with_words = joined.where("n_shingles > 0").dropDuplicates(["doc_id", "text_key"])
    return unpacked(with_words, docs).union(unpacked(joined.where("n_shingles = 0"), docs))
