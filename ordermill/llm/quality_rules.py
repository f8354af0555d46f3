"""Quality rules with cross-document line frequency.

Lines are normalised (letters in lower case, every digit as 0, nothing else) and hashed.  A line
is boilerplate and is removed if it stands in three texts of one source at least and in more than ``max_share``
of the source's different texts, where a text and its near copies count once: copied prose is no boilerplate.  A document that keeps less
than ``min_left`` of its words is depleted and is rejected.  A document also fails on its own if it
has fewer than 50 words or if more than half of its words stand in repeated three-word windows.

Null and empty texts have no words and fail.  A null source is a source of its own.  Repeated rows
get equal verdicts.  Extra columns are ignored, and a stage returns them unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.near_duplicates import near_duplicate_groups
from ordermill.llm.tables import packed, unpacked, with_text, written
from ordermill.llm.textblocks import IS_SPACE, SpanHash, TextBlock, list_array, text_blocks, window_hashes

#: Share of a source's texts that a line may stand in.
MAX_SHARE = 0.05
#: Fewer texts than these don't make a line boilerplate, however small the source.
LEAST_DOCUMENTS = 3
MIN_LEFT = 0.3
MIN_WORDS = 50
#: Shares a frequent line's rows out, however many documents hold it.
SALTS = 64

#: What a byte of a line becomes before hashing; 0 drops it.
_NORMAL = np.zeros(256, np.uint8)
_NORMAL[128:] = range(128, 256)
_NORMAL[97:123] = _NORMAL[65:91] = range(97, 123)
_NORMAL[48:58] = 48

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True

PROFILE = """doc_id bigint, source string, text_key bigint, n_words bigint, word_chars bigint,
    n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, lines array<struct<line: bigint, words: int>>"""


def _line_bounds(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the lines that hold a word, and the number of words of each."""
    is_break = np.append(block.data == 10, False)
    starts = np.union1d(block.offsets[:-1], np.flatnonzero(is_break) + 1)
    ends = np.append(starts[1:], len(block.data))
    ends = ends - ((ends > starts) & is_break[ends - 1])
    words = np.searchsorted(block.word_starts, ends) - np.searchsorted(block.word_starts, starts)
    return starts[words > 0], ends[words > 0], words[words > 0]


def normal_line_hashes(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of normalised lines, 0 for a line in which nothing is left."""
    normal = _NORMAL[block.data]
    kept = np.zeros(len(normal) + 1, np.int64)
    np.cumsum(normal > 0, out=kept[1:])
    starts, ends = kept[starts], kept[ends]
    return np.where(ends > starts, SpanHash(normal[normal > 0])(starts, ends), 0).view(np.int64)


def _repeated(windows: np.ndarray) -> int:
    """Words covered by three-word windows that occur twice or more."""
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    covered = np.zeros(len(windows) + 2, bool)
    at = np.flatnonzero(np.isin(windows, again))
    for i in range(3):
        covered[at + i] = True
    return int(covered.sum())


def _profile_block(block: TextBlock) -> tuple[dict[str, np.ndarray], list[np.ndarray], list[np.ndarray]]:
    words, at = block.word_hashes(), block.word_offsets
    windows = window_hashes(words, 3)
    starts, ends, line_words = _line_bounds(block)
    exact, normal = SpanHash(block.data)(starts, ends), normal_line_hashes(block, starts, ends)
    lines_at = np.searchsorted(starts, block.offsets)
    cuts = list(zip(lines_at[:-1], lines_at[1:]))
    return (
        {
            "n_words": np.diff(at),
            "word_chars": block.count(~IS_SPACE[block.data] & (block.data & 0xC0 != 0x80)),
            "n_symbols": block.count(_IS_SYMBOL[block.data]),
            "n_dup_lines": np.array([b - a - len(np.unique(exact[a:b])) for a, b in cuts]),
            "n_repeat_words": np.array([_repeated(windows[a : max(a, b - 2)]) for a, b in zip(at[:-1], at[1:])]),
        },
        [normal[a:b] for a, b in cuts],
        [line_words[a:b] for a, b in cuts],
    )


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            counts, lines, words = _profile_block(block)
            own = batch.slice(block.first_row, len(block))
            line, words = list_array(lines, pa.int64()), list_array(words, pa.int32())
            pairs = pa.StructArray.from_arrays([line.values, words.values], ["line", "words"])
            yield pa.RecordBatch.from_pydict(
                {c: own[c] for c in ("doc_id", "source", "text_key")}
                | {c: pa.array(v, pa.int64()) for c, v in counts.items()}
                | {"lines": pa.ListArray.from_arrays(line.offsets, pairs)}
            )


def profile(docs: DataFrame) -> DataFrame:
    """Counts and hashed lines of every whole text, one row per document."""
    return docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), "text").mapInArrow(_profile, PROFILE)


def copy_groups(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """``text_key`` and ``copies``, the group of near copies it belongs to, of each different text ``asked`` for."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    texts = texts.join(asked.select(F.col("text_key").alias("doc_id")).distinct(), "doc_id", "left_semi")
    return near_duplicate_groups(texts).select(F.col("doc_id").alias("text_key"), F.col("component_id").alias("copies")).distinct()


def _above(counts: DataFrame, totals: DataFrame, max_share: float) -> DataFrame:
    """Lines of a source that stand in more than ``max_share`` of its ``n_texts``."""
    return (
        counts.where(F.col("n_documents") >= LEAST_DOCUMENTS)
        .join(totals, F.col("source").eqNullSafe(F.col("of_source")))
        .where(F.col("n_documents") > max_share * F.col("n_texts"))
        .select("source", "line", "n_documents")
    )


def _holding(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``lines`` (source, text_key, line) whose line is chosen for their source."""
    chosen = chosen.select(
        F.col("source").alias("of_source"), F.col("line").alias("of_line"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("of_salt")
    )
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("line") == F.col("of_line"))
    return lines.join(chosen, same & (F.pmod("text_key", F.lit(SALTS)) == F.col("of_salt"))).select(lines.columns)


def boilerplate(profiles: DataFrame, docs: DataFrame, max_share: float = MAX_SHARE) -> DataFrame:
    """For each different text of a source with frequent lines: those lines and the words they hold.

    Lines are first counted over all different texts.  Only the texts that hold a line above the limit
    are searched for near copies, and their lines are counted again with near copies as one.
    """
    texts = profiles.where("n_words > 0").dropDuplicates(["source", "text_key"])
    totals = texts.groupBy(F.col("source").alias("of_source")).agg(F.count(F.lit(1)).alias("n_texts"))
    lines = texts.select("source", "text_key", F.explode("lines").alias("at")).groupBy("source", "text_key", "at.line").agg(F.sum("at.words").alias("words"))
    often = _above(lines.groupBy("source", "line").agg(F.count(F.lit(1)).alias("n_documents")), totals, max_share)
    held = written(_holding(lines, often), "frequent-lines")
    groups = copy_groups(docs, held)
    counts = held.join(groups, "text_key").select("source", "line", "copies").distinct().groupBy("source", "line").agg(F.count(F.lit(1)).alias("n_documents"))
    return (
        _holding(held, _above(counts, totals, max_share))
        .groupBy("source", "text_key")
        .agg(F.collect_set("line").alias("frequent"), F.sum("words").alias("words_removed"))
        .withColumnsRenamed({"source": "of_source", "text_key": "of_key"})
    )


def _same_text(source: Column, text_key: Column) -> Column:
    return source.eqNullSafe(F.col("of_source")) & (text_key == F.col("of_key"))


def judge(docs: DataFrame, max_share: float = MAX_SHARE, min_left: float = MIN_LEFT) -> DataFrame:
    """Counts and verdict of every document."""
    profiles = written(profile(docs), "text-profiles")
    removed = F.coalesce("words_removed", F.lit(0))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    depleted = F.col("n_words") - removed < min_left * F.col("n_words")
    return profiles.join(boilerplate(profiles, docs, max_share), _same_text(F.col("source"), F.col("text_key")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~depleted).alias("kept"),
        removed.alias("n_words_removed"), "source", "text_key", "frequent",
    )


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            texts = []
            starts, ends, _ = _line_bounds(block)
            hashes, at = normal_line_hashes(block, starts, ends), np.searchsorted(starts, block.offsets)
            for i in range(len(block)):
                text = block.data[block.offsets[i] : block.offsets[i + 1]]
                frequent = batch["frequent"][block.first_row + i].as_py()
                if frequent:
                    gone = np.isin(hashes[at[i] : at[i + 1]], frequent)
                    kept = np.ones(len(text) + 1, bool)
                    for a, b in zip(starts[at[i] : at[i + 1]][gone], ends[at[i] : at[i + 1]][gone]):
                        kept[a - block.offsets[i] : b - block.offsets[i] + 1] = False
                    text = text[kept[:-1]]
                texts.append(text.tobytes())
            own = batch["row"].slice(block.first_row, len(block))
            yield pa.RecordBatch.from_arrays([own, pa.array(texts, pa.binary()).cast(pa.string())], ["row", "clean"])


def keep_good(docs: DataFrame, max_share: float = MAX_SHARE, min_left: float = MIN_LEFT) -> DataFrame:
    """The documents that pass, without their boilerplate lines and otherwise unchanged."""
    verdicts = (
        judge(docs, max_share, min_left)
        .select(F.col("source").alias("of_source"), F.col("text_key").alias("of_key"), "kept", "frequent")
        .dropDuplicates(["of_source", "of_key"])
        .where("kept")
    )
    rows = packed(docs)
    joined = rows.join(verdicts, _same_text(F.col("row.source"), F.xxhash64("row.text")))
    cleaned = joined.select("row", F.col("row.text").alias("text"), "frequent").mapInArrow(
        _without_lines, rows.select("row", F.lit("").alias("clean")).schema
    )
    return unpacked(cleaned.select(with_text(docs, "clean")), docs)
