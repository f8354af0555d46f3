"""Pack tokenised documents into training sequences of one length, with next to no padding.

A document as long as a sequence or longer fills sequences of its own.  The rest of it, and every
shorter document, is a piece to be combined with others.  Pieces are spread evenly over as many
windows as they need by multiway differencing: each piece starts as a partition of its own, which
fills one window and leaves the others empty.  The two most uneven partitions are merged again and
again, the full windows of one with the empty ones of the other.  If a window gets more than it
holds, the pieces are spread over more windows.  The gaps that remain are filled from the emptiest
windows, whose pieces are cut for it.

Each task packs its own documents, some dozen windows at a time, and carries what is left over to
the next ones.  At the end of a task the rest goes to sequences whose lengths are powers of two,
which need no padding either.  The same input files and settings give the same sequences.

A null text is an empty one and leads to the end token alone.  Repeated rows are packed like any
others, extra columns are ignored, and an empty table gives no rows.  A document is tokenised whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.byte_bpe import PATTERN, MergeReplay

#: Pieces are combined when they fill this many windows, or are this many.
WINDOWS, PIECES = 32, 1024
#: Characters of a text that is encoded by merge replay.
LONG_TEXT = 200_000
_OUTPUT_BYTES = 4 << 20


class Piece(NamedTuple):
    """Tokens of a document from position ``start`` on."""

    doc_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:n]), self._replace(start=self.start + n, ids=self.ids[n:])


def balanced(sizes: np.ndarray, windows: int) -> np.ndarray:
    """A window for each size, so that the windows' sums are nearly equal."""
    merged_into = np.arange(len(sizes))
    partitions = []
    for i, size in enumerate(sizes.tolist()):
        sums, members = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], members[0] = size, i
        partitions.append((-size if windows > 1 else 0, i, sums, members))
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, i, sums, members = heapq.heappop(partitions)
        _, _, others, other_members = partitions[0]
        # Sums are sorted downwards: the fullest windows meet the emptiest.
        sums, others, other_members = sums + others[::-1], others[::-1], other_members[::-1]
        both = (members >= 0) & (other_members >= 0)
        merged_into[other_members[both]] = members[both]
        order = np.argsort(-sums, kind="stable")
        sums, members = sums[order], np.where(members >= 0, members, other_members)[order]
        sums -= sums[-1]
        heapq.heapreplace(partitions, (-int(sums[0]), i, sums, members))
    while (merged_into != (root := merged_into[merged_into])).any():
        merged_into = root
    return np.unique(merged_into, return_inverse=True)[1]


def spread(pieces: list[Piece], length: int) -> list[list[Piece]]:
    """Pieces in nearly equal windows, none of them longer than ``length``."""
    sizes = np.array([len(piece.ids) for piece in pieces])
    total = int(sizes.sum())
    count = -(-total // length)
    while True:
        window = balanced(sizes, count)
        fullest = int(np.bincount(window, sizes).max())
        if fullest <= length:
            break
        # With as uneven windows as now, this many would do.
        room = length - (fullest - total / count)
        count = min(max(count + 1, int(total / room) if room > 0 else 0), len(pieces))
    windows: list[list[Piece]] = [[] for _ in range(window.max() + 1)]
    for piece, i in zip(pieces, window.tolist()):
        windows[i].append(piece)
    return windows


def _size(pieces: Iterable[Piece]) -> int:
    return sum(len(piece.ids) for piece in pieces)


def _moved(source: list[Piece], n: int) -> Iterator[Piece]:
    """Take ``n`` tokens, or all there are, from the end of a list of pieces."""
    while n and source:
        piece = source.pop()
        if len(piece.ids) > n:
            piece, rest = piece.cut(n)
            source.append(rest)
        n -= len(piece.ids)
        yield piece


def fill(windows: list[list[Piece]], length: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows, and the pieces left over, which are less than one."""
    windows = sorted(windows, key=_size, reverse=True)
    full: list[list[Piece]] = []
    spare: list[Piece] = []
    while windows or _size(spare) >= length:
        window = windows.pop(0) if windows else []
        while (gap := length - _size(window)) and (spare or windows):
            spare = spare or windows.pop()
            window += _moved(spare, gap)
        if gap:
            return full, window
        full.append(window)
    return full, spare


def sequences(documents: Iterable[tuple[int, np.ndarray]], length: int) -> Iterator[list[Piece]]:
    """The token ids of documents as sequences of pieces."""
    waiting: list[Piece] = []
    size = 0
    for doc_id, ids in documents:
        piece = Piece(doc_id, len(ids), 0, ids)
        while len(piece.ids) >= length:
            whole, piece = piece.cut(length)
            yield [whole]
        if len(piece.ids):
            waiting.append(piece)
            size += len(piece.ids)
        if size >= WINDOWS * length or (size >= 2 * length and len(waiting) >= PIECES):
            full, waiting = fill(spread(waiting, length), length)
            yield from full
            size = _size(waiting)
    if size >= length:
        full, waiting = fill(spread(waiting, length), length)
        yield from full
    while size := _size(waiting):
        yield [*_moved(waiting, 1 << size.bit_length() - 1)]


class _Encoder:
    """Token ids of texts, without special tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._fast = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _any_length(self) -> MergeReplay:
        return MergeReplay(self._ranks)

    def __call__(self, text: str) -> np.ndarray:
        # The library's split pattern overflows its stack on runs of a million blanks.
        if len(text) > LONG_TEXT:
            return np.frombuffer(self._any_length.encode([text])[0], "<u4")
        return self._fast.encode_to_numpy(text)


def _tokenised(batches: Iterator[pa.RecordBatch], encode: _Encoder, end: int) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            yield doc_id, np.append(encode(text.as_py() or ""), end).astype("<u4")


def pack(docs: DataFrame, ranks: dict[bytes, int], length: int = 2048, end_token: int = 1) -> DataFrame:
    """One row per piece of a document (``doc_id``, a whole number, and ``text``).

    ``ranks`` is the vocabulary of a byte-level BPE tokenizer.  Names of special tokens in a text are
    ordinary text, and ``end_token`` ends each document.  ``ids`` holds the piece's token ids as
    little-endian 32-bit integers; they start at place ``start`` of the document's ``doc_tokens`` ids
    and at ``offset`` of sequence ``sequence_id``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        first = TaskContext.get().partitionId() << 33
        for number, sequence in enumerate(sequences(_tokenised(batches, _Encoder(shared.value), end_token), length), first):
            offset = 0
            for piece in sequence:
                ids = piece.ids
                rows.append((piece.doc_id, piece.start, len(ids), ids.tobytes(), piece.doc_tokens, number, offset))
                offset += len(ids)
            size += 4 * offset
            if size > _OUTPUT_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
