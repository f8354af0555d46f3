"""Byte-level BPE encoding and decoding by replaying merges over a whole vocabulary of words.

Texts are cut into words by the tokenizer's split pattern.  The different words that a task has not
met before are encoded together: an index from the rank of a token pair to the positions where the
pair stands applies every merge in rank order and updates only the touched neighbours.  Words are
independent, so the result is that of encoding each word alone.

A null text is an empty one and has no tokens.  Extra columns are returned unchanged.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tables import packed
from ordermill.llm.textblocks import list_array, text_blocks

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words that a task remembers before it starts anew.
REMEMBERED = 400_000
#: Bytes of text encoded at once.
CHUNK_BYTES = 8 << 20
#: In place of a token that was merged into its neighbour.
_GONE = (1 << 20) - 1


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens and ranks of a .tiktoken file, by default the English one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _every_second(chained: np.ndarray) -> np.ndarray:
    """In each run of places that follow each other directly, the first, third and so on.

    ``chained`` tells for each place but the first whether it follows the one before it.
    """
    start = np.flatnonzero(np.r_[True, ~chained])
    size = len(chained) + 1
    return (np.arange(size) - np.repeat(start, np.diff(np.r_[start, size]))) % 2 == 0


class MergeReplay:
    """Encodes lists of words; the token ids of a word come as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._bytes = np.array([ranks[bytes([x])] for x in range(256)], np.int32)
        # The rank of each token under each pair of tokens that it can be cut into, in the order of pairs.
        pairs = {
            ranks[token[:i]] << 20 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self._pairs = np.array(sorted(pairs), np.int64)
        self._pair_ranks = np.array([pairs[pair] for pair in self._pairs.tolist()], np.int32)
        # Whether a token can form a pair of lower rank than its own, which then has to be merged first.
        self._opens_lower = np.zeros(_GONE + 1, bool)
        for part in (self._pairs >> 20, self._pairs & _GONE):
            self._opens_lower[part[self._pair_ranks < part]] = True
        self._known: dict[str, bytes] = {}
        self._split = regex.compile(PATTERN).findall

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair of tokens merges to, ``_GONE`` if there is none."""
        pairs = np.asarray(left, np.int64) << 20 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._pair_ranks[at], np.int32(_GONE))

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word after all merges."""
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.array([len(word) for word in words], np.int64)
        ends = np.cumsum(sizes)
        # Places and ids fit 32 bits, which halves the memory.
        # A word's neighbours end at its edges: both lead to the last place, which pairs with nothing.
        edge = len(data)
        ids = np.append(self._bytes[data], np.int32(_GONE))
        after, before = np.minimum(np.arange(1, edge + 2, dtype=np.int32), np.int32(edge)), np.arange(-1, edge, dtype=np.int32)
        after[ends - 1] = before[ends - sizes] = edge
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        rank_at = np.full(edge + 1, _GONE, np.int32)
        places: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        queue: list[int] = []

        def enter(at: np.ndarray) -> None:
            """Look pairs up anew and enter their places into the index."""
            found = self._ranks_of(ids[at], ids[after[at]])
            rank_at[at] = found
            at, found = at[found != _GONE], found[found != _GONE]
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(np.diff(found, prepend=-1)).tolist()
            for first, last, rank in zip(cuts, [*cuts[1:], len(at)], found[cuts].tolist()):
                if rank not in places:
                    heapq.heappush(queue, rank)
                places[rank].append(at[first:last])

        enter(np.arange(edge, dtype=np.int32))
        while queue:
            rank = heapq.heappop(queue)
            at = np.sort(np.concatenate(places.pop(rank)))
            # A place may have been entered twice, and an earlier merge may have taken one side of it.
            at = at[(rank_at[at] == rank) & (np.diff(at, prepend=-1) > 0)]
            now = self._independent(rank, at, ids, word, after, before)
            if now is not None:
                places[rank].append(at[~now])
                heapq.heappush(queue, rank)
                at = at[now]
            elif (chained := after[at[:-1]] == at[1:]).any():
                at = at[_every_second(chained)]
            gone = after[at]
            right = after[gone]
            ids[at], ids[gone], rank_at[gone] = rank, _GONE, _GONE
            after[at], before[right] = right, at
            left = before[at]
            enter(np.concatenate([left[left != edge], at]))
        left = ids[:-1] != _GONE
        found = ids[:-1][left].astype("<u4").tobytes()
        cuts = (4 * np.cumsum(left)[ends - 1]).tolist()
        return [found[a:b] for a, b in zip([0, *cuts], cuts)]

    def _independent(self, rank: int, at: np.ndarray, ids: np.ndarray, word: np.ndarray, after: np.ndarray, before: np.ndarray) -> np.ndarray | None:
        """Which of the places of one rank can be merged at once, None if all can.

        Places in a word are merged from left to right until one opens a pair of lower rank, which has
        to be merged before the others.
        """
        if not self._opens_lower[rank] or not (np.diff(word[at]) == 0).any():
            return None
        chosen = _every_second(after[at[:-1]] == at[1:])
        own = at[chosen]
        gone, left = after[own], ids[before[own]]
        left[1:][before[own][1:] == gone[:-1]] = rank
        lower = np.minimum(self._ranks_of(left, rank), self._ranks_of(rank, ids[after[gone]])) < rank
        passed = np.cumsum(lower) - lower
        start = np.flatnonzero(np.diff(word[own], prepend=-1))
        waits = passed > np.repeat(passed[start], np.diff(np.r_[start, len(own)]))
        if not waits.any():
            return None
        chosen[chosen] = ~waits
        return chosen

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text."""
        # One object stands for all occurrences of a word, so that the lists take little memory.
        seen: dict[str, str] = {}
        split = [[*map(seen.setdefault, words, words)] for words in map(self._split, texts)]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = [word for word in seen if word not in self._known]
        raw = [word.encode() for word in new]
        whole = [self.ranks.get(word) for word in raw]
        merged = iter(self.merge([word for word, rank in zip(raw, whole) if rank is None]))
        for word, rank in zip(new, whole):
            self._known[word] = next(merged) if rank is None else rank.to_bytes(4, "little")
        return [b"".join(map(self._known.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_replays: dict[str, MergeReplay] = {}


def _replay_of(ranks: dict[bytes, int]) -> MergeReplay:
    """The worker's own encoder for a vocabulary, kept from task to task."""
    key = hashlib.sha256(repr([*ranks.items()]).encode()).hexdigest()
    if key not in _replays:
        _replays.clear()
        _replays[key] = MergeReplay(ranks)
    return _replays[key]


def _by_text(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batch["value"], CHUNK_BYTES):
        yield batch.slice(block.first_row, len(block))


def _by_tokens(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(batch), 256):
        yield batch.slice(i, 256)


def _mapped(df: DataFrame, ranks: dict[bytes, int], name: str, kind: str, cut: Callable, work: Callable) -> DataFrame:
    """Rows with one more column, which ``work`` makes from column ``value`` of each batch."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay = _replay_of(shared.value)
        for batch in batches:
            yield from (
                pa.RecordBatch.from_arrays([part["row"], work(replay, part["value"])], ["row", name]) for part in cut(batch)
            )

    schema = df.select("row", F.lit(None).cast(kind).alias(name)).schema
    return df.mapInArrow(run, schema)


def _encoded(replay: MergeReplay, texts: pa.Array) -> pa.Array:
    ids = replay.encode([text or "" for text in texts.to_pylist()])
    return list_array([np.frombuffer(x, "<i4") for x in ids], pa.int32())


def _decoded(replay: MergeReplay, rows: pa.Array) -> pa.Array:
    return pa.array([replay.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in rows], pa.binary())


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``row``, the document as it is, and ``tokens``, the token ids of its whole text."""
    rows = packed(docs)
    return _mapped(rows.select("row", F.col("row.text").alias("value")), ranks, "tokens", "array<int>", _by_text, _encoded)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``row`` and ``bytes``, which the ids in column ``tokens`` stand for."""
    return _mapped(encoded.select("row", F.col("tokens").alias("value")), ranks, "bytes", "binary", _by_tokens, _decoded)


def _digested(replay: MergeReplay, rows: pa.Array) -> pa.Array:
    found = []
    for ids in rows:
        ids = ids.values.to_numpy().astype("<u4")
        found.append({
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(ids.tobytes()).hexdigest(),
            "decoded_sha256": hashlib.sha256(replay.decode(ids)).hexdigest(),
        })
    return pa.array(found, pa.struct({"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}))


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the bytes they decode to."""
    encoded = encode(docs.select("doc_id", "text"), ranks).select(F.struct("row.doc_id").alias("row"), F.col("tokens").alias("value"))
    kind = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"
    return _mapped(encoded, ranks, "digests", kind, _by_tokens, _digested).select("row.doc_id", "digests.*")
