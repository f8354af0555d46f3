"""Whole texts as flat byte arrays, so that work per word or line runs over many texts at once.

A block holds complete texts: about a quarter of a megabyte of them, or one longer text alone.  Hashes of words,
windows and spans come from one prefix sum of a polynomial with an odd multiplier modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15
_WINDOW_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

#: The bytes that separate words: space and the controls from tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: A to Z in lower case, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly (the finalizer of splitmix64)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, kept between calls."""
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


class SpanHash:
    """Hashes of any spans of a byte array; equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


class TextBlock:
    """Some whole texts: ``data`` holds their bytes, text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int = 0):
        self.data, self.offsets, self.first_row = data, offsets, first_row

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~IS_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        return starts, ends

    @property
    def word_starts(self) -> np.ndarray:
        return self._word_bounds[0]

    @property
    def word_ends(self) -> np.ndarray:
        return self._word_bounds[1]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Words of text i: those from ``word_offsets[i]`` to before ``word_offsets[i + 1]``."""
        return np.searchsorted(self.word_starts, self.offsets)

    def word_hashes(self, table: np.ndarray | None = None) -> np.ndarray:
        """A hash of each word, its bytes first mapped by ``table``."""
        data = self.data if table is None else table[self.data]
        return SpanHash(data)(self.word_starts, self.word_ends)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text have their flag set."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.offsets])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` neighbouring words; a run may cross from text to text."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = np.full(n, size, np.uint64)
    for i in range(size):
        h = h * _WINDOW_MULTIPLIER + words[i : i + n]
    return mix(h)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a column of texts or bytes into blocks, a null counting as an empty text.

    Before and after them Arrow returns the memory of earlier batches, which it would keep in each Python worker.
    """
    pa.default_memory_pool().release_unused()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextBlock(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row)
        row = end
    pa.default_memory_pool().release_unused()


def list_array(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list per row, without a Python object per element."""
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(x) for x in rows], out=offsets[1:])
    values = np.concatenate(rows) if rows else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
