"""Words, word hashes and word sequences of whole Arrow columns, computed with numpy.

A word is a run of bytes other than space and the control characters 9 to 13.
All texts of a slice lie in one byte buffer, so every step works on arrays that
span many documents; a slice holds a few megabytes whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

#: What separates words, for Spark's regular expressions.
WORD_GAP = r"[ \t-\r]+"

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_CHAR_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class SequenceHash:
    """Hashes of any stretches of an array of 64-bit values, each in constant time."""

    def __init__(self, values: np.ndarray, base: int = _WORD_BASE):
        self.back = _powers(_inverse(base), len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(base, len(values)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


@dataclass
class Texts:
    """Texts ``first`` to ``last`` of a batch: their bytes and where each one begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def words(self, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte start and end of each word, and for each text the index of its first word (n + 1 values).

        ``gaps`` tells for each byte value whether it separates words.
        """
        solid = ~gaps[self.data]
        edge = np.zeros(len(solid) + 1, bool)
        edge[self.offsets] = True
        after_gap = np.ones(len(solid), bool)
        after_gap[1:] = ~solid[:-1]
        starts = np.flatnonzero(solid & (after_gap | edge[:-1]))
        before_gap = np.ones(len(solid), bool)
        before_gap[:-1] = ~solid[1:]
        ends = np.flatnonzero(solid & (before_gap | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in slices of about ``most`` bytes; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield Texts(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and all others unchanged."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return SequenceHash(_BYTE_CODES[data], _CHAR_BASE)(starts, ends)


def signed(h: np.ndarray) -> np.ndarray:
    """Hashes as the signed longs that Spark stores."""
    return h.view(np.int64)
