"""Words of Arrow text columns as numpy arrays: where they stand and 64-bit hashes of them and of word windows.

A batch is cut into chunks of a few megabytes of whole texts, so the arrays of
a chunk stay small whatever the batch holds. Hashes are polynomials over the
bytes (or over word hashes) modulo 2^64 with a final mix; prefix sums give the
hash of any word or window at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_CODES = _CODES[_LOWER]
_POWERS = {_FACTOR: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers(of: int, n: int) -> np.ndarray:
    if len(_POWERS[of]) < n:
        p = np.full(max(n, min(2 * n, CHUNK_BYTES + 1)), of, np.uint64)
        p[0] = 1
        _POWERS[of] = np.cumprod(p, dtype=np.uint64)
    return _POWERS[of][:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for each pair of bounds."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_FACTOR, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the bounds of its rows; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, kind)
    data = column.buffers()[2]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds.astype(np.int64) - bounds[0]


@dataclass
class Words:
    """Words of the texts in rows ``first`` to ``last`` of a batch."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray  # of the texts, in bytes
    starts: np.ndarray  # of the words, in bytes
    ends: np.ndarray
    rows: np.ndarray  # bounds of the texts, in words
    separators: np.ndarray  # by byte

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The words in order with one space before each, and where each of these spaces stands."""
        at = np.zeros(len(self.starts) + 1, np.int64)
        np.cumsum(self.ends - self.starts + 1, out=at[1:])
        out = np.full(at[-1], 32, np.uint8)
        letters = np.ones(len(out), bool)
        letters[at[:-1]] = False
        out[letters] = self.data[~self.separators[self.data]]
        return out, at

    def hashes(self, lower: bool = False) -> np.ndarray:
        return range_hashes((_LOWER_CODES if lower else _CODES)[self.data], self.starts, self.ends)

    def windows(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` consecutive words of one text."""
        at = np.arange(max(0, len(hashes) - length + 1))
        text = np.repeat(np.arange(len(self.counts)), self.counts)
        at = at[text[at] == text[at + length - 1]] if len(at) else at
        return at, range_hashes(hashes, at, at + length)

    def sequences(self, hashes: np.ndarray) -> np.ndarray:
        """One hash per text, of all its words in order."""
        return range_hashes(hashes, self.rows[:-1], self.rows[1:])


def chunks(column: pa.Array, separators: np.ndarray = WHITE, size: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of a text column, about ``size`` bytes of whole texts at a time."""
    data, bounds = text_buffer(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        part, edges = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        inside = ~separators[part]
        before = np.zeros(len(part) + 1, bool)
        before[1:] = inside
        before[edges] = False
        after = np.zeros(len(part) + 1, bool)
        after[:-1] = inside
        after[edges] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        yield Words(first, last, part, edges, starts, ends, np.searchsorted(starts, edges), separators)
        first = last
