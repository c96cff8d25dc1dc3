"""Words of Arrow string columns as 64-bit fingerprints, without a Python loop per word.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return; ASCII capitals count as small letters. Texts are worked through in
slices of a megabyte, so memory stays level however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITESPACE = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITESPACE)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_CODES[_IS_SPACE] = 0
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES // 4)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """The words of the rows ``first_row .. first_row + n_rows`` of a column."""

    first_row: int
    n_rows: int
    data: np.ndarray    # bytes, ASCII capitals lowered
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    row_ends: np.ndarray  # n_rows + 1 positions in starts: words of row i are [i] to [i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.row_ends)

    def fingerprints(self) -> np.ndarray:
        """64 bits for each word; equal words have equal fingerprints."""
        out = np.empty(len(self.starts), np.uint64)
        step, lo = SLICE_BYTES // 4, 0
        while lo < len(self.starts):
            begin = self.starts[lo]
            hi = max(lo + 1, int(np.searchsorted(self.ends, begin + step, "right")))
            part = self.data[begin:self.ends[hi - 1]]
            up, down = _power_tables(len(part))
            at = self.starts[lo:hi] - begin
            out[lo:hi] = np.add.reduceat(_CODES[part] * up[:len(part)], at) * down[at]
            lo = hi
        return mix(out)


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row boundaries in them) for runs of rows of about ``SLICE_BYTES``.

    Null counts as empty text. A text longer than a slice has a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, "right")) - 1)
        hi = min(hi, len(column))
        yield lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def word_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[Words]:
    """The words of a string column, slice by slice."""
    for first, raw, bounds in text_slices(column):
        data = _LOWER[raw]
        inside = ~_IS_SPACE[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        begins[edges] |= inside[edges]          # a new row starts a new word
        stops[edges - 1] |= inside[edges - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        yield Words(first, len(bounds) - 1, data, starts, ends, np.searchsorted(starts, bounds))
