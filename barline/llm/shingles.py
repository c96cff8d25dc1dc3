"""Sets of word shingles as sorted 64-bit fingerprints."""

from __future__ import annotations

import numpy as np

from barline.llm.words import Words, mix

_STEP = np.uint64(0xD1342543DE82EF95)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of each row: (values, row boundaries in them).

    The values of a row are in rising order. A row with fewer words has its whole word
    sequence as its only shingle; a row without words has none.
    """
    h, counts = words.fingerprints(), words.counts
    sets = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sets)])
    values = np.empty(bounds[-1], np.uint64)
    long_rows = counts >= size
    if long_rows.any():
        rolled = h[:len(h) - size + 1].copy()
        for k in range(1, size):
            rolled = rolled * _STEP + h[k:len(h) - size + 1 + k]
        # windows that cross into the next row are left out
        left = np.repeat(words.row_ends[1:] - np.arange(0, 1), counts)[:len(rolled)]
        keep = np.arange(len(rolled)) + size <= left
        values[np.repeat(long_rows, sets)] = mix(rolled[keep])
    for n in range(1, size):
        rows = np.flatnonzero(counts == n)
        if len(rows):
            at = words.row_ends[rows]
            v = np.full(len(rows), n, np.uint64)
            for k in range(n):
                v = v * _STEP + h[at + k]
            values[bounds[rows]] = mix(v + np.uint64(size))
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        values[lo:hi].sort()
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    first[bounds[:-1][sets > 0]] = True
    kept = np.concatenate([[0], np.cumsum(first)])
    return values[first], kept[bounds]
