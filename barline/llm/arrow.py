"""Small helpers for functions that Spark runs on Arrow batches."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

_held: dict[tuple, Any] = {}


def trim() -> None:
    """Give memory that isn't used any more back to the system.

    Python workers wait for the next stage with all that they ever held, and an executor's limit
    counts it.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim_heap = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim_heap:
        trim_heap(0)


def let_go() -> None:
    """Free the model that this Python worker holds."""
    if _held:
        _held.clear()
        trim()


def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, with the memory of each freed before the next one is read."""
    for b in batches:
        yield b
        del b
        trim()


def held(build: Callable, source) -> Any:
    """``build(source)``, kept until another model is asked for.

    Spark's Python workers outlive the stage they were started for; with one model at a time
    those of earlier stages don't add up.
    """
    if (build, source) not in _held:
        let_go()
        _held[build, source] = build(source)
    return _held[build, source]


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Rows of ``values`` cut at ``bounds`` as a list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and row boundaries of a list column without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]], offsets - offsets[0]


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch from arrays or plain values in the order of ``schema``."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)],
        schema=schema)
