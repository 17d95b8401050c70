"""Helpers for processing Arrow batches as flat NumPy arrays on executors.

A ragged array is stored as concatenated values plus `bounds` offsets: row i is `values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Intermediate arrays are tens of times larger than the input text, so this keeps a task's memory small and in cache.
SLICE_BYTES = 1 << 20


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and bounds of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative 64-bit keys, returning the sorted keys and their original indices.

    If the keys have enough spare bits, indices are packed into the low bits, which is several times faster than `argsort`.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def iter_row_slices(bounds: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split rows into (start, stop) ranges, each exceeding `target_size` values by less than its last row's length."""
    return pairwise(run_bounds(bounds[:-1] // target_size).tolist())


def small_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` bytes in the binary column `text`."""
    for batch in batches:
        for start, stop in iter_row_slices(
            flatten_binary_array(batch["text"])[1], target_bytes
        ):
            yield batch.slice(start, stop - start)
