"""Bucket fixed-length text windows so that identical windows share a bucket. Runs on executors.

A window's *anchor* is its minimizer, the q-gram with the smallest hash (Schleimer, Wilkerson and Aiken, 2003). That
hash is its bucket key. Adjacent windows usually share an anchor, and the span they cover is a *passage*.
"""

from typing import NamedTuple

import numpy as np

from recallkit.llm.arrays import concat_ranges, bounds_to_row_indices, run_bounds
from recallkit.llm.words import splitmix64_mix

# In periodic text the bucket never changes, so passages are also split after this many windows.
MAX_PASSAGE_WINDOWS = 1 << 10

_BYTE_HASHES = splitmix64_mix(np.arange(1, 257, dtype=np.uint64))
_POSITION_BITS = np.uint64((1 << 32) - 1)
_WINDOWS_PER_CHUNK = 1 << 15


class Passages(NamedTuple):
    """Per-passage arrays: text index, start and length in the concatenated bytes, bucket key, and anchor count."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    bucket: np.ndarray
    n_anchors: np.ndarray


def find_passages(
    data: np.ndarray, bounds: np.ndarray, window: int, gram: int
) -> Passages:
    """Split texts into passages so that each span of `window` bytes lies in exactly one passage."""
    anchors, hashes = _find_anchors(data, window, gram)
    n_windows = np.maximum(np.diff(bounds) - window + 1, 0)
    # Find runs of windows that share an anchor. Runs also end at each text's last window and every MAX_PASSAGE_WINDOWS.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
    n_splits = -(-n_windows // MAX_PASSAGE_WINDOWS)
    is_boundary[
        np.repeat(bounds[:-1], n_splits)
        + concat_ranges(np.zeros_like(n_splits), n_splits) * MAX_PASSAGE_WINDOWS
    ] = True
    is_boundary[bounds] = is_boundary[bounds[:-1] + n_windows] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = bounds_to_row_indices(np.searchsorted(boundaries, bounds))
    in_bounds = boundaries[:-1] - bounds[text_idx] < n_windows[text_idx]
    text_idx = text_idx[in_bounds]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]

    buckets = hashes[anchors[starts]].view(np.int64)
    passage_bounds = run_bounds(
        text_idx, buckets, (starts - bounds[text_idx]) // MAX_PASSAGE_WINDOWS
    )
    first_run = passage_bounds[:-1]
    last_run = passage_bounds[1:] - 1
    return Passages(
        text_idx[first_run],
        starts[first_run],
        stops[last_run] - starts[first_run] + window - 1,
        buckets[first_run],
        np.diff(passage_bounds),
    )


def _find_anchors(
    data: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor position (leftmost on ties) and the hash of each q-gram."""
    anchors = np.empty(max(len(data) - window + 1, 0), np.uint32)
    hashes = np.empty(len(data), np.uint64)
    for start in range(0, len(anchors), _WINDOWS_PER_CHUNK):
        chunk_hashes = _sliding_reduce(
            _BYTE_HASHES.take(data[start : start + _WINDOWS_PER_CHUNK + window - 1]),
            gram,
            _combine_hashes,
        )
        hashes[start : start + len(chunk_hashes)] = chunk_hashes
        packed = chunk_hashes & ~_POSITION_BITS | np.arange(
            start, start + len(chunk_hashes), dtype=np.uint64
        )
        anchors[start : start + _WINDOWS_PER_CHUNK] = (
            _sliding_reduce(packed, window - gram + 1, np.minimum) & _POSITION_BITS
        )
    return anchors, hashes


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, in O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> 29) * 0x9E3779B97F4A7C15 + right
