"""Sort the suffixes of a byte block by bucket-pointer refinement (Schürmann and Stoye, 2007). Runs on executors."""

import numpy as np

from recallkit.llm.arrays import run_bounds, sort_with_indices

# Small enough for a q-gram and its position to fit in one 64-bit sort key.
INITIAL_GRAM = 5


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of `data`, sorted by the first `depth` bytes, and each suffix's bucket pointer.

    A bucket is a range of suffixes that share the prefix sorted so far, and a pointer is the last index of the suffix's
    bucket. On return, two suffixes have the same pointer if and only if their first `depth` bytes are equal.
    """
    size, gram = len(data), min(INITIAL_GRAM, depth)
    # 0 is the end-of-data sentinel, and its pointer is -1.
    symbols = np.concatenate([data.astype(np.int64) + 1, np.zeros(gram, np.int64)])
    codes = symbols[:size]
    for offset in range(1, gram):
        codes = codes * 257 + symbols[offset : offset + size]
    suffixes = np.arange(size)
    pointers = np.full(size + 1, -1)
    tied_indices = _split_buckets(suffixes, pointers, np.arange(size), codes)
    _refine_buckets(suffixes, pointers, tied_indices, gram, depth)
    return suffixes, pointers[:size]


def _refine_buckets(
    suffixes: np.ndarray,
    pointers: np.ndarray,
    indices: np.ndarray,
    sorted_depth: int,
    depth: int,
) -> None:
    """Sort the buckets at `indices` by the pointers at a later offset, then recurse into their sub-buckets.

    The pointers already reflect all earlier updates, so each level doubles the depth instead of
    adding one q-gram. The last offset is clamped to end exactly at `depth`.
    """
    if len(indices) and sorted_depth < depth:
        offset = min(sorted_depth, depth - sorted_depth)
        suffix_starts = suffixes[indices]
        keys = (
            pointers[suffix_starts] * len(pointers)
            + pointers[suffix_starts + offset]
            + 1
        )
        _refine_buckets(
            suffixes,
            pointers,
            _split_buckets(suffixes, pointers, indices, keys),
            sorted_depth + offset,
            depth,
        )


def _split_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at `indices` by key and update their pointers in place; return the indices still tied."""
    keys, order = sort_with_indices(keys)
    suffixes[indices] = suffix_starts = suffixes[indices][order]
    bounds = run_bounds(keys)
    bucket_sizes = np.diff(bounds)
    pointers[suffix_starts] = np.repeat(indices[bounds[1:] - 1], bucket_sizes)
    return indices[np.repeat(bucket_sizes > 1, bucket_sizes)]
