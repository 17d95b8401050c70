"""Split texts into words and hash them, inside a task."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from recallkit.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_binary_array,
    concat_ranges,
)

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of binary texts with A-Z lower-cased, and their bounds. Space and U+0009 to U+000D separate words."""
    data, text_bounds = flatten_binary_array(texts)
    in_word = _IS_WORD_BYTE.take(data)
    after_gap = np.concatenate([[True], ~in_word])
    after_gap[text_bounds] = True
    is_start = in_word & after_gap[:-1]
    letters = _LOWER_CASE.take(data[in_word])
    words = to_binary_array(
        letters, np.append(np.flatnonzero(is_start[in_word]), len(letters))
    )
    return words.dictionary_encode(), np.searchsorted(
        np.flatnonzero(is_start), text_bounds
    )


def splitmix64_mix(numbers: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, by the finaliser of SplitMix64."""
    numbers = (numbers ^ numbers >> 30) * 0xBF58476D1CE4E5B9
    numbers = (numbers ^ numbers >> 27) * 0x94D049BB133111EB
    return numbers ^ numbers >> 31


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct runs of `width` words, and their bounds.

    A text with fewer words has one shingle of all of them, and a text without words has none.
    """
    words, word_bounds = split_words(texts)
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    n_words = np.diff(word_bounds)
    # Short texts are filled up with zeros, so that the same arithmetic covers them.
    filled_bounds = lengths_to_bounds(np.maximum(n_words, width))
    filled = np.zeros(filled_bounds[-1] + width, np.uint64)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    filled[concat_ranges(filled_bounds[:-1], n_words)] = word_hashes[
        words.indices.to_numpy()
    ]
    hashes = filled[:-width]
    for later in range(1, width):
        hashes = splitmix64_mix(hashes) + filled[later : later - width]

    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    shingles = hashes[concat_ranges(filled_bounds[:-1], counts)].view(np.int64)
    bounds = lengths_to_bounds(counts)
    for own in np.split(shingles, bounds[1:-1]):
        own.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    firsts = np.flatnonzero(is_first)
    return shingles[firsts[:-1]], np.searchsorted(firsts, bounds)
