"""Language-neutral statistics of whole texts, computed inside a task."""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from recallkit.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    bounds_to_row_indices,
    run_bounds,
)
from recallkit.llm.words import split_words

# Every other byte is a symbol.
_BYTE_CLASSES = {
    "lower_case": ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "blank": b" \t",
    "line_break": b"\n\v\f\r",
    "stop": b".,;:",
    "emphasis": b"!?",
}
_N_CLASSES = len(_BYTE_CLASSES) + 1
_CLASS_OF_BYTE = np.array(
    [
        next(
            (n for n, own in enumerate(_BYTE_CLASSES.values()) if byte in own),
            _N_CLASSES - 1,
        )
        for byte in range(256)
    ]
)
_SHORT_WORD_BYTES = 3

STATISTICS = (
    *(f"{name}_share" for name in [*_BYTE_CLASSES, "symbol"]),
    "log_words",
    "log_word_length",
    "log_line_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_pair_share",
    "repeated_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of `STATISTICS` per binary text; all are 0 for an empty one.

    Shares are given as square roots, which evens out their noise between rare and common things.
    """
    data, bounds = flatten_binary_array(texts)
    n_texts, n_bytes = len(texts), np.diff(bounds)
    classes = bounds_to_row_indices(bounds) * _N_CLASSES + _CLASS_OF_BYTE.take(data)
    class_counts = np.bincount(classes, minlength=n_texts * _N_CLASSES).reshape(
        n_texts, _N_CLASSES
    )

    words, word_bounds = split_words(texts)
    n_words = np.diff(word_bounds)
    text_of_word = bounds_to_row_indices(word_bounds)
    numbers = words.indices.to_numpy().astype(np.int64)
    word_lengths = np.diff(flatten_binary_array(words.dictionary)[1])[numbers]
    distinct_words, top_word = _distinct_and_max_counts(text_of_word, numbers, n_texts)

    second = np.flatnonzero(text_of_word[1:] == text_of_word[:-1]) + 1
    pairs = (
        pa.array(numbers[second - 1] << 32 | numbers[second])
        .dictionary_encode()
        .indices.to_numpy()
    )
    distinct_pairs, _ = _distinct_and_max_counts(text_of_word[second], pairs, n_texts)

    line_bounds = np.union1d(bounds, np.flatnonzero(data == ord("\n")) + 1)
    lines_of_texts = np.searchsorted(line_bounds, bounds)
    lines = to_binary_array(data, line_bounds).dictionary_encode().indices.to_numpy()
    n_lines = np.diff(lines_of_texts)
    distinct_lines, _ = _distinct_and_max_counts(
        bounds_to_row_indices(lines_of_texts), lines, n_texts
    )

    return np.column_stack(
        [
            *(_share(counts, n_bytes) for counts in class_counts.T),
            np.log1p(n_words),
            np.log1p(
                np.bincount(text_of_word, word_lengths, n_texts)
                / np.maximum(n_words, 1)
            ),
            np.log1p(n_bytes / np.maximum(n_lines, 1)),
            _share(
                np.bincount(text_of_word, word_lengths <= _SHORT_WORD_BYTES, n_texts),
                n_words,
            ),
            _share(distinct_words, n_words),
            _share(top_word, n_words),
            _share(
                np.bincount(
                    text_of_word[second],
                    numbers[second] == numbers[second - 1],
                    n_texts,
                ),
                n_words,
            ),
            _share(np.maximum(n_words - 1, 0) - distinct_pairs, n_words),
            _share(n_lines - distinct_lines, n_lines),
        ]
    )


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.sqrt(part / np.maximum(whole, 1))


def _distinct_and_max_counts(
    text_of_item: np.ndarray, items: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """How many different items each text has, and how often its commonest one occurs."""
    keys = np.sort(text_of_item << 32 | items)
    bounds = run_bounds(keys)
    text_of_run = keys[bounds[:-1]] >> 32
    top = np.zeros(n_texts, np.int64)
    np.maximum.at(top, text_of_run, np.diff(bounds))
    return np.bincount(text_of_run, minlength=n_texts), top
