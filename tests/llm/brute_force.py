"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations
from struct import pack

from tokenizers import Tokenizer

from recallkit.llm.queries import TOKENIZER_FILE
from recallkit.llm.tokenizing import vocabulary_path


@cache
def tokenizer() -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def links(
    sets: list[frozenset], threshold: Fraction = Fraction(3, 4)
) -> list[tuple[int, int, float]]:
    pairs = []
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= threshold * (
            union_size := len(sets[a]) + len(sets[b]) - overlap
        ):
            pairs.append((a, b, overlap / union_size))
    return pairs


def similarity_groups(
    rows: list[tuple], width: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id) for each input row."""
    sets = [shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b, _ in links(sets, threshold):
        if groups[a] is not groups[b]:
            for i in (merged := groups[a] | groups[b]):
                groups[i] = merged
    group_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingle_set), group_id)
        for (doc_id, _), shingle_set, group_id in zip(rows, sets, group_ids)
    ]


def find_repeated_spans(
    texts: list[str | None], window: int = 200
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte ranges covered by windows that occur more than once in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    hash_counts = Counter(
        hash(data[i : i + window])
        for data in encoded
        for i in range(len(data) - window + 1)
    )
    spans = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if hash_counts[hash(data[i : i + window])] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        spans.append([match.span() for match in re.finditer(b"x+", duplicate_mask)])
    return spans


def split_around_spans(text: str | None, spans: list[tuple[int, int]]) -> list[bytes]:
    data = (text or "").encode()
    offsets = [0, *(offset for span in spans for offset in span), None]
    return [data[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])]


def assert_contiguous_packing(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Assert that (sequence, offset, length) rows are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)
