"""Count the tokens that a unigram tokenizer would produce, without materializing them."""

import re
from dataclasses import asdict, dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from recallkit.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_binary_array,
)
from recallkit.llm.documents import map_texts, select_text_bytes
from recallkit.llm.tokenizing import ENCODER_SLICE_BYTES, WorkerSingleton, WordCache

# An unknown character scores this much below the lowest-scoring piece, as in sentencepiece and the tokenizers library.
UNKNOWN_PENALTY = 10.0

_SPACE_MARKER = "▁"
_WORD = re.compile(f"{_SPACE_MARKER}*[^{_SPACE_MARKER}]+|{_SPACE_MARKER}+")
# Words up to this many characters use vectorized Viterbi; longer ones are processed one by one, with identical results.
_SHORT_WORD_LENGTH = 48


@dataclass(frozen=True)
class UnigramVocabulary:
    """The pieces of a unigram vocabulary and their scores.

    With `byte_fallback`, an unknown character counts as one token per UTF-8 byte; otherwise, consecutive unknown
    characters count as one token. `normaliser` is a sentencepiece model whose normalisation is applied first.
    """

    scores: dict[str, float]
    byte_fallback: bool = False
    normaliser: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the non-reserved pieces, scores and normalisation from a model file, regardless of its model type."""
        model_proto = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=model_proto)
        piece_ids = range(len(model))
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        return cls(scores, any(map(model.is_byte, piece_ids)), model_proto)


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return (doc_id, n_tokens) for every row, without a shuffle. Null and empty texts have 0 tokens.

    Tokens are counted for the segmentation with the highest total score. As in the unigram model of the
    tokenizers library, scores are summed in double precision and ties are broken by the longest final piece.
    """
    counter = WorkerSingleton(
        docs.sparkSession, asdict(vocabulary), lambda fields: _TokenCounter(**fields)
    )

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [counter.get().count(texts)]

    return map_texts(
        select_text_bytes(docs), count_batch, "n_tokens bigint", ENCODER_SLICE_BYTES
    )


def _find_word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the offsets that split normalised UTF-8 texts before each run of space markers."""
    marker = _SPACE_MARKER.encode()
    marker_offsets = np.flatnonzero(data == marker[0])
    marker_offsets = marker_offsets[
        (data[marker_offsets + 1] == marker[1])
        & (data[marker_offsets + 2] == marker[2])
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets] = True
    is_boundary[marker_offsets + len(marker)] = False
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


class _TokenCounter:
    """Per-worker token counter with an Aho-Corasick automaton and a cache of counts for recently seen words."""

    def __init__(
        self, scores: dict[str, float], byte_fallback: bool, normaliser: bytes | None
    ):
        self._automaton = Automaton()
        for piece_id, piece in enumerate(scores):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()
        self._pieces = [(len(piece), score) for piece, score in scores.items()]
        self._lengths, self._scores = map(np.array, zip(*self._pieces))
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._reach = max(map(len, scores)) + 1
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._normalise = (
            SentencePieceProcessor(model_proto=normaliser).normalize
            if normaliser
            else str
        )
        # If no piece spans two words, every segmentation splits at word boundaries, so words can be counted independently.
        self._wordwise = _SPACE_MARKER in scores and all(map(_WORD.fullmatch, scores))
        self._cache = WordCache(self._count_words, pa.int64())

    def count(self, texts: pa.Array) -> np.ndarray:
        normalised = [
            self._normalise(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        data, text_bounds = flatten_binary_array(
            pa.array(normalised, pa.large_string())
        )
        word_bounds = (
            _find_word_bounds(data, text_bounds)
            if self._wordwise
            else np.unique(text_bounds)
        )
        token_bounds = lengths_to_bounds(
            self._cache.values_of(to_binary_array(data, word_bounds)).to_numpy()
        )
        return np.diff(token_bounds[np.searchsorted(word_bounds, text_bounds)])

    def _count_words(self, words: list[str]) -> np.ndarray:
        lengths = np.fromiter(map(len, words), np.int64)
        counts = np.empty(len(words), np.int64)
        long_indices, short_indices = np.split(
            np.argsort(-lengths), [np.count_nonzero(lengths > _SHORT_WORD_LENGTH)]
        )
        counts[long_indices] = [self._viterbi(words[i]) for i in long_indices]
        if len(short_indices):
            counts[short_indices] = self._viterbi_abreast(
                "".join([words[i] for i in short_indices.tolist()]),
                lengths[short_indices],
            )
        return counts

    def _last_piece_scores(self, text: str, max_length: int) -> np.ndarray:
        """Return the scores of the pieces ending at each character, ordered by length from `max_length` down to 1."""
        ends, piece_ids = (
            np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        # Longer pieces are written to an extra first column, which is then dropped.
        table = np.full((len(text), max_length + 1), -np.inf)
        table[ends, np.maximum(max_length + 1 - self._lengths, 0)[piece_ids]] = (
            self._scores[piece_ids]
        )
        return table[:, 1:]

    def _viterbi_abreast(self, joined_words: str, lengths: np.ndarray) -> np.ndarray:
        """Run a vectorized `_viterbi` on concatenated words sorted longest first, one character position per step."""
        max_length = lengths[0]
        starts = lengths_to_bounds(lengths)
        piece_scores = self._last_piece_scores(
            joined_words, min(self._reach - 1, max_length)
        )
        is_unknown = np.isneginf(piece_scores[:, -1])
        piece_scores[is_unknown, -1] = self._unknown_score
        encoded = np.frombuffer(joined_words.encode(), np.uint8)
        n_bytes = np.diff(np.flatnonzero(encoded & 0xC0 != 0x80), append=len(encoded))

        scores = np.zeros((len(lengths), max_length + 1))
        counts = np.zeros((len(lengths), max_length + 1), np.int32)
        ends_in_unknown = np.zeros(len(lengths), bool)
        for position in range(max_length):
            n_words = np.count_nonzero(lengths > position)
            window_start = max(position + 1 - piece_scores.shape[1], 0)
            word_indices = np.arange(n_words)
            char_indices = starts[:n_words] + position
            candidate_scores = (
                scores[:n_words, window_start : position + 1]
                + piece_scores[char_indices, window_start - position - 1 :]
            )
            # On ties, argmax returns the first index, which corresponds to the longest piece.
            best = candidate_scores.argmax(axis=1)
            unknown_counts = (
                n_bytes[char_indices]
                if self._byte_fallback
                else ~ends_in_unknown[:n_words]
            )
            ends_in_unknown = is_unknown[char_indices] & (
                window_start + best == position
            )
            scores[:n_words, position + 1] = candidate_scores[word_indices, best]
            counts[:n_words, position + 1] = counts[
                word_indices, window_start + best
            ] + np.where(ends_in_unknown, unknown_counts, 1)
        return counts[np.arange(len(lengths)), lengths]

    def _viterbi(self, text: str) -> int:
        """Count tokens, using a ring buffer of (score, count, ends_in_unknown) for the best path to each position."""
        buffer_size = self._reach
        paths = [(0.0, 0, False)] * buffer_size
        # Matches are ordered by end position, longest first, so a later match must score strictly higher to be chosen.
        matches = self._automaton.iter(text)
        match_end, piece_id = next(matches, (None, None))
        for position, character in enumerate(text):
            best = None
            while match_end == position:
                length, score = self._pieces[piece_id]
                prefix_score, count, _ = paths[(position + 1 - length) % buffer_size]
                if best is None or prefix_score + score > best[0]:
                    best = (prefix_score + score, count + 1, False)
                match_end, piece_id = next(matches, (None, None))
            if character not in self._characters:
                prefix_score, count, ends_in_unknown = paths[position % buffer_size]
                if best is None or prefix_score + self._unknown_score > best[0]:
                    unknown_count = (
                        len(character.encode())
                        if self._byte_fallback
                        else int(not ends_in_unknown)
                    )
                    best = (
                        prefix_score + self._unknown_score,
                        count + unknown_count,
                        True,
                    )
            paths[(position + 1) % buffer_size] = best
        return paths[len(text) % buffer_size][1]
