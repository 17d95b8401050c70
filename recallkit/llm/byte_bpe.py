"""Byte-level BPE tokenizer backed by a SentencePiece model built directly from a ranks file.

Both algorithms merge the leftmost adjacent pair that forms the highest-priority token. A model whose pieces are the
tokens, encoded as one character per byte and scored by negative rank, therefore reproduces the merges exactly.
"""

from base64 import b64decode
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from recallkit.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_binary_array,
)
from recallkit.llm.documents import map_texts, select_text_bytes
from recallkit.llm.piece_models import BPE, serialise_model
from recallkit.llm.tokenizing import (
    ENCODER_SLICE_BYTES,
    WorkerSingleton,
    WordwiseEncoder,
)

# The standard byte-level pre-tokenization pattern; each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to letters starting at U+0100, none of which SentencePiece treats specially.
_BYTE_TO_LETTER = {byte: 0x100 + byte for byte in range(256)}
_LETTER_TO_BYTE = {letter: byte for byte, letter in _BYTE_TO_LETTER.items()}


class ByteBpe:
    """Encodes and decodes DataFrames using a ranks file with one base64 token and its rank per line."""

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        self._codec = WorkerSingleton(
            spark,
            model_from_ranks(read_ranks(ranks_path)),
            partial(_Codec, pattern=pattern),
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row into (doc_id, ids), without special tokens or a shuffle. Null text produces no ids."""
        codec = self._codec

        def encode_texts(texts: pa.Array) -> list[pa.Array]:
            return [codec.get().encode(texts)]

        return map_texts(
            select_text_bytes(docs), encode_texts, "ids array<int>", ENCODER_SLICE_BYTES
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `ids` into a binary `decoded` column. A null array gives empty bytes; an unknown id fails the job."""
        codec = self._codec

        @arrow_udf("binary")
        def decode_ids(ids: pa.Array) -> pa.Array:
            return codec.get().decode(ids)

        return encoded_df.withColumn("decoded", decode_ids("ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute `decode(encode(docs))` in one pass, to avoid sending the ids back to the Python workers."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids = codec.get().encode(texts)
            return [ids, codec.get().decode(ids)]

        return map_texts(
            select_text_bytes(docs),
            encode_and_decode,
            "ids array<int>, decoded binary",
            ENCODER_SLICE_BYTES,
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ranks file into a token-to-rank mapping."""
    with open(path, "rb") as file:
        return {
            b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, file))
        }


def model_from_ranks(ranks: dict[bytes, int]) -> bytes:
    """Build a serialized SentencePiece model from BPE merge ranks."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must have a token for every byte")
    if max(ranks.values()) >= 1 << 24:
        raise ValueError("scores are single-precision, so ranks must be below 2**24")
    return serialise_model(
        ((_token_to_piece(token), -rank) for token, rank in ranks.items() if token),
        BPE,
        "<unk>",
    )


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_LETTER)


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_LETTER_TO_BYTE).encode("latin-1")


class _Codec:
    """Per-worker SentencePiece model with piece-to-rank and rank-to-bytes lookup tables."""

    def __init__(self, model: bytes, pattern: str):
        self._model = SentencePieceProcessor(model_proto=model)
        self._pattern = regex.compile(pattern)
        self._encoder = WordwiseEncoder(
            self._encode_words, splittable=pattern == SPLIT_PATTERN
        )
        piece_ids = range(self._model.unk_id())
        self._rank_of = {
            self._model.id_to_piece(piece_id): -int(self._model.get_score(piece_id))
            for piece_id in piece_ids
        }
        self._ranks = list(self._rank_of.values())
        tokens_by_rank = {
            rank: _piece_to_token(piece) for piece, rank in self._rank_of.items()
        }
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, bounds = self._encoder.encode(texts)
        return pa.ListArray.from_arrays(
            pa.array(bounds, pa.int32()), ids.view(np.int32)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        data, token_bounds = flatten_binary_array(tokens)
        return to_binary_array(
            data,
            token_bounds[
                lengths_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        matches = [
            [
                _token_to_piece(match[0].encode())
                for match in self._pattern.finditer(word)
            ]
            for word in words
        ]
        flat_matches = [match for word_matches in matches for match in word_matches]
        match_ranks = map(
            self._ranks_of_match,
            flat_matches,
            self._model.encode(flat_matches, num_threads=1),
        )
        return [
            [rank for ranks in islice(match_ranks, len(word_matches)) for rank in ranks]
            for word_matches in matches
        ]

    def _ranks_of_match(self, match: str, piece_ids: list[int]) -> list[int]:
        # If the whole match is in the vocabulary, emit it as one token even when no sequence of merges produces it.
        if len(piece_ids) > 1 and match in self._rank_of:
            return [self._rank_of[match]]
        return [self._ranks[piece_id] for piece_id in piece_ids]
