"""Encode texts with a byte-level tokenizer, caching results so that each distinct word is tokenized only once.

Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from recallkit.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_binary_array,
)

TOKEN_ID = np.dtype("<u4")

# Each encoder call scans the whole cache, so pass this much text per call to amortize the scan.
ENCODER_SLICE_BYTES = 6 << 20
_CACHE_BYTES = 56 << 20
_WORDS_PER_CALL = 10_000

_IS_ASCII = np.arange(256) < 128
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_WIDE_SPACES = regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x80, 0x3001))))
_WIDE_SPACE_ENDINGS = np.array(
    [int.from_bytes(space.encode()[-2:]) for space in _WIDE_SPACES]
)

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and all other bytes to code points from U+0100 up.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_LEVEL_ALPHABET = [
    256 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte
    for byte in range(256)
]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class WorkerSingleton:
    """An object that is built once per Python worker and reused across tasks, along with its caches.

    `source` is a vocabulary, whose size does not depend on the data. It is broadcast, so only the
    driver needs the file.
    """

    def __init__(self, spark: SparkSession, source: object, build: Callable):
        self._shared = spark.sparkContext.broadcast({"source": source})
        self._build = build

    def get(self):
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["source"])
        return state["built"]


class WordCache:
    """Caches the result of `compute` for each word, up to a fixed memory limit."""

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array | np.ndarray],
        value_type: pa.DataType,
    ):
        self._compute = compute
        self._known = pa.schema(
            {"word": pa.binary(), "value": value_type}
        ).empty_table()

    def values_of(self, words: pa.Array) -> pa.Array:
        """Return the value for each binary word, computing only the distinct words that are not cached."""
        dict_encoded = words.dictionary_encode()
        return self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)

    def _look_up(self, words: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._known["word"], value_set=words)
        hits = self._known.filter(match_indices.is_valid())
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        batch_starts = range(0, len(miss_indices), _WORDS_PER_CALL)
        new_entries = [
            self._ask(words.take(miss_indices[start : start + _WORDS_PER_CALL]))
            for start in batch_starts
        ]
        # When the cache is full, evict every entry that was not hit in this lookup.
        self._known = pa.concat_tables(
            [self._known if self._known.nbytes < _CACHE_BYTES else hits, *new_entries]
        )
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))
        return (
            pa.concat_tables([hits, *new_entries])["value"].combine_chunks().take(order)
        )

    def _ask(self, words: pa.Array) -> pa.Table:
        decoded = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        return pa.table({"word": words, "value": self._compute(decoded)})


class WordwiseEncoder:
    """Encodes texts by concatenating per-word token ids, which are cached up to a fixed memory limit.

    `encode_words` returns the token ids of each string. `splittable` indicates that it pre-tokenizes with the standard
    byte-level pattern, whose matches never cross a `find_word_bounds` offset; otherwise it receives whole texts.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], list[list[int]]], splittable: bool
    ):
        self._encode_words = encode_words
        self._splittable = splittable
        self._cache = WordCache(self._packed_ids, pa.binary())

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text bounds of binary texts, appending `end_id` to each text if given."""
        data, text_bounds = flatten_binary_array(texts)
        word_bounds = (
            find_word_bounds(data, text_bounds)
            if self._splittable
            else np.unique(text_bounds)
        )
        packed, packed_bounds = flatten_binary_array(
            self._cache.values_of(to_binary_array(data, word_bounds))
        )
        ids = packed.view(TOKEN_ID)
        bounds = (
            packed_bounds[np.searchsorted(word_bounds, text_bounds)]
            // TOKEN_ID.itemsize
        )
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _packed_ids(self, words: list[str]) -> pa.Array:
        encoded = self._encode_words(words)
        return to_binary_array(
            np.fromiter(chain.from_iterable(encoded), TOKEN_ID),
            lengths_to_bounds(list(map(len, encoded))),
        )


def find_word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return offsets in UTF-8 texts where the byte-level split pattern always starts a match, regardless of context.

    These boundaries fall between an ASCII letter or digit and a following non-alphanumeric ASCII character, and
    before ASCII whitespace that follows a non-whitespace character.
    """
    candidates = np.flatnonzero((_IS_ASCII & ~_IS_ALPHANUMERIC).take(data[1:])) + 1
    prev_bytes = data[candidates - 1]
    is_split = _IS_ALPHANUMERIC.take(prev_bytes) | _IS_SPACE.take(
        data[candidates]
    ) & ~_IS_SPACE.take(prev_bytes)
    after_multibyte = np.flatnonzero(prev_bytes >= 128)
    suffixes = (
        data[candidates[after_multibyte] - 2].astype(np.int64) << 8
        | prev_bytes[after_multibyte]
    )
    is_split[after_multibyte[np.isin(suffixes, _WIDE_SPACE_ENDINGS)]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[is_split]] = is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def tokenizer_per_worker(spark: SparkSession, path: str) -> WorkerSingleton:
    """Create a per-worker `WordwiseEncoder` from a Hugging Face tokenizers file.

    The encoder adds no special tokens and treats special token strings as plain text. It does not truncate or pad.
    """
    with open(path, encoding="utf-8") as file:
        return WorkerSingleton(spark, file.read(), _build_tokenizers_encoder)


def _build_tokenizers_encoder(definition: str) -> WordwiseEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    splittable = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    model_tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        if splittable and word.removeprefix(" ").isalpha():
            # Fast path: the word is a single match of the pattern, and skipping pre-tokenization is twice as fast.
            return [
                token.id
                for token in model_tokenize(
                    word.encode().decode("latin-1").translate(_BYTE_LEVEL_ALPHABET)
                )
            ]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return WordwiseEncoder(lambda words: list(map(encode_word, words)), splittable)
