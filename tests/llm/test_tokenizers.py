"""Encoding, decoding and token counts match the reference tokenizer libraries."""

from base64 import b64encode
from dataclasses import asdict
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from recallkit.llm import byte_bpe, queries, token_counts, tokenizing
from recallkit.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, model_from_ranks, read_ranks
from recallkit.llm.piece_models import UNIGRAM, with_model_type
from recallkit.llm.token_counts import UnigramVocabulary
from recallkit.llm.tokenizing import vocabulary_path
from recallkit.session import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.results import assert_same_rows

TEXTS_STRATEGY = st.lists(
    st.text(" \n\t'sStlve1.,é 　 \x85\x1c한🙂", max_size=30)
    | st.text(st.characters(max_codepoint=0x52F)),
    min_size=1,
    max_size=6,
)


@cache
def ranks_library(
    name: str = queries.RANKS_FILE, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    ranks = read_ranks(vocabulary_path(name))
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def wordwise_encoder(name: str = queries.TOKENIZER_FILE) -> tokenizing.WordwiseEncoder:
    return tokenizing._build_tokenizers_encoder(
        Path(vocabulary_path(name)).read_text(encoding="utf-8")
    )


@cache
def codec() -> byte_bpe._Codec:
    return byte_bpe._Codec(
        model_from_ranks(read_ranks(vocabulary_path(queries.RANKS_FILE))), SPLIT_PATTERN
    )


def binary(texts: list[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def encode_texts(
    encoder: tokenizing.WordwiseEncoder, texts: list[str]
) -> list[list[int]]:
    ids, offsets = encoder.encode(binary(texts))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def build_reference_unigram_tokenizer(vocabulary: UnigramVocabulary) -> Tokenizer:
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((piece, 0.0) for piece in reserved), *vocabulary.scores.items()]
    return Tokenizer(
        models.Unigram(pieces, unk_id=0, byte_fallback=vocabulary.byte_fallback)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS_STRATEGY)
def test_wordwise_encoding_matches_full_text_encoding(texts):
    assert encode_texts(wordwise_encoder(), texts) == list(
        map(brute_force.token_ids, texts)
    )
    assert codec().encode(binary(texts)).to_pylist() == list(
        map(ranks_library().encode_ordinary, texts)
    )


def test_encoding_with_full_cache_matches_reference_across_tokenizer_types(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 100)
    for name in (queries.TOKENIZER_FILE, "word_bpe_49k.json"):
        reference = Tokenizer.from_file(vocabulary_path(name))
        for seed in range(3):
            texts = [
                generate_text(seed, 200, vocabulary=300),
                "",
                "Some Words. " * seed,
            ]
            expected = [
                reference.encode(text, add_special_tokens=False).ids for text in texts
            ]
            assert encode_texts(wordwise_encoder(name), texts) == expected


def test_byte_bpe_matches_tiktoken_and_round_trips(spark, corpus_dir, corpus):
    expected = []
    for doc_id, text in corpus:
        ids = ranks_library().encode_ordinary(text or "")
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_bpe_round_trip(spark, corpus_dir), expected)


def test_byte_bpe_supports_custom_ranks_and_patterns(spark):
    name = "byte_bpe_multi_50k.tiktoken"
    pattern = r"\S+\s*|\s+"
    bpe = ByteBpe(spark, vocabulary_path(name), pattern)
    reference = ranks_library(name, pattern)
    expected = [
        (n, tuple(reference.encode_ordinary(t or "")), (t or "").encode())
        for n, t in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(
        bpe.decode(bpe.encode(documents(spark, enumerate(EDGE_CASE_TEXTS)))), expected
    )


def test_byte_bpe_handles_tokens_unreachable_by_merges_and_null_or_unknown_ids(
    spark, tmp_path
):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    (tmp_path / "ranks").write_bytes(
        b"\n".join(b"%s %d" % (b64encode(t), 2 * n) for n, t in enumerate(tokens))
    )
    bpe = ByteBpe(spark, str(tmp_path / "ranks"))
    assert_same_rows(
        bpe.encode(documents(spark, [(1, "abc"), (2, "abca")])),
        [(1, (512,)), (2, (194, 196, 198, 194))],
    )
    assert_same_rows(
        bpe.decode(create_local_dataframe(spark, [(None,)], "ids array<int>")),
        [(None, b"")],
    )
    with pytest.raises(Exception, match="not in the vocabulary"):
        bpe.decode(create_local_dataframe(spark, [([3],)], "ids array<int>")).collect()
    with pytest.raises(ValueError, match="every byte"):
        model_from_ranks({b"a": 0})


def test_token_counts_match_reference_unigram_tokenizer(spark, corpus_dir, corpus):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        vocabulary_path(queries.PIECES_FILE)
    )
    reference = build_reference_unigram_tokenizer(vocabulary)
    model = SentencePieceProcessor(model_proto=vocabulary.normaliser)
    expected = [
        (doc_id, len(reference.encode(model.normalize(text or ""))))
        for doc_id, text in corpus
    ]
    assert_same_rows(queries.unigram_token_counts(spark, corpus_dir), expected)


def test_short_text_token_counts_match_sentencepiece():
    vocabulary = UnigramVocabulary.from_sentencepiece(
        vocabulary_path(queries.PIECES_FILE)
    )
    reference = SentencePieceProcessor(
        model_proto=with_model_type(vocabulary.normaliser, UNIGRAM)
    )
    counter = token_counts._TokenCounter(**asdict(vocabulary))
    for text in [
        "",
        "The quick brown fox.",
        "<s> <unk> <0x41>",
        "line\nbreak",
        "déjà vu🧪",
        generate_text(0, 30),
    ]:
        assert counter.count(binary([text])).tolist() == [len(reference.encode(text))]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=25,
    ),
    st.booleans(),
    st.lists(
        st.text("ab▁é🙂─", max_size=25) | st.text("abé🙂", min_size=40, max_size=80),
        min_size=1,
        max_size=5,
    ),
)
def test_ties_and_unknown_characters_match_reference_in_short_and_long_words(
    scores, byte_fallback, texts
):
    for pieces in (
        scores,
        {"▁": -1.0}
        | {piece: score for piece, score in scores.items() if "▁" not in piece[1:]},
    ):
        vocabulary = UnigramVocabulary(pieces, byte_fallback)
        counter, reference = token_counts._TokenCounter(
            **asdict(vocabulary)
        ), build_reference_unigram_tokenizer(vocabulary)
        assert counter.count(binary(texts)).tolist() == [
            len(reference.encode(text)) for text in texts
        ]
