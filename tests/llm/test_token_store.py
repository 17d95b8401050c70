"""Grammar compression and token stores round-trip token IDs losslessly and support random access."""

from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from recallkit.llm import queries
from recallkit.llm.grammar import compress
from recallkit.llm.token_store import TokenStore, write_tokens
from recallkit.llm.tokenizing import vocabulary_path
from tests.llm.brute_force import pack_ids, token_ids
from tests.llm.corpora import documents, generate_text
from tests.support.results import assert_same_rows, rows


def test_documents_are_stored_in_order_with_their_token_ids(spark, corpus_dir, corpus):
    stored = sorted(
        rows(queries.stored_tokens(spark, corpus_dir)), key=lambda row: row[1]
    )
    expected = [
        (doc_id, len(ids), crc32(pack_ids(ids)))
        for doc_id, text in corpus
        for ids in [token_ids(text) + [2]]
    ]
    assert_same_rows([(doc_id, *rest) for doc_id, _, *rest in stored], expected)
    assert [row[0] for row in stored] == sorted(
        (row[0] for row in stored), key=lambda n: (n is not None, n or 0)
    )
    assert [row[1] for row in stored] == list(
        accumulate((row[2] for row in stored), initial=0)
    )[:-1]


@pytest.mark.usefixtures("many_tasks")
def test_reopened_store_reads_ranges_across_shards_and_partitions(spark, tmp_path):
    texts = [generate_text(n % 9, n, vocabulary=12) for n in range(200)]
    tokenizer_path = vocabulary_path(queries.TOKENIZER_FILE)
    stream = [token for text in texts for token in (*token_ids(text), 50_256)]
    write_tokens(
        documents(spark, enumerate(texts)),
        str(tmp_path),
        tokenizer_path,
        50_256,
        shard_tokens=1_000,
    )
    store = TokenStore(spark, str(tmp_path))
    assert (
        store.n_tokens == len(stream)
        and 1 < store.shards.select("part").distinct().count() < store.shards.count()
    )
    for start, stop in [
        (0, 1),
        (777, 777),
        (5_003, 21_007),
        (len(stream) - 3, len(stream) + 50),
    ]:
        assert b"".join(
            ids for _, ids in sorted(rows(store.read_range(start, stop)))
        ) == pack_ids(stream[start:stop])
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, []), str(tmp_path), tokenizer_path, 2)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 7, 2**30]), min_size=1, max_size=60),
    st.integers(1, 9),
    st.data(),
)
def test_grammar_round_trips_full_input_and_slices(pattern, repeats, data):
    ids = np.array(pattern * repeats, np.uint32)
    grammar = compress(ids, min_uses=2, min_gain=0)
    assert grammar.expand().tolist() == ids.tolist()
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_merges_most_frequent_pair_first_and_compresses_repeats():
    grammar = compress(np.array([1, 2, 3] * 4 + [2, 3, 9] * 2))
    assert grammar.rules[0].tolist() == [2, 3] and grammar.rule_lengths[0] == 2
    for ids in (
        np.zeros(4_096, int),
        np.tile(np.random.default_rng(0).integers(0, 50_000, 200), 40),
    ):
        grammar = compress(ids)
        assert len(grammar.sequence) < 20 and len(grammar.rules) < 220
