"""Packing places each chunk exactly once, without gaps, in a near-minimal number of sequences."""

from collections import Counter
from math import ceil
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from recallkit.llm import queries
from recallkit.llm.packing import assemble_sequences, chunk_documents, pack
from recallkit.llm.packing_plan import (
    best_fit_decreasing,
    plan_packing,
    round_up_in_groups,
    iter_slots,
)
from recallkit.llm.tokenizing import vocabulary_path
from tests.llm.brute_force import assert_contiguous_packing, pack_ids, token_ids
from tests.llm.corpora import documents
from tests.support.results import assert_same_rows, rows


def count_sequences(layouts) -> int:
    return sum(count for _, count in layouts)


def test_documents_are_chunked_from_the_end_and_packed_densely(
    spark, corpus_dir, corpus
):
    expected = []
    for doc_id, text in corpus:
        ids = token_ids(text) + [0]
        stops = list(range(len(ids), 0, -2048))[::-1]
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    stop - start,
                    crc32(pack_ids(ids[start:stop])),
                )
            )
    packed_rows = rows(queries.packed_pieces(spark, corpus_dir))
    assert_same_rows([row[:5] for row in packed_rows], expected)
    num_sequences = assert_contiguous_packing(
        [(*row[5:], row[3]) for row in packed_rows], 2048
    )
    assert num_sequences <= ceil(1.005 * sum(row[3] for row in packed_rows) / 2048)


def test_assembled_sequences_contain_each_document_at_its_offset(spark):
    texts = [" a" * n for n in (0, 3, 7, 8, 15, 16, 2, 2)]
    chunks_df = chunk_documents(
        documents(spark, enumerate(texts)),
        vocabulary_path(queries.TOKENIZER_FILE),
        0,
        8,
    )
    chunks_by_doc = {n: [] for n in range(len(texts))}
    for _, doc_ids, offsets, ids in rows(assemble_sequences(pack(chunks_df, 8))):
        for doc_id, start, stop in zip(doc_ids, offsets, [*offsets[1:], 8]):
            chunks_by_doc[doc_id].append(ids[4 * start : 4 * stop])
    for n, text in enumerate(texts):
        sorted_chunks = sorted(
            chunks_by_doc[n],
            key=lambda chunk: (len(chunk), chunk.endswith(pack_ids([0]))),
        )
        assert b"".join(sorted_chunks) == pack_ids(token_ids(text) + [0])


@pytest.mark.usefixtures("many_tasks")
def test_pack_handles_skewed_lengths_and_conflicting_column_names(spark):
    length = when(col("id") % 2 == 0, 33).otherwise(col("id") % 100)
    chunks_df = spark.range(6_000, numPartitions=7).withColumn("length", length)
    packed_df = pack(
        chunks_df.withColumns(
            dict.fromkeys(["rank", "task", "row", "offset"], col("id"))
        ),
        100,
    )
    assert_contiguous_packing(
        rows(packed_df.select("sequence_id", "offset", "length")), 100
    )
    assert_same_rows(
        packed_df.select("id", "rank", "task", "row"), [(n,) * 4 for n in range(6_000)]
    )
    with pytest.raises(ValueError, match="between 1 and 50"):
        pack(chunks_df, 50)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40) | st.integers(1, 10**11)),
    st.integers(1, 30),
    st.floats(0.05, 0.5),
)
def test_plan_has_exactly_one_slot_per_chunk(histogram, groups, small_share):
    layouts = plan_packing(histogram, 60, groups, small_share)
    assert all(0 < sum(lengths) <= 60 and count > 0 for lengths, count in layouts)
    assert {length: end for length, _, end, *_ in iter_slots(layouts)} == histogram


def test_groups_have_equal_cardinality_and_round_up_to_max_length():
    grouped = round_up_in_groups({9: 1, 8: 3, 7: 1, 6: 1, 5: 3}, groups=3)
    assert grouped == {
        9: Counter({9: 1, 8: 2}),
        8: Counter({8: 1, 7: 1, 6: 1}),
        5: Counter({5: 3}),
    }


def test_plan_finds_optimum_missed_by_best_fit_decreasing():
    histogram = {1030: 600, 530: 600, 520: 600, 490: 1_200}
    assert count_sequences(best_fit_decreasing([], histogram, 2048)) == 1_100
    assert count_sequences(plan_packing(histogram, 2048)) == 900
