"""Tests for deduplication within and across batches using the digest index."""

import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recallkit.llm import queries
from recallkit.llm.digest_index import DigestIndex, deduplicate_with_index, text_digest
from recallkit.sources.tables import table_path
from recallkit.statements import load_statement
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, documents
from tests.support.results import assert_same_rows, get_physical_plan

DEDUP_RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_dedup_results_match_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(table_path(corpus_dir, "documents")))
        expected = pa.table(conn.sql(load_statement("exact_copies")))
    assert_same_rows(queries.exact_copies(spark, corpus_dir), expected)


def test_reopened_index_rejects_duplicates_and_batch_replay_is_idempotent(
    spark, tmp_path
):
    index_path = str(tmp_path / "the index's folder")
    first_result_df = DigestIndex(spark, index_path, buckets=4).admit(
        documents(spark, [(1, "old"), (2, "OLD"), (3, "É")])
    )
    second_batch_df = documents(
        spark, [(10, "Old"), (11, "new"), (12, "new"), (13, "é")]
    )
    for _ in range(2):
        index = DigestIndex(spark, index_path, buckets=99)
        expected = [
            (10, 2, 1, False),
            (11, 12, 2, False),
            (12, 12, 2, True),
            (13, 13, 1, True),
        ]
        assert_same_rows(
            index.admit(second_batch_df).select(DEDUP_RESULT_COLUMNS), expected
        )
    assert_same_rows(index.entries().select("keep_id"), [(2,), (3,), (12,), (13,)])
    assert_same_rows(
        first_result_df.select(DEDUP_RESULT_COLUMNS),
        [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)],
    )
    assert index.buckets == 4 and not [
        table for table in spark.catalog.listTables() if not table.isTemporary
    ]


@pytest.mark.usefixtures("many_tasks")
def test_index_is_sorted_and_not_shuffled_in_join(spark, sample_dir, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path))
    docs_df = queries.read_corpus(spark, sample_dir, "documents")
    index.admit(docs_df)
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert len(digests_per_file) == index.buckets and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    plan = get_physical_plan(
        index.unseen(docs_df.select(text_digest().alias("digest"))), capsys
    )
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_keeps_one_row_per_text_and_preserves_columns(spark, tmp_path):
    input_rows = [
        *((i, "hot") for i in range(300)),
        (299, "hot"),
        (5, "own"),
        (None, "nameless"),
        (6, None),
        (7, ""),
    ]
    deduplicated_df = deduplicate_with_index(
        documents(spark, input_rows), DigestIndex(spark, str(tmp_path))
    )
    assert_same_rows(
        deduplicated_df,
        [
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in [(299, "hot"), (5, "own"), (None, "nameless"), (7, "")]
        ],
    )
