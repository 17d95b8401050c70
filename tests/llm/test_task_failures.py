"""Token stores, digest indexes and packing results stay correct when tasks fail midway and are retried."""

import pytest

from recallkit.llm.digest_index import DigestIndex, deduplicate_with_index
from recallkit.llm.packing import pack
from recallkit.llm.queries import TOKENIZER_FILE
from recallkit.llm.token_store import write_tokens
from recallkit.llm.tokenizing import vocabulary_path
from tests.llm.brute_force import assert_contiguous_packing, pack_ids, token_ids
from tests.llm.corpora import documents, generate_text
from tests.support.results import assert_same_rows, rows
from tests.test_task_failures import dying_once

TEXTS = [generate_text(n % 40, 30) for n in range(60)]


@pytest.fixture(autouse=True)
def small_batches(settings, many_tasks):
    settings(spark_sql_execution_arrow_maxRecordsPerBatch="5")


def test_token_stream_is_complete_after_task_retry(spark, tmp_path):
    docs = dying_once(documents(spark, enumerate(TEXTS)))
    stored_df = write_tokens(
        docs, str(tmp_path), vocabulary_path(TOKENIZER_FILE), 2
    ).documents()
    stream = b"".join(ids for _, ids in sorted(rows(stored_df.select("start", "ids"))))
    assert stream == pack_ids(
        [token for text in TEXTS for token in (*token_ids(text), 2)]
    )


def test_each_text_is_indexed_once_after_task_retry(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    expected = [(n,) for n in range(20, 60)]
    assert_same_rows(
        deduplicate_with_index(
            dying_once(documents(spark, enumerate(TEXTS))), index
        ).select("doc_id"),
        expected,
    )
    assert_same_rows(index.entries().select("keep_id"), expected)


def test_each_chunk_is_packed_once_after_task_retry(spark):
    packed_df = pack(
        dying_once(
            spark.range(500, numPartitions=4).selectExpr("id", "id % 20 + 1 AS length")
        ),
        20,
    )
    assert_contiguous_packing(
        rows(dying_once(packed_df).select("sequence_id", "offset", "length")), 20
    )
    assert_same_rows(packed_df.select("id"), spark.range(500))
