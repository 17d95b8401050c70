"""Corpus fixtures shared by most operator tests."""

import pytest

from recallkit.sources.tables import table_path
from tests.llm.corpora import documents, make_edge_case_rows, read_table_rows


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus_dir(request, spark, tmp_path_factory) -> str:
    """Return a data directory containing a `documents` table."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    data_dir = str(tmp_path_factory.mktemp(request.param))
    documents(
        spark, make_edge_case_rows() if request.param == "odd" else []
    ).write.parquet(table_path(data_dir, "documents"))
    return data_dir


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[tuple[int | None, str | None]]:
    return read_table_rows(corpus_dir, "documents", "doc_id", "text")
