"""Tests for workbook fetching, parsing and type conversion. The corrupt files are synthetic."""

import io
import random
import zipfile
from urllib.error import HTTPError, URLError

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from recallkit.schemas import FILES_SCHEMA, PRODUCT_SCHEMA
from recallkit.session import create_local_dataframe
from recallkit.sources import fetch, queries
from recallkit.sources.deliveries import (
    LANDED_FILES,
    LANDED_MANIFEST,
    fetch_manifest_files,
    land_deliveries,
)
from recallkit.sources.tables import read_deliveries, table_path
from recallkit.streaming.queries import stream_workbook_ingest
from tests.support import plain_workbooks as plain
from tests.support.results import assert_same_rows, rows
from tests.support.xlsx_files import workbook

DECLARED_TYPES = {field.name: field.dataType.simpleString() for field in PRODUCT_SCHEMA}


def create_files_df(spark, *contents):
    return create_local_dataframe(
        spark,
        [(str(n), 200, content) for n, content in enumerate(contents)],
        FILES_SCHEMA,
    )


def test_small_files_are_distributed_across_partitions(spark, sample_dir):
    counts_df = (
        fetch_manifest_files(*read_deliveries(spark, sample_dir))
        .groupBy(spark_partition_id())
        .count()
    )
    assert len(rows(counts_df)) >= min(spark.sparkContext.defaultParallelism, 8)


def test_paths_and_file_uris_are_downloaded(spark, tmp_path):
    file = tmp_path / "자료 1.xlsx"
    file.write_bytes(b"content")
    valid_uris = [str(file), file.as_uri()]
    invalid_uris = [
        str(tmp_path / "absent"),
        str(tmp_path),
        "nosuchscheme://host/file",
        "http://[unclosed",
    ]
    responses_df = fetch.download(
        create_local_dataframe(
            spark, [(uri,) for uri in valid_uris + invalid_uris], "uri string"
        )
    )
    expected = [(uri, 200, b"content", None) for uri in valid_uris] + [
        (uri, None, None, None) for uri in invalid_uris
    ]
    assert_same_rows(responses_df, expected)


@pytest.mark.parametrize(
    ("replies", "expected"),
    [
        ([200], (200, b"content")),
        ([404], (404, None)),
        ([503, None, 200], (200, b"content")),
        ([503] * 3, (503, None)),
    ],
)
def test_downloads_are_retried_only_on_transient_errors(monkeypatch, replies, expected):
    def fake_urlopen(url, timeout):
        assert url == "https://files.invalid/%EC%9E%90%EB%A3%8C%201.xlsx?a=%20"
        status = replies.pop(0)
        if status != 200:
            raise (
                HTTPError(url, status, "refused", None, None)
                if status
                else URLError("no route")
            )
        response = io.BytesIO(b"content")
        response.status = status
        return response

    monkeypatch.setattr(fetch, "urlopen", fake_urlopen)
    monkeypatch.setattr(fetch, "_PAUSE_SECONDS", 0)
    assert (
        fetch._download_with_retries("https://files.invalid/자료 1.xlsx?a=%20")
        == expected
        and not replies
    )


def test_timeout_is_reported_as_fetch_error_not_missing_file(monkeypatch):
    def simulate_timeout(url, timeout):
        raise TimeoutError("timed out")

    monkeypatch.setattr(fetch, "urlopen", simulate_timeout)
    monkeypatch.setattr(fetch, "_PAUSE_SECONDS", 0)
    assert fetch._fetch_uri("https://files.invalid/a.xlsx") == (
        None,
        None,
        "TimeoutError: timed out",
    )


def test_only_complete_snapshots_are_landed(spark, zone, awkward_dir):
    land_deliveries(*read_deliveries(spark, awkward_dir), zone)
    manifest_df = zone.read(LANDED_MANIFEST)
    assert fetch.list_snapshot_ids(manifest_df) == [1, 4, 7]
    assert_same_rows(zone.read(LANDED_FILES).select("uri"), manifest_df.select("uri"))


def test_streaming_ingest_matches_reference_reader(spark, data_dir):
    expected = {
        uri: ("http_error" if status >= 400 else "unreadable", None, None)
        for uri, status, _ in rows(pq.read_table(table_path(data_dir, "source_files")))
    }
    for uri, (_, cells) in plain.sheets(data_dir).items():
        expected[uri] = ("loaded", len({row for row, _ in cells}), len(cells))
    assert_same_rows(
        stream_workbook_ingest(spark, data_dir),
        [(uri, *outcome) for uri, outcome in expected.items()],
    )
