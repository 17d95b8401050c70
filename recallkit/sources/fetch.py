"""Fetch the files listed in a manifest on the executors.

A fetcher takes rows with a `uri` and adds `http_status` and `content`; both are null for a missing file.
It also adds `fetch_error`, which holds the error message if the server was unreachable.
"""

import os
import time
from collections.abc import Callable, Iterator
from http.client import HTTPException, InvalidURL
from math import ceil
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.types import StructType

from recallkit.operators.rows import union_by_name
from recallkit.schemas import FILES_SCHEMA
from recallkit.session import shuffle_partitions

type Fetcher = Callable[[DataFrame], DataFrame]

MISSING = "missing"
HTTP_ERROR = "http_error"
UNREACHABLE = "unreachable"

_FILES_PER_TASK = 128
_TASKS_PER_CORE = 8
_MAX_ATTEMPTS = 3
_PAUSE_SECONDS = 2
_TIMEOUT_SECONDS = 30


class DeliveryError(RuntimeError):
    """Non-retryable error raised when a delivery cannot be loaded."""


class UnreachableError(ConnectionError):
    """Retryable error raised when a delivery's server does not respond."""


def make_archive_fetcher(files: DataFrame) -> Fetcher:
    """Return a fetcher backed by a table of (uri, http_status, content) with one row per URI."""

    def fetch(listing: DataFrame) -> DataFrame:
        # Unlike an outer join, this lets Spark broadcast a small listing, so unlisted files are never shuffled.
        matched = listing.join(files.select(*FILES_SCHEMA.names), "uri")
        unmatched = listing.join(files, "uri", "left_anti")
        return with_fetch_error(union_by_name([matched, unmatched])).repartition(
            file_partition_count(listing)
        )

    return fetch


def download(listing: DataFrame) -> DataFrame:
    """Fetch files from HTTP(S) URLs, or from paths and filesystem URIs accessible to every executor."""
    output_schema = StructType(
        [*listing.schema, FILES_SCHEMA["http_status"], FILES_SCHEMA["content"]]
    )
    output_schema.add("fetch_error", "string")
    return listing.repartition(file_partition_count(listing)).mapInArrow(
        _download_batches, output_schema
    )


def file_partition_count(files: DataFrame) -> int:
    """Choose the partition count for a DataFrame with one row per file.

    Spark sizes partitions by bytes, a poor proxy for cost: a URI is tiny, and a compressed workbook is slow to decode.
    """
    file_count = files.count()
    cores = files.sparkSession.sparkContext.defaultParallelism
    max_partitions = max(
        _TASKS_PER_CORE * cores, shuffle_partitions(files.sparkSession)
    )
    return max(
        1,
        min(file_count, cores),
        min(ceil(file_count / _FILES_PER_TASK), max_partitions),
    )


def repartition_archive(files: DataFrame) -> DataFrame:
    """Repartition a stored table of workbooks, unless it already has at least one input file per core."""
    if len(files.inputFiles()) >= files.sparkSession.sparkContext.defaultParallelism:
        return files
    return files.repartition(file_partition_count(files))


def with_fetch_error(files: DataFrame) -> DataFrame:
    """Add a null `fetch_error` column if absent, since files that were not downloaded have no transport errors."""
    return (
        files
        if "fetch_error" in files.columns
        else files.withColumn("fetch_error", lit(None).cast("string"))
    )


def fetch_failure_reason() -> Column:
    """Return a fetched row's failure reason: `unreachable`, `missing`, `http_error`, or null on success."""
    status = col("http_status")
    has_fetch_error = isnotnull("fetch_error")
    return (
        when(has_fetch_error, UNREACHABLE)
        .when(status.isNull(), MISSING)
        .when(status >= 400, HTTP_ERROR)
    )


def require_available(listing: DataFrame, fetcher: Fetcher) -> None:
    """Fetch the listed files without decoding. If any fail, raise `DeliveryError` with the lowest-sorting failed URI."""
    failed_uri = (
        fetcher(listing)
        .filter(fetch_failure_reason().isNotNull())
        .agg(F.min("uri"))
        .first()[0]
    )
    if failed_uri is not None:
        raise DeliveryError(failed_uri)


def list_snapshot_ids(manifest: DataFrame) -> list[int]:
    """Return the manifest's snapshot IDs, oldest first."""
    return sorted(
        row.snapshot_id for row in manifest.select("snapshot_id").distinct().collect()
    )


def get_snapshot_listing(
    manifest: DataFrame, snapshot_id: int | None = None
) -> DataFrame:
    """Return the (table_name, uri) rows of a snapshot, defaulting to the latest."""
    if snapshot_id is None:
        snapshot_id = manifest.agg(F.max("snapshot_id")).first()[0]
    return manifest.filter(col("snapshot_id") == snapshot_id).select(
        "table_name", "uri"
    )


def _download_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, uri in enumerate(batch["uri"].to_pylist()):
            status, content, error = _fetch_uri(uri)
            output_batch = batch.slice(index, 1).append_column(
                "http_status", pa.array([status], pa.int32())
            )
            output_batch = output_batch.append_column(
                "content", pa.array([content], pa.binary())
            )
            yield output_batch.append_column(
                "fetch_error", pa.array([error], pa.string())
            )


def _fetch_uri(uri: str) -> tuple[int | None, bytes | None, str | None]:
    """Fetch one file and return its status, content and transport error. A malformed URI is treated as missing."""
    try:
        return (
            *(
                _download_with_retries(uri)
                if urlsplit(uri).scheme in ("http", "https")
                else _read(uri)
            ),
            None,
        )
    except (ValueError, InvalidURL):
        return None, None, None
    except (OSError, HTTPException) as error:
        return None, None, f"{type(error).__name__}: {error}"


def _download_with_retries(url: str) -> tuple[int, bytes | None]:
    """Download a URL, retrying on 5xx responses and connection errors."""
    for attempts_left in reversed(range(_MAX_ATTEMPTS)):
        try:
            with urlopen(
                quote(url, safe="%/:?#[]@!$&'()*+,;="), timeout=_TIMEOUT_SECONDS
            ) as response:
                return response.status, response.read()
        except HTTPError as http_error:
            if http_error.code < 500 or not attempts_left:
                return http_error.code, None
        except (OSError, HTTPException):
            if not attempts_left:
                raise
        time.sleep(_PAUSE_SECONDS)


def _read(location: str) -> tuple[int | None, bytes | None]:
    filesystem, path = FileSystem.from_uri(
        location if urlsplit(location).scheme else os.path.abspath(location)
    )
    if not filesystem.get_file_info(path).is_file:
        return None, None
    with filesystem.open_input_file(path) as file:
        return 200, file.read()
