"""Completeness checks and schema drift detection across a series of deliveries.

A file listed in several snapshots is fetched and decoded once; only its summary is joined to the manifest.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    when,
)

from recallkit.operators.joins import skew_safe_lookup
from recallkit.session import create_local_dataframe
from recallkit.sources.fetch import Fetcher, fetch_failure_reason
from recallkit.sources.workbooks import column_evidence, decode_workbooks, infer_types
from recallkit.storage.scratch import materialize, staged
from recallkit.storage.zone import Zone

FETCH_REPORT = "fetch_report"
LANDED_MANIFEST = "manifest"
LANDED_FILES = "files"

_COLUMN_KEY = ["snapshot_id", "table_name", "column_name"]


def fetch_manifest_files(manifest: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Fetch each distinct URI in the manifest once."""
    return fetcher(manifest.select("uri").distinct())


def land_deliveries(manifest: DataFrame, fetcher: Fetcher, zone: Zone) -> DataFrame:
    """Fetch every listed file, then store and return a report with the outcome of each manifest row.

    Manifest rows and files are also written to the zone, for complete snapshots only,
    so that a later load can read them with `make_archive_fetcher`.
    """
    with staged(fetch_manifest_files(manifest, fetcher)) as files, zone.change() as txn:
        txn.replace(FETCH_REPORT, _build_fetch_report(manifest, files))
        txn.replace(
            LANDED_MANIFEST,
            txn.read(FETCH_REPORT).filter("snapshot_ok").select(*manifest.columns),
        )
        txn.replace(
            LANDED_FILES, files.join(txn.read(LANDED_MANIFEST), "uri", "left_semi")
        )
    return zone.read(FETCH_REPORT)


def _build_fetch_report(manifest: DataFrame, files: DataFrame) -> DataFrame:
    content = when(fetch_failure_reason().isNull(), coalesce("content", lit(b"")))
    digests = files.select(
        "uri",
        coalesce(fetch_failure_reason(), lit("ok")).alias("outcome"),
        octet_length(content).cast("bigint").alias("byte_count"),
        sha2(content, 256).alias("sha256"),
    )
    fetch_results = manifest.join(digests, "uri").select(
        "snapshot_id", "table_name", *digests.columns
    )
    snapshot_status = fetch_results.groupBy("snapshot_id").agg(
        bool_and(col("outcome") == "ok").alias("snapshot_ok")
    )
    return skew_safe_lookup(fetch_results, snapshot_status, "snapshot_id")


def list_loadable_snapshots(manifest: DataFrame, files: DataFrame) -> list[int]:
    """Return the IDs of snapshots that list no file with a `problem` in `files`, oldest first."""
    failed_files = files.filter(col("problem").isNotNull()).select("uri", "problem")
    problem_counts = (
        manifest.join(failed_files, "uri", "left")
        .groupBy("snapshot_id")
        .agg(count("problem").alias("problems"))
    )
    return sorted(
        row.snapshot_id for row in problem_counts.filter("problems = 0").collect()
    )


def infer_snapshot_schemas(manifest: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Infer column types for each table and snapshot from the readable files."""
    return _infer_table_column_types(manifest, _profile_file_columns(manifest, fetcher))


def detect_schema_changes(manifest: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Return the columns added, dropped or retyped between consecutive loadable snapshots."""
    column_profiles = materialize(_profile_file_columns(manifest, fetcher))
    snapshot_pairs = create_local_dataframe(
        manifest.sparkSession,
        pairwise(list_loadable_snapshots(manifest, column_profiles)),
        "previous_snapshot_id bigint, snapshot_id bigint",
    )
    column_types = materialize(
        _infer_table_column_types(manifest, column_profiles).select(
            *_COLUMN_KEY, "data_type"
        )
    )
    previous = column_types.withColumnsRenamed(
        {"snapshot_id": "previous_snapshot_id", "data_type": "old_type"}
    )
    current = column_types.withColumnRenamed("data_type", "new_type")
    join_keys = ["snapshot_id", "previous_snapshot_id", "table_name", "column_name"]
    joined = previous.join(snapshot_pairs, "previous_snapshot_id").join(
        current.join(snapshot_pairs, "snapshot_id"), join_keys, "full"
    )
    old_type = col("old_type")
    new_type = col("new_type")
    change = (
        when(old_type.isNull(), "added")
        .when(new_type.isNull(), "dropped")
        .otherwise("retyped")
    )
    return joined.filter(~old_type.eqNullSafe(new_type)).select(
        *join_keys, change.alias("change"), old_type, new_type
    )


def _profile_file_columns(manifest: DataFrame, fetcher: Fetcher) -> DataFrame:
    return column_evidence(
        decode_workbooks(fetch_manifest_files(manifest, fetcher)), ["uri", "problem"]
    )


def _infer_table_column_types(
    manifest: DataFrame, column_profiles: DataFrame
) -> DataFrame:
    return infer_types(
        manifest.join(column_profiles, "uri"), ["snapshot_id", "table_name"]
    ).drop("col_no")
