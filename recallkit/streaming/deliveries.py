"""Streaming ingestion of deliveries, either full snapshots or individual workbooks."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, when
from pyspark.sql.streaming import StreamingQuery

from recallkit.functions.times import Clock, system_clock
from recallkit.plans.audit import settle, settled_status
from recallkit.plans.load import DatasetMode, Zones
from recallkit.plans.refresh import load_delivery
from recallkit.plans.validation import prune_findings, run_validation
from recallkit.schemas import (
    ANALYSIS,
    COMPANY,
    DATASET,
    FAILURE,
    INSPECTION,
    LOAD_PROCESS,
    PRODUCT,
    SUCCESS,
    VALIDATION_PROCESS,
)
from recallkit.sources.fetch import (
    DeliveryError,
    Fetcher,
    UnreachableError,
    download,
    file_partition_count,
    list_snapshot_ids,
    get_snapshot_listing,
)
from recallkit.sources.workbooks import cell_rows, decode_workbooks
from recallkit.sources.xlsx import HEADER_ROW
from recallkit.storage.scratch import staged
from recallkit.storage.zone import Change, Zone
from recallkit.streaming.runner import start_exactly_once_stream, start_stream

CYCLES = "refresh_cycles"
CELLS = "workbook_cells"
WORKBOOKS = "workbooks"
QUARANTINED_WORKBOOKS = "quarantined_workbooks"
REFRESH_INTERVAL = "1 hour"
DOWNLOAD_TRIES = 5

_FAILED_DOWNLOADS = "failed_downloads"
_LAST_SNAPSHOT = "last_snapshot"
_COUNTED_TABLES = {
    "product_rows": PRODUCT,
    "inspection_rows": INSPECTION,
    "company_rows": COMPANY,
    "analysis_rows": ANALYSIS,
    "dataset_rows": DATASET,
}

log = logging.getLogger(__name__)


def refresh_on_arrival(
    manifest_stream: DataFrame,
    zones: Zones,
    fetch: Fetcher = download,
    clock: Clock = system_clock,
    every: str | None = None,
    dataset: DatasetMode = DatasetMode.APPEND,
) -> StreamingQuery:
    """Run one refresh cycle per incoming snapshot and log each in the `refresh_cycles` table.

    A snapshot's rows must arrive in the same batch. Snapshots no newer than the last processed one are ignored.
    An invalid delivery is recorded and skipped. Any other error, such as a download timeout, is recorded and
    stops the stream, which resumes from the unfinished step on restart.
    """

    def process_batch(manifest_df: DataFrame, _: int) -> None:
        for snapshot_id in list_snapshot_ids(manifest_df):
            last_snapshot_id = zones.analysis.mark(_LAST_SNAPSHOT)
            if last_snapshot_id is None or snapshot_id > last_snapshot_id:
                _run_cycle(
                    get_snapshot_listing(manifest_df, snapshot_id),
                    zones,
                    fetch,
                    clock,
                    str(snapshot_id),
                    dataset,
                )
                _log_cycle(zones.analysis, snapshot_id)

    return start_stream(manifest_stream, zones.analysis, CYCLES, process_batch, every)


def _run_cycle(
    listing_df: DataFrame,
    zones: Zones,
    fetch: Fetcher,
    clock: Clock,
    idempotency_key: str,
    dataset: DatasetMode,
) -> None:
    if not settled_status(zones.analysis, LOAD_PROCESS, idempotency_key):
        try:
            load_delivery(listing_df, zones, fetch, clock, idempotency_key, dataset)
        except DeliveryError:
            log.warning("passing over the broken snapshot %s", idempotency_key)
        except UnreachableError:
            if _record_failure_and_check_retry(zones.analysis, idempotency_key):
                raise
    load_succeeded = (
        settled_status(zones.analysis, LOAD_PROCESS, idempotency_key) == SUCCESS
    )
    if load_succeeded and not settled_status(
        zones.analysis, VALIDATION_PROCESS, idempotency_key
    ):
        run_validation(zones, clock, idempotency_key)
    prune_findings(zones.analysis, clock())


def _record_failure_and_check_retry(zone: Zone, idempotency_key: str) -> bool:
    """Record a failed download and return whether to retry.

    After `DOWNLOAD_TRIES` attempts the load is marked as failed, so an unreachable server cannot block later snapshots.
    """
    last_failed_key, _, attempts = (zone.mark(_FAILED_DOWNLOADS) or "").rpartition(":")
    attempts = int(attempts) + 1 if last_failed_key == idempotency_key else 1
    with zone.change() as change:
        change.marks[_FAILED_DOWNLOADS] = f"{idempotency_key}:{attempts}"
        if attempts >= DOWNLOAD_TRIES:
            settle(change, LOAD_PROCESS, idempotency_key, FAILURE)
    return attempts < DOWNLOAD_TRIES


def _log_cycle(zone: Zone, snapshot_id: int) -> None:
    status_columns = {
        "etl_status": LOAD_PROCESS,
        "validation_status": VALIDATION_PROCESS,
    }
    cycle_df = zone.spark.range(1, numPartitions=1).select(
        lit(snapshot_id).cast("bigint").alias("snapshot_id"),
        *(
            lit(settled_status(zone, process, str(snapshot_id)))
            .cast("string")
            .alias(name)
            for name, process in status_columns.items()
        ),
        *(
            (
                zone.read(table).agg(count("*")).scalar()
                if zone.has(table)
                else lit(0).cast("bigint")
            ).alias(name)
            for name, table in _COUNTED_TABLES.items()
        ),
    )
    with zone.change() as change:
        change.append(CYCLES, cycle_df)
        change.marks[_LAST_SNAPSHOT] = snapshot_id


def ingest_on_arrival(
    files: DataFrame, zone: Zone, every: str | None = None
) -> StreamingQuery:
    """Append the cells from a stream of (uri, http_status, content) files, and quarantine unreadable files.

    The `workbooks` table records one row per file with its outcome. URIs already in that table are skipped.
    """
    return start_exactly_once_stream(files, zone, WORKBOOKS, _ingest_batch, every)


def _ingest_batch(change: Change, files: DataFrame) -> None:
    # A single shuffle of the workbook contents both deduplicates by URI and distributes the decoding work.
    new_files_df = files.repartition(file_partition_count(files), "uri").dropDuplicates(
        ["uri"]
    )
    if change.table(WORKBOOKS):
        new_files_df = new_files_df.join(change.read(WORKBOOKS), "uri", "left_anti")
    with staged(decode_workbooks(new_files_df)) as sheets_df:
        cell_count = when(col("row_no") > HEADER_ROW, size("cells")).when(
            col("row_no") == HEADER_ROW, 0
        )
        outcomes_df = sheets_df.groupBy(
            "uri", coalesce("problem", lit("loaded")).alias("outcome")
        ).agg(
            F.sum((cell_count > 0).cast("int")).alias("row_count"),
            F.sum(cell_count).alias("cell_count"),
        )
        quarantined_df = sheets_df.filter(col("problem").isNotNull()).select(
            "uri", "problem", "detail"
        )
        change.append_all(
            {
                CELLS: cell_rows(sheets_df),
                WORKBOOKS: outcomes_df,
                QUARANTINED_WORKBOOKS: quarantined_df,
            }
        )
