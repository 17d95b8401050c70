"""Refresh cycle: load a delivery, validate it if the load succeeded, and prune old findings."""

from functools import partial

from pyspark.sql import DataFrame

from recallkit.functions.times import Clock, system_clock
from recallkit.plans.ingest import ingest_workbooks
from recallkit.plans.load import DatasetMode, Zones, run_load
from recallkit.plans.validation import prune_findings, run_validation
from recallkit.schemas import RAW_SCHEMAS
from recallkit.sources.fetch import Fetcher, download, get_snapshot_listing


def load_delivery(
    listing_df: DataFrame,
    zones: Zones,
    fetch: Fetcher = download,
    clock: Clock = system_clock,
    ticket: str | None = None,
    dataset: DatasetMode = DatasetMode.APPEND,
) -> int:
    """Load the workbooks in a (table_name, uri) listing and return the number of examples added."""
    return run_load(
        zones,
        partial(ingest_workbooks, listing_df, fetch, required=RAW_SCHEMAS),
        clock,
        ticket,
        dataset,
    )


def refresh(
    manifest_df: DataFrame,
    zones: Zones,
    fetch: Fetcher = download,
    clock: Clock = system_clock,
    dataset: DatasetMode = DatasetMode.APPEND,
) -> DataFrame:
    """Run one refresh cycle on the manifest's latest snapshot and return its findings.

    If the load fails, the error is recorded and re-raised and validation is skipped. Old findings are always pruned.
    """
    try:
        load_delivery(
            get_snapshot_listing(manifest_df), zones, fetch, clock, dataset=dataset
        )
        return run_validation(zones, clock)
    finally:
        prune_findings(zones.analysis, clock())
