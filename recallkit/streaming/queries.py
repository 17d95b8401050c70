"""Streaming jobs run as backfills. Each replays the input tables of a data directory into a new zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recallkit.operators.notices import RecallTables
from recallkit.plans.analysis import store_analysis
from recallkit.plans.dataset import EXAMPLE_COLUMNS
from recallkit.plans.load import Zones
from recallkit.reports.dashboard import STATUS_PANEL
from recallkit.schemas import ANALYSIS, DATASET, MANIFEST_SCHEMA
from recallkit.sources.fetch import list_snapshot_ids
from recallkit.sources.tables import (
    RAW_INPUTS,
    create_scratch_zone,
    read_deliveries,
    read_recalls,
)
from recallkit.storage.scratch import new_scratch_location
from recallkit.streaming.analysis import maintain_analysis, maintain_dataset
from recallkit.streaming.deliveries import (
    CYCLES,
    WORKBOOKS,
    ingest_on_arrival,
    refresh_on_arrival,
)
from recallkit.streaming.inputs import read_parquet_stream, read_backfill_stream
from recallkit.streaming.notices import (
    CURRENT_NOTICES,
    DAILY_GRADES,
    maintain_current_notices,
    maintain_daily_grades,
)
from recallkit.streaming.runs import (
    FAILURE_BURSTS,
    maintain_dashboard,
    maintain_failure_bursts,
)


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one audited refresh per snapshot and return the outcome of each cycle.

    Snapshots are delivered one at a time, and the stream resumes from its checkpoint for each.
    """
    manifest_df, fetch = read_deliveries(spark, data_dir)
    zones = Zones(create_scratch_zone(spark), create_scratch_zone(spark))
    landing_dir = new_scratch_location(spark)
    for snapshot_id in list_snapshot_ids(manifest_df) or [None]:
        manifest_df.filter(col("snapshot_id") == snapshot_id).write.parquet(
            f"{landing_dir}/{snapshot_id}"
        )
        refresh_on_arrival(
            read_parquet_stream(spark, landing_dir, MANIFEST_SCHEMA), zones, fetch
        ).awaitTermination()
    return zones.analysis.read(CYCLES)


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks as they arrive and return the outcome for each file."""
    zone = create_scratch_zone(spark)
    ingest_on_arrival(
        read_backfill_stream(spark, data_dir, "source_files"), zone
    ).awaitTermination()
    return zone.read(WORKBOOKS)


def stream_risk_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table from separate, out-of-order streams of notices, inspections and companies."""
    zone = create_scratch_zone(spark)
    streams = RecallTables(
        **{
            table: read_backfill_stream(spark, data_dir, name)
            for table, name in RAW_INPUTS.items()
        }
    )
    maintain_analysis(streams, zone).awaitTermination()
    return zone.read(ANALYSIS)


def stream_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new training examples as failed inspections arrive."""
    zone = create_scratch_zone(spark)
    static = read_recalls(spark, data_dir)
    tables = RecallTables(
        static.product,
        read_backfill_stream(spark, data_dir, "recall_inspection"),
        static.company,
    )
    maintain_dataset(tables, zone).awaitTermination()
    return zone.read(DATASET).select("id", *EXAMPLE_COLUMNS)


def stream_daily_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily recall counts per risk grade as notices arrive."""
    zone = create_scratch_zone(spark)
    maintain_daily_grades(
        read_backfill_stream(spark, data_dir, "recall_product"), zone
    ).awaitTermination()
    return zone.read(DAILY_GRADES)


def stream_current_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest notice for each document as notices arrive."""
    zone = create_scratch_zone(spark)
    maintain_current_notices(
        read_backfill_stream(spark, data_dir, "recall_product"), zone
    ).awaitTermination()
    return zone.read(CURRENT_NOTICES)


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both dashboard panels from the run history stream and return the status panel."""
    zone = create_scratch_zone(spark)
    store_analysis(zone, read_recalls(spark, data_dir))
    maintain_dashboard(
        read_backfill_stream(spark, data_dir, "run_history"), zone
    ).awaitTermination()
    return zone.read(STATUS_PANEL)


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures from the run history stream into incidents."""
    zone = create_scratch_zone(spark)
    maintain_failure_bursts(
        read_backfill_stream(spark, data_dir, "run_history"), zone
    ).awaitTermination()
    return zone.read(FAILURE_BURSTS)
