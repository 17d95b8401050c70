"""Tables maintained from the run history stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, pmod, unix_micros
from pyspark.sql.streaming import StreamingQuery

from recallkit.functions.times import MICROS_PER_SECOND, micros_between
from recallkit.reports.dashboard import (
    STATUS_PANEL,
    get_latest_runs,
    publish_panel,
    publish_preview,
    status_class,
)
from recallkit.schemas import ANALYSIS, FAILURE, HISTORY
from recallkit.storage.zone import Change, Zone
from recallkit.streaming.inputs import read_change_stream
from recallkit.streaming.runner import start_exactly_once_stream, start_stream

FAILURE_BURSTS = "failure_bursts"
BURST_GAP_SECONDS = 7200
DASHBOARD_INTERVAL = "30 seconds"

_DASHBOARD_HISTORY = "shown_history"


def maintain_dashboard(
    history_df: DataFrame,
    zone: Zone,
    trigger_interval: str | None = None,
    panel_zone: Zone | None = None,
) -> StreamingQuery:
    """Maintain the ten latest runs and refresh the preview of the zone's analysis table whenever a run arrives.

    If a separate `panel_zone` is given, the dashboard writes there and only reads `zone`, which the refresh job writes.
    """

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        # IDs are unique within a batch, so take its latest runs before deduplicating to avoid shuffling the rest.
        runs_df = get_latest_runs(batch_df).drop("position")
        if change.table(STATUS_PANEL):
            runs_df = runs_df.unionByName(
                change.read(STATUS_PANEL).select(*runs_df.columns)
            )
        _publish_panels(change, runs_df.dropDuplicates(["id"]), zone)

    return start_exactly_once_stream(
        history_df, panel_zone or zone, STATUS_PANEL, write_batch, trigger_interval
    )


def maintain_zone_dashboard(
    zone: Zone, trigger_interval: str | None = None, panel_zone: Zone | None = None
) -> StreamingQuery:
    """Like `maintain_dashboard`, but for the zone's own history table.

    The stream reads the zone's commits rather than the table directory, which can also contain an uncommitted
    success row from a job that crashed before committing.
    """
    panel_zone = panel_zone or zone

    def process_batch(*_) -> None:
        history_table = zone.table(HISTORY)
        if (
            history_table
            and history_table.paths
            and history_table.paths[-1] != panel_zone.mark(_DASHBOARD_HISTORY)
        ):
            with panel_zone.change() as change:
                _publish_panels(change, zone.read(HISTORY), zone)
                change.marks[_DASHBOARD_HISTORY] = history_table.paths[-1]

    return start_stream(
        read_change_stream(zone),
        panel_zone,
        _DASHBOARD_HISTORY,
        process_batch,
        trigger_interval,
    )


def _publish_panels(change: Change, runs_df: DataFrame, zone: Zone) -> None:
    publish_panel(
        change, STATUS_PANEL, get_latest_runs(runs_df).select("*", status_class())
    )
    if zone.has(ANALYSIS):
        publish_preview(change, zone.read(ANALYSIS))


def maintain_failure_bursts(
    history_df: DataFrame,
    zone: Zone,
    gap_seconds: int = BURST_GAP_SECONDS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row per incident by sessionizing each process's failures with a maximum gap of `gap_seconds`.

    The state holds one aggregate per process and time slot (a tumbling window of `gap_seconds`). Failures in the
    same slot always belong to the same burst, so bursts are built by merging slots, and a late-arriving failure
    can still merge two bursts.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    event_micros = unix_micros("created_at")
    slots_df = (
        history_df.filter((col("status") == FAILURE) & col("created_at").isNotNull())
        .groupBy(
            "process_name",
            (event_micros - pmod(event_micros, gap_micros)).alias("slot"),
        )
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            count("*").alias("failures"),
        )
    )

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        change.replace(FAILURE_BURSTS, _merge_slots(batch_df, gap_micros))

    return start_exactly_once_stream(
        slots_df, zone, FAILURE_BURSTS, write_batch, trigger_interval, "complete"
    )


def _merge_slots(slots_df: DataFrame, gap_micros: int) -> DataFrame:
    # Each window partition holds one row per time slot, regardless of the number of failures.
    window = Window.partitionBy("process_name").orderBy("slot")
    elapsed = micros_between(lag("ended_at").over(window), col("started_at"))
    sessionized_df = slots_df.withColumn("pause", elapsed).withColumn(
        "burst", count_if(col("pause") > gap_micros).over(window)
    )
    bursts_df = sessionized_df.groupBy("process_name", "burst").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("failures").alias("failures"),
    )
    return bursts_df.drop("burst")
