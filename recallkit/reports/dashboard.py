"""Dashboard panels for the latest runs and a preview of the analysis table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    desc_nulls_last,
    posexplode,
    sort_array,
    struct,
    substring_index,
    when,
)

from recallkit.functions.times import to_local_time
from recallkit.schemas import SUCCESS
from recallkit.session import create_local_dataframe
from recallkit.storage.export import export_json_lines
from recallkit.storage.zone import Change

STATUS_PANEL = "latest_runs"
PREVIEW_PANEL = "risk_preview"
STATUS_ROWS = 10
PREVIEW_ROWS = 100
DISPLAY_TIMEZONE = "Asia/Seoul"


def get_latest_runs(history_df: DataFrame, limit: int = STATUS_ROWS) -> DataFrame:
    """Return the latest runs with a 1-based `position`, by descending `created_at` (nulls last) and then `id`."""
    latest_df = history_df.orderBy(desc_nulls_last("created_at"), desc("id")).limit(
        limit
    )
    sorted_runs = sort_array(
        collect_list(struct("created_at", "id", struct("*").alias("run"))), asc=False
    )
    ranked_df = latest_df.agg(sorted_runs.alias("runs")).select(
        posexplode("runs.run").alias("place", "run")
    )
    return ranked_df.select((col("place") + 1).alias("position"), "run.*")


def status_class(success_status: str = SUCCESS) -> Column:
    """Return a run's CSS class: success if its status exactly matches `success_status`, otherwise error."""
    return (
        when(col("status") == success_status, "status-success")
        .otherwise("status-error")
        .alias("status_class")
    )


def format_run_statuses(
    history_df: DataFrame,
    timezone: str = DISPLAY_TIMEZONE,
    success_status: str = SUCCESS,
) -> DataFrame:
    """Return each run with its CSS class and its timestamp formatted in the display time zone."""
    local_time = substring_index(
        to_local_time(col("created_at"), timezone).cast("string"), ".", 1
    )
    return history_df.select(
        "id",
        "process_name",
        "status",
        status_class(success_status),
        local_time.alias("local_time"),
    )


def publish_panel(change: Change, panel_name: str, df: DataFrame) -> DataFrame:
    """Write a panel as a table, export it as JSON Lines for the dashboard and return the stored rows."""
    change.replace(panel_name, df)
    export_json_lines(change, panel_name, change.read(panel_name))
    return change.read(panel_name)


def publish_preview(change: Change, analysis_df: DataFrame) -> DataFrame:
    """Publish up to `PREVIEW_ROWS` arbitrary rows from a stored analysis table."""
    # take() stops scanning once it has enough rows, whereas writing a limit() would open every file.
    preview_df = create_local_dataframe(
        change.spark, analysis_df.take(PREVIEW_ROWS), analysis_df.schema
    )
    return publish_panel(change, PREVIEW_PANEL, preview_df.coalesce(1))
