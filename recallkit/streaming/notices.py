"""Tables maintained from the notice stream. No watermark is set, because late notices must never be dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from recallkit.functions.grading import risk_grade
from recallkit.functions.times import descending_time_key
from recallkit.operators.notices import filter_valid_document_keys
from recallkit.operators.rows import all_not_null, first_per_key
from recallkit.schemas import REQUIRED_PRODUCT_COLUMNS
from recallkit.storage.layout import document_part, touched_parts
from recallkit.storage.zone import Change, Zone
from recallkit.streaming.runner import start_exactly_once_stream

DAILY_GRADES = "daily_grades"
CURRENT_NOTICES = "current_notices"
UNNUMBERED_NOTICES = "unnumbered_notices"


def maintain_daily_grades(
    notices: DataFrame, zone: Zone, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain counts by notification date and risk grade. The state and the table hold at most four rows per day."""
    notified_on = col("ntfctn_dt").cast("date").alias("notified_on")
    counts_df = notices.groupBy(
        notified_on, risk_grade(col("rtrvl_rsn_cd")).alias("risk_grade")
    ).agg(
        count("*").alias("product_rows"),
        count("rtrvl_rsn_cd").alias("hazardous_rows"),
        count_if(~all_not_null(REQUIRED_PRODUCT_COLUMNS)).alias("rejected_rows"),
    )

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        change.replace(DAILY_GRADES, batch_df)

    return start_exactly_once_stream(
        counts_df, zone, DAILY_GRADES, write_batch, trigger_interval, "complete"
    )


def maintain_current_notices(
    notices: DataFrame, zone: Zone, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each document's latest notice (highest `doc_cycl`, then latest notification time) with its risk grade.

    Rows with a null `doc_no` go to a quarantine table. The target table is partitioned by document, and each
    micro-batch reads and rewrites only the affected partitions.
    """
    return start_exactly_once_stream(
        notices, zone, CURRENT_NOTICES, _upsert_current, trigger_interval
    )


def _upsert_current(change: Change, notices: DataFrame) -> None:
    graded_df = notices.withColumn("risk_grade", risk_grade(col("rtrvl_rsn_cd")))
    change.ensure(CURRENT_NOTICES, graded_df.schema)
    change.append(UNNUMBERED_NOTICES, notices.filter(col("doc_no").isNull()))
    cycle = col("doc_cycl").cast("bigint")
    sort_keys = [cycle.isNull(), -cycle, descending_time_key(col("ntfctn_dt"))]
    partition_expr = document_part(change)
    updates_df = graded_df.filter(col("doc_no").isNotNull())
    partitions = touched_parts(updates_df, partition_expr)
    combined_df = filter_valid_document_keys(
        change.read(CURRENT_NOTICES, partitions).unionByName(updates_df)
    )
    change.replace_parts(
        CURRENT_NOTICES,
        partitions,
        first_per_key(combined_df, ["document"], sort_keys),
        partition_expr,
    )
