"""Track each notice's grade history across deliveries, which overwriting the raw tables would otherwise erase."""

from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, row_number

from recallkit.functions.grading import grade_level, grade_name
from recallkit.operators.notices import RAW_NOTICE_KEY
from recallkit.operators.rows import all_not_null
from recallkit.schemas import PRODUCT
from recallkit.session import create_local_dataframe
from recallkit.sources.deliveries import fetch_manifest_files, list_loadable_snapshots
from recallkit.sources.fetch import Fetcher
from recallkit.sources.workbooks import column_value, decode_workbooks
from recallkit.storage.scratch import staged
from recallkit.storage.zone import Zone

GRADE_HISTORY = "notice_history"


def store_grade_history(
    zone: Zone, manifest_df: DataFrame, fetch: Fetcher
) -> DataFrame:
    """Write and return the grade history as an SCD Type 2 table.

    Each row covers an interval of consecutive snapshots in which a notice had the same grade. `valid_to` is
    the first snapshot after the interval, or null if it is still open. A snapshot with an unreadable file
    is skipped entirely, so it neither closes nor opens an interval.
    """
    decoded_df = decode_workbooks(fetch_manifest_files(manifest_df, fetch))
    key_columns = column_value("doc_no", "string").alias("doc_no"), column_value(
        "doc_cycl", "int"
    ).alias("doc_cycl")
    min_level = F.min(grade_level(column_value("rtrvl_rsn_cd", "string"))).alias(
        "level"
    )
    with staged(
        decoded_df.groupBy("uri", "problem", *key_columns).agg(min_level)
    ) as file_grades_df:
        snapshot_ids = list_loadable_snapshots(manifest_df, file_grades_df)
        timeline_rows = [
            (step, *pair)
            for step, pair in enumerate(zip_longest(snapshot_ids, snapshot_ids[1:]))
        ]
        timeline_df = create_local_dataframe(
            zone.spark,
            timeline_rows,
            "step int, snapshot_id bigint, next_snapshot_id bigint",
        )
        product_files_df = manifest_df.filter(col("table_name") == PRODUCT).join(
            timeline_df, "snapshot_id"
        )
        grades_df = (
            file_grades_df.filter(all_not_null(RAW_NOTICE_KEY))
            .join(product_files_df, "uri")
            .groupBy(*RAW_NOTICE_KEY, *timeline_df.columns)
            .agg(F.min("level").alias("level"))
        )
        return zone.replace(GRADE_HISTORY, _build_validity_intervals(grades_df))


def _build_validity_intervals(grades_df: DataFrame) -> DataFrame:
    # Gaps and islands: step minus row number is constant across consecutive steps.
    # Each window partition holds at most one row per snapshot.
    island_id = col("step") - row_number().over(
        Window.partitionBy(*RAW_NOTICE_KEY, "level").orderBy("step")
    )
    intervals_df = (
        grades_df.withColumn("run", island_id)
        .groupBy(*RAW_NOTICE_KEY, "level", "run")
        .agg(
            F.min("snapshot_id").alias("valid_from"),
            max_by("next_snapshot_id", "step").alias("valid_to"),
        )
    )
    return intervals_df.select(
        *RAW_NOTICE_KEY,
        "valid_from",
        "valid_to",
        grade_name(col("level")).alias("risk_grade")
    )
