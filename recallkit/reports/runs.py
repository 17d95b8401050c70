"""Refresh health reports built from the run history.

The history has only a few process names, so order-dependent logic uses `look_back`
instead of a window partitioned by that low-cardinality key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    min_by,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from recallkit.functions.text import trimmed_or_null
from recallkit.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    to_local_time,
)
from recallkit.operators.ordered import look_back
from recallkit.operators.rows import all_not_null
from recallkit.schemas import FAILURE, LOAD_PROCESS, SUCCESS, VALIDATION_PROCESS

STALE_AFTER_SECONDS = 7200

# Regex replacements for the variable parts of error messages, so failures with the same cause group together.
_MESSAGE_NORMALIZATION_RULES = {r"\b\w+://\S+": "<uri>", r"\d+": "<n>", r"\s+": " "}


def daily_health(history: DataFrame) -> DataFrame:
    """Return run counts, failure rate and last error per UTC day and process."""
    failed = col("status") == FAILURE
    successes = count_if(col("status") == SUCCESS)
    failures = count_if(failed)
    last_failure = F.max(when(failed, struct("created_at", "id", "error_message")))
    return history.groupBy(
        to_local_time(col("created_at")).cast("date").alias("run_date"), "process_name"
    ).agg(
        count("*").alias("runs"),
        successes.alias("successes"),
        failures.alias("failures"),
        try_divide(failures, successes + failures).alias("failure_rate"),
        last_failure["error_message"].alias("last_error"),
    )


def failure_causes(history: DataFrame) -> DataFrame:
    """Group failures by process and `cause`: the error message with URIs and numbers masked, or null if blank."""
    cause = col("error_message")
    for pattern, placeholder in _MESSAGE_NORMALIZATION_RULES.items():
        cause = regexp_replace(cause, pattern, placeholder)
    failures = history.filter(col("status") == FAILURE).withColumn("cause", cause)
    return failures.groupBy(
        "process_name", trimmed_or_null("cause").alias("cause")
    ).agg(
        count("*").alias("failures"),
        F.min("created_at").alias("first_seen_at"),
        F.max("created_at").alias("last_seen_at"),
        max_by("error_message", struct("created_at", "id")).alias("last_message"),
    )


def failure_streaks(history: DataFrame) -> DataFrame:
    """Return each process's streaks of consecutive failures, with the time of the success that ended each one."""
    outcomes = history.filter(
        all_not_null(["process_name", "created_at"])
        & col("status").isin(SUCCESS, FAILURE)
    )
    runs = outcomes.select(
        "process_name",
        "created_at",
        "id",
        (col("status") == SUCCESS).alias("succeeded"),
    )
    succeeded = col("succeeded")
    # Gaps and islands: a streak and the success that ends it share the same count of preceding successes.
    runs_with_streak = look_back(
        runs,
        ["process_name"],
        ["created_at", "id"],
        totals={"streak": succeeded.cast("int")},
    )
    streaks = runs_with_streak.groupBy("process_name", "streak").agg(
        min_by("id", struct("created_at", "id")).alias("first_id"),
        F.min("created_at").alias("started_at"),
        count_if(~succeeded).alias("failures"),
        F.max(when(succeeded, col("created_at"))).alias("recovered_at"),
    )
    recovery_seconds = seconds_between(col("started_at"), col("recovered_at"))
    return (
        streaks.filter("failures > 0")
        .withColumn("recovery_seconds", recovery_seconds)
        .drop("streak")
    )


def find_stale_periods(
    history: DataFrame, threshold_seconds: int = STALE_AFTER_SECONDS
) -> DataFrame:
    """Find gaps over `threshold_seconds` between consecutive successful loads, with the failure count in each."""
    loads = history.filter(
        (col("process_name") == LOAD_PROCESS) & col("created_at").isNotNull()
    )
    loads_by_timestamp = loads.groupBy("created_at").agg(
        F.max(when(col("status") == SUCCESS, col("created_at"))).alias("success"),
        count_if(col("status") == FAILURE).alias("failures"),
    )
    gaps = (
        look_back(
            loads_by_timestamp, [], ["created_at"], latest={"gap_start": col("success")}
        )
        .groupBy("gap_start")
        .agg(
            F.max("success").alias("gap_end"),
            F.sum(when(col("success").isNull(), col("failures")).otherwise(0)).alias(
                "failed_runs"
            ),
        )
    )
    start, end = col("gap_start"), col("gap_end")
    return gaps.filter(
        micros_between(start, end) > threshold_seconds * MICROS_PER_SECOND
    ).select(
        start, end, seconds_between(start, end).alias("gap_seconds"), "failed_runs"
    )


def ungated_validations(history: DataFrame) -> DataFrame:
    """Return validations whose latest load, at or before the validation time, did not succeed or does not exist."""
    runs = history.filter(
        col("process_name").isin(LOAD_PROCESS, VALIDATION_PROCESS)
        & col("created_at").isNotNull()
    )
    events = runs.select(
        "id",
        "created_at",
        "status",
        (col("process_name") == VALIDATION_PROCESS).alias("validates"),
    )
    load = when(~col("validates"), struct("id", "created_at", "status"))
    events_with_load = look_back(
        events, [], ["created_at", "validates", "id"], latest={"load": load}
    )
    ungated = events_with_load.filter(
        col("validates") & ~col("load.status").eqNullSafe(SUCCESS)
    )
    return ungated.select("id", "created_at", "status", "load.*").toDF(
        "validation_id",
        "validated_at",
        "validation_status",
        "load_id",
        "loaded_at",
        "load_status",
    )
