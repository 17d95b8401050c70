"""Validation job: repair missing tables, run data quality checks and retain the findings for 30 days."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
)

from recallkit.functions.times import Clock, timestamp_literal, system_clock
from recallkit.plans.analysis import analysis_rows
from recallkit.plans.audit import audited
from recallkit.plans.load import Zones, read_recall_tables
from recallkit.quality.checks import findings
from recallkit.schemas import (
    ANALYSIS,
    DATASET,
    DATASET_SCHEMA,
    FINDINGS,
    FINDINGS_SCHEMA,
    VALIDATION_PROCESS,
)
from recallkit.storage.zone import Zone

RETENTION_DAYS = 30


def repair_derived_tables(zones: Zones) -> dict[str, str]:
    """Rebuild the analysis table and create an empty dataset table if missing; return the action taken for each.

    Existing tables are left unchanged even if stale, because the load job is responsible for refreshing them.
    """
    actions = {ANALYSIS: "kept", DATASET: "kept"}
    with zones.analysis.change() as change:
        if change.table(ANALYSIS) is None:
            change.replace(ANALYSIS, analysis_rows(read_recall_tables(zones.raw)))
            actions[ANALYSIS] = "rebuilt"
        if change.ensure(DATASET, DATASET_SCHEMA):
            actions[DATASET] = "created"
    return actions


def run_validation(
    zones: Zones, clock: Clock = system_clock, ticket: str | None = None
) -> DataFrame:
    """Run an audited validation and return its stored findings.

    The run succeeds if the checks complete. Warnings are only recorded as findings; a missing raw table fails the run.
    """
    with audited(zones.analysis, VALIDATION_PROCESS, clock, ticket) as run:
        tables = read_recall_tables(zones.raw).by_name()
        tables |= {
            name: zones.analysis.read(name) for name in repair_derived_tables(zones)
        }
        logged_at = timestamp_literal(clock())
        run.change.ensure(FINDINGS, FINDINGS_SCHEMA)
        findings_df = findings(tables).withColumns(
            {"run_id": lit(run.id), "logged_at": logged_at}
        )
        stored_df = run.change.append(FINDINGS, findings_df, part=_utc_day())
    return stored_df.drop("run_id", "logged_at")


def prune_findings(zone: Zone, as_of: datetime, days: int = RETENTION_DAYS) -> None:
    """Delete findings whose age in whole days exceeds `days`. The run history is never pruned.

    Findings are partitioned by day, so expired partitions are dropped and only the cutoff day is scanned.
    Unpartitioned findings imported from elsewhere are partitioned by day in the same pass.
    """
    if not zone.has(FINDINGS):
        return
    cutoff = as_of.astimezone(UTC) - timedelta(days + 1)
    cutoff_day = cutoff.date().isoformat()
    with zone.change() as change:
        affected_partitions = [
            day
            for day in change.table(FINDINGS).parts()
            if day is None or day <= cutoff_day
        ]
        if affected_partitions:
            retained_df = change.read(FINDINGS, [cutoff_day]).filter(
                ~(col("logged_at") <= timestamp_literal(cutoff)).eqNullSafe(True)
            )
            change.replace_parts(FINDINGS, affected_partitions, retained_df, _utc_day())


def _utc_day() -> Column:
    day = date_from_unix_date(
        floor(unix_seconds("logged_at") / timedelta(1).total_seconds()).cast("int")
    )
    return coalesce(day.cast("string"), lit("undated"))
