"""Copy tables between a zone and a relational database, for applications that read or wrote them there."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from recallkit.functions.times import Clock, system_clock
from recallkit.plans.audit import audited
from recallkit.plans.load import Zones
from recallkit.schemas import (
    ANALYSIS,
    DATASET,
    DATASET_SCHEMA,
    HISTORY,
    HISTORY_SCHEMA,
    RAW_SCHEMAS,
)
from recallkit.sources.jdbc import Database
from recallkit.storage.views import (
    korean_name,
    with_korean_labels,
    without_korean_labels,
)
from recallkit.storage.zone import Change, Zone

# Audit process name for mirror runs (Korean for "database synchronisation").
MIRROR_PROCESS = "DB 동기화"

# Tables whose rows are immutable once assigned an `id`.
_ID_TABLE_SCHEMAS = {DATASET: DATASET_SCHEMA, HISTORY: HISTORY_SCHEMA}


def mirror_zones(
    zones: Zones,
    raw_db: Database,
    analysis_db: Database,
    korean: bool = False,
    clock: Clock = system_clock,
) -> None:
    """Mirror each zone to its own database in one audited run. The history is copied last to include that run."""
    with audited(zones.analysis, MIRROR_PROCESS, clock):
        for table in RAW_SCHEMAS:
            mirror_table(zones.raw, raw_db, table, korean)
        for table in (*RAW_SCHEMAS, ANALYSIS, DATASET):
            mirror_table(zones.analysis, analysis_db, table, korean)
    mirror_table(zones.analysis, analysis_db, HISTORY, korean)


def mirror_table(
    zone: Zone, database: Database, table: str, korean: bool = False
) -> None:
    """Sync a table from the zone to the database, optionally using Korean table and column names.

    A table with ids is synced incrementally if it has only had appends since the last sync. This is detected
    from the ids alone, so nothing else may write to the target table.
    """
    df, target_table = zone.read(table), table
    if korean:
        df = with_korean_labels(table, df)
        target_table = korean_name(table)
    incremental_df = (
        _get_incremental_rows(df, database, target_table)
        if table in _ID_TABLE_SCHEMAS
        else None
    )
    if incremental_df is None:
        database.replace(target_table, df)
    else:
        database.append(target_table, incremental_df)


def import_table(
    database: Database, change: Change, table: str, korean: bool = False
) -> None:
    """Overwrite a zone's table from the database. Later loads continue the ids of an imported dataset or history."""
    source_table = korean_name(table) if korean else table
    df = (
        database.read_ranges(source_table, "id", _ID_TABLE_SCHEMAS[table])
        if table in _ID_TABLE_SCHEMAS
        else database.read_table(source_table)
    )
    change.replace(table, without_korean_labels(table, df))


def _get_incremental_rows(
    df: DataFrame, database: Database, target_table: str
) -> DataFrame | None:
    """Return rows above the target's maximum id, or None if the target is missing or out of sync up to that id."""
    if not database.has(target_table):
        return None
    target_stats = database.key_span(target_table, "id")
    source_stats = (
        df.filter(col("id") <= target_stats.greatest)
        .agg(count("*"), F.min("id"), F.max("id"))
        .first()
    )
    return (
        df.filter(col("id") > target_stats.greatest)
        if tuple(source_stats) == target_stats
        else None
    )
