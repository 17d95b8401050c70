"""Expose a zone's tables as SQL views under both their original and Korean names."""

from pyspark.sql import DataFrame

from recallkit.functions.text import quoted
from recallkit.schemas import ANALYSIS, KOREAN_LABELS, KOREAN_TABLE_NAMES
from recallkit.storage.zone import Zone


def korean_name(table: str) -> str:
    """Return the table's Korean name, falling back to its original name."""
    return KOREAN_TABLE_NAMES.get(table, table)


def with_korean_labels(table: str, df: DataFrame) -> DataFrame:
    """Rename the analysis table's columns to their Korean labels. Other tables are returned unchanged."""
    return df.withColumnsRenamed(KOREAN_LABELS) if table == ANALYSIS else df


def without_korean_labels(table: str, df: DataFrame) -> DataFrame:
    """Restore the original column names, reversing `with_korean_labels`."""
    label_to_name = {label: name for name, label in KOREAN_LABELS.items()}
    return df.withColumnsRenamed(label_to_name) if table == ANALYSIS else df


def register_views(zone: Zone) -> None:
    """Create temporary views of the current table snapshots. Korean names require backticks in Spark SQL."""
    for table in zone.table_names():
        df = zone.read(table)
        df.createOrReplaceTempView(quoted(table))
        with_korean_labels(table, df).createOrReplaceTempView(
            quoted(korean_name(table))
        )
