"""Entry points for running the fetch, decode and JDBC jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from recallkit.schemas import PRODUCT, PRODUCT_SCHEMA
from recallkit.sources.deliveries import (
    fetch_manifest_files,
    infer_snapshot_schemas,
    land_deliveries,
    detect_schema_changes,
)
from recallkit.sources.fetch import repartition_archive
from recallkit.sources.jdbc import get_session_database
from recallkit.sources.tables import create_scratch_zone, read_deliveries, read_table


def manifest_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every listed file, and report its size, its digest and whether its snapshot is complete."""
    return land_deliveries(
        *read_deliveries(spark, data_dir), create_scratch_zone(spark)
    )


def schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one type per column across all workbooks of each table and snapshot, and map it to a database type."""
    return infer_snapshot_schemas(*read_deliveries(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns added, dropped or retyped between consecutive deliveries."""
    return detect_schema_changes(*read_deliveries(spark, data_dir))


def jdbc_bulk_load(
    spark: SparkSession, data_dir: str, table: str = "staged_product"
) -> DataFrame:
    """Load the prior notices into a database table, overwrite it with the current ones, and read it back."""
    database = get_session_database(spark)
    for source_table in ("prior_product", "recall_product"):
        database.replace(table, read_table(spark, data_dir, source_table))
    return database.read_table(table)


def jdbc_scan(
    spark: SparkSession, data_dir: str, table: str = "staged_inspection"
) -> DataFrame:
    """Load the failed inspections into a database table without a key, and read it over parallel connections."""
    database = get_session_database(spark)
    database.replace(table, read_table(spark, data_dir, "recall_inspection"))
    return database.read_table(table)
