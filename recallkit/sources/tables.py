"""Read the staged input tables, each stored as a Parquet file or directory `<name>.parquet` in one data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from recallkit import schemas
from recallkit.operators.notices import RecallTables
from recallkit.sources.fetch import Fetcher, make_archive_fetcher
from recallkit.storage.scratch import new_scratch_location
from recallkit.storage.zone import Zone

INPUT_SCHEMAS = {
    "recall_product": schemas.PRODUCT_SCHEMA,
    "prior_product": schemas.PRODUCT_SCHEMA,
    "recall_inspection": schemas.INSPECTION_SCHEMA,
    "recall_company": schemas.COMPANY_SCHEMA,
    "source_manifest": schemas.MANIFEST_SCHEMA,
    "source_files": schemas.FILES_SCHEMA,
    "run_history": schemas.HISTORY_SCHEMA,
    "past_findings": schemas.FINDINGS_SCHEMA,
}
RAW_INPUTS = {
    schemas.PRODUCT: "recall_product",
    schemas.INSPECTION: "recall_inspection",
    schemas.COMPANY: "recall_company",
}
PRIOR_RAW_INPUTS = RAW_INPUTS | {schemas.PRODUCT: "prior_product"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_recalls(
    spark: SparkSession, data_dir: str, inputs: Mapping[str, str] = RAW_INPUTS
) -> RecallTables:
    """Read the three recall tables. Pass `PRIOR_RAW_INPUTS` to read them as staged by the previous load."""
    return RecallTables(
        **{table: read_table(spark, data_dir, name) for table, name in inputs.items()}
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Fetcher]:
    """Return the manifest of all snapshots and a fetcher backed by the archived files."""
    return read_table(spark, data_dir, "source_manifest"), make_archive_fetcher(
        read_table(spark, data_dir, "source_files")
    )


def create_scratch_zone(spark: SparkSession) -> Zone:
    """Create a new zone in scratch space."""
    return Zone(spark, new_scratch_location(spark))


def adopt_inputs(zone: Zone, data_dir: str, inputs: Mapping[str, str]) -> None:
    """Register the given input tables in the zone without copying or modifying their files."""
    with zone.change() as change:
        for table, name in inputs.items():
            change.create(table, INPUT_SCHEMAS[name], [table_path(data_dir, name)])


def copy_inputs(zone: Zone, data_dir: str, inputs: Mapping[str, str]) -> None:
    """Overwrite zone tables with copies of the given input tables."""
    with zone.change() as change:
        change.replace_all(
            {
                table: read_table(zone.spark, data_dir, name)
                for table, name in inputs.items()
            }
        )


def create_zone_from_inputs(
    spark: SparkSession, data_dir: str, inputs: Mapping[str, str]
) -> Zone:
    """Create a scratch zone and register the given input tables in it."""
    zone = create_scratch_zone(spark)
    adopt_inputs(zone, data_dir, inputs)
    return zone
