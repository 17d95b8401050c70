"""File-based streaming sources: a landing directory, or a stored table replayed as a backfill."""

from http import HTTPStatus
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from recallkit.sources.tables import read_table, table_path
from recallkit.storage.scratch import new_scratch_location
from recallkit.storage.zone import Zone

BACKFILL_BATCHES = 3
_MAX_ROWS_PER_FILE = 100_000
# By default, Spark ignores files more than a week older than the latest file it has seen.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under `path` recursively, oldest first, using the given schema."""
    reader = spark.readStream.schema(schema).options(**_FILE_SOURCE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_workbook_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the xlsx files under `path` recursively as (uri, http_status, content) rows."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_FILE_SOURCE_OPTIONS)
    )
    files_df = reader.load(path, pathGlobFilter="*.xlsx")
    return files_df.select(
        col("path").alias("uri"),
        lit(HTTPStatus.OK.value).alias("http_status"),
        "content",
    )


def read_change_stream(zone: Zone) -> DataFrame:
    """Stream one row for each change committed to the zone."""
    return zone.spark.readStream.options(**_FILE_SOURCE_OPTIONS).text(
        zone.versions_folder()
    )


def read_backfill_stream(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Replay all rows of an input table, unchanged, as a stream of micro-batches.

    Micro-batches consist of whole files. A table with enough files is read in place; otherwise it is first
    split into smaller files in a scratch location.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if len(df.inputFiles()) < num_batches:
        path = new_scratch_location(spark)
        df.write.option(
            "maxRecordsPerFile", min(ceil(df.count() / num_batches), _MAX_ROWS_PER_FILE)
        ).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return read_parquet_stream(
        spark, path, df.schema, ceil(len(df.inputFiles()) / num_batches)
    )
