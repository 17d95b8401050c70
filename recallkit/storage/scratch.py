"""Materialize intermediate results on the cluster's shared storage, where they survive executor loss.

Materializing a result truncates its lineage, freezes values that depend on partitioning, and gives Spark
accurate size statistics, so a later join broadcasts it only if it really is small.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from recallkit.storage.files import PARQUET_CODEC, NewFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch directory of each application, keyed by (application ID, shared root directory).
_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_location(spark: SparkSession) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_application_folder(spark)}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch space and return the copy, valid until the `scratch_scope` or application exits."""
    return _write_and_read(
        rows,
        f"{_scope_folder.get() or _application_folder(rows.sparkSession)}/{uuid4().hex}",
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory, also used by `materialize` calls in this thread, and delete it on exit."""
    folder = NewFolder(spark, _application_folder(spark))
    token = _scope_folder.set(folder.uri)
    try:
        yield folder.uri
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Write the rows to scratch space, yield the staged copy, and delete it on exit."""
    folder = NewFolder(rows.sparkSession, _application_folder(rows.sparkSession))
    try:
        yield _write_and_read(rows, folder.uri, partition_by, PARQUET_CODEC)
    finally:
        folder.remove()


def _write_and_read(
    rows: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(location, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def _application_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or context.getCheckpointDir()
        or _create_local_temp_folder(context)
    )
    key = (context.applicationId, shared_dir)
    if key not in _application_folders:
        folder = NewFolder(spark, shared_dir)
        folder.remove_on_exit()
        _application_folders[key] = folder.uri
    return _application_folders[key]


def runs_in_one_process(context: SparkContext) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the driver JVM's disk and memory."""
    return context.master.split("[")[0] == "local"


@cache
def _create_local_temp_folder(context: SparkContext) -> str:
    if not runs_in_one_process(context):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="recallkit-")
