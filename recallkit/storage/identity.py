"""Append rows with gapless sequential IDs that continue from the highest ID a table has assigned."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from recallkit.session import create_local_dataframe
from recallkit.storage.scratch import staged
from recallkit.storage.zone import Change


class RowsWithIds(NamedTuple):
    """Rows with a new `id` column, their count, and the table's highest ID once they are appended."""

    rows: DataFrame
    size: int
    last_id: int


def last_id(change: Change, name: str) -> int:
    """Return the highest ID ever assigned in the table, or 0. Scan the table only if its metadata has no `last_id`."""
    table = change.table(name)
    if table is not None and table.last_id is not None:
        return table.last_id
    if table is None or not table.paths:
        return 0
    return change.read(name).agg(F.max("id")).first()[0] or 0


@contextmanager
def with_new_ids(change: Change, name: str, rows: DataFrame) -> Iterator[RowsWithIds]:
    """Yield the rows with the table's next IDs assigned. The result is valid only inside the context.

    Rows are numbered within each partition, then offset by the cumulative partition counts, so the data is not
    sorted or shuffled. They are staged between the two steps so that a task retry cannot change the numbering.
    Derive wide columns afterwards where possible to keep them out of the staged copy.
    """
    previous_max_id = max_id = last_id(change, name)
    indexed_df = rows.withColumns(
        {"_task": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    with staged(indexed_df) as staged_df:
        offsets = []
        for partition_id, min_serial, count in sorted(
            staged_df.groupBy("_task").agg(F.min("_serial"), F.count("*")).collect()
        ):
            offsets.append((partition_id, max_id + 1 - min_serial))
            max_id += count
        offsets_df = broadcast(
            create_local_dataframe(
                rows.sparkSession, offsets, "_task int, _shift bigint"
            )
        )
        new_id = (col("_serial") + col("_shift")).alias("id")
        yield RowsWithIds(
            staged_df.join(offsets_df, "_task").select(new_id, *rows.columns),
            max_id - previous_max_id,
            max_id,
        )


def append_with_ids(change: Change, name: str, rows: DataFrame) -> int:
    """Append the rows with the table's next IDs and return the number of rows appended."""
    with with_new_ids(change, name, rows) as rows_with_ids:
        change.append(name, rows_with_ids.rows, rows_with_ids.last_id)
    return rows_with_ids.size
