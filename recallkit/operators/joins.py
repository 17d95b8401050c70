"""Skew-aware joins that distribute hot keys across tasks."""

from collections.abc import Sequence
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc_nulls_first,
    explode,
    expr,
    floor,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from recallkit.functions.text import quoted
from recallkit.operators.buckets import shuffle_packed, get_num_sort_partitions
from recallkit.operators.rows import all_not_null, union_with_source
from recallkit.session import shuffle_partitions, create_local_dataframe
from recallkit.storage.scratch import materialize

ROWS_PER_CELL = 25_000
_CELLS_PER_PARTITION = 4
_MAX_HOT_KEYS = 100_000


def skew_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to an aggregate that has one row per key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which an
    aggregate on the join key does not. Once materialized, it is either small enough to broadcast or splittable.
    """
    return df.join(materialize(lookup_df), keys, how)


def left_join_all(
    parent: DataFrame,
    children: Sequence[DataFrame],
    keys: Sequence[str],
    drop_repeats: bool = False,
    rows_per_cell: int = ROWS_PER_CELL,
    packed: bool = True,
) -> DataFrame:
    """Left-join each child to the parent on `keys`. Null keys never match, and duplicate keys fan out.

    Spark cannot split a key that is skewed on the nullable side of an outer join, nor one whose input is small
    and whose output is huge. So the keys are counted first, and each hot key is salted over a grid with one axis
    per input (a hypercube join). Each row is hashed to one slice of its own axis and replicated along the others,
    so every combination of rows occurs in exactly one cell. All joins share one shuffle, on key and cell.
    The same counts determine how many partitions are needed to sort the inputs in memory.

    `drop_repeats` is for callers that deduplicate the result: it removes duplicate rows within each cell before
    they fan out. Duplicates across cells remain.

    `packed` reduces the shuffle size at the cost of a little more time; see `shuffle_packed`.
    """
    inputs = [parent, *(child.filter(all_not_null(keys)) for child in children)]
    axes = [f"_slices{position}" for position in range(len(inputs))]
    default_partitions = shuffle_partitions(parent.sparkSession)
    num_input_rows, grids = _profile_key_skew(
        inputs, keys, rows_per_cell, max_cells=_CELLS_PER_PARTITION * default_partitions
    )

    schema = StructType(
        [
            *(parent.schema[key] for key in keys),
            *(StructField(axis, IntegerType()) for axis in axes),
        ]
    )
    grid_df = broadcast(
        create_local_dataframe(
            parent.sparkSession,
            [(*key, *slices) for key, slices in grids.items()],
            schema,
        )
    )
    salted_inputs = [
        _replicate_to_cells(df, grid_df, keys, axes, position)
        for position, df in enumerate(inputs)
    ]
    salted_keys = [*keys, "_cell"]
    sort_partitions = get_num_sort_partitions(parent.sparkSession, num_input_rows)
    # Without an explicit count, Spark would never add partitions, and would coalesce the cells based on input size.
    num_partitions = (
        sort_partitions
        if sort_partitions > default_partitions
        or sum(map(prod, grids.values())) >= default_partitions
        else None
    )
    if packed:
        salted_inputs = [
            shuffle_packed(df, salted_keys, num_partitions) for df in salted_inputs
        ]
    elif num_partitions:
        salted_inputs = [
            df.repartition(num_partitions, *salted_keys) for df in salted_inputs
        ]
    elif drop_repeats:
        salted_inputs = [df.repartition(*salted_keys) for df in salted_inputs]
    if drop_repeats:
        salted_inputs = [df.distinct() for df in salted_inputs]

    joined = salted_inputs[0]
    for child, axis in zip(salted_inputs[1:], axes[1:]):
        # Force a sort-merge join: broadcasting the child would leave all cells of a key in the task that read its parent row.
        flagged_child = child.drop(*axes).withColumn("_found", lit(True)).hint("merge")
        # A sliced child has rows for the key, so an empty slice of it must not count as "no match".
        joined = (
            joined.join(flagged_child, salted_keys, "left")
            .filter(f"_found OR {axis} = 1")
            .drop("_found")
        )
    return joined.drop("_cell", *axes)


def _profile_key_skew(
    inputs: Sequence[DataFrame], keys: Sequence[str], rows_per_cell: int, max_cells: int
) -> tuple[int, dict[tuple, list[int]]]:
    """Return the total input row count (a missing match counts as one) and the per-input slice counts of the hottest keys.

    Any key beyond the hot key limit is smaller than an average partition.
    """
    count_cols = [f"rows{position}" for position in range(len(inputs))]
    tagged = union_with_source(
        {name: df.select(*keys) for name, df in zip(count_cols, inputs)}, "_input"
    )
    count_exprs = [
        expr(f"greatest(count_if(_input = '{name}'), 1) AS {name}")
        for name in count_cols
    ]
    output_rows = prod(col(name).cast("double") for name in count_cols)
    hot_key_stats = when(
        output_rows > rows_per_cell,
        struct(output_rows, struct(*keys), array(*count_cols)),
    )
    key_stats = (
        tagged.groupBy(*keys)
        .agg(*count_exprs)
        .select(hot_key_stats.alias("heavy"), sum(map(col, count_cols)).alias("size"))
    )
    rolled_up = key_stats.rollup("heavy").agg(
        F.sum("size").alias("size"), (grouping("heavy") == 1).alias("is_total")
    )
    sorted_stats = rolled_up.filter("is_total OR heavy IS NOT NULL").orderBy(
        desc_nulls_first("heavy")
    )
    top_rows = sorted_stats.limit(1 + min(max_cells, _MAX_HOT_KEYS)).collect()
    hot_keys = (row.heavy for row in top_rows if not row.is_total)
    grids = {
        tuple(key): _slice_counts(row_counts, rows_per_cell, max_cells)
        for _, key, row_counts in hot_keys
    }
    return sum(row.size for row in top_rows if row.is_total), grids


def _slice_counts(
    row_counts: Sequence[int], rows_per_cell: int, max_cells: int
) -> list[int]:
    """Return slice counts per input, halving the largest slices (to limit replication) until cells are small enough."""
    slices = [1] * len(row_counts)
    while prod(slices) < min(prod(row_counts) / rows_per_cell, max_cells):
        split_axis = max(
            range(len(row_counts)), key=lambda axis: row_counts[axis] / slices[axis]
        )
        slices[split_axis] *= 2
    return slices


def _replicate_to_cells(
    df: DataFrame,
    grid_df: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    position: int,
) -> DataFrame:
    """Replicate each row to every cell of its slice. A key without a grid has one cell; null keys are spread by hash."""
    # The partition ID spreads out identical rows; unlike a random salt, it is stable across task retries.
    salt = xxhash64(spark_partition_id(), *map(quoted, df.columns))
    num_slices = col(axes[position])
    replica = col("_copy")
    lower_size, higher_size = (
        prod(map(col, other_axes), start=lit(1))
        for other_axes in (axes[:position], axes[position + 1 :])
    )
    # Cell IDs are mixed-radix, with one digit per axis. The slice index sets this axis's digit; replicas enumerate the rest.
    slice_index = when(num_slices > 1, pmod(salt, num_slices)).otherwise(0)
    cell_id = (
        replica % lower_size
        + (slice_index + floor(replica / lower_size) * num_slices) * lower_size
    )
    return (
        df.join(grid_df, list(keys), "left")
        .fillna(1, list(axes))
        .withColumn("_copy", explode(sequence(lit(0), lower_size * higher_size - 1)))
        .withColumn("_cell", when(all_not_null(keys), cell_id).otherwise(salt))
        .drop("_copy")
    )
