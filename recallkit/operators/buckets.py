"""Shuffle wide rows by bucket to keep similar rows co-located.

Adjacent rows that share most of their text compress well, both in a shuffle and in files written downstream. Hash
partitioning on the whole row scatters them. Partitioning on a bucket of their shared value keeps them together, but
a skewed bucket would overload one task, so its rows must be handled separately.
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from recallkit.functions.encoding import (
    concat_escaped,
    split_escaped,
    unescape_field_at,
)
from recallkit.functions.text import quoted
from recallkit.session import shuffle_partitions

_BUCKETS_PER_PARTITION = 16
# A bucket is skewed if it exceeds both this row count and this multiple of the average bucket size.
_SKEW_MIN_ROWS = 1_000
_SKEW_FACTOR = 3
# At a few hundred bytes per row, sorting this many rows takes a small fraction of a typical task's memory.
_ROWS_PER_TASK = 500_000


class BucketStats(NamedTuple):
    """Total row count and the IDs of the skewed buckets."""

    rows: int
    crowded: list[int]


def get_num_sort_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the session's shuffle partition count, increased if needed to sort `num_rows` without spilling to disk."""
    return max(shuffle_partitions(spark), ceil(num_rows / _ROWS_PER_TASK))


def assign_bucket(
    spark: SparkSession, key: Column, num_partitions: int | None = None
) -> Column:
    """Hash `key` to a non-null bucket ID, using enough buckets to balance `num_partitions` (default: shuffle partitions)."""
    return pmod(
        xxhash64(key),
        lit(_BUCKETS_PER_PARTITION * (num_partitions or shuffle_partitions(spark))),
    )


def compute_bucket_stats(df: DataFrame, bucket: Column) -> BucketStats:
    """Count the rows and detect skewed buckets. Collects one count per bucket to the driver."""
    sizes = dict(df.select(bucket.alias("bucket")).groupBy("bucket").count().collect())
    total = sum(sizes.values())
    avg_size = total / max(len(sizes), shuffle_partitions(df.sparkSession))
    skewed = (
        bucket_id
        for bucket_id, size in sizes.items()
        if size > max(_SKEW_MIN_ROWS, _SKEW_FACTOR * avg_size)
    )
    return BucketStats(total, sorted(skewed))


def find_skewed_buckets(df: DataFrame, bucket: Column) -> list[int]:
    """Return the IDs of buckets with far more rows than average."""
    return compute_bucket_stats(df, bucket).crowded


def shuffle_by_bucket(
    df: DataFrame, bucket_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Repartition by `bucket_col` with `shuffle_packed`, defaulting to the session's shuffle partition count."""
    # Without an explicit count, Spark would size partitions by compressed bytes, giving each too many rows to sort.
    return shuffle_packed(
        df, [bucket_col], num_partitions or shuffle_partitions(df.sparkSession)
    )


def shuffle_packed(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition by `keys`, packing non-key string columns into one for the shuffle, as longer repeats compress better."""
    repartition_args = [num_partitions, *keys] if num_partitions else keys
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keys
    ]
    if len(string_cols) < 2:
        return df.repartition(*repartition_args)
    shuffled = (
        df.withColumn("_texts", concat_escaped(list(map(quoted, string_cols))))
        .drop(*string_cols)
        .repartition(*repartition_args)
    )
    restored_cols = {
        name: unescape_field_at(col("_texts"), position)
        for position, name in enumerate(string_cols)
    }
    unpacked = shuffled.withColumn(
        "_texts", split_escaped(col("_texts"), len(string_cols))
    )
    return unpacked.select(
        *(
            restored_cols[name].alias(name) if name in string_cols else quoted(name)
            for name in df.columns
        )
    )
