"""Helpers to select, union and deduplicate rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, rtrim, struct, to_json, xxhash64

from recallkit.functions.collation import collation_key
from recallkit.functions.encoding import digest
from recallkit.functions.text import quoted
from recallkit.operators.buckets import (
    compute_bucket_stats,
    assign_bucket,
    shuffle_by_bucket,
    get_num_sort_partitions,
)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if all columns are non-null. Empty strings count as non-null."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `column_mapping`, preserving its order."""
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in column_mapping.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames, prepending a `source_column` that holds each one's name."""
    return union_by_name(
        df.select(lit(name).alias(source_column), "*") for name, df in dfs.items()
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter with a null-safe semi join on all columns of `keys_df`. Use `left_anti` for the unmatched rows."""
    return df.alias("rows").join(
        keys_df.alias("keys"), _null_safe_join_conditions(keys_df.columns), how
    )


def with_match_flag(df: DataFrame, keys_df: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean column indicating whether `filter_by_keys` would keep the row. `keys_df` must be distinct."""
    flagged_keys_df = keys_df.withColumn(flag_column, lit(True)).alias("keys")
    joined_df = df.alias("rows").join(
        flagged_keys_df, _null_safe_join_conditions(keys_df.columns), "left"
    )
    return joined_df.select("rows.*", col(flag_column).isNotNull().alias(flag_column))


def _null_safe_join_conditions(columns: Sequence[str]) -> list[Column]:
    return [
        col(f"rows.{name}").eqNullSafe(col(f"keys.{name}"))
        for name in map(quoted, columns)
    ]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep the first row per key, ordered by `order_by` and then the remaining columns (ascending, nulls first).

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    value_columns = [column for column in df.columns if column not in keys]
    sort_exprs = [
        expr.alias(f"_rank{position}") for position, expr in enumerate(order_by)
    ]
    first_rows_df = df.groupBy(*keys).agg(
        F.min(struct(*sort_exprs, *map(quoted, value_columns))).alias("_first")
    )
    return first_rows_df.select(
        *(
            column if column in keys else f"_first.{quoted(column)}"
            for column in df.columns
        )
    )


def distinct_collated(df: DataFrame, census: DataFrame | None = None) -> DataFrame:
    """Distinct rows, ignoring case, accents and trailing spaces. Each group keeps its least row by code point.

    Rows are shuffled once, in buckets of their first text column; see `buckets`. Those of a crowded bucket lose
    their exact repeats first, and are then spread by all their texts. Finding them takes a pass over the rows, or over
    a cheaper `census` in which the values of that column are about as frequent. It has no bearing on the result.
    The same pass tells how many tasks are needed to sort the rows in memory.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    if not string_columns:
        return df.distinct()
    spark = df.sparkSession
    leading_key = collation_key(string_columns[0])
    stats_bucket = assign_bucket(spark, leading_key)
    size, skewed_buckets = compute_bucket_stats(
        df if census is None else census, stats_bucket
    )
    num_partitions = get_num_sort_partitions(spark, size)
    bucketed_df = df.select(
        assign_bucket(spark, leading_key, num_partitions).alias("_bucket"), "*"
    )
    if skewed_buckets:
        is_skewed = stats_bucket.isin(skewed_buckets)
        skewed_df = _with_collated_key(
            bucketed_df.filter(is_skewed).distinct(), string_columns
        )
        skewed_df = skewed_df.withColumn(
            "_bucket", assign_bucket(spark, col("_key"), num_partitions)
        ).drop("_key")
        bucketed_df = union_by_name([bucketed_df.filter(~is_skewed), skewed_df])
    shuffled_df = shuffle_by_bucket(bucketed_df, "_bucket", num_partitions)
    keyed_df = _with_collated_key(shuffled_df, string_columns).withColumn(
        "_lead", xxhash64(leading_key)
    )
    # Groups are emitted in key order, so `_lead` also keeps rows with the same leading key adjacent in the output.
    keys = ["_lead", "_bucket", "_key"]
    return first_per_key(
        keyed_df, [*keys, *(name for name in df.columns if name not in string_columns)]
    ).drop(*keys)


def _with_collated_key(df: DataFrame, string_columns: Sequence[str]) -> DataFrame:
    # One composite key is cheaper than a key per string column, and only its digest has to be sorted.
    serialized_df = df.withColumn(
        "_key", to_json(array(*(rtrim(quoted(name)) for name in string_columns)))
    )
    return serialized_df.withColumn("_key", digest(collation_key("_key")))
