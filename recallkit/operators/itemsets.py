"""Frequent itemset mining with a maximum itemset size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    size,
    sort_array,
)

from recallkit.operators.joins import skew_safe_lookup
from recallkit.operators.rows import union_by_name
from recallkit.storage.scratch import materialize


def find_frequent_itemsets(
    basket_items: DataFrame, min_support_count: int, max_size: int
) -> DataFrame:
    """Return (items, baskets) for each sorted itemset of 2 to `max_size` items in at least `min_support_count` baskets.

    `basket_items` holds distinct (basket, item) rows and is scanned twice. Each iteration extends only the frequent
    itemsets, by one item. Infrequent items are pruned first, so basket length is bounded by the number of frequent
    items, and baskets with the same prefix and suffix are merged into one weighted row. MLlib's FP-growth cannot
    limit the itemset size, so a few long, similar baskets would make it enumerate all their subsets.
    """
    basket_items = basket_items.toDF("basket", "item")
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_support_count)
    )
    baskets = (
        skew_safe_lookup(basket_items, frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(collect_list("item").alias("rest"))
    )
    empty_prefixes = baskets.select(
        array().alias("items"), sort_array("rest").alias("rest"), lit(1).alias("weight")
    )
    prefixes = _extend_itemsets(_aggregate_baskets(empty_prefixes))
    frequent_itemsets = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(materialize(_aggregate_baskets(prefixes)))
        support_counts = candidates.groupBy("items").agg(
            F.sum("weight").alias("baskets")
        )
        frequent_itemsets.append(
            materialize(support_counts.filter(col("baskets") >= min_support_count))
        )
        prefixes = candidates.join(frequent_itemsets[-1], "items", "left_semi")
    return union_by_name(frequent_itemsets)


def _aggregate_baskets(itemsets: DataFrame) -> DataFrame:
    """Merge baskets with the same prefix (`items`) and non-empty suffix (`rest`) into one weighted row."""
    return (
        itemsets.filter(size("rest") > 0)
        .groupBy("items", "rest")
        .agg(F.sum("weight").alias("weight"))
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Emit one row per item in `rest`, appending it to `items` and keeping only the later items in `rest`."""
    return itemsets.select("*", posexplode("rest").alias("place", "item")).select(
        concat("items", array("item")).alias("items"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        "weight",
    )
