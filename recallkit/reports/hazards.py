"""Reports on failed tests. Both sides of each join are first reduced to distinct values per notice."""

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    lit,
    regexp_replace,
    replace,
    row_number,
    struct,
    translate,
    trim,
    try_divide,
    when,
)

from recallkit.functions.collation import collation_key
from recallkit.functions.parsing import extract_unit, extract_leading_number
from recallkit.functions.sentences import DETECTED, HAZARD_CATEGORIES, hazard_category
from recallkit.functions.text import trimmed_or_null
from recallkit.operators.itemsets import find_frequent_itemsets
from recallkit.operators.joins import skew_safe_lookup
from recallkit.operators.notices import (
    NOTICE_KEY,
    filter_valid_document_keys,
    filter_valid_notice_keys,
)
from recallkit.operators.ordered import look_back
from recallkit.storage.scratch import materialize

# Korean specification suffixes meaning "at most" and "at least".
AT_MOST = "이하"
AT_LEAST = "이상"


def hazards_by_origin(product_df: DataFrame, inspection_df: DataFrame) -> DataFrame:
    """Count notices by country of origin and hazard category, with their share of the country's inspected notices."""
    origins_df = (
        filter_valid_notice_keys(product_df.filter(col("plor_nm").isNotNull()))
        .groupBy(*NOTICE_KEY, collation_key("plor_nm").alias("origin"))
        .agg(F.min("plor_nm").alias("spelling"))
    )
    hazard_flags_df = (
        filter_valid_notice_keys(inspection_df)
        .withColumn("category", hazard_category(col("icpt_insp_artcl_cn")))
        .groupBy(*NOTICE_KEY)
        .agg(
            *(
                bool_or(col("category") == category).alias(category)
                for category in HAZARD_CATEGORIES
            )
        )
    )
    country_counts_df = (
        origins_df.join(hazard_flags_df, NOTICE_KEY)
        .groupBy("origin")
        .agg(
            F.min("spelling").alias("origin_country"),
            count("*").alias("all_notices"),
            *(count_if(category).alias(category) for category in HAZARD_CATEGORIES),
        )
    )
    category_counts_df = country_counts_df.unpivot(
        ["origin_country", "all_notices"],
        list(HAZARD_CATEGORIES),
        "category",
        "notices",
    )
    share = col("notices") / col("all_notices")
    return category_counts_df.filter("notices > 0").select(
        "origin_country", "category", "notices", share.alias("share")
    )


def top_failed_tests(
    product_df: DataFrame, inspection_df: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` failed test items for each product type, ranked by notice count."""
    product_types_df = _values_per_notice(product_df, "prdct_type_nm", "product_type")
    test_items_df = _values_per_notice(inspection_df, "icpt_insp_artcl_cn", "test_item")
    counts_df = (
        test_items_df.join(product_types_df, NOTICE_KEY)
        .groupBy("product_type", "test_item")
        .agg(count("*").alias("notices"))
    )
    # Spark applies the window group limit before the shuffle, so no task receives all rows of a product type.
    position = row_number().over(
        Window.partitionBy("product_type").orderBy(desc("notices"), "test_item")
    )
    ranked_df = counts_df.select(
        "product_type", position.alias("position"), "test_item", "notices"
    )
    return ranked_df.filter(col("position") <= top_n)


def _values_per_notice(df: DataFrame, column: str, alias: str) -> DataFrame:
    return (
        filter_valid_notice_keys(df.filter(trim(column) != ""))
        .select(*NOTICE_KEY, trim(column).alias(alias))
        .distinct()
    )


def cofailing_tests(
    inspection_df: DataFrame,
    min_documents: int = 5,
    support_denominator: int = 500,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of failed tests in at least `min_documents` documents with support >= 1 / `support_denominator`."""
    item = trimmed_or_null("icpt_insp_artcl_cn")
    valid_df = filter_valid_document_keys(inspection_df.filter(item.isNotNull()))
    document_items_df = materialize(
        valid_df.select("document", item.alias("item")).distinct()
    )
    document_count = document_items_df.select("document").distinct().count()
    itemsets_df = find_frequent_itemsets(
        document_items_df,
        max(min_documents, ceil(document_count / support_denominator)),
        max_size,
    )
    return itemsets_df.toDF("test_items", "documents").withColumn(
        "support", try_divide("documents", lit(document_count))
    )


def limit_ratio(spec: Column, result: Column) -> Column:
    """Return the exceedance ratio (above 1 is a violation); null unless both values are positive and share a unit."""
    spec, result = (replace(text, lit(" ")) for text in (spec, result))
    limit = extract_leading_number(spec)
    measured = extract_leading_number(result)
    is_comparable = (
        (limit > 0)
        & (measured > 0)
        & (
            _extract_unit(spec, f"{AT_MOST}|{AT_LEAST}")
            == _extract_unit(result, DETECTED)
        )
    )
    ratio = when(spec.endswith(AT_MOST), measured / limit).when(
        spec.endswith(AT_LEAST), limit / measured
    )
    return when(is_comparable, ratio)


def _extract_unit(quantity: Column, suffix_pattern: str) -> Column:
    unit = regexp_replace(extract_unit(quantity), rf"(?:{suffix_pattern})\z", "")
    return translate(unit, ascii_uppercase, ascii_lowercase)


def limit_exceedance(inspection_df: DataFrame) -> DataFrame:
    """Return each test item's violation count, with its exact median and maximum exceedance ratios."""
    # Wrap the item in a struct for a null-safe join key. Group identical texts first so each is parsed only once.
    item_key = struct(col("icpt_insp_artcl_cn").alias("test_item")).alias("item")
    spec = col("icpt_insp_spcfct_cn")
    result = col("icpt_insp_rslt_cn")
    ratios_df = (
        inspection_df.groupBy(item_key, spec, result)
        .count()
        .withColumn("ratio", limit_ratio(spec, result))
    )
    ratio_counts_df = materialize(
        ratios_df.groupBy("item", "ratio").agg(F.sum("count").alias("copies"))
    ).dropna(subset="ratio")
    item_stats_df = ratio_counts_df.groupBy("item").agg(
        F.sum("copies").alias("measured_rows"),
        F.sum(when(col("ratio") > 1, col("copies")).otherwise(0)).alias("violations"),
        F.max("ratio").alias("worst_ratio"),
    )
    cumulative_df = skew_safe_lookup(
        look_back(
            ratio_counts_df, ["item"], ["ratio"], totals={"smaller": col("copies")}
        ),
        item_stats_df,
        "item",
    )
    # Each item's midpoint falls within one ratio's cumulative count range, or exactly on the boundary between two.
    median_rows_df = cumulative_df.filter(
        "2 * smaller <= measured_rows AND measured_rows <= 2 * (smaller + copies)"
    )
    grouped_by_item = median_rows_df.groupBy(
        "item.test_item", "measured_rows", "violations"
    )
    return grouped_by_item.agg(
        avg("ratio").alias("median_ratio"), F.max("worst_ratio").alias("worst_ratio")
    )
