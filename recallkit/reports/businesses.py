"""Reports on the businesses named in recalls, each identified by a ten-digit registration number."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    date_format,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    struct,
    substring_index,
    unix_date,
)

from recallkit.functions.grading import is_danger
from recallkit.operators.joins import skew_safe_lookup
from recallkit.operators.notices import (
    NOTICE_KEY,
    distinct_business_documents,
    filter_valid_document_keys,
    filter_valid_notice_keys,
    filter_registered_businesses,
)
from recallkit.operators.ordered import look_back
from recallkit.operators.rows import first_per_key
from recallkit.quality.profiles import SKETCH_BITS
from recallkit.storage.scratch import materialize
from recallkit.storage.zone import Zone

MONTHLY_REACH = "monthly_reach"
# This many counters bounds the error of each count to about 0.02% of the total row count.
_MAX_TRACKED_BUSINESSES = 10_000


def rank_by_dangerous_recalls(
    company_df: DataFrame, product_df: DataFrame
) -> DataFrame:
    """Rank businesses by their number of documents with a dangerous recall; ties share a rank."""
    businesses_df = filter_registered_businesses(company_df)
    notices_df = (
        filter_valid_notice_keys(product_df)
        .groupBy(*NOTICE_KEY)
        .agg(bool_or(is_danger(col("rtrvl_rsn_cd"))).alias("danger"))
    )
    scores_df = materialize(
        skew_safe_lookup(
            filter_valid_notice_keys(businesses_df).select("business_no", *NOTICE_KEY),
            notices_df,
            NOTICE_KEY,
        )
        .groupBy("business_no", "document")
        .agg(bool_or("danger").alias("danger"))
        .groupBy("business_no")
        .agg(
            count("*").alias("documents"), count_if("danger").alias("danger_documents")
        )
    )
    name_counts_df = (
        businesses_df.filter(col("bzenty_nm").isNotNull())
        .groupBy("business_no", "bzenty_nm")
        .count()
    )
    most_common_names_df = first_per_key(
        name_counts_df, ["business_no"], [-col("count")]
    )
    score_counts_df = scores_df.groupBy("danger_documents").count()
    # Safe to broadcast: scores sum to at most n (business, document) pairs, so at most about sqrt(2n) are distinct.
    rank_offsets_df = broadcast(
        look_back(
            score_counts_df,
            [],
            [desc("danger_documents")],
            totals={"ahead": col("count")},
        )
    )
    return (
        scores_df.join(rank_offsets_df, "danger_documents")
        .join(most_common_names_df, "business_no", "left")
        .select(
            "business_no",
            col("bzenty_nm").alias("company_name"),
            "documents",
            "danger_documents",
            (col("ahead") + 1).alias("risk_rank"),
        )
    )


def find_repeat_offenders(
    company_df: DataFrame,
    product_df: DataFrame,
    min_documents: int = 3,
    window_days: int = 365,
) -> DataFrame:
    """Find businesses with at least `min_documents` documents first notified within a rolling `window_days` window."""
    notified_df = filter_valid_document_keys(
        product_df.filter(col("ntfctn_dt").isNotNull())
    )
    first_notified_df = notified_df.groupBy("document").agg(
        F.min("ntfctn_dt").cast("date").alias("day")
    )
    daily_counts_df = (
        skew_safe_lookup(
            distinct_business_documents(company_df), first_notified_df, "document"
        )
        .groupBy("business_no", "day")
        .count()
    )
    # Pre-aggregation limits the window to one row per calendar day, regardless of the business's document count.
    rolling_window = (
        Window.partitionBy("business_no")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    flagged_df = daily_counts_df.withColumn(
        "recent", F.sum("count").over(rolling_window)
    ).filter(col("recent") >= min_documents)
    return flagged_df.groupBy("business_no").agg(
        F.max("recent").alias("peak_documents"),
        min_by("day", struct(-col("recent"), "day")).alias("peak_date"),
        F.min("day").alias("first_flagged_on"),
    )


def store_monthly_reach(
    zone: Zone, company_df: DataFrame, product_df: DataFrame
) -> DataFrame:
    """Write and return one fixed-size HyperLogLog sketch per month of the businesses named in its recalls.

    Sketches are built per notice before the join, so business rows do not fan out across notification months.
    """
    month = date_format(col("ntfctn_dt").cast("date"), "yyyy-MM").alias("month")
    notice_months_df = (
        filter_valid_notice_keys(product_df.filter(col("ntfctn_dt").isNotNull()))
        .select(*NOTICE_KEY, month)
        .distinct()
    )
    businesses_df = filter_valid_notice_keys(filter_registered_businesses(company_df))
    notice_sketches_df = businesses_df.groupBy(*NOTICE_KEY).agg(
        hll_sketch_agg("business_no", SKETCH_BITS).alias("businesses")
    )
    monthly_sketches_df = (
        notice_months_df.join(notice_sketches_df, NOTICE_KEY)
        .groupBy("month")
        .agg(hll_union_agg("businesses").alias("businesses"))
    )
    return zone.replace(MONTHLY_REACH, monthly_sketches_df)


def estimate_reach_by_period(monthly_sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct business counts per month, per year and overall (`all`) by merging the monthly sketches."""
    period = explode(
        array("month", substring_index("month", "-", 1), lit("all"))
    ).alias("period")
    estimate = hll_sketch_estimate(hll_union_agg("businesses")).alias(
        "business_estimate"
    )
    return (
        monthly_sketches_df.select(period, "businesses").groupBy("period").agg(estimate)
    )


def find_frequent_businesses(
    company_df: DataFrame, min_share: float = 0.003
) -> DataFrame:
    """Find businesses with an estimated row share of at least `min_share`, in one pass that shuffles only sketches."""
    top_k = call_function(
        "approx_top_k",
        col("business_no"),
        lit(ceil(1 / min_share)),
        lit(_MAX_TRACKED_BUSINESSES),
    )
    summary_df = filter_registered_businesses(company_df).agg(
        top_k.alias("top"), count("*").alias("total_rows")
    )
    estimates_df = summary_df.select(inline("top"), "total_rows").toDF(
        "business_no", "row_estimate", "total_rows"
    )
    return estimates_df.filter(col("row_estimate") >= min_share * col("total_rows"))
