"""Recall notice reports by product type, origin, risk grade and time."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lag,
    lit,
    percentile_approx,
    row_number,
    sequence,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from recallkit.functions.collation import collation_key
from recallkit.functions.grading import GRADES, grade_level, grade_name, risk_grade
from recallkit.functions.parsing import expiry_date, parse_date
from recallkit.operators.joins import skew_safe_lookup
from recallkit.operators.notices import (
    NOTICE_KEY,
    RAW_NOTICE_KEY,
    RecallTables,
    complete_products,
    filter_valid_notice_keys,
    with_document_key,
)
from recallkit.operators.ordered import look_back
from recallkit.operators.spellings import sum_by_group
from recallkit.plans.analysis import build_weighted_analysis
from recallkit.quality.checks import type_summary
from recallkit.storage.scratch import materialize

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def rank_types_by_hazard(tables: RecallTables) -> DataFrame:
    """Rank product types by hazardous analysis row count, without building the full analysis table."""
    type_counts = type_summary(
        build_weighted_analysis(tables, ["product_type", "is_hazardous"]), col("copies")
    )
    # The unpartitioned window holds only one row per product type.
    position = row_number().over(Window.orderBy(desc("hazardous_rows"), "product_type"))
    return type_counts.select(
        position.alias("position"), "product_type", "total_rows", "hazardous_rows"
    )


def risk_cube(product: DataFrame) -> DataFrame:
    """Count complete notices by type, origin and grade, with all subtotals. Rolled-up dimensions are null."""
    dimensions = {"prdct_type_nm": "product_type", "plor_nm": "origin_country"}
    complete_df = complete_products(product).withColumnsRenamed(dimensions)
    keys = {f"{name}_key": collation_key(name) for name in dimensions.values()}
    keys["risk_grade"] = risk_grade(col("rtrvl_rsn_cd"))
    facts = (
        with_document_key(complete_df)
        .withColumns(keys)
        .groupBy("document", *keys)
        .agg(
            count("*").alias("product_rows"),
            count("rtrvl_rsn_cd").alias("hazardous_rows"),
        )
    )
    cube = _cube_by_document(facts, list(keys), ["product_rows", "hazardous_rows"])
    for name in dimensions.values():
        cube = cube.join(sum_by_group(complete_df, name), f"{name}_key", "left")
    return cube.select(
        *dimensions.values(),
        "risk_grade",
        "product_rows",
        "hazardous_rows",
        "documents",
    )


def _cube_by_document(
    facts: DataFrame, keys: list[str], measures: list[str]
) -> DataFrame:
    """Cube rows that are unique per document and keys, summing `measures` and counting distinct `documents`.

    `cube` with a distinct count would shuffle each document once per grouping set. Repartitioning by document
    first lets a single task expand a document's rows into the grouping sets and aggregate them.
    """
    grouping_sets = [
        struct(
            *(
                (col(key) if key in grouping_keys else lit(None)).alias(key)
                for key in keys
            )
        )
        for size in range(len(keys) + 1)
        for grouping_keys in combinations(keys, size)
    ]
    sums = [F.sum(name).alias(name) for name in measures]
    expanded = facts.repartition("document").select(
        "document", inline(array(*grouping_sets)), *measures
    )
    per_document = expanded.groupBy("document", *keys).agg(*sums)
    return per_document.groupBy(*keys).agg(*sums, count("document").alias("documents"))


def monthly_counts(product: DataFrame) -> DataFrame:
    """Count product rows by grade and notification month. Months without rows are omitted."""
    month = trunc(col("ntfctn_dt").cast("date"), "month").alias("month_start")
    grade = risk_grade(col("rtrvl_rsn_cd")).alias("risk_grade")
    return (
        product.filter(col("ntfctn_dt").isNotNull())
        .groupBy(grade, month)
        .agg(count("*").alias("product_rows"))
    )


def fill_missing_months(counts: DataFrame, month_range: DataFrame) -> DataFrame:
    """Zero-fill `monthly_counts` for every grade and month from `first` to `last` of the single-row `month_range`."""
    months = month_range.select(
        explode(sequence("first", "last", expr("INTERVAL 1 MONTH"))).alias(
            "month_start"
        )
    )
    calendar = months.select(
        explode(lit(list(GRADES))).alias("risk_grade"), "month_start"
    )
    return calendar.join(counts, ["risk_grade", "month_start"], "left").fillna(
        0, ["product_rows"]
    )


def monthly_trend(product: DataFrame) -> DataFrame:
    """Return zero-filled monthly recall counts per grade, with a trailing 12-month average and the prior-year count."""
    counts = materialize(monthly_counts(product))
    month_range = counts.agg(
        F.min("month_start").alias("first"), F.max("month_start").alias("last")
    )
    # Each window partition holds only one row per calendar month.
    grade_window = Window.partitionBy("risk_grade").orderBy("month_start")
    return fill_missing_months(counts, month_range).withColumns(
        {
            "trailing_average": avg("product_rows").over(
                grade_window.rowsBetween(-11, 0)
            ),
            "year_ago_rows": lag("product_rows", 12).over(grade_window),
        }
    )


def grade_transitions(product: DataFrame) -> DataFrame:
    """Return each document's grade transitions from one `doc_cycl` to the next available one."""
    notices = materialize(
        filter_valid_notice_keys(product)
        .groupBy(*NOTICE_KEY)
        .agg(
            F.min("doc_no").alias("spelling"),
            F.min(grade_level(col("rtrvl_rsn_cd"))).alias("level"),
        )
    )
    documents = notices.groupBy("document").agg(
        F.min("spelling").alias("doc_no"), count("*").alias("notices")
    )
    reissued = skew_safe_lookup(
        notices, documents.filter("notices > 1"), "document"
    ).select(*NOTICE_KEY, "doc_no", "level")
    transitions = look_back(
        reissued,
        ["document"],
        ["doc_cycl"],
        latest={"before": struct("doc_cycl", "level")},
    )
    level = col("level")
    prev_level = col("before.level")
    return transitions.filter(col("before").isNotNull()).select(
        *RAW_NOTICE_KEY,
        col("before.doc_cycl").alias("previous_cycl"),
        grade_name(prev_level).alias("previous_grade"),
        grade_name(level).alias("risk_grade"),
        when(level < prev_level, "escalated")
        .when(level > prev_level, "eased")
        .otherwise("same")
        .alias("direction"),
    )


def summarize_notices(tables: RecallTables) -> DataFrame:
    """Return one row per notice, with its most severe grade, row counts, and sorted test items and company names."""
    notices = (
        filter_valid_notice_keys(tables.product)
        .groupBy(*NOTICE_KEY)
        .agg(
            F.min("doc_no").alias("doc_no"),
            grade_name(F.min(grade_level(col("rtrvl_rsn_cd")))).alias("risk_grade"),
            count("*").alias("product_rows"),
        )
        .join(
            _collect_values_per_notice(
                tables.inspection, "icpt_insp_artcl_cn", "inspection_rows", "test_items"
            ),
            NOTICE_KEY,
            "left",
        )
        .join(
            _collect_values_per_notice(
                tables.company, "bzenty_nm", "company_rows", "company_names"
            ),
            NOTICE_KEY,
            "left",
        )
    )
    return notices.select(
        *RAW_NOTICE_KEY,
        "risk_grade",
        "product_rows",
        *(zeroifnull(name).alias(name) for name in ("inspection_rows", "company_rows")),
        *(
            coalesce(name, array()).alias(name)
            for name in ("test_items", "company_names")
        ),
    )


def _collect_values_per_notice(
    df: DataFrame, column: str, count_alias: str, list_alias: str
) -> DataFrame:
    """Return the row count and sorted distinct values of `column` for each notice.

    Duplicates are pre-aggregated, so a task receives only one row per notice and distinct value.
    """
    value_counts = filter_valid_notice_keys(df).groupBy(*NOTICE_KEY, column).count()
    return value_counts.groupBy(*NOTICE_KEY).agg(
        F.sum("count").alias(count_alias),
        sort_array(collect_list(column)).alias(list_alias),
    )


def build_recall_timelines(product: DataFrame) -> DataFrame:
    """Return each product row's manufacture, report, notification and recall dates, and the days between them."""
    dates = product.select(
        *RAW_NOTICE_KEY,
        parse_date(col("mnftr_ymd")).alias("made_on"),
        parse_date(col("rpt_ymd").cast("string")).alias("reported_on"),
        col("ntfctn_dt").cast("date").alias("notified_on"),
        parse_date(col("cmd_bgng_dd_cn")).alias("started_on"),
    )
    return dates.withColumns(
        {
            "days_to_report": datediff("reported_on", "made_on"),
            "days_to_notify": datediff("notified_on", "reported_on"),
            "days_to_start": datediff("started_on", "notified_on"),
        }
    )


def notification_delays(product: DataFrame) -> DataFrame:
    """Compute approximate percentiles of days from report to notification per grade, using a bounded-size sketch."""
    delay = datediff(
        col("ntfctn_dt").cast("date"), parse_date(col("rpt_ymd").cast("string"))
    )
    delays = product.select(
        risk_grade(col("rtrvl_rsn_cd")).alias("risk_grade"), delay.alias("delay")
    )
    quantiles = percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    grade_stats = delays.groupBy("risk_grade").agg(
        count("delay").alias("row_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)),
    )
    return grade_stats.filter("row_count > 0")


def unexpired_recalls(product: DataFrame) -> DataFrame:
    """Count recalled products per type that were unexpired at notification, and so could still be on sale.

    `dated_rows` counts rows with both an expiry and a notification date. The share and mean exclude all other rows.
    """
    expires_on = expiry_date(col("rtl_term_cn"), parse_date(col("mnftr_ymd")))
    recalls = product.select(
        col("prdct_type_nm").alias("product_type"),
        datediff(expires_on, col("ntfctn_dt").cast("date")).alias("days_left"),
    )
    days_left = col("days_left")
    type_totals = sum_by_group(
        recalls,
        "product_type",
        product_rows=lit(1),
        dated_rows=days_left.isNotNull().cast("int"),
        unexpired_rows=when(days_left >= 0, 1).otherwise(0),
        days_left=when(days_left >= 0, days_left),
    )
    return type_totals.select(
        "product_type",
        "product_rows",
        "dated_rows",
        "unexpired_rows",
        try_divide("unexpired_rows", "dated_rows").alias("unexpired_share"),
        try_divide(days_left, "unexpired_rows").alias("mean_days_left"),
    )
