"""Row lineage from the raw tables to the analysis table: rejected rows, join fan-out and risk grading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from recallkit.functions.grading import hazard_flag, risk_grade, rules_matched
from recallkit.functions.text import first_match
from recallkit.operators.joins import skew_safe_lookup
from recallkit.operators.notices import (
    NOTICE_KEY,
    RAW_NOTICE_KEY,
    RecallTables,
    complete_products,
    filter_valid_document_keys,
    with_document_key,
    with_fan_out,
)
from recallkit.operators.rows import all_not_null, union_with_source
from recallkit.schemas import COMPANY, INSPECTION, REQUIRED_PRODUCT_COLUMNS
from recallkit.storage.zone import Zone

REJECTED_PRODUCTS = "rejected_products"


def quarantine_rejected(zone: Zone, product_df: DataFrame) -> DataFrame:
    """Write and return the product rows excluded from the analysis, listing each row's null required columns."""
    missing_columns = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in REQUIRED_PRODUCT_COLUMNS)
    )
    rejected_df = product_df.filter(~all_not_null(REQUIRED_PRODUCT_COLUMNS)).withColumn(
        "missing_columns", missing_columns
    )
    return zone.replace(REJECTED_PRODUCTS, rejected_df)


def find_orphan_records(tables: RecallTables) -> DataFrame:
    """Return the inspection and company keys with no match in the analysis, with a reason and row count for each."""
    child_keys = {
        INSPECTION: tables.inspection.select(*RAW_NOTICE_KEY),
        COMPANY: tables.company.select(*RAW_NOTICE_KEY),
    }
    key_counts_df = (
        union_with_source(child_keys, "table_name")
        .groupBy("table_name", *RAW_NOTICE_KEY)
        .agg(count("*").alias("row_count"))
    )
    product_df = filter_valid_document_keys(tables.product)
    notices_df = product_df.groupBy(*NOTICE_KEY).agg(
        bool_or(all_not_null(REQUIRED_PRODUCT_COLUMNS)).alias("analysed")
    )
    unmatched_df = (
        with_document_key(key_counts_df)
        .join(notices_df, NOTICE_KEY, "left")
        .filter(~col("analysed").eqNullSafe(True))
    )
    documents_df = product_df.select("document", lit(True).alias("known")).distinct()
    reason = first_match(
        [
            (~all_not_null(RAW_NOTICE_KEY), "null_key"),
            (col("analysed").isNotNull(), "product_rejected"),
            (col("known").isNotNull(), "unknown_round"),
        ],
        default="unknown_document",
    )
    orphans_df = skew_safe_lookup(unmatched_df, documents_df, "document", "left")
    return orphans_df.select(
        "table_name", *RAW_NOTICE_KEY, reason.alias("reason"), "row_count"
    )


def reconcile_row_counts(tables: RecallTables, analysis_df: DataFrame) -> DataFrame:
    """Compute the expected analysis row count from per-key counts and compare it with the stored row count."""
    notices_df = (
        with_document_key(tables.product)
        .groupBy(*NOTICE_KEY)
        .agg(
            count("*").alias("products"),
            count_if(all_not_null(REQUIRED_PRODUCT_COLUMNS)).alias("kept"),
        )
    )
    valid_count, inspection_count, company_count, fan_out = map(
        col, ("kept", "inspection_rows", "company_rows", "fan_out")
    )
    metrics = {
        "product_rows": F.sum("products"),
        "kept_rows": F.sum(valid_count),
        "without_tests": F.sum(when(inspection_count == 0, valid_count)),
        "without_companies": F.sum(when(company_count == 0, valid_count)),
        "multiplied_rows": F.sum(
            when((inspection_count > 1) & (company_count > 1), valid_count)
        ),
        "expected_rows": F.sum(valid_count * fan_out),
        "largest_fanout": F.max(when(valid_count > 0, fan_out)),
    }
    expected_df = with_fan_out(notices_df, tables).agg(
        *(zeroifnull(metric).alias(name) for name, metric in metrics.items())
    )
    comparison_df = expected_df.withColumn(
        "stored_rows", analysis_df.agg(count("*")).scalar()
    )
    return comparison_df.withColumn(
        "balanced", col("stored_rows") == col("expected_rows")
    )


def explain_duplicates(tables: RecallTables) -> DataFrame:
    """Classify duplicate analysis keys by cause: null key, join fan-out, or repeated or conflicting products."""
    non_key_columns = [
        column for column in tables.product.columns if column not in RAW_NOTICE_KEY
    ]
    notices_df = (
        with_document_key(complete_products(tables.product))
        .groupBy(*NOTICE_KEY)
        .agg(
            F.min("doc_no").alias("doc_no"),
            count("*").alias("product_rows"),
            (F.min(struct(*non_key_columns)) == F.max(struct(*non_key_columns))).alias(
                "all_alike"
            ),
        )
    )
    cause = first_match(
        [
            (~all_not_null(NOTICE_KEY), "null_key"),
            (col("product_rows") == 1, "fan_out"),
            (col("all_alike"), "repeated_product"),
        ],
        default="conflicting_products",
    )
    row_counts_df = with_fan_out(notices_df, tables).withColumn(
        "analysis_rows", col("product_rows") * col("fan_out")
    )
    return row_counts_df.filter("analysis_rows > 1").select(
        *RAW_NOTICE_KEY,
        "product_rows",
        "inspection_rows",
        "company_rows",
        "analysis_rows",
        cause.alias("cause")
    )


def audit_recall_codes(product_df: DataFrame) -> DataFrame:
    """Return each recall code's row count, hazard flag, risk grade and number of matching grading rules."""
    code = col("recall_code")
    code_counts_df = product_df.groupBy(col("rtrvl_rsn_cd").alias("recall_code")).agg(
        count("*").alias("product_rows")
    )
    return code_counts_df.withColumns(
        {
            "is_hazardous": hazard_flag(code),
            "risk_grade": risk_grade(code),
            "rules_matched": rules_matched(code),
        }
    )
