"""Reports on the safety certificates and permits under which recalled products were sold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, trim

from recallkit.functions.grading import grade_level, grade_name
from recallkit.operators.notices import filter_valid_document_keys

APPROVAL_COLUMNS = {"certificate": "safe_cert_no", "permit": "prdct_prmsn_no"}


def find_repeatedly_recalled_approvals(
    product_df: DataFrame, min_documents: int = 2
) -> DataFrame:
    """Find approvals in at least `min_documents` documents, suggesting the first recall did not fix the defect.

    Approval numbers with no digit from 1 to 9, such as `N/A` or `0000`, are excluded as placeholders.
    """
    recalls_df = filter_valid_document_keys(product_df).select(
        "document",
        col("ntfctn_dt").cast("date").alias("day"),
        grade_level(col("rtrvl_rsn_cd")).alias("level"),
        *(
            trim(column).alias(approval_type)
            for approval_type, column in APPROVAL_COLUMNS.items()
        ),
    )
    approvals_df = recalls_df.unpivot(
        ["document", "day", "level"], list(APPROVAL_COLUMNS), "kind", "approval_no"
    )
    return (
        approvals_df.filter(col("approval_no").rlike("[1-9]"))
        .groupBy("kind", "approval_no")
        .agg(
            count_distinct("document").alias("documents"),
            F.min("day").alias("first_notified_on"),
            F.max("day").alias("last_notified_on"),
            grade_name(F.min("level")).alias("risk_grade"),
        )
        .filter(col("documents") >= min_documents)
    )
