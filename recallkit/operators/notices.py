"""Join keys and filters shared by the three recall tables.

A document is identified by `doc_no`, ignoring case, accents and trailing spaces. A notice is identified by
its document and `doc_cycl`.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit

from recallkit.functions.collation import collation_key
from recallkit.functions.parsing import extract_digits, is_business_number
from recallkit.functions.text import as_text
from recallkit.operators.rows import all_not_null, union_with_source
from recallkit.schemas import COMPANY, INSPECTION, REQUIRED_PRODUCT_COLUMNS

RAW_NOTICE_KEY = ["doc_no", "doc_cycl"]
NOTICE_KEY = ["document", "doc_cycl"]


class RecallTables(NamedTuple):
    """Recall notices, their failed tests, and the associated businesses."""

    product: DataFrame
    inspection: DataFrame
    company: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the three DataFrames keyed by their table names in a zone."""
        return self._asdict()


def with_document_key(df: DataFrame) -> DataFrame:
    """Add `document`, the collation key of `doc_no`."""
    return df.withColumn("document", as_text(df, "doc_no")).withColumn(
        "document", collation_key("document")
    )


def filter_valid_document_keys(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null `doc_no` and add the `document` key."""
    keyed_df = with_document_key(df.filter(col("doc_no").isNotNull()))
    return keyed_df.withColumn("document", _as_non_nullable(col("document")))


def filter_valid_notice_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose join key columns are all non-null and add the `document` key."""
    return filter_valid_document_keys(df.filter(col("doc_cycl").isNotNull()))


def filter_by_notices(df: DataFrame, notices_df: DataFrame) -> DataFrame:
    """Keep rows that belong to the given notices.

    Materialize `notices_df` first so that, if it is small, Spark can broadcast it instead of shuffling `df`.
    """
    return filter_valid_notice_keys(df).join(notices_df, NOTICE_KEY, "left_semi")


def complete_products(product_df: DataFrame) -> DataFrame:
    """Keep product rows with no nulls in the columns required for the analysis."""
    return product_df.filter(all_not_null(REQUIRED_PRODUCT_COLUMNS))


def filter_registered_businesses(company_df: DataFrame) -> DataFrame:
    """Keep company rows with a valid registration number and add its ten digits as `business_no`."""
    registration = col("bzenty_brno")
    return company_df.filter(is_business_number(registration)).withColumn(
        "business_no", _as_non_nullable(extract_digits(registration))
    )


def distinct_business_documents(company_df: DataFrame) -> DataFrame:
    """Return the distinct (business_no, document) pairs across all roles and cycles."""
    return (
        filter_valid_document_keys(filter_registered_businesses(company_df))
        .select("business_no", "document")
        .distinct()
    )


def with_fan_out(notices_df: DataFrame, tables: RecallTables) -> DataFrame:
    """Add each notice's `inspection_rows`, `company_rows` and `fan_out` (analysis rows per product row).

    Counting before the join gives the size of the analysis table without building it.
    """
    child_tables = {INSPECTION: tables.inspection, COMPANY: tables.company}
    keys_df = union_with_source(
        {
            name: filter_valid_notice_keys(df).select(*NOTICE_KEY)
            for name, df in child_tables.items()
        },
        "child",
    )
    counts_df = keys_df.groupBy(*NOTICE_KEY).agg(
        *(count_if(col("child") == name).alias(f"{name}_rows") for name in child_tables)
    )
    fan_out = greatest("inspection_rows", lit(1)) * greatest("company_rows", lit(1))
    joined_df = notices_df.join(counts_df, NOTICE_KEY, "left").fillna(
        0, ["inspection_rows", "company_rows"]
    )
    return joined_df.withColumn("fan_out", fan_out)


def _as_non_nullable(key: Column) -> Column:
    """Make a join key non-nullable so that Spark does not evaluate it again for the join's null check."""
    return coalesce(key, lit(""))
