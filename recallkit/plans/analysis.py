"""Build the analysis table: complete notices joined to failed tests and businesses, with hazard flags and grades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from recallkit.functions.collation import collation_key
from recallkit.functions.grading import hazard_flag, risk_grade
from recallkit.functions.text import as_text
from recallkit.operators.joins import left_join_all
from recallkit.operators.notices import (
    NOTICE_KEY,
    RAW_NOTICE_KEY,
    RecallTables,
    complete_products,
    filter_valid_notice_keys,
    with_document_key,
    with_fan_out,
)
from recallkit.operators.rows import select_and_rename
from recallkit.schemas import (
    ANALYSIS,
    ANALYSIS_COLUMNS,
    ANALYSIS_NAMES,
    COMPANY,
    INSPECTION,
    KOREAN_LABELS,
    PRODUCT,
)
from recallkit.storage.export import export_json_lines
from recallkit.storage.layout import document_part
from recallkit.storage.zone import Zone

_JOIN_KEY = ["document", "cycle"]


def analysis_rows(
    tables: RecallTables,
    columns: Sequence[str] = ANALYSIS_COLUMNS,
    joined: Sequence[str] = (INSPECTION, COMPANY),
    drop_repeats: bool = False,
    packed: bool = True,
) -> DataFrame:
    """Join the recall tables and assign risk grades.

    A product row with m tests and n businesses produces max(m, 1) × max(n, 1) rows.

    Only `columns` are read and shuffled. They may be analysis columns or any column unique to one table.
    `joined` lists the tables to join to the products. Callers that deduplicate the result can set `drop_repeats`
    to avoid generating most duplicates. Disable `packed` when runtime matters more than shuffle size.
    """
    keyed_tables = {PRODUCT: _grade_products(tables.product)} | {
        name: filter_valid_notice_keys(tables.by_name()[name]) for name in joined
    }
    is_integral_cycle = all(
        isinstance(df.schema["doc_cycl"].dataType, IntegralType) for df in tables
    )
    product_df, *child_dfs = (
        _prepare_join_input(name, _with_cycle_key(df, is_integral_cycle), columns)
        for name, df in keyed_tables.items()
    )
    return left_join_all(
        product_df, child_dfs, _JOIN_KEY, drop_repeats, packed=packed
    ).select(*columns)


def build_weighted_analysis(tables: RecallTables, columns: Sequence[str]) -> DataFrame:
    """Return product-level analysis columns with `copies`, the number of analysis rows each row represents.

    Tests and businesses are counted instead of joined, so a notice costs m + n rows rather than m × n.
    """
    products_df = _grade_products(tables.product).withColumnsRenamed(
        ANALYSIS_NAMES[PRODUCT]
    )
    counts_df = products_df.groupBy(*dict.fromkeys([*NOTICE_KEY, *columns])).count()
    return with_fan_out(counts_df, tables).select(
        *columns, (col("count") * col("fan_out")).alias("copies")
    )


def store_analysis(
    zone: Zone, tables: RecallTables, partition_by_document: bool = False
) -> DataFrame:
    """Overwrite the zone's analysis table and read it back. Partitioning by document makes merges cheap."""
    with zone.change() as change:
        change.replace(
            ANALYSIS,
            analysis_rows(tables),
            document_part(change) if partition_by_document else None,
        )
    return change.read(ANALYSIS)


def export_analysis(
    zone: Zone, analysis_df: DataFrame, compression: str = "none"
) -> str:
    """Export analysis rows as JSON Lines with Korean labels, replacing the previous export. Return the folder."""
    with zone.change() as change:
        return export_json_lines(
            change, ANALYSIS, select_and_rename(analysis_df, KOREAN_LABELS), compression
        )


def _grade_products(product_df: DataFrame) -> DataFrame:
    reason_code = as_text(product_df, "rtrvl_rsn_cd")
    grade_columns = {
        "is_hazardous": hazard_flag(reason_code),
        "risk_grade": risk_grade(reason_code),
    }
    return with_document_key(complete_products(product_df)).withColumns(grade_columns)


def _with_cycle_key(df: DataFrame, is_integral_cycle: bool) -> DataFrame:
    """Add the `cycle` join key. Workbooks may type `doc_cycl` differently per table; it is then compared as text."""
    if is_integral_cycle:
        return df.withColumn("cycle", col("doc_cycl").cast("bigint"))
    return df.withColumn("cycle", as_text(df, "doc_cycl")).withColumn(
        "cycle", collation_key("cycle")
    )


def _prepare_join_input(table: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the join key and the requested columns that come from `table`, using their output names."""
    passthrough_columns = [
        column for column in df.columns if column not in ANALYSIS_COLUMNS
    ]
    if table == PRODUCT:
        passthrough_columns += [*RAW_NOTICE_KEY, "is_hazardous", "risk_grade"]
    column_mapping = {
        column: column for column in passthrough_columns
    } | ANALYSIS_NAMES[table]
    return select_and_rename(
        df,
        {
            old: new
            for old, new in column_mapping.items()
            if new in columns or new in _JOIN_KEY
        },
    )
