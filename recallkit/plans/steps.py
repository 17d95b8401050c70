"""Individual load steps that run against a data directory, for inspecting each transformation in isolation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, when
from pyspark.sql.types import StructField

from recallkit.functions import grading, sentences, text
from recallkit.functions.times import fixed_clock, get_max_timestamp
from recallkit.operators.notices import RAW_NOTICE_KEY, RecallTables, complete_products
from recallkit.operators.rows import select_and_rename, union_by_name
from recallkit.plans.analysis import analysis_rows
from recallkit.plans.dataset import (
    EXAMPLE_COLUMNS,
    build_distinct_cases,
    example_columns,
    store_examples,
)
from recallkit.plans.load import Zones, clone_schemas, copy_tables, read_recall_tables
from recallkit.plans.validation import repair_derived_tables, run_validation
from recallkit.schemas import (
    ANALYSIS,
    ANALYSIS_NAMES,
    COMPANY,
    DATASET,
    DATASET_SCHEMA,
    HISTORY,
    HISTORY_SCHEMA,
    INSPECTION,
    KOREAN_LABELS,
    PRODUCT,
)
from recallkit.sources.tables import (
    RAW_INPUTS,
    create_scratch_zone,
    read_recalls,
    read_table,
    create_zone_from_inputs,
)
from recallkit.storage import identity

_FIXED_SCHEMAS = {HISTORY: HISTORY_SCHEMA, DATASET: DATASET_SCHEMA}
_COLUMN_KEY = ["table_name", "position", "column_name", "data_type"]
_NOTICE_COLUMNS = [*RAW_NOTICE_KEY, "product_name"]
_TEST_COLUMNS = list(ANALYSIS_NAMES[INSPECTION].values())
_BUSINESS_COLUMNS = list(ANALYSIS_NAMES[COMPANY].values())


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product rows that have the name, type and country required for the analysis."""
    return complete_products(read_table(spark, data_dir, "recall_product"))


def hazard_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product row's recall code and the hazard flag derived from it."""
    codes_df = _read_recall_codes(spark, data_dir)
    return codes_df.withColumn("is_hazardous", grading.hazard_flag(col("recall_code")))


def risk_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product row's recall code and the risk grade derived from it."""
    return _read_recall_codes(spark, data_dir).withColumn(
        "risk_grade", grading.risk_grade(col("recall_code"))
    )


def join_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join complete notices to their failed tests, without the fan-out from the company join."""
    return analysis_rows(
        read_recalls(spark, data_dir),
        [*_NOTICE_COLUMNS, *_TEST_COLUMNS],
        joined=[INSPECTION],
    )


def join_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join complete notices to their failed tests and businesses, producing one row per combination."""
    return analysis_rows(
        read_recalls(spark, data_dir),
        [*_NOTICE_COLUMNS, *_TEST_COLUMNS, *_BUSINESS_COLUMNS],
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the analysis columns and rename them to their Korean labels."""
    return select_and_rename(
        analysis_rows(read_recalls(spark, data_dir)), KOREAN_LABELS
    )


def distinct_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated cases used to build the dataset examples."""
    return build_distinct_cases(read_recalls(spark, data_dir))


def feature_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON input of each example."""
    cases_df = build_distinct_cases(read_recalls(spark, data_dir))
    return cases_df.select(*example_columns(cases_df)).select("input_data")


def blank_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product row's fallback text, used when a test is missing its item or result."""
    fallback = text.default_if_empty(col("rtrvl_rsn_nm"), sentences.FALLBACK_SENTENCE)
    return read_table(spark, data_dir, "recall_product").select(
        *RAW_NOTICE_KEY, fallback.alias("fallback_text")
    )


def keyword_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each failed test a hazard category by matching keywords in its test item."""
    return _read_inspections(spark, data_dir).withColumn(
        "category", sentences.hazard_category(col("test_item"))
    )


def text_before_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the detected substance, if any, from each failed test's result."""
    result = col("test_result")
    detected_substance = when(
        result.contains(sentences.DETECTED),
        text.text_before(result, sentences.DETECTED),
    )
    return _read_inspections(spark, data_dir).withColumn("detected", detected_substance)


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the prior load's product table with the current load and return the result."""
    zone = create_zone_from_inputs(spark, data_dir, {PRODUCT: "prior_product"})
    return zone.replace(PRODUCT, read_table(spark, data_dir, "recall_product"))


def table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw inspection table to a scratch analysis zone and return the copy."""
    with create_scratch_zone(spark).change() as change:
        copy_tables(
            create_zone_from_inputs(spark, data_dir, RAW_INPUTS), change, [INSPECTION]
        )
    return change.read(INSPECTION)


def table_clone_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the raw table schemas and report each column's non-null count before and after loading the clones."""
    raw_zone = create_zone_from_inputs(spark, data_dir, RAW_INPUTS)
    target_zone = create_zone_from_inputs(spark, data_dir, {PRODUCT: "prior_product"})
    with target_zone.change() as change:
        clone_schemas(raw_zone, change)
        counts_before_df = _describe_columns(
            read_recall_tables(change), "values_when_cloned"
        )
        change.append_all(read_recall_tables(raw_zone).by_name())
    counts_after_df = _describe_columns(
        read_recall_tables(target_zone), "values_when_filled"
    )
    return counts_before_df.join(counts_after_df, _COLUMN_KEY)


def table_from_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete notices to a separate table and return it."""
    return create_scratch_zone(spark).replace(
        "complete_products", filter_required(spark, data_dir)
    )


def table_ensure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensure the fixed-schema tables exist in a history-only zone; report each one's action, columns and row count."""
    zone = create_zone_from_inputs(spark, data_dir, {HISTORY: "run_history"})
    with zone.change() as change:
        created_by_table = {
            name: change.ensure(name, schema) for name, schema in _FIXED_SCHEMAS.items()
        }
    summary_dfs = []
    for name, is_new in created_by_table.items():
        table_df = zone.read(name)
        literals = map(
            lit, (name, "created" if is_new else "kept", ", ".join(table_df.columns))
        )
        summary_dfs.append(
            table_df.select(*literals, count("*")).toDF(
                "table_name", "action", "column_names", "row_count"
            )
        )
    return union_by_name(summary_dfs)


def table_rebuild_if_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a missing analysis table from the raw zone and return it."""
    zones = Zones(
        create_zone_from_inputs(spark, data_dir, RAW_INPUTS), create_scratch_zone(spark)
    )
    repair_derived_tables(zones)
    return zones.analysis.read(ANALYSIS)


def append_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the prior load and then the current load to one table, continuing the ID sequence."""
    zone = create_scratch_zone(spark)
    for source_table in ("prior_product", "recall_product"):
        with zone.change() as change:
            identity.append_with_ids(
                change,
                PRODUCT,
                read_table(spark, data_dir, source_table).withColumn(
                    "load", lit(source_table)
                ),
            )
    return zone.read(PRODUCT)


def audit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the examples with audit timestamps set to the time of the latest recorded run."""
    last_run_at = get_max_timestamp(
        read_table(spark, data_dir, "run_history"), "created_at"
    )
    examples_df = store_examples(
        create_scratch_zone(spark),
        build_distinct_cases(read_recalls(spark, data_dir)),
        last_run_at,
    )
    return examples_df.select(*EXAMPLE_COLUMNS, "created_at", "updated_at")


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a validation with the clock fixed at the latest recorded run and return the updated history."""
    zones = Zones(
        create_zone_from_inputs(spark, data_dir, RAW_INPUTS),
        create_zone_from_inputs(spark, data_dir, {HISTORY: "run_history"}),
    )
    last_run_at = get_max_timestamp(zones.analysis.read(HISTORY), "created_at")
    run_validation(zones, fixed_clock(last_run_at))
    return zones.analysis.read(HISTORY)


def _describe_columns(tables: RecallTables, count_alias: str) -> DataFrame:
    def build_column_stats(
        table_name: str, position: int, field: StructField
    ) -> Column:
        literals = map(
            lit, (table_name, position, field.name, field.dataType.simpleString())
        )
        return struct(*literals, count(field.name))

    stats_dfs = (
        df.agg(
            array(
                *(
                    build_column_stats(table_name, *indexed_field)
                    for indexed_field in enumerate(df.schema, 1)
                )
            ).alias("columns")
        )
        for table_name, df in tables.by_name().items()
    )
    return (
        union_by_name(stats_dfs)
        .select(inline("columns"))
        .toDF(*_COLUMN_KEY, count_alias)
    )


def _read_recall_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    product_df = read_table(spark, data_dir, "recall_product")
    return product_df.select(*RAW_NOTICE_KEY, col("rtrvl_rsn_cd").alias("recall_code"))


def _read_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recall_inspection").withColumnsRenamed(
        ANALYSIS_NAMES[INSPECTION]
    )
