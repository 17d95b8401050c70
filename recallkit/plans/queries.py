"""Entry points for running the load, validation and merge jobs on a data directory.

Each job writes to new scratch zones and returns its output; the data directory is never modified.
"""

from contextlib import suppress
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from recallkit.functions.times import fixed_clock, get_max_timestamp, system_clock
from recallkit.operators.rows import union_by_name, union_with_source, with_match_flag
from recallkit.plans.analysis import analysis_rows, export_analysis, store_analysis
from recallkit.plans.dataset import (
    EXAMPLE_COLUMNS,
    build_distinct_cases,
    distinct_cases,
    store_examples,
    build_test_sentences,
)
from recallkit.plans.grade_history import store_grade_history
from recallkit.plans.load import Zones, copy_tables, read_recall_tables, run_load
from recallkit.plans.reclaim import reclaim_storage
from recallkit.plans.refresh import load_delivery, refresh
from recallkit.plans.validation import (
    prune_findings,
    repair_derived_tables,
    run_validation,
)
from recallkit.schemas import (
    ANALYSIS,
    DATASET,
    FINDINGS,
    HISTORY,
    LOAD_PROCESS,
    PRODUCT,
)
from recallkit.sources.fetch import (
    DeliveryError,
    require_available,
    list_snapshot_ids,
    get_snapshot_listing,
)
from recallkit.sources.tables import (
    PRIOR_RAW_INPUTS,
    RAW_INPUTS,
    adopt_inputs,
    copy_inputs,
    create_scratch_zone,
    read_deliveries,
    read_recalls,
    read_table,
    create_zone_from_inputs,
)

_HOUR = timedelta(hours=1)


def risk_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the notices with their failed tests and businesses, grade each row, and write the analysis table."""
    return store_analysis(create_scratch_zone(spark), read_recalls(spark, data_dir))


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON-to-sentence example for each distinct analysis case and append them to the dataset table."""
    dataset_df = store_examples(
        create_scratch_zone(spark),
        build_distinct_cases(read_recalls(spark, data_dir)),
        system_clock(),
    )
    return dataset_df.select("id", *EXAMPLE_COLUMNS)


def recall_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the recall sentence for each distinct (test item, result, recall action) in the analysis."""
    return build_test_sentences(read_recalls(spark, data_dir))


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the analysis as gzipped JSON Lines with Korean labels and read the lines back."""
    export_dir = export_analysis(
        create_scratch_zone(spark), analysis_rows(read_recalls(spark, data_dir)), "gzip"
    )
    return spark.read.text(export_dir, lineSep="\n").toDF("json_line")


def zone_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the three raw tables to the analysis zone, overwriting stale copies, and return the copied rows."""
    analysis_zone = create_zone_from_inputs(spark, data_dir, {PRODUCT: "prior_product"})
    with analysis_zone.change() as change:
        copy_tables(create_zone_from_inputs(spark, data_dir, RAW_INPUTS), change)
    return union_with_source(read_recall_tables(analysis_zone).by_name(), "table_name")


def etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load on the latest snapshot and return the stored examples."""
    manifest_df, fetch = read_deliveries(spark, data_dir)
    zones = Zones(create_scratch_zone(spark), create_scratch_zone(spark))
    load_delivery(get_snapshot_listing(manifest_df), zones, fetch)
    return zones.analysis.read(DATASET).select("id", *EXAMPLE_COLUMNS)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh cycle as of one hour after the latest stored finding and return its findings."""
    manifest_df, fetch = read_deliveries(spark, data_dir)
    zones = Zones(
        create_scratch_zone(spark),
        create_zone_from_inputs(
            spark, data_dir, {HISTORY: "run_history", FINDINGS: "past_findings"}
        ),
    )
    last_logged_at = get_max_timestamp(zones.analysis.read(FINDINGS), "logged_at")
    return refresh(
        manifest_df,
        zones,
        fetch,
        fixed_clock(last_logged_at + _HOUR) if last_logged_at else system_clock,
    )


def refresh_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prior and then the current notices into the same zones, and return the examples from both runs."""
    zones = Zones(create_scratch_zone(spark), create_scratch_zone(spark))
    first_run_count = run_load(
        zones, partial(adopt_inputs, data_dir=data_dir, inputs=PRIOR_RAW_INPUTS)
    )
    run_load(zones, partial(adopt_inputs, data_dir=data_dir, inputs=RAW_INPUTS))
    run_no = when(col("id") <= first_run_count, 1).otherwise(2)
    return zones.analysis.read(DATASET).select(
        "id", run_no.alias("run_no"), *EXAMPLE_COLUMNS
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analysis and the examples, validate both zones, and return the stored findings."""
    return run_validation(_build_zones_with_derived_tables(spark, data_dir, RAW_INPUTS))


def validation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repair actions and row counts for derived tables that are missing or stale from the prior load."""
    scenarios = {
        "missing": Zones(
            create_zone_from_inputs(spark, data_dir, RAW_INPUTS),
            create_scratch_zone(spark),
        ),
        "stale": _build_zones_with_derived_tables(spark, data_dir, PRIOR_RAW_INPUTS),
    }
    return union_by_name(
        zones.analysis.read(table)
        .select(lit(scenario), lit(table), lit(action), count("*"))
        .toDF("scenario", "table_name", "action", "row_count")
        for scenario, zones in scenarios.items()
        for table, action in repair_derived_tables(zones).items()
    )


def report_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the stored findings as of the latest finding's timestamp and return the retained rows."""
    zone = create_zone_from_inputs(spark, data_dir, {FINDINGS: "past_findings"})
    prune_findings(
        zone, get_max_timestamp(zone.read(FINDINGS), "logged_at") or system_clock()
    )
    return zone.read(FINDINGS)


def storage_reclaim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load twice, prune the findings, vacuum superseded files, and compare visible and physical row counts."""
    zones = Zones(create_scratch_zone(spark), create_scratch_zone(spark))
    copy_inputs(
        zones.analysis, data_dir, {HISTORY: "run_history", FINDINGS: "past_findings"}
    )
    for inputs in (PRIOR_RAW_INPUTS, RAW_INPUTS):
        run_load(zones, partial(copy_inputs, data_dir=data_dir, inputs=inputs))
    prune_findings(
        zones.analysis,
        get_max_timestamp(zones.analysis.read(FINDINGS), "logged_at") or system_clock(),
    )
    return reclaim_storage(zones, grace_seconds=0)


def notice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each notice's grade history across deliveries."""
    return store_grade_history(
        create_scratch_zone(spark), *read_deliveries(spark, data_dir)
    )


def _build_zones_with_derived_tables(
    spark: SparkSession, data_dir: str, derived_from: dict[str, str]
) -> Zones:
    """Create zones with the current raw tables, plus the analysis and examples built from `derived_from`."""
    zones = Zones(
        create_zone_from_inputs(spark, data_dir, RAW_INPUTS), create_scratch_zone(spark)
    )
    analysis_df = store_analysis(
        zones.analysis, read_recalls(spark, data_dir, derived_from)
    )
    store_examples(zones.analysis, distinct_cases(analysis_df), system_clock())
    return zones
