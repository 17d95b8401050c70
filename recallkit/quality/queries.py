"""Entry points for running data quality checks and profiles against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.operators.notices import RAW_NOTICE_KEY
from recallkit.plans.analysis import build_weighted_analysis, store_analysis
from recallkit.plans.dataset import distinct_cases
from recallkit.plans.load import copy_tables, read_recall_tables
from recallkit.quality import lineage, replicas
from recallkit.schemas import (
    ANALYSIS,
    DATASET,
    FAILURE,
    LOAD_PROCESS,
    SUCCESS,
    VALIDATION_PROCESS,
)
from recallkit.sources.tables import (
    PRIOR_RAW_INPUTS,
    create_scratch_zone,
    read_recalls,
    read_table,
    create_zone_from_inputs,
)


def rejected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the product rows excluded from the analysis, with the rejection reason."""
    return lineage.quarantine_rejected(
        create_scratch_zone(spark), read_table(spark, data_dir, "recall_product")
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the inspection and company records with no match in the analysis table, with the reason."""
    return lineage.find_orphan_records(read_recalls(spark, data_dir))


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analysis table and reconcile its row count with the count expected from the raw tables."""
    tables = read_recalls(spark, data_dir)
    return lineage.reconcile_row_counts(
        tables, store_analysis(create_scratch_zone(spark), tables)
    )


def replica_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the prior load to a scratch zone and compare the replicas with the current raw tables by checksum."""
    with create_scratch_zone(spark).change() as change:
        copy_tables(create_zone_from_inputs(spark, data_dir, PRIOR_RAW_INPUTS), change)
    return replicas.compare_copies(
        read_recalls(spark, data_dir).by_name(),
        read_recall_tables(change.zone).by_name(),
    )


def duplicate_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish true duplicates in the analysis table from expected join fan-out."""
    return lineage.explain_duplicates(read_recalls(spark, data_dir))


def recall_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recall code's hazard flag and risk grade, identifying codes that match multiple rules or none."""
    return lineage.audit_recall_codes(read_table(spark, data_dir, "recall_product"))
