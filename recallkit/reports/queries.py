"""Entry points for running the reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from recallkit.plans.analysis import store_analysis
from recallkit.reports import (
    approvals,
    businesses,
    dashboard,
    hazards,
    networks,
    recalls,
    runs,
)
from recallkit.sources.tables import create_scratch_zone, read_recalls, read_table


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten latest runs to the status panel."""
    latest_df = dashboard.get_latest_runs(read_table(spark, data_dir, "run_history"))
    with create_scratch_zone(spark).change() as change:
        return dashboard.publish_panel(change, dashboard.STATUS_PANEL, latest_df)


def risk_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analysis table and publish up to 100 arbitrary rows to the preview panel."""
    zone = create_scratch_zone(spark)
    analysis_df = store_analysis(zone, read_recalls(spark, data_dir))
    with zone.change() as change:
        return dashboard.publish_preview(change, analysis_df)


def status_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run with its success or error CSS class and local timestamp."""
    return dashboard.format_run_statuses(read_table(spark, data_dir, "run_history"))


def run_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily run count, failure rate and last error of each process."""
    return runs.daily_health(read_table(spark, data_dir, "run_history"))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by error message pattern to help prioritize fixes."""
    return runs.failure_causes(read_table(spark, data_dir, "run_history"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each process's streaks of consecutive failures and their time to recovery."""
    return runs.failure_streaks(read_table(spark, data_dir, "run_history"))


def refresh_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly refresh that left the tables stale for over two hours."""
    return runs.find_stale_periods(read_table(spark, data_dir, "run_history"))


def ungated_validations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find validation runs whose preceding load did not succeed."""
    return runs.ungated_validations(read_table(spark, data_dir, "run_history"))


def types_by_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product types by their number of hazardous analysis rows."""
    return recalls.rank_types_by_hazard(read_recalls(spark, data_dir))


def notice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each notice into one row, with its tests and businesses as lists."""
    return recalls.summarize_notices(read_recalls(spark, data_dir))


def risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls by product type, origin and risk grade, including all subtotals."""
    return recalls.risk_cube(read_table(spark, data_dir, "recall_product"))


def monthly_recall_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly recall counts per risk grade, with a trailing average and the prior-year count."""
    return recalls.monthly_trend(read_table(spark, data_dir, "recall_product"))


def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report risk grade escalations and downgrades between consecutive notices of a document."""
    return recalls.grade_transitions(read_table(spark, data_dir, "recall_product"))


def recall_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days elapsed from manufacture to report, notification and recall."""
    return recalls.build_recall_timelines(read_table(spark, data_dir, "recall_product"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the report-to-notification delay for each risk grade."""
    return recalls.notification_delays(read_table(spark, data_dir, "recall_product"))


def unexpired_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recalled products of each type that had not expired and could still be on sale."""
    return recalls.unexpired_recalls(read_table(spark, data_dir, "recall_product"))


def recalled_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find safety certificates and permits whose products were recalled more than once."""
    return approvals.find_repeatedly_recalled_approvals(
        read_table(spark, data_dir, "recall_product")
    )


def reason_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recall notices by country of origin and hazard category."""
    tables = read_recalls(spark, data_dir)
    return hazards.hazards_by_origin(tables.product, tables.inspection)


def top_failed_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently failed test items for each product type."""
    tables = read_recalls(spark, data_dir)
    return hazards.top_failed_tests(tables.product, tables.inspection)


def limit_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report limit exceedance per test item, parsing the limits and results from free text."""
    return hazards.limit_exceedance(read_table(spark, data_dir, "recall_inspection"))


def cofailing_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of tests that fail together in the same recall."""
    return hazards.cofailing_tests(read_table(spark, data_dir, "recall_inspection"))


def company_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank businesses by their number of dangerous recalls."""
    tables = read_recalls(spark, data_dir)
    return businesses.rank_by_dangerous_recalls(tables.company, tables.product)


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses named in three or more recalls within 365 days."""
    tables = read_recalls(spark, data_dir)
    return businesses.find_repeat_offenders(tables.company, tables.product)


def approx_company_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct businesses named in recalls per month, per year and overall."""
    tables = read_recalls(spark, data_dir)
    return businesses.estimate_reach_by_period(
        businesses.store_monthly_reach(
            create_scratch_zone(spark), tables.company, tables.product
        )
    )


def approx_frequent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent businesses in the recall records using approximate top-k instead of exact counts."""
    return businesses.find_frequent_businesses(
        read_table(spark, data_dir, "recall_company")
    )


def company_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve registration numbers that belong to the same firm."""
    return networks.resolve_firms(read_table(spark, data_dir, "recall_company"))


def company_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supply networks of businesses connected through shared recalls."""
    return networks.find_supply_networks(read_table(spark, data_dir, "recall_company"))


def company_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's distance, in supply network hops, from a recent dangerous recall."""
    tables = read_recalls(spark, data_dir)
    return networks.compute_exposure_distance(tables.company, tables.product)
