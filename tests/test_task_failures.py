"""Tests that results stay correct when Spark tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from recallkit.operators.notices import RecallTables
from recallkit.plans.analysis import analysis_rows
from recallkit.plans.dataset import (
    EXAMPLE_COLUMNS,
    build_distinct_cases,
    store_examples,
)
from recallkit.schemas import ANALYSIS
from recallkit.sources.tables import read_recalls
from tests.support.folders import REFERENCE_TIME
from tests.support.results import assert_same_rows, run_duckdb_query

pytestmark = pytest.mark.usefixtures("many_tasks", "small_batches")


@pytest.fixture
def small_batches(settings):
    """Use small Arrow batches so a task emits partial output before it fails."""
    settings(spark_sql_execution_arrow_maxRecordsPerBatch="5")


def dying_once(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, failing each task's first attempt after one Arrow batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor was lost")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def test_task_retries_do_not_drop_or_duplicate_analysis_rows(spark, zone, awkward_dir):
    tables = RecallTables(*map(dying_once, read_recalls(spark, awkward_dir)))
    stored_df = zone.replace(ANALYSIS, dying_once(analysis_rows(tables)))
    assert_same_rows(stored_df, run_duckdb_query("risk_analysis", awkward_dir))


def test_example_ids_remain_consecutive_after_task_retries(spark, zone, awkward_dir):
    stored_df = store_examples(
        zone,
        dying_once(build_distinct_cases(read_recalls(spark, awkward_dir))),
        REFERENCE_TIME,
    )
    expected = run_duckdb_query("training_examples", awkward_dir)
    assert_same_rows(stored_df.select(*EXAMPLE_COLUMNS), expected)
    assert_same_rows(stored_df.select("id"), [(n + 1,) for n in range(len(expected))])
