"""Tests for column pruning, predicate pushdown, shuffles and Python UDFs in physical plans."""

import re

import pytest

from recallkit.plans.analysis import analysis_rows
from recallkit.plans.dataset import build_distinct_cases, example_columns
from recallkit.reports import queries as reports
from recallkit.schemas import FILES_SCHEMA
from recallkit.sources.tables import read_recalls
from tests.support.results import get_physical_plan
from tests.support.xlsx_files import workbook

pytestmark = pytest.mark.usefixtures("many_tasks")


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_analysis_shuffles_each_table_once_and_pushes_down_filters(
    spark, awkward_dir, capsys
):
    plan = get_physical_plan(analysis_rows(read_recalls(spark, awkward_dir)), capsys)
    assert extract_operators(plan).count("Exchange") == 3
    assert (
        "PushedFilters: [IsNotNull(prdct_nm), IsNotNull(prdct_type_nm), IsNotNull(plor_nm)]"
        in plan
    )


def test_examples_plan_avoids_python_udfs_and_prunes_columns(
    spark, awkward_dir, capsys
):
    cases_df = build_distinct_cases(read_recalls(spark, awkward_dir))
    plan = get_physical_plan(cases_df.select(*example_columns(cases_df)), capsys)
    assert not re.search("Python|Pandas|Arrow", " ".join(extract_operators(plan)))
    assert not re.search("bzenty_addr|safe_cert_no|icpt_insp_spcfct_cn", plan)
    assert re.search(r"PushedFilters: .*IsNotNull\(icpt_insp_rslt_cn\)", plan)


def test_top_failed_tests_applies_window_group_limit_before_shuffle(
    spark, awkward_dir, capsys
):
    assert "row_number(), 5, Partial" in get_physical_plan(
        reports.top_failed_tests(spark, awkward_dir), capsys
    )
