"""The training dataset: examples that pair a recall's facts, as JSON, with the sentence that explains it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame

from recallkit.functions.encoding import json_object
from recallkit.functions.sentences import recall_sentence
from recallkit.functions.text import as_text
from recallkit.functions.times import timestamp_literal
from recallkit.operators.notices import RecallTables
from recallkit.operators.rows import all_not_null, distinct_collated
from recallkit.plans.analysis import analysis_rows
from recallkit.schemas import DATASET, DATASET_SCHEMA, INSPECTION
from recallkit.storage.identity import RowsWithIds, with_new_ids
from recallkit.storage.zone import Change, Zone

# The analysis columns that tell one case from another.
CASE_COLUMNS = (
    "product_name",
    "origin_country",
    "test_item",
    "test_result",
    "recall_action",
    "risk_grade",
    "product_type",
    "manufactured_on",
    "shelf_life",
    "company_type",
)
# The keys of an example's JSON input, in order, with the column that each one holds.
INPUT_FIELDS = {
    "제품명": "product_name",
    "제조국": "origin_country",
    "제품유형": "product_type",
    "제조일자": "manufactured_on",
    "유통기한": "shelf_life",
    "검사결과": "test_result",
    "업체유형": "company_type",
    "위험도등급": "risk_grade",
}
EXAMPLE_COLUMNS = ["input_data", "output_text"]
_SENTENCE_INPUTS = ("test_item", "test_result", "recall_action")


def distinct_cases(analysis: DataFrame) -> DataFrame:
    """One row per usable case of an analysis table, ignoring case, accents and trailing spaces."""
    return distinct_collated(_select_valid_cases(analysis))


def build_distinct_cases(tables: RecallTables) -> DataFrame:
    """The `distinct_cases` straight from the raw tables, for when no analysis table is stored."""
    tested_names = analysis_rows(tables, ["product_name"], joined=[INSPECTION])
    return distinct_collated(_build_case_rows(tables), census=tested_names)


def build_exact_cases(tables: RecallTables, distinct: bool = True) -> DataFrame:
    """One row per exactly distinct usable case, straight from the raw tables.

    A caller that drops repeats in a shuffle of its own can turn `distinct` off, which leaves some in.
    """
    cases = _build_case_rows(tables)
    return cases.distinct() if distinct else cases


def _build_case_rows(tables: RecallTables) -> DataFrame:
    # No filter gets through the step that spreads hot keys, so this one is put at the scan by hand.
    with_results = tables._replace(
        inspection=tables.inspection.filter(all_not_null(["icpt_insp_rslt_cn"]))
    )
    return _select_valid_cases(
        analysis_rows(with_results, CASE_COLUMNS, drop_repeats=True)
    )


def _select_valid_cases(analysis: DataFrame) -> DataFrame:
    return analysis.filter(
        all_not_null(["test_result", "product_name", "origin_country"])
    ).select(*CASE_COLUMNS)


def example_columns(cases: DataFrame) -> list[Column]:
    """A case's `input_data` and `output_text`. Different cases may give equal examples, which all count."""
    return [json_object(INPUT_FIELDS).alias("input_data"), _sentence(cases)]


def build_test_sentences(tables: RecallTables) -> DataFrame:
    """Each exactly distinct test item, result and recall action of the analysis, with its sentence."""
    # Businesses only repeat analysis rows, so the distinct ones can be found without them.
    tests = analysis_rows(
        tables, _SENTENCE_INPUTS, joined=[INSPECTION], drop_repeats=True
    ).distinct()
    return tests.select("*", _sentence(tests))


def _sentence(rows: DataFrame) -> Column:
    return recall_sentence(*(as_text(rows, name) for name in _SENTENCE_INPUTS)).alias(
        "output_text"
    )


def with_timestamps(rows: DataFrame, now: datetime | None) -> DataFrame:
    """Stamp new rows with `created_at` and `updated_at`."""
    return rows.withColumns(
        {"created_at": timestamp_literal(now), "updated_at": timestamp_literal(now)}
    )


def append_examples(change: Change, cases: DataFrame, now: datetime | None) -> int:
    """Append one stamped example per case to the dataset table, under continuing ids; return how many."""
    with with_new_ids(change, DATASET, cases) as numbered:
        append_numbered_examples(change, numbered, now)
    return numbered.size


def replace_examples(change: Change, cases: DataFrame, now: datetime | None) -> int:
    """`append_examples` to an emptied table. The ids still continue, so that none ever names two examples."""
    with with_new_ids(change, DATASET, cases) as numbered:
        change.create(DATASET, DATASET_SCHEMA)
        append_numbered_examples(change, numbered, now)
    return numbered.size


def append_numbered_examples(
    change: Change, cases: RowsWithIds, now: datetime | None
) -> None:
    """`append_examples` for cases that already have their ids. The table is created if it is absent."""
    examples = with_timestamps(
        cases.rows.select("id", *example_columns(cases.rows)), now
    )
    change.ensure(DATASET, DATASET_SCHEMA)
    change.append(DATASET, examples, cases.last_id)


def store_examples(zone: Zone, cases: DataFrame, now: datetime | None) -> DataFrame:
    """Publish `append_examples` on its own, and return the whole dataset table."""
    with zone.change() as change:
        append_examples(change, cases, now)
    return change.read(DATASET)
