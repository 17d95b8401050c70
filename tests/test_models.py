"""Tests that evaluate the models on held-out data and check that they return predictions for any input."""

import json
from collections import Counter
from datetime import datetime
from math import isfinite
from statistics import mean

import pytest
from pyspark.sql import functions as F

from recallkit.functions.collation import literal_collation_key
from recallkit.functions.grading import GRADES
from recallkit.functions.sentences import FALLBACK_SENTENCE, HAZARD_KEYWORDS
from recallkit.models import queries
from recallkit.models.forecast import forecast_year
from recallkit.models.grades import predict_grades
from recallkit.models.product_types import impute_types
from recallkit.models.topics import _count_uncovered_tests, propose_topics
from recallkit.sources.tables import read_table
from tests.support.folders import (
    inspection,
    product,
    create_recall_tables,
    write_data_folder,
)
from tests.support.results import assert_same_rows, rows, run_duckdb_query

EARLIER = datetime(2024, 6, 1)
LATER = datetime(2025, 6, 1)


def test_sentence_model_generalizes_to_unseen_products(spark, sample_dir):
    predictions = rows(queries.recall_sentence_model(spark, sample_dir))
    assert (
        mean(sentence == prediction for _, sentence, prediction in predictions) >= 0.6
    )
    assert len(
        {(input_data, prediction) for input_data, _, prediction in predictions}
    ) == len({row[0] for row in predictions})


def test_holdout_split_uses_product_name_length(spark, awkward_dir):
    examples = rows(run_duckdb_query("training_examples", awkward_dir))
    held_out = [
        example
        for example in examples
        if len(json.loads(example[0])["제품명"]) % 5 == 0
    ]
    assert_same_rows(
        queries.recall_sentence_model(spark, awkward_dir).drop("predicted_text"),
        held_out,
    )


def test_sentence_model_returns_fallback_without_training_data(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        recall_product=[product(prdct_nm="a🍀" * 5000)],
        recall_inspection=[inspection()],
    )
    assert rows(
        queries.recall_sentence_model(spark, data_dir).select("predicted_text")
    ) == [(FALLBACK_SENTENCE,)]


def test_grade_model_beats_majority_class_baseline(spark, sample_dir):
    predictions = queries.risk_grade_model(spark, sample_dir).collect()
    [(majority_grade, _)] = Counter(
        row.risk_grade for row in predictions if row.split == "train"
    ).most_common(1)
    test_rows = [row for row in predictions if row.split == "test"]
    baseline = mean(row.risk_grade == majority_grade for row in test_rows)
    assert (
        mean(row.risk_grade == row.predicted_grade for row in test_rows)
        >= baseline + 0.2
    )


def test_type_imputation_meets_accuracy_threshold_on_test_split(spark, sample_dir):
    test_rows = (
        queries.product_type_imputation(spark, sample_dir)
        .filter("split = 'test'")
        .collect()
    )
    assert (
        mean(
            literal_collation_key(row.prdct_type_nm)
            == literal_collation_key(row.predicted_type)
            for row in test_rows
        )
        >= 0.75
    )


def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, sample_dir):
    months = queries.recall_volume_forecast(spark, sample_dir).collect()
    absolute_error = sum(
        abs(month.forecast_rows - month.actual_rows) for month in months
    )
    assert absolute_error <= sum(
        abs(month.year_ago_rows - month.actual_rows) for month in months
    )


def test_models_return_valid_predictions_for_every_row(spark, data_dir):
    products = run_duckdb_query("graded_products", data_dir).to_pylist()
    grade_predictions = queries.risk_grade_model(spark, data_dir).collect()
    expected_labels = [
        (row["doc_no"], None if row["rtrvl_rsn_cd"] is None else row["risk_grade"])
        for row in products
    ]
    assert_same_rows(
        [(row.doc_no, row.risk_grade) for row in grade_predictions], expected_labels
    )
    assert {row.predicted_grade for row in grade_predictions} <= set(GRADES)
    type_predictions = queries.product_type_imputation(spark, data_dir).collect()
    assert len(type_predictions) == sum(row["prdct_nm"] is not None for row in products)
    assert {row.predicted_type for row in type_predictions} <= {
        row.prdct_type_nm for row in type_predictions if row.split == "train"
    }
    assert all(
        row.predicted_text is not None
        for row in queries.recall_sentence_model(spark, data_dir).collect()
    )
    forecasts = [
        month.forecast_rows
        for month in queries.recall_volume_forecast(spark, data_dir).collect()
    ]
    assert len(forecasts) == 48 and all(
        isfinite(value) and value >= 0 for value in forecasts
    )
    items = [
        row.test_item
        for row in queries.uncovered_item_topics(spark, data_dir).collect()
    ]
    assert len(items) == len(set(items))
    assert not any(
        keyword in item
        for item in items
        for keywords in HAZARD_KEYWORDS.values()
        for keyword in keywords
    )


@pytest.mark.parametrize(
    ("codes", "expected"), [([], "정상"), (["3"], "관심"), (["2", "4", "4"], "정상")]
)
def test_grade_model_fits_only_on_train_split_even_with_missing_classes(
    spark, codes, expected
):
    train_rows = [product(rtrvl_rsn_cd=code, ntfctn_dt=EARLIER) for code in codes]
    tables = create_recall_tables(
        spark, train_rows + [product(rtrvl_rsn_cd="1", ntfctn_dt=LATER)] * 9
    )
    assert {
        row.predicted_grade
        for row in predict_grades(tables.product, tables.inspection).collect()
    } == {expected}


def test_type_imputation_fits_only_on_train_split(spark):
    test_rows = [product(prdct_nm="인형", prdct_type_nm="완구", ntfctn_dt=LATER)] * 9
    assert {
        row.predicted_type
        for row in impute_types(
            create_recall_tables(spark, test_rows).product
        ).collect()
    } == {None}
    imputed_df = impute_types(
        create_recall_tables(spark, [*test_rows, product(ntfctn_dt=EARLIER)]).product
    )
    assert {row.predicted_type for row in imputed_df.collect()} == {"식품"}


def test_forecast_separates_seasonality_from_trend(spark):
    monthly_counts = {month: 3 if month > 6 else 1 for month in range(1, 13)}
    timestamps = [
        datetime(year, month, 1)
        for year in (2023, 2024)
        for month, n in monthly_counts.items()
        for _ in range(n)
    ]
    forecast_df = forecast_year(
        create_recall_tables(
            spark, [product(ntfctn_dt=ts) for ts in timestamps]
        ).product
    )
    normal_grade_df = forecast_df.filter("risk_grade = '정상'").select(
        F.month("month_start"), "forecast_rows"
    )
    assert dict(rows(normal_grade_df)) == pytest.approx(monthly_counts)


def test_forecast_uses_full_history_and_is_robust_to_outlier_date(spark):
    def compute_forecast_total(*extra_dates: datetime) -> float:
        baseline_dates = [
            datetime(year, month, 1)
            for year in range(2019, 2025)
            for month in range(1, 13)
        ] * 10
        notices_df = create_recall_tables(
            spark, [product(ntfctn_dt=ts) for ts in [*baseline_dates, *extra_dates]]
        ).product
        return forecast_year(notices_df).agg(F.sum("forecast_rows")).first()[0]

    assert compute_forecast_total() == pytest.approx(120) and compute_forecast_total(
        datetime(1900, 1, 1)
    ) == pytest.approx(120, rel=0.001)
    assert (
        compute_forecast_total(
            *[
                datetime(year, month, 1)
                for year in range(2013, 2019)
                for month in range(1, 13)
            ]
            * 4
        )
        > 125
    )
    assert (
        compute_forecast_total(
            *[datetime(2018, month, 1) for month in range(2, 13)] * 20
        )
        < 115
    )


def test_notice_with_multiple_codes_counts_under_most_severe_grade(spark):
    tables = create_recall_tables(
        spark,
        [product(rtrvl_rsn_cd="1"), product(rtrvl_rsn_cd="02")],
        [inspection(item="내전압")],
    )
    assert rows(
        _count_uncovered_tests(tables.inspection, tables.product).select("risk_grade")
    ) == [("위험",)]


def test_forecast_has_no_data_leakage_from_target_year(spark, sample_dir):
    notices_df = read_table(spark, sample_dir, "recall_product")
    prior_years_df = notices_df.filter(F.year("ntfctn_dt") < 2025)
    assert_same_rows(
        forecast_year(notices_df).drop("actual_rows"),
        forecast_year(prior_years_df).drop("actual_rows"),
    )


def test_items_with_similar_context_share_a_topic(spark):
    electrical_inspections = [
        inspection("E", item=item, spec="4 V 이하")
        for item in ["누설전류", "누설전류 ", "내전압"]
    ]
    residue_items = ["잔류농약(가)", "잔류농약(나)", "비소"]
    food_inspections = [
        inspection("F", item=item, spec="1 ppm 이하")
        for item in [*residue_items, "납", "-"]
    ]
    tables = create_recall_tables(
        spark,
        [product("E", prdct_type_nm="전기"), product("F")],
        electrical_inspections + food_inspections,
    )
    topic_rows = propose_topics(tables.inspection, tables.product, topics=2).collect()
    assert {row.test_item: row.topic for row in topic_rows} == (
        dict.fromkeys(["누설전류", "내전압"], "누설전류")
        | dict.fromkeys(residue_items, "잔류농약")
    )
