"""Entry points that fit and apply each model on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from recallkit.models.forecast import forecast_year
from recallkit.models.grades import predict_grades
from recallkit.models.product_types import impute_types
from recallkit.models.sentences import (
    fit_sentence_model,
    is_held_out,
    predict_sentences,
)
from recallkit.models.topics import propose_topics
from recallkit.plans.dataset import (
    EXAMPLE_COLUMNS,
    build_distinct_cases,
    example_columns,
)
from recallkit.sources.tables import create_scratch_zone, read_recalls, read_table
from recallkit.storage.scratch import materialize


def recall_sentence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the recall sentence model on the training examples and predict sentences for the held-out products."""
    zone = create_scratch_zone(spark)
    cases = build_distinct_cases(read_recalls(spark, data_dir))
    examples = materialize(
        cases.select(*example_columns(cases)).withColumn("held_out", is_held_out())
    )
    fit_sentence_model(zone, examples.filter("NOT held_out"))
    return predict_sentences(zone, examples.filter("held_out").select(*EXAMPLE_COLUMNS))


def risk_grade_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a grade for every notice, including those without a recall code."""
    tables = read_recalls(spark, data_dir)
    return predict_grades(tables.product, tables.inspection)


def product_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for every named product, including those that the analysis drops for a missing type."""
    return impute_types(read_table(spark, data_dir, "recall_product"))


def recall_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a year of monthly recalls per grade, alongside the actual counts."""
    return forecast_year(read_table(spark, data_dir, "recall_product"))


def uncovered_item_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the test items that no keyword rule covers into hazard topics."""
    tables = read_recalls(spark, data_dir)
    return propose_topics(tables.inspection, tables.product)
