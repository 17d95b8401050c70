"""Predict the recall sentence from an example's JSON input, which does not name the failed test."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    from_json,
    json_tuple,
    length,
    lit,
    log2,
    lower,
    regexp_replace,
)

from recallkit.functions.parsing import extract_leading_number
from recallkit.functions.sentences import FALLBACK_SENTENCE
from recallkit.functions.text import quoted
from recallkit.models.decision_list import apply_rules, fit_rules
from recallkit.plans.dataset import INPUT_FIELDS
from recallkit.storage.zone import Zone

SENTENCE_RULES_TABLE = "sentence_rules"

_INPUT_KEYS = {column: key for key, column in INPUT_FIELDS.items()}
_FEATURE_COLUMNS = ("wording", "magnitude", "product_type", "risk_grade")
# Feature crosses for the decision list, from most to least specific.
_FEATURE_CROSSES = (
    _FEATURE_COLUMNS,
    ("wording", "magnitude", "product_type"),
    ("wording", "magnitude"),
    ("wording", "product_type"),
    ("wording",),
    ("product_type", "risk_grade"),
)


def input_field(column: str) -> Column:
    """Extract the value of an analysis column from the `input_data` JSON."""
    key = _INPUT_KEYS[column]
    return from_json("input_data", f"{quoted(key)} string")[key]


def is_held_out() -> Column:
    """Flag about 20% of the examples as held out, splitting by product name so that no product leaks across splits."""
    return length(input_field("product_name")) % 5 == 0


def fit_sentence_model(zone: Zone, examples: DataFrame) -> None:
    """Fit the model on (input_data, output_text) rows and save it to the zone."""
    example_counts = (
        _with_features(examples).groupBy(*_FEATURE_COLUMNS, "output_text").count()
    )
    zone.replace(
        SENTENCE_RULES_TABLE,
        fit_rules(
            example_counts.withColumn("clues", _build_feature_crosses()),
            "output_text",
            col("count"),
        ),
    )


def predict_sentences(zone: Zone, examples: DataFrame) -> DataFrame:
    """Add `predicted_text` to rows with an `input_data` column, using the model saved in the zone."""
    featurized = _with_features(examples).select(
        *examples.columns, _build_feature_crosses().alias("clues")
    )
    predictions = apply_rules(
        featurized, zone.read(SENTENCE_RULES_TABLE), "predicted_text"
    )
    return predictions.fillna({"predicted_text": FALLBACK_SENTENCE})


def _with_features(df: DataFrame) -> DataFrame:
    """Add features. A result's wording, unit, precision and magnitude predict the test, especially within a product type."""
    fields = ["test_result", "product_type", "risk_grade"]
    normalized_result = lower(regexp_replace("test_result", r"(?U)\s", ""))
    return df.select(
        "*", json_tuple("input_data", *map(_INPUT_KEYS.get, fields)).alias(*fields)
    ).withColumns(
        {
            "wording": regexp_replace(
                regexp_replace(normalized_result, r"(?<![.\d])\d[\d,]*", "0"),
                r"\d",
                "0",
            ),
            "magnitude": F.round(
                2 * log2(extract_leading_number(normalized_result))
            ).try_cast("int"),
        }
    )


def _build_feature_crosses() -> Column:
    return array(
        *(
            concat_ws("|", lit(index), *columns)
            for index, columns in enumerate(_FEATURE_CROSSES)
        )
    )
