"""Decision list classifier: each feature predicts its most frequent label, and the highest-confidence rule is used.

The model is a table with one row per feature. It is fitted with two aggregations and applied with a join, so neither
the features nor the labels have to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_union, col, explode, lit, min_by, struct

from recallkit.operators.joins import skew_safe_lookup

# Pseudocount of negative examples per feature, so that a feature seen once does not outrank a well-supported one.
_CONFIDENCE_SMOOTHING = 3
# Added to every input, so that an input with no known features falls back to the most frequent label.
_WILDCARD_FEATURE = "*"


def fit_rules(
    examples: DataFrame, label_col: str, weight: Column | int = 1
) -> DataFrame:
    """Fit (clue, label, confidence) rules from examples whose `clues` column is an array of string features."""
    pairs = examples.select(
        _explode_features(), col(label_col).alias("label"), lit(weight).alias("weight")
    )
    pair_counts = pairs.groupBy("clue", "label").agg(F.sum("weight").alias("seen"))
    return pair_counts.groupBy("clue").agg(
        min_by("label", struct(-col("seen"), "label")).alias("label"),
        (F.max("seen") / (F.sum("seen") + _CONFIDENCE_SMOOTHING)).alias("confidence"),
    )


def apply_rules(df: DataFrame, rules: DataFrame, prediction_col: str) -> DataFrame:
    """Replace the `clues` column with `prediction_col`, computing one prediction per distinct feature array."""
    matched_rules = (
        df.select("clues")
        .distinct()
        .select("clues", _explode_features())
        .join(rules, "clue")
    )
    predictions = matched_rules.groupBy("clues").agg(
        min_by("label", struct(-col("confidence"), "label")).alias(prediction_col)
    )
    return skew_safe_lookup(df, predictions, "clues", "left").drop("clues")


def _explode_features() -> Column:
    return explode(array_union("clues", array(lit(_WILDCARD_FEATURE)))).alias("clue")
