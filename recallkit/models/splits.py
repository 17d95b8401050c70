"""Time-based train/test split, so that a model is evaluated only on notices later than its training data."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
TEST_FROM = date(2025, 1, 1)


def time_split(label: Column, test_from: date) -> Column:
    """Return `unlabelled` if the label is null, `train` if notified before `test_from`, and `test` otherwise."""
    is_before_cutoff = col("ntfctn_dt").cast("date") < test_from
    return (
        when(label.isNull(), UNLABELLED).when(is_before_cutoff, TRAIN).otherwise(TEST)
    )
