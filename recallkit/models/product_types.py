"""Impute missing product types from the words in product names."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract_all

from recallkit.functions.collation import collation_key
from recallkit.models.decision_list import apply_rules, fit_rules
from recallkit.models.splits import TEST_FROM, TRAIN, time_split
from recallkit.operators.notices import RAW_NOTICE_KEY
from recallkit.storage.scratch import materialize


def impute_types(product: DataFrame, test_from: date = TEST_FROM) -> DataFrame:
    """Return a `split` and `predicted_type` for each row with a product name, fitting on the train split only."""
    split = time_split(col("prdct_type_nm"), test_from).alias("split")
    words = regexp_extract_all(collation_key("prdct_nm"), lit(r"\p{L}+"), 0).alias(
        "clues"
    )
    named_products = product.filter(col("prdct_nm").isNotNull()).select(
        *RAW_NOTICE_KEY, "prdct_nm", "prdct_type_nm", split, words
    )
    rules = materialize(
        fit_rules(named_products.filter(col("split") == TRAIN), "prdct_type_nm")
    )
    return apply_rules(named_products, rules, "predicted_type")
