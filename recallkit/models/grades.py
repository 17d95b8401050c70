"""Predict a notice's grade from its product, action and failed tests, to suggest one where the code is missing."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    lit,
    pmod,
    struct,
    trim,
    when,
)

from recallkit.functions.grading import GRADES, NORMAL, grade_level, grade_name
from recallkit.models.splits import TEST_FROM, TRAIN, time_split
from recallkit.operators.joins import skew_safe_lookup
from recallkit.operators.notices import (
    NOTICE_KEY,
    RAW_NOTICE_KEY,
    filter_valid_notice_keys,
    with_document_key,
)
from recallkit.storage.scratch import materialize

# Size of the hashed feature space, which bounds both the model size and the number of terms per notice.
_NUM_FEATURES = 1 << 14


def predict_grades(
    product: DataFrame, inspection: DataFrame, test_from: date = TEST_FROM
) -> DataFrame:
    """Return each product row's `split`, its grade if it has a code, and a naive Bayes `predicted_grade`.

    Rows with the same notice, type and action share a `profile`. They are aggregated into one weighted training
    example and scored once, so the tests of a large notice are not duplicated for each of its product rows.
    """
    code = col("rtrvl_rsn_cd")
    product_terms = array(
        _hash_term("prdct_type_nm"), _hash_term("rtrvl_rsn_nm")
    ).alias("own_terms")
    product_rows = with_document_key(product).select(
        *RAW_NOTICE_KEY,
        time_split(code, test_from).alias("split"),
        when(code.isNotNull(), grade_level(code)).alias("level"),
        struct(*NOTICE_KEY, product_terms).alias("profile"),
    )
    label = when(col("split") == TRAIN, col("level")).alias("label")
    examples = materialize(
        _with_terms(product_rows.groupBy("profile", label).count(), inspection)
    )
    return skew_safe_lookup(product_rows, _predict_levels(examples), "profile").select(
        *RAW_NOTICE_KEY,
        "split",
        grade_name(col("level")).alias("risk_grade"),
        grade_name(col("predicted")).alias("predicted_grade"),
    )


def _hash_term(column: str) -> Column:
    return pmod(F.hash(lit(column), trim(column)), _NUM_FEATURES)


def _with_terms(profiles: DataFrame, inspection: DataFrame) -> DataFrame:
    test_terms = (
        filter_valid_notice_keys(inspection)
        .groupBy(*NOTICE_KEY)
        .agg(collect_set(_hash_term("icpt_insp_artcl_cn")).alias("tests"))
    )
    terms = concat("own_terms", coalesce("tests", array())).alias("terms")
    return (
        profiles.select("*", "profile.*")
        .join(test_terms, NOTICE_KEY, "left")
        .select(*profiles.columns, terms)
    )


def _predict_levels(examples: DataFrame) -> DataFrame:
    """Train on the labelled examples and return one (profile, predicted) row per profile."""
    levels = sorted(
        row.label for row in examples.select("label").dropna().distinct().collect()
    )
    if not levels:
        return examples.select("profile", lit(GRADES.index(NORMAL)).alias("predicted"))
    vectors = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    ).transform(examples)
    model = NaiveBayes(weightCol="count").fit(vectors.filter(col("label").isNotNull()))
    # The prediction is a zero-based index into the sorted training labels.
    level = get(lit(levels), col("prediction").cast("int"))
    return (
        model.transform(vectors).select("profile", level.alias("predicted")).distinct()
    )
