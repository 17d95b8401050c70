"""Cluster the test items that no keyword rule covers into topics, as proposals for new rules.

Items that differ only in a parenthesized detail, such as the name of a pesticide, share a keyword. Keywords are
clustered by co-occurring features: the product types and grades of their notices, and the units of their limits.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    map_from_entries,
    pmod,
    replace,
    sequence,
    sqrt,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    zeroifnull,
)

from recallkit.functions.collation import collation_key
from recallkit.functions.grading import grade_level, grade_name
from recallkit.functions.missing import null_if_missing
from recallkit.functions.parsing import extract_unit
from recallkit.functions.sentences import OTHER, fill_template, hazard_category
from recallkit.functions.text import text_before, trimmed_or_null
from recallkit.operators.joins import skew_safe_lookup
from recallkit.operators.notices import (
    NOTICE_KEY,
    filter_valid_notice_keys,
    with_document_key,
)
from recallkit.operators.rows import first_per_key
from recallkit.storage.scratch import materialize

# Template for a topic's proposed sentence: {} is the topic name, and {item} remains a placeholder for the test item.
PROPOSED_SENTENCE = "{} 관련({item}) 기준 부적합으로 인한 회수"

_FEATURE_COLUMNS = ("product_type", "risk_grade", "unit")
_DIMENSIONS = 512


def propose_topics(
    inspection: DataFrame, product: DataFrame, topics: int = 10, seed: int = 1
) -> DataFrame:
    """Return one row per uncovered test item, with its keyword, failed test count, topic and proposed sentence.

    Each topic is named after its keyword with the most failed tests.
    """
    test_counts = materialize(_count_uncovered_tests(inspection, product))
    items = test_counts.groupBy("stem", "keyword", "test_item").agg(
        F.sum("failed_tests").alias("failed_tests")
    )
    stem_clusters = _cluster_stems(
        materialize(_build_stem_vectors(test_counts)), topics, seed
    )
    keyword_counts = (
        items.groupBy("stem", "keyword")
        .agg(F.sum("failed_tests").alias("uses"))
        .join(stem_clusters, "stem")
    )
    top_keywords = first_per_key(
        keyword_counts, ["cluster"], [-col("weight"), -col("uses")]
    )
    topic_names = broadcast(
        top_keywords.select("cluster", col("keyword").alias("topic"))
    )
    sentence = fill_template(PROPOSED_SENTENCE, col("topic")).alias("proposed_sentence")
    item_topics = items.join(stem_clusters.join(topic_names, "cluster"), "stem")
    return item_topics.select("topic", "keyword", "test_item", "failed_tests", sentence)


def _count_uncovered_tests(inspection: DataFrame, product: DataFrame) -> DataFrame:
    """Count uncovered tests by item and feature columns, excluding placeholder items that contain no letters."""
    item = null_if_missing(trim("icpt_insp_artcl_cn"))
    uncovered = with_document_key(
        inspection.filter((hazard_category(item) == OTHER) & item.rlike(r"\p{L}"))
    )
    notices = (
        filter_valid_notice_keys(product)
        .groupBy(*NOTICE_KEY)
        .agg(
            F.min(trim("prdct_type_nm")).alias("product_type"),
            grade_name(F.min(grade_level(col("rtrvl_rsn_cd")))).alias("risk_grade"),
        )
    )
    unit = lower(extract_unit(replace("icpt_insp_spcfct_cn", lit(" "))))
    return (
        skew_safe_lookup(uncovered, notices, NOTICE_KEY, "left")
        .groupBy(
            item.alias("test_item"), "product_type", "risk_grade", unit.alias("unit")
        )
        .agg(count("*").alias("failed_tests"))
        .withColumn(
            "keyword",
            coalesce(trimmed_or_null(text_before(col("test_item"), "(")), "test_item"),
        )
        .withColumn("stem", collation_key("keyword"))
    )


def _build_stem_vectors(test_counts: DataFrame) -> DataFrame:
    """Build one vector per stem from square roots of frequencies, so Euclidean distance acts as Hellinger distance."""
    hashed_features = test_counts.select(
        "stem",
        "failed_tests",
        explode(array(*map(_feature_index, _FEATURE_COLUMNS))).alias("slot"),
    )
    entry = when(col("slot").isNotNull(), struct("slot", "seen"))
    feature_counts = (
        hashed_features.groupBy("stem", "slot")
        .agg(F.sum("failed_tests").alias("seen"))
        .groupBy("stem")
        .agg(
            map_from_entries(collect_list(entry)).alias("seen"),
            (F.sum("seen") / len(_FEATURE_COLUMNS)).alias("weight"),
        )
    )
    sqrt_frequencies = transform(
        sequence(lit(0), lit(_DIMENSIONS - 1)),
        lambda index: sqrt(zeroifnull(try_element_at("seen", index)) / col("weight")),
    )
    return feature_counts.select(
        "stem", "weight", array_to_vector(sqrt_frequencies).alias("features")
    )


def _feature_index(trait: str) -> Column:
    return when(col(trait).isNotNull(), pmod(F.hash(lit(trait), trait), _DIMENSIONS))


def _cluster_stems(stem_vectors: DataFrame, topics: int, seed: int) -> DataFrame:
    """Cluster the stem vectors with weighted k-means and return (stem, weight, cluster) rows."""
    num_clusters = min(topics, stem_vectors.count())
    if num_clusters < 2:
        # KMeans requires at least two clusters.
        return stem_vectors.select("stem", "weight", lit(0).alias("cluster"))
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=10,
        weightCol="weight",
        predictionCol="cluster",
    ).fit(stem_vectors)
    return model.transform(stem_vectors).select("stem", "weight", "cluster")
