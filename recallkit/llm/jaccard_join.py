"""Exact Jaccard similarity join of documents on their word shingle sets.

1. Prefilter: a shingle found in only one document is *exclusive* (counted in the `private` column). Sets with too
   many exclusive shingles cannot match and are pruned, which removes most of a corpus. Identical sets are
   deduplicated.
2. Generate candidates: bucket the remaining sets by signature, so similar sets share a bucket; see `partenum`.
3. Verify: compare the sets that share a bucket in full; see `set_comparison`.

Nothing is sampled or capped. Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from recallkit.llm.documents import (
    filter_by_keys,
    map_texts,
    deduplicate_by,
    row_key,
    text_bytes,
)
from recallkit.llm.intermediates import keeps_only_its_result
from recallkit.llm.partenum import find_shared_signatures
from recallkit.llm.set_comparison import (
    find_similar_pairs,
    find_similarity_components,
    build_candidate_groups,
)
from recallkit.llm.words import compute_shingle_sets
from recallkit.storage.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = Fraction(3, 4)

# The first exclusive-shingle count covers this multiple of the hash space fraction needed to prune a set.
_PREFILTER_MARGIN = Fraction(4, 3)


@keeps_only_its_result
def similarity_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """Cluster near-duplicates and return (key, doc_id, n_shingles, copy_of, component_id, kept) for every row.

    A text's shingle set holds its distinct n-grams of `width` words, with A-Z lowercased; a shorter text has one
    shingle. Two rows match if the Jaccard similarity of their sets is at least `threshold`. `component_id` is the
    smallest doc_id in the connected component, `copy_of` is the smallest with an identical set, and `kept` marks
    the component's representative row.

    Null or blank texts have no shingles and never match. Rows with null or duplicate ids are processed normally;
    a null id represents a component only if it has no other id. Duplicate rows get the same result.
    """
    rows, distinct_sets, sets = _prefilter_shingle_sets(docs, width, threshold)
    components = find_similarity_components(
        _find_candidate_groups(sets, threshold), sets, threshold
    )
    members = distinct_sets.select("digest", "set_id", "first").join(
        components, "set_id", "left"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "set_id"))
    )
    labels = materialize(
        members.groupBy("component").agg(_min_key_nulls_last("first").alias("name"))
    )
    labelled = rows.join(
        materialize(members.join(labels, "component")), "digest", "left"
    )
    min_key = coalesce("first", "key")
    label = coalesce("name", "key")
    cols = [
        min_key.doc_id.alias("copy_of"),
        label.doc_id.alias("component_id"),
        (label == col("key")).alias("kept"),
    ]
    return labelled.select("key", "key.doc_id", col("size").alias("n_shingles"), *cols)


@keeps_only_its_result
def similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """Return (doc_id, other_id, similarity) once per matching pair of distinct sets, identified by their `copy_of`.

    A group of n near-duplicates produces about n^2 / 2 pairs. Use `similarity_groups` if only the groups are needed.
    """
    _, distinct_sets, sets = _prefilter_shingle_sets(docs, width, threshold)
    set_pairs = find_similar_pairs(
        _find_candidate_groups(sets, threshold), sets, threshold
    )
    ids = distinct_sets.select("set_id", "first.doc_id")
    doc_pairs = set_pairs.join(ids.toDF("a", "one"), "a").join(
        ids.toDF("b", "other"), "b"
    )
    sorted_ids = array_sort(array("one", "other"))
    return doc_pairs.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "similarity"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest doc_id in each of the `similarity_groups`, with all its columns."""
    return filter_by_keys(
        docs, similarity_groups(docs, width, threshold).filter("kept").select("key")
    )


def _prefilter_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute shingle sets and prune those that cannot reach the threshold.

    Return each row's set size and digest, the distinct sets that may have an exact or near duplicate, and the
    subset of those that may match a different set.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.select(row_key().alias("key"), text_bytes().alias("text")).withColumn(
        "doc_id", col("key.doc_id")
    )
    # The counts have one row per document, so avoid broadcasting them even if their Parquet files are small.
    with_counts = texts.join(
        _exclusive_shingle_lower_bounds(texts, width, threshold).hint("merge"),
        "doc_id",
        "left",
    )
    max_overlap = col("size") - zeroifnull("private")
    may_match = (max_overlap > 0) & (
        max_overlap * threshold.denominator >= col("size") * threshold.numerator
    )

    def compute_set_columns(batch: pa.Array) -> list:
        shingles, bounds = compute_shingle_sets(batch, width)
        digests = list(map(xxh3_128_digest, np.split(shingles, bounds[1:-1])))
        return [
            np.diff(bounds),
            digests,
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), shingles),
        ]

    shingled = map_texts(
        with_counts,
        compute_set_columns,
        "size bigint, digest binary, shingles array<bigint>",
    )
    rows = materialize(
        shingled.select(
            "key", "size", "digest", when(may_match, col("shingles")).alias("shingles")
        )
    )

    candidates = rows.filter("shingles IS NOT NULL")
    min_keys = candidates.groupBy("digest").agg(
        _min_key_nulls_last("key").alias("first")
    )
    distinct_sets = deduplicate_by(candidates.drop("key"), "digest").join(
        min_keys, "digest"
    )
    distinct_sets = materialize(
        distinct_sets.withColumn("set_id", monotonically_increasing_id())
    )
    # Few enough sets remain to count all their shingles, and duplicates no longer make a shingle look shared.
    filtered = distinct_sets.join(
        _count_exclusive_shingles(distinct_sets, "set_id"), "set_id", "left"
    ).filter(may_match)
    sets = materialize(filtered.select("set_id", "size", "shingles"))
    return rows.drop("shingles"), distinct_sets, sets


def _exclusive_shingle_lower_bounds(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Materialize (doc_id, private), a lower bound on each document's exclusive shingle count.

    Only part of the hash space is counted. Ids that appear in more than one row are excluded.
    """
    max_hash = int(min(_PREFILTER_MARGIN * (1 - threshold), 1) * (2**64 - 1))

    def select_shingles(batch: pa.Array) -> list[pa.Array]:
        shingles, bounds = compute_shingle_sets(batch, width)
        indices = np.flatnonzero(shingles.view(np.uint64) <= max_hash)
        return [
            pa.ListArray.from_arrays(
                pa.array(np.searchsorted(indices, bounds), pa.int32()),
                shingles[indices],
            )
        ]

    counts = _count_exclusive_shingles(
        map_texts(texts.drop("key"), select_shingles, "shingles array<bigint>"),
        "doc_id",
    )
    return materialize(
        counts.join(
            texts.groupBy("doc_id").count().filter("count > 1"), "doc_id", "left_anti"
        )
    )


def _count_exclusive_shingles(sets: DataFrame, id_col: str) -> DataFrame:
    exploded = sets.select(id_col, explode("shingles").alias("shingle"))
    frequencies = exploded.groupBy("shingle").agg(
        count("*").alias("holders"), F.min(id_col).alias(id_col)
    )
    return (
        frequencies.filter("holders = 1")
        .groupBy(id_col)
        .agg(count("*").alias("private"))
    )


def _min_key_nulls_last(key_col: str) -> Column:
    return min_by(key_col, struct(col(key_col).doc_id.isNull(), key_col))


@keeps_only_its_result
def _find_candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    return build_candidate_groups(find_shared_signatures(sets, threshold), sets)
