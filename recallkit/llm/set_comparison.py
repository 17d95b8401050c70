"""Verify similarity join candidates in bounded-size tiles, without materializing candidate pairs.

Near-duplicate texts share many signatures, so their buckets overlap. Those buckets are merged into one
*candidate group*, so that each set is shuffled about once instead of once per candidate pair.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    xxhash64,
)

from recallkit.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    bounds_to_row_indices,
    sort_with_indices,
)
from recallkit.operators.components import connected_components
from recallkit.operators.joins import skew_safe_lookup
from recallkit.session import shuffle_partitions
from recallkit.storage.scratch import materialize

# Approximate number of shingles per block. Each set adds a fixed base weight, which also caps the sets per block.
BLOCK_WEIGHT = 1 << 20
_BASE_SET_WEIGHT = 256
# Tile cost is quadratic in its set count, so groups are split into blocks of this many sets until every task has one.
BLOCK_SETS = 100


def build_candidate_groups(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return (group, set_id, weight, blocks) for (signature, set_id) rows, keeping each bucket within one group.

    Buckets with the same minimum set_id form a star, and each star is merged into the overlapping star with the
    lowest id. Merging only once prevents a long chain of buckets from collapsing into one huge group.
    """
    members = materialize(members)
    buckets = members.groupBy("signature").agg(
        F.min("set_id").alias("star"), count("*").alias("size")
    )
    stars = materialize(
        skew_safe_lookup(members, buckets.filter("size > 1"), "signature")
        .select("star", "set_id")
        .distinct()
    )
    min_stars = skew_safe_lookup(
        stars, stars.groupBy("set_id").agg(F.min("star").alias("home")), "set_id"
    )
    merged = skew_safe_lookup(
        stars, min_stars.groupBy("star").agg(F.min("home").alias("group")), "star"
    )
    weights = sets.select("set_id", (col("size") + _BASE_SET_WEIGHT).alias("weight"))
    candidate_groups = materialize(
        merged.select("group", "set_id").distinct().join(weights, "set_id")
    )
    min_blocks = least(
        ceil(count("*") / BLOCK_SETS), lit(shuffle_partitions(sets.sparkSession))
    )
    return skew_safe_lookup(
        candidate_groups,
        candidate_groups.groupBy("group").agg(
            greatest(_block_count(), min_blocks).alias("blocks")
        ),
        "group",
    )


def find_similarity_components(
    candidate_groups: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (set_id, component) for sets that match another set in their group from `build_candidate_groups`.

    The first pass compares sets within each block, which resolves most groups. Larger groups are hash-partitioned
    into blocks twice, which connects their dense core in linear time. Only the *outliers*, the sets not yet in
    the group's largest component, then need to be compared against all of its blocks.
    """
    hash_rounds = explode(sequence(lit(0), least("blocks", lit(2)) - 1))
    partitioned = candidate_groups.withColumn("row", hash_rounds).withColumn(
        "column", pmod(xxhash64("row", "set_id"), "blocks")
    )
    edges = _links(
        partitioned.withColumns({"label": col("set_id"), "asks": lit(True)}),
        sets,
        threshold,
    )
    components = materialize(connected_components(edges.select("a", "b"))).toDF(
        "set_id", "component"
    )
    multi_block_groups = candidate_groups.filter("blocks > 1")
    if multi_block_groups.isEmpty():
        return components

    label = coalesce("component", "set_id")
    labelled = materialize(
        multi_block_groups.join(components, "set_id", "left").withColumn("label", label)
    )
    largest_components = (
        labelled.groupBy("group", "label")
        .count()
        .groupBy("group")
        .agg(max_by("label", "count").alias("core"))
    )
    outliers = materialize(
        skew_safe_lookup(labelled, largest_components, "group").filter("label <> core")
    )
    if outliers.isEmpty():
        return components
    outlier_edges = _links(_build_comparison_tiles(outliers, labelled), sets, threshold)
    return connected_components(edges.union(outlier_edges).select("a", "b")).toDF(
        "set_id", "component"
    )


def find_similar_pairs(
    candidate_groups: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (a, b, similarity), with a < b, for every pair in a candidate group that meets the Jaccard threshold."""
    labelled = candidate_groups.withColumn("label", col("set_id"))
    return (
        _links(
            _build_comparison_tiles(labelled, labelled), sets, threshold, spanning=False
        )
        .filter("a < b")
        .distinct()
    )


def _block_count() -> Column:
    return ceil(F.sum("weight") / BLOCK_WEIGHT)


def _build_comparison_tiles(queries: DataFrame, members: DataFrame) -> DataFrame:
    """Build a grid of tiles for each group, with a row per block of query sets and a column per block of members."""
    grid_heights = materialize(
        queries.groupBy("group").agg(_block_count().alias("rows"))
    )

    def assign_tiles(df: DataFrame, is_query: bool, **axes: Column) -> DataFrame:
        with_heights = df.join(grid_heights, "group").withColumn("asks", lit(is_query))
        return with_heights.select(
            "group",
            "set_id",
            "label",
            "asks",
            *(axis.alias(name) for name, axis in axes.items())
        )

    def hash_to_block(count_col: str) -> Column:
        return pmod(xxhash64("set_id"), count_col)

    def replicate_to_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    query_tiles = assign_tiles(
        queries, True, row=hash_to_block("rows"), column=replicate_to_blocks("blocks")
    )
    return query_tiles.union(
        assign_tiles(
            members,
            False,
            row=replicate_to_blocks("rows"),
            column=hash_to_block("blocks"),
        )
    )


def _links(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction, spanning: bool = True
) -> DataFrame:
    """Materialize (a, b, similarity) edges from each query set (`asks` is true) to the matching sets in its tile.

    If `spanning` is true, each tile emits only a spanning forest over the labels that its edges connect.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids = tile["set_id"].to_numpy()
        labels = tile["label"].to_numpy().copy()
        index = _IntersectionCounter(tile["shingles"].combine_chunks())
        edges = [(ids[:0], ids[:0], np.empty(0))]
        for query_idx in np.flatnonzero(tile["asks"]):
            intersection = index.with_all(query_idx)
            union = index.sizes + index.sizes[query_idx] - intersection
            matches = np.flatnonzero(
                intersection * threshold.denominator >= union * threshold.numerator
            )
            matches = matches[labels[matches] != labels[query_idx]]
            if spanning and len(matches):
                matched_labels, first_indices = np.unique(
                    labels[matches], return_index=True
                )
                labels[np.isin(labels, matched_labels)], matches = (
                    labels[query_idx],
                    matches[first_indices],
                )
            edges.append(
                (
                    np.full(len(matches), ids[query_idx]),
                    ids[matches],
                    intersection[matches] / union[matches],
                )
            )
        return pa.table(
            list(map(np.concatenate, zip(*edges))), ["a", "b", "similarity"]
        )

    with_shingles = tiles.select(
        "group", "row", "column", "set_id", "label", "asks"
    ).join(sets, "set_id")
    by_tile = with_shingles.groupBy("group", "row", "column")
    return materialize(
        by_tile.applyInArrow(compare_tile, "a bigint, b bigint, similarity double")
    )


class _IntersectionCounter:
    """Computes the intersection size between one set and every set in a tile.

    Sets are indexed by their symmetric difference from the *core*: the shingles present in most of them. These
    differences are small for near duplicates, and the symmetric difference of two sets equals that of their
    differences from the core.
    """

    def __init__(self, sets: pa.Array):
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        set_indices = bounds_to_row_indices(lengths_to_bounds(self.sizes))
        shingle_ids = sets.flatten().dictionary_encode().indices.to_numpy()
        is_core = 2 * np.bincount(shingle_ids) > len(sets)
        core_ids = np.flatnonzero(is_core)
        in_core = is_core[shingle_ids]
        is_missing = np.ones((len(sets), len(core_ids)), bool)
        is_missing[
            set_indices[in_core], (np.cumsum(is_core) - 1)[shingle_ids[in_core]]
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_indices = np.concatenate([set_indices[~in_core], missing_rows])
        shingle_ids = np.concatenate([shingle_ids[~in_core], core_ids[missing_cols]])

        self._n_differences = np.bincount(set_indices, minlength=len(sets))
        self._differences = np.split(
            shingle_ids[sort_with_indices(set_indices)[1]],
            lengths_to_bounds(self._n_differences)[1:-1],
        )
        self._n_holders = np.bincount(shingle_ids)
        self._holders, self._first_holder = set_indices[
            sort_with_indices(shingle_ids)[1]
        ], lengths_to_bounds(self._n_holders)

    def with_all(self, row: int) -> np.ndarray:
        query_diff = self._differences[row]
        postings = self._holders[
            concat_ranges(self._first_holder[query_diff], self._n_holders[query_diff])
        ]
        distance = (
            len(query_diff)
            + self._n_differences
            - 2 * np.bincount(postings, minlength=len(self.sizes))
        )
        return (self.sizes[row] + self.sizes - distance) // 2
