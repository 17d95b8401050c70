"""Tests that the Jaccard similarity join misses no similar pair and avoids all-pairs comparison in large groups."""

import random
from fractions import Fraction
from math import ceil

import numpy as np
import pytest

from recallkit.llm import queries, set_comparison
from recallkit.llm.arrays import lengths_to_bounds
from recallkit.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from recallkit.llm.partenum import find_shared_signatures, compute_signatures
from recallkit.session import shuffle_partitions, create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    mutate_text,
    generate_text,
)
from tests.support.results import assert_same_rows, rows

COLUMNS = ["doc_id", "n_shingles", "component_id"]


def make_near_duplicate_rows() -> list[tuple[int, str]]:
    """Build near-threshold clusters of varied text lengths, a chain of overlaps, and short boilerplate-heavy texts."""
    rng = random.Random(0)
    boilerplate = generate_text(0, 60)
    chain_words = generate_text(1, 400).split()
    sizes = [5, 7, 8, 9, 12, 16, 20, 21, 36, 37, 68, 70, 130, 260, 520]
    texts = [
        mutate_text(generate_text(size, size), seed, rng.randint(0, size // 30 + 1))
        for size in sizes
        for seed in range(14)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 320, 8)]
    texts += [
        f"{boilerplate} {generate_text(1000 + i, rng.randint(1, 25))}"
        for i in range(150)
    ]
    texts += [mutate_text(generate_text(2, 100), seed, seed % 7) for seed in range(250)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force(spark, corpus_dir, corpus):
    assert_same_rows(
        queries.near_copy_groups(spark, corpus_dir).select(COLUMNS),
        brute_force.similarity_groups(corpus),
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("width", "threshold", "block"),
    [
        (5, Fraction(3, 4), 1 << 20),
        (5, Fraction(3, 4), 2_000),
        (2, Fraction(2, 5), 900),
    ],
)
def test_groups_are_exact_near_the_threshold(
    spark, monkeypatch, width, threshold, block
):
    monkeypatch.setattr(set_comparison, "BLOCK_WEIGHT", block)
    groups_df = similarity_groups(
        documents(spark, make_near_duplicate_rows()), width, threshold
    )
    assert_same_rows(
        groups_df.select(COLUMNS),
        brute_force.similarity_groups(make_near_duplicate_rows(), width, threshold),
    )


def test_returns_each_similar_pair_of_distinct_sets_once(spark, monkeypatch):
    monkeypatch.setattr(set_comparison, "BLOCK_WEIGHT", 4_000)
    min_id_by_set = {
        brute_force.shingles(text): doc_id
        for doc_id, text in reversed(make_near_duplicate_rows())
    }
    ids = list(min_id_by_set.values())
    expected = [
        (*sorted([ids[a], ids[b]]), round(similarity, 12))
        for a, b, similarity in brute_force.links(list(min_id_by_set))
    ]
    assert any(similarity == 0.75 for *_, similarity in expected)
    assert_same_rows(
        similar_pairs(documents(spark, make_near_duplicate_rows())), expected
    )


def test_joins_large_near_duplicate_group_in_small_tiles_and_linear_space(
    spark, monkeypatch
):
    tile_sizes = []
    original_links = set_comparison._links

    def links_spy(tiles_df, *args):
        tile_sizes.extend(
            row["count"]
            for row in tiles_df.groupBy("group", "row", "column").count().collect()
        )
        return original_links(tiles_df, *args)

    monkeypatch.setattr(set_comparison, "_links", links_spy)
    monkeypatch.setattr(set_comparison, "BLOCK_WEIGHT", 20_000)
    texts = [
        mutate_text(generate_text(0, 150), i, 1) if i % 3 == 0 else generate_text(i, 40)
        for i in range(3_000)
    ]
    groups_df = similarity_groups(documents(spark, enumerate(texts))).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups_df, [(i, i if i % 3 else 0) for i in range(3_000)])
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 2_000


def test_distributes_group_of_many_small_sets_across_tasks(spark):
    sets_df = spark.range(3_000).selectExpr("id AS set_id", "10 AS size")
    members_df = sets_df.selectExpr(
        "set_id",
        "CASE WHEN set_id < 50 THEN 0 WHEN set_id < 300 THEN 1 ELSE 2 END AS signature",
    )
    blocks_df = (
        set_comparison.build_candidate_groups(members_df, sets_df)
        .select("group", "blocks")
        .distinct()
    )
    assert_same_rows(blocks_df, [(0, 1), (50, 3), (300, shuffle_partitions(spark))])


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    input_rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (3, other_text),
        (None, text),
        (8, None),
        (9, ""),
    ]
    expected = [(3, f"{text} more"), (3, other_text), (8, None), (9, "")]
    assert_same_rows(
        drop_near_duplicates(documents(spark, input_rows)),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected],
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 4), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_similarity_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 80), *rng.integers(80, 3_000, 60)] * 5:
        elements = rng.integers(-(2**63), 2**63, union_size)
        overlap = ceil(threshold * int(union_size))
        num_left_only = rng.integers(union_size - overlap + 1)
        pair = [elements[: num_left_only + overlap], elements[num_left_only:]]
        result = compute_signatures(
            np.concatenate(pair), lengths_to_bounds(list(map(len, pair))), threshold
        )
        assert set(result["signature"][result["row"] == 0]) & set(
            result["signature"][result["row"] == 1]
        )


def test_pruning_frequent_signatures_keeps_all_similar_pairs_and_ignores_boilerplate(
    spark,
):
    rng = random.Random(0)
    # A tiny domain makes every signature frequent. The boilerplate sets share exactly half of their elements.
    dense_sets = [
        frozenset(rng.sample(range(1, 23), rng.randint(1, 20))) for _ in range(700)
    ]
    boilerplate_sets = [
        frozenset([*range(100, 200), *range(1000 * i, 1000 * i + 100)])
        for i in range(1, 101)
    ]
    sets_df = create_local_dataframe(
        spark,
        enumerate(map(sorted, dense_sets + boilerplate_sets)),
        "set_id bigint, shingles array<bigint>",
    )
    signatures_by_set = [set() for _ in dense_sets + boilerplate_sets]
    for signature, set_id in rows(find_shared_signatures(sets_df, Fraction(3, 4))):
        signatures_by_set[set_id].add(signature)
    assert all(
        signatures_by_set[a] & signatures_by_set[b]
        for a, b, _ in brute_force.links(dense_sets)
    )
    assert not any(signatures_by_set[len(dense_sets) :])
