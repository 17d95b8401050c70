"""Tests comparing generic operators with brute force. Low thresholds force small inputs onto the distributed code paths."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, spark_partition_id

from recallkit.operators import distances
from recallkit.operators.components import connected_components
from recallkit.operators.distances import nearest_sources
from recallkit.operators.itemsets import find_frequent_itemsets
from recallkit.operators.joins import left_join_all
from recallkit.operators.rows import distinct_collated, first_per_key
from recallkit.session import create_local_dataframe
from tests.support.graphs import (
    find_connected_components,
    find_nearest_sources,
    build_adjacency_list,
)
from tests.support.results import assert_same_rows, rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def keyed(spark, value_column: str, rows_per_key: dict, duplicate_rows: bool = False):
    data = [
        (key, 0 if duplicate_rows else n)
        for key, row_count in rows_per_key.items()
        for n in range(row_count)
    ]
    return create_local_dataframe(spark, data, f"key string, {value_column} int")


@pytest.mark.parametrize("copies", [False, True])
@pytest.mark.parametrize("rows_per_cell", [1, 40, 100_000])
def test_salted_joins_match_plain_left_joins(spark, rows_per_cell, copies):
    parent_df = keyed(
        spark,
        "p",
        {"all": 9, "first": 1, "second": 2, "parent": 90, "neither": 1, None: 30},
        copies,
    )
    first_child_df = keyed(
        spark,
        "a",
        {"all": 11, "first": 300, "parent": 1, "orphan": 99, None: 50},
        copies,
    )
    second_child_df = keyed(
        spark,
        "b",
        {"all": 7, "second": 200, "parent": 2, "orphan": 99, None: 5},
        copies,
    )
    expected_df = parent_df.join(first_child_df, "key", "left").join(
        second_child_df, "key", "left"
    )
    run_join = partial(
        left_join_all,
        parent_df,
        [first_child_df, second_child_df],
        ["key"],
        rows_per_cell=rows_per_cell,
    )
    assert_same_rows(run_join(), expected_df)
    assert_same_rows(run_join(drop_repeats=True).distinct(), expected_df.distinct())


@pytest.mark.parametrize(
    ("parents", "children", "copies"),
    [
        ({"hot": 1}, {"hot": 9000}, False),
        ({"hot": 1}, {"hot": 9000}, True),
        ({"hot": 95}, {"hot": 95}, False),
        ({None: 9000}, {"x": 1}, False),
    ],
)
def test_skewed_join_key_is_spread_across_partitions(spark, parents, children, copies):
    child_df = keyed(spark, "a", children, copies).repartition(24)
    joined_df = left_join_all(
        keyed(spark, "p", parents), [child_df], ["key"], rows_per_cell=100
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, *_ in rows(joined_df.select(spark_partition_id(), "*"))
    )
    assert max(partition_sizes.values()) < 0.4 * partition_sizes.total()


def test_high_fanout_join_is_not_coalesced_into_one_partition(spark, settings):
    settings(spark_sql_adaptive_coalescePartitions_enabled="true")
    parent_df, child_df = (keyed(spark, name, {"hot": 1000}) for name in "pa")
    partition_sizes = dict(
        rows(
            left_join_all(parent_df, [child_df], ["key"])
            .groupBy(spark_partition_id())
            .count()
        )
    )
    assert (
        sum(partition_sizes.values()) == 1_000_000
        and max(partition_sizes.values()) < 300_000
    )


def test_first_per_key_applies_ordering_and_breaks_ties_by_smallest_row(spark):
    data = [
        ("a", 1, "x"),
        ("a", 2, "z"),
        ("a", 2, None),
        (None, 1, "🍀"),
        (None, 1, "￮"),
    ]
    df = create_local_dataframe(spark, data, "key string, n int, text string")
    assert_same_rows(
        first_per_key(df, ["key"], [-col("n")]), [("a", 2, None), (None, 1, "￮")]
    )


def test_distinct_collated_keeps_one_original_row_per_group(spark):
    equivalent_rows = [("café", "A", 1), ("Cafe ", "a", 1), ("cafe", "á ", 1)]
    distinct_rows = [
        ("cafe", "a", 2),
        ("cafe", None, 1),
        ("cafe", "", 1),
        ("cafe", "null", 1),
        ('cafe","a', None, 1),
    ]
    df = create_local_dataframe(
        spark,
        equivalent_rows + distinct_rows + distinct_rows,
        "x string, `y.z` string, n int",
    )
    assert_same_rows(distinct_collated(df), [("Cafe ", "a", 1), *distinct_rows])


@pytest.mark.parametrize("edges_per_task", [60, 1_000_000])
def test_connected_components_of_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(2)
    edges = (
        list(pairwise(range(500)))
        + [(1000, n) for n in range(1001, 1300)]
        + [(7, 7), (3, 2), (3, 2)]
    )
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(170)]
    nodes_by_component = defaultdict(list)
    for node, component in rows(
        connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint"), edges_per_task
        )
    ):
        nodes_by_component[component].append(node)
    expected = find_connected_components(
        build_adjacency_list((node, edge) for edge in edges for node in edge)
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("chain", [6, 3000])
def test_nearest_sources_match_brute_force_search(spark, chain):
    rng = random.Random(3)
    memberships = list(
        {(f"n{rng.randrange(90)}", f"g{rng.randrange(40)}") for _ in range(150)}
    )
    memberships += [
        (f"c{n + offset}", f"link{n}") for n in range(chain) for offset in (0, 1)
    ] + [("alone", "own")]
    # Connect the chain to the dense subgraph, then add two cycles: one contains a source, the other is unreachable.
    memberships += [(f"c{chain}", "g7")]
    memberships += [
        (f"{cycle}{(n + offset) % 9}", f"{cycle}-{n}")
        for cycle in "rs"
        for n in range(9)
        for offset in (0, 1)
    ]
    sources = ["n1", "n2", "n30", "c2", "r4", "ungrouped"]
    result_df = nearest_sources(
        create_local_dataframe(spark, memberships, "node string, group string"),
        create_local_dataframe(spark, [(source,) for source in sources], "node string"),
    )
    assert_same_rows(
        result_df,
        [
            (node, *nearest)
            for node, nearest in find_nearest_sources(
                sources, build_adjacency_list(memberships)
            ).items()
        ],
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample("abcdefghij", rng.randrange(1, 7))) for _ in range(120)
    ]
    baskets += [list("mnopqrstuvwxyz")] * 5 + [[f"rare{n}" for n in range(10, 40)]]
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    basket_items_df = create_local_dataframe(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "b int, i string",
    )
    assert_same_rows(
        find_frequent_itemsets(basket_items_df, 5, 4),
        [pair for pair in support_counts.items() if pair[1] >= 5],
    )


def test_leaf_and_converged_nodes_are_not_rematerialized_every_iteration(
    spark, monkeypatch
):
    def materialize_spy(df):
        materialized_df = original_materialize(df)
        label_counts.append(
            materialized_df.count() if "label" in materialized_df.columns else 0
        )
        return materialized_df

    label_counts = []
    original_materialize = distances.materialize
    monkeypatch.setattr(distances, "materialize", materialize_spy)
    memberships = [(f"leaf{n}", "hub0") for n in range(100)]
    memberships += [
        (f"c{n}", f"hub{hub}") for n in (0, *range(100, 200)) for hub in range(3)
    ]
    memberships += [
        (node, f"link{n}")
        for n in range(3)
        for node in (f"c{n}", f"c{n + 1}", f"spur{n}")
    ]
    sources_df = create_local_dataframe(spark, [("c0",)], "node string")
    result_df = nearest_sources(
        create_local_dataframe(spark, memberships, "node string, group string"),
        sources_df,
    )
    assert_same_rows(
        result_df,
        [
            (node, *nearest)
            for node, nearest in find_nearest_sources(
                ["c0"], build_adjacency_list(memberships)
            ).items()
        ],
    )
    assert sum(label_counts) < 200
