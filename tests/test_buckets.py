"""Cases are shuffled once by product, and skewed products are still distributed across partitions."""

import re
from functools import reduce
from itertools import product as combinations
from operator import xor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, spark_partition_id, xxhash64

from recallkit.operators.buckets import shuffle_by_bucket
from recallkit.operators.joins import left_join_all
from recallkit.operators.rows import distinct_collated
from recallkit.plans.analysis import store_analysis
from recallkit.plans.dataset import distinct_cases
from recallkit.session import create_local_dataframe
from tests.support.folders import inspection, product, create_recall_tables
from tests.support.results import assert_same_rows, get_physical_plan, rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_distinct_cases_shuffles_stored_analysis_once(spark, zone, capsys):
    analysis = store_analysis(
        zone, create_recall_tables(spark, [product()], [inspection(), inspection()])
    )
    cases_df = distinct_cases(analysis)
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", get_physical_plan(cases_df, capsys), re.MULTILINE
            )
        )
        == 1
    )
    assert cases_df.count() == 1


def test_shuffle_preserves_arbitrary_strings(spark):
    # Synthetic values covering the delimiter and escape characters used to pack strings for the shuffle.
    values = [
        None,
        "",
        " ",
        "김치 😀\n",
        "\x1f",
        "\x1b",
        "\x1bn",
        "\x1bs",
        "\x1bes",
        "\x1b\x1f\x1b",
    ]
    input_rows = [
        (x, n % 3, y) for n, (x, y) in enumerate(combinations(values, repeat=2))
    ]
    assert_same_rows(
        shuffle_by_bucket(
            create_local_dataframe(spark, input_rows, "x string, b int, `y.z` string"),
            "b",
        ),
        input_rows,
    )


def test_join_packs_strings_into_one_shuffle_column_and_preserves_bytes(spark, capsys):
    # Synthetic values covering delimiters, escape characters and invalid UTF-8 bytes.
    values = [
        None,
        b"",
        "김치 ".encode(),
        b"\x1f",
        b"\x1bn",
        b"a\xff",
        b"\x80\x1f",
        b"\xea",
        b"\xea\x1f\x1b",
    ]
    input_rows = [(n, x, y) for n, (x, y) in enumerate(combinations(values, repeat=2))]
    input_df = create_local_dataframe(spark, input_rows, "n int, x binary, y binary")
    joined_df = left_join_all(
        input_df.select("n"),
        [input_df.selectExpr("n", "string(x) x", "string(y) y")],
        ["n"],
    )
    exchange_inputs = " ".join(
        re.findall(r"\) Exchange\nInput (.*)", get_physical_plan(joined_df, capsys))
    )
    assert "_texts#" in exchange_inputs and not re.search(r"\b[xy]#", exchange_inputs)
    assert_same_rows(joined_df.selectExpr("n", "binary(x)", "binary(y)"), input_rows)


def test_distinct_collated_distributes_skewed_key_and_keeps_min_variants(spark):
    expected = [("Café", f"T{n}") for n in range(800)] + [(None, "T1"), ("tea", None)]
    duplicates = [("cafe ", f"t{n}") for n in range(800)] + [(None, "t1")]
    distinct_df = distinct_collated(
        create_local_dataframe(
            spark, duplicates + expected + expected, "x string, y string"
        )
    )
    assert_same_rows(distinct_df, expected)
    assert (
        max(size for _, size in rows(distinct_df.groupBy(spark_partition_id()).count()))
        < len(expected) / 3
    )


@pytest.mark.parametrize("keys", [100_000, 40], ids=["light_keys", "many_heavy_keys"])
def test_large_join_scales_beyond_configured_shuffle_partitions(spark, settings, keys):
    settings(spark_sql_shuffle_partitions="1")
    child_df = spark.range(1_200_000).selectExpr(f"id % {keys} AS key", "id AS value")
    joined_df = left_join_all(spark.range(keys + 1).toDF("key"), [child_df], ["key"])
    _, sizes, sums = zip(
        *rows(joined_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("value")))
    )
    assert (sum(sizes), sum(sums)) == (1_200_001, sum(range(1_200_000)))
    assert max(sizes) < 700_000


def test_large_deduplication_scales_beyond_configured_shuffle_partitions(
    spark, settings
):
    settings(spark_sql_shuffle_partitions="1")
    # Each row appears in two case variants, and a third of the rows share one name to create skew.
    names_df = spark.range(300_000).selectExpr(
        "concat('N', if(id % 3 = 0, 0, id)) AS x", "concat('T', id) AS y"
    )
    distinct_df = distinct_collated(
        names_df.selectExpr("explode(array(lower(x), x)) AS x", "y")
    )
    partition_stats_df = distinct_df.groupBy(spark_partition_id()).agg(
        count("*"), bit_xor(xxhash64("x", "y"))
    )
    _, sizes, digests = zip(*rows(partition_stats_df))
    assert [(sum(sizes), reduce(xor, digests))] == rows(
        names_df.agg(count("*"), bit_xor(xxhash64("x", "y")))
    )
    assert max(sizes) < 220_000
