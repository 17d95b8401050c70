"""Tests for approximate nearest neighbour search with one-bit quantization."""

import numpy as np
import pyarrow as pa
import pytest

from recallkit.llm import neighbours, queries
from recallkit.llm.neighbours import CONFIDENCE, build_index
from recallkit.session import create_local_dataframe
from tests.llm.corpora import read_table_rows
from tests.support.results import rows


def find_exact_neighbours(
    vectors: list[tuple[int, list[float]]], k: int, query_modulus: int
) -> dict[tuple[int, int], tuple[int, float]]:
    """Map (query_id, rank) to (vec_id, score) using brute-force cosine similarity."""
    ids = np.array([vec_id for vec_id, _ in vectors])
    matrix = np.array([vector for _, vector in vectors])
    norms = np.linalg.norm(matrix, axis=1)
    results = {}
    for query_idx in np.flatnonzero(ids % query_modulus == 0):
        scores = (matrix * matrix[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        top_k = [i for i in np.lexsort((ids, -scores)) if i != query_idx][:k]
        results |= {
            (ids[query_idx], rank): (ids[i], scores[i])
            for rank, i in enumerate(top_k, 1)
        }
    return results


def compute_recall(result_df, expected: dict) -> float:
    """Validate the result's ranks and scores, and return its recall against the exact neighbours."""
    actual = sorted(rows(result_df))
    assert [row[:2] for row in actual] == sorted(expected)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    true_scores = {
        (query, vec_id): score for (query, _), (vec_id, score) in expected.items()
    }
    hits = [
        (score, true_scores[query, vec_id])
        for query, _, vec_id, score in actual
        if (query, vec_id) in true_scores
    ]
    assert all(
        score == pytest.approx(true_score, abs=1e-11) for score, true_score in hits
    )
    return len(hits) / len(expected)


def create_vectors_df(spark, vectors):
    schema = "vec_id bigint, embedding array<double>, code int, serial int, score int"
    return create_local_dataframe(
        spark, [(*row, 1, 2, 3) for row in vectors], schema
    ).repartition(3)


def test_recall_on_sample_data(spark, sample_dir):
    expected = find_exact_neighbours(
        read_table_rows(sample_dir, "embeddings", "vec_id", "embedding"), 5, 50
    )
    assert (
        compute_recall(queries.nearest_neighbours(spark, sample_dir), expected) >= 0.98
    )


@pytest.mark.usefixtures("many_tasks")
def test_recall_across_many_blocks_with_duplicate_vectors(spark):
    matrix = np.random.default_rng(0).standard_normal((3_000, 48)) + 0.7
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist()))
    vectors_df = create_vectors_df(spark, vectors)
    expected = find_exact_neighbours(vectors, 5, 20)
    result_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), 5, block_rows=120
    )
    assert compute_recall(result_df, expected) >= 0.98
    assert [row[2] for row in sorted(rows(result_df.filter("query_id = 60")))] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [(0, [1.0, 0.0]), (1, [1e300, 1e300]), (2, [-1e-300]), (2, [-1e-300])]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    index = build_index(vectors_df)
    actual = sorted(rows(index.search(vectors_df.filter("vec_id NOT IN (1, 2)"), 5)))
    assert actual == [
        (0, 1, 1, pytest.approx(0.5**0.5)),
        (0, 2, 2, -1.0),
        (0, 3, 2, -1.0),
    ]
    assert (
        rows(index.search(create_vectors_df(spark, []), 5))
        == rows(build_index(create_vectors_df(spark, [])).search(vectors_df, 5))
        == []
    )


def test_estimates_are_unbiased_within_error_bounds_and_limit_reranking(spark):
    matrix = np.random.default_rng(1).standard_normal((4_050, 64)) + 0.3
    vectors, query_vectors = matrix[50:], matrix[:50]
    quantizer = build_index(
        create_vectors_df(spark, enumerate(vectors[:200].tolist()))
    ).quantizer
    estimates, deviations = quantizer.estimator(pa.table(quantizer.encode(vectors)))(
        query_vectors
    )
    errors = (
        estimates
        - neighbours._l2_normalize(query_vectors) @ neighbours._l2_normalize(vectors).T
    )
    assert (
        abs(errors.mean()) < 0.003
        and (errors >= -CONFIDENCE * deviations).mean() > 0.99
    )
    reranked, _, _ = neighbours._rerank(
        query_vectors, vectors, estimates, CONFIDENCE * deviations, 5
    )
    assert len(reranked) < 0.05 * estimates.size
