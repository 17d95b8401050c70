"""The quality classifier is accurate on held-out rows, calibrated, and trained only on text and labels."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from recallkit.llm import queries
from recallkit.llm.quality import FourierFeatures, fit_quality_model, fit_isotonic_curve
from recallkit.llm.text_statistics import STATISTICS, compute_text_statistics
from recallkit.session import create_local_dataframe
from recallkit.sources.tables import table_path
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support.results import assert_same_rows, rows

LABELS_SCHEMA = "doc_id bigint, quality int, target int"


@pytest.fixture(scope="module")
def sample_scores(spark, sample_dir) -> list[tuple]:
    return sorted(rows(queries.quality_scores(spark, sample_dir)))


def test_held_out_predictions_are_accurate_and_calibrated(sample_dir, sample_scores):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    assert [row[:1] for row in sample_scores] == sorted(
        read_table_rows(sample_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in sample_scores:
        assert (
            held_out == (crc32(str(doc_id).encode()) % 4 == 2)
            and 0 <= score <= 1
            and predicted == (score >= 0.7)
        )
    eval_rows = np.array(
        [
            (labels[n], *outputs)
            for n, held_out, *outputs in sample_scores
            if held_out and n in labels
        ]
    )
    assert (eval_rows[:, 0] == eval_rows[:, 2]).mean() >= 0.97 and (
        (eval_rows[:, 0] - eval_rows[:, 1]) ** 2
    ).mean() < 0.03


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, sample_dir, sample_scores, tmp_path
):
    labels, docs = (
        queries.read_corpus(spark, sample_dir, name) for name in ("labels", "documents")
    )
    flipped = when(queries.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(
        table_path(str(tmp_path), "labels")
    )
    docs.select("doc_id", "text").repartition(5).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    scores = sorted(rows(queries.quality_scores(spark, str(tmp_path))))
    assert [row[2] for row in scores] == pytest.approx(
        [row[2] for row in sample_scores], abs=1e-6
    )


def test_narrow_kernel_learns_alternating_length_bands_from_dirty_labels(spark):
    sizes = [3, 12, 60, 300, 1_500]
    docs = documents(
        spark,
        [(n, generate_text(n, sizes[n % 5] + n % 3)) for n in range(100, 300)]
        + make_edge_case_rows(),
    )
    valid_labels = [(n, n % 5 % 2, 9) for n in range(100, 250)]
    labels = create_local_dataframe(
        spark,
        [
            *valid_labels,
            *valid_labels[:9],
            (None, 1, 9),
            (101, None, 9),
            (102, 7, 9),
            (999, 1, 9),
        ],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(docs, labels, bandwidth=0.5)
    accepted_df = model.accepted(docs).filter("doc_id BETWEEN 250 AND 299").drop("text")
    assert_same_rows(
        accepted_df,
        [(n, *CONFLICTING_COLUMN_NAMES) for n in range(250, 300) if n % 5 % 2],
    )
    scores = dict(rows(docs.select("text", model.score())))
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(4, 1, 9)], 1.0)])
def test_score_is_constant_with_no_labels_or_single_class(spark, labels, score):
    docs = documents(spark, make_edge_case_rows())
    model = fit_quality_model(
        docs if labels else docs.limit(0),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
        n_features=16,
    )
    assert (
        set(rows(docs.select(model.score()))) == {(score,)}
        and rows(model.accepted(docs.limit(0))) == []
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(np.zeros(3), bandwidths, 20_000, seed=0)(points)[
        :, :-1
    ]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    scores, positive_rates = fit_isotonic_curve(
        np.arange(4.0), np.array([0, 3, 0, 2]), np.array([2, 3, 1, 2])
    )
    assert (scores.tolist(), positive_rates.tolist()) == ([0, 1.25, 3], [0, 0.75, 1])


def test_batch_statistics_match_per_text_statistics():
    texts = [b"go Go go 42!\n", b"", b"go\ngo\n"]
    batch_stats = compute_text_statistics(pa.array(texts))
    assert batch_stats.tolist() == [
        compute_text_statistics(pa.array([text]))[0].tolist() for text in texts
    ]
    shares = dict(zip(STATISTICS, batch_stats.T**2))
    assert shares["top_word_share"] == pytest.approx([3 / 4, 0, 1])
    assert shares["stutter_share"] == pytest.approx([2 / 4, 0, 1 / 2])
    assert shares["digit_share"] == pytest.approx([2 / 13, 0, 0])
    assert shares["repeated_line_share"] == pytest.approx([0, 0, 1 / 2])
