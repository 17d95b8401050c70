"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel. This reduces the normal equations
to a fixed-size aggregate, regardless of the number of labelled rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, count, stddev_pop

from recallkit.llm.arrays import SLICE_BYTES, flatten_binary_array, iter_row_slices
from recallkit.llm.documents import map_texts, text_bytes, select_text_bytes
from recallkit.llm.text_statistics import STATISTICS, compute_text_statistics
from recallkit.storage.scratch import materialize

NUM_FEATURES = 768
RIDGE_PENALTY = 0.01
QUALITY_THRESHOLD = 0.7

# Bin width and clipping range for calibrating raw scores.
_CALIBRATION_STEP = 0.01
_CALIBRATION_RANGE = (-1.0, 2.0)
# Floor on the standard deviation, so scaling does not amplify statistics that barely vary in the training data.
_MIN_SPREAD = 0.05
_ROWS_PER_MATMUL = 2_000


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose inner products approximate a Gaussian kernel, plus an intercept term."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample `n_features` random features for the kernel exp(-|(x - y) / bandwidths|^2 / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(centre), n_features)) / bandwidths[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        ) * np.sqrt(2 / len(self.phases))
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` over `features`, with an isotonic calibration curve from raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of high quality, based only on the full text. Null is scored as an empty string."""

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for start, stop in iter_row_slices(
                flatten_binary_array(texts)[1], SLICE_BYTES
            ):
                scores[start:stop] = (
                    self.features(compute_text_statistics(texts[start:stop]))
                    @ self.weights
                )
            # Round because the low-order bits of a matrix product depend on the other rows in the batch.
            return pa.array(
                np.interp(scores, self.raw_scores, self.probabilities).round(9)
            )

        return probability(text_bytes(text))

    def accepted(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least `threshold`. Preserves all columns and needs no shuffle."""
        return docs.filter(self.score() >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = NUM_FEATURES,
    bandwidth: float = 1.0,
    ridge_penalty: float = RIDGE_PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Train on every document that has a `quality` of 0 or 1 in `labels`.

    `bandwidth` is the kernel width, in units of a document's typical distance from the mean. A narrower kernel
    fits finer decision boundaries, but needs more labels.

    Labels without a matching document, null ids and other label values are ignored. Duplicate labels for an id are
    averaged, while duplicate documents count as separate examples. With no usable labels, every score is 0.5.
    """
    targets = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    # Computing statistics for unlabelled texts too is cheaper than shuffling the texts to join them with labels.
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    text_stats = map_texts(
        select_text_bytes(docs), lambda texts: compute_text_statistics(texts).T, schema
    )
    examples = materialize(
        text_stats.join(targets, "doc_id").select(*STATISTICS, "target")
    )

    moments = examples.agg(
        *(array(*map(moment, STATISTICS)) for moment in (avg, stddev_pop))
    ).first()
    mean, std = np.nan_to_num(np.array(moments, np.float64))
    bandwidths = bandwidth * np.maximum(std, _MIN_SPREAD) * np.sqrt(len(STATISTICS))
    features = FourierFeatures.draw(mean, bandwidths, n_features, seed)

    gram_matrix = _compute_normal_equations(examples, features)
    # Avoid `linalg.inv`: OpenBLAS's threaded LU can deadlock in a process that has forked, as PySpark's has.
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix[:-1, :-1])
    inverse = eigenvectors / (eigenvalues.clip(0) + ridge_penalty) @ eigenvectors.T
    weights = inverse @ gram_matrix[:-1, -1]
    return QualityModel(
        features, weights, *_fit_calibration(examples, features, inverse, weights)
    )


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending scores and return each pool's mean score and positive rate."""
    pools = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positive_sums, sizes = np.array(pools).T
    return score_sums / sizes, positive_sums / sizes


def _iter_design_matrices(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_MATMUL):
            rows = np.column_stack(batch.slice(start, _ROWS_PER_MATMUL).columns)
            yield features(rows[:, :-1]), rows[:, -1]


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute the Gram matrix of the features, augmented with the target in the last row and column."""
    size = len(features.phases) + 2

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        augmented = map(np.column_stack, _iter_design_matrices(batches, features))
        return _serialise_sums(sum(rows.T @ rows for rows in augmented))

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialise_sums(
            sum(
                np.frombuffer(value.as_buffer())
                for batch in batches
                for value in batch["sums"]
            )
        )

    sums = examples.mapInArrow(sum_partition, "sums binary")
    # Use tree aggregation so that no task receives a matrix from every partition.
    for n_partitions in (isqrt(len(examples.inputFiles())) + 1, 1):
        sums = sums.repartition(n_partitions).mapInArrow(merge_sums, "sums binary")
    return sum(
        (np.frombuffer(row.sums) for row in sums.collect()), np.zeros(size * size)
    ).reshape(size, size)


def _serialise_sums(total: np.ndarray | int) -> Iterator[pa.RecordBatch]:
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"sums": [total.tobytes()]})


def _fit_calibration(
    examples: DataFrame,
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the calibration curve on leave-one-out scores, which have a closed form for ridge regression."""

    def bin_loo_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for design, target in _iter_design_matrices(batches, features):
            leverage = (design @ inverse * design).sum(axis=1)
            loo_scores = np.clip(
                (design @ weights - leverage * target) / (1 - leverage),
                *_CALIBRATION_RANGE,
            )
            yield pa.record_batch(
                {
                    "step": np.rint(loo_scores / _CALIBRATION_STEP).astype(np.int64),
                    "target": target,
                }
            )

    binned_scores = examples.mapInArrow(bin_loo_scores, "step bigint, target double")
    bin_stats = sorted(
        binned_scores.groupBy("step").agg(F.sum("target"), count("*")).collect()
    ) or [(0, 1, 2)]
    bins, positives, counts = np.array(bin_stats, np.float64).T
    return fit_isotonic_curve(bins * _CALIBRATION_STEP, positives, counts)
