"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets are guaranteed to share one.

Sets are grouped into size bands. Within a band, a Jaccard threshold bounds the Hamming distance k between two
similar sets. The element domain is split into more than k / 2 *partitions*, so in at least one of them the sets
differ by at most one element. Each partition is split into `CELLS` cells, and every subset of all but one cell is
enumerated. A set's elements in such a subset form a signature, and a single difference leaves one signature intact.

There are more partitions than required. This *slack* lets each set prune its most frequent signatures, such as
empty or boilerplate ones, which would otherwise pair it with much of the corpus. It takes one difference to
invalidate the first signature of a partition, and a second to invalidate the last. A set can therefore prune
signatures, in a globally consistent order, as long as invalidating the rest would take more than k differences.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from recallkit.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    bounds_to_row_indices,
    iter_row_slices,
)
from recallkit.llm.words import splitmix64_mix
from recallkit.storage.scratch import materialize

CELLS = 3

_SUBSETS = np.array(list(combinations(range(CELLS), CELLS - 1)))
# Band b covers set sizes up to this bound times 2 ** b.
_FIRST_BAND = 8
_SPARE_PARTITIONS = 4
_ELEMENTS_PER_BATCH = 1 << 17


def find_shared_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Map (set_id, shingles) to (signature, set_id) rows. Any two sets that meet `threshold` share a signature."""
    schema = "set_id bigint, band int, slack int, partition int, n_empty int, signature bigint"
    signatures = sets.select("set_id", "shingles").mapInArrow(
        partial(_compute_batch_signatures, threshold=threshold), schema
    )
    frequencies = materialize(
        signatures.groupBy("signature").count().filter("count > 1")
    )
    shared_signatures = signatures.join(frequencies, "signature").repartition("set_id")

    frequency_order = [desc("count"), "signature"]
    partition_window = Window.partitionBy("set_id", "band", "partition").orderBy(
        *frequency_order
    )
    band_window = (
        Window.partitionBy("set_id", "band")
        .orderBy(*frequency_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    pruning_cost = (
        (col("n_empty") + row_number().over(partition_window))
        .isin(1, CELLS)
        .cast("int")
    )
    with_costs = shared_signatures.withColumn("cost", pruning_cost).withColumn(
        "spent", F.sum("cost").over(band_window)
    )
    return with_costs.filter("spent > slack").select("signature", "set_id")


def compute_signatures(
    elements: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> dict[str, np.ndarray]:
    """Compute signatures for non-empty sets of 64-bit hashes, in each band that may hold a match at least as large.

    Empty signatures are pruned and their cost is deducted from the slack. A set with insufficient slack keeps
    every signature.
    """
    num = threshold.numerator
    denom = threshold.denominator
    sizes = np.diff(bounds)
    max_match_size = sizes * denom // num
    n_bands = _size_band(max_match_size) - _size_band(sizes) + 1
    row = bounds_to_row_indices(lengths_to_bounds(n_bands))
    band = concat_ranges(_size_band(sizes), n_bands)
    band_max_size = _FIRST_BAND << band
    max_distance = (
        (sizes[row] + np.minimum(max_match_size[row], band_max_size))
        * (denom - num)
        // (denom + num)
    )
    n_partitions = (
        2 * band_max_size * (denom - num) // (denom + num) + _SPARE_PARTITIONS
    )

    # Fingerprint each cell, and each subset of cells, by summing its element hashes.
    partition_bounds = lengths_to_bounds(n_partitions)
    set_band_idx = bounds_to_row_indices(lengths_to_bounds(sizes[row]))
    hashes = splitmix64_mix(
        elements[concat_ranges(bounds[row], sizes[row])].view(np.uint64)
    )
    cell_idx = partition_bounds[set_band_idx] * CELLS + (hashes >> 1).view(np.int64) % (
        n_partitions[set_band_idx] * CELLS
    )
    cell_sums = np.zeros(partition_bounds[-1] * CELLS, np.uint64)
    np.add.at(cell_sums, cell_idx, splitmix64_mix(hashes))
    subset_sums = cell_sums.reshape(-1, CELLS)[:, _SUBSETS].sum(axis=2)

    set_band_idx = bounds_to_row_indices(partition_bounds)
    is_empty = subset_sums == 0
    pruning_cost = np.add.reduceat(
        is_empty.any(axis=1).astype(np.int64) + is_empty.all(axis=1),
        partition_bounds[:-1],
    )
    slack = 2 * n_partitions - max_distance - 1 - pruning_cost
    is_pruned = is_empty & (slack >= 0)[set_band_idx, None]
    global_partition, subset_idx = np.nonzero(~is_pruned)
    set_band_idx = set_band_idx[global_partition]
    partition = global_partition - partition_bounds[set_band_idx]
    subset_key = (band[set_band_idx] << 48) + partition * len(_SUBSETS) + subset_idx
    return {
        "row": row[set_band_idx],
        "band": band[set_band_idx].astype(np.int32),
        "slack": slack[set_band_idx].astype(np.int32),
        "partition": partition.astype(np.int32),
        "n_empty": is_pruned.sum(axis=1, dtype=np.int32)[global_partition],
        "signature": (
            subset_sums[global_partition, subset_idx]
            + splitmix64_mix(subset_key.view(np.uint64))
        ).view(np.int64),
    }


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(_FIRST_BAND << np.arange(48), sizes)


def _compute_batch_signatures(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["shingles"].value_lengths().to_numpy()
        for start, stop in iter_row_slices(
            lengths_to_bounds(sizes), _ELEMENTS_PER_BATCH
        ):
            sets = batch[start:stop]
            columns = compute_signatures(
                sets["shingles"].flatten().to_numpy(),
                lengths_to_bounds(sizes[start:stop]),
                threshold,
            )
            yield pa.record_batch(
                {"set_id": sets["set_id"].take(columns.pop("row")), **columns}
            )
