"""Plan a bin packing from a histogram of lengths, by linear grouping (Fernandez de la Vega and Lueker, 1981).

Sequences with the same layout are processed together, so time and memory depend on the capacity, not on the
number of chunks.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np

# A chunk is small if it fills at most this fraction of a sequence.
SMALL_PIECE_RATIO = 1 / 5
LENGTH_GROUPS = 300

# The ordered chunk lengths in a sequence, and the number of sequences with that layout.
type Layout = tuple[tuple[int, ...], int]

_TOLERANCE = 1e-7
# Column generation stops once the solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_MAX_SEARCH_PASSES = 2_000


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = LENGTH_GROUPS,
    small_ratio: float = SMALL_PIECE_RATIO,
) -> list[Layout]:
    """Return layouts that pack exactly `histogram[length]` chunks of each length into few sequences.

    Large lengths are rounded up within `groups` groups of equal cardinality, and the few resulting sizes are
    packed by linear programming. The actual lengths then replace the rounded ones, and the remaining chunks are
    packed by best-fit decreasing.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    remaining = Counter(histogram)
    # A full-length chunk cannot share a sequence, so including it would only waste slots in the groups.
    large = {
        length: count
        for length, count in histogram.items()
        if small_ratio * capacity < length < capacity
    }
    lengths_by_size = round_up_in_groups(large, groups)
    demand = {size: lengths.total() for size, lengths in lengths_by_size.items()}
    layouts = [
        layout
        for rounded in solve_configuration_lp(demand, capacity)
        for layout in _assign_actual_lengths(rounded, lengths_by_size)
    ]
    for lengths, count in layouts:
        for length in lengths:
            remaining[length] -= count
    return best_fit_decreasing(layouts, remaining, capacity)


def round_up_in_groups(histogram: Mapping[int, int], groups: int) -> dict[int, Counter]:
    """Split sorted chunks into groups of equal cardinality and map each group's maximum length to its histogram."""
    group_size = -(-sum(histogram.values()) // groups)
    lengths_by_size, size, free_slots = {}, 0, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, group_size
            n_assigned = min(count, free_slots)
            lengths_by_size.setdefault(size, Counter())[length] += n_assigned
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return lengths_by_size


def solve_configuration_lp(demand: Mapping[int, int], capacity: int) -> list[Layout]:
    """Solve the LP relaxation and round down, which leaves less than one sequence per size unpacked.

    Uses the simplex method with knapsack-based column generation (Gilmore and Gomory, 1961).
    """
    sizes = np.array(list(demand), np.int64)
    demands = np.array(list(demand.values()), np.float64)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Groups of equal cardinality tie in every ratio test, so perturb the demand to avoid stalling.
    perturbed = demands * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    for _ in range(_MAX_SEARCH_PASSES):
        duals = inverse.sum(axis=0)
        candidates = _solve_knapsack(sizes, duals, capacity)
        lower_bound = max(
            duals @ demands / (candidates @ duals).max(initial=1),
            sizes @ demands / capacity,
        )
        if duals @ demands <= (1 + _OPTIMALITY_GAP) * lower_bound:
            break
        for _ in sizes:
            gains = candidates @ duals - 1
            if gains.max() <= _TOLERANCE:
                break
            column = candidates[gains.argmax()]
            direction = inverse[:, column > 0] @ column[column > 0]
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                np.argmin(
                    (inverse @ perturbed)[eligible_rows] / direction[eligible_rows]
                )
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            inverse[leaving], basis[:, leaving], duals = (
                pivot_row,
                column,
                duals - gains.max() * pivot_row,
            )
    counts = np.floor(inverse @ demands + _TOLERANCE).astype(np.int64).tolist()
    return [
        (tuple(np.repeat(sizes, column).tolist()), count)
        for column, count in zip(basis.T, counts)
        if count > 0
    ]


def best_fit_decreasing(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Add each chunk, longest first, to the fullest sequence that fits it, or to a new sequence if none does."""
    by_free_space: list[list[Layout]] = [[] for _ in range(capacity + 1)]
    for lengths, count in layouts:
        by_free_space[capacity - sum(lengths)].append((lengths, count))
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            lengths, count = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            # A sequence that receives a chunk remains the best fit for this length until it runs out of space.
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                (lengths + (length,) * per_sequence, n_filled)
            )
            if n_filled < count:
                by_free_space[free_space].append((lengths, count - n_filled))
            remaining -= n_filled * per_sequence
    return [layout for bucket in by_free_space[:capacity] for layout in bucket]


def iter_slots(layouts: list[Layout]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Yield (length, first_rank, end_rank, first_sequence, first_offset, per_sequence).

    Chunks of that length with ranks in [first_rank, end_rank) are assigned to consecutive sequences,
    `per_sequence` at a time, and placed contiguously from `first_offset`.
    """
    ranks = Counter()
    for (lengths, count), first_sequence in zip(
        layouts, accumulate((count for _, count in layouts), initial=0)
    ):
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, ranks[length], ranks[
                length
            ] + count * per_sequence, first_sequence, offset, per_sequence
            ranks[length] += count * per_sequence
            offset += length * per_sequence


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """For each size, return the highest-value configuration that includes it, as a row of counts per size."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for item in np.argsort(sizes).tolist():
        size, value = int(sizes[item]), values[item]
        if value <= best_value[size] + _TOLERANCE:
            continue
        for start in range(size, capacity + 1, size):
            current = best_value[start : start + size]
            candidate = best_value[start - size : start - size + len(current)] + value
            last_added[start : start + size][candidate > current] = item
            np.maximum(current, candidate, out=current)
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(last_added[free_space] >= 0)):
        items = last_added[free_space[active_rows]]
        configurations[active_rows, items] += 1
        free_space[active_rows] -= sizes[items]
    return configurations


def _assign_actual_lengths(
    rounded_layout: Layout, lengths_by_size: dict[int, Counter]
) -> Iterator[Layout]:
    """Fill each slot with the longest unassigned chunk in its group, decrementing `lengths_by_size` in place."""
    sizes, remaining = rounded_layout
    while remaining:
        assigned = Counter()
        for size in sizes:
            length = next(
                (
                    length
                    for length, available in lengths_by_size[size].items()
                    if available > assigned[size, length]
                ),
                None,
            )
            if length:
                assigned[size, length] += 1
        if not assigned:
            return
        count = min(
            remaining,
            *(
                lengths_by_size[size][length] // per_sequence
                for (size, length), per_sequence in assigned.items()
            ),
        )
        for (size, length), per_sequence in assigned.items():
            lengths_by_size[size][length] -= count * per_sequence
        remaining -= count
        yield tuple(length for _, length in assigned.elements()), count
