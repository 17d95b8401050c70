"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999). This runs inside a task."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from recallkit.llm.arrays import lengths_to_bounds, run_bounds, sort_with_indices

# A rule costs three numbers, so it must replace more pairs than that to pay.
MIN_PAIR_COUNT = 4
# Passes end once one shortens the sequence by less than this share.
MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A sequence of symbols that expands to token ids.

    Symbols below `first_rule` are ids. Symbol `first_rule + n` stands for the two symbols `rules[n]`, which are
    smaller than it, and expands to `rule_lengths[n]` ids.
    """

    first_rule: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def expand(self) -> np.ndarray:
        """All ids. Each symbol is derived once and then copied to where it is used."""
        symbols = pa.array(self.sequence).dictionary_encode()
        distinct = symbols.dictionary.to_numpy()
        expansions = pa.LargeListArray.from_arrays(
            lengths_to_bounds(self.lengths(distinct)), self._derive(distinct)
        )
        return expansions.take(symbols.indices).flatten().to_numpy()

    def extract(self, start: int, stop: int) -> np.ndarray:
        """The ids from `start` to before `stop`. The lengths lead to them, so nothing else is expanded."""
        bounds = self._sequence_bounds
        first = max(np.searchsorted(bounds, start, "right") - 1, 0)
        symbols = self.sequence[first : np.searchsorted(bounds, stop)]
        origin = bounds[first]
        while (symbols >= self.first_rule).any():
            symbols = self._rewrite(symbols)
            bounds = origin + lengths_to_bounds(self.lengths(symbols))
            wanted = np.flatnonzero((bounds[1:] > start) & (bounds[:-1] < stop))
            symbols = symbols[wanted]
            origin = bounds[wanted[:1]].sum()
        return symbols

    def lengths(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol expands to."""
        lengths = np.ones(symbols.shape, np.int64)
        is_rule = symbols >= self.first_rule
        lengths[is_rule] = self.rule_lengths[symbols[is_rule] - self.first_rule]
        return lengths

    @cached_property
    def _sequence_bounds(self) -> np.ndarray:
        return lengths_to_bounds(self.lengths(self.sequence))

    def _derive(self, symbols: np.ndarray) -> np.ndarray:
        while (symbols >= self.first_rule).any():
            symbols = self._rewrite(symbols)
        return symbols

    def _rewrite(self, symbols: np.ndarray) -> np.ndarray:
        """Replace every rule by its two symbols."""
        places = np.flatnonzero(symbols >= self.first_rule)
        left, right = self.rules[symbols[places] - self.first_rule].T
        rewritten = np.insert(symbols, places, left)
        rewritten[places + np.arange(1, len(places) + 1)] = right
        return rewritten


def compress(
    ids: np.ndarray, min_uses: int = MIN_PAIR_COUNT, min_gain: float = MIN_GAIN
) -> Grammar:
    """Replace frequent pairs of symbols by new symbols, again and again.

    A pass replaces, all at once, the pairs that are more frequent than both pairs that overlap them. Those are
    the ones that replacing the single most frequent pair at a time would reach before their neighbours.
    """
    first_rule = int(ids.max(initial=0)) + 1
    grammar = Grammar(
        first_rule,
        np.empty((0, 2), np.int32),
        np.empty(0, np.int64),
        ids.astype(np.int32),
    )
    while True:
        sequence = grammar.sequence
        next_symbol = first_rule + len(grammar.rules)
        places, uses = _select_pairs_to_replace(sequence, next_symbol, min_uses)
        examples = places[lengths_to_bounds(uses)[:-1]]
        rules = np.column_stack([sequence[examples], sequence[examples + 1]])
        sequence[places] = np.repeat(
            np.arange(next_symbol, next_symbol + len(uses), dtype=np.int32), uses
        )
        grammar = Grammar(
            first_rule,
            np.concatenate([grammar.rules, rules]),
            np.concatenate([grammar.rule_lengths, grammar.lengths(rules).sum(axis=1)]),
            np.delete(sequence, places + 1),
        )
        if len(places) <= min_gain * len(sequence):
            return grammar


def _select_pairs_to_replace(
    sequence: np.ndarray, n_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """The places of non-overlapping pairs, grouped by pair, and the size of each group."""
    pairs, places = sort_with_indices(
        sequence[:-1].astype(np.int64) * n_symbols + sequence[1:]
    )
    counts = np.diff(run_bounds(pairs))
    places = places[np.repeat(counts >= min_uses, counts)]
    counts = counts[counts >= min_uses]

    # Each distinct pair has its own rank, with ties in a fixed shuffled order, which leaves no long slopes.
    ranks = np.empty(len(counts), np.int32)
    ranks[np.argsort(counts + np.random.default_rng(0).random(len(counts)))] = (
        np.arange(1, len(counts) + 1)
    )
    priority = np.zeros(len(sequence) + 1, np.int32)
    priority[1:][places] = np.repeat(2 * ranks, counts)
    # In a run of one symbol, every second pair wins.
    priority[1::2] += 1
    wins = ((priority[1:-1] > priority[:-2]) & (priority[1:-1] > priority[2:]))[places]

    uses = np.add.reduceat(wins, lengths_to_bounds(counts)[:-1], dtype=np.int64)
    return places[wins & np.repeat(uses >= min_uses, counts)], uses[uses >= min_uses]
