"""A suffix array over the sequences of one shard, with vectorized multi-pattern search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reachmart.llm.arrays import expand_ranges, lengths_to_offsets, is_run_start

SEPARATOR = 0


class MatchRanges(NamedTuple):
    """The ``patterns`` whose first ``length`` symbols match, and their suffix array ranges ``[low, high)``."""

    length: int
    patterns: np.ndarray
    low: np.ndarray
    high: np.ndarray


def add_separators(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a separator to each sequence and return the result with the new sequence offsets."""
    offsets = lengths_to_offsets(lengths + 1)
    separated = np.full(offsets[-1], SEPARATOR, np.int32)
    separated[expand_ranges(offsets[:-1], lengths)] = symbols
    return separated, offsets


def distances_to_separator(symbols: np.ndarray) -> np.ndarray:
    """Return the distance from each position to the next separator."""
    separator_positions = np.flatnonzero(symbols == SEPARATOR)
    return np.repeat(
        separator_positions, np.diff(separator_positions, prepend=-1)
    ) - np.arange(len(symbols))


class SuffixArray:
    """The sorted suffixes of positive ``symbols``, which must end with a separator. Matches never span a separator.

    Built by prefix doubling (Larsson and Sadakane, 2007): after an initial sort on as many symbols as fit in a
    machine word, only tied suffixes are re-sorted, until the sort depth reaches ``max_pattern_length``.
    """

    def __init__(self, symbols: np.ndarray, max_pattern_length: int) -> None:
        self.symbols = symbols
        size = len(symbols)
        suffix_lengths = distances_to_separator(symbols)
        codes = np.cumsum(np.bincount(symbols) > 0) - 1
        bits = max(1, int(codes[-1]).bit_length())
        depth = max(1, min(63 // bits, max_pattern_length))
        padded = np.append(codes[symbols], np.zeros(depth, np.int64))
        keys = np.zeros(size, np.int64)
        for shift in range(depth):
            keys <<= bits
            keys |= padded[shift : shift + size]

        self.order = np.flatnonzero(suffix_lengths)
        slots = np.arange(len(self.order))
        keys = keys[self.order]
        ranks = np.zeros(size, np.int64)
        while len(slots):
            sort_order = np.argsort(keys)
            self.order[slots] = suffixes = self.order[slots][sort_order]
            if depth >= max_pattern_length:
                break
            is_group_start = is_run_start(keys[sort_order])
            ranks[suffixes] = np.maximum.accumulate(slots * is_group_start) + 1
            tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
            tied = tied[suffix_lengths[suffixes[tied]] >= depth]
            slots, suffixes = slots[tied], suffixes[tied]
            keys = ranks[suffixes] * size + ranks[suffixes + depth]
            depth = 2 * depth

    def search(self, patterns: np.ndarray, starts: np.ndarray) -> Iterator[MatchRanges]:
        """Yield the match ranges of all patterns, narrowed by binary search one symbol at a time until none match.

        Each pattern is the slice of ``patterns`` from one of ``starts`` to the next separator, and is identified
        by its index in ``starts``.
        """
        active, length = np.arange(len(starts)), 0
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        while True:
            targets = patterns[starts[active] + length]
            high = np.where(targets == SEPARATOR, low, high)
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            has_match = low < high
            active = active[has_match]
            low = low[has_match]
            high = high[has_match]
            length = length + 1
            if not len(active):
                return
            yield MatchRanges(length, active, low, high)

    def positions(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the start positions of the suffixes in the given ranges, concatenated in range order."""
        return self.order[expand_ranges(low, high - low)]

    def _first_at_least(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            left, right = low[active], high[active]
            middle = (left + right) >> 1
            is_below_target = (
                self.symbols[self.order[middle] + offset] < targets[active]
            )
            low[active] = left = np.where(is_below_target, middle + 1, left)
            high[active] = right = np.where(is_below_target, right, middle)
            active = active[left < right]
        return low
