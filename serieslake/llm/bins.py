"""Best-two-fit bin packing (Friesen and Langston, 1991) on a histogram of item lengths.

Items of equal length are interchangeable, so each bin pattern is computed once and repeated while enough items
remain. Runtime depends on the bin capacity, not on the number of items.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Swaps can use up short items needed for later gaps. Each plan reserves items below one of these fractions of capacity.
RESERVED_FRACTIONS = (0, 1 / 6, 1 / 4)


class BinPattern(NamedTuple):
    """A packing pattern repeated `bins` times. `pieces` maps item length to count per bin, longest first."""

    pieces: dict[int, int]
    bins: int


def tightest_plan(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Run `best_two_fit` for each of `RESERVED_FRACTIONS` and return the first plan with the fewest bins."""
    plans = (
        list(best_two_fit(histogram, capacity, int(fraction * capacity)))
        for fraction in RESERVED_FRACTIONS
    )
    return min(plans, key=lambda plan: sum(pattern.bins for pattern in plan))


def best_two_fit(
    histogram: Mapping[int, int], capacity: int, min_swapped: int = 0
) -> Iterator[BinPattern]:
    """Pack all items in `histogram`, which maps lengths from 1 to `capacity` to item counts.

    Items shorter than `min_swapped` only fill gaps and are never swapped in.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    while counts.any():
        used = counts - _fill_one_bin(counts, capacity, min_swapped)
        lengths = np.flatnonzero(used)[::-1]
        n_bins = int((counts[lengths] // used[lengths]).min())
        counts -= n_bins * used
        yield BinPattern(
            dict(zip(lengths.tolist(), used[lengths].tolist(), strict=True)), n_bins
        )


def _fill_one_bin(counts: np.ndarray, capacity: int, min_swapped: int) -> np.ndarray:
    """Fill one bin and return the remaining item counts.

    Greedily add the longest items that fit, then swap the smallest for a pair if that leaves less free space.
    """
    remaining = counts.copy()
    free_space = capacity
    smallest = 0
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        smallest = candidates[-1]
        n_packed = min(remaining[smallest], free_space // smallest)
        remaining[smallest] -= n_packed
        free_space -= n_packed * smallest

    pair = (
        _find_best_pair(remaining, smallest + free_space, min_swapped)
        if free_space
        else ()
    )
    if sum(pair) > smallest:
        remaining[smallest] += 1
        np.subtract.at(remaining, list(pair), 1)
    return remaining


def _find_best_pair(
    counts: np.ndarray, free_space: int, min_length: int
) -> tuple[int, ...]:
    """Return the lengths of the two items that best fill `free_space`, or an empty tuple if no pair fits.

    Ties go to the most balanced pair, to conserve small items.
    """
    lengths = min_length + np.flatnonzero(counts[min_length:free_space])
    shorter_idx = np.arange(len(lengths))
    longer_idx = np.searchsorted(lengths, free_space - lengths, "right") - 1
    is_feasible = (longer_idx > shorter_idx) | (longer_idx == shorter_idx) & (
        counts[lengths] > 1
    )
    pairs = np.stack([lengths[is_feasible], lengths[longer_idx[is_feasible]]], axis=1)[
        ::-1
    ]
    return tuple(pairs[pairs.sum(axis=1).argmax()].tolist()) if len(pairs) else ()
