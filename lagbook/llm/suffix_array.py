"""An enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004) backed by flat arrays.

The input is an array of integer symbols whose first and last elements are unique sentinels. Every
step is vectorised over all suffixes, and memory usage is linear in the number of symbols.
"""

from typing import NamedTuple

import numpy as np

from lagbook.llm.hashing import run_start_mask


class ChildIntervals(NamedTuple):
    """The child intervals of all non-root LCP intervals, as half-open rank ranges.

    Suffixes in a parent share a prefix of ``depth`` symbols. Those in the same child also share
    the next symbol.
    """

    start: np.ndarray
    stop: np.ndarray
    depth: np.ndarray
    parent_start: np.ndarray
    parent_stop: np.ndarray
    largest_sibling: np.ndarray


class SuffixArray:
    """A suffix array (``order``), its inverse (``rank``) and its LCP array (``lcp``)."""

    def __init__(self, symbols: np.ndarray):
        self.order, self.rank = _sort_suffixes(symbols)
        self.lcp = _compute_lcp(symbols, self.order[self.rank - 1])[self.order]

    def children(self) -> ChildIntervals:
        """Return the child intervals, splitting each depth-``d`` interval where LCP is ``d``."""
        splits = np.flatnonzero(self.lcp)
        splits = splits[np.argsort(self.lcp[splits], kind="stable")]
        lows = _find_previous_smaller(self.lcp, splits)
        depths = self.lcp[splits]
        first_idx = np.flatnonzero(run_start_mask(lows) | run_start_mask(depths))
        size = len(self.lcp)
        reversed_lcp = np.append(self.lcp, 0)[::-1]
        lows = lows[first_idx]
        highs = size - _find_previous_smaller(reversed_lcp, size - splits[first_idx])

        n_splits = np.diff(first_idx, append=len(splits))
        starts = np.insert(splits, first_idx, lows)
        stops = np.insert(splits, first_idx + n_splits, highs)
        size_keys = (stops - starts) * len(starts) + np.arange(len(starts))
        largest = np.maximum.reduceat(
            size_keys, first_idx + np.arange(len(first_idx))
        ) % len(starts)
        parent_fields = (depths[first_idx], lows, highs, largest)
        return ChildIntervals(
            starts,
            stops,
            *(np.repeat(values, n_splits + 1) for values in parent_fields)
        )


def matching_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, direction: int = 1
) -> np.ndarray:
    """Return match lengths for pairs of distinct positions, forwards (1) or backwards (-1)."""
    matches = symbols[left] == symbols[right]
    lengths, active, width = matches.astype(np.int64), np.flatnonzero(matches), 1
    while len(active):
        width = min(2 * width, 1 + len(symbols) // len(active))
        offsets = direction * (lengths[active, None] + np.arange(width))
        lhs, rhs = (
            symbols.take(pos[active, None] + offsets, mode="clip")
            for pos in (left, right)
        )
        matches = lhs == rhs
        all_match = matches.all(axis=1)
        lengths[active] += np.where(all_match, width, matches.argmin(axis=1))
        active = active[all_match]
    return lengths


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied."""
    size = len(symbols)
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    tied = suffixes = np.arange(size)
    keys, depth = symbols, 1
    while len(tied):
        sort_idx = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_idx]
        is_first = run_start_mask(keys[sort_idx])
        rank[suffixes] = np.maximum.accumulate(tied * is_first)
        is_tied = ~(is_first & np.append(is_first[1:], True))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth = 2 * depth
    return order, rank


def _compute_lcp(symbols: np.ndarray, predecessors: np.ndarray) -> np.ndarray:
    """Compute the longest common prefix (LCP) length of each suffix and its sorted predecessor.

    If both are preceded by the same symbol, the LCP is reducible: the match ends where the previous
    one does. The irreducible values sum to at most 2 n log n (Karkkainen, Manzini and Puglisi,
    2009).
    """
    positions = np.arange(len(symbols))
    irreducible = np.flatnonzero(symbols[positions - 1] != symbols[predecessors - 1])
    ends = positions.copy()
    ends[irreducible] += matching_lengths(
        symbols, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(ends) - positions


def _find_previous_smaller(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each of ``positions``.

    ``values[0]`` must be smaller than every queried value. Each search skips blocks of doubling
    size until one has a smaller minimum, then binary searches that block.
    """
    minima = [values]
    while len(minima[-1]) > 1:
        minima.append(np.minimum(minima[-1][:-1:2], minima[-1][1::2]))
    thresholds = values[positions]
    cursors = positions.copy()

    def can_skip_block(active: np.ndarray, level: int) -> np.ndarray:
        return minima[level][(cursors[active] >> level) - 1] >= thresholds[active]

    active, stopped_by_level = np.arange(len(positions)), []
    for level in range(len(minima)):
        can_skip = can_skip_block(active, level)
        stopped_by_level.append(active[~can_skip])
        active = active[can_skip]
        cursors[active] &= ~(1 << level)
    for level in reversed(range(len(minima) - 1)):
        active = np.concatenate([active, stopped_by_level[level + 1]])
        cursors[active[can_skip_block(active, level)]] -= 1 << level
    return cursors - 1
