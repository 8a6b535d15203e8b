"""Detect periodic runs of repeated words, as produced by broken crawls and degenerate models.

A *square* (tandem repeat) is a word sequence that occurs twice in a row. It is *branching* if the
next word breaks the period, so every run ends in a branching square. A suffix array finds all of
them in O(n log n) time for any period (Stoye and Gusfield, 2002), and left-rotating a square
recovers the rest of its run.

Runs never span documents, so no shuffle is needed.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagbook.llm.hashing import run_start_mask
from lagbook.llm.spans import WhitespaceTokens, expand_ranges
from lagbook.llm.suffix_array import SuffixArray, matching_lengths
from lagbook.llm.texts import slice_by_size, map_slices, with_struct_fields

_RUN = "struct<start: bigint, length: bigint, period: bigint>"
_FINDINGS = f"struct<n_words: bigint, n_dropped: bigint, runs: array<{_RUN}>, collapsed: string>"
_SUFFIXES_AT_ONCE = 1 << 18


class PeriodicRuns(NamedTuple):
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_periodic_runs(
    documents: DataFrame, min_length: int = 6, min_exponent: float = 4
) -> DataFrame:
    """Add ``runs``, ``collapsed``, ``n_words`` and ``n_dropped`` columns for each text.

    Words are split on ASCII whitespace and indexed from 0. Each run has a ``start``, a ``length``
    and its smallest ``period``, and cannot be extended in either direction. Reported runs span at
    least ``min_length`` words and ``min_exponent`` periods. They may overlap and are sorted by
    start, then period. The collapsed text drops each run's words after its first period and joins
    the remaining words with single spaces.

    Null text is treated as empty. Each row is processed independently and in full, including long
    and duplicate rows, so memory usage scales with the longest text. Existing columns are preserved
    unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    if min_exponent < 2:
        raise ValueError("a run must hold its period at least twice")

    def process_batch(texts: pa.Array) -> pa.Array:
        tokens = WhitespaceTokens.of(texts)
        runs = find_all_runs(_encode_symbols(tokens))
        is_long = runs.length >= np.maximum(min_length, min_exponent * runs.period)
        start, length, period = (values[is_long] for values in runs)
        kept_tokens = tokens.without(start + period, start + length)
        run_offsets = np.searchsorted(start, tokens.bounds)
        relative_start = start - np.repeat(tokens.bounds[:-1], np.diff(run_offsets))
        run_structs = pa.StructArray.from_arrays(
            [relative_start, length, period], PeriodicRuns._fields
        )
        columns = {
            "n_words": tokens.counts,
            "n_dropped": tokens.counts - kept_tokens.counts,
            "runs": pa.ListArray.from_arrays(run_offsets, run_structs),
            "collapsed": kept_tokens.joined(),
        }
        return pa.record_batch(columns).to_struct_array()

    return with_struct_fields(documents, map_slices(process_batch, _FINDINGS, "text"))


def max_exponent_run(runs: Column | str) -> Column:
    """Return the first run with the highest exact length/period ratio, or null if there is none."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return F.when(keep_best, best).otherwise(run)

    return F.aggregate(runs, F.lit(None).cast(_RUN), max_by_exponent)


def find_all_runs(symbols: np.ndarray) -> PeriodicRuns:
    """Find all runs of two or more periods in non-negative symbols, sorted by start and period."""
    padded = np.concatenate([[-1], symbols, [-2]])
    stops, periods = _find_branching_squares(SuffixArray(padded))
    run_batches = [np.empty((3, 0), np.int64)]
    while len(stops):
        # Rotate the shortest square at each end position. Longer squares contained in its run are
        # merged into it, since their periods are multiples of its period.
        is_shortest = run_start_mask(stops)
        stop = stops[is_shortest]
        period = periods[is_shortest]
        preceding = stop - 2 * period - 1
        length = 2 * period + matching_lengths(
            padded, preceding, preceding + period, -1
        )
        run_batches.append([stop - length - 1, length, period])
        exceeds_run = 2 * periods > length[np.cumsum(is_shortest) - 1]
        stops = stops[exceeds_run]
        periods = periods[exceeds_run]
    runs = np.concatenate(run_batches, axis=1)
    return PeriodicRuns(*runs[:, np.lexsort((runs[2], runs[0]))])


def _find_branching_squares(suffixes: SuffixArray) -> np.ndarray:
    """Return the stop and period of each branching square, sorted by stop, then period.

    The two halves of a square with period ``d`` start in different children of an LCP interval of
    depth ``d``. At least one is not the largest child, so only suffixes in the smaller children
    need to check ``d`` positions ahead and behind. A suffix is in such a child at most log n times.
    """
    children = suffixes.children()
    small_children = np.flatnonzero(
        children.largest_sibling != np.arange(len(children.start))
    )
    sizes = (children.stop - children.start)[small_children]

    def in_child(child: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return (children.start[child] <= ranks) & (ranks < children.stop[child])

    square_batches = []
    for chunk in slice_by_size(sizes, _SUFFIXES_AT_ONCE):
        child = np.repeat(small_children[chunk], sizes[chunk])
        pos = suffixes.order[
            expand_ranges(children.start[small_children[chunk]], sizes[chunk])
        ]
        depth = children.depth[child]
        rank_ahead = suffixes.rank[pos + depth]
        rank_behind = suffixes.rank.take(pos - depth, mode="clip")
        in_parent = (children.parent_start[child] <= rank_ahead) & (
            rank_ahead < children.parent_stop[child]
        )
        is_first_half = in_parent & ~in_child(child, rank_ahead)
        is_second_half = in_child(children.largest_sibling[child], rank_behind)
        for halves_left, mask in ((2, is_first_half), (1, is_second_half)):
            square_batches.append([pos[mask] + halves_left * depth[mask], depth[mask]])
    squares = np.concatenate(square_batches, axis=1)
    return squares[:, np.lexsort(squares[::-1])]


def _encode_symbols(tokens: WhitespaceTokens) -> np.ndarray:
    """Encode words as integers, disjoint across texts so one suffix array covers a whole batch."""
    encoded = tokens.words.dictionary_encode()
    return tokens.owners() * len(encoded.dictionary) + encoded.indices.to_numpy()
