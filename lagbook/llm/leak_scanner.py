"""Scan batches of text for leaked benchmark items.

Sliding windows with the same lengths as the items advance one word at a time. A window whose SimHash
is within a Hamming radius of an item's is a candidate, and is then verified by shingle overlap.

Fingerprinting every window at every length would scale poorly with the number of items. A lossless
prefilter therefore skips windows that cannot reach the threshold for any item of their length.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa

from lagbook.llm.hashing import distinct, run_start_mask, shingle_hashes
from lagbook.llm.simhash import HammingIndex, window_fingerprints
from lagbook.llm.spans import lengths_to_offsets, expand_ranges
from lagbook.llm.texts import slice_texts
from lagbook.llm.words import WordTokenizer, WordBatch

ITEM_SCHEMA = "struct<n_words: bigint, fingerprint: bigint, shingles: array<bigint>>"
LEAK_SCHEMA = (
    "row_key long, doc_id long, item_id long, first_word long, similarity double"
)

# Longer words are rarer, so SimHash weights each word by its length, capped at this value.
_MAX_VOTES = 8
_SHARE_SCALE = 1 << 30
_POSITION_BITS = 32
_WORDS_PER_STEP = 1 << 16
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class MatchCriteria:
    """Leak criteria: a window must contain at least ``threshold`` of an item's shingles by weight.

    Words are case-insensitive alphanumeric runs, and an item shorter than a shingle counts as one
    shingle. Shingles are weighted by the inverse of the number of distinct items containing them,
    which downweights shared template text. Every window within ``radius`` bits is checked, which
    covers all verbatim copies and nearly all edited ones. At the default threshold, 10% of the
    words may differ, which flips about 9 of the 64 bits.
    """

    shingle_words: int = 3
    threshold: float = 0.7
    radius: int = 15
    read: WordTokenizer = field(
        default_factory=WordTokenizer, repr=False, compare=False
    )

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )

    def describe(self, item_text: str) -> tuple:
        """Compute the ``ITEM_SCHEMA`` fields for an item's text."""
        words = self.read([item_text])
        fingerprint = _fingerprints(words, words.bounds[:1], words.bounds[1:]).view(
            np.int64
        )[0]
        shingles = distinct(shingle_hashes(words.hashes, self.shingle_words))
        return len(words.hashes), fingerprint, shingles.view(np.int64)


@dataclass(frozen=True)
class LeakScanner:
    """Maps batches of ``row_key``, ``doc_id`` and ``text`` to ``LEAK_SCHEMA`` rows.

    ``items`` has ``item_id``, the ``ITEM_SCHEMA`` fields, and ``weights`` in ascending shingle order.
    """

    items: pa.Table
    matching: MatchCriteria

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts(batch["text"], _SLICE_BYTES):
                if leaks := list(
                    self._leaks(self.matching.read(batch["text"][chunk].to_pylist()))
                ):
                    rows, items, starts, similarities = map(pa.array, zip(*leaks))
                    item_ids = self.items["item_id"].take(items).combine_chunks()
                    matches = batch[chunk].select(["row_key", "doc_id"]).take(rows)
                    matches = matches.append_column("item_id", item_ids)
                    matches = matches.append_column("first_word", starts)
                    yield matches.append_column("similarity", similarities)

    def _leaks(self, words: WordBatch) -> Iterator[tuple]:
        """Yield the best window for each matching (text, item) pair, taking the earliest on ties."""
        candidates = defaultdict(set)
        for row, item, start in self._candidates(words):
            candidates[row, item].add(start)
        for (row, item), candidate_starts in candidates.items():
            starts = np.array(sorted(candidate_starts))
            word_hashes = words.hashes[starts[0] : words.bounds[row + 1]]
            similarities = self._similarities(item, word_hashes, starts - starts[0])
            best = similarities.argmax()
            if similarities[best] >= self.matching.threshold:
                yield row, item, starts[best] - words.bounds[row], similarities[best]

    def _candidates(self, words: WordBatch) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item, start) for windows within the radius, truncated at the end of a text."""
        for offset in range(0, len(words.hashes), _WORDS_PER_STEP):
            span = slice(offset, offset + _WORDS_PER_STEP + self._lengths.max())
            chunk = WordBatch(
                words.hashes[span], words.lengths[span], words.bounds - offset
            )
            starts, lengths = self._screen.windows(chunk.hashes, _WORDS_PER_STEP)
            rows = np.searchsorted(chunk.bounds, starts, side="right") - 1
            stops = np.minimum(starts + lengths, chunk.bounds[rows + 1])
            for windows, items in self._index.search(
                _fingerprints(chunk, starts, stops)
            ):
                same_length = self._lengths[items] == lengths[windows]
                candidates = rows[windows], items, offset + starts[windows]
                yield from zip(*(column[same_length].tolist() for column in candidates))

    def _similarities(
        self, item: int, word_hashes: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Compute the item's weighted containment in each window in one pass. ``starts`` is sorted."""
        item_shingles, weights = (
            self.items[n][item].values.to_numpy() for n in ("shingles", "weights")
        )
        length = self._lengths[item]
        shingle_size = min(length, self.matching.shingle_words)
        shingles = shingle_hashes(
            word_hashes[: starts[-1] + length], shingle_size
        ).view(np.int64)
        indices = item_shingles.searchsorted(shingles).clip(max=len(item_shingles) - 1)
        positions = np.flatnonzero(item_shingles[indices] == shingles)
        positions = positions[np.argsort(indices[positions], kind="stable")]
        # Count only the first occurrence of each shingle within a window.
        min_starts = np.where(
            run_start_mask(indices[positions]), 0, np.roll(positions, 1) + 1
        )
        deltas = np.zeros(starts[-1] + length + 1, np.int64)
        hit_weights = weights[indices[positions]]
        np.add.at(
            deltas,
            np.maximum(positions + shingle_size - length, min_starts),
            hit_weights,
        )
        deltas[positions + 1] -= hit_weights
        return np.cumsum(deltas)[starts] / weights.sum()

    @cached_property
    def _lengths(self) -> np.ndarray:
        return self.items["n_words"].to_numpy()

    @cached_property
    def _index(self) -> HammingIndex:
        fingerprints = self.items["fingerprint"].to_numpy().view(np.uint64)
        return HammingIndex(fingerprints, self.matching.radius)

    @cached_property
    def _screen(self) -> "_Screen":
        return _Screen(self.items, self.matching)


class _Screen:
    """Window prefilter that stores the maximum normalized weight per (shingle, item length)."""

    def __init__(self, items: pa.Table, criteria: MatchCriteria):
        shingles, weights = (
            items[name].combine_chunks() for name in ("shingles", "weights")
        )
        counts = shingles.value_lengths().to_numpy()
        shingles = shingles.flatten().to_numpy()
        weights = weights.flatten().to_numpy()
        totals = np.repeat(
            np.add.reduceat(weights, lengths_to_offsets(counts)[:-1]), counts
        )
        shares = (weights / totals * _SHARE_SCALE).astype(np.int64) + 1
        lengths = np.repeat(items["n_words"].to_numpy(), counts)
        order = np.lexsort((-shares, lengths, shingles))
        order = order[run_start_mask(shingles[order]) | run_start_mask(lengths[order])]
        self._shingles = shingles[order]
        self._lengths = lengths[order]
        self._shares = shares[order]
        self._size = criteria.shingle_words
        self._sizes = distinct(lengths.clip(max=self._size))
        self._needed = max(1, int(criteria.threshold * _SHARE_SCALE))
        self._may_have = np.zeros(8 << len(order).bit_length(), bool)
        self._may_have[self._shingles & (len(self._may_have) - 1)] = True

    def windows(
        self, word_hashes: np.ndarray, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts (below ``limit``) and lengths of windows that may reach the threshold."""
        hits = (
            self._hits(shingle_hashes(word_hashes, size).view(np.int64))
            for size in self._sizes
        )
        positions, entries = map(np.concatenate, zip(*hits))
        # Pack the length into the high bits so hits sort by position, far from other lengths' hits.
        keys = self._lengths[entries] << _POSITION_BITS | positions
        order = np.argsort(keys)
        keys = keys[order]
        positions = positions[order]
        lengths = self._lengths[entries[order]]
        prefix_sums = lengths_to_offsets(self._shares[entries[order]])
        threshold_indices = np.searchsorted(
            prefix_sums[1:], prefix_sums[:-1] + self._needed
        )
        min_spans = np.append(keys, np.iinfo(np.int64).max)[threshold_indices] - keys
        # A window with this first hit starts after the previous hit and must span enough hits to match.
        slack = np.minimum(np.diff(keys, prepend=0) - 1, positions)
        slack = np.minimum(slack, np.maximum(lengths - self._size, 0) - min_spans).clip(
            min=-1
        )
        starts = expand_ranges(positions - slack, slack + 1)
        return starts[starts < limit], np.repeat(lengths, slack + 1)[starts < limit]

    def _hits(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero(
            self._may_have.take(shingles & (len(self._may_have) - 1))
        )
        low, high = (
            self._shingles.searchsorted(shingles[positions], s)
            for s in ("left", "right")
        )
        return np.repeat(positions, high - low), expand_ranges(low, high - low)


def _fingerprints(
    words: WordBatch, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    return window_fingerprints(
        words.hashes, words.lengths.clip(max=_MAX_VOTES), starts, stops
    )
