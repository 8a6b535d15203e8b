"""SimHash fingerprints for windows, and exact search within a Hamming radius."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from lagbook.llm.spans import lengths_to_offsets, coverage_mask, expand_ranges
from lagbook.llm.texts import slice_by_size

PAIRS_PER_STEP = 1 << 16

_BLOCKS, _BLOCK_BITS = 4, 16


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute the SimHash (Charikar, 2002) of each window of weighted features.

    Per-bit prefix sums process each feature once, regardless of how many windows contain it.
    """
    is_used = coverage_mask(starts, stops, len(hashes))
    bits = np.unpackbits(hashes[is_used].view(np.uint8)).reshape(-1, 64).view(np.int8)
    prefix_sums = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(
        (2 * bits - 1) * weights[is_used, None].astype(np.int32),
        axis=0,
        out=prefix_sums[1:],
    )
    offsets = lengths_to_offsets(is_used)
    return np.packbits(prefix_sums[offsets[stops]] > prefix_sums[offsets[starts]]).view(
        np.uint64
    )


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four 16-bit blocks.

    Fingerprints within ``radius`` of each other differ by at most ``radius // 4`` bits in at least
    one block. A query probes all values within that distance of its blocks, so no match is missed.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = (
            sum(1 << bit for bit in bits)
            for n_flips in range(radius // _BLOCKS + 1)
            for bits in combinations(range(_BLOCK_BITS), n_flips)
        )
        self._flips = np.fromiter(flip_masks, np.intp)
        keys = _get_block_keys(fingerprints)
        self._entries = np.argsort(keys) // _BLOCKS
        self._sizes = np.bincount(keys, minlength=_BLOCKS << _BLOCK_BITS)
        self._starts, self._is_used = lengths_to_offsets(self._sizes), self._sizes > 0

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and fingerprint indices for pairs within the radius. Pairs may repeat.

        Results come in bounded batches to limit memory when many queries and fingerprints match.
        """
        probes_per_query = _BLOCKS * len(self._flips)
        for query_slice in slice_by_size(
            np.full(len(queries), probes_per_query), 4 * PAIRS_PER_STEP
        ):
            keys = (
                _get_block_keys(queries[query_slice])[:, None] ^ self._flips
            ).ravel()
            probes = np.flatnonzero(self._is_used.take(keys))
            starts = self._starts[keys[probes]]
            sizes = self._sizes[keys[probes]]
            for chunk in slice_by_size(sizes, PAIRS_PER_STEP):
                query_indices = np.repeat(
                    query_slice.start + probes[chunk] // probes_per_query, sizes[chunk]
                )
                candidates = self._entries[expand_ranges(starts[chunk], sizes[chunk])]
                distances = np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints[candidates]
                )
                if len(matches := np.flatnonzero(distances <= self._radius)):
                    yield query_indices[matches], candidates[matches]


def _get_block_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return a key for each fingerprint block, combining the block's index and value."""
    blocks = fingerprints.view(np.uint16).reshape(-1, _BLOCKS)
    return (blocks + (np.arange(_BLOCKS) << _BLOCK_BITS)).ravel()
