"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, 2020).

The high bits of a hash select its bucket. A 16-bit register encodes each bucket's minimum hash like
a floating-point number: the leading-zero count and the ten bits after the first set bit.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lagbook.llm.hashing import HASH_BASE, mix64, run_start_mask

BUCKET_BITS = 9
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

_FLOAT_BITS = 53
_EXPONENT_SCALES = 0.5 ** np.arange(1, 33)


def registers(hashes: np.ndarray) -> np.ndarray:
    """Build a sketch from hashes sorted in ascending order. An empty bucket's register is 0."""
    buckets = (hashes >> (64 - BUCKET_BITS)).view(np.int64)
    is_bucket_min = run_start_mask(buckets)
    suffix_bits = (hashes[is_bucket_min] << BUCKET_BITS >> (64 - _FLOAT_BITS)) | 1
    fraction, bit_length = np.frexp(suffix_bits.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    sketch = np.zeros(BUCKETS, np.uint16)
    sketch[buckets[is_bucket_min]] = (
        _FLOAT_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return sketch


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate the number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. For each leading-zero count, two
    minima collide if they fall in the same one of its ``2**MANTISSA_BITS`` bins.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    survival = np.exp(-np.outer(rate + other_rates, _EXPONENT_SCALES))
    same_bin = ((survival - survival**2) * _EXPONENT_SCALES).sum(axis=1) / (
        1 << MANTISSA_BITS
    )
    return BUCKETS * same_bin * rate * other_rates / (rate + other_rates)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and occupied bucket count for each pair."""
    matches = np.count_nonzero((other_sketches == sketch) & (sketch != 0), axis=1)
    occupied = np.count_nonzero(other_sketches | sketch, axis=1)
    return (matches - expected_collisions(size, other_sizes)) / occupied, occupied


@dataclass(frozen=True)
class LshBanding:
    """Splits sketches into the longest LSH bands that meet a target false negative rate.

    Sets with similarity ``threshold`` share no band with probability about ``miss_chance``. The
    rate is much lower for more similar sets.
    """

    threshold: float
    miss_chance: float = 1e-7

    @cached_property
    def band_length(self) -> int:
        def meets_recall_target(length: int) -> bool:
            return (1 - self.threshold**length) ** (
                BUCKETS // length
            ) <= self.miss_chance

        return max(filter(meets_recall_target, range(1, BUCKETS + 1)), default=1)

    def keys(self, sketch: np.ndarray) -> np.ndarray:
        """Return one LSH key per band, or no keys for the empty set.

        Densification (Shrivastava, 2017) fills each empty bucket from the first occupied one in its
        own fixed random probe order, so that small sets do not all collide on empty buckets.
        """
        occupied = np.flatnonzero(sketch)
        if not len(occupied):
            return np.empty(0, np.int64)
        source_buckets = np.arange(BUCKETS, dtype=np.uint32)
        if len(occupied) < BUCKETS:
            source_buckets = self._lending_order[occupied].min(axis=0) % BUCKETS
        densified = (source_buckets << 16 | sketch[source_buckets]) * self._multipliers
        bands = densified[: BUCKETS - BUCKETS % self.band_length].reshape(
            -1, self.band_length
        )
        return bands.sum(axis=1).view(np.int64)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return mix64(np.arange(1, BUCKETS + 1, dtype=np.uint64) * HASH_BASE) | 1

    @cached_property
    def _lending_order(self) -> np.ndarray:
        """Densification priorities, indexed by (source bucket, target bucket).

        Each entry packs a random rank above the source index. A bucket ranks itself first.
        """
        random_bits = mix64(
            np.arange(1, BUCKETS**2 + 1, dtype=np.uint64) * HASH_BASE
        ).astype(np.uint32)
        ranks = (random_bits | 1).reshape(BUCKETS, BUCKETS) << BUCKET_BITS
        np.fill_diagonal(ranks, 0)
        return ranks | np.arange(BUCKETS, dtype=np.uint32)[:, None]
