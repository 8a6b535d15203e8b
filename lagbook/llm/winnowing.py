"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every k-gram of ``gram`` characters is hashed, and the minimum is selected from each sliding window
of ``window`` hashes. Two texts that share ``gram + window - 1`` consecutive characters are
therefore guaranteed to share a selected hash, whose positions locate the match in each text.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagbook.llm.hashing import HASH_BASE, code_points, mix64, run_start_mask
from lagbook.llm.texts import map_text

FINGERPRINT_SCHEMA = "struct<hashes: array<bigint>, positions: array<int>>"

_WINDOWS_PER_STEP = 1 << 15
# There are no case mappings or whitespace characters above this code point.
_MAX_CASEFOLD_CODE_POINT = 0x1E921


@dataclass(frozen=True)
class Winnower:
    """Selects fingerprint hashes from a text, ignoring whitespace and case."""

    gram: int = 24
    window: int = 41

    def __post_init__(self):
        if min(self.gram, self.window) < 1:
            raise ValueError("gram and window must be at least 1")

    @property
    def guarantee(self) -> int:
        """The minimum match length, excluding whitespace, that is guaranteed to be detected."""
        return self.gram + self.window - 1

    def __call__(self, text: str) -> dict[str, np.ndarray]:
        """Return the selected hashes in text order, with each k-gram's offset in code points."""
        characters = code_points(text)
        normalized = self._folding.take(characters, mode="clip")
        normalized = np.where(
            characters > _MAX_CASEFOLD_CODE_POINT, characters + 1, normalized
        )
        positions = np.flatnonzero(normalized)
        normalized = normalized[positions]
        hashes, gram_indices = [], []
        for start in range(
            0, max(1, len(normalized) - self.guarantee + 1), _WINDOWS_PER_STEP
        ):
            chunk_hashes = self.gram_hashes(
                normalized[start:][: _WINDOWS_PER_STEP + self.guarantee - 1]
            )
            min_indices = rightmost_minima(chunk_hashes, self.window)
            hashes.append(chunk_hashes[min_indices])
            gram_indices.append(min_indices + start)
        hashes = np.concatenate(hashes)
        gram_indices = np.concatenate(gram_indices)
        dedup_mask = run_start_mask(gram_indices)
        return {
            "hashes": hashes[dedup_mask].view(np.int64),
            "positions": positions[gram_indices[dedup_mask]].astype(np.int32),
        }

    def gram_hashes(self, characters: np.ndarray) -> np.ndarray:
        """Compute each k-gram's rolling polynomial hash as a rescaled difference of prefix sums."""
        if not len(characters):
            return np.empty(0, np.uint64)
        powers, inverses = self._powers
        gram_size = min(self.gram, len(characters))
        sums = np.zeros(len(characters) + 1, np.uint64)
        np.cumsum(characters * powers[: len(characters)], out=sums[1:])
        return mix64(
            (sums[gram_size:] - sums[:-gram_size]) * inverses[: len(sums) - gram_size]
        )

    @cached_property
    def _powers(self) -> tuple[np.ndarray, ...]:
        length = _WINDOWS_PER_STEP + self.guarantee
        bases = int(HASH_BASE), pow(int(HASH_BASE), -1, 1 << 64)
        return tuple(np.cumprod(np.full(length, base, np.uint64)) for base in bases)

    @cached_property
    def _folding(self) -> np.ndarray:
        """Lookup table by code point: 0 for whitespace, otherwise the lowercase code point + 1."""
        characters = map(chr, range(_MAX_CASEFOLD_CODE_POINT + 1))
        return np.array(
            [0 if c.isspace() else ord(c.lower()[0]) + 1 for c in characters], np.uint32
        )


def rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of the sliding-window minima, taking the rightmost on ties.

    Windows grow by doubling, so the cost is logarithmic in the window size.
    """
    window = min(window, len(hashes))
    minima = hashes
    indices = np.arange(len(hashes), dtype=np.int32)
    width = 1
    while width < window:
        step = min(width, window - width)
        right_is_min = minima[step:] <= minima[:-step]
        indices = np.maximum(indices[:-step], indices[step:] * right_is_min)
        minima = np.minimum(minima[step:], minima[:-step])
        width += step
    return indices[run_start_mask(indices)]


def fingerprint(text: Column | str, winnower: Winnower = Winnower()) -> Column:
    """Return the winnowed ``hashes`` of a whole text and their zero-based ``positions``.

    Null, empty or blank text yields no hashes. Any other text yields at least one: text shorter
    than a k-gram is hashed whole, and too few k-grams to fill a window count as a single window.
    """
    return map_text(winnower, FINGERPRINT_SCHEMA, text)


def fingerprint_documents(
    documents: DataFrame, winnower: Winnower = Winnower()
) -> DataFrame:
    """Add a ``fingerprint`` column, overwriting any existing column of that name.

    Rows are processed independently, so duplicates are kept and empty input gives empty output.
    """
    return documents.withColumn("fingerprint", fingerprint("text", winnower))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))
