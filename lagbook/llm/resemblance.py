"""Near-duplicate matching by Jaccard similarity, for a few hundred documents per task."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from lagbook.llm.hashing import distinct, shingle_hashes, word_hashes
from lagbook.llm.hyperminhash import LshBanding, estimate_jaccard, registers
from lagbook.llm.texts import map_text

_SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: binary, registers: binary, bands: array<bigint>>"
# Skip verification if a pair's estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle size forms a single shingle, and a text with no words matches nothing.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )

    @cached_property
    def exact_threshold(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact comparison at the boundary."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    def shingles(self, text: str) -> np.ndarray:
        words = word_hashes(text.encode().lower().split())
        return distinct(shingle_hashes(words, self.shingle_words))

    def sketch(self, text: Column | str) -> Column:
        """Compute a text's ``n_shingles``, shingle set ``digest``, ``registers`` and ``bands``."""

        def compute_sketch(text: str) -> tuple:
            shingles = self.shingles(text)
            sketch = registers(shingles)
            digest = xxhash.xxh3_128_digest(shingles.tobytes())
            return (
                len(shingles),
                digest,
                sketch.astype("<u2").tobytes(),
                self._banding.keys(sketch),
            )

        return map_text(compute_sketch, _SKETCH_SCHEMA, text)

    def link(self, tile: pa.Table) -> pa.Table:
        """Merge the clusters (``label``) of near duplicates within a bounded set of documents.

        Two documents are compared if their ``side`` values sum to 0, they share an LSH band, and
        they are in different clusters. Candidates are verified in descending order of estimated
        similarity, so a large group of duplicates costs about one verification per document.
        """
        shingle_sets = [self.shingles(text.as_py()) for text in tile["text"]]
        non_empty = np.flatnonzero([len(shingles) for shingles in shingle_sets])
        shingle_sets = [shingle_sets[index] for index in non_empty]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        sketches = np.array([registers(shingles) for shingles in shingle_sets])
        bands = np.array([self._banding.keys(sketch) for sketch in sketches])
        labels, sides = (tile[name].to_numpy()[non_empty] for name in ("label", "side"))
        clusters = labels.copy()
        for i in range(1, len(shingle_sets)):
            candidates = np.flatnonzero(
                (clusters[:i] != clusters[i]) & (sides[:i] == -sides[i])
            )
            candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
            if not len(candidates):
                continue
            estimates = estimate_jaccard(
                sketches[i], sizes[i], sketches[candidates], sizes[candidates]
            )
            for j in candidates[self._worth_verifying(*estimates)]:
                if clusters[i] != clusters[j] and self._confirms(
                    shingle_sets[i], shingle_sets[j]
                ):
                    lower, higher = sorted((clusters[i], clusters[j]))
                    clusters[clusters == higher] = lower
        is_merged = labels != clusters
        return pa.table({"label": labels[is_merged], "root": clusters[is_merged]})

    def _worth_verifying(
        self, estimates: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        std_error = (
            np.sqrt(self.threshold * (1 - self.threshold) / buckets) + 1 / buckets
        )
        candidates = np.flatnonzero(
            estimates >= self.threshold - _STANDARD_ERRORS * std_error
        )
        return candidates[np.argsort(-estimates[candidates])]

    def _confirms(self, left: np.ndarray, right: np.ndarray) -> bool:
        n_shared = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        numerator, denominator = self.exact_threshold
        return denominator * int(n_shared) >= numerator * int(
            len(left) + len(right) - n_shared
        )

    @cached_property
    def _banding(self) -> LshBanding:
        return LshBanding(self.threshold)
