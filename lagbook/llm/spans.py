"""Vectorized helpers for index ranges and batched whitespace tokenization."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices of all ranges, concatenated in order."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking indices covered by a range. Ranges may overlap."""
    n_starts, n_stops = (
        np.bincount(bounds, minlength=size + 1) for bounds in (starts, stops)
    )
    return np.cumsum(n_starts - n_stops)[:size] > 0


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``lengths`` to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class WhitespaceTokens(NamedTuple):
    """Flattened words for a batch of texts. Text ``n`` spans ``bounds[n]`` to ``bounds[n + 1]``.

    Words are split on ASCII whitespace, with no normalization.
    """

    words: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(is_word),
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def without(self, starts: np.ndarray, stops: np.ndarray) -> Self:
        """Return a copy with the words in the given ranges removed."""
        keep_mask = ~coverage_mask(starts, stops, len(self.words))
        return self._replace(
            words=self.words.filter(keep_mask),
            bounds=lengths_to_offsets(keep_mask)[self.bounds],
        )

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        texts = pa.LargeListArray.from_arrays(self.bounds, self.words)
        return pc.binary_join(texts, pa.scalar(" ", self.words.type))
