"""Vectorized tokenization of text batches into word hashes, avoiding a Python object per word."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from lagbook.llm.hashing import code_points, mix64

_GAP, _LETTER, _WHOLE_WORD = range(3)
# Kana and Han characters, which are written without spaces.
_KANA_HAN_RANGES = slice(0x3040, 0x3100), slice(0x3400, 0xA000)


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts. Text ``n`` spans ``bounds[n]:bounds[n + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


class WordTokenizer:
    """Splits text into alphanumeric tokens after NFKC normalization and case folding.

    Each Kana or Han character is a separate token.
    """

    def __call__(self, texts: Sequence[str]) -> WordBatch:
        normalized = [
            f" {unicodedata.normalize('NFKC', text).casefold()}" for text in texts
        ]
        characters = code_points("".join(normalized) + " ")
        char_classes = self._kinds.take(characters)
        in_word = char_classes != _GAP
        is_letter = char_classes == _LETTER
        is_boundary = ~(is_letter[:-1] & is_letter[1:])
        starts = np.flatnonzero(is_boundary & in_word[1:])
        lengths = np.flatnonzero(is_boundary & in_word[:-1]) - starts

        # Hash each word by summing the hashes of its (position, character) pairs.
        word_offsets = np.cumsum(lengths) - lengths
        positions = np.arange(lengths.sum()) - np.repeat(word_offsets, lengths)
        char_hashes = mix64((positions << 32 | characters[in_word]).view(np.uint64))
        bounds = np.searchsorted(starts, np.cumsum([0, *map(len, normalized)]))
        return WordBatch(np.add.reduceat(char_hashes, word_offsets), lengths, bounds)

    @cached_property
    def _kinds(self) -> np.ndarray:
        all_chars = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        char_classes = np.strings.isalnum(all_chars).astype(np.uint8)
        for script_range in _KANA_HAN_RANGES:
            char_classes[script_range] = _WHOLE_WORD
        return char_classes
