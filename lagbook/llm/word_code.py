"""A lossless variable-length byte encoding for words, so equal bytes imply equal words.

Every word ends in a *stopper*, a terminator byte that never occurs within a UTF-8 word. Common
words are encoded by frequency rank in at most three bytes. Other words are stored literally,
followed by a space.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lagbook.llm.spans import lengths_to_offsets, expand_ranges

# Whitespace other than the space character, and the bytes that UTF-8 never uses.
_STOPPER_BYTES = np.array(
    [*range(0x09, 0x0E), 0xC0, 0xC1, *range(0xF5, 0x100)], np.uint8
)
_IS_WORD_TERMINATOR = np.isin(np.arange(256), [ord(" "), *_STOPPER_BYTES])
_CONTINUER_BYTES = np.flatnonzero(~_IS_WORD_TERMINATOR).astype(np.uint8)
_CODES_BY_LENGTH = len(_STOPPER_BYTES) * len(_CONTINUER_BYTES) ** np.arange(3)

MAX_COMMON_WORDS = int(_CODES_BY_LENGTH.sum())


class PackedWords(NamedTuple):
    """A contiguous buffer of encoded words. Word ``n`` is ``data[bounds[n]:bounds[n + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def pack(cls, words: pa.DictionaryArray, common_words: pa.Array) -> Self:
        """Encode ``words``, given ``common_words`` sorted by descending frequency."""
        dictionary = words.dictionary.cast(pa.large_binary())
        ranks = pc.index_in(dictionary, common_words.cast(pa.large_binary()))
        space, empty = (pa.scalar(text, dictionary.type) for text in (b" ", b""))
        codes = pc.if_else(
            ranks.is_valid(),
            _encode_ranks(ranks.fill_null(0).to_numpy()),
            pc.binary_join_element_wise(dictionary, space, empty),
        )
        return cls(*_flatten_binary_array(codes.take(words.indices)))

    @classmethod
    def read(cls, strings: pa.Array) -> tuple[Self, np.ndarray]:
        """Parse packed strings, returning their words and the string boundaries as word offsets."""
        data, string_offsets = _flatten_binary_array(strings)
        word_offsets = np.concatenate(
            [[0], np.flatnonzero(_IS_WORD_TERMINATOR[data]) + 1]
        )
        return cls(data, word_offsets), np.searchsorted(word_offsets, string_offsets)

    def sizes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the size in bytes of each word range ``[start, stop)``."""
        return self.bounds[stops] - self.bounds[starts]

    def strings(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return one packed string for each word range ``[start, stop)``."""
        sizes = self.sizes(starts, stops)
        return _to_binary_array(
            self.data[expand_ranges(self.bounds[starts], sizes)], sizes
        )


def _encode_ranks(ranks: np.ndarray) -> pa.Array:
    rank_offsets = lengths_to_offsets(_CODES_BY_LENGTH)
    lengths = np.searchsorted(rank_offsets, ranks, side="right")
    prefix, last = np.divmod(ranks - rank_offsets[lengths - 1], len(_STOPPER_BYTES))
    first, second = np.divmod(prefix, len(_CONTINUER_BYTES))
    digits = np.column_stack(
        [_CONTINUER_BYTES[first], _CONTINUER_BYTES[second], _STOPPER_BYTES[last]]
    )
    return _to_binary_array(digits[np.arange(3, 0, -1) <= lengths[:, None]], lengths)


def _to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(lengths_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def _flatten_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    single_list = pa.LargeListArray.from_arrays([0, len(strings)], strings)
    data = pc.binary_join(single_list, pa.scalar(b"", strings.type))[0].as_buffer()
    return np.frombuffer(data, np.uint8), lengths_to_offsets(
        pc.binary_length(strings).to_numpy()
    )
