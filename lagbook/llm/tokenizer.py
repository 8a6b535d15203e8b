"""Apply pretrained tokenizers to Spark columns, without BOS/EOS tokens, padding or truncation.

Subword libraries spend most of their time repeating merges for the same words. If a vocabulary
cannot merge across word boundaries, each task encodes every distinct word once and assembles texts
from the cached results, which gives identical ids. Otherwise, texts are encoded whole.
"""

import hashlib
import os
import re
from dataclasses import dataclass, field
from functools import cached_property, partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column

from lagbook.llm.texts import map_slices, slice_texts

_IDS = pa.list_(pa.int32())
_REMEMBERED_BYTES = 16 << 20
_BYTES_PER_CALL = 8 << 10
# Matches a SentencePiece token that could span a `split_words` boundary. U+2581 represents a space.
_CUT = re.compile(r"[!-~\u00c0-\u07ff]▁|\n|[A-Za-z][.,]")


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into words (zero-copy). Return the words and each text's offset into them.

    Splits occur before a space or line feed that follows a visible one- or two-byte character, and
    before a period or comma that follows an ASCII letter.
    """
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & is_whitespace[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return words, np.searchsorted(bounds, offsets)


class _TokenizersLibrary:
    def __init__(self, definition: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        model = self._tokenizer.model
        pre_tokenizer = self._tokenizer.pre_tokenizer
        vocab = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self.prefix = ""
        self.separable = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, tokenizers.models.BPE)
            and not (
                model.continuing_subword_prefix
                or model.end_of_word_suffix
                or model.dropout
            )
            and vocab.keys() >= set(pre_tokenizer.alphabet())
            and not any(
                t.lstrip or t.rstrip or t.single_word for t in added_tokens.values()
            )
            and not any(
                re.search(r"[^!-~]|[.,]", token.content)
                for token in added_tokens.values()
            )
        )
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        if not self.separable:
            return pa.array(
                [encoding.ids for encoding in encode(texts.to_pylist())], _IDS
            )
        # Encoding the words as one sequence costs half as much as encoding each separately.
        # Byte-level tokens have one character per byte, so their lengths give the word boundaries.
        ids = np.array(
            encode([texts.to_pylist()], is_pretokenized=True)[0].ids, np.int32
        )
        word_ends = np.cumsum(pc.binary_length(texts).to_numpy())
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, side="right"
        )
        return pa.ListArray.from_arrays(np.append(0, offsets).astype(np.int32), ids)


class _SentencePieceLibrary:
    def __init__(self, definition: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        probe = " A  ﬁ\n\té "
        self.separable = (
            self._processor.normalize(probe) == f" {probe}".replace(" ", "▁")
            and "<0x00>" in pieces
            and not any(map(_CUT.search, pieces))
        )
        # SentencePiece prepends a space to every input, but only whole texts should get one.
        self.prefix = " "
        # To avoid it, prefix each word with a line feed, which never merges and is stripped later.
        self._lead = "\n" if self.separable else ""
        self._lead_tokens = len(self._processor.encode(self._lead))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        prefixed = [self._lead + text for text in texts.to_pylist()]
        encodings = self._processor.encode(prefixed, num_threads=1)
        return pa.array([ids[self._lead_tokens :] for ids in encodings], _IDS)


class _Encoder:
    """Wraps a tokenizer backend with a size-limited, per-task cache of encoded words."""

    def __init__(self, backend: _TokenizersLibrary | _SentencePieceLibrary):
        self._library = backend
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        if not self._library.separable:
            return self._encode_each(texts)
        if self._library.prefix:
            prefixed = pc.binary_join_element_wise(self._library.prefix, texts, "")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        words, text_offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _recall(self, words: pa.StringArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        cache_idx = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, self._encode_each(words.take(misses))])
        return self._ids.take(cache_idx)

    def _encode_each(self, texts: pa.StringArray) -> pa.ListArray:
        chunks = slice_texts(texts, _BYTES_PER_CALL)
        return pa.concat_arrays(
            [self._library.encode(texts[chunk]) for chunk in chunks]
        )


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer defined by a ``tokenizers`` ``.json`` or ``sentencepiece`` ``.model`` file."""

    suffix: str
    definition: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(path.suffix, path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of the tokenizer definition and its library version."""
        library = tokenizers if self.suffix == ".json" else sentencepiece
        release = f"{library.__name__} {library.__version__}\n".encode()
        return hashlib.sha256(release + self.definition).hexdigest()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids, with the library's default special-token handling."""
        return self._encoder.encode(texts.cast(pa.string()))

    def count(self, text: Column | str) -> Column:
        """Return the token count of the full text, or 0 if it is null or empty."""
        return map_slices(
            lambda batch: self.encode(batch).value_lengths(), "int", text
        ).cast("long")

    @cached_property
    def _encoder(self) -> _Encoder:
        # A Spark task gets one core, but by default the library starts a thread on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        backend_cls = (
            _TokenizersLibrary if self.suffix == ".json" else _SentencePieceLibrary
        )
        return _Encoder(backend_cls(self.definition))
