"""Find repeated word windows by super-k-mer partitioning (Deorowicz et al., 2015).

A window's *minimiser* is its word n-gram with the lowest hash. It serves as the bucket key, so
identical windows land in the same bucket. Consecutive windows usually share a minimiser and are
shuffled as one packed string, a *super-k-mer*, so each word is shuffled about three times rather
than once per window. Hashes are only used for bucketing; windows are compared byte for byte.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lagbook.llm.hashing import run_start_mask, shingle_hashes, word_hashes
from lagbook.llm.spans import WhitespaceTokens, expand_ranges
from lagbook.llm.texts import SLICE_BYTES, slice_by_size, slice_texts
from lagbook.llm.word_code import PackedWords

MINIMISER_WORDS = 3

# Consecutive windows from word offset ``start``: either ``packed`` or a count of ``known`` repeats.
SHUFFLE_SCHEMA = (
    "variant long, known int, start int, doc_id long, bucket int, packed binary"
)
# A range of repeated windows, starting at the word offsets in [``start``, ``stop``).
REPEAT_SCHEMA = "doc_id long, variant long, start int, stop int"

_LOWEST_PRIORITY_HASH = np.iinfo(np.uint64).max
# Caps the super-k-mer length for periodic text, where the minimiser never changes.
_MAX_WINDOWS = 1024


def hash_encoded_words(words: pa.DictionaryArray) -> np.ndarray:
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return word_hashes(vocabulary)[words.indices.to_numpy()]


@dataclass(frozen=True)
class SuperKmerPartitioner:
    """Splits texts into super-k-mers and finds the repeated windows within each bucket.

    ``common_words`` get short codes. ``common_grams`` holds the hashes of frequent n-grams that
    would cause bucket skew if used as minimisers. Neither affects which windows are found.
    """

    window_words: int
    common_words: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    common_grams: pa.Array = field(default_factory=lambda: pa.array([], pa.int64()))

    def ship(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert rows of ``doc_id``, ``variant`` and ``text`` to ``SHUFFLE_SCHEMA`` rows."""
        for batch in batches:
            keys = np.column_stack([batch["doc_id"], batch["variant"]])
            sorted_batch = batch.take(np.unique(keys, axis=0, return_index=True)[1])
            for chunk in slice_texts(sorted_batch["text"]):
                yield from self._shipments(sorted_batch[chunk])

    def find_repeats(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Convert ``SHUFFLE_SCHEMA`` rows, sorted by bucket then id, to ``REPEAT_SCHEMA`` rows.

        When a bucket spans batches, only its distinct windows are carried over, regardless of the
        number of duplicates.
        """
        carryover = []
        for batch in batches:
            is_known = batch["known"].to_numpy() > 0
            known = batch.filter(is_known)
            packed = batch.filter(~is_known)
            yield _build_repeats_batch(
                known, known["start"].to_numpy(), known["known"].to_numpy()
            )
            for chunk in slice_texts(packed["packed"]) if len(packed) else ():
                repeats, *carryover = self._count(
                    pa.concat_batches([*carryover, packed[chunk]])
                )
                yield repeats

    def _shipments(self, texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Build shuffle batches from texts sorted by id.

        A super-k-mer shared by several documents is only sent for the lowest id. The others are
        marked as known repeats.
        """
        tokens = WhitespaceTokens.of(texts["text"])
        n_windows = np.maximum(tokens.counts - self.window_words + 1, 0)
        if not n_windows.any():
            return
        words = tokens.words.dictionary_encode()
        windows = expand_ranges(tokens.bounds[:-1], n_windows)
        row_idx = np.repeat(np.arange(len(texts)), n_windows)
        buckets = self._buckets(hash_encoded_words(words))[windows]
        word_offsets = windows - tokens.bounds[row_idx]
        run_starts = np.flatnonzero(
            run_start_mask(buckets) | (word_offsets % _MAX_WINDOWS == 0)
        )
        counts = np.diff(run_starts, append=len(windows))
        starts = windows[run_starts]
        stops = windows[run_starts] + counts + self.window_words - 1

        packed = PackedWords.pack(words, self.common_words)
        for chunk in slice_by_size(packed.sizes(starts, stops), 2 * SLICE_BYTES):
            super_kmers = packed.strings(starts[chunk], stops[chunk])
            first_windows = run_starts[chunk]
            ids = texts["doc_id"].to_numpy()[row_idx[first_windows]]
            is_known = ids > ids[pc.index_in(super_kmers, super_kmers).to_numpy()]
            columns = {
                "variant": texts["variant"].take(row_idx[first_windows]),
                "known": (counts[chunk] * is_known).astype(np.int32),
                "start": word_offsets[first_windows].astype(np.int32),
                "doc_id": ids,
                "bucket": np.where(
                    is_known, ids, buckets[first_windows].view(np.int64)
                ).astype(np.int32),
                "packed": pc.if_else(is_known, b"", super_kmers.cast(pa.binary())),
            }
            yield _merge_adjacent_repeats(pa.record_batch(columns), starts[chunk])

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's minimiser hash, or its own hash if all its n-grams are common."""
        ngram_size = min(MINIMISER_WORDS, self.window_words)
        min_hashes = shingle_hashes(hashes, ngram_size)
        is_common = pc.is_in(min_hashes.view(np.int64), self.common_grams)
        min_hashes[is_common.to_numpy(zero_copy_only=False)] = _LOWEST_PRIORITY_HASH
        for _ in range(self.window_words - ngram_size):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        return np.where(
            min_hashes == _LOWEST_PRIORITY_HASH,
            shingle_hashes(hashes, self.window_words),
            min_hashes,
        )

    def _count(self, batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Return a batch's repeats and one carryover row per distinct window in its last bucket."""
        batch = batch.filter(_multi_doc_bucket_mask(batch))
        words, bounds = PackedWords.read(batch["packed"])
        n_windows = np.diff(bounds) - self.window_words + 1
        positions = expand_ranges(bounds[:-1], n_windows)
        row_idx = np.repeat(np.arange(len(batch)), n_windows)
        windows = words.strings(positions, positions + self.window_words)

        # The sort is stable, so each run of identical windows starts with the lowest id.
        order = pc.sort_indices(windows).to_numpy().view(np.int64)
        sorted_windows = windows.take(order)
        ids = batch["doc_id"].to_numpy()[row_idx[order]]
        is_first = np.append(
            True, pc.not_equal(sorted_windows[1:], sorted_windows[:-1])
        )
        repeated = np.sort(order[ids > ids[is_first][np.cumsum(is_first) - 1]])

        is_run_start = run_start_mask(
            repeated - np.arange(len(repeated))
        ) | run_start_mask(row_idx[repeated])
        counts = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        run_starts = repeated[is_run_start]
        source_rows = batch.take(row_idx[run_starts])
        starts = (
            source_rows["start"].to_numpy()
            + positions[run_starts]
            - bounds[row_idx[run_starts]]
        )

        buckets = batch["bucket"].to_numpy()
        distinct = np.sort(order[is_first])
        carryover_idx = distinct[buckets[row_idx[distinct]] == buckets[-1]]
        carryover = batch.drop_columns("packed").take(row_idx[carryover_idx])
        packed = windows.take(carryover_idx).cast(batch["packed"].type)
        return _build_repeats_batch(
            source_rows, starts, counts
        ), carryover.append_column(batch.field("packed"), packed)


def _multi_doc_bucket_mask(batch: pa.RecordBatch) -> np.ndarray:
    """Flag rows in buckets with multiple ids, and in the last bucket, which may be incomplete."""
    bounds = np.append(
        np.flatnonzero(run_start_mask(batch["bucket"].to_numpy())), len(batch)
    )
    ids = batch["doc_id"].to_numpy()
    is_candidate = (ids[bounds[:-1]] != ids[bounds[1:] - 1]) | (
        bounds[1:] == len(batch)
    )
    return np.repeat(is_candidate, np.diff(bounds))


def _merge_adjacent_repeats(
    batch: pa.RecordBatch, positions: np.ndarray
) -> pa.RecordBatch:
    """Merge adjacent known repeats, so a fully duplicated text needs only one row."""
    known = batch["known"].to_numpy()
    starts = batch["start"].to_numpy()
    is_continuation = (
        (known > 0) & (starts > 0) & (positions == np.roll(positions + known, 1))
    )
    is_continuation[0] = False
    run_starts = np.flatnonzero(~is_continuation)
    totals = pa.array(np.add.reduceat(known, run_starts), pa.int32())
    return batch.take(run_starts).set_column(
        batch.schema.names.index("known"), "known", totals
    )


def _build_repeats_batch(
    batch: pa.RecordBatch, starts: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    bounds = {
        "start": starts.astype(np.int32),
        "stop": (starts + counts).astype(np.int32),
    }
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "variant": batch["variant"], **bounds}
    )
