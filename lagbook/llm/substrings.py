"""Exact substring deduplication: remove passages that occur in any earlier document in the corpus.

1. Sample the corpus to find common words (which get short codes) and hot minimisers.
2. Split all texts into super-k-mers and partition them into buckets with a single shuffle.
3. Sort each bucket's windows to find duplicates, then join them back to the texts as ranges.

To limit skew, a passage shared by many documents is deduplicated to one copy within each batch,
and its windows are spread across dedicated buckets.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagbook.llm.hashing import run_start_mask, shingle_hashes
from lagbook.llm.joins import join_decisions, unique_column_name
from lagbook.llm.spans import WhitespaceTokens
from lagbook.llm.super_kmers import (
    MINIMISER_WORDS,
    REPEAT_SCHEMA,
    SHUFFLE_SCHEMA,
    SuperKmerPartitioner,
    hash_encoded_words,
)
from lagbook.llm.texts import content, map_slices, slice_texts, with_struct_fields
from lagbook.sources.workspace import materialize

# Size limits for the common-word and hot-minimiser lists sent to tasks, and for each listed word.
MAX_LIST_ENTRIES = 1 << 18
_MAX_COMMON_WORD_BYTES = 32
# Sample this fraction of the documents or roughly this many, whichever is larger.
_SAMPLE_SHARE, _SAMPLE_DOCUMENTS = 0.01, 10_000
# A minimiser is a hot key if it occurs at least this many times in the sample.
_HOT_KEY_THRESHOLD = 50

_SPAN_SCHEMA = "struct<start: bigint, length: bigint>"
_RESULT_SCHEMA = f"struct<n_words: bigint, n_removed: bigint, removed: array<{_SPAN_SCHEMA}>, kept_text: string>"


def remove_repeated_passages(documents: DataFrame, window_words: int = 13) -> DataFrame:
    """Add ``kept_text``, ``removed`` (spans), ``n_words`` and ``n_removed`` columns for each text.

    Words are split on ASCII whitespace and indexed from 0. A word is removed if it is in a window
    of ``window_words`` words that also occurs in a document with a smaller ``doc_id``. Windows are
    matched on the original input, before any removal. Remaining words are joined by single spaces.

    Null text is treated as empty, and long texts are searched in full. Repeats within a text or
    between rows with the same ID are ignored, and rows with a null ID are excluded from matching.
    Existing columns are preserved unless an output column has the same name. Empty input returns an
    empty DataFrame.
    """
    if window_words < 1:
        raise ValueError("a window needs a word")
    join_keys = [F.col("doc_id").cast("long"), _build_variant_key(documents)]
    texts = (
        documents.select(*join_keys, content("text"))
        .toDF("doc_id", "variant", "text")
        .dropna()
    )
    ranges = find_repeated_windows(texts, fit_partitioner(texts, window_words))

    temp_cols = [
        unique_column_name(documents, f"repeat_{name}") for name in ranges.columns
    ]
    with_ranges = join_decisions(
        documents,
        join_keys,
        ranges.toDF(*temp_cols),
        "left",
        8 * F.size(temp_cols[2]) + 32,
    )
    result = map_slices(
        lambda *arrays: _remove_windows(*arrays, window_words),
        _RESULT_SCHEMA,
        "text",
        *temp_cols[2:],
    )
    return with_struct_fields(with_ranges, result).drop(*temp_cols)


def find_repeated_windows(
    texts: DataFrame, partitioner: SuperKmerPartitioner
) -> DataFrame:
    """Return the ``starts`` and ``stops`` of repeated windows per ``doc_id`` and ``variant``."""
    shuffle_records = texts.mapInArrow(partitioner.ship, SHUFFLE_SCHEMA)
    buckets = shuffle_records.repartition("bucket").sortWithinPartitions(
        "bucket", "doc_id"
    )
    repeats = buckets.mapInArrow(partitioner.find_repeats, REPEAT_SCHEMA)
    # Merge adjacent ranges by dropping boundaries that are both a start and a stop.
    starts = F.collect_set("start")
    stops = F.collect_set("stop")
    return repeats.groupBy("doc_id", "variant").agg(
        F.sort_array(F.array_except(starts, stops)).alias("starts"),
        F.sort_array(F.array_except(stops, starts)).alias("stops"),
    )


def fit_partitioner(texts: DataFrame, window_words: int) -> SuperKmerPartitioner:
    """Build a partitioner from the common words and hot minimisers in a sample of ``texts``."""
    ngram_size = min(MINIMISER_WORDS, window_words)

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts(batch["text"]):
                yield from _count_words_and_ngrams(
                    WhitespaceTokens.of(batch["text"][chunk]).words, ngram_size
                )

    fraction = min(1.0, max(_SAMPLE_SHARE, _SAMPLE_DOCUMENTS / max(texts.count(), 1)))
    sample = texts.select("text").sample(fraction, seed=0)
    totals = sample.mapInArrow(count_terms, "word string, gram long, n long").groupBy(
        "word", "gram"
    )
    totals = totals.agg(F.sum("n").alias("n"))
    min_count = F.when(F.col("word").isNull(), _HOT_KEY_THRESHOLD).otherwise(2)
    totals = materialize(totals.filter(F.col("n") >= min_count), "sample-counts")

    def collect_most_common(column: str) -> pa.Array:
        ranked = (
            totals.dropna(subset=column)
            .orderBy(F.desc("n"), column)
            .limit(MAX_LIST_ENTRIES)
        )
        return ranked.toArrow()[column].combine_chunks()

    return SuperKmerPartitioner(
        window_words, collect_most_common("word"), collect_most_common("gram")
    )


def _count_words_and_ngrams(
    words: pa.Array, ngram_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield a batch's counts for short words and for n-grams that occur more than once."""
    encoded = words.cast(pa.string()).dictionary_encode()
    vocabulary = encoded.dictionary
    counts = np.bincount(encoded.indices.to_numpy())
    columns = {
        "word": vocabulary,
        "gram": pa.nulls(len(counts), pa.int64()),
        "n": counts,
    }
    is_short = pc.binary_length(vocabulary).to_numpy() <= _MAX_COMMON_WORD_BYTES
    yield pa.record_batch(columns).filter(is_short)
    ngrams, counts = np.unique(
        shingle_hashes(hash_encoded_words(encoded), ngram_size), return_counts=True
    )
    columns = {
        "word": pa.nulls(len(counts), pa.string()),
        "gram": ngrams.view(np.int64),
        "n": counts,
    }
    yield pa.record_batch(columns).filter(counts > 1)


def _build_variant_key(documents: DataFrame) -> Column:
    """Distinguish texts that share an ID. If IDs are unique, a constant avoids shuffling a hash."""
    duplicate_ids = (
        documents.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
    )
    return F.lit(0).cast("long") if duplicate_ids.isEmpty() else F.xxhash64("text")


def _remove_windows(
    texts: pa.Array, starts: pa.Array, stops: pa.Array, window_words: int
) -> pa.Array:
    """Remove the words covered by each text's window ranges."""
    tokens = WhitespaceTokens.of(texts)
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(starts).fill_null(0).to_numpy()
    )
    start = starts.flatten().to_numpy().astype(np.int64)
    end = stops.flatten().to_numpy().astype(np.int64) + window_words - 1
    # Disjoint window ranges can still cover adjacent or overlapping words, so merge their spans.
    is_new_span = run_start_mask(text_indices) | (start > np.roll(end, 1))
    text_indices = text_indices[is_new_span]
    start = start[is_new_span]
    end = end[np.roll(is_new_span, -1)]
    kept_tokens = tokens.without(
        tokens.bounds[text_indices] + start, tokens.bounds[text_indices] + end
    )
    spans = pa.StructArray.from_arrays([start, end - start], ["start", "length"])
    columns = {
        "n_words": tokens.counts,
        "n_removed": tokens.counts - kept_tokens.counts,
        "removed": pa.ListArray.from_arrays(
            np.searchsorted(text_indices, range(len(texts) + 1)), spans
        ),
        "kept_text": kept_tokens.joined(),
    }
    return pa.record_batch(columns).to_struct_array()
