"""Tests for tokenization, the token count cache and sequence packing."""

import os
import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lagbook.llm import jobs, packing
from lagbook.llm import tokenizer as tokenizer_module
from lagbook.llm.token_counts import TokenCountCache, count_tokens
from lagbook.llm.tokenizer import Tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    has_clashing_columns,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, tuples

PIECES = jobs.COUNTING_TOKENIZER
BYTES = jobs.PACKING_TOKENIZER
WORDS = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r.,'!\0\x1f\x85\xa0\u2003\u2029▁\u0301éßя確😀",
    *(
        "  ",
        "the",
        "The",
        "'s",
        "12",
        "...",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "<0x0A>",
    ),
]


@cache
def library(name):
    """Return a reference encoder that passes the whole text to the underlying tokenizer library."""
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    hf_tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [PIECES, BYTES, WORDS])
def test_encoding_with_word_cache_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizer_module, "_REMEMBERED_BYTES", 100_000)
    rng = random.Random(1)
    tokenizer = Tokenizer.load(name)
    for batch_size in (0, 1, 2, 1000, 1000, 1000):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14)))
            for _ in range(batch_size)
        ]
        sliced = pa.array(["before", *texts, "after"])[1:-1]
        assert tokenizer.encode(sliced).to_pylist() == list(map(library(name), texts))
    assert tokenizer.encode(pa.array(["", ""])).to_pylist() == [[], []]


@pytest.mark.side_by_side
def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    tokenizer = Tokenizer.load(PIECES)
    count_cache = TokenCountCache(spark, str(tmp_path), tokenizer)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (None, "x"),
        (9, generate_text(random.Random(1), 50_000)),
    ]

    def assert_token_counts(rows, tokenizer, name):
        documents_df = with_conflicting_columns(table(spark, rows))
        texts = [(doc_id, text or "") for doc_id, text in rows]
        expected = [
            (doc_id, len(text.encode()), len(library(name)(text)))
            for doc_id, text in texts
        ]
        assert_same_rows(
            count_tokens(documents_df, tokenizer, str(tmp_path)).collect(), expected
        )

    assert_token_counts([], tokenizer, PIECES)
    assert_token_counts(rows, tokenizer, PIECES)
    assert count_cache.read().count() == 7
    assert_token_counts([*rows, (10, "new"), (11, "new")], tokenizer, PIECES)
    assert count_cache.read().count() == 8
    assert_token_counts(rows[:7], Tokenizer.load(BYTES), BYTES)
    assert count_cache.read().count() == 8


@pytest.mark.side_by_side
def test_uses_cached_count_despite_duplicate_cache_entries(spark, tmp_path):
    tokenizer = Tokenizer.load(PIECES)
    entry_df = spark.sql("SELECT unhex(sha2('known', 256)) AS digest, 777L AS n_tokens")
    for _ in range(2):
        TokenCountCache(spark, str(tmp_path), tokenizer).append(entry_df)
    counts_df = count_tokens(table(spark, [(1, "known")]), tokenizer, str(tmp_path))
    assert tuples(counts_df) == [(1, 5, 777)]


@pytest.mark.side_by_side
def test_sample_corpus_token_counts_match_reference_tokenizer(spark, sample_book):
    documents = jobs.read_corpus_table(spark, sample_book, "documents").collect()
    counts = [
        (d.doc_id, len(d.text.encode()), len(library(PIECES)(d.text)))
        for d in documents
    ]
    expected = [(*row, row[2] > 4096) for row in counts]
    assert_same_rows(jobs.token_counts(spark, sample_book).collect(), expected)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_packer_selects_best_fit_bin_and_closes_fullest_bin(lengths, max_open_bins):
    packer, free_capacities = packing.BestFitPacker(20, max_open_bins), []
    for length in lengths:
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= length), default=20
        )
        if best_fit < 20:
            free_capacities.remove(best_fit)
        elif len(free_capacities) == max_open_bins and length < 20:
            free_capacities.remove(min(free_capacities))
        free_capacities += [best_fit - length] * (best_fit > length)
        assert packer.place(length)[1] == 20 - best_fit


def assemble_packed_sequences(chunks, capacity):
    """Assert that chunks are contiguous and within capacity, and return token counts by sequence."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*library(BYTES)(text or ""), 0], "<u4")
        ends = sorted(range(len(token_ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


@pytest.mark.side_by_side
def test_sample_corpus_packing_is_lossless_with_high_utilization(spark, sample_book):
    chunks = jobs.packing_plan(spark, sample_book).collect()
    rows = (
        jobs.read_corpus_table(spark, sample_book, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_pieces(rows, 2048)
    ]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    sequence_lengths = assemble_packed_sequences(chunks, 2048)
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)


@pytest.mark.side_by_side
def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (None, " a" * 15),
        (8, " a" * 16),
        (9, " a" * 31),
    ]
    documents_df = with_conflicting_columns(table(spark, rows))
    tokenizer = Tokenizer.load(BYTES)
    packed_df = packing.pack_documents(documents_df, tokenizer, capacity=16)
    chunks = packed_df.collect()
    assert_same_rows([chunk[:5] for chunk in chunks], expected_pieces(rows, 16))
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == assemble_packed_sequences(chunks, 16)
    assert all(
        sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )
    assert packing.pack_documents(documents_df.limit(0), tokenizer).collect() == []


@pytest.mark.side_by_side
def test_parallel_packing_is_independent_of_input_partitioning(spark):
    chunks_df = spark.range(6000).withColumn(
        "length", F.pmod(F.hash("id"), F.lit(90)) + 1
    )
    chunks_df = with_conflicting_columns(chunks_df).withColumn("offset", F.lit("old"))
    first_result, second_result = (
        packing.assign_chunks_to_sequences(
            chunks_df.repartition(n), 6000, 128, 64, 1000
        ).collect()
        for n in (2, 5)
    )
    assert (
        sorted(first_result) == sorted(second_result)
        and len(first_result) == 6000
        and has_clashing_columns(first_result[0])
    )
    sequence_lengths = assemble_packed_sequences(first_result, 128)
    assert sum(sequence_lengths.values()) > 0.97 * 128 * len(sequence_lengths)
