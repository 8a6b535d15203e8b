import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lagbook.llm import jobs, joins
from lagbook.llm.hashing import shingle_hashes, word_hashes
from lagbook.llm.jobs_sql import REPEATED_PASSAGES_SQL
from lagbook.llm.substrings import remove_repeated_passages, fit_partitioner
from lagbook.llm.super_kmers import SuperKmerPartitioner
from lagbook.llm.word_code import PackedWords
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    has_clashing_columns,
    generate_text,
    split_on_whitespace,
    query_corpus,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_repeats(rows, window_size):
    """Return each row's start offsets of windows that also occur in a document with a lower ID."""
    tokenized = [(doc_id, split_on_whitespace(text)) for doc_id, text in rows]
    windows = [
        [tuple(w[i : i + window_size]) for i in range(len(w) - window_size + 1)]
        for _, w in tokenized
    ]
    min_id_by_window = {}
    for (doc_id, _), doc_windows in zip(rows, windows):
        for window in doc_windows if doc_id is not None else ():
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    return [
        [
            i
            for i, window in enumerate(doc_windows)
            if doc_id is not None and min_id_by_window[window] < doc_id
        ]
        for (doc_id, _), doc_windows in zip(rows, windows)
    ]


def brute_force_outcomes(rows, window_size):
    for (doc_id, text), starts in zip(rows, brute_force_repeats(rows, window_size)):
        words, removed_positions = split_on_whitespace(text), {
            start + offset for start in starts for offset in range(window_size)
        }
        removed_spans = (
            list(s)
            for is_removed, s in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        )
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, text, len(words), len(removed_positions), [
            (s[0], len(s)) for s in removed_spans
        ], kept_text


def assert_equals_brute_force(spark, rows, window_size):
    documents_df = with_conflicting_columns(table(spark, rows)).withColumn(
        "removed", F.lit("old")
    )
    result_rows = remove_repeated_passages(documents_df, window_size).collect()
    actual = [
        (*row[:2], row.n_words, row.n_removed, row.removed, row.kept_text)
        for row in result_rows
    ]
    assert_same_rows(actual, brute_force_outcomes(rows, window_size))
    assert all(map(has_clashing_columns, result_rows))


def run_partitioner(partitioner, rows, batch_size):
    doc_ids, texts = zip(*rows)
    input_table = pa.table(
        {"doc_id": doc_ids, "variant": [0] * len(rows), "text": texts}
    )
    return list(partitioner.ship(input_table.to_batches(batch_size)))


def test_word_codes_are_unique_and_boundaries_round_trip():
    vocabulary = [f"w{i}" for i in range(70_000)]
    words = pa.array([*vocabulary, "w", "\0", "ÿ", "😀", "w0w0", "x" * 5000, "w0"])
    packed = PackedWords.pack(words.dictionary_encode(), pa.array(vocabulary))
    codes = packed.strings(np.arange(len(words)), np.arange(len(words)) + 1).to_pylist()
    assert len(set(codes)) == len(words) - 1 and codes[0] == codes[-1]
    assert Counter(map(len, codes[:70_000])) == {1: 18, 2: 4266, 3: 65_716}
    split_points = np.array([0, 5, 5, 69_999, len(words)])
    restored, bounds = PackedWords.read(
        packed.strings(split_points[:-1], split_points[1:])
    )
    assert (
        bounds.tolist() == split_points.tolist()
        and restored.bounds.tolist() == packed.bounds.tolist()
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "ab", "b"]), max_size=25), min_size=1, max_size=8
    ),
    st.sampled_from([1, 2, 4, 7]),
    st.integers(1, 9),
    st.randoms(),
)
def test_repeats_are_independent_of_batch_size_and_tuning(
    texts, window_size, batch_size, rng
):
    rows = list(zip(rng.sample(range(-9, 9), len(texts)), map(" ".join, texts)))
    ngram_hashes = shingle_hashes(
        word_hashes(word.encode() for word in texts[0]), min(window_size, 3)
    )
    partitioner = SuperKmerPartitioner(
        window_size, pa.array(["b"]), pa.array(ngram_hashes.view(np.int64))
    )
    starts_by_id = {doc_id: [] for doc_id, _ in rows}
    if batches := run_partitioner(partitioner, rows, batch_size):
        sort_keys = [("bucket", "ascending"), ("doc_id", "ascending")]
        sorted_batches = (
            pa.Table.from_batches(batches).sort_by(sort_keys).to_batches(batch_size)
        )
        for repeats in partitioner.find_repeats(sorted_batches):
            for repeat in repeats.to_pylist():
                starts_by_id[repeat["doc_id"]] += range(repeat["start"], repeat["stop"])
    assert list(map(sorted, starts_by_id.values())) == brute_force_repeats(
        rows, window_size
    )


def test_packs_about_six_windows_per_super_kmer_and_emits_one_row_per_duplicate():
    text = generate_text(random.Random(1), 6000)
    rows = pa.concat_batches(
        run_partitioner(SuperKmerPartitioner(13), [(1, text), (2, text)], 2)
    ).to_pylist()
    assert 900 < len(rows) < 1100
    assert [(row["known"], row["packed"]) for row in rows if row["doc_id"] == 2] == [
        (5988, b"")
    ]


@pytest.mark.side_by_side
def test_fitted_partitioner_avoids_bucket_skew_from_boilerplate(spark):
    rng = random.Random(2)
    phrase = generate_text(rng, 9)
    passage = generate_text(rng, 40)
    rows = [
        (n, f" {generate_text(rng, 15)} ".join(["", phrase, passage, ""]))
        for n in range(1500)
    ]

    def get_max_bucket_size(partitioner):
        buckets = pa.concat_batches(run_partitioner(partitioner, rows, 500))["bucket"]
        return max(Counter(buckets.to_pylist()).values())

    assert get_max_bucket_size(SuperKmerPartitioner(13)) > 1400
    assert get_max_bucket_size(fit_partitioner(table(spark, rows), 13)) < 100
    assert_equals_brute_force(spark, rows, 13)


@pytest.mark.side_by_side
@pytest.mark.parametrize("size", [1, 13])
def test_edge_case_rows_and_duplicate_ids_match_brute_force(spark, size):
    rng = random.Random(3)
    base_text = generate_text(rng, 80)
    other_text = generate_text(rng, 30)
    twelve_words, thirteen_words = (
        " ".join(base_text.split()[20 : 20 + n]) for n in (12, 13)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base_text,
        twelve_words,
        thirteen_words.replace(" ", " \n"),
        thirteen_words.upper(),
    ]
    texts += [
        f"{other_text} {other_text}",
        *(apply_random_edits(rng, base_text, n) for n in range(8)),
    ]
    rows = [
        *enumerate(texts),
        (None, base_text),
        (None, thirteen_words),
        (90, base_text),
        (90, base_text),
        (90, other_text),
    ]
    unseen_text = generate_text(rng, 20)
    rows += [
        (91, f"one {unseen_text}"),
        (91, f"two {unseen_text}"),
        (2**62, unseen_text),
        (-(2**62), twelve_words),
    ]
    assert_equals_brute_force(spark, rng.sample(rows, len(rows)), size)


@pytest.mark.side_by_side
def test_searches_long_and_periodic_texts_without_truncation(spark):
    words = [f"w{i}" for i in range(150_000)]
    rows = [
        (1, " ".join(words[-13:])),
        (2, " ".join(words)),
        (3, "la " * 5000),
        (4, "la " * 9000),
    ]
    assert_equals_brute_force(spark, rows, 13)


def test_shuffle_join_fallback_matches_brute_force_and_splits_skewed_partition(
    spark, splits, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(4)
    passage = generate_text(rng, 20)
    rows = [(n, f"{generate_text(rng, 5)} {passage}") for n in range(100)] + [
        (500, passage)
    ] * 3000
    assert_equals_brute_force(spark, rows, 13)
    assert splits(remove_repeated_passages(table(spark, rows).repartition(8)))


@pytest.mark.side_by_side
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_null_or_empty_texts(spark, rows):
    assert_equals_brute_force(spark, rows, 13)


@pytest.mark.side_by_side
def test_sample_corpus_matches_reference_sql(spark, sample_book):
    actual = jobs.repeated_passages(spark, sample_book).collect()
    assert_same_rows(
        actual, query_corpus(sample_book, "documents", REPEATED_PASSAGES_SQL)
    )
    assert any(0 < row.n_removed < row.n_words for row in actual)
