import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lagbook.llm.hashing import code_points
from lagbook.llm.winnowing import (
    Winnower,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    rightmost_minima,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    has_clashing_columns,
    generate_text,
    table,
    with_conflicting_columns,
)


def brute_force_winnow(hashes, window_size):
    window_size = min(window_size, len(hashes))
    starts = range(len(hashes) - window_size + 1) if hashes else ()
    return sorted(
        {min(range(s, s + window_size), key=lambda i: (hashes[i], -i)) for s in starts}
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 4), max_size=60), st.integers(1, 20))
def test_selects_rightmost_minimum_of_each_window(hashes, window_size):
    positions = rightmost_minima(np.array(hashes, np.uint64), window_size)
    assert positions.tolist() == brute_force_winnow(hashes, window_size)


def test_long_text_fingerprint_matches_unchunked_brute_force():
    text = generate_text(random.Random(1), 15_000).replace(" ", "")
    winnower = Winnower(gram=3, window=9)
    ngram_lookup = {text[i : i + 3] for i in range(len(text) - 2)}
    ngram_lookup = {
        ngram: int(winnower.gram_hashes(code_points(ngram) + 1)[0])
        for ngram in ngram_lookup
    }
    hashes = [ngram_lookup[text[i : i + 3]] for i in range(len(text) - 2)]
    actual = winnower(text)
    assert actual["positions"].tolist() == brute_force_winnow(hashes, 9)
    assert actual["hashes"].view(np.uint64).tolist() == [
        hashes[i] for i in actual["positions"]
    ]


def test_detects_passage_of_guaranteed_length_at_correct_offset():
    rng, winnower = random.Random(2), Winnower()
    for _ in range(200):
        passage = generate_text(rng, 60).replace(" ", "")[: winnower.guarantee]
        texts = [
            f"😀 {generate_text(rng, rng.randint(0, 50))}{passage}{generate_text(rng, 9)}"
            for _ in range(2)
        ]
        left, right = (dict(zip(*winnower(text).values())) for text in texts)
        offsets = {
            left[shared_hash] - right[shared_hash]
            for shared_hash in left.keys() & right.keys()
        }
        assert texts[0].index(passage) - texts[1].index(passage) in offsets


def test_similarity_ignores_case_and_whitespace_and_decreases_with_edits(spark):
    rng = random.Random(3)
    prefix, suffix, unrelated_text = (generate_text(rng, 400) for _ in range(3))
    text = f"É {prefix} {suffix}"
    pairs = [
        (text, text.upper().replace(" ", "\n ")),
        (text, f"{prefix} {unrelated_text}"),
        (text, unrelated_text),
    ]
    pairs_df = table(spark, [*pairs, (None, " "), ("", "x")], "a string, b string")
    fingerprints_df = pairs_df.select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    similarities = [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(F.col("a"), F.col("b"))
        ).collect()
    ]
    assert similarities == [1, pytest.approx(1 / 3, abs=0.07), 0, 1, 0]


def test_fingerprints_all_edge_case_rows(spark):
    documents_df = table(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2)
    documents_df = with_conflicting_columns(documents_df).withColumn(
        "fingerprint", F.lit(0)
    )
    rows = fingerprint_documents(documents_df).collect()
    assert [bool(row.fingerprint.hashes) for row in rows] == [0, 0, 0, 1, 1, 1, 1] * 2
    assert rows[:7] == rows[7:] and all(map(has_clashing_columns, rows))
    assert fingerprint_documents(documents_df.limit(0)).collect() == []


def test_invalid_utf8_is_treated_as_replacement_character(spark):
    # Synthetic test data that is deliberately invalid UTF-8.
    invalid_utf8 = F.lit(b"caf\xff").cast("string")
    actual, expected = (
        spark.range(1)
        .select(fingerprint(invalid_utf8), fingerprint(F.lit("caf\ufffd")))
        .first()
    )
    assert actual == expected
