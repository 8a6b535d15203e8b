import random
from fractions import Fraction
from itertools import groupby, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lagbook.llm import periodic_runs
from lagbook.llm.periodic_runs import (
    find_all_runs,
    find_periodic_runs,
    max_exponent_run,
)
from lagbook.llm.suffix_array import SuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    has_clashing_columns,
    generate_text,
    split_on_whitespace,
    table,
    with_conflicting_columns,
)

# Concatenate a few short repeated patterns to generate nested and overlapping runs.
pieces = st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 6))
repetitive_sequences = st.lists(pieces, max_size=6).map(
    lambda patterns: sum((p * n for p, n in patterns), [])
)


def brute_force_runs(words, min_length=2, min_exponent=2):
    runs = {}
    for period in range(1, int(len(words) / min_exponent) + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_length, min_exponent * period):
                runs.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in runs.items()), key=lambda r: (r[0], r[2])
    )


def reference_collapse_runs(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def list_all_runs(symbols):
    return list(
        zip(*(values.tolist() for values in find_all_runs(np.array(symbols, np.int64))))
    )


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@settings(deadline=None)
@given(repetitive_sequences)
def test_suffix_array_matches_sorted_suffixes(symbols):
    symbols = [-1, *symbols, -2]
    suffix_array = SuffixArray(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array.order]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert suffix_array.rank[suffix_array.order].tolist() == list(range(len(symbols)))
    assert suffix_array.lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


@settings(deadline=None, max_examples=300)
@given(repetitive_sequences, st.integers(1, 4))
def test_nested_runs_match_brute_force(symbols, n_repeats):
    assert list_all_runs(symbols * n_repeats) == brute_force_runs(symbols * n_repeats)


def test_runs_match_brute_force_for_all_short_binary_sequences():
    for symbols in (
        word for size in range(10) for word in product((0, 1), repeat=size)
    ):
        assert list_all_runs(symbols) == brute_force_runs(symbols)


def test_fibonacci_word_runs_match_brute_force_with_small_batches(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_SUFFIXES_AT_ONCE", 50)
    assert list_all_runs(fibonacci_word(900)) == brute_force_runs(fibonacci_word(900))


@pytest.mark.side_by_side
@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (5, 2.5)])
def test_texts_in_same_batch_are_processed_independently(spark, limits):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a",
        "a a a a a",
        "a\ta\na\x0ba\x0ca\ra",
        "A a A a a\xa0a a",
    ]
    texts += [
        "x y " * 4 + "z " * 8 + "x y " * 4,
        "n n n n n n m " * 4,
        "a b " * 6 + "c " * 6,
    ]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(30)]
    texts += [
        f"{generate_text(rng, 9)} {(generate_text(rng, n) + ' ') * 4}"
        for n in (1, 2, 30)
    ]
    documents_df = with_conflicting_columns(
        table(spark, [(None, text) for text in texts])
    )
    runs_df = find_periodic_runs(
        documents_df.withColumn("runs", documents_df.text), *limits
    )
    rows = runs_df.withColumn("best", max_exponent_run("runs")).collect()
    assert [row.text for row in rows] == texts and all(map(has_clashing_columns, rows))
    for row in rows:
        words = split_on_whitespace(row.text)
        expected_runs = brute_force_runs(words, *limits)
        assert (row.runs, row.collapsed) == (
            expected_runs,
            reference_collapse_runs(words, expected_runs),
        )
        assert (
            row.n_words
            == len(words)
            == row.n_dropped + len(split_on_whitespace(row.collapsed))
        )
        assert row.best == max(
            expected_runs, key=lambda run: Fraction(*run[1:]), default=None
        )


@pytest.mark.side_by_side
def test_collapses_long_texts_with_short_and_long_periods(spark):
    passage = " ".join(f"w{i}" for i in range(50_000))
    rows = [
        (1, "go " * 300_000 + "stop"),
        (2, f"title {passage} {passage} {passage} {passage} w0"),
    ]
    first, second = find_periodic_runs(table(spark, rows)).collect()
    assert (first.runs, first.collapsed) == ([(0, 300_000, 1)], "go stop")
    assert (second.runs, second.collapsed) == (
        [(1, 200_001, 50_000)],
        f"title {passage}",
    )


@pytest.mark.side_by_side
def test_handles_empty_input_and_rejects_invalid_min_exponent(spark):
    assert find_periodic_runs(table(spark, [])).collect() == []
    assert find_periodic_runs(table(spark, [(1, None)])).collect() == [
        (1, None, 0, 0, [], "")
    ]
    with pytest.raises(ValueError, match="twice"):
        find_periodic_runs(table(spark, []), min_exponent=1.5)
