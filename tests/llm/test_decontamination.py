import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lagbook.llm import jobs, joins, simhash
from lagbook.llm.decontamination import (
    MatchCriteria,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from lagbook.llm.words import WordTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    has_clashing_columns,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, tuples

ITEM_SCHEMA = "item_id long, text string"
READER = WordTokenizer()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text("abAß_ ,1ﬁ確のＡ\0"), max_size=5))
def test_batch_tokenization_matches_per_text_regex(texts):
    cjk_ranges = r"぀-ヿ㐀-鿿"
    pattern = re.compile(rf"[^\W_{cjk_ranges}]+|[{cjk_ranges}]")
    tokens_per_text = [
        pattern.findall(unicodedata.normalize("NFKC", text).casefold())
        for text in texts
    ]
    expected = sum(tokens_per_text, [])
    words = READER(texts)
    assert np.diff(words.bounds).tolist() == list(map(len, tokens_per_text))
    assert words.lengths.tolist() == list(map(len, expected))
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@pytest.mark.parametrize("size", [1, 30, 9000])
def test_sliding_window_fingerprints_match_direct_computation(size):
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 20_000, np.uint64)
    weights = rng.integers(1, 9, 20_000)
    hashes[-5000:], weights[-5000:] = hashes[0], 8
    signed_weights = (
        2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    ).T * weights
    starts = np.array([*range(0, 20_000 - size, 397), 20_000 - size])
    fingerprints = simhash.window_fingerprints(hashes, weights, starts, starts + size)
    for start, fingerprint in zip(starts, fingerprints, strict=True):
        bits = signed_weights[:, start : start + size].sum(axis=1) > 0
        assert fingerprint == np.packbits(bits).view(np.uint64)[0]


@pytest.mark.parametrize("radius", [0, 3, 7, 10, 11, 15])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 17]) for n in range(4000)
    ]
    queries = np.tile(indexed, 20) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius)
    batches = simhash.HammingIndex(indexed, radius).search(queries)
    assert {pair for batch in batches for pair in zip(*batch)} == set(zip(*expected))


def test_skewed_hamming_index_returns_all_pairs_in_bounded_batches():
    indexed = np.full(700, 5, np.uint64)
    queries = np.full(900, 4, np.uint64)
    seen = np.zeros((len(queries), len(indexed)), bool)
    for query_indices, match_indices in simhash.HammingIndex(indexed, 3).search(
        queries
    ):
        assert len(query_indices) <= simhash.PAIRS_PER_STEP + len(indexed)
        seen[query_indices, match_indices] = True
    assert seen.all()


@pytest.mark.side_by_side
def test_finds_items_regardless_of_length_offset_and_shard(spark):
    rng = random.Random(1)
    items = [
        (length, generate_text(rng, length)) for length in (*range(8, 70), 300, 5000)
    ]
    rows, expected = [], []
    for item_id, text in items:
        offset = rng.choice([0, 5, 8180, 20_000])
        reformatted = text.upper().replace(" ", rng.choice([" ", "!! ", " | ", "\n"]))
        rows.append(
            (
                item_id,
                f"{generate_text(rng, offset)} {reformatted} {generate_text(rng, rng.choice([0, 40]))}",
            )
        )
        rows.append(
            (
                -item_id,
                f"{generate_text(rng, 50)} {text[: len(text) // 3]} {generate_text(rng, 50)}",
            )
        )
        expected.append((item_id, item_id, offset, 1.0))
    leaks = find_leaks(
        table(spark, rows), table(spark, items, ITEM_SCHEMA), part_bytes=20_000
    )
    assert_same_rows(leaks.drop("row_key").collect(), expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize(("changes", "radius"), [(1, 7), (3, 11)])
def test_finds_most_lightly_edited_items(spark, changes, radius):
    rng = random.Random(2)
    items = [
        (item_id, generate_text(rng, rng.randint(40, 60))) for item_id in range(100)
    ]
    rows = [
        (
            n,
            f"{generate_text(rng, 30)} {apply_random_edits(rng, t, changes)} {generate_text(rng, 30)}",
        )
        for n, t in items
    ]
    leaks_df = find_leaks(
        table(spark, rows),
        table(spark, items, ITEM_SCHEMA),
        MatchCriteria(radius=radius),
    )
    leaks = leaks_df.collect()
    assert len(leaks) >= 90 and all(
        r.doc_id == r.item_id and r.similarity < 1 for r in leaks
    )


@pytest.mark.side_by_side
def test_default_criteria_have_high_recall_against_brute_force(spark):
    def compute_containment(item, window):
        item_shingles, window_shingles = (
            set(zip(w, w[1:], w[2:])) for w in (item, window)
        )
        return len(item_shingles & window_shingles) / len(item_shingles)

    rng = random.Random(5)
    items = [
        (item_id, generate_text(rng, rng.randint(15, 120))) for item_id in range(400)
    ]
    rows, expected = [], set()
    for item_id, text in items:
        item = text.split()
        edited = apply_random_edits(rng, text, rng.randint(1, len(item) // 8))
        words = f"{generate_text(rng, 30)} {edited} {generate_text(rng, 30)}".split()
        rows.append((item_id, " ".join(words)))
        if any(
            compute_containment(item, words[start:][: len(item)]) >= 0.7
            for start in range(len(words))
        ):
            expected.add((item_id, item_id))
    leaks = find_leaks(table(spark, rows), table(spark, items, ITEM_SCHEMA))
    actual = set(tuples(leaks.select("doc_id", "item_id")))
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 250


def perturb_item(rng, item, how):
    """Return a copy of an item's words with substitutions, insertions, deletions or truncation."""
    words = list(item)
    n_edits = rng.randint(1, len(item) // 7)
    if how == "cut":
        return words[: -2 * n_edits]
    for index in sorted(rng.sample(range(len(item)), n_edits), reverse=True):
        words[index : index + (how != "insert")] = [f"{generate_text(rng, 1)}z"] * (
            how != "delete"
        )
    return words


@pytest.mark.side_by_side
@pytest.mark.parametrize("how", ["substitute", "insert", "delete", "cut"])
def test_perturbed_item_leaks_match_weighted_brute_force(spark, how):
    def get_shingles(words):
        return set(zip(words, words[1:], words[2:]))

    rng = random.Random(7)
    template = generate_text(rng, 8).split()
    items = [
        template * (n % 3) + generate_text(rng, rng.randint(15, 90)).split()
        for n in range(150)
    ]
    item_frequency = Counter(
        shingle for item in items for shingle in get_shingles(item)
    )
    rows, expected = [], {}
    for item_id, item in enumerate(items):
        prefix, suffix = (
            generate_text(rng, rng.choice([0, 30])).split() for _ in range(2)
        )
        words, item_shingles = prefix + perturb_item(
            rng, item, how
        ) + suffix, get_shingles(item)
        rows.append((item_id, " ".join(words)))
        overlaps = [
            item_shingles & get_shingles(words[start:][: len(item)])
            for start in range(len(words))
        ]
        *weights, total = (
            round(sum(1 / item_frequency[s] for s in shingles), 9)
            for shingles in (*overlaps, item_shingles)
        )
        if max(weights) / total >= 0.7:
            expected[item_id, item_id] = weights.index(max(weights)), pytest.approx(
                max(weights) / total
            )

    def collect_leaks(criteria):
        benchmark = table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
        leaks = find_leaks(table(spark, rows), benchmark, criteria).collect()
        return {
            (row.doc_id, row.item_id): (row.first_word, row.similarity) for row in leaks
        }

    assert collect_leaks(MatchCriteria(radius=31)) == expected
    default_matches = collect_leaks(MatchCriteria()).keys()
    assert (
        default_matches <= expected.keys()
        and len(default_matches) >= 0.95 * len(expected) > 80
    )


@pytest.mark.side_by_side
def test_matches_items_shorter_than_a_shingle_in_full_and_across_batch_boundaries(
    spark,
):
    rng = random.Random(8)
    items = [(1, "Xyzzy"), (2, "plugh twisty"), (3, generate_text(rng, 40))]
    rows = [(1, "xyzzy"), (2, "a plugh"), (3, "twisty a"), (4, "a Plugh, twisty b")]
    rows.append((5, f"{'w ' * 65_520}{items[2][1]}"))
    leaks = find_leaks(table(spark, rows), table(spark, items, ITEM_SCHEMA)).drop(
        "row_key"
    )
    assert sorted(tuples(leaks)) == [
        (1, 1, 0, 1.0),
        (4, 2, 1, 1.0),
        (5, 3, 65_520, 1.0),
    ]


@pytest.mark.side_by_side
def test_distinguishes_long_edited_item_from_text_with_same_vocabulary(spark):
    rng = random.Random(6)
    item = generate_text(rng, 3000)
    rows = [
        (1, generate_text(rng, 100_000)),
        (2, f"{generate_text(rng, 7000)} {apply_random_edits(rng, item, 250)}"),
    ]
    leaks = find_leaks(table(spark, rows), table(spark, [(9, item)], ITEM_SCHEMA))
    assert tuples(leaks.select("doc_id", "item_id")) == [(2, 9)]


@pytest.mark.side_by_side
def test_shared_template_alone_is_not_flagged(spark):
    rng = random.Random(3)
    template = generate_text(rng, 60)
    items = [(item_id, f"{template} {generate_text(rng, 6)}") for item_id in range(50)]
    rows = [(1, f"{template} {generate_text(rng, 6)}"), (2, items[7][1])]
    flags = flag_contaminated(table(spark, rows), table(spark, items, ITEM_SCHEMA))
    assert sorted(tuples(flags)) == [(1, False, 0.0, []), (2, True, 1.0, [7])]


@pytest.mark.parametrize("broadcast_bytes", [-1, joins.BROADCAST_BYTES])
def test_keeps_edge_case_rows_unless_contaminated(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    item = generate_text(random.Random(4), 20)
    cjk_item = "これは試験のために作った問題です"
    items = [(1, item), (1, item), (None, cjk_item), (3, None), (4, ""), (5, "x")]
    clean = [
        (doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS) if text != "x"
    ]
    clean += [(None, "clean"), (20, "clean"), (20, "clean")]
    rows = [*clean, (None, item), (20, item), (21, f"前の文。{cjk_item}。"), (22, "x")]
    documents = with_conflicting_columns(table(spark, rows))
    actual = drop_contaminated(
        documents, with_conflicting_columns(table(spark, items, ITEM_SCHEMA))
    ).collect()
    assert_same_rows([row[:2] for row in actual], clean)
    assert all(map(has_clashing_columns, actual))


@pytest.mark.side_by_side
def test_empty_tables_have_no_leaks(spark):
    assert (
        flag_contaminated(
            table(spark, []), table(spark, [(1, "a b c")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    flags = flag_contaminated(
        table(spark, [(1, "a b c")]), table(spark, [], ITEM_SCHEMA)
    )
    assert tuples(flags) == [(1, False, 0.0, [])]


@pytest.mark.side_by_side
def test_sample_corpus_contamination_matches_substring_search(spark, sample_book):
    documents, items = (
        jobs.read_corpus_table(spark, sample_book, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = {
        d.doc_id: sorted(
            i.item_id for i in items if i.text.casefold() in d.text.casefold()
        )
        for d in documents
    }
    actual = jobs.benchmark_contamination(spark, sample_book).collect()
    assert {row.doc_id: row.item_ids for row in actual} == expected and any(
        expected.values()
    )
