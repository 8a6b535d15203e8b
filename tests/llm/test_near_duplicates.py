import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from lagbook.llm import hyperminhash, jobs
from lagbook.llm.components import connected_components
from lagbook.llm.families import TilePlanner
from lagbook.llm.jobs_sql import WORD_PAIR_CLASSES_SQL
from lagbook.llm.near_duplicates import (
    JaccardMatcher,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import (
    apply_random_edits,
    has_clashing_columns,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, tuples


def generate_overlapping_sets(rng, n_shared, n_exclusive):
    hashes = rng.integers(0, 2**64, n_shared + 2 * n_exclusive, np.uint64)
    return np.sort(hashes[: n_shared + n_exclusive]), np.sort(hashes[n_exclusive:])


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    bucket_three_hashes = [3 << 55 | 0b1_1010000001_1 << 40, 3 << 55 | 1 << 54]
    sketch = hyperminhash.registers(np.array(bucket_three_hashes, np.uint64))
    assert (
        np.flatnonzero(sketch).tolist() == [3]
        and sketch[3] == (3 + 1) << 10 | 0b1010000001
    )


@pytest.mark.parametrize("size", [500, 20_000])
def test_jaccard_estimate_corrects_for_random_collisions(size):
    rng = np.random.default_rng(1)
    collisions = []
    estimates = []
    sketches = np.array(
        [
            hyperminhash.registers(generate_overlapping_sets(rng, 0, size)[0])
            for _ in range(400)
        ]
    )
    for i in range(1, len(sketches)):
        sketch, others = sketches[i], sketches[:i]
        collisions.extend(np.count_nonzero((others == sketch) & (sketch > 0), axis=1))
        estimates.extend(
            hyperminhash.estimate_jaccard(sketch, size, others, np.full(i, size))[0]
        )
    expected = hyperminhash.expected_collisions(size, np.array([size]))[0]
    assert np.mean(collisions) == pytest.approx(expected, rel=0.06)
    assert abs(np.mean(estimates)) < 0.1 * expected / hyperminhash.BUCKETS


@pytest.mark.parametrize("own", [1, 3, 20, 100, 1000])
def test_sets_at_threshold_share_lsh_band_and_have_accurate_estimates(own):
    rng = np.random.default_rng(own)
    banding = hyperminhash.LshBanding(0.8)
    estimates = []
    for _ in range(500):
        left, right = map(
            hyperminhash.registers, generate_overlapping_sets(rng, 8 * own, own)
        )
        assert (banding.keys(left) == banding.keys(right)).any()
        sizes = np.array([9 * own])
        estimates.append(
            hyperminhash.estimate_jaccard(left, 9 * own, right[None], sizes)[0]
        )
    assert (
        np.mean(estimates) == pytest.approx(0.8, abs=0.005)
        and np.std(estimates) < 0.025
    )


def brute_force_clusters(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = set(
            zip(*(tokens[start:] for start in range(min(shingle_size, len(tokens)))))
        )
    clusters = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted((clusters[left_id], clusters[right_id]))
            clusters = {
                n: low if root == high else root for n, root in clusters.items()
            }
    return [(n, len(shingles[n]), root, n == root) for n, root in clusters.items()]


@pytest.fixture
def seats(monkeypatch):
    """Record the doc_id of every tile assignment made by TilePlanner.arrange."""
    assigned_ids = []
    original_arrange = TilePlanner.arrange

    def record_assignments(planner, members):
        verified_links, assignments = original_arrange(planner, members)
        assigned_ids.extend(row.doc_id for row in assignments.collect())
        return verified_links, assignments

    monkeypatch.setattr(TilePlanner, "arrange", record_assignments)
    return assigned_ids


def get_links_and_assignments(spark, rows, matcher, block_documents):
    """Return the verified links and tile assignments for documents in one candidate group."""
    documents = table(spark, rows)
    members = documents.selectExpr(
        "0L AS group", "doc_id", "doc_id AS label", "1D AS weight"
    )
    verified_links, assignments = TilePlanner(
        documents, matcher, block_documents
    ).arrange(members.distinct())
    return tuples(verified_links), tuples(assignments)


def test_clusters_near_threshold_match_brute_force_with_small_blocks(spark, seats):
    rng = random.Random(1)
    bases = [generate_text(rng, 100) for _ in range(3)]
    texts = [
        apply_random_edits(rng, rng.choice(bases), rng.randint(1, 7))
        for _ in range(240)
    ]
    texts += [f"{bases[0]} {generate_text(rng, rng.randint(5, 40))}" for _ in range(40)]
    words = generate_text(rng, 600).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 500, 10)]
    texts += rng.choices(texts, k=50)
    rows = list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))

    actual = near_duplicate_classes(
        table(spark, rows), JaccardMatcher(2), block_documents=8
    )
    assert_same_rows(actual.collect(), brute_force_clusters(rows, 2))
    assert seats


def test_documents_sharing_only_a_passage_are_not_assigned_to_tiles(spark, seats):
    rng = random.Random(5)
    passage = generate_text(rng, 150)
    texts = [f"{passage} {generate_text(rng, rng.randint(25, 40))}" for _ in range(400)]
    rows = list(
        enumerate([*texts, *(apply_random_edits(rng, text, 1) for text in texts[:10])])
    )
    actual = near_duplicate_classes(table(spark, rows), block_documents=4)
    assert_same_rows(actual.collect(), brute_force_clusters(rows, 5))
    next_words = [text.split()[150] for _, text in rows]
    assert seats and all(next_words.count(next_words[doc_id]) > 1 for doc_id in seats)


@pytest.mark.side_by_side
def test_tile_assignments_scale_linearly_for_group_with_shared_passage(spark):
    rng = random.Random(6)
    passage = generate_text(rng, 100)
    texts = [f"{passage} {generate_text(rng, rng.randint(15, 40))}" for _ in range(600)]
    rows = list(
        enumerate(
            version
            for text in texts
            for version in (text, apply_random_edits(rng, text, 1))
        )
    )
    small_count, large_count = (
        len(get_links_and_assignments(spark, rows[:n], JaccardMatcher(), 32)[1])
        for n in (600, 1200)
    )
    assert 1.7 * small_count < large_count < 2.3 * small_count


@pytest.mark.side_by_side
def test_randomly_edited_group_needs_far_fewer_assignments_than_all_block_pairs(spark):
    rng = random.Random(6)
    base = generate_text(rng, 100)
    rows = [(doc_id, apply_random_edits(rng, base, 5)) for doc_id in range(2400)]
    assert (
        len(get_links_and_assignments(spark, rows, JaccardMatcher(2), 32)[1])
        < 2400**2 / 32 / 4
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("changes", [(2, 3), (0, 4)])
def test_every_similar_pair_in_split_group_is_connected_or_shares_a_tile(
    spark, changes
):
    rng = random.Random(7)
    base = {f"w{i}" for i in range(30)}
    word_sets = []
    for _ in range(700):
        missing, extra = (
            rng.sample(range(30), rng.randint(*changes)) for _ in range(2)
        )
        word_sets.append(base - {f"w{n}" for n in missing} | {f"x{n}" for n in extra})
    verified_links, assignments = get_links_and_assignments(
        spark, list(enumerate(map(" ".join, word_sets))), JaccardMatcher(1), 4
    )

    def is_similar(left, right):
        return 5 * len(word_sets[left] & word_sets[right]) >= 4 * len(
            word_sets[left] | word_sets[right]
        )

    clusters = np.arange(len(word_sets))
    tiles = [{} for _ in word_sets]
    for left, right in verified_links:
        clusters[clusters == clusters[left]] = clusters[right]
    for tile, side, doc_id, _ in assignments:
        tiles[doc_id][tile] = side
    expected = [
        row[2] for row in brute_force_clusters(enumerate(map(" ".join, word_sets)), 1)
    ]
    assert verified_links and all(
        expected[left] == expected[right] for left, right in verified_links
    )
    for left, right in combinations(range(len(word_sets)), 2):
        if clusters[left] != clusters[right] and is_similar(left, right):
            assert any(
                tiles[right].get(tile) == -side for tile, side in tiles[left].items()
            )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("threshold", "ties"), [(0.8, 1), (0.7999999999999999, 1), (0.80001, 0)]
)
def test_tile_planner_handles_threshold_ties_and_duplicate_ids(spark, threshold, ties):
    common = "a b c d e f g h"
    rows = [
        (1, common),
        (2, f"{common} i j"),
        (4, f"{common} n"),
        (4, "o p q r s t u v w"),
    ]
    rows += [(5, ""), (6, ""), *((n, f"{common} k{n} l{n} m{n}") for n in range(5, 25))]
    verified_links, assignments = get_links_and_assignments(
        spark, rows, JaccardMatcher(1, threshold), 2
    )
    assert sorted(verified_links) == [(2, 1)] * ties + [(4, 1)] and assignments == []


@pytest.mark.side_by_side
def test_sample_corpus_clusters_match_reference_sql(spark, sample_book):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_book}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(WORD_PAIR_CLASSES_SQL).fetchall()
    assert_same_rows(jobs.word_pair_classes(spark, sample_book).collect(), expected)


@pytest.mark.side_by_side
def test_clustering_handles_edge_case_rows_and_threshold_ties(spark):
    rng = random.Random(2)
    long_text = " ".join(f"w{i}" for i in range(200_000))
    expected = {
        (1, None): (0, 1),
        (2, ""): (0, 2),
        (3, " \t\x0b"): (0, 3),
        (4, "Word"): (1, 4),
        (5, " word\n"): (1, 4),
        (6, "É"): (1, 6),
        (7, "é"): (1, 7),
        (8, "a b c d e"): (4, 8),
        (9, "a b c d e f"): (5, 8),
        (10, "a b c d"): (3, 10),
        (11, "a\xa0b c d e"): (3, 11),
        (12, long_text): (199_999, 12),
        (13, apply_random_edits(rng, long_text, 1)): (199_999, 12),
        (None, "word"): (1, None),
    }
    documents = with_conflicting_columns(table(spark, [*expected, (9, "a b c d e f")]))
    expected_rows = [
        (key[0], size, root, key[0] == root) for key, (size, root) in expected.items()
    ]
    actual = near_duplicate_classes(documents, JaccardMatcher(2)).collect()
    assert_same_rows(actual, [*expected_rows, (9, 5, 8, False)])


@pytest.mark.side_by_side
def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rng = random.Random(3)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    expected = [(1, text), (4, other_text), (5, None), (6, None), (None, text)]
    rows = [*expected, (1, text), (2, text), (3, apply_random_edits(rng, text, 2))]
    actual = drop_near_duplicates(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    assert_same_rows([row[:2] for row in actual], expected)
    assert all(map(has_clashing_columns, actual))


@pytest.mark.side_by_side
def test_drop_near_duplicates_handles_empty_table(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


@pytest.mark.side_by_side
def test_connected_components_on_shuffled_path_and_star_with_max_id_hub(spark):
    path = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((9999, leaf) for leaf in range(1000, 3000)),
        (500, 500),
    ]
    roots = connected_components(table(spark, edges, "one long, other long"))
    expected = [(node, 0) for node in range(1, 100)]
    assert sorted(tuples(roots)) == expected + [
        (n, 1000) for n in (*range(1001, 3000), 9999)
    ]
