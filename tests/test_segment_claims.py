"""Saved queries prune stored claims by segment and year without dropping matching rows."""

import pytest

from lagbook import Book
from lagbook.operators.payments import first_paid_claims
from lagbook.operators.scope import count_listings, scoped_counts
from lagbook.plans import report
from lagbook.stores.policy_claims import NUM_SEGMENT_BLOCKS, SegmentClaims
from lagbook.stores.saved_reports import SavedQueries
from tests.books import WORKED_EXAMPLE
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    get_physical_plan,
    sum_scan_metric,
    tuples,
)

pytestmark = pytest.mark.side_by_side

CORRECTED_POLICIES = [
    (row[0], "2011-05-01", 12, "mining") for row in WORKED_EXAMPLE["policies"]
]


def assert_finds_all_claims(store, book):
    paid_df = first_paid_claims(*book.claim_tables)
    scope_df = book.spark.range(9).toDF("policy_id")
    expected = tuples(scoped_counts(paid_df, count_listings(scope_df)))
    assert expected
    assert_same_rows(tuples(store.counts(scope_df)), expected)


def test_segment_queries_scan_small_fraction_of_stored_claims(
    spark, as_if_large, sample_book, tmp_path
):
    report.stored_query_triangles(spark, sample_book, work_dir=str(tmp_path))
    book = Book(as_if_large, sample_book)
    store = SegmentClaims(book["policies"], str(tmp_path))
    total_rows = store.table.read().count()
    queries = (
        book["saved_queries"]
        .filter("segment <> ''")
        .select("query_id", "user_id")
        .collect()
    )
    assert queries
    for query_key in queries:
        counts_df = SavedQueries.of(book, *query_key, store).counts
        assert_same_rows(
            tuples(counts_df), tuples(SavedQueries.of(book, *query_key).counts)
        )
        assert "payment_requests" not in get_physical_plan(counts_df)
        assert sum_scan_metric(counts_df, column="check_month") < 0.45 * total_rows


def test_claims_are_found_for_corrected_and_late_arriving_policies(make_book, tmp_path):
    book = make_book(policies=WORKED_EXAMPLE["policies"][:1])
    SegmentClaims(book["policies"], str(tmp_path)).store(
        first_paid_claims(*book.claim_tables)
    )
    corrected_book = make_book(policies=CORRECTED_POLICIES)
    assert_finds_all_claims(
        SegmentClaims(corrected_book["policies"], str(tmp_path)), book
    )


def test_interruption_between_index_and_claim_writes_loses_no_claims(
    make_book, tmp_path, stop_before_commit
):
    book = make_book()
    paid_df = first_paid_claims(*book.claim_tables)
    SegmentClaims(book["policies"], str(tmp_path)).store(paid_df)
    store = SegmentClaims(
        make_book(policies=CORRECTED_POLICIES)["policies"], str(tmp_path)
    )
    stop_before_commit(tmp_path / "by-segment" / f"{NUM_SEGMENT_BLOCKS}-blocks")
    with pytest.raises(InterruptedError):
        store.store(paid_df)
    assert_finds_all_claims(store, book)
    store.store(paid_df)
    assert_finds_all_claims(store, book)


def test_single_query_with_reuse_is_read_only_and_requires_owner(
    spark, sample_book, tmp_path
):
    def run_report(**options):
        return report.stored_query_triangles(
            spark, sample_book, work_dir=str(tmp_path), **options
        )

    all_rows = run_report().collect()
    mtimes, (query_id, user_id) = get_file_mtimes(tmp_path), all_rows[0][:2]
    query_rows = run_report(query_id=query_id, user_id=user_id, reuse=True).collect()
    assert query_rows == [row for row in all_rows if row.query_id == query_id]
    with pytest.raises(LookupError):
        run_report(query_id=query_id, user_id=-1, reuse=True)
    assert get_file_mtimes(tmp_path) == mtimes
