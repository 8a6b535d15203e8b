"""Time-based merges match key-based merges and scan a bounded fraction of the stored rows."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lagbook import Book
from lagbook.operators.payments import countable_claims
from lagbook.plans import loads
from lagbook.sources.lookup import BatchKeys
from lagbook.sources.stored import TOMBSTONE_COLUMN
from lagbook.stores.ledgers import ClaimLedger
from lagbook.stores.movable import MovableChecks
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    sum_scan_metric,
    get_reference_sql,
    tuples,
)

pytestmark = pytest.mark.side_by_side

JANUARY = date(2020, 1, 1)


def create_ledger_and_movable_checks(payments_df, submissions_df, claims_df, base_dir):
    ledger = ClaimLedger(payments_df.sparkSession, str(base_dir))
    ledger.add_payments(payments_df, submissions_df, claims_df)
    countable_df = countable_claims(submissions_df, claims_df)
    return ledger, MovableChecks(ledger.entries, countable_df, f"{base_dir}/movable")


def compute_expected_entries(payments, countable_ids):
    for submission_id in countable_ids & {row[1] for row in payments}:
        checks = [
            (time, request, policy)
            for request, key, policy, time in payments
            if key == submission_id
        ]
        first_check = min(checks, key=lambda check: (*check[:2], check[2] or 0))
        yield submission_id, JANUARY, *first_check, checks.count(first_check)


def test_incremental_merge_matches_full_recompute_with_ties_and_backdated_checks(
    make_book, tmp_path
):
    rng = random.Random(1)
    countable_ids = set(range(40))

    def make_random_payment():
        check_date = datetime(2020, 1, 31) + timedelta(hours=12 * rng.randrange(4))
        return rng.randrange(2), rng.randrange(44), rng.choice([None, 1]), check_date

    batches = [[make_random_payment() for _ in range(45)] for _ in range(5)]
    batches[2] = [row for row in batches[2] if row[3].month == 2]
    batches[4].append((1, 3, 1, datetime(1900, 1, 1)))
    book = make_book(
        payment_requests=batches[0],
        submissions=[(submission_id, 7) for submission_id in range(42)],
        claims=[
            *((submission_id, "2020-01-10") for submission_id in (*countable_ids, 43)),
            (40, None),
        ],
    )
    ledger, movable = create_ledger_and_movable_checks(*book.claim_tables, tmp_path)
    for version, batch in enumerate(batches[1:], 1):
        movable.merge(make_book(payment_requests=batch)["payment_requests"], version)
        before, after = (
            set(compute_expected_entries(sum(batches[:n], []), countable_ids))
            for n in (version, version + 1)
        )
        changes_df = ledger.entries.changes(version)
        assert_same_rows(
            tuples(changes_df.filter(TOMBSTONE_COLUMN).drop(TOMBSTONE_COLUMN)),
            before - after,
        )
        assert_same_rows(
            tuples(changes_df.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)),
            after - before,
        )
    assert_same_rows(tuples(ledger.entries.read()), after)


def test_claim_redated_before_initial_copy_changes_cohort_on_later_check(
    make_book, tmp_path
):
    book = make_book(
        claims=[(1, "2020-01-10")], payment_requests=[(11, 1, 1, "2020-03-05")]
    )
    updated_book = make_book(
        claims=[(1, "2020-02-10")], payment_requests=[(12, 1, 1, "2020-04-05")]
    )
    ledger = ClaimLedger(book.spark, str(tmp_path))
    ledger.add_payments(*book.claim_tables)
    payments_df, *related_dfs = updated_book.claim_tables
    MovableChecks(
        ledger.entries, countable_claims(*related_dfs), f"{tmp_path}/copy"
    ).merge(payments_df, 1)
    ledger.settle()
    assert tuples(ledger.cells()) == [(date(2020, 2, 1), date(2020, 3, 1), 1)]


def test_merge_raises_after_missed_batch(make_book, tmp_path):
    tables = make_book().claim_tables
    ledger, movable = create_ledger_and_movable_checks(*tables, tmp_path)
    ledger.add_payments(*tables, version=1)
    with pytest.raises(ValueError, match="same batches"):
        movable.merge(tables[0], 2)


@pytest.mark.parametrize("table", ["movable", "entries", "totals"])
def test_weekly_load_recovers_from_interrupted_write(
    spark, sample_book, tmp_path, stop_before_commit, table
):
    def run_load(weeks):
        return loads.weekly_cell_movements(
            spark, sample_book, weeks=weeks, work_dir=str(tmp_path)
        )

    run_load(1)
    stop_before_commit(next(tmp_path.iterdir()) / table)
    with pytest.raises(InterruptedError):
        run_load(2)
    assert_matches_sql(
        run_load(3), sample_book, get_reference_sql("weekly_cell_movements")
    )
    mtimes = get_file_mtimes(tmp_path)
    run_load(3)
    assert get_file_mtimes(tmp_path) == mtimes


def test_large_batch_scan_is_bounded_by_time_pruning_but_not_by_key_lookup(
    as_if_large, large_book, tmp_path
):
    payments_df, *related_dfs = Book(as_if_large, large_book).claim_tables
    ledger, movable = create_ledger_and_movable_checks(
        payments_df.filter("recorded_at < '2026-01-08'"), *related_dfs, tmp_path
    )
    num_claims = countable_claims(*related_dfs).count()
    num_entries = ledger.entries.read().count()
    for start_date in ("2026-01-08", "2025-10-15"):
        batch_df = payments_df.filter(F.col("recorded_at") >= start_date)
        assert 0 < sum_scan_metric(movable.within_reach(batch_df)) < 0.42 * num_claims
    assert (
        sum_scan_metric(ledger.entries.lookup(BatchKeys(batch_df, "submission_id")))
        > 0.6 * num_entries
    )


def test_time_pruning_skips_old_checks_from_later_batches(
    as_if_large, large_book, tmp_path
):
    payments_df, *related_dfs = Book(as_if_large, large_book).claim_tables
    _, movable = create_ledger_and_movable_checks(
        payments_df.limit(0), *related_dfs, tmp_path
    )
    for version, year in enumerate((2020, 2021), 1):
        movable.merge(payments_df.filter(F.year("check_date") == year), version)
    candidates_df = movable.within_reach(
        payments_df.filter("check_date >= '2026-01-01'")
    )
    num_claims = countable_claims(*related_dfs).count()
    num_unpaid = candidates_df.count()
    # Tombstones for previously unpaid claims are scanned twice; the paid rows replacing them are skipped.
    assert num_unpaid < 0.9 * num_claims and sum_scan_metric(
        candidates_df
    ) < num_claims + 2.5 * (num_claims - num_unpaid)
