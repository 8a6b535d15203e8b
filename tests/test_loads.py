"""Tests for jobs that maintain stored tables: output, failure recovery and idempotency."""

import logging
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lagbook import Book, ReportOptions
from lagbook.operators.constraints import ConstraintError
from lagbook.operators.triangle import ZERO_LIVES_MESSAGE
from lagbook.plans import loads, loads_sql, report, report_sql
from lagbook.stores.cell_refresh import CellRefresher
from lagbook.stores.claim_table import load_claims
from lagbook.stores.enrollment_feed import FeedLoader
from lagbook.stores.ledgers import ClaimLedger
from lagbook.stores.monthly_close import MonthlyClose
from lagbook.stores.request_history import RequestHistory
from lagbook.stores.saved_reports import SavedReports
from lagbook.stores.staged_report import StagedReport
from tests.books import FEED_LINES, WORKED_EXAMPLE
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    connect,
    tuples,
)

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("book", ["awkward_book", "sample_book"])
def test_claim_numbers_are_contiguous_and_ordered_by_cell(spark, request, book):
    book = request.getfixturevalue(book)
    actual = tuples(loads.claim_count_load(spark, book))
    expected = connect(book).sql(loads_sql.NUMBERED_CLAIMS_SQL).fetchall()
    assert_same_rows((row[:-1] for row in actual), (row[:-2] for row in expected))
    claim_numbers = {row[0]: row[-1] for row in actual}
    assert sorted(claim_numbers.values()) == list(range(1, len(actual) + 1))
    assert all(row[-2] <= claim_numbers[row[0]] <= row[-1] for row in expected)


def test_load_rejects_nulls_and_duplicate_keys(spark, make_book, tmp_path):
    valid_df = loads.claim_count_load(
        spark, make_book().location, work_dir=str(tmp_path)
    )
    with pytest.raises(ConstraintError, match="1 rows have a null"):
        load_claims(
            valid_df.withColumn("request_id", F.nullif("request_id", F.lit(11))),
            str(tmp_path),
        )
    with pytest.raises(ConstraintError, match="2 values .* are repeated"):
        load_claims(valid_df.withColumn("claim_number", F.lit(1)), str(tmp_path))
    assert len(list(tmp_path.glob("_commits/[0-9]*"))) == 1


def test_staged_run_resumes_after_uncommitted_stage(
    spark, awkward_book, tmp_path, stop_before_commit
):
    stop_before_commit(tmp_path / "cells")
    with pytest.raises(InterruptedError):
        report.staged_report_run(spark, awkward_book, work_dir=str(tmp_path))
    counts = report.staged_report_run(spark, awkward_book, work_dir=str(tmp_path))
    assert_matches_sql(counts, awkward_book, report_sql.STAGED_REPORT_RUN_SQL)
    attempts = Counter(path.parent.name for path in tmp_path.glob("*/[0-9]*"))
    assert attempts.pop("cells") == 2 and set(attempts.values()) == {1}
    stored_df = StagedReport(spark, str(tmp_path), ReportOptions())["report"]
    assert_matches_sql(stored_df, awkward_book, report_sql.FREQUENCY_TRIANGLE_SQL)


def test_staged_run_rejects_work_dir_from_different_as_of_or_book(
    spark, make_book, tmp_path, stop_before_commit
):
    book = make_book().location
    march = datetime(2020, 3, 15)
    stop_before_commit(tmp_path / "exposure")
    with pytest.raises(InterruptedError):
        report.staged_report_run(spark, book, as_of=march, work_dir=str(tmp_path))
    for other_book, as_of in (
        (book, datetime(2020, 6, 15)),
        (make_book().location, march),
    ):
        with pytest.raises(ValueError, match="holds the run"):
            report.staged_report_run(
                spark, other_book, as_of=as_of, work_dir=str(tmp_path)
            )


def test_feed_lines_are_loaded_or_quarantined_exactly_once(
    spark, make_book, tmp_path, stop_before_commit
):
    lines = [
        (line_id, 1, text, "2026-01-16") for line_id, text in enumerate(FEED_LINES)
    ]
    book = make_book(enrollment_feed=lines * 2)
    loader = FeedLoader(spark, str(tmp_path))
    stop_before_commit(tmp_path / "quarantine")
    with pytest.raises(InterruptedError):
        loader.load(book["enrollment_feed"], book["policies"])
    add_file(
        book.location, "enrollment_feed", [(99, 404, "1-2025,1,1,1,1", "2026-01-17")]
    )
    for _ in range(2):
        loader.load(book["enrollment_feed"], book["policies"])

    uploaded_at = datetime(2026, 1, 16)
    accepted = [
        (1, 2025, 3, 41, 12, 7, 15, uploaded_at),
        (1, 2025, 3, 41, None, -7, None, uploaded_at),
        (1, 1, 12, 999_999_999, -999_999_999, 0, 0, uploaded_at),
    ]
    assert_same_rows(loader.accepted.read().collect(), accepted)
    rejected = [pair for pair in FEED_LINES.items() if pair[1] != "accepted"]
    assert_same_rows(
        loader.quarantine.read().select("raw_line", "status").collect(),
        [*rejected, ("1-2025,1,1,1,1", "unknown_policy")],
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (loads.enrollment_feed_upsert, loads_sql.ENROLLMENT_FEED_UPSERT_SQL),
        (loads.payment_changes_merge, loads_sql.PAYMENT_CHANGES_MERGE_SQL),
        (loads.triangle_cell_refresh, loads_sql.TRIANGLE_CELL_REFRESH_SQL),
    ],
    ids=["enrollment", "payments", "cells"],
)
def test_merge_is_idempotent(spark, awkward_book, tmp_path, job, sql):
    job(spark, awkward_book, work_dir=str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_book, work_dir=str(tmp_path)), awkward_book, sql
    )


@pytest.mark.parametrize("order", ["ABA", "BA"])
def test_stale_payment_change_does_not_overwrite_newer_change(
    spark, make_book, tmp_path, order
):
    existing_rows = [(11, 1), (11, 1), (12, 1), (13, 1)]
    batches = {
        "A": [(1, "U", 11, 5), (2, "U", 12, 5)],
        "B": [(3, "D", 11), (4, "U", 12, 6)],
    }
    for name in order:
        book = make_book(payment_requests=existing_rows, payment_changes=batches[name])
        merged = loads.payment_changes_merge(
            spark, book.location, work_dir=str(tmp_path)
        )
    assert sorted(tuples(merged.select("request_id", "submission_id"))) == [
        (12, 6),
        (13, 1),
    ]


@pytest.mark.parametrize("order", ["ABA", "BA"])
def test_stale_upload_does_not_overwrite_newer_upload(
    spark, make_book, tmp_path, order
):
    existing_rows = [(1, 2020, month, 1, 0, 0, 0, "2030-01-01") for month in (1, 2, 3)]
    batches = {
        "A": [
            (9, 1, "1-2020,16,,,", "2026-01-16"),
            (1, 1, "2-2020,16,,,", "2026-01-20"),
        ],
        "B": [
            (2, 1, "1-2020,20,,,", "2026-01-20"),
            (3, 1, "2-2020,20,,,", "2026-01-20"),
        ],
    }
    for name in order:
        book = make_book(
            enrollment_reports=existing_rows, enrollment_feed=batches[name]
        )
        merged = loads.enrollment_feed_upsert(
            spark, book.location, work_dir=str(tmp_path)
        )
    assert sorted(tuples(merged.select("report_month", "tier1"))) == [
        (1, 20),
        (2, 20),
        (3, 1),
    ]


def test_merge_interrupted_before_commit_leaves_table_unchanged(
    spark, make_book, tmp_path, stop_before_commit
):
    def merge_changes(*changes):
        book = make_book(
            payment_requests=[(11, 1), (12, 1)], payment_changes=list(changes)
        )
        merged = loads.payment_changes_merge(
            spark, book.location, work_dir=str(tmp_path)
        )
        return sorted(row.request_id for row in merged.collect())

    assert merge_changes((1, "I", 13)) == [11, 12, 13]
    stop_before_commit(tmp_path)
    with pytest.raises(InterruptedError):
        merge_changes((2, "D", 11), (3, "I", 14))
    assert merge_changes() == [11, 12, 13]


def test_late_arriving_changes_are_inserted_into_history_in_order(
    spark, awkward_book, tmp_path, stop_before_commit
):
    book = Book(spark, awkward_book)
    history = RequestHistory(spark, str(tmp_path))
    odd_batch, even_batch = (
        book["payment_changes"].filter(f"change_id % 2 = {n}") for n in (1, 0)
    )
    history.start(book["payment_requests"])
    history.extend(odd_batch)
    rows_before = history.read().collect()
    stop_before_commit(tmp_path / "versions")
    with pytest.raises(InterruptedError):
        history.extend(even_batch)
    assert_same_rows(history.read().collect(), rows_before)
    history.extend(even_batch.union(odd_batch.filter("change_id < 300")), hot_rows=4)
    assert_matches_sql(
        history.read(), awkward_book, loads_sql.PAYMENT_REQUEST_HISTORY_SQL
    )


def test_version_validity_is_start_inclusive_and_end_exclusive(
    spark, make_book, tmp_path
):
    book = make_book(
        payment_requests=[(11, 1, 1, None, "5", "2026-01-02")],
        payment_changes=[
            (1, "U", 11, 1, 1, None, "6", "2026-01-04"),
            (2, "D", 11, 1, 1, None, "7", "2026-01-06"),
        ],
    )
    loads.payment_request_history(spark, book.location, work_dir=str(tmp_path))
    history = RequestHistory(spark, str(tmp_path))
    snapshots = (
        history.valid_at(datetime(2026, 1, day)).collect() for day in (1, 2, 4, 6)
    )
    assert [[row.amount for row in rows] for rows in snapshots] == [[], [5], [6], []]


def test_monthly_close_is_atomic_and_idempotent(spark, make_book, tmp_path):
    opened_at = datetime(2020, 5, 15)
    closed_at = datetime(2020, 6, 15)
    lines = [
        (1, 4, "4-2020,-99,0,0,0", "2020-06-01"),
        (2, 4, "no numbers", "2020-06-01"),
    ]
    book = make_book(payment_changes=[(1, "D", 11)], enrollment_feed=lines)
    store = MonthlyClose(book, str(tmp_path))

    def run_close(as_of=closed_at):
        return store.close(
            book["payment_changes"], book["enrollment_feed"], as_of
        ).collect()

    store.open(opened_at)
    first_report = tuples(store.report())
    with pytest.raises(PySparkException, match=ZERO_LIVES_MESSAGE):
        run_close()
    assert store.payments().count() == 14 and store.quarantine().isEmpty()
    assert tuples(store.report()) == first_report

    add_file(
        book.location, "enrollment_feed", [(3, 4, "4-2020,101,0,0,0", "2020-06-02")]
    )
    assert_same_rows(run_close(), run_close())
    assert store.payments().count() == 13 and store.enrollment_reports().count() == 8
    assert tuples(store.quarantine().select("raw_line", "status")) == [
        ("no numbers", "malformed")
    ]
    assert [row.lives for row in store.report().collect()] == [1700, 320, None, 200]
    assert tuples(store.report(opened_at)) == first_report
    with pytest.raises(ValueError, match="published already"):
        run_close(datetime(2020, 6, 1))


@pytest.mark.parametrize("lines", [[], [(3, 4, "4-2020,101,0,0,0", "2020-05-20")]])
def test_close_after_failure_matches_clean_run(make_book, tmp_path, lines):
    invalid_book = make_book(
        payment_changes=[(1, "D", 11)],
        enrollment_feed=[
            (1, 4, "4-2020,-99,0,0,0", "2020-06-01"),
            (2, 4, "?", "2020-06-01"),
        ],
    )
    valid_book = make_book(enrollment_feed=lines)

    def run_close(store, book):
        feeds = book["payment_changes"], book["enrollment_feed"]
        cells = store.close(*feeds, datetime(2020, 6, 15))
        tables = store.payments(), store.enrollment_reports(), store.quarantine()
        return list(map(tuples, (cells, store.report(), *tables)))

    retried, fresh = (
        MonthlyClose(valid_book, f"{tmp_path}/{name}") for name in ("troubled", "fresh")
    )
    for store in (retried, fresh):
        store.open(datetime(2020, 5, 15))
    with pytest.raises(PySparkException, match=ZERO_LIVES_MESSAGE):
        run_close(retried, invalid_book)
    for actual, expected in zip(
        run_close(retried, valid_book), run_close(fresh, valid_book)
    ):
        assert_same_rows(actual, expected)


def test_weekly_load_classifies_each_movement_type(spark, make_book, tmp_path):
    old_rows = [(n * 10, n, 1, "2020-03-05", None, "2020-03-06") for n in (1, 2, 3, 5)]
    new_rows = [
        (9, 1, 1, "2020-03-05"),
        (20, 2, 1, "2020-03-05"),
        (31, 3, 1, "2020-04-01"),
    ]
    new_rows += [(40, 4, 1, "2020-04-02"), (51, 5, 1, None), (80, 8, 1, "2020-04-02")]
    book = make_book(
        payment_requests=old_rows + [(*row, None, "2020-04-03") for row in new_rows]
    )
    march = datetime(2020, 3, 5)
    options = {"since": datetime(2020, 4, 3), "work_dir": tmp_path}
    for _ in range(2):
        movements = loads.weekly_claim_movements(spark, book.location, **options).drop(
            "cohort"
        )
        assert sorted(tuples(movements)) == [
            (1, "earlier_check", march, 1, march, 1),
            (2, "repeated_check", march, 1, march, 2),
            (3, "later_check", march, 1, march, 1),
            (4, "first_check", None, None, datetime(2020, 4, 2), 1),
        ]


def test_refresh_recomputes_only_affected_claims(spark, make_book, tmp_path):
    changes = [(1, "D", 11), (2, "U", 71, 4, 4, "2020-02-20")]
    book = make_book(payment_changes=changes)
    cells = loads.triangle_cell_refresh(spark, book.location, work_dir=str(tmp_path))
    assert sorted(tuples(cells.filter("count_before <> count_after"))) == [
        (date(2020, 1, 1), 1, 1, 0),
        (date(2020, 1, 1), 3, 3, 4),
        (date(2020, 2, 1), 1, 0, 1),
        (date(2020, 2, 1), 2, 1, 0),
        (date(2020, 4, 1), 1, 1, 0),
    ]
    ledger = ClaimLedger(spark, str(tmp_path))
    assert {row.submission_id for row in ledger.entries.changes(1).collect()} == {
        1,
        4,
        7,
    }
    assert ledger.cells().count() == 4


def test_refresh_handles_out_of_order_and_interrupted_batches(
    spark, awkward_book, tmp_path, stop_before_commit
):
    book = Book(spark, awkward_book)
    refresher = CellRefresher(*book.claim_tables, str(tmp_path))
    first, second, third = (
        book["payment_changes"].filter(f"change_id % 3 = {n}") for n in range(3)
    )
    refresher.refresh(first)
    stop_before_commit(tmp_path / "entries")
    with pytest.raises(InterruptedError):
        refresher.refresh(second)
    refresher.refresh(third)
    assert_matches_sql(
        refresher.movements(), awkward_book, loads_sql.TRIANGLE_CELL_REFRESH_SQL
    )


def test_backfill_computes_only_missing_dates_and_requested_rerun_date(
    spark, make_book, tmp_path, stop_before_commit
):
    book = make_book(payment_requests=[(12, 1, 1, "2020-03-05", None, "2020-03-06")])

    def backfill(as_of, rerun=None):
        options = {
            "first_valuation": date(2020, 1, 1),
            "rerun": rerun,
            "work_dir": str(tmp_path),
        }
        history = loads.valuation_snapshots(
            spark, book.location, as_of=as_of, **options
        )
        return {row.valuation_date.month: row.period for row in history.collect()}

    assert backfill(datetime(2020, 7, 1)) == {4: 3, 7: 3}
    add_file(
        book.location,
        "payment_requests",
        [(11, 1, 1, "2020-01-25", None, "2020-01-26")],
    )
    stop_before_commit(tmp_path)
    with pytest.raises(InterruptedError):
        backfill(datetime(2020, 10, 1), rerun=date(2020, 7, 1))
    assert backfill(datetime(2020, 10, 1)) == {4: 3, 7: 3, 10: 1}
    assert backfill(datetime(2020, 10, 1), rerun=date(2020, 4, 1)) == {
        4: 1,
        7: 3,
        10: 1,
    }


def test_rerunning_one_saved_query_replaces_only_its_report(spark, make_book, tmp_path):
    tables = {
        "saved_queries": [(7, 51), (8, None)],
        "claims": [(1, "2019-12-10"), *WORKED_EXAMPLE["claims"][1:]],
    }
    book = make_book(**tables, query_scopes=[(7, 1), (7, 3), (8, 4)])
    report.saved_query_triangles(spark, book.location, work_dir=str(tmp_path))
    (report_file,) = tmp_path.glob("*/query_id=7/*.parquet")
    labels = pq.ParquetFile(report_file).read()["claim_incurred_date"].to_pylist()
    assert labels == ["12/01/2019", "01/01/2020", "02/01/2020", "03/01/2020"]

    new_book = make_book(**tables, query_scopes=[(7, 4)]).location
    with pytest.raises(LookupError):
        report.saved_query_triangles(
            spark, new_book, query_id=7, user_id=52, work_dir=str(tmp_path)
        )
    rerun_df = report.saved_query_triangles(
        spark, new_book, query_id=8, work_dir=str(tmp_path)
    )
    assert rerun_df.isEmpty()
    stored_df = SavedReports(spark, str(tmp_path), ReportOptions()).table.read()
    assert tuples(stored_df.groupBy("query_id").count()) == [(7, 4)]


def test_saved_query_applies_report_options_and_logs_column_count(
    spark, make_book, caplog
):
    book = make_book(
        saved_queries=[(7, 51), (8, 51)], query_scopes=[(7, 2), (7, 2), (7, 4)]
    )
    with caplog.at_level(logging.INFO, "lagbook"):
        df = report.saved_query_triangles(
            spark, book.location, carry_first_cohort=True, dedupe_scope=True
        )
    assert tuples(df.select("query_id", "lives", "p1")) == [(7, 1700, 0), (7, 100, 20)]
    assert (
        "query 7 has 30 columns" in caplog.text
        and "query 8 has 30 columns" in caplog.text
    )
