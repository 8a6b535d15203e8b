"""Tests that streams match batch results regardless of micro-batching, restarts and replays."""

from datetime import date, datetime
from itertools import permutations

import pytest
from pyspark.errors import StreamingQueryException

from lagbook import Book
from lagbook.defaults import EXTRACT_TIME
from lagbook.operators.report import ReportOptions
from lagbook.operators.triangle import ZERO_LIVES_MESSAGE
from lagbook.plans import JOBS, streams
from lagbook.sources.stored import SCANS_BEFORE_COPY
from lagbook.stores.ledgers import SuspenseLedger
from lagbook.streaming.payments import live_overdue_submissions
from lagbook.streaming.report import live_cells, live_report
from tests.books import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_matches_sql,
    get_reference_sql,
    tuples,
    write_book,
)

pytestmark = pytest.mark.side_by_side

# Maps each job to its streaming source tables and the stored table where a crash is injected.
STREAMS = {
    "stream_frequency_triangle": (
        ["payment_requests", "enrollment_reports"],
        "exposure/totals",
    ),
    "stream_first_payments": (["payment_requests"], "first_payments"),
    "stream_triangle_cells": (["payment_requests"], "claims/totals"),
    "stream_late_claims": (
        ["payment_requests", "submissions", "claims"],
        "suspense/totals",
    ),
    "stream_reported_claims": (["submissions", "claims"], "totals"),
    "stream_cohort_exposure": (["enrollment_reports"], "exposure/entries"),
    "stream_payment_dedup": (["payment_requests"], "table"),
    "stream_check_volume": (["payment_requests"], "table"),
    "stream_overdue_submissions": (["payment_requests", "submissions"], "table"),
    "stream_payment_changes": (["payment_changes"], "table"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_crash_and_replay(
    spark, tmp_path, stop_before_commit, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    sources, failing_table = STREAMS[name]
    tables = generate_edge_case_tables()
    first_batch = {table: tables[table][::3] for table in sources}
    book_dir = write_book(tmp_path / "book", tables | first_batch)
    work_dir = tmp_path / "work"

    def run_stream():
        return JOBS[name](session, book_dir, files_per_batch=1, work_dir=str(work_dir))

    run_stream()
    # Without its commit record, Spark treats the first batch as incomplete and replays it.
    for commit_file in (work_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    for batch_index in (1, 2):
        for table in sources:
            add_file(book_dir, table, tables[table][batch_index::3])
    stop_before_commit(work_dir / failing_table)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_stream()
    assert_matches_sql(run_stream(), book_dir, get_reference_sql(name))
    assert (work_dir / "checkpoint" / "commits" / "2").exists()


@pytest.mark.parametrize("name", ["stream_first_payments", "stream_payment_dedup"])
def test_stream_matches_batch_result_after_compaction(spark, tmp_path, name):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    tables = generate_edge_case_tables()
    payments = tables["payment_requests"]
    book = write_book(tmp_path, tables | {"payment_requests": payments[::18]})
    for batch_index in range(1, 18):
        add_file(book, "payment_requests", payments[batch_index::18])
    assert_matches_sql(
        JOBS[name](session, book, files_per_batch=1), book, get_reference_sql(name)
    )


def test_long_running_stream_stops_reading_static_source_files(
    spark, tmp_path, awkward_book
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    tables = generate_edge_case_tables()
    num_batches = SCANS_BEFORE_COPY + 2
    sources = ["enrollment_reports", "payment_requests"]
    first_batch = {table: tables[table][::num_batches] for table in sources}
    book = Book(session, write_book(tmp_path / "book", tables | first_batch))

    def add_batch(batch_index):
        for table in sources:
            add_file(book.location, table, tables[table][batch_index::num_batches])

    for batch_index in range(1, num_batches - 1):
        add_batch(batch_index)
    reports, payments = (book.stream(table, files_per_batch=1) for table in sources)
    inputs = reports, book["policies"], payments, book["submissions"], book["claims"]
    live = live_report(
        *inputs, str(tmp_path), ReportOptions(EXTRACT_TIME), "200 milliseconds"
    )
    try:
        live.query.processAllAvailable()
        for table in ("policies", "submissions", "claims"):
            for file in (tmp_path / "book" / f"{table}.parquet").iterdir():
                # Deliberately corrupt the file so that any batch that reads it fails.
                file.write_bytes(b"unreadable")
        add_batch(num_batches - 1)
    finally:
        report = live.finish()
    assert_matches_sql(report, awkward_book, get_reference_sql("frequency_triangle"))


def test_live_report_raises_on_zero_lives_only_in_final_state(
    spark, make_book, tmp_path
):
    book = make_book(enrollment_reports=[(3, 2020, 2, 0, 0, 0, 0)])
    with pytest.raises(ZeroDivisionError, match=f"{ZERO_LIVES_MESSAGE}: 2020-02-01"):
        streams.stream_frequency_triangle(spark, book.location, work_dir=str(tmp_path))
    add_file(book.location, "enrollment_reports", [(3, 2020, 3, 100, 0, 0, 0)])
    report = streams.stream_frequency_triangle(
        spark, book.location, work_dir=str(tmp_path)
    )
    assert tuples(report.select("lives", "p2")) == [
        (None, 1),
        (100, 10),
        (None, 2),
        (None, 1),
    ]


def test_claim_date_change_between_runs_applies_on_next_payment(
    spark, make_book, tmp_path
):
    book = make_book(
        claims=[(1, "2020-01-10")], payment_requests=[(11, 1, 1, "2020-03-05")]
    )
    streams.stream_triangle_cells(spark, book.location, work_dir=str(tmp_path))
    add_file(book.location, "payment_requests", [(12, 1, 1, "2020-04-05")])
    updated = make_book(claims=[(1, "2020-02-10")])["claims"]
    live = live_cells(
        book.stream("payment_requests"), book["submissions"], updated, str(tmp_path)
    )
    assert tuples(live.finish()) == [(date(2020, 2, 1), date(2020, 3, 1), 1)]


@pytest.mark.parametrize(
    "order", [*permutations(["payment_requests", "submissions", "claims"])]
)
def test_payment_is_pending_until_submission_and_claim_arrive(spark, tmp_path, order):
    rows_by_table = {
        "payment_requests": [(11, 1, 1, "2020-03-05")] * 2,
        "submissions": [(1, 7)],
        "claims": [(1, "2020-01-10")],
    }
    book_dir = write_book(tmp_path / "book", {})
    march = date(2020, 3, 1)
    for step, table in enumerate(order, 1):
        add_file(book_dir, table, rows_by_table[table])
        counts = tuples(
            streams.stream_late_claims(spark, book_dir, work_dir=str(tmp_path))
        )
        missing_tables = order[step:]
        if "payment_requests" in missing_tables:
            assert counts == []
        elif missing_tables:
            missing_entity = (
                "submission" if "submissions" in missing_tables else "claim"
            )
            assert counts == [(f"awaiting_{missing_entity}", None, march, 2)]
    assert counts == [("counted", date(2020, 1, 1), march, 2)]


def test_earlier_check_supersedes_pending_and_counted_payments(
    spark, make_book, tmp_path
):
    book = make_book()
    streams.stream_late_claims(spark, book.location, work_dir=str(tmp_path))
    earlier = [
        (70, 7, 4, "2020-03-01"),
        (90, 9, None, "2020-01-02"),
        (99, 9, 1, "2020-05-05"),
    ]
    add_file(book.location, "payment_requests", earlier)
    streams.stream_late_claims(spark, book.location, work_dir=str(tmp_path))
    ledger = SuspenseLedger(spark, f"{tmp_path}/suspense")
    assert sorted(tuples(ledger.held())) == [
        (8, "undated_claim", datetime(2020, 2, 2), 81, 1, 1),
        (9, "awaiting_claim", datetime(2020, 1, 2), 90, None, 1),
        (11, "awaiting_submission", datetime(2020, 2, 4), 111, 1, 1),
    ]
    assert_matches_sql(
        ledger.cells(), book.location, get_reference_sql("incremental_counts")
    )
    assert_matches_sql(
        ledger.counts(), book.location, get_reference_sql("stream_late_claims")
    )
    assert {row.submission_id for row in ledger.entries.changes(1).collect()} == {7, 9}


def test_running_stream_retracts_overdue_entry_when_on_time_check_arrives(
    make_book, tmp_path
):
    book = make_book(
        submissions=[
            (1, 7, "mail", "2020-01-01 10:00"),
            (2, 8, "mail", "2020-01-01 10:00"),
        ],
        payment_requests=[(21, 2, 1, "2020-02-15 10:00:01"), (31, 3, 1, "2020-01-05")],
    )
    inputs = book.stream("submissions"), book.stream("payment_requests")
    live = live_overdue_submissions(*inputs, str(tmp_path), every="200 milliseconds")
    deadline = datetime(2020, 2, 15, 10)
    try:
        live.query.processAllAvailable()
        assert sorted(tuples(live.read())) == [(1, 7, deadline), (2, 8, deadline)]
        add_file(book.location, "payment_requests", [(11, 1, 1, deadline)])
        add_file(book.location, "submissions", [(3, 9, "fax", "2020-03-01")])
        live.query.processAllAvailable()
    finally:
        overdue = live.finish()
    assert tuples(overdue) == [(2, 8, deadline)]
