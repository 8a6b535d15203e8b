"""Tests for the stream-stream join of submissions and claims, and its checkpointed state."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lagbook import Book
from lagbook.streaming.intake import ClaimIntake
from tests.support import (
    add_file,
    assert_same_rows,
    get_file_mtimes,
    tuples,
    write_book,
)

pytestmark = pytest.mark.side_by_side

JANUARY = date(2020, 1, 1)
MARCH = date(2020, 3, 1)
SUBMISSION_AND_CLAIM = {
    "submissions": [(1, 7, "mail", "2020-03-31 23:59")],
    "claims": [(1, "2020-01-10")],
}


def open_intake(spark, work_dir, tables):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return Book(session, write_book(work_dir / "book", tables)), ClaimIntake(
        session, str(work_dir)
    )


def process_available_data(book, intake):
    stream = intake.follow(book.stream("submissions"), book.stream("claims"))
    stream.finish()
    return stream.query.lastProgress


@pytest.mark.parametrize(
    "early, late, waiting",
    [
        ("submissions", "claims", (1, "awaiting_claim", None, MARCH)),
        ("claims", "submissions", (1, "awaiting_submission", JANUARY, None)),
    ],
)
def test_unmatched_rows_stay_in_join_state_across_restarts(
    spark, tmp_path, early, late, waiting
):
    book, intake = open_intake(spark, tmp_path, {early: SUBMISSION_AND_CLAIM[early]})
    assert intake.counts().collect() == []
    process_available_data(book, intake)
    add_file(book.location, "submissions", [(2, 8, "fax", "2031-06-01")])
    add_file(book.location, "claims", [(2, None)])
    process_available_data(book, intake)
    future_row = ("reported", None, date(2031, 6, 1), 1)
    assert tuples(intake.unmatched()) == [waiting]
    assert_same_rows(intake.counts().collect(), [future_row, (*waiting[1:], 1)])

    add_file(book.location, late, SUBMISSION_AND_CLAIM[late])
    progress = process_available_data(book, intake)
    assert_same_rows(
        intake.counts().collect(), [future_row, ("reported", JANUARY, MARCH, 1)]
    )
    assert progress.numInputRows == 1
    assert [state.operatorName for state in progress.stateOperators] == [
        "symmetricHashJoin"
    ]


def test_audit_detects_modified_cells_and_next_batch_restores_them(spark, tmp_path):
    undated = {"submissions": [(2, 8), (3, 9)], "claims": [(2, None)]}
    tables = {
        name: SUBMISSION_AND_CLAIM[name] + undated[name]
        for name in SUBMISSION_AND_CLAIM
    }
    book, intake = open_intake(spark, tmp_path, tables)
    process_available_data(book, intake)
    assert intake.audit().collect() == []

    dated_df = intake.table.read().filter("cohort IS NOT NULL")
    spurious_df = dated_df.withColumn("cohort", F.lit(MARCH))
    intake.table.write(dated_df.withColumn("claim_count", F.lit(5)).union(spurious_df))
    mtimes = get_file_mtimes(tmp_path)
    expected = [(JANUARY, MARCH, 1, 5), (MARCH, MARCH, 0, 1), (None, None, 1, 0)]
    assert_same_rows(intake.audit().collect(), expected)
    assert get_file_mtimes(tmp_path) == mtimes

    add_file(book.location, "claims", [(3, None)])
    process_available_data(book, intake)
    assert_same_rows(
        intake.table.read().collect(), [(JANUARY, MARCH, 1), (None, None, 2)]
    )
