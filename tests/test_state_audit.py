"""Tests for auditing a stream's published table against its checkpointed state."""

import re
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lagbook import Book
from lagbook.streaming.audit import AuditedFirstPayments
from tests.books import WORKED_EXAMPLE, generate_edge_case_tables
from tests.support import (
    add_file,
    assert_matches_sql,
    get_file_mtimes,
    get_physical_plan,
    get_reference_sql,
    tuples,
    write_book,
)

pytestmark = pytest.mark.side_by_side


def create_audited_stream(spark, work_dir, tables):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    book = Book(session, write_book(work_dir / "book", tables))
    stream = AuditedFirstPayments(book["submissions"], str(work_dir))
    return (
        book,
        stream,
        lambda: stream.follow(book.stream("payment_requests", 1)).finish(),
    )


def test_table_and_state_are_correct_after_crash_and_replay(
    spark, tmp_path, stop_before_commit
):
    tables = generate_edge_case_tables()
    payments = tables["payment_requests"]
    tables["payment_requests"] = payments[::3]
    book, stream, run_stream = create_audited_stream(spark, tmp_path, tables)
    assert stream.audit().isEmpty()
    published_count = run_stream().count()
    # Without its commit record, the first batch is excluded from the state loaded on restart.
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    assert tuples(stream.audit().groupBy("finding").count()) == [
        ("only_in_table", published_count)
    ]
    for batch_index in (1, 2):
        add_file(book.location, "payment_requests", payments[batch_index::3])
    stop_before_commit(tmp_path / "first_payments")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_stream()
    for df in (run_stream(), stream.state()):
        assert_matches_sql(df, book.location, get_reference_sql("first_payment"))
    assert stream.audit().isEmpty()


def test_external_edits_are_detected_persist_after_restart_and_can_be_repaired(
    spark, tmp_path
):
    book, stream, run_stream = create_audited_stream(spark, tmp_path, WORKED_EXAMPLE)
    published = run_stream()

    def modify(submission_id, **values):
        overrides = {name: F.lit(value) for name, value in values.items()}
        return published.filter(F.col("submission_id") == submission_id).withColumns(
            overrides
        )

    edits = (
        modify(1, policy_id=None)
        .union(modify(3, weight=1))
        .union(modify(4, submission_id=11))
    )
    stream.table.upsert(edits, removed=modify(2))
    expected_findings = [
        (
            1,
            "different",
            datetime(2020, 1, 25),
            11,
            1,
            1,
            datetime(2020, 1, 25),
            11,
            None,
            1,
        ),
        (2, "only_in_state", datetime(2020, 3, 1), 22, 2, 1, None, None, None, None),
        (
            3,
            "different",
            datetime(2020, 3, 20),
            31,
            1,
            2,
            datetime(2020, 3, 20),
            31,
            1,
            1,
        ),
        (11, "only_in_table", None, None, None, None, datetime(2020, 3, 2), 41, 1, 1),
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    assert sorted(tuples(stream.audit())) == expected_findings
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert "payment_requests" not in str(stream.audit().inputFiles())

    new_payments = [(71, 7, 4, "2020-04-30"), (60, 6, 3, "2020-03-30")]
    add_file(book.location, "payment_requests", new_payments)
    resumed = (
        run_stream().filter("submission_id IN (6, 7)").select("request_id", "weight")
    )
    assert sorted(tuples(resumed)) == [(60, 1), (71, 2)]
    assert sorted(tuples(stream.audit())) == expected_findings
    stream.repair()
    assert stream.audit().isEmpty()
    assert_matches_sql(
        stream.table.read(), book.location, get_reference_sql("first_payment")
    )


def test_audit_shuffles_only_by_submission_id(spark, tmp_path):
    _, stream, run_stream = create_audited_stream(spark, tmp_path, WORKED_EXAMPLE)
    run_stream()
    plan = get_physical_plan(stream.audit())
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert shuffle_keys and all(
        re.fullmatch(r"submission_id#\w+", keys) for keys in shuffle_keys
    )
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("has_payments", [True, False])
def test_first_batch_is_ranked_and_joined_once(
    spark, tmp_path, monkeypatch, has_payments
):
    tables = generate_edge_case_tables()
    if not has_payments:
        tables["payment_requests"] = []
    book, stream, run_stream = create_audited_stream(spark, tmp_path, tables)
    plans, original_upsert = [], stream.table.upsert

    def upsert_spy(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        original_upsert(df, *args, **kwargs)

    monkeypatch.setattr(stream.table, "upsert", upsert_spy)
    assert_matches_sql(run_stream(), book.location, get_reference_sql("first_payment"))
    assert not re.search(r"Exchange|Window|Join", plans[0])
