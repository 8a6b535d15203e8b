"""Invariants that must hold for any book, tested on randomly generated data."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lagbook import Book, frequency_triangle
from lagbook.defaults import EXTRACT_TIME
from lagbook.plans import JOBS
from tests.books import generate_edge_case_tables
from tests.support import spark_to_pandas, tuples, write_book


def collect_report(spark, book, **options):
    tables = Book(spark, book).report_tables
    return tuples(frequency_triangle(*tables, as_of=EXTRACT_TIME, **options))


@pytest.fixture(scope="module", params=[1, 2])
def case(request, spark, tmp_path_factory):
    tables = generate_edge_case_tables(request.param)
    book = write_book(tmp_path_factory.mktemp("random"), tables)
    return tables, book, collect_report(spark, book)


def test_cells_are_monotonic_with_nulls_last(case):
    _, _, report = case
    assert report
    for _, lives, *cells in report:
        non_null_cells = [cell for cell in cells if cell is not None]
        assert cells[: len(non_null_cells)] == sorted(
            non_null_cells, reverse=(lives or 0) < 0
        )


def test_report_is_invariant_to_later_checks_undated_requests_and_partitioning(
    spark, configure, tmp_path, case
):
    tables, _, report = case
    payments = tables["payment_requests"]
    later_payments = [
        (0, *row[1:3], row[3] and row[3] + timedelta(seconds=1), *row[4:])
        for row in payments
    ]
    book = write_book(
        tmp_path, tables | {"payment_requests": later_payments + payments[::-1]}
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert collect_report(spark, book) == report


def test_scope_does_not_change_lives(spark, case):
    _, book, report = case
    scoped_report = collect_report(spark, book, predicate="policy_id > 20")
    assert scoped_report and {row[:2] for row in scoped_report} <= {
        row[:2] for row in report
    }


def test_reconciliation_totals_match_source_and_triangle(spark, case):
    tables, book, _ = case
    outcomes = spark_to_pandas(JOBS["payment_reconciliation"](spark, book)).set_index(
        "outcome"
    )
    assert outcomes.payment_rows.sum() == len(tables["payment_requests"])
    assert outcomes.amount.sum() == sum(
        row[4] or 0 for row in tables["payment_requests"]
    )
    claim_count = (
        JOBS["period_alignment"](spark, book).agg(F.sum("claim_count")).first()[0]
    )
    assert outcomes.payment_rows["in_triangle"] == claim_count


def test_run_off_sums_to_outstanding_claims(spark, case):
    _, book, _ = case
    outstanding = spark_to_pandas(
        JOBS["chain_ladder_ultimates"](spark, book)
    ).outstanding.sum()
    run_off = spark_to_pandas(JOBS["claim_run_off"](spark, book)).expected_count.sum()
    assert outstanding > 0 and run_off == pytest.approx(outstanding)
