"""Tests that every job with an exact result matches its reference SQL in columns, types and rows."""

import pytest

from lagbook.plans import JOBS
from tests.support import assert_matches_sql, get_reference_sql

pytestmark = pytest.mark.side_by_side

EXACT_JOBS = [name for name in JOBS if get_reference_sql(name)]

# Jobs that run an action on an intermediate result, or that return rows even for empty input.
EMPTY_INPUT_SENSITIVE_JOBS = [
    *(name for name in JOBS if name not in EXACT_JOBS),
    "claim_ledger_store",
    "claim_store_append",
    "constraint_check",
    "development_factors",
    "frequency_change_attribution",
    "liability_roll_forward",
    "monthly_report_close",
    "payment_request_history",
    "policy_credibility",
    "renewal_chains",
    "report_export_unpivot",
    "saved_query_triangles",
    "saved_report_reconciliation",
    "sql_report_call",
    "staged_report_run",
    "stored_query_triangles",
    "stored_scope_claims",
    "stream_frequency_triangle",
    "stream_late_claims",
    "stream_reported_claims",
    "tail_factor_fit",
    "triangle_extent",
    "valuation_snapshots",
    "weekly_cell_movements",
    "weekly_claim_movements",
]


def check(spark, book, time_zone, job_name):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", time_zone)
    result = JOBS[job_name](session, book)
    if job_name in EXACT_JOBS:
        assert_matches_sql(result, book, get_reference_sql(job_name))
    else:
        assert result.collect() == []


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_sample_book(spark, sample_book, name):
    check(spark, sample_book, "UTC", name)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_edge_cases_with_midnight_dst_gap(spark, awkward_book, name):
    check(spark, awkward_book, "America/Asuncion", name)


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_JOBS)
def test_handles_empty_input(spark, empty_book, name):
    check(spark, empty_book, "UTC", name)
