"""Tests for calling the report as a SQL table function."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from lagbook import Book, ReportOptions
from lagbook.defaults import EXTRACT_TIME
from lagbook.operators.triangle import ZERO_LIVES_MESSAGE
from lagbook.plans import JOBS
from lagbook.sources.schemas import report_schema
from lagbook.sql import call_report, register_report_function, publish_report_function
from tests.support import connect, get_physical_plan, get_reference_sql, tuples

pytestmark = pytest.mark.side_by_side

MAY_OPTIONS = ReportOptions(datetime(2020, 5, 15), horizon=3)


@pytest.fixture
def two_owners(spark, make_book):
    """Return a factory for books with three saved queries.

    Query 1 has a claim incurred in February, query 2 has one in April, and query 3 has no owner.
    """

    def create_book(**tables):
        scopes = [(1, 1), (2, 4), (3, 1)]
        book = make_book(
            saved_queries=[(1, 51), (2, 52), (3, None)], query_scopes=scopes, **tables
        )
        return Book(spark.newSession(), book.location)

    return create_book


def test_owner_gets_saved_report_sorted_by_date(spark, awkward_book):
    session = spark.newSession()
    register_report_function(Book(session, awkward_book), ReportOptions(EXTRACT_TIME))
    reference = (
        connect(awkward_book).sql(get_reference_sql("saved_query_triangles")).fetchall()
    )
    expected = [row[2:] for row in reference if row[0] == 1]
    assert len(expected) > 12 and tuples(call_report(session, 1, 51)) == expected
    query = "SELECT max(p28) FROM frequency_report(user_id => ?, query_id => ?)"
    assert session.sql(query, args=[51, 1]).first()[0] == max(
        row[-1] or 0 for row in expected
    )


@pytest.mark.parametrize(
    "ids", [(1, 52), (9, 51), (None, 51), (1, None), (3, None), (3, 51)]
)
def test_unauthorized_or_invalid_call_returns_empty_result_with_full_schema(
    two_owners, ids
):
    book = two_owners(enrollment_reports=[(3, 2020, 2, 0, 0, 0, 0)])
    register_report_function(book)
    report = call_report(book.spark, *ids)
    assert report.dtypes == [
        (f.name, f.dataType.simpleString()) for f in report_schema()
    ]
    assert report.collect() == []


def test_failing_report_does_not_affect_other_reports(two_owners):
    book = two_owners(enrollment_reports=[(3, 2020, 2, 0, 0, 0, 0)])
    register_report_function(book, MAY_OPTIONS)
    with pytest.raises(PySparkException, match=ZERO_LIVES_MESSAGE):
        call_report(book.spark, 1, 51).collect()
    assert tuples(call_report(book.spark, 2, 52)) == [
        ("04/01/2020", None, 1, None, None)
    ]


def test_reregistering_replaces_function_definition(two_owners):
    book = two_owners()
    register_report_function(book, MAY_OPTIONS)
    register_report_function(book, ReportOptions(horizon=2))
    assert tuples(call_report(book.spark, 2, 52)) == [("04/01/2020", 100, 10, 10)]
    with pytest.raises(ValueError, match="plain function name"):
        call_report(book.spark, 2, 52, "frequency_report(1, 51) --")


def test_published_function_serves_materialized_rows_to_other_sessions(
    two_owners, tmp_path
):
    book = two_owners()
    for options, cells in (
        (MAY_OPTIONS, (10, None, None)),
        (ReportOptions(horizon=1), (10,)),
    ):
        publish_report_function(book, str(tmp_path), options, "default.monthly_report")
        client = book.spark.newSession()
        report = client.sql("SELECT * FROM monthly_report(2, 52)")
        assert tuples(report) == [("04/01/2020", 100, *cells)]
        assert all(str(tmp_path) in path for path in report.inputFiles())
        assert client.sql("SELECT * FROM monthly_report(2, 51)").isEmpty()


def test_id_filters_are_pushed_down_and_calls_share_one_scan(as_if_large, sample_book):
    multi_call_plan = get_physical_plan(
        JOBS["sql_report_call"](as_if_large, sample_book)
    )
    assert multi_call_plan.count("payment_requests.parquet") == 1
    assert "Cartesian" not in multi_call_plan and "NestedLoop" not in multi_call_plan
    call_plan = get_physical_plan(call_report(as_if_large, 702, 51))
    assert (
        call_plan.count("EqualTo(query_id,702)") == 2
        and "EqualTo(user_id,51)" in call_plan
    )
