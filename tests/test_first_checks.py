"""Tests that all strategies for finding a submission's first check agree. All data is synthetic."""

import re
from datetime import datetime

import pytest

from lagbook import Book
from lagbook.operators.payments import earliest_checks, first_checks, first_payments
from lagbook.operators.skew import HOT_GROUP_ROWS
from lagbook.plans.claims_sql import FIRST_PAYMENT_SQL
from lagbook.stores.saved_reports import SavedQueries
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    tuples,
)

pytestmark = pytest.mark.side_by_side

EARLY = datetime(2024, 1, 5)
LATE = datetime(2024, 1, 5, 9)


@pytest.mark.parametrize("few_copies", [False, True])
def test_nulls_sort_first_and_duplicate_check_weights_are_summed(spark, few_copies):
    rows = [
        (1, EARLY, 12, 7, 2),
        (1, EARLY, 12, None, 3),
        (1, EARLY, 12, None, 4),
        (1, LATE, 11, None, 1),
        (2, LATE, 12, 7, 1),
        (2, LATE, 13, 6, 5),
        (None, LATE, 14, 7, 1),
        (None, EARLY, None, 7, 6),
    ]
    columns = (
        "submission_id long, check_date timestamp_ntz, request_id long, policy_id long"
    )
    checks = spark.createDataFrame(rows, f"{columns}, weight long")
    actual = earliest_checks(checks, few_copies=few_copies)
    assert actual.dtypes == checks.dtypes
    expected = [(1, EARLY, 12, None, 7), (2, LATE, 12, 7, 1), (None, EARLY, None, 7, 6)]
    assert_same_rows(actual.collect(), expected)
    assert earliest_checks(checks.filter("weight > 9"), few_copies=few_copies).isEmpty()


@pytest.mark.parametrize("hot_rows", [3, HOT_GROUP_ROWS])
def test_first_payment_is_independent_of_skew_threshold(
    spark, awkward_book, empty_book, hot_rows
):
    for location in (awkward_book, empty_book):
        book = Book(spark, location)
        actual = first_payments(book["payment_requests"], book["submissions"], hot_rows)
        assert_matches_sql(actual, location, FIRST_PAYMENT_SQL)


def test_skewed_duplicates_are_aggregated_before_ranking(spark):
    payments = spark.range(100_000).selectExpr(
        "if(id < 60000, 0, id) AS submission_id",
        "TIMESTAMP_NTZ '2024-01-05 00:00:00' AS check_date",
        "submission_id AS request_id",
        "1L AS policy_id",
    )
    actual = first_checks(payments, HOT_GROUP_ROWS)
    assert re.search(r"(?s)Window.*Union.*partial_sum", get_physical_plan(actual))
    assert sorted(tuples(actual.groupBy("weight").count())) == [
        (1, 40_000),
        (60_000, 1),
    ]


def test_saved_queries_shuffle_payments_once(as_if_large, awkward_book):
    plan = get_physical_plan(SavedQueries.of(Book(as_if_large, awkward_book)).counts)
    assert len(re.findall(r"Exchange hashpartitioning\(submission_id", plan)) == 3
    assert re.search(r"WindowGroupLimit.*Partial", plan)
