"""Tests for payment reconciliation with and without hot submission keys. All data is synthetic."""

import re
from decimal import Decimal

import pytest

from lagbook import Book
from lagbook.operators.audit import reconcile_payments
from lagbook.operators.skew import HOT_GROUP_ROWS
from lagbook.plans.audit_sql import PAYMENT_RECONCILIATION_SQL
from tests.support import assert_matches_sql, get_physical_plan, tuples

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("hot_rows", [3, HOT_GROUP_ROWS])
def test_reconciliation_is_independent_of_hot_key_threshold(
    spark, awkward_book, empty_book, hot_rows
):
    for location in (awkward_book, empty_book):
        reconciliation_df = reconcile_payments(
            *Book(spark, location).claim_tables, hot_rows=hot_rows
        )
        assert_matches_sql(reconciliation_df, location, PAYMENT_RECONCILIATION_SQL)


@pytest.mark.parametrize("hot_rows", [1, HOT_GROUP_ROWS])
def test_reconciliation_handles_nulls_duplicate_rows_and_duplicate_ids(
    make_book, hot_rows
):
    book = make_book(
        submissions=[(1,), (2,), (3,), (3,)],
        claims=[(1, "2020-01-10"), (3, "2020-03-01")],
        payment_requests=[
            (11, 1, None, "2020-01-25", "1.00"),  # A null policy_id sorts first
            (11, 1, None, "2020-01-25", None),
            (11, 1, 7, "2020-01-25", "2.00"),
            (12, 1, 7, "2020-02-25", "4.00"),
            (10, 1, 7, None, "8.00"),
            (
                21,
                2,
                7,
                "2020-01-25",
                "16.00",
            ),  # Two checks for one submission with no matching claim
            (22, 2, 7, "2020-02-25", "32.00"),
            (
                31,
                3,
                7,
                "2020-01-25",
                "64.00",
            ),  # Counted once per matching submission row
            (41, None, 7, "2020-01-25", None),
            (42, None, 7, "2020-02-25", None),
            (43, None, 7, None, "128.00"),
        ],
    )
    assert sorted(
        tuples(reconcile_payments(*book.claim_tables, hot_rows=hot_rows))
    ) == [
        ("before_period_1", 2, 2, Decimal(128)),
        ("in_triangle", 2, 1, Decimal(1)),
        ("no_claim", 2, 1, Decimal(48)),
        ("no_submission", 2, 0, Decimal(0)),
        ("not_first", 2, 1, Decimal(6)),
        ("unpaid", 2, 1, Decimal(136)),
    ]


def test_each_table_is_shuffled_and_sorted_once(as_if_large, awkward_book):
    plan = get_physical_plan(
        reconcile_payments(*Book(as_if_large, awkward_book).claim_tables)
    )
    assert len(re.findall(r"Exchange hashpartitioning\(submission_id", plan)) == 3
    assert len(re.findall(r"Sort \[", plan)) == 3
