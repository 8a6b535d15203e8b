"""Tests that approximate results stay within their stated error bounds."""

import math

import numpy as np
import pytest

from lagbook import Book
from lagbook.operators.estimates import find_frequent_policies, sampled_triangle
from lagbook.plans import estimates, estimates_sql
from tests.support import assert_same_rows, spark_to_pandas, sql_to_pandas


@pytest.fixture(params=["awkward_book", "large_book"])
def book(request):
    return request.getfixturevalue(request.param)


def test_claimant_counts(spark, book):
    approx = spark_to_pandas(estimates.approx_rolling_claimants(spark, book)).set_index(
        "check_month"
    )
    exact = sql_to_pandas(book, estimates_sql.EXACT_CLAIMANTS_SQL).set_index(
        "check_month"
    )
    assert sorted(approx.index) == sorted(exact.index)
    assert (abs(approx.loc[exact.index] - exact) <= np.maximum(0.05 * exact, 2)).all(
        axis=None
    )


def test_lag_quantiles(spark, book):
    expected = [
        (
            kind,
            len(lags),
            *(lags[math.ceil(p * len(lags) / 100) - 1] for p in (50, 90, 99)),
        )
        for kind, lags in sql_to_pandas(book, estimates_sql.SORTED_LAGS_SQL).to_numpy()
    ]
    assert_same_rows(estimates.approx_lag_quantiles(spark, book).collect(), expected)


def test_frequent_policies(spark, book):
    exact = sql_to_pandas(book, estimates_sql.YEARLY_POLICY_CHECKS_SQL)
    approx = spark_to_pandas(estimates.approx_dominant_policies(spark, book))
    joined = exact.merge(approx, how="left", validate="one_to_one")
    share = joined.checks / joined.year_checks
    is_found = joined.estimated_checks.notna()
    assert is_found.sum() == len(approx)
    assert is_found[share >= 0.005].all() and not is_found[share < 0.004].any()
    assert (abs(joined.estimated_checks - joined.checks) <= 0.001 * joined.year_checks)[
        is_found
    ].all()


def test_frequent_policies_when_cardinality_exceeds_sketch_capacity(spark):
    payments = spark.range(0, 1_000_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 1000 < 5 THEN -1 WHEN id % 1000 < 8 THEN -2 "
        "WHEN id % 1000 < 338 THEN -3 ELSE id END AS policy_id",
        "TIMESTAMP_NTZ '2024-05-01 00:00:00' AS check_date",
    )
    approx = {
        row.policy_id: row.estimated_checks
        for row in find_frequent_policies(payments).collect()
    }
    assert approx == pytest.approx({-1: 5_000, -3: 330_000}, abs=1_000)


def test_sampled_triangle_is_within_tolerance_and_deterministic(spark, book):
    approx = spark_to_pandas(estimates.sampled_count_triangle(spark, book))
    exact = sql_to_pandas(book, estimates_sql.YEARLY_COUNT_TRIANGLE_SQL)
    joined = exact.merge(approx, validate="one_to_one").sort_values("period")
    assert len(joined) == len(exact) == len(approx)
    error = abs(joined.estimated_count - joined.claim_count)
    assert (error <= 30 + 15 * np.sqrt(joined.squared_weights)).all()
    assert joined.groupby("incurred_year").estimated_count.is_monotonic_increasing.all()
    repartitioned = (table.repartition(3) for table in Book(spark, book).claim_tables)
    assert_same_rows(sampled_triangle(*repartitioned).collect(), approx.to_numpy())
