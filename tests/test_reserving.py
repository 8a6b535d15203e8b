"""Tests for reserving methods on a small hand-calculated triangle, and for the bootstrap."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from lagbook.models.bootstrap import bootstrap_ultimates
from lagbook.operators import reserving
from lagbook.plans import JOBS
from lagbook.plans.claims_sql import CLAIM_MONTHS_SQL
from lagbook.plans.reserving_sql import CHAIN_LADDER_ULTIMATES_SQL
from tests.support import assert_same_rows, spark_to_pandas, sql_to_pandas

pytestmark = pytest.mark.side_by_side


@pytest.fixture
def steps(spark):
    """Build a triangle with cumulative counts of 10, 20, 22 for January; 20, 30 for February; and 30 for March."""
    cells_df = spark.sql("""
        SELECT make_date(2020, c, 1) AS cohort, make_date(2020, m, 1) AS check_month, claim_count
        FROM VALUES (1, 1, 10), (1, 2, 10), (1, 3, 2), (2, 2, 20), (2, 3, 10), (3, 3, 30)
            AS t(c, m, claim_count)
        """)
    return reserving.build_development_triangle(
        cells_df, datetime(2020, 4, 15), horizon=3
    )


def test_development_factors_and_ultimates(steps):
    factors = reserving.development_factors(steps, horizon=3).collect()
    assert_same_rows(
        factors, [(1, 2, 5 / 3, 11 / 6, 6 / 11), (2, 1, 1.1, 1.1, 1 / 1.1)]
    )
    ultimates = (
        reserving.chain_ladder(steps)
        .select("latest_period", "paid", "ultimate")
        .collect()
    )
    assert_same_rows(ultimates, [(3, 22, 22.0), (2, 30, 33.0), (1, 30, 55.0)])


def test_standard_errors(steps):
    variance = 10 * (2 - 5 / 3) ** 2 + 20 * (1.5 - 5 / 3) ** 2
    march_std_error = 55 * (variance / (5 / 3) ** 2 * (1 / 30 + 1 / 30)) ** 0.5
    expected = [(1, 22.0, 0.0), (2, 33.0, 0.0), (3, 55.0, march_std_error)]
    actual_df = reserving.standard_errors(steps).withColumn("cohort", F.month("cohort"))
    assert_same_rows(actual_df.collect(), expected)


def bootstrap_outstanding_claims(book, latest_periods, replicates=300):
    """Yield outstanding claims per cohort for each replicate, resampling policies with NumPy."""
    claims = sql_to_pandas(book, CLAIM_MONTHS_SQL)
    claims = claims[(claims.period <= 28) & claims.cohort.isin(latest_periods.index)]
    policy_idx = claims.policy_id.factorize(use_na_sentinel=False)[0]
    cohort_idx = latest_periods.index.get_indexer(claims.cohort)
    counts = np.zeros((policy_idx.max() + 1, len(latest_periods), 28))
    np.add.at(
        counts, (policy_idx, cohort_idx, claims.period.clip(lower=1) - 1), claims.weight
    )
    latest = latest_periods.to_numpy()
    is_observed = np.arange(2, 29) <= latest[:, None]
    rng = np.random.default_rng(0)
    for weights in rng.multinomial(
        len(counts), np.full(len(counts), 1 / len(counts)), replicates
    ):
        paid = np.tensordot(weights, counts, 1).cumsum(axis=1)
        factors = (paid[:, 1:] * is_observed).sum(axis=0) / (
            paid[:, :-1] * is_observed
        ).sum(axis=0)
        age_to_ultimate = np.where(is_observed, 1, factors).prod(axis=1)
        yield paid[np.arange(len(latest)), latest - 1] * (age_to_ultimate - 1)


def test_bootstrap_ranges_match_numpy_reference(spark, large_book):
    ranges = spark_to_pandas(JOBS["bootstrap_ultimate_ranges"](spark, large_book))
    ranges = ranges.set_index("cohort").sort_index()
    point_estimates = (
        sql_to_pandas(large_book, CHAIN_LADDER_ULTIMATES_SQL)
        .set_index("cohort")
        .sort_index()
    )
    assert list(ranges.index) == list(point_estimates.index)
    assert (
        np.allclose(ranges.ultimate, point_estimates.ultimate)
        and (ranges.replicates == 200).all()
    )
    assert (np.diff(ranges.filter(regex=r"paid_count|p\d\d_"), axis=1) >= 0).all()
    assert (ranges[ranges.latest_period == 28].standard_error == 0).all()

    reference_samples = np.array(
        list(bootstrap_outstanding_claims(large_book, point_estimates.latest_period))
    )
    is_immature = (ranges.latest_period <= 6).to_numpy()
    assert np.allclose(
        ranges.standard_error[is_immature],
        reference_samples.std(axis=0)[is_immature],
        rtol=0.25,
    )
    assert ranges.ultimate.between(ranges.p05_ultimate, ranges.p95_ultimate)[
        is_immature
    ].all()


def test_bootstrap_is_deterministic_and_keeps_sparse_cohorts_in_every_replicate(
    spark, awkward_book
):
    claims_df = JOBS["claim_months"](spark, awkward_book)
    original, repartitioned = (
        bootstrap_ultimates(df, datetime(2026, 1, 15), replicates=20).collect()
        for df in (claims_df, claims_df.repartition(3))
    )
    assert_same_rows(original, repartitioned)
    assert {row.replicates for row in original} == {20}
