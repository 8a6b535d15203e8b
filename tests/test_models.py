"""Models score the expected rows, beat a naive baseline on held-out data, and have no data leakage."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lagbook import Book
from lagbook.models import glm
from lagbook.models.balancing import fit_balanced_factors
from lagbook.models.claim_counts import policy_months, predict_claim_counts
from lagbook.models.patterns import cluster_patterns
from lagbook.models.payment_speed import predict_slow_payments
from lagbook.plans import JOBS, experience, forecasts, forecasts_sql
from lagbook.plans.experience_sql import RATING_CELLS_SQL
from lagbook.sources.schemas import TABLE_SCHEMAS
from tests.books import generate_edge_case_tables
from tests.support import assert_same_rows, spark_to_pandas, sql_to_pandas, write_book

pytestmark = pytest.mark.side_by_side

POLICY_MONTHS_2024_SQL = (
    f"FROM ({forecasts_sql.POLICY_MONTHS_SQL}) WHERE year(calendar_month) = 2024"
)


def validate_scored_rows(result_df, book, sql):
    """Validate a model's output and return it as a pandas DataFrame.

    The last column holds the score, which must be finite and non-negative. All other columns
    must match the result of ``sql``.
    """
    scored = spark_to_pandas(result_df)
    assert_same_rows(
        scored.iloc[:, :-1].to_numpy(object), sql_to_pandas(book, sql).to_numpy(object)
    )
    assert (
        len(scored)
        and np.isfinite(scored.iloc[:, -1]).all()
        and (scored.iloc[:, -1] >= 0).all()
    )
    return scored


def deviance(actual, predicted):
    return (
        2
        * (actual * np.log(actual.clip(lower=1) / predicted) - actual + predicted).sum()
    )


def test_claim_count_model_beats_flat_rate_baseline(spark, large_book):
    scored = validate_scored_rows(
        forecasts.claim_count_model(spark, large_book),
        large_book,
        POLICY_MONTHS_2024_SQL,
    )
    history = sql_to_pandas(large_book, forecasts_sql.POLICY_MONTHS_SQL)
    history = history[history.calendar_month < date(2024, 1, 1)]
    baseline = scored.member_months * history.actual.sum() / history.member_months.sum()
    assert scored.predicted.sum() == pytest.approx(scored.actual.sum(), rel=0.05)
    assert deviance(scored.actual, scored.predicted) < 0.85 * deviance(
        scored.actual, baseline
    )


def test_slow_payment_classifier_auc_and_calibration(spark, sample_book):
    result_df = forecasts.slow_payment_classifier(spark, sample_book)
    scored = validate_scored_rows(
        result_df, sample_book, forecasts_sql.SLOW_SUBMISSIONS_SQL
    )
    num_slow = scored.slow.sum()
    num_fast = (~scored.slow).sum()
    auc = (
        scored.probability.rank()[scored.slow].sum() - num_slow * (num_slow + 1) / 2
    ) / (num_slow * num_fast)
    assert auc > 0.65 and scored.probability.max() <= 1
    assert scored.probability.mean() == pytest.approx(scored.slow.mean(), abs=0.03)


def test_open_claim_forecast_beats_base_rate(spark, sample_book):
    result_df = forecasts.open_claim_payment_forecast(spark, sample_book)
    scored = validate_scored_rows(
        result_df, sample_book, forecasts_sql.OPEN_CLAIM_OUTCOMES_SQL
    )
    for _, group in scored.groupby("horizon_months"):
        assert ((group.probability - group.paid) ** 2).mean() < 0.7 * group.paid.var(
            ddof=0
        )
    by_horizon = scored.pivot(
        index="submission_id", columns="horizon_months", values="probability"
    )
    assert (np.diff(by_horizon, axis=1) >= 0).all() and scored.probability.max() <= 1


def test_enrollment_forecast_beats_flat_projection(spark, sample_book):
    result_df = forecasts.enrollment_forecast(spark, sample_book)
    scored = validate_scored_rows(
        result_df, sample_book, forecasts_sql.FUTURE_SIZES_SQL
    )
    mape = scored[["predicted", "flat"]].div(scored.actual, axis=0).sub(1).abs().mean()
    assert mape["predicted"] < 0.8 * mape["flat"]


def test_enrollment_forecast_ignores_outlier_in_latest_report(spark, make_book):
    sizes = [100, 100, 100, 100, 100, 900, 100]
    book = make_book(
        enrollment_reports=[(1, 2025, m, n, 0, 0, 0) for m, n in enumerate(sizes, 1)]
    )
    (row,) = forecasts.enrollment_forecast(spark, book.location).collect()
    assert (row.flat, row.predicted) == (900, pytest.approx(100))


@pytest.fixture(scope="module")
def planted_book(tmp_path_factory):
    """Write a synthetic book of three segments, each with a known claim rate, channel and payment lag."""
    rng = random.Random(5)
    profiles = [
        (" Retail", 1, "portal", 0),
        ("mining", 2, "FAX ", 92),
        (None, 4, "", 215),
    ]
    tables = {name: [] for name in TABLE_SCHEMAS}
    for policy_id in range(30):
        segment, claims_per_month, channel, lag_days = profiles[policy_id % 3]
        year = 2022 + policy_id // 10
        tables["policies"].append((policy_id, date(year, 1, 1), 12, segment))
        for month in range(1, 13):
            tables["enrollment_reports"].append(
                (policy_id, year, month, 70, 10, 10, 10)
            )
            for _ in range(claims_per_month):
                submission_id = len(tables["claims"])
                received_at = datetime(year, month, 10)
                check_date = received_at + timedelta(days=lag_days + rng.randint(0, 25))
                tables["claims"].append((submission_id, received_at.date()))
                tables["submissions"].append(
                    (submission_id, None, channel, received_at)
                )
                tables["payment_requests"] += [
                    (submission_id, submission_id, policy_id, check_date),
                    (0, submission_id),
                ]
    return write_book(tmp_path_factory.mktemp("planted"), tables)


def test_claim_count_model_generalizes_to_new_policies(spark, planted_book):
    scored = spark_to_pandas(forecasts.claim_count_model(spark, planted_book))
    assert len(scored) == 120 and np.allclose(scored.predicted, scored.actual, rtol=0.1)


def test_claim_count_model_is_robust_to_one_month_spike(spark, planted_book):
    exposure_tables = Book(spark, planted_book).exposure_tables
    policy_months_df = policy_months(
        JOBS["claim_months"](spark, planted_book), *exposure_tables
    )
    multiplier = F.when(F.col("calendar_month") == date(2023, 3, 1), 10).otherwise(1)
    scored = spark_to_pandas(
        predict_claim_counts(
            policy_months_df.withColumn("actual", F.col("actual") * multiplier), 2024
        )
    )
    assert np.allclose(scored.predicted, scored.actual, rtol=0.25)


def test_classifier_separates_slow_and_fast_channels(spark, planted_book):
    scored = spark_to_pandas(forecasts.slow_payment_classifier(spark, planted_book))
    assert (
        scored.slow.nunique() == 2 and ((scored.probability > 0.5) == scored.slow).all()
    )


def test_classifier_learns_rare_channels_at_high_cardinality(spark):
    submissions_df = spark.range(60_000).selectExpr(
        "id AS submission_id",
        "make_timestamp_ntz(int(2023 + id % 2), 8, 1, 0, 0, 0) AS received_at",
        "if(id < 40000, id div 2 % 100, 100 + id div 2 % 200) AS number",
        "string(number) AS channel",
        "'surgery' AS claim_type",
        "0 AS delay_band",
        "if(number < 200, received_at, NULL) AS first_check",
    )
    scored = spark_to_pandas(
        predict_slow_payments(submissions_df, date(2024, 7, 1), date(2025, 7, 1))
    )
    assert (
        scored.slow.sum() == 5000 and ((scored.probability > 0.5) == scored.slow).all()
    )


def make_units_with_300_segments(spark):
    """Build policy-months with new policies each year. Only the smallest segments deviate from the base rate."""
    return spark.range(600).selectExpr(
        "id AS policy_id",
        "CAST(NULL AS BIGINT) AS prior_policy_id",
        "int(2023 + id % 2) AS year",
        "make_date(year, 1, 1) AS calendar_month",
        "string(id div 2) AS segment",
        "if(id < 400, 20000L, 10000L) AS member_months",
        "if(id < 400, 200L, 500L) AS actual",
        *("1 AS season", "0D AS family_share", "1 AS filings", "'full' AS cover"),
    )


def test_claim_count_model_learns_rare_segments_at_high_cardinality(spark):
    scored = spark_to_pandas(
        predict_claim_counts(make_units_with_300_segments(spark), 2024)
    )
    assert len(scored) == 300 and np.allclose(
        scored.predicted, scored.actual, rtol=0.05
    )


def test_non_convergence_raises(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "2"})
    patterns_df = spark.range(100).selectExpr(
        "array_repeat(pow(id / 100, 4), 12) AS pattern"
    )
    with pytest.raises(ArithmeticError, match="did not settle"):
        cluster_patterns(patterns_df, max_passes=1)
    monkeypatch.setattr(glm, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        predict_claim_counts(make_units_with_300_segments(spark), 2024)


def test_clustering_recovers_known_payment_speeds(spark, planted_book):
    assignments = spark_to_pandas(
        forecasts.development_pattern_clusters(spark, planted_book)
    )
    assert (
        len(assignments) == 30
        and (assignments.cluster_number == assignments.policy_id % 3 + 1).all()
    )


def without_claims_of_2024(tables):
    return {
        "claims": [row for row in tables["claims"] if row[1] and row[1].year < 2024]
    }


def without_checks_on_scored_submissions(tables):
    scored_ids = {
        row[0]
        for row in tables["submissions"]
        if row[3] and row[3] >= datetime(2024, 7, 1)
    }
    return {
        "payment_requests": [
            row for row in tables["payment_requests"] if row[1] not in scored_ids
        ]
    }


def without_checks_from_2025(tables):
    payments = tables["payment_requests"]
    return {
        "payment_requests": [row for row in payments if row[3] and row[3].year < 2025]
    }


def with_later_sizes_doubled(tables):
    def double_future_enrollment(row):
        is_future = row[1] == 2025 and row[2] > 6
        return (
            (*row[:3], *(tier and tier * 2 for tier in row[3:7]), row[7])
            if is_future
            else row
        )

    return {
        "enrollment_reports": list(
            map(double_future_enrollment, tables["enrollment_reports"])
        )
    }


@pytest.mark.parametrize(
    ("name", "sql", "outcome", "other_future"),
    [
        ("claim_count_model", POLICY_MONTHS_2024_SQL, "actual", without_claims_of_2024),
        (
            "slow_payment_classifier",
            forecasts_sql.SLOW_SUBMISSIONS_SQL,
            "slow",
            without_checks_on_scored_submissions,
        ),
        (
            "open_claim_payment_forecast",
            forecasts_sql.OPEN_CLAIM_OUTCOMES_SQL,
            "paid",
            without_checks_from_2025,
        ),
        (
            "enrollment_forecast",
            forecasts_sql.FUTURE_SIZES_SQL,
            "actual",
            with_later_sizes_doubled,
        ),
    ],
    ids=["claim counts", "slow payments", "open claims", "enrollment"],
)
def test_models_score_edge_cases_without_data_leakage(
    spark, awkward_book, tmp_path, name, sql, outcome, other_future
):
    original = validate_scored_rows(JOBS[name](spark, awkward_book), awkward_book, sql)
    tables = generate_edge_case_tables()
    perturbed = spark_to_pandas(
        JOBS[name](spark, write_book(tmp_path, tables | other_future(tables)))
    )
    assert perturbed[outcome].sum() != original[outcome].sum()
    assert_same_rows(
        *(
            scored.drop(columns=outcome).to_numpy(object)
            for scored in (perturbed, original)
        )
    )


def clustered(spark, book):
    """Return the patterns, their zero-based cluster labels and their squared distances to each centroid."""
    actual = spark_to_pandas(forecasts.development_pattern_clusters(spark, book))
    expected = sql_to_pandas(book, forecasts_sql.DEVELOPMENT_PATTERNS_SQL)
    joined = expected.merge(actual, validate="one_to_one")
    assert len(joined) == len(actual) == len(expected)
    patterns = np.array(joined.pattern.tolist())
    labels = joined.cluster_number.to_numpy() - 1
    centroids = np.array(
        [patterns[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    assert (np.diff(centroids.sum(axis=1)) < 0).all()
    return patterns, labels, ((patterns[:, None] - centroids) ** 2).sum(axis=2)


def test_clusters_are_compact_and_ordered_by_payment_speed(spark, sample_book):
    patterns, labels, distances = clustered(spark, sample_book)
    assert (
        set(labels) == {0, 1, 2} and (distances.argmin(axis=1) == labels).mean() >= 0.99
    )
    assert (
        distances[np.arange(len(labels)), labels].sum()
        < 0.3 * len(labels) * patterns.var(axis=0).sum()
    )


def test_no_empty_clusters_when_most_patterns_are_identical(spark):
    patterns_df = spark.range(100).selectExpr(
        "id",
        "array_repeat(CASE WHEN id < 5 THEN 0.1D WHEN id < 10 THEN 0.6D ELSE 1D END, 12)",
    )
    sizes_df = (
        cluster_patterns(patterns_df.toDF("id", "pattern"))
        .groupBy("cluster_number")
        .count()
    )
    assert dict(sizes_df.collect()) == {1: 90, 2: 5, 3: 5}


def test_single_pattern_is_assigned_to_first_cluster(spark, awkward_book):
    assert list(clustered(spark, awkward_book)[1]) == [0]


@pytest.mark.parametrize("book", ["awkward_book", "sample_book"])
def test_factors_reproduce_fitted_counts_and_marginal_totals(
    spark, request, tmp_path, book
):
    book = request.getfixturevalue(book)
    result_df = experience.balanced_frequency_factors(
        spark, book, work_dir=str(tmp_path)
    )
    cells = validate_scored_rows(result_df, book, RATING_CELLS_SQL)
    months = pd.to_datetime(cells.calendar_month).dt
    dimensions = {"segment": cells.segment, "year": months.year, "season": months.month}
    factors = spark_to_pandas(spark.read.parquet(f"{tmp_path}/factors/0*")).set_index(
        ["kind", "level"]
    )
    product = cells.member_months
    for dimension, levels in dimensions.items():
        totals = cells.groupby(levels)[["claim_count", "fitted_count"]].sum()
        assert np.allclose(totals.fitted_count, totals.claim_count, rtol=1e-8)
        product = product * levels.astype(str).map(factors.factor[dimension])
    assert np.allclose(product, cells.fitted_count) and factors.is_balanced.all()


def test_balancing_recovers_known_factors_with_thousands_of_segments(spark):
    cells_df = spark.range(3000 * 24).selectExpr(
        "string(id div 24) AS segment",
        "add_months(DATE '2020-01-01', int(id % 24)) AS calendar_month",
        "1 + pmod(hash(id), 50) AS member_months",
        "member_months * (id div 24 % 5) * (1 + id % 12) * (2 + id % 24 div 12) AS claim_count",
    )
    fit = fit_balanced_factors(cells_df)
    max_error = fit.cells.agg(
        F.max(F.abs(F.col("fitted_count") - F.col("claim_count")))
    ).first()[0]
    assert fit.is_balanced and max_error < 1e-5
    assert not fit_balanced_factors(cells_df, max_passes=1).is_balanced
