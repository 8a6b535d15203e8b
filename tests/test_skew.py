"""Tests that hot keys are distributed across tasks without changing the results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lagbook import Book
from lagbook.models.claim_counts import predict_claim_counts
from lagbook.models.payment_speed import forecast_open_claims
from lagbook.operators import skew
from lagbook.operators.audit import claims_outside_contract
from lagbook.operators.duplicates import find_suspected_duplicates
from lagbook.operators.experience import policy_experience
from lagbook.operators.exposure import enrollment_base, project_enrollment
from lagbook.operators.payments import first_paid_claims, payment_sequence
from lagbook.operators.renewals import init_renewal_paths
from lagbook.operators.scope import apply_scope
from lagbook.plans.audit_sql import DUPLICATE_PAYMENT_SUSPECTS_SQL
from lagbook.plans.claims_sql import PAYMENT_SEQUENCE_SQL
from lagbook.stores.enrollment_feed import parse_lines
from tests.support import assert_matches_sql, tuples

pytestmark = pytest.mark.side_by_side


@pytest.fixture
def lopsided(spark):
    """Return skewed data: key 0 has a third of the rows, nearly all with the same day."""
    return spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key",
        "nullif(if(id < 300, id % 4, 2), 0) AS day",
        "id",
    )


def test_find_hot_keys_returns_only_hot_keys(lopsided):
    assert skew.find_hot_keys(lopsided, "key") == [0]
    assert skew.find_hot_keys(lopsided.filter("key > 0"), "key") == []
    assert len(skew.find_hot_keys(lopsided, "key", min_rows=1)) == 8


@pytest.mark.parametrize("hot_key", [0, None])
def test_preaggregates_only_hot_keys_including_null(lopsided, hot_key):
    key = F.when(F.col("key") > 0, F.col("key")).otherwise(hot_key)
    rows = lopsided.select(key.alias("key"), F.lit(1).alias("count"))
    result = skew.preaggregate_hot_keys(
        rows, "key", lambda df: df.groupBy("key").count(), 20_000
    )
    assert tuples(result.filter("count > 1")) == [(hot_key, 30_012)]
    assert result.count() == 90_000 - 30_012 + 1


def test_range_partitioned_running_aggregates_match_single_window(lopsided):
    measures = {
        "rows": (skew.SUM, F.lit(1)),
        "rare": (skew.SUM, F.expr("if(id % 30000 = 3, id, NULL)")),
        "least": (skew.MIN, F.hash("id")),
        "greatest": (skew.MAX, F.col("day")),
    }
    expected = skew.fold_earlier_rows(lopsided, ["key"], ["day", "id"], measures)
    partitioned = skew.range_partition_groups(lopsided, ["key"], ["day", "id"])
    assert (
        max(n for _, n in partitioned.groupBy(skew.RANGE_ID_COLUMN).count().collect())
        < 20_000
    )
    actual = skew.fold_across_pieces(partitioned, ["key"], ["day", "id"], measures)
    assert actual.count() == 90_000 and actual.exceptAll(expected).isEmpty()


def test_payment_sequence_with_hot_keys_matches_sql(spark, awkward_book):
    book = Book(spark, awkward_book)
    numbered = payment_sequence(
        book["payment_requests"], book["submissions"], hot_rows=3
    )
    assert_matches_sql(numbered, awkward_book, PAYMENT_SEQUENCE_SQL)


def test_duplicate_detection_with_hot_keys_matches_sql(spark, awkward_book):
    suspects = find_suspected_duplicates(
        Book(spark, awkward_book)["payment_requests"], hot_rows=3
    )
    assert_matches_sql(suspects, awkward_book, DUPLICATE_PAYMENT_SUSPECTS_SQL)


@pytest.mark.parametrize("days", [0, 90])
def test_duplicate_detection_with_custom_day_window_matches_sql(
    spark, awkward_book, days
):
    suspects = find_suspected_duplicates(
        Book(spark, awkward_book)["payment_requests"], days
    )
    sql = DUPLICATE_PAYMENT_SUSPECTS_SQL.replace("<= 30", f"<= {days}")
    assert_matches_sql(suspects, awkward_book, sql)


def test_duplicate_detection_handles_large_group_without_pairwise_join(spark):
    payments = spark.range(100_000).selectExpr(
        "id AS request_id",
        "1L AS submission_id",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS check_date",
        "CAST(5 AS DECIMAL(12, 2)) AS amount",
    )
    is_valid = (F.col("match_count") == F.col("request_id")) & (
        F.col("matched_request_id") == 0
    )
    assert tuples(find_suspected_duplicates(payments).groupBy(is_valid).count()) == [
        (True, 99_999)
    ]


def skew_to_one_policy(df):
    """Assign about half the rows to one policy. Skew splitting requires multiple map tasks."""
    policy_id = F.when(F.hash(*df.columns) > 0, 1700417).otherwise(F.col("policy_id"))
    return df.repartition(4).withColumn("policy_id", policy_id)


@pytest.mark.parametrize(
    "join",
    [
        lambda book, reports, claims: enrollment_base(reports, book["policies"]),
        lambda book, reports, claims: project_enrollment(reports, book["policies"]),
        lambda book, reports, claims: claims_outside_contract(claims, book["policies"]),
        lambda book, reports, claims: apply_scope(claims, book["policies"]),
        lambda book, reports, claims: apply_scope(
            claims, book["policies"], dedupe_scope=True
        ),
    ],
    ids=["base", "projection", "outside contract", "scope", "deduplicated scope"],
)
def test_row_preserving_joins_split_skewed_policy_partition(
    spark, sample_book, splits, join
):
    book = Book(spark, sample_book)
    reports = skew_to_one_policy(book["enrollment_reports"])
    assert splits(
        join(book, reports, skew_to_one_policy(first_paid_claims(*book.claim_tables)))
    )


def test_open_claim_forecast_splits_skewed_channel_and_type_partition(spark, splits):
    submissions = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "xxhash64(id) AS submission_id",
        "TIMESTAMP_NTZ '2024-10-10 00:00:00' AS received_at",
        "if(id % 2 = 0, 'mail', string(id % 200)) AS channel",
        "'surgery' AS claim_type",
        "CAST(NULL AS TIMESTAMP_NTZ) AS first_check",
    )
    assert splits(forecast_open_claims(submissions, date(2025, 1, 1)))


def test_claim_count_prediction_splits_null_prior_policy_partition(spark, splits):
    policy_months = spark.range(0, 40_000, numPartitions=4).selectExpr(
        "xxhash64(id div 2) AS policy_id",
        "if(id % 4 < 2, NULL, id) AS prior_policy_id",
        "int(2023 + id % 2) AS year",
        "make_date(year, 1, 1) AS calendar_month",
        *("10L AS member_months", "0L AS actual", "'a' AS segment", "1 AS season"),
        *("0D AS family_share", "1 AS filings", "'full' AS cover"),
    )
    assert splits(predict_claim_counts(policy_months, 2024))


def test_policy_experience_splits_skewed_frequency_partition(spark, splits):
    totals = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "xxhash64(id) AS policy_id",
        "'a' AS segment",
        "100L AS member_months",
        "if(id % 2 = 0, 0, id % 500) AS claim_count",
    )
    assert splits(policy_experience(totals))


def test_feed_parsing_splits_skewed_policy_partition(spark, sample_book, splits):
    book = Book(spark, sample_book)
    assert splits(
        parse_lines(skew_to_one_policy(book["enrollment_feed"]), book["policies"])
    )


def test_init_renewal_paths_splits_null_prior_policy_partition(spark, splits):
    policies = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "xxhash64(id) AS policy_id",
        "if(id % 2 = 0, NULL, xxhash64(id - 1)) AS prior_policy_id",
    )
    assert splits(init_renewal_paths(policies))
