"""Jobs that expose the claim-level detail underlying the triangle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lagbook.operators import claimants, payments
from lagbook.operators.scope import apply_scope, count_listings, scoped_counts
from lagbook.sources.book import Book

_DEDUCTIBLES = (10_000, 25_000, 50_000, 100_000, 250_000, 500_000)


def first_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's first check, which determines when the claim is counted."""
    book = Book(spark, data_dir)
    return payments.first_payments(book["payment_requests"], book["submissions"])


def payment_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each submission's checks in order and add the time since the previous check."""
    book = Book(spark, data_dir)
    return payments.payment_sequence(book["payment_requests"], book["submissions"])


def claim_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each first-paid claim with its incurred month, check month and development period."""
    paid_claims = payments.first_paid_claims(*Book(spark, data_dir).claim_tables)
    return paid_claims.select(
        "submission_id", "policy_id", "cohort", "check_month", "period", "weight"
    )


def scoped_claims(
    spark: SparkSession, data_dir: str, *, dedupe_scope: bool = False
) -> DataFrame:
    """Return each saved list's first-paid claims, once per policy listing unless ``dedupe_scope`` is set."""
    paid_claims = claim_months(spark, data_dir).drop("period")
    return apply_scope(
        paid_claims, Book(spark, data_dir)["query_scopes"], ["query_id"], dedupe_scope
    )


def deduplicated_scope_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims per saved list and cohort, both with and without deduplicating policy listings."""
    book = Book(spark, data_dir)
    paid_claims = payments.first_paid_claims(*book.claim_tables)
    listings = count_listings(book["query_scopes"], ["query_id"])
    return scoped_counts(paid_claims, listings, by=["query_id"], per=["cohort"])


def top_claimants(spark: SparkSession, data_dir: str, *, top: int = 3) -> DataFrame:
    """Return each policy's top claimants by paid claim count, with their share of its claims."""
    paid_claims = payments.first_paid_claims(*Book(spark, data_dir).claim_tables)
    return claimants.top_claimants(paid_claims, top)


def claim_episodes(
    spark: SparkSession, data_dir: str, *, max_gap_days: int = 30
) -> DataFrame:
    """Group each claimant's claims into episodes of care, to count occurrences rather than bills."""
    book = Book(spark, data_dir)
    return claimants.claim_episodes(book["submissions"], book["claims"], max_gap_days)


def stop_loss_layers(
    spark: SparkSession, data_dir: str, *, deductibles: Sequence[int] = _DEDUCTIBLES
) -> DataFrame:
    """Compute claimant counts and excess amounts above each per-person deductible, for pricing.

    A deductible resets each policy year and applies to deduplicated payments net of refunds.
    """
    book = Book(spark, data_dir)
    claimant_totals = claimants.yearly_claimants(*book.claim_tables, book["policies"])
    return claimants.excess_layers(claimant_totals, deductibles)
