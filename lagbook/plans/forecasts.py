"""Models trained on historical data. Forecasts are returned alongside the actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lagbook.models import claim_counts, growth, patterns, payment_speed
from lagbook.plans.claims import claim_months
from lagbook.sources.book import Book


def _load_intake(book: Book) -> DataFrame:
    return payment_speed.intake(
        book["submissions"], book["claims"], book["payment_requests"]
    )


def claim_count_model(
    spark: SparkSession, data_dir: str, *, year: int = 2024
) -> DataFrame:
    """Predict claim counts per policy and month of ``year``, training on earlier years."""
    exposure_tables = Book(spark, data_dir).exposure_tables
    policy_months = claim_counts.policy_months(
        claim_months(spark, data_dir), *exposure_tables
    )
    return claim_counts.predict_claim_counts(policy_months, year)


def slow_payment_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2024, 7, 1),
    end: date = date(2025, 7, 1),
) -> DataFrame:
    """Predict at intake which submissions will wait more than 45 days for a first check."""
    return payment_speed.predict_slow_payments(
        _load_intake(Book(spark, data_dir)), start, end
    )


def open_claim_payment_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict each open submission's probability of a first check within 1, 3 and 6 months."""
    return payment_speed.forecast_open_claims(
        _load_intake(Book(spark, data_dir)), cutoff
    )


def enrollment_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = date(2025, 6, 1),
    months: int = 6,
) -> DataFrame:
    """Forecast monthly enrollment per policy, with the report's flat projection as a baseline."""
    sizes = growth.policy_sizes(Book(spark, data_dir)["enrollment_reports"])
    return growth.forecast_sizes(sizes, origin, months)


def development_pattern_clusters(
    spark: SparkSession, data_dir: str, *, before: date = date(2025, 1, 1)
) -> DataFrame:
    """Cluster policies into fast, usual and slow payers, so each group can get its own triangle."""
    policy_patterns = patterns.development_patterns(
        claim_months(spark, data_dir), before
    )
    return patterns.cluster_patterns(policy_patterns)
