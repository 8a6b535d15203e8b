"""Claim development jobs with alternative groupings, exposure bases and measures."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lagbook.defaults import EXTRACT_TIME
from lagbook.operators import views
from lagbook.plans.claims import claim_months
from lagbook.plans.exposure import cohort_exposure
from lagbook.plans.triangles import incremental_counts
from lagbook.sources.book import Book


def average_frequency_curve(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Average the frequency at each development month across incurred months, weighted by lives."""
    cells = incremental_counts(spark, data_dir)
    exposure = cohort_exposure(spark, data_dir)
    return views.average_frequency_curve(cells, exposure, as_of)


def policy_triangles(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Build a cumulative count triangle for each policy, for use at renewal."""
    return views.policy_triangles(claim_months(spark, data_dir), as_of)


def segment_frequency_triangles(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Build a frequency triangle per segment, using its incurred-month enrollment as exposure."""
    exposure_tables = Book(spark, data_dir).exposure_tables
    return views.segment_triangles(
        claim_months(spark, data_dir), *exposure_tables, as_of
    )


def underwriting_month_triangle(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute frequency by policy effective month, so claims and lives cover the same policies."""
    claims = claim_months(spark, data_dir)
    exposure = cohort_exposure(spark, data_dir)
    return views.underwriting_triangle(
        claims, Book(spark, data_dir)["policies"], exposure, as_of
    )


def quarterly_yearly_triangles(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Roll up the count triangle by incurred quarter and year for financial statements."""
    return views.regrouped_triangles(incremental_counts(spark, data_dir), as_of)


def paid_amount_triangle(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute paid amounts and average cost per paid claim by incurred and development month."""
    return views.paid_amount_triangle(
        views.paid_cells(*Book(spark, data_dir).claim_tables), as_of
    )


def reported_claim_triangle(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count claims and claimants by month received to separate reporting lag from payment lag."""
    book = Book(spark, data_dir)
    return views.reported_triangle(book["submissions"], book["claims"], as_of)
