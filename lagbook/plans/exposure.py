"""Enrollment and exposure jobs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lagbook.defaults import EXTRACT_TIME
from lagbook.functions.months import month_starts
from lagbook.operators import enrollment, exposure
from lagbook.sources.book import Book


def enrollment_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid enrollment report with its total, contract dates and months remaining."""
    return exposure.enrollment_base(*Book(spark, data_dir).exposure_tables)


def enrollment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid report with the additional member-months projected to contract end."""
    projected = exposure.project_enrollment(*Book(spark, data_dir).exposure_tables)
    return projected.drop("effective_month")


def policy_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each policy's exposure into reported and projected member-months."""
    return exposure.policy_exposure(*Book(spark, data_dir).exposure_tables)


def cohort_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum reported and projected member-months by effective month (the report's denominator)."""
    projected = exposure.project_policies(*Book(spark, data_dir).exposure_tables)
    return exposure.cohort_exposure(projected)


def earned_exposure(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count members in force per calendar month, forward-filling months without a report."""
    return enrollment.earned_exposure(*Book(spark, data_dir).exposure_tables, as_of)


def member_day_exposure(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute exposure in member-days, counting only the days that each contract covers.

    The result runs through the end of the month that contains ``as_of``.
    """
    daily_coverage = enrollment.daily_coverage(
        *Book(spark, data_dir).exposure_tables, as_of
    )
    return enrollment.member_days(daily_coverage)


def enrollment_gaps(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Find runs of contract months with no enrollment report. These gaps understate exposure."""
    return enrollment.enrollment_gaps(*Book(spark, data_dir).exposure_tables, as_of)


def tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coverage tier's share of enrollment by month."""
    return enrollment.tier_mix(Book(spark, data_dir)["enrollment_reports"])


def exposure_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2021,
    as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Backtest the projection by comparing lives as of each year's start with current values."""
    valuation_dates = month_starts(date(first_year, 1, 1), as_of, step=12)
    return exposure.exposure_restatement(
        *Book(spark, data_dir).exposure_tables, valuation_dates
    )
