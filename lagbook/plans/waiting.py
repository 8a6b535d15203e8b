"""Jobs for payment lag and the backlog of unpaid submissions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lagbook.defaults import EXTRACT_TIME
from lagbook.operators import waiting
from lagbook.sources.book import Book


def payment_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of days from incurred date to first check, by incurred month."""
    return waiting.lags_by_cohort(
        waiting.payment_lags(*Book(spark, data_dir).claim_tables)
    )


def time_to_payment_curve(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Estimate time to first payment by channel, treating unpaid submissions as right-censored."""
    book = Book(spark, data_dir)
    return waiting.time_to_payment(book["submissions"], book["payment_requests"], as_of)


def open_claim_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    first_valuation: date = date(2020, 2, 1),
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Count submissions awaiting a first check at the start of each month, by age band."""
    book = Book(spark, data_dir)
    return waiting.open_inventory(
        book["submissions"], book["payment_requests"], first_valuation, as_of
    )
