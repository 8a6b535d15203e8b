"""Approximate metrics for a large book, computed from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from lagbook.operators import estimates
from lagbook.operators.waiting import lags_by_claim_type, payment_lags
from lagbook.sources.book import Book
from lagbook.sources.stored import SnapshotTable
from lagbook.sources.workspace import resolve_work_dir


def approx_rolling_claimants(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct paid claimants per month and rolling year from stored monthly sketches."""
    book = Book(spark, data_dir)
    sketch_dir = resolve_work_dir(spark, work_dir, "claimant-sketches")
    sketch_table = SnapshotTable(spark, sketch_dir, estimates.SKETCH_SCHEMA)
    sketch_table.write(
        estimates.claimant_sketches(book["payment_requests"], book["submissions"])
    )
    return estimates.rolling_claimants(sketch_table.read())


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of days from incurred date to first check, by claim type and overall."""
    return lags_by_claim_type(payment_lags(*Book(spark, data_dir).claim_tables))


def approx_dominant_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies whose share of a year's checks is large enough to skew a triangle."""
    return estimates.find_frequent_policies(Book(spark, data_dir)["payment_requests"])


def sampled_count_triangle(
    spark: SparkSession, data_dir: str, *, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the count triangle by incurred year from a deterministic sample of submissions."""
    return estimates.sampled_triangle(*Book(spark, data_dir).claim_tables, one_in, seed)
