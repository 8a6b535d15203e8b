"""Jobs for the report's intermediate triangles, one per transformation step."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lagbook.defaults import EXTRACT_TIME
from lagbook.operators import triangle
from lagbook.operators.payments import first_paid_claims
from lagbook.operators.waiting import payment_lags
from lagbook.plans.exposure import cohort_exposure
from lagbook.sources.book import Book


def incremental_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-paid claims by incurred month and check month, as a sparse triangle."""
    return triangle.incremental_counts(
        first_paid_claims(*Book(spark, data_dir).claim_tables)
    )


def cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the cells and add a cumulative claim count partitioned by incurred month."""
    cells = incremental_counts(spark, data_dir)
    cumulative = triangle.cumulative_counts(triangle.number_cells(cells))
    return cumulative.select(
        *cells.columns, "cumulative_count", "cell_number", "starts_cohort"
    )


def frequency_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative rates per 1,000 lives, or counts for months with no enrollment reports."""
    cumulative = triangle.cumulative_counts(incremental_counts(spark, data_dir))
    rates = triangle.frequency_rates(cumulative, cohort_exposure(spark, data_dir))
    return rates.drop("claim_count")


def triangle_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the triangle's size and out-of-range claims to help choose a horizon."""
    return triangle.triangle_extent(incremental_counts(spark, data_dir))


def development_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map development periods to calendar months for each incurred month with a paid claim."""
    return triangle.development_calendar(
        payment_lags(*Book(spark, data_dir).claim_tables)
    )


def period_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align observed cells by development period, truncating at the horizon after accumulating."""
    cumulative = triangle.cumulative_counts(incremental_counts(spark, data_dir))
    aligned = triangle.align_periods(cumulative)
    return aligned.select(
        "cohort", "period", "check_month", "claim_count", "cumulative_count"
    )


def filled_count_triangle(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the dense count triangle with counts before and after masking immature periods."""
    dense = triangle.fill_forward(period_alignment(spark, data_dir), "cumulative_count")
    counts = dense.select("*", "cumulative_count").toDF(
        "cohort", "period", "filled_count", "shown_count"
    )
    return triangle.mask_immature(counts, "shown_count", as_of)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-filled rate triangle in long format, regardless of valuation time."""
    aligned = triangle.align_periods(frequency_rates(spark, data_dir))
    return triangle.fill_forward(aligned, "frequency", ["cohort", "lives"])


def maturity_mask(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the report in long format for charting, with null for periods that have not ended."""
    return triangle.mask_immature(forward_fill(spark, data_dir), "frequency", as_of)


def wide_triangle(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Pivot the report's numerators (cumulative counts) to one column per period."""
    dense = filled_count_triangle(spark, data_dir, as_of=as_of)
    return triangle.to_wide(dense, "shown_count").orderBy("cohort")


def pivot_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot incremental paid claim counts by period, without accumulating, filling or masking."""
    aligned = triangle.align_periods(incremental_counts(spark, data_dir))
    return triangle.to_wide(aligned, "claim_count")
