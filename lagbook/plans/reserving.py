"""Reserving jobs that estimate outstanding claim counts and liabilities."""

from datetime import date, datetime

from dateutil.relativedelta import relativedelta
from pyspark.sql import DataFrame, SparkSession

from lagbook.defaults import EXTRACT_TIME
from lagbook.models.bootstrap import bootstrap_ultimates
from lagbook.operators import liability, reserving
from lagbook.operators.enrollment import monthly_members
from lagbook.operators.payments import deduplicate_payments
from lagbook.operators.views import paid_cells
from lagbook.plans.claims import claim_months
from lagbook.plans.triangles import incremental_counts
from lagbook.sources.book import Book


def _build_count_triangle(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return reserving.build_development_triangle(
        incremental_counts(spark, data_dir), as_of
    )


def development_factors(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute monthly age-to-age factors and completion factors for the count triangle."""
    return reserving.development_factors(_build_count_triangle(spark, data_dir, as_of))


def chain_ladder_ultimates(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Project ultimate and outstanding claim counts per incurred month, up to the horizon."""
    ultimates = reserving.chain_ladder(_build_count_triangle(spark, data_dir, as_of))
    return ultimates.withColumnRenamed("paid", "paid_count")


def cape_cod_ultimates(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Estimate ultimate claim counts from paid claims and exposure with the Cape Cod method.

    This is more stable than chain ladder for immature cohorts.
    """
    members = monthly_members(Book(spark, data_dir)["enrollment_reports"])
    return reserving.cape_cod(_build_count_triangle(spark, data_dir, as_of), members)


def reserve_standard_errors(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Estimate each projected claim count's standard error from historical development variance."""
    return reserving.standard_errors(_build_count_triangle(spark, data_dir, as_of))


def actual_versus_expected(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    months: int = 12,
) -> DataFrame:
    """Back-test the development factors from ``months`` months earlier against claims paid since."""
    prior_as_of = as_of - relativedelta(months=months)
    return reserving.actual_versus_expected(
        _build_count_triangle(spark, data_dir, prior_as_of), months
    )


def tail_factor_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    last_period: int = 59,
) -> DataFrame:
    """Extrapolate development factors past the horizon by fitting a curve to observed factors."""
    return reserving.tail_factors(
        _build_count_triangle(spark, data_dir, as_of), last_period=last_period
    )


def bootstrap_ultimate_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    replicates: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap percentile intervals for each ultimate claim count by resampling policies."""
    return bootstrap_ultimates(
        claim_months(spark, data_dir), as_of, replicates, seed=seed
    )


def _load_paid_cells(book: Book) -> DataFrame:
    payments, submissions, claims = book.claim_tables
    return paid_cells(deduplicate_payments(payments), submissions, claims)


def unpaid_claim_liability(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    last_period: int = liability.LAST_PERIOD,
) -> DataFrame:
    """Estimate the unpaid liability and ultimate cost per member-month for each incurred month.

    The valuation date is the first day of the ``as_of`` month. The estimate uses all deduplicated
    payments dated before it, in any development period and net of refunds. A fitted tail extends
    development to ``last_period``.
    """
    book = Book(spark, data_dir)
    valuation_date = date(as_of.year, as_of.month, 1)
    estimates = liability.estimate_liability(
        _load_paid_cells(book), [valuation_date], last_period
    )
    members = monthly_members(book["enrollment_reports"])
    return liability.with_member_cost(estimates.drop("valuation_date"), members)


def liability_roll_forward(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2021,
    last_year: int = EXTRACT_TIME.year - 1,
) -> DataFrame:
    """Roll each year's opening reserve forward through new claims, re-estimates and payments.

    Each 1 January balance is valued as :func:`unpaid_claim_liability` would have on that date.
    """
    return liability.roll_forward(
        _load_paid_cells(Book(spark, data_dir)), first_year, last_year
    )


def claim_run_off(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Forecast monthly first-payment counts on claims already incurred, for staff planning."""
    return reserving.run_off(_build_count_triangle(spark, data_dir, as_of))


def calendar_month_effects(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compare actual and expected paid claim counts by calendar month.

    Months with unusually fast or slow payments distort the development factors.
    """
    return reserving.calendar_effects(_build_count_triangle(spark, data_dir, as_of))
