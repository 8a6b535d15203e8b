"""Claim frequency by policy, segment, account and time."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagbook.defaults import EXTRACT_TIME
from lagbook.models.balancing import fit_balanced_factors
from lagbook.operators import attribution, experience, renewals
from lagbook.operators.payments import first_paid_claims
from lagbook.sources.book import Book
from lagbook.sources.stored import SnapshotTable
from lagbook.sources.workspace import resolve_work_dir

log = logging.getLogger(__name__)


def _load_activity(book: Book) -> DataFrame:
    return experience.build_activity(
        first_paid_claims(*book.claim_tables), book["enrollment_reports"]
    )


def rolling_frequency_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    maturity: int = 6,
) -> DataFrame:
    """Compute rolling 12-month frequency at equal maturity, and its year-over-year change."""
    book = Book(spark, data_dir)
    paid_claims = first_paid_claims(*book.claim_tables)
    return experience.rolling_trend(
        paid_claims, book["enrollment_reports"], as_of, maturity
    )


def frequency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency by segment and year, with subtotals for both and a grand total."""
    book = Book(spark, data_dir)
    return experience.frequency_rollup(_load_activity(book), book["policies"])


def policy_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare and rank each policy's frequency within its segment, for use at renewal."""
    book = Book(spark, data_dir)
    return experience.policy_experience(
        experience.policy_totals(_load_activity(book), book["policies"])
    )


def policy_credibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each policy's credibility weight and blend its frequency with the book's."""
    book = Book(spark, data_dir)
    totals = experience.policy_totals(_load_activity(book), book["policies"])
    return experience.policy_credibility(totals)


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group policies into employer accounts by following their renewal links."""
    return renewals.assign_accounts(Book(spark, data_dir)["policies"])


def frequency_by_renewal_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the frequency of new business with that of first, second and later renewals."""
    book = Book(spark, data_dir)
    lineage = renewals.renewal_lineage(book["policies"])
    return experience.frequency_by_renewal(_load_activity(book), lineage)


def frequency_change_attribution(
    spark: SparkSession, data_dir: str, *, last_year: int = 2024, maturity: int = 12
) -> DataFrame:
    """Decompose each year's change in frequency into experience and mix effects by account.

    Only claims first paid by development month ``maturity`` are counted, so that years are
    comparable. That month should have ended for every cohort in ``last_year``.
    """
    book = Book(spark, data_dir)
    paid_claims = first_paid_claims(*book.claim_tables).filter(
        F.col("period") <= maturity
    )
    activity = experience.build_activity(paid_claims, book["enrollment_reports"])
    account_years = attribution.account_years(
        activity, renewals.assign_accounts(book["policies"])
    )
    return attribution.attribute_changes(
        account_years.filter(F.col("year") <= last_year)
    )


def balanced_frequency_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    before_year: int = 2025,
    work_dir: str | None = None,
) -> DataFrame:
    """Fit claim counts with segment, year and season factors that balance to the actual counts.

    Months from ``before_year`` onward are excluded as immature. The factors and their convergence
    flag are written to the ``factors`` table under ``work_dir``.
    """
    book = Book(spark, data_dir)
    mature_activity = _load_activity(book).filter(
        F.year("calendar_month") < before_year
    )
    rating_cells = experience.segment_totals(
        mature_activity, book["policies"], ["calendar_month"]
    )
    fit = fit_balanced_factors(rating_cells.filter(F.col("member_months") > 0))
    log.log(
        logging.INFO if fit.is_balanced else logging.WARNING,
        "totals %s after %d passes; the largest relative gap is %.1e",
        "balance" if fit.is_balanced else "do not balance",
        fit.passes,
        fit.largest_gap,
    )
    factors = fit.factors().withColumn("is_balanced", F.lit(fit.is_balanced))
    rating_dir = resolve_work_dir(spark, work_dir, "rating")
    SnapshotTable(spark, f"{rating_dir}/factors", factors.schema).write(factors)
    return fit.cells.select(
        "segment", "calendar_month", "member_months", "claim_count", "fitted_count"
    )
