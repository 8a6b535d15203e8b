"""Input data quality checks and reconciliations of the rows the report includes and excludes."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lagbook.operators import audit
from lagbook.operators.constraints import REPORT_INPUTS, check_tables
from lagbook.operators.duplicates import find_suspected_duplicates
from lagbook.operators.payments import first_paid_claims
from lagbook.sources.book import Book

log = logging.getLogger(__name__)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate keys, duplicate rows and orphan rows in the report's inputs.

    Schema mismatches are logged as warnings. Violations never fail the job.
    """
    book = Book(spark, data_dir)
    tables = {}
    for name in REPORT_INPUTS:
        tables[name], schema_mismatches = book.inspect(name)
        for mismatch in schema_mismatches:
            log.warning("%s: %s", name, mismatch)
    return check_tables(tables)


def payment_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid submissions excluded from the report by a missing submission, claim or incurred date."""
    return audit.find_orphan_payments(*Book(spark, data_dir).claim_tables)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all payment rows by outcome: included in the triangle, or the exclusion reason."""
    return audit.reconcile_payments(*Book(spark, data_dir).claim_tables)


def enrollment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all enrollment reports by outcome: included in lives, or the exclusion reason."""
    return audit.reconcile_enrollment(*Book(spark, data_dir).exposure_tables)


def claims_outside_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find first-paid claims incurred outside the term of the policy that paid them."""
    book = Book(spark, data_dir)
    return audit.claims_outside_contract(
        first_paid_claims(*book.claim_tables), book["policies"]
    )


def duplicate_payment_suspects(
    spark: SparkSession, data_dir: str, *, within_days: int = 30
) -> DataFrame:
    """Find suspected duplicate payments of the same bill under different request IDs."""
    return find_suspected_duplicates(
        Book(spark, data_dir)["payment_requests"], within_days
    )
