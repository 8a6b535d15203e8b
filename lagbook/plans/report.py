"""Jobs that build, publish and export variants of the claim-frequency report."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagbook import sql
from lagbook.defaults import EXTRACT_TIME, HORIZON_MONTHS
from lagbook.functions.labels import parse_month_label
from lagbook.functions.measures import RATE_TYPE
from lagbook.operators import report
from lagbook.operators.enrollment import earned_exposure
from lagbook.operators.payments import first_paid_claims
from lagbook.operators.triangle import incremental_counts, to_long
from lagbook.sources.book import Book
from lagbook.sources.spreadsheet import export_report, import_report
from lagbook.sources.workspace import resolve_work_dir
from lagbook.stores.policy_claims import SegmentClaims
from lagbook.stores.saved_reports import SavedQueries, SavedReports
from lagbook.stores.staged_report import StagedReport

_IN_SEGMENT = "lower(trim(segment)) = lower(trim(:segment))"


def frequency_triangle(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Return cumulative first-paid claims per 1,000 member-months by cohort and development month.

    Rows are sorted by date. The job fails if an incurred month has paid claims and zero lives.
    """
    tables = Book(spark, data_dir).report_tables
    return report.frequency_triangle(*tables, as_of=as_of, horizon=horizon)


def scoped_frequency_triangle(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: str | DataFrame | None = None,
    predicate: str | Column | None = None,
    parameters: Mapping[str, Any] | None = None,
    dedupe_scope: bool = False,
    carry_first_cohort: bool = False,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Build the report for the policies in ``scope`` that match ``predicate``.

    ``scope`` is a book table name or any DataFrame with a ``policy_id`` column, and defaults to
    the policies table. ``parameters`` binds the predicate's ``:name`` markers. If both ``scope``
    and ``predicate`` are omitted, policies are filtered on the ``segment`` bind parameter, which
    defaults to ``services``.
    """
    book = Book(spark, data_dir)
    if scope is None and predicate is None:
        predicate = _IN_SEGMENT
        parameters = parameters or {"segment": "services"}
    return report.frequency_triangle(
        *book.report_tables,
        scope=book[scope] if isinstance(scope, str) else scope,
        predicate=predicate,
        parameters=parameters,
        dedupe_scope=dedupe_scope,
        carry_first_cohort=carry_first_cohort,
        as_of=as_of,
    )


def saved_query_triangles(
    spark: SparkSession,
    data_dir: str,
    *,
    query_id: int | None = None,
    user_id: int | None = None,
    as_of: datetime = EXTRACT_TIME,
    carry_first_cohort: bool = False,
    strict_exposure: bool = False,
    dedupe_scope: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish and return the reports for all saved queries, or for one owned by ``user_id``.

    Each report's column count is logged, even if the report is empty.
    """
    options = report.ReportOptions(
        as_of,
        carry_first_cohort=carry_first_cohort,
        strict_exposure=strict_exposure,
        dedupe_scope=dedupe_scope,
    )
    report_store = SavedReports(
        spark, resolve_work_dir(spark, work_dir, "saved-reports"), options
    )
    return report_store.publish(
        SavedQueries.of(Book(spark, data_dir), query_id, user_id)
    )


def stored_query_triangles(
    spark: SparkSession,
    data_dir: str,
    *,
    query_id: int | None = None,
    user_id: int | None = None,
    as_of: datetime = EXTRACT_TIME,
    reuse: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Build saved-query reports from first-paid claims materialized by segment and year.

    With ``reuse``, claims already stored in ``work_dir`` are not recomputed. A call for a single
    ``query_id`` and ``user_id`` then reads only the segment and year partitions the query selects.
    """
    book = Book(spark, data_dir)
    claim_store = SegmentClaims(
        book["policies"], resolve_work_dir(spark, work_dir, "segment-claims")
    )
    if not (reuse and claim_store.table.exists()):
        claim_store.store(first_paid_claims(*book.claim_tables))
    return SavedQueries.of(book, query_id, user_id, claim_store).reports(
        report.ReportOptions(as_of)
    )


def sql_report_call(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Register the report as a SQL function and call it for every (saved query, user) pair.

    The result shows which reports each user can access. A call with an empty result yields a
    single row with only ``query_id`` and ``user_id`` populated.
    """
    book = Book(spark, data_dir)
    sql.register_report_function(book, report.ReportOptions(as_of))
    # Saved queries are created manually, so the number of calls does not grow with data volume.
    user_ids = book["saved_queries"].agg(F.collect_set("user_id")).scalar()
    query_users = book["saved_queries"].select("query_id", user_ids.alias("users"))
    return sql.call_report_per_row(
        query_users.select("query_id", F.explode("users").alias("user_id"))
    )


def saved_report_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    query_id: int | None = None,
    user_id: int | None = None,
    as_of: datetime | None = EXTRACT_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Compare saved-query cells as published, without the carry-over bug, and fully corrected.

    The corrected report also deduplicates the policy scope and leaves months without lives null.
    The published and corrected reports are also written in wide format. Zero lives do not fail
    the job.
    """
    as_of = as_of or spark.range(1).select(F.localtimestamp()).first()[0]
    job_dir = resolve_work_dir(spark, work_dir, "reconciled-reports")
    queries = SavedQueries.of(Book(spark, data_dir), query_id, user_id).stored()
    base_options = report.ReportOptions(as_of, allow_zero_lives=True)
    reports = {"without_leak": queries.reports(base_options)}
    for variant, options in (
        ("published", replace(base_options, carry_first_cohort=True)),
        ("corrected", replace(base_options, strict_exposure=True, dedupe_scope=True)),
    ):
        reports[variant] = SavedReports(spark, f"{job_dir}/{variant}", options).publish(
            queries
        )
    return report.side_by_side(reports, as_of, ["query_id"]).select(
        "query_id",
        "cohort",
        "period",
        F.col("lives_published").alias("lives"),
        "published",
        "without_leak",
        "corrected",
        (F.col("corrected") - F.col("published")).cast(RATE_TYPE).alias("difference"),
    )


def strict_exposure_triangle(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Build the report with rates only, leaving cells null for months without valid exposure."""
    tables = Book(spark, data_dir).report_tables
    return report.frequency_triangle(*tables, as_of=as_of, strict_exposure=True)


def legacy_carry_triangle(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Reproduce the legacy running-total carry-over bug to reconcile with earlier reports."""
    tables = Book(spark, data_dir).report_tables
    return report.frequency_triangle(*tables, as_of=as_of, carry_first_cohort=True)


def earned_frequency_triangle(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Build the report using each incurred month's in-force members, so rows are comparable.

    The standard report divides a month's claims only by the exposure of policies starting in it.
    """
    book = Book(spark, data_dir)
    in_force_exposure = earned_exposure(*book.exposure_tables, as_of).select(
        F.col("calendar_month").alias("effective_month"),
        (F.col("reported_members") + F.col("carried_members")).alias("lives"),
    )
    cells = incremental_counts(first_paid_claims(*book.claim_tables))
    options = report.ReportOptions(as_of, strict_exposure=True)
    return report.report_from_cells(cells, in_force_exposure, options)


def staged_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the report in materialized stages and return each stage's row count.

    Given the ``work_dir`` of an interrupted run, the job resumes after the last completed stage.
    A ``work_dir`` created for a different book or ``as_of`` is rejected.
    """
    job_dir = resolve_work_dir(spark, work_dir, "staged-report")
    staged_report = StagedReport(spark, job_dir, report.ReportOptions(as_of))
    staged_report.run(Book(spark, data_dir))
    return staged_report.control_counts()


def report_export_unpivot(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    export_dir: str | None = None,
) -> DataFrame:
    """Export the report to CSV, read it back and unpivot it to one row per non-null cell."""
    output_dir = resolve_work_dir(spark, export_dir, "report-export")
    export_report(frequency_triangle(spark, data_dir, as_of=as_of), output_dir)
    return to_long(import_report(spark, output_dir), "frequency").select(
        parse_month_label("claim_incurred_date").alias("cohort"),
        "period",
        "lives",
        "frequency",
    )
