"""Streaming jobs that process all available source files and return the current result.

Rerunning a job with the same ``work_dir`` ingests only the files added since the last run.
``files_per_batch`` limits the micro-batch size. For long-running streams, see
:mod:`lagbook.streaming`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lagbook.defaults import EXTRACT_TIME
from lagbook.operators.report import ReportOptions
from lagbook.sources.book import Book
from lagbook.sources.workspace import resolve_work_dir
from lagbook.streaming import payments, report
from lagbook.streaming.intake import ClaimIntake


def stream_frequency_triangle(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    files_per_batch: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Update the published report from the payment and enrollment report streams."""
    book = Book(spark, data_dir)
    return report.live_report(
        book.stream("enrollment_reports", files_per_batch),
        book["policies"],
        book.stream("payment_requests", files_per_batch),
        book["submissions"],
        book["claims"],
        resolve_work_dir(spark, work_dir, "live-report"),
        ReportOptions(as_of),
    ).finish()


def stream_first_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Track each submission's first payment, replacing it if an earlier check arrives late."""
    book = Book(spark, data_dir)
    payment_stream = book.stream("payment_requests", files_per_batch)
    job_dir = resolve_work_dir(spark, work_dir, "live-first-payments")
    return report.live_first_payments(
        payment_stream, book["submissions"], job_dir
    ).finish()


def stream_triangle_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Update triangle cell counts, reassigning a claim if an earlier check arrives late."""
    book = Book(spark, data_dir)
    payment_stream = book.stream("payment_requests", files_per_batch)
    job_dir = resolve_work_dir(spark, work_dir, "live-cells")
    return report.live_cells(
        payment_stream, book["submissions"], book["claims"], job_dir
    ).finish()


def stream_late_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Update triangle cell counts, buffering each payment until its submission and claim arrive.

    Each row's ``status`` is either ``counted`` or identifies the data its first payments lack.
    """
    book = Book(spark, data_dir)
    table_names = ("payment_requests", "submissions", "claims")
    streams = (book.stream(name, files_per_batch) for name in table_names)
    return report.live_suspense(
        *streams, resolve_work_dir(spark, work_dir, "live-suspense")
    ).finish()


def stream_reported_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Join the submission and claim streams and count claims as soon as they are submitted.

    Each row's ``status`` is either ``reported`` or identifies the missing side of the join.
    """
    book = Book(spark, data_dir)
    streams = (book.stream(name, files_per_batch) for name in ("submissions", "claims"))
    intake = ClaimIntake(spark, resolve_work_dir(spark, work_dir, "live-intake"))
    intake.follow(*streams).finish()
    return intake.counts()


def stream_cohort_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Update projected lives, replacing a policy's projection when a later month is reported."""
    book = Book(spark, data_dir)
    enrollment_stream = book.stream("enrollment_reports", files_per_batch)
    job_dir = resolve_work_dir(spark, work_dir, "live-exposure")
    return report.live_exposure(enrollment_stream, book["policies"], job_dir).finish()


def stream_payment_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Deduplicate the payment stream, including rows redelivered months later."""
    payment_stream = Book(spark, data_dir).stream("payment_requests", files_per_batch)
    job_dir = resolve_work_dir(spark, work_dir, "live-distinct-payments")
    return payments.live_distinct_payments(payment_stream, job_dir).finish()


def stream_check_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Aggregate check volume and late-recorded checks over sliding four-week windows.

    These metrics are early indicators of a change in payment patterns.
    """
    payment_stream = Book(spark, data_dir).stream("payment_requests", files_per_batch)
    job_dir = resolve_work_dir(spark, work_dir, "live-check-volume")
    return payments.live_check_volume(payment_stream, job_dir).finish()


def stream_overdue_submissions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    files_per_batch: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Join the submission and payment streams to find submissions with no check within 45 days."""
    book = Book(spark, data_dir)
    return payments.live_overdue_submissions(
        book.stream("submissions", files_per_batch),
        book.stream("payment_requests", files_per_batch),
        resolve_work_dir(spark, work_dir, "live-overdue"),
        as_of,
    ).finish()


def stream_payment_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Consume the CDC feed and maintain each changed request's latest state, including deletes."""
    change_stream = Book(spark, data_dir).stream("payment_changes", files_per_batch)
    job_dir = resolve_work_dir(spark, work_dir, "live-request-states")
    return payments.live_request_states(change_stream, job_dir).finish()
