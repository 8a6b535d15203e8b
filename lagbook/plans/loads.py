"""Jobs that load, merge and refresh stored tables.

Each job stores its tables in ``work_dir`` and can be rerun there to resume after an interruption
or to load new data. Without ``work_dir`` it starts from scratch in the cluster's shared directory.
The input tables are never modified.
"""

from datetime import date, datetime
from functools import reduce
from itertools import pairwise

from dateutil.relativedelta import relativedelta
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagbook.defaults import EXTRACT_TIME
from lagbook.functions.months import local_timestamp_literal, month_starts
from lagbook.operators.payments import countable_claims, first_paid_claims
from lagbook.sources.book import Book
from lagbook.sources.schemas import TIERS
from lagbook.sources.stored import lookup_copy
from lagbook.sources.workspace import resolve_work_dir
from lagbook.stores import enrollment_feed, history, payment_changes
from lagbook.stores.cell_refresh import CellRefresher
from lagbook.stores.claim_store import FIRST_LOAD, ClaimStore
from lagbook.stores.claim_table import load_claims, number_claims
from lagbook.stores.ledgers import ClaimLedger
from lagbook.stores.monthly_close import MonthlyClose
from lagbook.stores.movable import MovableChecks
from lagbook.stores.policy_claims import NUM_BLOCKS, PolicyClaims
from lagbook.stores.request_history import RequestHistory


def claim_count_load(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Load the keyed table of first-paid claims, with ranks, sequence numbers and cell totals."""
    numbered_claims = number_claims(
        first_paid_claims(*Book(spark, data_dir).claim_tables)
    )
    return load_claims(
        numbered_claims, resolve_work_dir(spark, work_dir, "claim-table")
    )


def claim_ledger_store(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    buckets: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Write the three claim tables bucketed by submission, and return a ledger row per submission.

    The tables are registered under their standard names in the catalog's ``database``. If
    ``work_dir`` already contains the same rows, they are reused without a rewrite.
    """
    store = ClaimStore(
        spark, resolve_work_dir(spark, work_dir, "claim-store"), database
    )
    store.store(Book(spark, data_dir), buckets)
    return store.lines()


def claim_store_append(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = EXTRACT_TIME - relativedelta(months=1),
    work_dir: str | None = None,
) -> DataFrame:
    """Append the latest month's rows to the bucketed store; return cell counts before and after.

    Rows that arrived before ``since``, or have a null arrival time, form the initial load and are
    not rewritten. A claim uses the arrival time of its submission.
    """
    store_dir = (
        f"{resolve_work_dir(spark, work_dir, 'claim-store')}/{since:%Y%m%d-%H%M%S}"
    )
    payments, submissions, claims = Book(spark, data_dir).claim_tables
    is_new_payment, is_new_submission = (
        (F.col(arrival_col) >= local_timestamp_literal(since)).eqNullSafe(True)
        for arrival_col in ("recorded_at", "received_at")
    )
    new_submissions = submissions.filter(is_new_submission)
    join_condition = F.col("claim_id") == F.col("submission_id")
    store = ClaimStore(spark, store_dir)
    batch_label = f"since {since}"
    initial_tables = submissions.filter(~is_new_submission), claims.join(
        new_submissions, join_condition, "left_anti"
    )
    store.append(FIRST_LOAD, payments.filter(~is_new_payment), *initial_tables)
    store.append(
        batch_label,
        payments.filter(is_new_payment),
        new_submissions,
        claims.join(new_submissions, join_condition, "left_semi"),
    )
    counts_before = store.cells(before=batch_label).withColumnRenamed(
        "claim_count", "count_before"
    )
    counts_after = store.cells().withColumnRenamed("claim_count", "count_after")
    return counts_before.join(counts_after, ["cohort", "check_month"], "full").fillna(0)


def stored_scope_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    query_id: int | None = None,
    blocks: int = NUM_BLOCKS,
    reuse: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Store first-paid claims by policy, and read each query scope's claims from its blocks.

    With ``reuse``, claims already stored in ``work_dir`` are not recomputed, so a drill-down to one
    small scope, selected by ``query_id``, scans only a small part of the data.
    """
    book = Book(spark, data_dir)
    policy_claims = PolicyClaims(
        spark, resolve_work_dir(spark, work_dir, "policy-claims"), blocks
    )
    if not (reuse and policy_claims.table.exists()):
        policy_claims.store(first_paid_claims(*book.claim_tables))
    scopes = book["query_scopes"]
    if query_id is not None:
        scopes = scopes.filter(F.col("query_id") == query_id)
    return policy_claims.claims(scopes, ["query_id"])


def weekly_claim_movements(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = EXTRACT_TIME - relativedelta(weeks=1),
    work_dir: str | None = None,
) -> DataFrame:
    """Match the latest week's payments to the stored claims, and return the resulting movements.

    Payments recorded before ``since`` form the initial load. The effect of later payments on a
    claim is classified as ``first_check``, ``earlier_check``, ``repeated_check`` or
    ``later_check``.
    """
    store_dir = (
        f"{resolve_work_dir(spark, work_dir, 'claim-movements')}/{since:%Y%m%d-%H%M%S}"
    )
    payments, submissions, claims = Book(spark, data_dir).claim_tables
    lookup_tables = (
        lookup_copy(submissions, "submission_id", f"{store_dir}/submissions"),
        lookup_copy(
            claims.select("claim_id", "incurred_date"),
            "claim_id",
            f"{store_dir}/claims",
        ),
    )
    ledger = ClaimLedger(spark, store_dir)
    is_recent = F.col("recorded_at") >= local_timestamp_literal(since)
    if not ledger.totals.exists():
        ledger.add_payments(payments.filter(~is_recent), *lookup_tables, version=0)
    ledger.add_payments(payments.filter(is_recent), *lookup_tables, version=1)
    return ledger.movements(1)


def weekly_cell_movements(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = EXTRACT_TIME - relativedelta(weeks=3),
    weeks: int = 3,
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest the latest payments in weekly batches, and return the cells that each batch changed.

    Payments recorded before ``since`` form the initial load. Each batch then reads only the claims
    that are unpaid or recent enough to be affected. A rerun with more ``weeks`` ingests only the
    additional weeks.
    """
    if weeks < 1:
        raise ValueError("at least one week must be taken in")
    store_dir = (
        f"{resolve_work_dir(spark, work_dir, 'cell-movements')}/{since:%Y%m%d-%H%M%S}"
    )
    payments, *lookup_tables = Book(spark, data_dir).claim_tables
    ledger = ClaimLedger(spark, store_dir)
    recorded_at = F.col("recorded_at")
    if not ledger.totals.exists():
        ledger.add_payments(
            payments.filter(recorded_at < local_timestamp_literal(since)),
            *lookup_tables,
            version=0,
        )
    movable_checks = MovableChecks(
        ledger.entries, countable_claims(*lookup_tables), f"{store_dir}/movable"
    )
    week_bounds = [
        local_timestamp_literal(since + relativedelta(weeks=n))
        for n in range(weeks + 1)
    ]
    movements = []
    for week, (start, end) in enumerate(pairwise(week_bounds), 1):
        if week > ledger.totals.latest_version():
            movable_checks.merge(
                payments.filter((recorded_at >= start) & (recorded_at < end)), week
            )
            ledger.settle()
        movements.append(
            ledger.cell_movements(week).select(start.alias("week_start"), "*")
        )
    return reduce(DataFrame.union, movements)


def enrollment_feed_load(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Load the valid enrollment lines, quarantine the rest, and return each line's status."""
    book = Book(spark, data_dir)
    loader = enrollment_feed.FeedLoader(
        spark, resolve_work_dir(spark, work_dir, "enrollment-feed")
    )
    loader.load(book["enrollment_feed"], book["policies"])
    return loader.lines.read().select(
        "line_id", "policy_id", "status", "report_year", "report_month", *TIERS
    )


def enrollment_feed_upsert(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored copy of the reports, keeping each month's latest upload."""
    book = Book(spark, data_dir)
    table = enrollment_feed.open_reports_table(
        spark, resolve_work_dir(spark, work_dir, "enrollment-reports")
    )
    enrollment_feed.initialize_reports(table, book["enrollment_reports"])
    enrollment_feed.merge_feed(table, book["enrollment_feed"], book["policies"])
    return enrollment_feed.get_current_reports(table.read())


def payment_changes_merge(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes to a stored copy of the payment requests table."""
    book = Book(spark, data_dir)
    table = payment_changes.open_payments_table(
        spark, resolve_work_dir(spark, work_dir, "payment-requests")
    )
    payment_changes.initialize_payments(table, book["payment_requests"])
    payment_changes.merge_changes(table, book["payment_changes"])
    return payment_changes.get_current_payments(table.read())


def payment_request_history(
    spark: SparkSession,
    data_dir: str,
    *,
    valid_at: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Return every payment request version with its validity interval, to trace restatements.

    With ``valid_at``, only the non-deleted versions that were valid at that time are returned.
    """
    book = Book(spark, data_dir)
    request_history = RequestHistory(
        spark, resolve_work_dir(spark, work_dir, "request-history")
    )
    request_history.start(book["payment_requests"])
    request_history.extend(book["payment_changes"])
    return request_history.valid_at(valid_at) if valid_at else request_history.read()


def monthly_report_close(
    spark: SparkSession,
    data_dir: str,
    *,
    opened_at: datetime = EXTRACT_TIME,
    as_of: datetime = EXTRACT_TIME + relativedelta(months=1),
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest both feeds, publish the next report, and return the cells that each feed restated.

    A new ``work_dir`` is initialized from the book's tables and their report as of ``opened_at``.
    """
    book = Book(spark, data_dir)
    monthly_close = MonthlyClose(
        book, resolve_work_dir(spark, work_dir, "monthly-close")
    )
    monthly_close.open(opened_at)
    return monthly_close.close(book["payment_changes"], book["enrollment_feed"], as_of)


def triangle_cell_refresh(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Refresh stored cells from the payment changes, and return their values before and after."""
    book = Book(spark, data_dir)
    refresher = CellRefresher(
        *book.claim_tables, resolve_work_dir(spark, work_dir, "refreshed-cells")
    )
    refresher.refresh(book["payment_changes"])
    return refresher.movements()


def valuation_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    first_valuation: date = date(2021, 1, 1),
    as_of: datetime = EXTRACT_TIME,
    rerun: date | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill point-in-time snapshots of the triangle at each quarter's close.

    Only valuation dates missing from the history are computed, and the ``rerun`` date is rebuilt.
    """
    table = history.open_history_table(
        spark, resolve_work_dir(spark, work_dir, "triangle-history")
    )
    pending_dates = {
        *table.missing(month_starts(first_valuation, as_of, step=3)),
        rerun,
    } - {None}
    if pending_dates:
        claim_tables = Book(spark, data_dir).claim_tables
        table.replace(
            sorted(pending_dates),
            history.build_triangles_as_of(*claim_tables, sorted(pending_dates)),
        )
    return table.read()
