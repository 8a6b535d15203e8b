"""Incremental updates to the report and its components from payment and enrollment streams.

Each micro-batch is aggregated with the same operators as a static table, then merged with the
stored state of only the affected submissions or policies. Non-streaming tables are assumed to be
static for the duration of a run.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagbook.functions.labels import parse_month_label
from lagbook.operators.facts import submission_facts
from lagbook.operators.payments import (
    CHECK_ORDER,
    countable_claims,
    dated_payments,
    earliest_checks,
    first_payments,
)
from lagbook.operators.report import ReportOptions, report_from_cells
from lagbook.operators.triangle import ZERO_LIVES_MESSAGE
from lagbook.sources.lookup import BatchKeys
from lagbook.sources.schemas import LONG, TIMESTAMP, report_schema, schema_of
from lagbook.sources.stored import (
    SCANS_BEFORE_COPY,
    StaticLookupTable,
    KeyedTable,
    SnapshotTable,
)
from lagbook.sources.workspace import new_work_dir
from lagbook.stores.ledgers import ClaimLedger, ExposureLedger, SuspenseLedger
from lagbook.stores.movable import MovableChecks
from lagbook.streaming.live import LiveTable, start

FIRST_PAYMENT_SCHEMA = schema_of(
    submission_id=LONG,
    participant_id=LONG,
    request_id=LONG,
    policy_id=LONG,
    check_date=TIMESTAMP,
    weight=LONG,
)

_BatchHandler = Callable[[DataFrame, int], None]


class _PaymentBatchMerger:
    """Merges payment batches into a ``table`` of first checks.

    A run's first few batches use ``merge_by_key``. Later batches are merged by check time, using a
    copy in the workspace. The copy is never reused across runs, so each run sees the current
    ``known`` submissions.
    """

    def __init__(
        self, table: KeyedTable, known: DataFrame, merge_by_key: _BatchHandler
    ):
        self._table = table
        self._known = known
        self._merge = merge_by_key
        self._batches = 0

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        if self._batches == SCANS_BEFORE_COPY:
            work_dir = new_work_dir(self._table.spark, "movable-checks")
            self._merge = MovableChecks(self._table, self._known, work_dir).merge
        self._batches += 1
        self._merge(batch, batch_id)


def _select_check_columns(payments: DataFrame) -> DataFrame:
    """Filter rows and prune columns at the source, since ``foreachBatch`` allows no pushdown."""
    return dated_payments(payments).select("submission_id", *CHECK_ORDER)


def _make_payment_batch_handler(
    ledger: ClaimLedger, submissions: DataFrame, claims: DataFrame
) -> _BatchHandler:
    """Return a handler that merges each of a run's payment batches into the ledger."""

    def merge_by_key(batch: DataFrame, batch_id: int) -> None:
        ledger.add_payments(batch, submissions, claims, batch_id)

    merger = _PaymentBatchMerger(
        ledger.entries, countable_claims(submissions, claims), merge_by_key
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merger.merge(batch, batch_id)
        ledger.settle()

    return on_batch


def _build_fixed_policy_table(policies: DataFrame) -> StaticLookupTable:
    return StaticLookupTable(
        policies, "policy_id", "effective_date", "months_in_contract"
    )


def live_first_payments(
    payments: DataFrame, submissions: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Track each submission's first check. Earlier checks replace it and duplicates add weight."""
    table = KeyedTable(
        payments.sparkSession,
        f"{folder}/first_payments",
        FIRST_PAYMENT_SCHEMA,
        ["submission_id"],
    )
    submission_lookup = submissions.select("submission_id", "participant_id")

    def merge_by_key(batch: DataFrame, batch_id: int) -> None:
        keys = BatchKeys(batch, "submission_id") if table.exists() else None
        batch_submissions = (
            keys.rows_of(submission_lookup, "submission_id")
            if keys
            else submission_lookup
        )
        table.merge(
            first_payments(batch, batch_submissions), earliest_checks, batch_id, keys
        )

    merger = _PaymentBatchMerger(table, submission_lookup, merge_by_key)
    return LiveTable(
        start(_select_check_columns(payments), merger.merge, folder, every), table.read
    )


def live_cells(
    payments: DataFrame,
    submissions: DataFrame,
    claims: DataFrame,
    folder: str,
    every: str | None = None,
) -> LiveTable:
    """Maintain the incremental triangle, retracting superseded first payments from their cells."""
    ledger = ClaimLedger(payments.sparkSession, f"{folder}/claims")
    on_batch = _make_payment_batch_handler(ledger, submissions, claims)
    return LiveTable(
        start(_select_check_columns(payments), on_batch, folder, every), ledger.cells
    )


def live_suspense(
    payments: DataFrame,
    submissions: DataFrame,
    claims: DataFrame,
    folder: str,
    every: str | None = None,
) -> LiveTable:
    """Count first payments by status and cell when all three inputs are streams.

    The streams are matched in a ledger rather than a stream-stream join. Without a watermark the
    join could never emit an unmatched payment, and with one it would drop late-arriving claims.
    """
    ledger = SuspenseLedger(payments.sparkSession, f"{folder}/suspense")
    facts = submission_facts(dated_payments(payments), submissions, claims)
    query = start(
        facts.select(*ledger.entries.schema.names), ledger.add_facts, folder, every
    )
    return LiveTable(query, ledger.counts)


def live_exposure(
    reports: DataFrame, policies: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Track lives per effective month, projecting each policy from its latest reported month."""
    ledger = ExposureLedger(reports.sparkSession, f"{folder}/exposure")
    policy_lookup = _build_fixed_policy_table(policies)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ledger.add_reports(batch, policy_lookup.for_batch(), batch_id)

    return LiveTable(start(reports, on_batch, folder, every), ledger.lives)


def live_report(
    reports: DataFrame,
    policies: DataFrame,
    payments: DataFrame,
    submissions: DataFrame,
    claims: DataFrame,
    folder: str,
    options: ReportOptions,
    every: str | None = None,
) -> LiveTable:
    """Publish the full report after each batch of the ``reports`` and ``payments`` streams.

    One query reads both streams, so claims and lives always reflect the same batch. A month may
    temporarily have zero lives while reports arrive. It is published empty, and raises an error
    only if it is still zero when the stream finishes.
    """
    spark = payments.sparkSession
    claim_ledger = ClaimLedger(spark, f"{folder}/claims")
    exposure_ledger = ExposureLedger(
        spark, f"{folder}/exposure", options.unknown_term_extra
    )
    report_table = SnapshotTable(
        spark, f"{folder}/report", report_schema(options.horizon)
    )
    interim_options = replace(options, allow_zero_lives=True)
    add_payments = _make_payment_batch_handler(claim_ledger, submissions, claims)
    policy_lookup = _build_fixed_policy_table(policies)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        add_payments(batch.filter("is_payment"), batch_id)
        exposure_ledger.add_reports(
            batch.filter("NOT is_payment"), policy_lookup.for_batch(), batch_id
        )
        report_table.write(
            report_from_cells(
                claim_ledger.cells(), exposure_ledger.lives(), interim_options
            ),
            batch_id,
        )

    def read_report() -> DataFrame:
        return report_table.read().orderBy(parse_month_label("claim_incurred_date"))

    def validate_nonzero_lives() -> None:
        if options.strict_exposure or options.allow_zero_lives:
            return
        zero_exposure = exposure_ledger.lives().filter(F.col("lives") == 0)
        if (
            cell := claim_ledger.cells()
            .join(zero_exposure, F.col("cohort") == F.col("effective_month"))
            .first()
        ):
            raise ZeroDivisionError(f"{ZERO_LIVES_MESSAGE}: {cell.cohort}")

    tagged_checks = _select_check_columns(payments).withColumn(
        "is_payment", F.lit(True)
    )
    tagged_reports = reports.withColumn("is_payment", F.lit(False))
    combined = tagged_checks.unionByName(tagged_reports, allowMissingColumns=True)
    return LiveTable(
        start(combined, on_batch, folder, every), read_report, validate_nonzero_lives
    )
