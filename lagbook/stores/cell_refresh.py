"""Incremental refresh of stored triangle cells as payments are corrected, reassigned or voided."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagbook.operators.payments import dated_payments, first_paid_claims
from lagbook.operators.triangle import with_periods
from lagbook.sources.lookup import BatchKeys
from lagbook.sources.stored import TOMBSTONE_COLUMN, KeyedTable
from lagbook.stores import payment_changes
from lagbook.stores.ledgers import ClaimLedger, get_linked_records


class CellRefresher:
    """Incrementally maintains a payment table's first payments and cells in ``store_dir``.

    The latest state of each changed request is also stored. Change batches can therefore overlap,
    be replayed or arrive out of order, and ``payments`` itself never has to be rewritten.
    """

    def __init__(
        self,
        payments: DataFrame,
        submissions: DataFrame,
        claims: DataFrame,
        store_dir: str,
    ):
        spark = payments.sparkSession
        self.payments = payments
        self.submissions = submissions
        self.claims = claims
        self.ledger = ClaimLedger(spark, store_dir)
        self.requests = KeyedTable(
            spark, f"{store_dir}/requests", payment_changes.STATE_SCHEMA, ["request_id"]
        )

    def refresh(self, changes: DataFrame) -> None:
        """Apply a batch of changes, first writing the baseline cells if they do not exist yet."""
        if not self.ledger.totals.exists():
            self.ledger.add_payments(
                self.payments, self.submissions, self.claims, version=0
            )
        version = max(self.requests.latest_version(), 0) + 1
        latest_changes = payment_changes.get_latest_changes(changes)
        self.requests.merge(latest_changes, payment_changes.latest_states, version)
        # Also recover any batch that an interrupted run stored but did not apply to the ledger.
        for pending_version in range(
            self.ledger.entries.latest_version() + 1, version + 1
        ):
            self._choose_anew(pending_version)

    def movements(self) -> DataFrame:
        """Return each cell's baseline and current claim counts, filling missing counts with 0."""
        before = self.ledger.totals.read(before=1).withColumnRenamed(
            "claim_count", "count_before"
        )
        after = self.ledger.cells().withColumnRenamed("claim_count", "count_after")
        joined = with_periods(before.join(after, ["cohort", "check_month"], "full"))
        return joined.select("cohort", "period", "count_before", "count_after").fillna(
            0
        )

    def _choose_anew(self, version: int) -> None:
        """Recompute affected submissions from all payments, as a void can make a later check first."""
        request_changes = self.requests.changes(version)
        affected_keys = BatchKeys(
            self._touched_submissions(request_changes), "submission_id"
        )
        payments = payment_changes.apply_changes(
            affected_keys.rows_of(self.payments, "submission_id"),
            self.requests.read(before=version + 1),
        )
        entries = first_paid_claims(
            payments, *get_linked_records(affected_keys, self.submissions, self.claims)
        )
        self.ledger.replace(affected_keys, entries, version)

    def _touched_submissions(self, request_changes: DataFrame) -> DataFrame:
        """Return the IDs of submissions whose first payment changed or that gain a check.

        Removing a later check does not change a claim's cell, so the stored first payments are
        sufficient and the payment table is not scanned.
        """
        entries = self.ledger.entries.read()
        stale_entries = BatchKeys(request_changes, "request_id").rows_of(
            entries, "request_id"
        )
        upserted_payments = dated_payments(
            request_changes.filter(~F.col(TOMBSTONE_COLUMN))
        )
        return stale_entries.select("submission_id").union(
            upserted_payments.select("submission_id")
        )
