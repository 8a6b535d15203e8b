"""A first-payments stream whose output table can be reconciled against its checkpoint.

The stream keeps its state in Spark's state store, separate from the output table. External edits
to the table therefore show up as mismatches between the two, and can be reverted without
reprocessing any payments.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagbook.operators.payments import CHECK_ORDER, dated_payments, earliest_checks
from lagbook.sources.lookup import BatchKeys
from lagbook.sources.stored import StaticLookupTable, KeyedTable
from lagbook.sources.workspace import materialize
from lagbook.streaming.live import LiveTable, read_checkpoint_state, start
from lagbook.streaming.report import FIRST_PAYMENT_SCHEMA

ONLY_IN_STATE = "only_in_state"
ONLY_IN_TABLE = "only_in_table"
DIFFERENT = "different"

_COMPARISON_COLUMNS = (*CHECK_ORDER, "weight")


class AuditedFirstPayments:
    """Tracks first payments for static ``submissions``, with state and ``table`` in one folder.

    The state holds a row count per check. The count is partially aggregated before the shuffle and
    spreads a hot submission across all partitions. A submission's first payment is its earliest
    check in the state.
    """

    def __init__(self, submissions: DataFrame, folder: str):
        self.spark = submissions.sparkSession
        self.folder = folder
        self.submissions = submissions.select("submission_id", "participant_id")
        self._handed_in = StaticLookupTable(submissions, *self.submissions.columns)
        self.table = KeyedTable(
            self.spark,
            f"{folder}/first_payments",
            FIRST_PAYMENT_SCHEMA,
            ["submission_id"],
        )

    def follow(self, payments: DataFrame, every: str | None = None) -> LiveTable:
        """Start or resume the stream."""
        weights = (
            dated_payments(payments).groupBy("submission_id", *CHECK_ORDER).count()
        )
        return LiveTable(
            start(weights, self._publish, self.folder, every), self.table.read
        )

    def state(self) -> DataFrame:
        """Return first payments from the last committed state, which a restart would load."""
        state_df = read_checkpoint_state(self.spark, self.folder)
        if state_df is None:
            return self.table.read(before=0)
        return _get_first_payments(
            state_df.select("key.*", "value.count"), self.submissions
        )

    def audit(self) -> DataFrame:
        """Return the submissions that differ between state and table. Stop the stream first.

        Each row has a ``finding`` and the check and weight from both sides. Nothing is written.
        After a mid-batch crash the table may be one batch ahead; resuming the stream resolves this.
        """
        sides = {"state": self.state(), "table": self.table.read()}
        state_df, table_df = (
            df.select("submission_id", F.struct(*_COMPARISON_COLUMNS).alias(side))
            for side, df in sides.items()
        )
        joined = state_df.join(table_df, "submission_id", "full")
        finding = (
            F.when(F.isnull("table"), ONLY_IN_STATE)
            .when(F.isnull("state"), ONLY_IN_TABLE)
            .otherwise(DIFFERENT)
        )
        value_columns = (
            F.col(side)[name].alias(f"{side}_{name}")
            for side in sides
            for name in _COMPARISON_COLUMNS
        )
        mismatches = joined.filter(~F.col("state").eqNullSafe(F.col("table")))
        return mismatches.select(
            "submission_id", finding.alias("finding"), *value_columns
        )

    def repair(self) -> None:
        """Upsert or delete each mismatched submission so that the table matches the state."""
        mismatched_keys = BatchKeys(self.audit(), "submission_id")
        self.table.upsert(
            mismatched_keys.rows_of(self.state(), "submission_id"),
            self.table.lookup(mismatched_keys),
        )

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. This is idempotent, as weights are totals, not deltas.

        The write therefore uses the table's next version, regardless of any intervening writes.
        """
        weights = materialize(batch, "check-weights")
        keys = BatchKeys(weights, "submission_id") if self.table.exists() else None
        submissions = self._handed_in.for_batch()
        if keys:
            first_payments = _get_first_payments(
                weights, keys.rows_of(submissions, "submission_id")
            )
        else:
            # Materialize to avoid ranking and joining twice when a new table samples key ranges.
            first_payments = materialize(
                _get_first_payments(weights, submissions), "first-payments"
            )
        self.table.merge(first_payments, _select_first_checks, keys=keys)


def _get_first_payments(check_counts: DataFrame, submissions: DataFrame) -> DataFrame:
    # The stream has already aggregated duplicates, so each check has one row.
    first_checks = earliest_checks(
        check_counts.withColumnRenamed("count", "weight"), few_copies=True
    )
    return first_checks.join(submissions, "submission_id").select(
        *FIRST_PAYMENT_SCHEMA.names
    )


def _select_first_checks(checks: DataFrame) -> DataFrame:
    deduplicated = checks.groupBy("submission_id", *CHECK_ORDER).agg(
        F.max("weight").alias("weight")
    )
    return earliest_checks(deduplicated)
