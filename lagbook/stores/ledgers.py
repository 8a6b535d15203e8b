"""Incrementally maintain the report's two inputs: triangle cells and lives.

A ledger stores one *entry* per submission or policy, and monthly *totals* aggregated from them.
Each update records both its removed and its added entries, then applies the delta to the totals.
The delta depends only on the stored update, so the next update recovers from a failure between
the two writes.
"""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagbook.defaults import UNKNOWN_TERM_EXTRA
from lagbook.functions.measures import sum_columns
from lagbook.functions.months import month_start
from lagbook.operators import exposure, sizing
from lagbook.operators.facts import COUNTED, combine_in_tasks, payment_status
from lagbook.operators.payments import (
    CHECK_ORDER,
    dated_payments,
    earliest_checks,
    first_paid_claims,
)
from lagbook.sources.lookup import BatchKeys
from lagbook.sources.schemas import DATE, BOOLEAN, LONG, STRING, TIMESTAMP, schema_of
from lagbook.sources.stored import TOMBSTONE_COLUMN, KeyedTable, SnapshotTable


class Ledger(ABC):
    """Base class for stored entries and their totals. Subclasses define the aggregation."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        entry_schema: StructType,
        totals_schema: StructType,
    ):
        self.entries = KeyedTable(spark, f"{folder}/entries", entry_schema, [key])
        self.totals = SnapshotTable(spark, f"{folder}/totals", totals_schema)

    def replace(
        self, keys: BatchKeys, entries: DataFrame, version: int | None = None
    ) -> None:
        """Replace all stored entries for ``keys`` with ``entries``."""
        self.entries.upsert(entries, removed=self.entries.lookup(keys), version=version)
        self.settle()

    def settle(self) -> None:
        """Apply all pending entry changes to the totals, one version at a time."""
        sign = F.when(F.col(TOMBSTONE_COLUMN), -1).otherwise(1)
        for version in range(
            self.totals.latest_version() + 1, self.entries.latest_version() + 1
        ):
            updated_totals = self._moved(
                self.totals.read(), self.entries.changes(version), sign
            )
            self.totals.write(updated_totals, version)

    @abstractmethod
    def _moved(self, totals: DataFrame, entries: DataFrame, sign: Column) -> DataFrame:
        """Return the totals after adding each entry's contribution multiplied by ``sign``."""


class ClaimLedger(Ledger):
    """Tracks the first payment per submission and the claim count per cell."""

    def __init__(self, spark: SparkSession, folder: str):
        entry_schema = schema_of(
            submission_id=LONG,
            cohort=DATE,
            check_date=TIMESTAMP,
            request_id=LONG,
            policy_id=LONG,
            weight=LONG,
        )
        totals_schema = schema_of(cohort=DATE, check_month=DATE, claim_count=LONG)
        super().__init__(spark, folder, "submission_id", entry_schema, totals_schema)

    def cells(self) -> DataFrame:
        """Return the incremental triangle. Cells whose count has dropped to zero are omitted."""
        return self.totals.read()

    def add_payments(
        self,
        payments: DataFrame,
        submissions: DataFrame,
        claims: DataFrame,
        version: int | None = None,
    ) -> None:
        """Merge new payment rows. Replaying a ``version`` is idempotent."""
        payments = dated_payments(payments)
        keys = BatchKeys(payments, "submission_id") if self.entries.exists() else None
        if keys:
            submissions, claims = get_linked_records(keys, submissions, claims)
        new_entries = first_paid_claims(payments, submissions, claims)
        self.entries.merge(new_entries, earliest_checks, version, keys)
        self.settle()

    def movements(self, version: int) -> DataFrame:
        """Classify how a payment batch affected the first payment of each claim in the batch."""
        changes = self.entries.changes(version).withColumn(
            "check", F.struct(*CHECK_ORDER)
        )
        before = changes.filter(TOMBSTONE_COLUMN).select(
            "submission_id", F.struct("*").alias("before")
        )
        movement = (
            F.when(F.isnull("before"), "first_check")
            .when(F.col("check") < F.col("before.check"), "earlier_check")
            .when(F.col("weight") > F.col("before.weight"), "repeated_check")
            .otherwise("later_check")
        )
        after = changes.filter(~F.col(TOMBSTONE_COLUMN))
        return after.join(before, "submission_id", "left").select(
            "submission_id",
            "cohort",
            movement.alias("movement"),
            F.col("before.check_date").alias("check_date_before"),
            F.col("before.weight").alias("weight_before"),
            "check_date",
            "weight",
        )

    def cell_movements(self, version: int) -> DataFrame:
        """Return the before and after counts of each cell changed by a payment batch."""
        before, after = (
            self.totals.read(before=end_version).withColumnRenamed("claim_count", name)
            for end_version, name in (
                (version, "count_before"),
                (version + 1, "count_after"),
            )
        )
        cells = before.join(after, ["cohort", "check_month"], "full").fillna(0)
        return cells.filter(F.col("count_before") != F.col("count_after"))

    def _moved(self, totals: DataFrame, entries: DataFrame, sign: Column) -> DataFrame:
        deltas = entries.select(
            "cohort", month_start("check_date"), sign * F.col("weight")
        )
        cells = (
            totals.union(deltas)
            .groupBy("cohort", "check_month")
            .agg(*sum_columns("claim_count"))
        )
        return cells.filter(F.col("claim_count") != 0)


def get_linked_records(
    keys: BatchKeys, submissions: DataFrame, claims: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the submissions and claims that match the batch keys."""
    return keys.rows_of(submissions, "submission_id"), keys.rows_of(claims, "claim_id")


class SuspenseLedger(Ledger):
    """Tracks the records received per submission and first-payment counts by status and cell.

    A payment, its submission and its claim may arrive in any order and are retained indefinitely.
    All three share one entry, so a batch reads only the entries that match its keys.
    """

    def __init__(self, spark: SparkSession, folder: str):
        entry_schema = schema_of(
            submission_id=LONG,
            has_submission=BOOLEAN,
            has_claim=BOOLEAN,
            incurred_date=DATE,
            check_date=TIMESTAMP,
            request_id=LONG,
            policy_id=LONG,
            weight=LONG,
        )
        totals_schema = schema_of(
            status=STRING, cohort=DATE, check_month=DATE, claim_count=LONG
        )
        super().__init__(spark, folder, "submission_id", entry_schema, totals_schema)

    def counts(self) -> DataFrame:
        """Return first-payment counts by ``status`` and cell. Only counted rows have a cohort."""
        return self.totals.read()

    def cells(self) -> DataFrame:
        """Return the incremental triangle of payments with a matching submission and claim."""
        return self.counts().filter(F.col("status") == COUNTED).drop("status")

    def held(self) -> DataFrame:
        """Return the uncounted first payments for follow-up, with the reason in ``status``."""
        uncounted = self._paid(self.entries.read()).filter(F.col("status") != COUNTED)
        return uncounted.select("submission_id", "status", *CHECK_ORDER, "weight")

    def add_facts(self, facts: DataFrame, version: int | None = None) -> None:
        """Merge the output of :func:`submission_facts`. Replaying a ``version`` is idempotent."""
        if not self.entries.is_replay(version):
            num_partitions = sizing.choose_partition_count(
                facts.sparkSession, facts.count()
            )
            combine = partial(combine_in_tasks, tasks=num_partitions)
            self.entries.merge(combine(facts), combine, version, tasks=num_partitions)
        self.settle()

    def _paid(self, entries: DataFrame) -> DataFrame:
        return entries.filter(F.col("check_date").isNotNull()).withColumn(
            "status", payment_status()
        )

    def _moved(self, totals: DataFrame, entries: DataFrame, sign: Column) -> DataFrame:
        cohort = F.when(F.col("status") == COUNTED, month_start("incurred_date"))
        cell_keys = ("status", cohort, month_start("check_date"))
        deltas = self._paid(entries).select(*cell_keys, sign * F.col("weight"))
        counts = (
            totals.union(deltas)
            .groupBy(*totals.columns[:-1])
            .agg(*sum_columns("claim_count"))
        )
        return counts.filter(F.col("claim_count") != 0)


class ExposureLedger(Ledger):
    """Tracks the enrollment summary per policy and the lives per effective month."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        unknown_term_extra: int = UNKNOWN_TERM_EXTRA,
    ):
        entry_schema = schema_of(
            policy_id=LONG,
            effective_month=DATE,
            end_date=DATE,
            reports=LONG,
            complete_reports=LONG,
            reported=LONG,
            latest_month=DATE,
            latest_members=LONG,
        )
        totals_schema = schema_of(
            effective_month=DATE,
            reports=LONG,
            complete_reports=LONG,
            total_enrollment=LONG,
        )
        super().__init__(spark, folder, "policy_id", entry_schema, totals_schema)
        self.unknown_term_extra = unknown_term_extra

    def lives(self) -> DataFrame:
        """Return ``lives`` per ``effective_month``, null for months with no complete report."""
        lives = F.when(F.col("complete_reports") > 0, F.col("total_enrollment"))
        return self.totals.read().select("effective_month", lives.alias("lives"))

    def add_reports(
        self, reports: DataFrame, policies: DataFrame, version: int | None = None
    ) -> None:
        """Merge new enrollment reports. Replaying a ``version`` is idempotent."""
        keys = BatchKeys(reports, "policy_id") if self.entries.exists() else None
        if keys:
            policies = keys.rows_of(policies, "policy_id")
        summaries = exposure.summarize_reports(exposure.dated_reports(reports))
        new_entries = summaries.join(exposure.contract_terms(policies), "policy_id")
        self.entries.merge(new_entries, exposure.merge_summaries, version, keys)
        self.settle()

    def _moved(self, totals: DataFrame, entries: DataFrame, sign: Column) -> DataFrame:
        measures = totals.columns[1:]
        projected = exposure.project_summaries(entries, self.unknown_term_extra)
        deltas = projected.select(
            "effective_month", *(sign * F.col(name) for name in measures)
        )
        return (
            totals.union(deltas).groupBy("effective_month").agg(*sum_columns(*measures))
        )
