"""Merge payments into stored first checks, pruning the scan by check date instead of by key.

Old claims keep receiving payments, so a large batch's keys are scattered across a table sorted by
key. Nearly all of those payments are later checks that leave the first check unchanged. A batch can
only affect submissions that are unpaid or whose first check is no older than the batch's earliest.
Sorting by first check date clusters these rows, so the fraction scanned depends on how late
payments are recorded rather than on the size of the book or the batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagbook.operators.payments import CHECK_ORDER, first_checks
from lagbook.sources.schemas import INT
from lagbook.sources.stored import TOMBSTONE_COLUMN, KeyedTable
from lagbook.sources.workspace import materialize

# The latest check date, in epoch days, that can still change a submission's entry.
_MOVABLE_UNTIL_COLUMN = "movable_until"
_MAX_DAY = 2**31 - 1


class MovableChecks:
    """Updates a ``table`` of first checks through a date-sorted copy stored at ``path``.

    ``known`` has one row per eligible submission, paid or not: its ``submission_id`` and the table
    columns that do not come from payments. It is read once, to initialize the copy. After that,
    all batches must be written to the table through :meth:`merge`.
    """

    def __init__(self, table: KeyedTable, known: DataFrame, path: str):
        if not table.exists():
            raise LookupError("store a first batch before making the copy")
        self.table, self._known = table, known.columns
        schema = (
            StructType([*known.schema])
            .add("entry", table.schema)
            .add(_MOVABLE_UNTIL_COLUMN, INT)
        )
        self._copy = KeyedTable(
            table.spark, path, schema.toNullable(), [_MOVABLE_UNTIL_COLUMN, *table.keys]
        )
        if not self._copy.exists():
            initial_df = known.join(
                _nest_as_struct(table.read(), "entry"), "submission_id", "left"
            )
            self._copy.upsert(
                self._with_last_day(initial_df), version=table.latest_version()
            )

    def merge(self, payments: DataFrame, version: int) -> None:
        """Merge new payment rows, writing only the affected entries.

        The copy is written first and the table is updated from it, so replaying a ``version``
        completes an interrupted merge and is otherwise a no-op.
        """
        if self.table.is_replay(version):
            return
        if not self._copy.is_replay(version):
            if self._copy.latest_version() != self.table.latest_version():
                raise ValueError(
                    "the table and its copy have not taken the same batches"
                )
            affected_df = materialize(self._reached(first_checks(payments)), "reached")
            self._copy.upsert(
                self._moved(affected_df), removed=affected_df, version=version
            )
        entries = (
            self._copy.changes(version)
            .dropna(subset="entry")
            .select("entry.*", TOMBSTONE_COLUMN)
        )
        self.table.upsert(
            entries.filter(~F.col(TOMBSTONE_COLUMN)),
            entries.filter(TOMBSTONE_COLUMN),
            version,
        )

    def within_reach(self, checks: DataFrame) -> DataFrame:
        """Return the rows of the copy that must be scanned for a batch of ``checks``."""
        (min_day,) = checks.agg(
            F.coalesce(F.min(_to_epoch_day("check_date")), F.lit(_MAX_DAY))
        ).first()
        return self._copy.read().filter(F.col(_MOVABLE_UNTIL_COLUMN) >= min_day)

    def _reached(self, checks: DataFrame) -> DataFrame:
        """Return the rows affected by the batch, each with its incoming check in ``arrival``."""
        checks = materialize(checks, "arrivals")
        matched_df = self.within_reach(checks).join(
            _nest_as_struct(checks, "arrival"), "submission_id"
        )
        return matched_df.filter(
            (F.col(_MOVABLE_UNTIL_COLUMN) == _MAX_DAY)
            | (_check_order_struct("arrival") <= _check_order_struct("entry"))
        )

    def _moved(self, affected_df: DataFrame) -> DataFrame:
        new = _check_order_struct("arrival")
        old = _check_order_struct("entry")
        new_weight = F.col("arrival.weight")
        old_weight = F.col("entry.weight")
        first_check = (
            F.when(F.isnull("entry") | (new < old), new.withField("weight", new_weight))
            .when(new == old, old.withField("weight", old_weight + new_weight))
            .otherwise(old.withField("weight", old_weight))
        )
        flat_df = affected_df.select(*self._known, first_check.alias("first")).select(
            *self._known, "first.*"
        )
        return self._with_last_day(
            flat_df.withColumn("entry", F.struct(*self.table.schema.names))
        )

    def _with_last_day(self, df: DataFrame) -> DataFrame:
        """Add ``movable_until``, unbounded if the entry is missing or differs from ``known``."""
        stored_values = F.struct(*(f"entry.{name}" for name in self._known))
        cutoff_day = F.when(
            stored_values == F.struct(*self._known), _to_epoch_day("entry.check_date")
        )
        return df.withColumn(_MOVABLE_UNTIL_COLUMN, cutoff_day.otherwise(_MAX_DAY))


def _nest_as_struct(df: DataFrame, name: str) -> DataFrame:
    return df.select("submission_id", F.struct("*").alias(name))


def _check_order_struct(struct_column: str) -> Column:
    return F.struct(*(f"{struct_column}.{name}" for name in CHECK_ORDER))


def _to_epoch_day(timestamp_column: str) -> Column:
    return F.unix_date(F.to_date(timestamp_column))
