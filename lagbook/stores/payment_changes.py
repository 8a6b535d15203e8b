"""Change data capture (CDC) for the payment table: inserts, updates and deletes by request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagbook.operators.skew import skew_aware_join
from lagbook.sources.schemas import (
    BOOLEAN,
    LONG,
    MONEY,
    TABLE_SCHEMAS,
    TIMESTAMP,
    schema_of,
)
from lagbook.sources.stored import KeyedTable

_DELETE_OP = "D"
_VALUE_COLUMN_TYPES = {
    "submission_id": LONG,
    "policy_id": LONG,
    "check_date": TIMESTAMP,
    "amount": MONEY,
    "recorded_at": TIMESTAMP,
}

# The state of a request after a change. Value columns are null for deleted requests.
STATE_SCHEMA = schema_of(
    request_id=LONG, change_id=LONG, deleted=BOOLEAN, **_VALUE_COLUMN_TYPES
)


def latest_states(states: DataFrame) -> DataFrame:
    """Return the state with the highest ``change_id`` for each request.

    This is a single aggregation, so it works for both batch and streaming input. Rows that share
    a change ID are duplicates, so it is safe to aggregate each column independently.
    """
    latest_values = (
        F.max_by(name, "change_id").alias(name) for name in STATE_SCHEMA.names[1:]
    )
    return states.groupBy("request_id").agg(*latest_values)


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert each change to the resulting request state. Any non-delete op is an upsert."""
    is_deleted = F.col("op").eqNullSafe(_DELETE_OP)
    values = {name: F.when(~is_deleted, F.col(name)) for name in _VALUE_COLUMN_TYPES}
    return changes.withColumns({"deleted": is_deleted, **values})


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each request's state after its latest change, by ``change_id``."""
    return latest_states(changes_to_states(changes))


def apply_changes(payments: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply :func:`get_latest_changes` output, replacing or deleting all rows of each request."""
    unchanged = skew_aware_join(
        payments, latest_changes.select("request_id"), "request_id", "left_anti"
    )
    return unchanged.unionByName(
        latest_changes.filter("NOT deleted").select(*payments.columns)
    )


def open_payments_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the payment table, which tracks each request's latest change, including deletes."""
    return KeyedTable(spark, path, STATE_SCHEMA, ["request_id"])


def initialize_payments(table: KeyedTable, payments: DataFrame) -> None:
    """Write the initial rows to a table from :func:`open_payments_table` if it does not exist."""
    if not table.exists():
        table.write(
            payments.withColumns({"change_id": F.lit(None), "deleted": F.lit(False)})
        )


def merge_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Upsert a batch atomically, ignoring changes older than those already applied."""
    table.upsert_newer(get_latest_changes(changes), ["change_id"])


def get_current_payments(stored_df: DataFrame) -> DataFrame:
    """Return non-deleted rows from :func:`open_payments_table` in the payment requests schema."""
    return stored_df.filter("NOT deleted").select(
        *TABLE_SCHEMAS["payment_requests"].names
    )
