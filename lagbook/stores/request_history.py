"""SCD Type 2 history of payment requests: every version with its validity interval."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagbook.functions.measures import zero_if_null
from lagbook.functions.months import local_timestamp_literal
from lagbook.operators import skew
from lagbook.sources.lookup import BatchKeys
from lagbook.sources.schemas import (
    BOOLEAN,
    INT,
    LONG,
    MONEY,
    TABLE_SCHEMAS,
    TIMESTAMP,
    schema_of,
)
from lagbook.sources.stored import KeyedTable, SnapshotTable
from lagbook.sources.workspace import materialize
from lagbook.stores.payment_changes import changes_to_states

_SCHEMA = schema_of(
    request_id=LONG,
    version=INT,
    change_id=LONG,
    deleted=BOOLEAN,
    submission_id=LONG,
    policy_id=LONG,
    check_date=TIMESTAMP,
    amount=MONEY,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)
_KEY = ("request_id", "change_id")
_BASE_COLUMNS = [name for name in _SCHEMA.names if name not in ("version", "valid_to")]


class RequestHistory:
    """Stores the original rows as version 0 and each request's changes as versions 1, 2 and so on.

    The originals are written once. Each batch rewrites the versions of only its own requests in a
    single commit, so batches can be replayed or applied out of order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.originals = SnapshotTable(
            spark, f"{folder}/originals", TABLE_SCHEMAS["payment_requests"]
        )
        self.versions = KeyedTable(spark, f"{folder}/versions", _SCHEMA, _KEY)

    def start(self, payments: DataFrame) -> None:
        """Write the initial snapshot if it does not already exist."""
        self.originals.write(payments, version=0)

    def extend(self, changes: DataFrame, hot_rows: int = skew.HOT_GROUP_ROWS) -> None:
        """Merge a batch of changes into the history, numbering versions in ``change_id`` order."""
        states = changes_to_states(
            changes.withColumn("valid_from", F.col("recorded_at"))
        )
        states = states.select(*_BASE_COLUMNS)
        if self.versions.exists():
            existing_versions = self.versions.lookup(BatchKeys(changes, "request_id"))
            states = states.union(existing_versions.select(*_BASE_COLUMNS))
        aggregations = {"earlier": (skew.SUM, F.lit(1))}
        states = materialize(states.distinct(), "request-states")
        ranked = skew.aggregate_preceding_with_skew(
            states, "request_id", ["change_id"], aggregations, hot_rows
        )
        versioned = ranked.withColumn(
            "version", (zero_if_null("earlier") + 1).cast("int")
        )
        self.versions.upsert(_add_valid_to(versioned, versioned))

    def read(self) -> DataFrame:
        """Return all versions. ``valid_to`` is the next version's start, or null for the latest."""
        versions = self.versions.read()
        originals = self.originals.read().withColumnRenamed("recorded_at", "valid_from")
        originals = originals.withColumns(
            {"version": F.lit(0), "deleted": F.lit(False)}
        )
        initial_versions = _add_valid_to(
            originals, versions.filter(F.col("version") == 1)
        )
        return versions.unionByName(initial_versions, allowMissingColumns=True)

    def valid_at(self, as_of: datetime) -> DataFrame:
        """Return the non-deleted versions whose validity interval contains ``as_of``."""
        as_of_ts = local_timestamp_literal(as_of)
        valid_to = F.col("valid_to")
        is_valid = (F.col("valid_from") <= as_of_ts) & (
            valid_to.isNull() | (as_of_ts < valid_to)
        )
        return self.read().filter(is_valid & ~F.col("deleted"))


def _add_valid_to(versions: DataFrame, next_versions: DataFrame) -> DataFrame:
    end_times = next_versions.select("request_id", F.col("version") - 1, "valid_from")
    end_times = end_times.toDF("request_id", "version", "valid_to")
    return skew.skew_aware_join(versions, end_times, ["request_id", "version"], "left")
