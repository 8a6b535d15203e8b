"""Claim intake tracking with a stream-stream join of submissions and claims.

A submission and its claim come from different systems, in either order and with any delay. Each id
occurs once per side, so the join state is evenly distributed with no hot keys. There is no
watermark, so unmatched records never expire. They are read from the checkpointed state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagbook.functions.measures import sum_columns
from lagbook.functions.months import month_start
from lagbook.operators.facts import AWAITING_CLAIM, AWAITING_SUBMISSION
from lagbook.sources.schemas import DATE, LONG, schema_of
from lagbook.sources.stored import SnapshotTable
from lagbook.streaming.live import LiveTable, read_checkpoint_state, start_table_stream

REPORTED = "reported"

_CELL_KEY = ("cohort", "received_month")
_CELL_SCHEMA = schema_of(cohort=DATE, received_month=DATE, claim_count=LONG)


class ClaimIntake:
    """Counts reported claims by incurred and received month, with state and ``table`` in a folder.

    A claim is reported once both sides of the join have arrived. A null date gives a null month.
    Running totals are stored separately, so the next batch overwrites any edit to the output table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.table = SnapshotTable(spark, f"{folder}/table", _CELL_SCHEMA)
        self._totals = SnapshotTable(spark, f"{folder}/totals", _CELL_SCHEMA)

    def follow(
        self, submissions: DataFrame, claims: DataFrame, every: str | None = None
    ) -> LiveTable:
        """Start or resume the stream. The state stores only an id and a month per row."""
        received = submissions.select(
            "submission_id", month_start("received_at").alias("month")
        )
        incurred = claims.select("claim_id", month_start("incurred_date")).toDF(
            *received.columns
        )
        matched = received.join(incurred, "submission_id").select(
            incurred.month, received.month
        )
        cells = matched.toDF(*_CELL_KEY)
        return start_table_stream(
            cells, self._totals, self._add, self.folder, every, "append"
        )

    def unmatched(self) -> DataFrame:
        """Return ids seen on only one side of the join, with ``status`` and that side's month."""
        return self._halves().filter(F.col("status") != REPORTED)

    def counts(self) -> DataFrame:
        """Count all received ids by ``status`` and cell, counting each id once."""
        reported = self.table.read().select(F.lit(REPORTED).alias("status"), "*")
        return reported.union(self.unmatched().groupBy("status", *_CELL_KEY).count())

    def audit(self) -> DataFrame:
        """Return the cells where ``table_count`` differs from ``state_count``. Nothing is written.

        Stop the stream first. After a mid-batch crash the table may be one batch ahead; resuming
        the stream resolves this.
        """
        matched = (
            self._halves()
            .filter(F.col("status") == REPORTED)
            .select(*_CELL_KEY, F.lit(1), F.lit(0))
        )
        published = self.table.read().select(*_CELL_KEY, F.lit(0), "claim_count")
        combined = matched.union(published).toDF(
            *_CELL_KEY, "state_count", "table_count"
        )
        cells = combined.groupBy(*_CELL_KEY).agg(
            *sum_columns("state_count", "table_count")
        )
        return cells.filter("state_count != table_count")

    def _add(self, batch: DataFrame, version: int) -> None:
        """Add a batch to the counts. Totals are written last, so a retry gives the same output."""
        combined = self._totals.read().union(batch.select(*_CELL_KEY, F.lit(1)))
        self.table.write(combined.groupBy(*_CELL_KEY).agg(*sum_columns("claim_count")))
        self._totals.write(self.table.read(), version)

    def _halves(self) -> DataFrame:
        status = (
            F.when(F.isnull("left"), AWAITING_SUBMISSION)
            .when(F.isnull("right"), AWAITING_CLAIM)
            .otherwise(REPORTED)
        )
        joined = self._side("left").join(self._side("right"), "submission_id", "full")
        statuses = joined.select("submission_id", status, "right.month", "left.month")
        return statuses.toDF("submission_id", "status", *_CELL_KEY)

    def _side(self, side: str) -> DataFrame:
        state_df = read_checkpoint_state(self.spark, self.folder, joinSide=side)
        if state_df is None:
            state_df = self.spark.createDataFrame(
                [], "value struct<submission_id: long, month: date>"
            )
            state_df = state_df.limit(0)
        return state_df.select(
            "value.submission_id", F.struct("value.month").alias(side)
        )
