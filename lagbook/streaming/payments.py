"""Streaming queries over payments and payment changes.

Rows are partially aggregated before being merged with state from earlier batches, so a burst of
duplicates or a hot key costs one row per task.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagbook.functions.measures import MONEY_TOTAL_TYPE, money_total, sum_columns
from lagbook.functions.months import local_timestamp_literal
from lagbook.operators.payments import PAYMENT_KEY, dated_payments
from lagbook.sources.lookup import BatchKeys
from lagbook.sources.schemas import DATE, LONG, schema_of
from lagbook.sources.stored import AppendTable, KeyedTable, SnapshotTable
from lagbook.stores.payment_changes import get_latest_changes
from lagbook.streaming.live import LiveTable, start, start_table_stream

_VOLUME_SCHEMA = schema_of(
    window_start=DATE, check_count=LONG, paid_amount=MONEY_TOTAL_TYPE, late_count=LONG
)


def _start_upsert_stream(
    updates: DataFrame, key: str, folder: str, every: str | None
) -> LiveTable:
    table = KeyedTable(updates.sparkSession, f"{folder}/table", updates.schema, [key])
    return start_table_stream(updates, table, table.upsert, folder, every)


def live_distinct_payments(
    payments: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Append each distinct payment once, no matter how late its duplicates arrive.

    The output table doubles as state: each batch is deduplicated against stored payments with the
    same request ids. ``dropDuplicates`` would work, but shuffles every duplicate to the same task.
    """
    stream_df = payments.select(*PAYMENT_KEY)
    table = AppendTable(
        payments.sparkSession, f"{folder}/table", stream_df.schema, ["request_id"]
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new_payments = batch.distinct()
        if table.exists():
            new_payments = new_payments.subtract(
                BatchKeys(batch, "request_id").rows_of(table.read(), "request_id")
            )
        table.append(new_payments, batch_id)

    return LiveTable(start(stream_df, on_batch, folder, every), table.read)


def live_check_volume(
    payments: DataFrame,
    folder: str,
    window_weeks: int = 4,
    late_after_hours: int = 168,
    every: str | None = None,
) -> LiveTable:
    """Aggregate check counts, amounts and late-recorded checks over sliding windows.

    Windows span ``window_weeks`` and start every Monday. The state holds weekly totals, which are
    rolled up into the overlapping windows after each batch. A sliding window directly over the
    payments would process every row once per window.
    """
    week_start = F.next_day(F.date_sub("check_date", 7), "Monday")
    late_threshold = F.make_dt_interval(hours=F.lit(late_after_hours))
    weekly_totals = (
        payments.filter(F.col("check_date").isNotNull())
        .groupBy(week_start.alias("week"))
        .agg(
            F.count("*").alias("check_count"),
            money_total("amount").alias("paid_amount"),
            F.count_if(
                F.col("recorded_at") > F.col("check_date") + late_threshold
            ).alias("late_count"),
        )
    )
    table = SnapshotTable(payments.sparkSession, f"{folder}/table", _VOLUME_SCHEMA)

    def write_window_totals(all_weeks: DataFrame, version: int) -> None:
        window_starts = F.array(
            *(F.date_sub("week", 7 * offset) for offset in range(window_weeks))
        )
        windows = all_weeks.withColumn(
            "window_start", F.explode(window_starts)
        ).groupBy("window_start")
        table.write(windows.agg(*sum_columns(*_VOLUME_SCHEMA.names[1:])), version)

    return start_table_stream(
        weekly_totals, table, write_window_totals, folder, every, "complete"
    )


def live_overdue_submissions(
    submissions: DataFrame,
    payments: DataFrame,
    folder: str,
    as_of: date | None = None,
    allowed_days: int = 45,
    every: str | None = None,
) -> LiveTable:
    """Track submissions whose deadline passed before ``as_of`` with no check dated by the deadline.

    The streams are unioned and aggregated rather than joined, which keeps one state row per
    submission and lets either side arrive first. Deadlines are evaluated at read time, so without
    ``as_of`` a submission becomes overdue even if no more rows arrive.
    """
    deadline = F.col("received_at") + F.make_dt_interval(days=F.lit(allowed_days))
    submission_deadlines = submissions.select(
        "submission_id", "participant_id", deadline.alias("deadline")
    )
    checks = dated_payments(payments).select("submission_id", "check_date")
    submission_state = (
        submission_deadlines.unionByName(checks, allowMissingColumns=True)
        .groupBy("submission_id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("participant_id", "deadline", "check_date")
            )
        )
    )
    live_table = _start_upsert_stream(
        submission_state.filter(F.col("deadline").isNotNull()),
        "submission_id",
        folder,
        every,
    )

    def read_overdue() -> DataFrame:
        no_timely_check = F.col("check_date").isNull() | (
            F.col("check_date") > F.col("deadline")
        )
        overdue = live_table.read().filter(
            no_timely_check & (F.col("deadline") < local_timestamp_literal(as_of))
        )
        return overdue.drop("check_date")

    return LiveTable(live_table.query, read_overdue)


def live_request_states(
    changes: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Track each changed request's latest state. Tombstones stop stale changes undoing a delete."""
    return _start_upsert_stream(
        get_latest_changes(changes).drop("recorded_at"), "request_id", folder, every
    )
