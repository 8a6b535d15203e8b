"""Detect duplicate payments without a pairwise self-join of checks.

A *bill* is identified by submission and amount. Each of a bill's check dates has a window
partition of the requests with a check near that date, ordered by request id. A check matches the
preceding requests in its own date's partition. Checks are replicated only to nearby dates, so the
cost is linear in the number of checks regardless of how often a bill was paid.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagbook.operators import skew
from lagbook.operators.payments import dated_payments
from lagbook.sources.workspace import materialize

_BILL_KEY = ["submission_id", "amount"]
_CHECK_KEY = ["submission_id", "request_id", "check_date", "amount"]
_WINDOW_KEY = [*_BILL_KEY, "day"]
_REQUEST_DAY_KEY = [*_WINDOW_KEY, "request_id"]


def find_suspected_duplicates(
    payments: DataFrame, within_days: int = 30, hot_rows: int = skew.HOT_GROUP_ROWS
) -> DataFrame:
    """Return checks whose bill was also paid by a lower request id at most ``within_days`` apart.

    Each row includes the lowest matching request id and the number of matching requests. Bills
    with about ``hot_rows`` rows or more are range-partitioned by request id to reduce skew.
    """
    valid_checks = (
        dated_payments(payments)
        .filter(F.col("amount") > 0)
        .select(*_CHECK_KEY)
        .dropna()
    )
    valid_checks = valid_checks.withColumn(
        "day", F.unix_date(F.col("check_date").cast("date"))
    )
    bill_hash = F.xxhash64(*_BILL_KEY)
    hot_keys = skew.find_hot_keys(
        valid_checks.select(bill_hash.alias("bill")), "bill", hot_rows
    )
    candidates = materialize(
        _filter_candidate_checks(valid_checks.filter(~bill_hash.isin(hot_keys))),
        "contested-checks",
    )
    matches = _find_matches(candidates, _BILL_KEY, skew.fold_earlier_rows, within_days)
    if hot_keys:
        hot_checks = valid_checks.filter(bill_hash.isin(hot_keys))
        partitioned = skew.range_partition_groups(
            hot_checks.select(*_REQUEST_DAY_KEY).distinct(), _BILL_KEY, ["request_id"]
        )
        candidates = candidates.union(hot_checks.distinct())
        matches = matches.union(
            _find_matches(
                partitioned,
                [*_BILL_KEY, skew.RANGE_ID_COLUMN],
                skew.fold_across_pieces,
                within_days,
            )
        )
    return candidates.join(matches, _REQUEST_DAY_KEY).select(
        *_CHECK_KEY, "matched_request_id", "match_count"
    )


def _filter_candidate_checks(checks: DataFrame) -> DataFrame:
    """Return distinct checks for bills with multiple requests. Most bills have only one."""
    bill_window = Window.partitionBy(*_BILL_KEY)
    has_multiple_requests = F.min("request_id").over(bill_window) < F.max(
        "request_id"
    ).over(bill_window)
    candidates = checks.withColumn("is_contested", has_multiple_requests).filter(
        "is_contested"
    )
    return candidates.select(*checks.columns).distinct()


def _find_matches(
    checks: DataFrame,
    partition_columns: list[str],
    aggregate_preceding: Callable[..., DataFrame],
    within_days: int,
) -> DataFrame:
    """Return the lowest matching request id and match count for each matched request and day.

    Checks are repartitioned by ``partition_columns`` before being exploded to nearby days, so
    the exploded rows are never shuffled.
    """
    date_window = (
        Window.partitionBy(*_BILL_KEY)
        .orderBy("day")
        .rangeBetween(-within_days, within_days)
    )
    # Days are distinct here, so each list has at most 2 * within_days + 1 elements.
    near_days = F.collect_list("day").over(date_window)
    near_days_lookup = (
        checks.select(*_WINDOW_KEY).distinct().withColumn("near_days", near_days)
    )
    exploded_day = F.explode("near_days").alias("day")
    request_days = (
        checks.join(near_days_lookup, _WINDOW_KEY)
        .repartition(*partition_columns)
        .select(
            *partition_columns, "request_id", F.col("day").alias("own"), exploded_day
        )
        .groupBy(*partition_columns, "day", "request_id")
        .agg(F.bool_or(F.col("day") == F.col("own")).alias("has_check"))
    )
    aggregations = {
        "matched_request_id": (skew.MIN, F.col("request_id")),
        "match_count": (skew.SUM, F.lit(1)),
    }
    matched = aggregate_preceding(
        request_days, _WINDOW_KEY, ["request_id"], aggregations
    ).filter("has_check AND match_count > 0")
    return matched.select(*_REQUEST_DAY_KEY, *aggregations)
