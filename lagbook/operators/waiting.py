"""Time-to-first-payment metrics for claims.

Lags are whole days, so claims are pre-aggregated into daily counts. Exact percentiles, survival
curves and backlogs then use tables bounded by the date range, without sorting individual claims.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagbook.functions.labels import ALL, normalize_category
from lagbook.functions.months import (
    explode_months,
    local_timestamp_literal,
    month_start,
)
from lagbook.operators.payments import first_check_dates, incurred_claims

PERCENTILES = (50, 90, 99)

# Backlog age bands, mapped to their inclusive lower bounds in days.
AGE_BANDS = {"1-30": 1, "31-90": 31, "91-365": 91, "366+": 366}


def payment_lags(
    payments: DataFrame, submissions: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return each paid claim's ``cohort``, normalized ``claim_type`` and ``lag_days``.

    The lag is measured from the incurred date to the first check.
    """
    first_checks = first_check_dates(payments).join(
        submissions, "submission_id", "left_semi"
    )
    return first_checks.join(
        incurred_claims(claims, "claim_type"), "submission_id"
    ).select(
        month_start("incurred_date").alias("cohort"),
        normalize_category("claim_type").alias("claim_type"),
        F.datediff("first_check", "incurred_date").alias("lag_days"),
    )


def _percentiles(
    histogram: DataFrame, key: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the mean and nearest-rank percentiles from a ``count`` per ``key`` and ``lag_days``."""
    window = Window.partitionBy(key)
    histogram = histogram.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy("lag_days")),
            "paid_claims": F.sum("count").over(window),
        }
    )
    lag = F.col("lag_days")
    running_count = F.col("so_far")
    total_count = F.col("paid_claims")
    return histogram.groupBy(key, "paid_claims").agg(
        (F.sum(lag * F.col("count")) / total_count).alias("mean_days"),
        *(
            F.min(F.when(running_count * 100 >= total_count * p, lag)).alias(
                f"p{p}_days"
            )
            for p in percentiles
        ),
    )


def lags_by_cohort(
    lags: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute the mean and exact percentiles of :func:`payment_lags` for each cohort."""
    return _percentiles(
        lags.groupBy("cohort", "lag_days").count(), "cohort", percentiles
    )


def lags_by_claim_type(
    lags: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute percentiles of :func:`payment_lags` for each claim type and for ``ALL``.

    A histogram of whole days is smaller than a quantile sketch would be, and it is exact.
    """
    histogram = lags.groupBy("claim_type", "lag_days").count()
    with_total = histogram.withColumn(
        "claim_type", F.explode(F.array("claim_type", F.lit(ALL)))
    )
    return _percentiles(with_total, "claim_type", percentiles).drop("mean_days")


def with_first_check(submissions: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``first_check`` to submissions; it is null for those that are unpaid."""
    return submissions.join(first_check_dates(payments), "submission_id", "left")


def time_to_payment(
    submissions: DataFrame, payments: DataFrame, as_of: date | None
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the unpaid share at each duration, by intake channel.

    A submission that is unpaid at ``as_of`` is right-censored and counts as at risk until then.
    """
    cutoff = local_timestamp_literal(as_of)
    received = with_first_check(
        submissions.filter(F.col("received_at") < cutoff), payments
    )
    duration = F.greatest(
        F.datediff(F.least("first_check", cutoff), "received_at"), F.lit(0)
    )
    duration_counts = received.groupBy(
        normalize_category("channel").alias("channel"), duration.alias("duration_days")
    ).agg(
        F.count("*").alias("leaving"),
        F.count_if(F.col("first_check") < cutoff).alias("paid"),
    )
    channel_window = Window.partitionBy("channel")
    at_risk = F.sum("leaving").over(channel_window.orderBy(F.desc("duration_days")))
    events = duration_counts.select(
        "channel", "duration_days", at_risk.alias("at_risk"), "paid"
    )
    conditional_survival = 1 - F.col("paid") / F.col("at_risk")
    return events.filter(F.col("paid") > 0).withColumn(
        "unpaid_share",
        F.product(conditional_survival).over(channel_window.orderBy("duration_days")),
    )


def open_at_month_starts(
    submissions: DataFrame,
    start_date: date | None,
    end_date: date,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the submissions from :func:`with_first_check` that were open at the start of each month.

    Covers the months from ``start_date``, if given, through ``end_date``. Each row has the
    ``valuation_date``, the ``age_days`` on that date, whether the first check is in that month, and
    the ``count``. Submissions are pre-aggregated before being exploded into months.
    """
    first_open = F.add_months(month_start("received_at"), 1)
    if start_date:
        first_open = F.greatest(
            first_open, month_start(local_timestamp_literal(start_date))
        )
    counts = (
        submissions.filter(F.col("received_at").isNotNull())
        .groupBy(
            *by,
            F.col("received_at").cast("date").alias("received_at"),
            month_start("first_check").alias("paid_month"),
        )
        .count()
    )
    last_open = F.least("paid_month", month_start(local_timestamp_literal(end_date)))
    months = counts.filter(first_open <= last_open).withColumn(
        "valuation_date", explode_months(first_open, last_open)
    )
    return months.select(
        *by,
        "valuation_date",
        F.datediff("valuation_date", "received_at").alias("age_days"),
        F.col("paid_month")
        .eqNullSafe(F.col("valuation_date"))
        .alias("is_paid_in_month"),
        "count",
    )


def open_inventory(
    submissions: DataFrame, payments: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the backlog by age band at the start of each month from ``start_date`` to ``end_date``."""
    age = F.col("age_days")
    band = F.coalesce(
        *(
            F.when(age >= min_days, name)
            for name, min_days in reversed(AGE_BANDS.items())
        )
    )
    backlog = open_at_month_starts(
        with_first_check(submissions, payments), start_date, end_date
    )
    return backlog.groupBy("valuation_date", band.alias("age_band")).agg(
        F.sum("count").alias("open_count"),
        F.sum(age * F.col("count")).alias("total_age_days"),
    )
