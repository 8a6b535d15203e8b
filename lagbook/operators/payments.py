"""From payment rows to first-paid claims, the events that a frequency triangle counts.

A *check* is a distinct ``CHECK_ORDER`` value within a submission, and its *weight* is the number
of payment rows that stand for it. A claim counts in the month of its first check, as many times
as that check's weight.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagbook.functions.measures import zero_if_null, sum_columns
from lagbook.functions.months import development_period, month_start
from lagbook.operators import sizing, skew

# The ids settle ties between checks cut at the same time. A null policy sorts first.
CHECK_ORDER = ("check_date", "request_id", "policy_id")
# Rows that agree in these are copies or resends of one payment.
PAYMENT_KEY = ("request_id", "submission_id", "policy_id", "check_date", "amount")


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Each payment once, however often it was recorded: the money that really moved."""
    return payments.select(*PAYMENT_KEY).distinct()


def dated_payments(payments: DataFrame) -> DataFrame:
    """The rows for which a check was cut on some submission."""
    return payments.filter(
        F.col("check_date").isNotNull() & F.col("submission_id").isNotNull()
    )


def incurred_claims(claims: DataFrame, *extra: str) -> DataFrame:
    """Claims that have an incurred date, keyed by the id they share with their submission."""
    dated = claims.filter(F.col("incurred_date").isNotNull())
    return dated.select(
        F.col("claim_id").alias("submission_id"), "incurred_date", *extra
    )


def countable_claims(submissions: DataFrame, claims: DataFrame) -> DataFrame:
    """The ``submission_id`` and ``cohort`` of each claim that counts as soon as it has a check."""
    handed_in = incurred_claims(claims).join(submissions, "submission_id", "left_semi")
    return handed_in.select(
        "submission_id", month_start("incurred_date").alias("cohort")
    )


def earliest_checks(
    checks: DataFrame, by: Sequence[str] = (), few_copies: bool = False
) -> DataFrame:
    """Reduce weighted checks to the first one of each submission, adding the weights of equals.

    The result can be fed back in together with further checks. Both steps combine rows before
    they shuffle, so neither a huge submission nor a huge run of copies gathers in one task.

    Where no check has a huge run of copies, ``few_copies`` makes do with one shuffle. A huge
    submission is still safe, since each task sends only the lowest check that it has of it.
    """
    keys = ["submission_id", *by]
    if few_copies:
        place = F.rank().over(Window.partitionBy(*keys).orderBy(*CHECK_ORDER))
        lowest = (
            checks.withColumn("place", place).filter(F.col("place") == 1).groupBy(*keys)
        )
        first = lowest.agg(
            F.min(F.struct(*CHECK_ORDER)).alias("first"), *sum_columns("weight")
        )
        return first.select(*keys, "first.*", "weight")
    distinct = checks.groupBy(*keys, *CHECK_ORDER).agg(F.sum("weight").alias("weight"))
    first = distinct.groupBy(*keys).agg(
        F.min(F.struct(*CHECK_ORDER, "weight")).alias("first")
    )
    return first.select(*keys, "first.*")


def first_checks(payments: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """The first check of every submission that the payments name, with its weight.

    With ``hot_rows``, a job first looks for the submissions that have about that many rows or
    more. Only those can hold a huge run of copies, so all others take one shuffle and not two.
    """
    checks = dated_payments(payments).withColumn("weight", F.lit(1))
    if hot_rows is None:
        return earliest_checks(checks)
    checks = checks.select("submission_id", *CHECK_ORDER, "weight")
    shrunk = skew.preaggregate_hot_keys(
        checks, "submission_id", earliest_checks, hot_rows
    )
    return earliest_checks(shrunk, few_copies=True)


def first_payments(
    payments: DataFrame, submissions: DataFrame, hot_rows: int | None = None
) -> DataFrame:
    """The :func:`first_checks` of the known submissions, with their participants."""
    first = first_checks(payments, hot_rows)
    return first.join(submissions, "submission_id").select(
        "submission_id",
        "participant_id",
        "request_id",
        "policy_id",
        "check_date",
        "weight",
    )


def first_check_dates(payments: DataFrame) -> DataFrame:
    """Each submission's ``first_check`` time: one shuffle less, where weights do not matter."""
    by_submission = dated_payments(payments).groupBy("submission_id")
    return by_submission.agg(F.min("check_date").alias("first_check"))


def claim_months(first: DataFrame, claims: DataFrame) -> DataFrame:
    """Add ``incurred_date``, ``cohort``, ``check_month`` and ``period`` to first payments.

    Those without a claim or an incurred date are dropped. Periods are not limited.
    """
    return first.join(incurred_claims(claims), "submission_id").withColumns(
        {
            "cohort": month_start("incurred_date"),
            "check_month": month_start("check_date"),
            "period": development_period("incurred_date", "check_date"),
        }
    )


def first_paid_claims(
    payments: DataFrame,
    submissions: DataFrame,
    claims: DataFrame,
    hot_rows: int | None = None,
) -> DataFrame:
    """:func:`claim_months` of all :func:`first_payments`; one partitioning serves both joins."""
    return claim_months(first_payments(payments, submissions, hot_rows), claims)


def payment_sequence(
    payments: DataFrame, submissions: DataFrame, hot_rows: int = skew.HOT_GROUP_ROWS
) -> DataFrame:
    """Number each known submission's checks and give the days since the one before.

    Ordinary submissions take a single shuffle. Those with about ``hot_rows`` rows or more are
    numbered in pieces by many tasks. Both tables are counted first, to give every shuffle as many
    tasks as its rows need.
    """
    key = ["submission_id"]
    check = [*key, *CHECK_ORDER]
    dated = dated_payments(payments)
    tasks = sizing.choose_partition_count(
        payments.sparkSession, payments.count() + submissions.count()
    )

    def checks_of(rows: DataFrame, weight: Column, known: DataFrame) -> DataFrame:
        # A join before the grouping would be pushed below the shuffle, and lose its task count.
        return (
            rows.groupBy(*check)
            .agg(weight.alias("weight"))
            .join(known, key, "left_semi")
        )

    earlier = {
        "checks_before": (skew.SUM, F.lit(1)),
        "previous": (skew.MAX, F.col("check_date")),
    }
    hot = skew.find_hot_keys(dated, "submission_id", hot_rows, tasks)
    is_hot = F.col("submission_id").isin(hot)
    paid, known = (
        sizing.repartition_by_keys(rows, tasks, *key)
        for rows in (dated.filter(~is_hot), submissions)
    )
    checks = skew.fold_earlier_rows(
        checks_of(paid, F.count("*"), known), key, CHECK_ORDER, earlier
    )
    if hot:
        copies = sizing.repartition_with_salt(dated.filter(is_hot), tasks, *check)
        tallies = sizing.repartition_by_keys(
            copies.groupBy(*check, sizing.SALT_COLUMN).count(), tasks, *check
        )
        # There is at most one hot id per task, which bounds the broadcast.
        large = checks_of(
            tallies, F.sum("count"), F.broadcast(submissions.filter(is_hot))
        )
        pieces = skew.range_partition_groups(large, key, CHECK_ORDER, tasks)
        pieces = sizing.repartition_by_keys(pieces, tasks, *key, skew.RANGE_ID_COLUMN)
        checks = checks.union(
            skew.fold_across_pieces(pieces, key, CHECK_ORDER, earlier)
        )
    return checks.select(
        "submission_id",
        (zero_if_null("checks_before") + 1).cast("int").alias("check_number"),
        "request_id",
        "policy_id",
        "check_date",
        "weight",
        F.datediff("check_date", "previous").alias("days_since_previous"),
    )
