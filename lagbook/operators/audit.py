"""What the report leaves out, and what it counts but perhaps should not."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagbook.defaults import HORIZON_MONTHS
from lagbook.functions.measures import money_total, sum_columns, total
from lagbook.functions.months import contract_end, development_period, is_calendar_month
from lagbook.operators import skew
from lagbook.operators.exposure import tier_total
from lagbook.operators.payments import CHECK_ORDER, dated_payments
from lagbook.sources.schemas import TIERS


def _join_submissions_and_claims(
    rows: DataFrame, submissions: DataFrame, claims: DataFrame
) -> DataFrame:
    """Look up each row's submission and claim, and flag which of them were found."""
    found = F.lit(True)
    submitted = submissions.select("submission_id", found.alias("has_submission"))
    claimed = claims.select(
        F.col("claim_id").alias("submission_id"),
        found.alias("has_claim"),
        "incurred_date",
    )
    return (
        rows.join(submitted, "submission_id", "left")
        .join(claimed, "submission_id", "left")
        .fillna({"has_submission": False, "has_claim": False})
        .withColumn("has_incurred_date", F.col("incurred_date").isNotNull())
    )


def find_orphan_payments(
    payments: DataFrame, submissions: DataFrame, claims: DataFrame
) -> DataFrame:
    """Paid submission ids that lack their submission, their claim or its incurred date."""
    paid = (
        dated_payments(payments)
        .groupBy("submission_id")
        .agg(
            F.count("*").alias("payment_rows"),
            F.min("check_date").alias("first_check"),
            money_total("amount").alias("paid_amount"),
        )
    )
    linked = _join_submissions_and_claims(paid, submissions, claims)
    return linked.filter(
        ~(F.col("has_submission") & F.col("has_incurred_date"))
    ).select(
        "submission_id",
        "has_submission",
        "has_claim",
        "has_incurred_date",
        *paid.columns[1:],
    )


def _preaggregate_hot_submissions(payments: DataFrame) -> DataFrame:
    """Total each hot submission's undated rows, first check and later checks into one row each."""
    check = F.struct(*CHECK_ORDER)
    firsts = (
        dated_payments(payments)
        .groupBy("submission_id")
        .agg(F.min(check).alias("first"))
    )
    # There is at most one hot id per task, which bounds the broadcast.
    marked = payments.join(F.broadcast(firsts), "submission_id", "left")
    parts = marked.groupBy(
        "submission_id", F.isnull("check_date"), check == F.col("first")
    )
    merged = parts.agg(F.min(check).alias("check"), *sum_columns("rows", "amount"))
    return merged.select("submission_id", "check.*", "rows", "amount")


def _label_payment_parts(payments: DataFrame) -> DataFrame:
    """Name each row's ``part`` of its submission, and flag the one row that ``opens`` each part."""
    dated_first = F.asc_nulls_last("check_date"), *CHECK_ORDER[1:]
    in_order = Window.partitionBy("submission_id").orderBy(*dated_first)
    part = (
        F.when(F.isnull("check_date"), "undated")
        .when(F.rank().over(in_order) == 1, "first")
        .otherwise("later")
    )
    opens = ~F.lag("part").over(in_order).eqNullSafe(F.col("part"))
    return payments.withColumn("part", part).withColumn("opens", opens)


def reconcile_payments(
    payments: DataFrame,
    submissions: DataFrame,
    claims: DataFrame,
    horizon: int = HORIZON_MONTHS,
    hot_rows: int = skew.HOT_GROUP_ROWS,
) -> DataFrame:
    """Total all payment rows by ``outcome``: counted in the triangle, or why not.

    A submission's rows fall into at most three parts: its undated rows, its first check and its
    later ones. One shuffle by submission serves to tell them apart and to look up the links. A job
    first finds the submissions with about ``hot_rows`` rows or more, which are totalled beforehand.
    """
    rows = payments.select(
        "submission_id", *CHECK_ORDER, F.lit(1).alias("rows"), "amount"
    )
    rows = skew.preaggregate_hot_keys(
        rows, "submission_id", _preaggregate_hot_submissions, hot_rows
    )
    lost = (
        F.when(~F.col("has_submission"), "no_submission")
        .when(~F.col("has_claim"), "no_claim")
        .when(~F.col("has_incurred_date"), "no_incurred_date")
    )
    is_later = F.col("part") == "later"
    period = development_period("incurred_date", "check_date")
    placed = (
        F.when(is_later, "not_first")
        .when(period < 1, "before_period_1")
        .when(period > horizon, f"after_period_{horizon}")
        .otherwise("in_triangle")
    )
    outcome = F.when(F.col("part") == "undated", "unpaid").otherwise(
        F.coalesce(lost, placed)
    )
    # A lost submission's later checks share the outcome of its first, where it is counted already.
    opens_outcome = F.col("opens") & ~(is_later & lost.isNotNull())
    return (
        _join_submissions_and_claims(_label_payment_parts(rows), submissions, claims)
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("rows").alias("payment_rows"),
            F.count(F.when(opens_outcome, F.col("submission_id"))).alias(
                "submission_count"
            ),
            money_total("amount").alias("amount"),
        )
    )


def reconcile_enrollment(reports: DataFrame, policies: DataFrame) -> DataFrame:
    """Total all enrollment reports by ``outcome``: counted in some month's lives, or why not.

    ``members`` adds up whichever tiers are filled, to show how much exposure each reason costs.
    """
    is_dated = is_calendar_month(
        F.col("report_year"), F.col("report_month")
    ).eqNullSafe(True)
    tallies = reports.groupBy(
        "policy_id",
        is_dated.alias("is_dated"),
        tier_total().isNotNull().alias("is_complete"),
    ).agg(F.count("*").alias("report_rows"), sum(map(total, TIERS)).alias("members"))
    known = policies.select(
        "policy_id", F.col("effective_date").isNotNull().alias("has_start")
    )
    outcome = (
        F.when(~F.col("is_dated"), "no_month")
        .when(F.col("has_start").isNull(), "no_policy")
        .when(~F.col("has_start"), "no_effective_date")
        .when(~F.col("is_complete"), "missing_tier")
        .otherwise("in_lives")
    )
    by_outcome = tallies.join(known, "policy_id", "left").groupBy(
        outcome.alias("outcome")
    )
    return by_outcome.agg(*sum_columns("report_rows", "members"))


def claims_outside_contract(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """First-paid claims whose event is not known to lie within the term of the paying policy.

    Nothing is grouped by policy after the join, so adaptive execution can split a hot one.
    """
    terms = policies.select(
        "policy_id",
        F.lit(True).alias("is_known"),
        "effective_date",
        contract_end("effective_date", "months_in_contract").alias("end_date"),
    )
    early = F.datediff("effective_date", "incurred_date")
    late = F.datediff("incurred_date", "end_date")
    reason = (
        F.when(F.col("is_known").isNull(), "unknown_policy")
        .when(late.isNull(), "unknown_term")
        .when(early > 0, "before_start")
        .when(late > 0, "after_end")
    )
    days = F.when(late.isNotNull() & (early > 0), early).otherwise(late)
    flagged = claims.join(terms, "policy_id", "left").filter(reason.isNotNull())
    return flagged.select(
        "submission_id",
        "policy_id",
        "incurred_date",
        reason.alias("reason"),
        days.alias("days_outside"),
    )
