"""Claimant-level aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagbook.functions.measures import money_total, sum_columns
from lagbook.operators.payments import (
    dated_payments,
    deduplicate_payments,
    incurred_claims,
)


def top_claimants(claims: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each policy's ``top_n`` claimants by first-paid claims, with their claim share.

    Spark applies the rank limit within each partition before the shuffle. Policy totals are
    aggregated separately, because a window sum would disable that optimization.
    """
    claimant_counts = (
        claims.filter(
            F.col("policy_id").isNotNull() & F.col("participant_id").isNotNull()
        )
        .groupBy("policy_id", "participant_id")
        .agg(F.sum("weight").alias("claim_count"))
    )
    rank_window = Window.partitionBy("policy_id").orderBy(
        F.desc("claim_count"), "participant_id"
    )
    ranked = claimant_counts.withColumn(
        "claimant_rank", F.row_number().over(rank_window)
    )
    totals = claimant_counts.groupBy("policy_id").agg(
        F.sum("claim_count").alias("policy_claims")
    )
    top_ranked = ranked.filter(F.col("claimant_rank") <= top_n).join(
        totals, "policy_id"
    )
    return top_ranked.select(
        "policy_id",
        "claimant_rank",
        "participant_id",
        "claim_count",
        (F.col("claim_count") / F.col("policy_claims")).alias("share"),
    )


def claim_episodes(
    submissions: DataFrame, claims: DataFrame, max_gap_days: int = 30
) -> DataFrame:
    """Sessionize each claimant's claims into episodes, split at gaps over ``max_gap_days``.

    Claims are pre-aggregated by claimant and day, so a window partition has at most one row per day.
    """
    claimant_submissions = submissions.filter(F.col("participant_id").isNotNull())
    daily_counts = (
        claimant_submissions.join(incurred_claims(claims), "submission_id")
        .groupBy("participant_id", "incurred_date")
        .count()
    )
    claimant_window = Window.partitionBy("participant_id").orderBy("incurred_date")
    gap_days = F.datediff("incurred_date", F.lag("incurred_date").over(claimant_window))
    return (
        daily_counts.withColumn("follows_gap", gap_days > max_gap_days)
        .withColumn("episode", F.count_if("follows_gap").over(claimant_window))
        .groupBy("participant_id", "episode")
        .agg(
            F.min("incurred_date").alias("first_date"),
            F.max("incurred_date").alias("last_date"),
            F.sum("count").alias("claim_count"),
        )
        .drop("episode")
    )


def yearly_claimants(
    payments: DataFrame, submissions: DataFrame, claims: DataFrame, policies: DataFrame
) -> DataFrame:
    """Return the amount ``paid`` per policy, claimant and policy year, net of refunds.

    Payments are deduplicated and assigned to a policy year by incurred date, falling back to the
    first check date. Dates outside the contract term are clamped to the nearest policy year.
    Policies without an effective date use calendar years.
    """
    submission_totals = (
        deduplicate_payments(
            dated_payments(payments).filter(F.col("policy_id").isNotNull())
        )
        .groupBy("submission_id", "policy_id")
        .agg(
            *sum_columns("amount"),
            F.min("check_date").cast("date").alias("first_check")
        )
        .join(submissions.filter(F.col("participant_id").isNotNull()), "submission_id")
        .join(incurred_claims(claims), "submission_id", "left")
        .join(policies, "policy_id", "left")
    )
    event_date = F.coalesce("incurred_date", "first_check")
    start_date = F.col("effective_date")
    year_diff = F.year(event_date) - F.year(start_date)
    completed_years = year_diff - (
        event_date < F.add_months(start_date, 12 * year_diff)
    ).cast("int")
    max_policy_year = F.floor((F.col("months_in_contract") - 1) / 12)
    clamped_year = F.greatest(F.least(completed_years, max_policy_year), F.lit(0))
    policy_year = (
        F.when(start_date.isNull(), F.year(event_date))
        .otherwise(clamped_year)
        .alias("policy_year")
    )
    by_claimant_year = submission_totals.groupBy(
        "policy_id", "participant_id", policy_year
    )
    return by_claimant_year.agg(money_total("amount").alias("paid"))


def excess_layers(claimant_totals: DataFrame, deductibles: Sequence[int]) -> DataFrame:
    """Count the :func:`yearly_claimants` above each deductible and sum their excess amounts."""
    paid = F.col("paid")
    deductible = F.col("deductible")
    layers = claimant_totals.withColumn(
        "deductible", F.explode(F.lit(sorted(set(deductibles))))
    )
    excess = money_total(F.when(paid > deductible, paid - deductible))
    return layers.groupBy("deductible").agg(
        F.count("*").alias("claimants"),
        F.count_if(paid > deductible).alias("claimants_above"),
        excess.alias("excess_amount"),
        F.try_divide(excess.cast("double"), F.sum(paid)).alias("excess_share"),
    )
