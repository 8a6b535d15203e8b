"""Projected exposure, the denominator of the claim-frequency report.

A policy's exposure is the sum of its reported monthly enrollment, plus its latest month's
enrollment for every month left on the contract. ``lives`` sums exposure over the policies with
the same effective month, so it is measured in member-months and is not a head count.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagbook.defaults import UNKNOWN_TERM_EXTRA
from lagbook.functions.measures import zero_if_null, sum_columns
from lagbook.functions.months import (
    calendar_month,
    contract_end,
    next_valuation_index,
    is_calendar_month,
    month_start,
    calendar_month_diff,
    valuation_at,
)
from lagbook.operators.skew import skew_aware_join
from lagbook.sources.schemas import TIERS


def tier_total() -> Column:
    """Sum a report's enrollment across all four tiers, returning null if any tier is null."""
    return reduce(add, (F.col(tier).cast("long") for tier in TIERS))


def dated_reports(reports: DataFrame) -> DataFrame:
    """Filter to reports with a valid month and add ``report_date`` and total ``enrollment``."""
    year = F.col("report_year")
    month = F.col("report_month")
    return reports.filter(is_calendar_month(year, month)).withColumns(
        {"report_date": calendar_month(year, month), "enrollment": tier_total()}
    )


def complete_reports(reports: DataFrame) -> DataFrame:
    """Return the :func:`dated_reports` with no null tiers, which count toward member-months."""
    return dated_reports(reports).filter(F.col("enrollment").isNotNull())


def contract_terms(policies: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each policy's effective month, contract length and coverage end date."""
    return policies.select(
        "policy_id",
        month_start("effective_date").alias("effective_month"),
        "months_in_contract",
        contract_end("effective_date", "months_in_contract").alias("end_date"),
        *extra_cols,
    )


def enrollment_base(reports: DataFrame, policies: DataFrame) -> DataFrame:
    """Inner join dated reports to their contract terms and add the months remaining.

    No aggregation by policy follows the join, so adaptive execution can split skewed partitions.
    """
    joined = dated_reports(reports).join(contract_terms(policies), "policy_id")
    return joined.select(
        "policy_id",
        "effective_month",
        "report_date",
        "enrollment",
        "months_in_contract",
        "end_date",
        calendar_month_diff("report_date", "end_date").alias("months_remaining"),
    )


def project_enrollment(
    reports: DataFrame,
    policies: DataFrame,
    unknown_term_extra: int = UNKNOWN_TERM_EXTRA,
) -> DataFrame:
    """Compute the projected ``extra`` member-months and ``total_enrollment`` for each report.

    Every row in a policy's latest month is projected to the end of the contract, with no fallback
    to an earlier report if the latest has a null tier. If the end date is unknown,
    ``unknown_term_extra`` is added to every report instead.
    """
    dated = dated_reports(reports)
    latest_months = dated.groupBy("policy_id").agg(
        F.max("report_date").alias("latest_month")
    )
    terms = contract_terms(policies).join(latest_months, "policy_id")
    months_remaining = calendar_month_diff("report_date", "end_date")
    is_projected = (F.col("report_date") == F.col("latest_month")) & (
        months_remaining > 0
    )
    extra_exposure = (
        F.when(F.col("end_date").isNull(), unknown_term_extra)
        .when(is_projected, F.col("enrollment") * months_remaining)
        .otherwise(0)
    )
    return skew_aware_join(dated, terms, "policy_id").select(
        "policy_id",
        "effective_month",
        "report_date",
        "enrollment",
        extra_exposure.alias("extra"),
        (F.col("enrollment") + extra_exposure).alias("total_enrollment"),
    )


def summarize_reports(reports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`dated_reports` to one row per policy, as input to the projection.

    Each row has the ``reports`` and ``complete_reports`` counts, the total ``reported``
    enrollment, the ``latest_month`` and that month's enrollment as ``latest_members``.
    """
    report_summaries = reports.select(
        "policy_id",
        *by,
        F.lit(1).alias("reports"),
        F.col("enrollment").isNotNull().cast("int").alias("complete_reports"),
        F.col("enrollment").alias("reported"),
        F.col("report_date").alias("latest_month"),
        F.col("enrollment").alias("latest_members"),
    )
    return merge_summaries(report_summaries, by)


def merge_summaries(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial summaries per policy, as if their reports had been summarized together."""
    keys = ["policy_id", *by]
    totals = sum_columns("reports", "complete_reports", "reported")
    monthly = summaries.groupBy(*keys, "latest_month").agg(
        *totals, *sum_columns("latest_members")
    )
    return monthly.groupBy(*keys).agg(
        *totals,
        F.max_by("latest_members", "latest_month").alias("latest_members"),
        F.max("latest_month").alias("latest_month"),
    )


def project_summaries(
    summaries: DataFrame, unknown_term_extra: int = UNKNOWN_TERM_EXTRA
) -> DataFrame:
    """Add ``months_remaining``, ``projected`` and ``total_enrollment``, given an ``end_date``."""
    months_remaining = calendar_month_diff("latest_month", "end_date")
    projected = F.when(
        F.col("end_date").isNull(), F.col("complete_reports") * unknown_term_extra
    ).otherwise(zero_if_null("latest_members") * F.greatest(months_remaining, F.lit(0)))
    return summaries.withColumns(
        {
            "months_remaining": months_remaining,
            "projected": projected,
            "total_enrollment": F.col("reported") + projected,
        }
    )


def project_policies(
    reports: DataFrame,
    policies: DataFrame,
    unknown_term_extra: int = UNKNOWN_TERM_EXTRA,
) -> DataFrame:
    """Compute per-policy totals of :func:`project_enrollment`, aggregating before the join."""
    summaries = summarize_reports(dated_reports(reports))
    with_terms = summaries.join(contract_terms(policies), "policy_id")
    return project_summaries(with_terms, unknown_term_extra)


def cohort_exposure(projected: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate projected reports or policies to ``policy_count`` and ``lives`` by effective month.

    ``lives`` is null for a month with no complete reports.
    """
    return projected.groupBy(*by, "effective_month").agg(
        F.count_distinct("policy_id").alias("policy_count"),
        F.sum("total_enrollment").alias("lives"),
    )


def policy_exposure(reports: DataFrame, policies: DataFrame) -> DataFrame:
    """Return reported and projected member-months per policy, including those with no reports."""
    summaries = summarize_reports(dated_reports(reports))
    return project_summaries(
        contract_terms(policies).join(summaries, "policy_id", "left")
    ).select(
        "policy_id",
        zero_if_null("reports").alias("reports"),
        "months_remaining",
        zero_if_null("reported").alias("reported"),
        zero_if_null("projected").alias("projected"),
    )


def exposure_restatement(
    reports: DataFrame, policies: DataFrame, valuations: Sequence[date]
) -> DataFrame:
    """Compare each effective month's lives as of past ``valuations`` with its current lives.

    The present is treated as an additional valuation. Reports are aggregated once, by the first
    valuation that includes them, and only those summaries are replicated to later valuations.
    """
    valuations = sorted(set(valuations))
    current_index = len(valuations)
    first_index = next_valuation_index(F.col("received_at"), valuations)
    dated = dated_reports(reports).withColumn("known_from", first_index)
    exploded = summarize_reports(dated, ["known_from"]).withColumn(
        "valuation", F.explode(F.sequence("known_from", F.lit(current_index)))
    )
    terms = contract_terms(policies).filter(F.col("effective_month").isNotNull())
    # Each policy now has few rows, so both aggregations and the join can share one partitioning.
    summaries = merge_summaries(exploded.repartition("policy_id"), ["valuation"])
    projected = project_summaries(summaries.join(terms, "policy_id"))
    current_lives = F.max_by("lives", "valuation").over(
        Window.partitionBy("effective_month")
    )
    comparison = cohort_exposure(projected, ["valuation"]).withColumn(
        "lives_now", current_lives
    )
    return comparison.filter(F.col("valuation") < current_index).select(
        valuation_at("valuation", valuations).alias("valuation_date"),
        "effective_month",
        F.col("lives").alias("lives_then"),
        "lives_now",
        (F.col("lives_now") - F.col("lives")).alias("restatement"),
    )
