"""Claim experience: first-paid claims against reported member-months, by policy and segment."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagbook.defaults import RATE_BASE
from lagbook.functions.labels import ALL, normalize_category
from lagbook.functions.measures import (
    zero_if_null,
    rate,
    rate_if_exposed,
    sum_columns,
    total,
)
from lagbook.functions.months import month_index, count_completed_periods
from lagbook.operators.exposure import complete_reports
from lagbook.sources.workspace import materialize

MEASURES = ("claim_count", "member_months")


def build_activity(claims: DataFrame, reports: DataFrame) -> DataFrame:
    """Union first-paid claims and complete enrollment reports for aggregation.

    Each row contributes a ``claim_count`` or ``member_months`` to a ``policy_id`` in a
    ``calendar_month``. Aggregating the union avoids a full outer join of the two inputs.
    """
    claim_counts = claims.select(
        "policy_id",
        F.col("cohort").alias("calendar_month"),
        F.col("weight").alias("claim_count"),
        F.lit(0).alias("member_months"),
    )
    exposure = complete_reports(reports).select(
        "policy_id",
        F.col("report_date").alias("calendar_month"),
        F.lit(0).alias("claim_count"),
        F.col("enrollment").alias("member_months"),
    )
    return claim_counts.unionByName(exposure)


def with_segment(df: DataFrame, policies: DataFrame) -> DataFrame:
    """Add each policy's normalized ``segment``. Unmatched policies get the unknown segment."""
    joined = df.join(policies.select("policy_id", "segment"), "policy_id", "left")
    return joined.withColumn("segment", normalize_category("segment"))


def segment_totals(
    activity: DataFrame, policies: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Sum activity by segment and ``group_columns``, pre-aggregating by policy before the join."""
    by_policy = activity.groupBy("policy_id", *group_columns).agg(
        *sum_columns(*MEASURES)
    )
    return (
        with_segment(by_policy, policies)
        .groupBy("segment", *group_columns)
        .agg(*sum_columns(*MEASURES))
    )


def policy_totals(activity: DataFrame, policies: DataFrame) -> DataFrame:
    """Sum :func:`build_activity` for each known policy with positive member-months."""
    totals = (
        activity.groupBy("policy_id")
        .agg(*sum_columns(*MEASURES))
        .filter(F.col("member_months") > 0)
    )
    return totals.join(policies, "policy_id").select(
        "policy_id",
        normalize_category("segment").alias("segment"),
        "member_months",
        "claim_count",
    )


def frequency_rollup(activity: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute frequency by segment and year. Total rows have segment ``ALL``, year 0, or both."""
    yearly = activity.withColumn("calendar_year", F.year("calendar_month"))
    cube = (
        segment_totals(yearly, policies, ["calendar_year"])
        .cube("segment", "calendar_year")
        .agg(*sum_columns(*MEASURES))
        .fillna({"segment": ALL, "calendar_year": 0})
    )
    return cube.withColumn("frequency", rate_if_exposed(*MEASURES))


def rolling_trend(
    claims: DataFrame, reports: DataFrame, as_of: date | None, maturity: int = 6
) -> DataFrame:
    """Compute rolling 12-month frequency and its year-over-year ratio.

    Claims are counted only through development period ``maturity``, so older and recent months
    are comparable. The unpartitioned windows process only one row per calendar month.
    """
    activity = build_activity(claims.filter(F.col("period") <= maturity), reports)
    monthly = activity.groupBy("calendar_month").agg(*sum_columns(*MEASURES))
    month_window = Window.orderBy(month_index("calendar_month"))
    trailing_year_window = month_window.rangeBetween(-11, 0)
    is_reportable = (F.col("member_months") > 0) & (
        count_completed_periods("calendar_month", as_of) >= maturity
    )
    rolling = monthly.select(
        "calendar_month",
        is_reportable.alias("is_shown"),
        *(F.sum(name).over(trailing_year_window).alias(name) for name in MEASURES),
    ).filter("is_shown")
    exposure = F.col("member_months")
    frequency = F.when(
        exposure > 0, F.try_divide(F.col("claim_count") * RATE_BASE, exposure)
    )
    prior_year_frequency = F.max(frequency).over(month_window.rangeBetween(-12, -12))
    return rolling.select(
        F.col("calendar_month").alias("window_end"),
        *MEASURES,
        frequency.alias("frequency"),
        F.try_divide(frequency, prior_year_frequency).alias("yearly_ratio"),
    )


def policy_experience(totals: DataFrame) -> DataFrame:
    """Compare :func:`policy_totals` with their segment and rank them by descending frequency.

    A segment is too large to sort in one task, so ranks come from cumulative counts. Policies are
    counted per frequency, and frequencies are bucketed into integer bands. One window runs over
    each band's frequencies (at most 100), and another over each segment's bands.
    """
    policy_rates = materialize(
        totals.withColumn("frequency", rate(*MEASURES)), "policy-totals"
    )
    frequency_counts = (
        policy_rates.groupBy("segment", "frequency")
        .agg(F.count("*").alias("policies"), *sum_columns(*MEASURES))
        .withColumn("band", F.floor("frequency"))
    )
    policy_count = F.col("policies")
    segment_window = Window.partitionBy("segment")
    segment_claims, segment_exposure = (
        F.sum(name).over(segment_window) for name in MEASURES
    )
    bands = frequency_counts.groupBy("segment", "band").agg(
        *sum_columns("policies", *MEASURES)
    )
    bands = bands.select(
        "segment",
        "band",
        (
            F.sum(policy_count).over(segment_window.orderBy(F.desc("band")))
            - policy_count
        ).alias("above_band"),
        (segment_claims / segment_exposure).alias("segment_rate"),
    )
    band_window = Window.partitionBy("segment", "band").orderBy(F.desc("frequency"))
    higher_ranked_count = (
        F.col("above_band") + F.sum(policy_count).over(band_window) - policy_count
    )
    ranks = frequency_counts.join(bands, ["segment", "band"]).select(
        "segment",
        "frequency",
        "segment_rate",
        (higher_ranked_count + 1).cast("int").alias("segment_rank"),
    )
    return policy_rates.join(ranks, ["segment", "frequency"]).select(
        *policy_rates.columns,
        (F.col("member_months") * F.col("segment_rate")).alias("expected_count"),
        "segment_rank",
    )


def frequency_by_renewal(activity: DataFrame, lineage: DataFrame) -> DataFrame:
    """Compute frequency for each ``renewal_number`` in the policy ``lineage``."""
    totals = activity.groupBy("policy_id").agg(*sum_columns(*MEASURES))
    by_renewal = lineage.join(totals, "policy_id", "left").groupBy("renewal_number")
    return by_renewal.agg(
        F.count("*").alias("policy_count"),
        total("member_months").alias("member_months"),
        total("claim_count").alias("claim_count"),
    ).withColumn("frequency", rate_if_exposed(*MEASURES))


def policy_credibility(totals: DataFrame) -> DataFrame:
    """Blend :func:`policy_totals` rates with the portfolio rate using Bühlmann-Straub credibility.

    Claim counts are assumed to be Poisson, so the within-policy variance equals the portfolio
    rate. Any excess dispersion is attributed to between-policy variance.
    """
    materialized = materialize(
        totals.select("policy_id", "member_months", "claim_count"), "totals"
    )
    exposure = F.col("member_months").cast("double")
    claims = F.col("claim_count").cast("double")
    portfolio_rate = F.sum(claims) / F.sum(exposure)
    sum_of_squares = F.sum(claims * claims / exposure) - portfolio_rate * F.sum(claims)
    between_variance = F.try_divide(
        sum_of_squares - (F.count("*") - 1) * portfolio_rate,
        F.sum(exposure) - F.sum(exposure * exposure) / F.sum(exposure),
    )
    portfolio_stats = materialized.agg(
        portfolio_rate.alias("rate"),
        F.when(F.count("*") > 1, between_variance).alias("between"),
    ).first()
    weighted_variance = exposure * max(portfolio_stats.between or 0.0, 0.0)
    credibility = zero_if_null(
        F.try_divide(weighted_variance, weighted_variance + F.lit(portfolio_stats.rate))
    )
    blended_rate = credibility * claims / exposure + (1 - credibility) * F.lit(
        portfolio_stats.rate
    )
    return materialized.withColumns(
        {"credibility": credibility, "blended_frequency": RATE_BASE * blended_rate}
    )
