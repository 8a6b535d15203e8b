"""Enrollment by calendar month: coverage, reporting gaps and tier mix.

Reports are aggregated to one row per policy and month before any window function, so window
partition size is bounded by the date range regardless of how many rows a policy reports.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagbook.functions.measures import zero_if_null, sum_columns, total
from lagbook.functions.months import (
    explode_months,
    last_completed_month,
    local_timestamp_literal,
    month_start,
    calendar_month_diff,
)
from lagbook.operators.exposure import complete_reports, contract_terms, dated_reports
from lagbook.sources.schemas import TIERS


def monthly_members(reports: DataFrame) -> DataFrame:
    """Return the portfolio's reported ``member_months`` for each ``calendar_month``."""
    by_month = complete_reports(reports).groupBy(
        F.col("report_date").alias("calendar_month")
    )
    return by_month.agg(F.sum("enrollment").alias("member_months"))


def _build_coverage_intervals(
    reports: DataFrame, policies: DataFrame, cutoff_month: Column
) -> DataFrame:
    """Split each policy's in-force months, through ``cutoff_month``, into intervals.

    An interval runs from ``first_month`` to ``last_month`` and covers either one reported month or
    consecutive unreported months. ``members`` is the latest enrollment reported as of its start.
    Each row also includes the policy's ``effective_date`` and ``end_date``.
    """
    in_force = contract_terms(policies, "effective_date").filter(
        F.col("months_in_contract") > 0
    )
    in_force = in_force.withColumn(
        "final_month", F.least(month_start("end_date"), cutoff_month)
    )
    in_force = in_force.filter(F.col("effective_month") <= F.col("final_month"))
    monthly = reports.groupBy(F.col("policy_id").alias("reporter"), "report_date").agg(
        *sum_columns("enrollment")
    )
    month = F.col("report_date")
    start = F.col("effective_month")
    end = F.col("final_month")
    join_condition = (F.col("reporter") == F.col("policy_id")) & month.between(
        start, end
    )
    policy_window = Window.partitionBy("policy_id").orderBy("report_date")
    policy_reports = in_force.join(monthly, join_condition, "left").withColumns(
        {
            "is_first": F.row_number().over(policy_window) == 1,
            "next_report": F.lead("report_date").over(policy_window),
        }
    )

    def get_gap_end(report_column: str) -> Column:
        return F.coalesce(F.add_months(report_column, -1), end)

    def build_interval(
        first_month: Column, last_month: Column, is_reported: bool, members: Column
    ) -> Column:
        return F.struct(
            first_month.alias("first_month"),
            last_month.alias("last_month"),
            F.lit(is_reported).alias("is_reported"),
            members.cast("long").alias("members"),
        )

    candidates = F.array(
        build_interval(
            F.when(F.col("is_first"), start),
            get_gap_end("report_date"),
            False,
            F.lit(0),
        ),
        build_interval(month, month, True, F.col("enrollment")),
        build_interval(
            F.add_months(month, 1),
            get_gap_end("next_report"),
            False,
            F.col("enrollment"),
        ),
    )
    intervals = policy_reports.select(
        "policy_id", "effective_date", "end_date", F.inline(candidates)
    )
    return intervals.filter(F.col("first_month") <= F.col("last_month"))


def earned_exposure(
    reports: DataFrame, policies: DataFrame, as_of: date | None
) -> DataFrame:
    """Count in-force policies and members per calendar month, through the month of ``as_of``.

    Missing months and reports with a null tier are forward-filled from the last complete report.
    """
    intervals = _build_coverage_intervals(
        complete_reports(reports), policies, month_start(local_timestamp_literal(as_of))
    )
    interval_totals = intervals.groupBy("first_month", "last_month", "is_reported").agg(
        F.count("*").alias("policies"), *sum_columns("members")
    )
    is_reported = F.col("is_reported")
    months = interval_totals.withColumn(
        "calendar_month", explode_months("first_month", "last_month")
    )
    return months.groupBy("calendar_month").agg(
        total("policies").alias("policies_in_force"),
        total(F.when(is_reported, F.col("policies"))).alias("policies_reporting"),
        total(F.when(is_reported, F.col("members"))).alias("reported_members"),
        total(F.when(~is_reported, F.col("members"))).alias("carried_members"),
    )


def daily_coverage(
    reports: DataFrame, policies: DataFrame, as_of: date | None
) -> DataFrame:
    """Count the ``policies`` and ``members`` covered each day from ``first_day`` to ``last_day``.

    Each coverage interval adds its members on its first day and subtracts them after its last.
    These deltas are aggregated by day, and a running sum converts them to coverage levels. Members
    are counted as in :func:`earned_exposure`. Days without coverage are omitted.
    """
    intervals = _build_coverage_intervals(
        complete_reports(reports), policies, month_start(local_timestamp_literal(as_of))
    )
    start_date = F.greatest("first_month", "effective_date")
    end_exclusive = F.date_add(F.least(F.last_day("last_month"), "end_date"), 1)
    events = intervals.select(
        F.posexplode(F.array(start_date, end_exclusive)).alias("ends", "day"), "members"
    )
    sign = 1 - 2 * F.col("ends")
    daily_deltas = events.groupBy("day").agg(
        F.sum(sign).alias("policies"), F.sum(sign * F.col("members")).alias("members")
    )
    date_window = Window.orderBy("day")
    coverage = daily_deltas.select(
        F.col("day").alias("first_day"),
        F.date_sub(F.lead("day").over(date_window), 1).alias("last_day"),
        *(
            F.sum(name).over(date_window).alias(name)
            for name in ("policies", "members")
        ),
    )
    return coverage.filter(F.col("policies") > 0)


def member_days(coverage: DataFrame) -> DataFrame:
    """Aggregate :func:`daily_coverage` into monthly exposure totals and peak daily members."""
    months = explode_months(month_start("first_day"), month_start("last_day"))
    month = F.col("calendar_month")
    month_end = F.last_day("calendar_month")
    overlap_days = (
        F.datediff(F.least("last_day", month_end), F.greatest("first_day", month)) + 1
    )
    total_member_days = F.sum(overlap_days * F.col("members"))
    by_month = coverage.withColumn("calendar_month", months).groupBy(month)
    return by_month.agg(
        F.sum(overlap_days * F.col("policies")).alias("policy_days"),
        total_member_days.alias("member_days"),
        (total_member_days / F.dayofmonth(month_end)).alias("member_months"),
        F.max("members").alias("peak_members"),
    )


def enrollment_gaps(
    reports: DataFrame, policies: DataFrame, as_of: date | None
) -> DataFrame:
    """Return each policy's intervals of unreported contract months completed before ``as_of``."""
    intervals = _build_coverage_intervals(
        dated_reports(reports), policies, last_completed_month(as_of)
    )
    return intervals.filter(~F.col("is_reported")).select(
        "policy_id",
        "first_month",
        "last_month",
        (calendar_month_diff("first_month", "last_month") + 1).alias("missing_months"),
    )


def tier_mix(reports: DataFrame) -> DataFrame:
    """Return members and share per coverage tier and reported month, ignoring null tier values.

    Tiers are unpivoted after the monthly aggregation to avoid processing each report four times.
    """
    tier_aggregates = [
        F.struct(F.count(tier).alias("reports"), F.sum(tier).alias("members")).alias(
            tier
        )
        for tier in TIERS
    ]
    monthly = dated_reports(reports).groupBy("report_date").agg(*tier_aggregates)
    monthly = monthly.withColumn(
        "all_members", sum(zero_if_null(f"{tier}.members") for tier in TIERS)
    )
    tiers = monthly.unpivot(
        ["report_date", "all_members"], list(TIERS), "tier", "figures"
    )
    return tiers.filter(F.col("figures.reports") > 0).select(
        "report_date",
        "tier",
        "figures.*",
        F.try_divide("figures.members", "all_members").alias("share"),
    )
