"""Development triangles by policy, segment and underwriting month, and for other grains and measures."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagbook.defaults import HORIZON_MONTHS
from lagbook.functions.measures import (
    MONEY_TOTAL_TYPE,
    zero_if_null,
    rate,
    rate_if_exposed,
    sum_columns,
)
from lagbook.functions.months import (
    development_period,
    month_start,
    calendar_month_diff,
    count_completed_periods,
)
from lagbook.operators.experience import with_segment
from lagbook.operators.exposure import complete_reports
from lagbook.operators.payments import dated_payments, incurred_claims
from lagbook.operators.triangle import (
    build_dense_triangle,
    drop_immature,
    incremental_counts,
    rows_in_horizon,
    with_periods,
)
from lagbook.sources.schemas import period_columns

# Financial reporting grains, mapped to (months per period, number of periods shown).
GRAINS = {"quarter": (3, 10), "year": (12, 3)}

_RUNNING_TOTAL_COLUMNS = {"claim_count": "cumulative_count"}


def policy_triangles(
    claims: DataFrame, as_of: date | None, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Build a wide cumulative count triangle per policy, forward-filled and masked like the report.

    The row count grows with the book and most rows have only a cell or two, so the columns are
    computed by conditional aggregation instead of exploding each row into all its periods.
    """
    period = F.col("period")
    eligible_claims = claims.filter(
        F.col("policy_id").isNotNull() & (period <= horizon)
    )
    columns = list(enumerate(period_columns(horizon), start=1))
    wide = eligible_claims.groupBy("policy_id", "cohort").agg(
        F.min(F.when(period >= 1, period)).alias("first_period"),
        *(
            F.expr(f"sum(if(period <= {k}, weight, 0)) AS {name}")
            for k, name in columns
        ),
    )
    masked_exprs = (
        f"CASE WHEN {k} > ended THEN NULL WHEN {k} < first_period THEN 0 ELSE {name} END AS {name}"
        for k, name in columns
    )
    return (
        wide.filter(F.col("first_period").isNotNull())
        .withColumn("ended", count_completed_periods("cohort", as_of))
        .selectExpr("policy_id", "cohort", *masked_exprs)
    )


def segment_triangles(
    claims: DataFrame,
    reports: DataFrame,
    policies: DataFrame,
    as_of: date | None,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Build a long frequency triangle per segment, using its incurred-month enrollment as exposure."""
    keys = ["segment", "cohort"]
    policy_cells = claims.groupBy("policy_id", "cohort", "period").agg(
        *sum_columns("weight")
    )
    cells = (
        with_segment(policy_cells, policies)
        .groupBy(*keys, "period")
        .agg(F.sum("weight").alias("claim_count"))
    )
    policy_months = (
        complete_reports(reports)
        .groupBy("policy_id", F.col("report_date").alias("cohort"))
        .agg(*sum_columns("enrollment"))
    )
    enrollment = (
        with_segment(policy_months, policies)
        .groupBy(*keys)
        .agg(*sum_columns("enrollment"))
    )
    dense = build_dense_triangle(
        rows_in_horizon(cells, keys, horizon), keys, _RUNNING_TOTAL_COLUMNS, horizon
    )
    with_exposure = drop_immature(dense, as_of).join(enrollment, keys, "left")
    return with_exposure.select(
        *keys,
        "period",
        zero_if_null("enrollment").alias("member_months"),
        F.col("cumulative_count").alias("claim_count"),
        rate_if_exposed("cumulative_count", "enrollment").alias("frequency"),
    )


def _build_exposure_triangle(
    cells: DataFrame, exposure: DataFrame, as_of: date | None, horizon: int
) -> DataFrame:
    """Return cumulative counts per completed period for every month with lives, even without claims."""
    exposure_months = exposure.filter(F.col("lives") > 0).select(
        F.col("effective_month").alias("cohort"), "lives"
    )
    in_horizon = with_periods(cells).filter(F.col("period") <= horizon)
    zero_filled = exposure_months.join(in_horizon, "cohort", "left").fillna(
        {"period": 1, "claim_count": 0}
    )
    return drop_immature(
        build_dense_triangle(zero_filled, ["cohort"], _RUNNING_TOTAL_COLUMNS, horizon),
        as_of,
    )


def average_frequency_curve(
    cells: DataFrame,
    exposure: DataFrame,
    as_of: date | None,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Compute the frequency at each period across all months with lives that have completed it."""
    by_period = _build_exposure_triangle(cells, exposure, as_of, horizon).groupBy(
        "period"
    )
    return by_period.agg(
        F.count("*").alias("cohorts"),
        F.sum("lives").alias("lives"),
        F.sum("cumulative_count").alias("claim_count"),
    ).withColumn("frequency", rate("claim_count", "lives"))


def underwriting_triangle(
    claims: DataFrame,
    policies: DataFrame,
    exposure: DataFrame,
    as_of: date | None,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Build a frequency triangle by policy effective month, the month its lives are attributed to."""
    policy_totals = claims.groupBy("policy_id", "check_month").agg(
        *sum_columns("weight")
    )
    policy_cohorts = policies.select(
        "policy_id", month_start("effective_date").alias("cohort")
    )
    cells = incremental_counts(policy_totals.join(policy_cohorts, "policy_id"))
    return _build_exposure_triangle(cells, exposure, as_of, horizon).select(
        F.col("cohort").alias("effective_month"),
        "period",
        "lives",
        F.col("cumulative_count").alias("claim_count"),
        rate("cumulative_count", "lives").alias("frequency"),
    )


def regrouped_triangles(cells: DataFrame, as_of: date | None) -> DataFrame:
    """Roll up monthly cells into a long count triangle for each of the ``GRAINS``."""
    grain_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.lit(months).alias("months"),
            F.lit(horizon).alias("horizon"),
            F.trunc("cohort", grain).alias("origin"),
        )
        for grain, (months, horizon) in GRAINS.items()
    ]
    period = (
        F.floor(calendar_month_diff("origin", "check_month") / F.col("months")).cast(
            "int"
        )
        + 1
    )
    keys = ["grain", "origin"]
    horizon = F.col("horizon")
    rolled_up = (
        cells.select("*", F.inline(F.array(*grain_structs)))
        .groupBy(*keys, "months", "horizon", period.alias("period"))
        .agg(*sum_columns("claim_count"))
    )
    dense = build_dense_triangle(
        rows_in_horizon(rolled_up, keys, horizon), keys, _RUNNING_TOTAL_COLUMNS, horizon
    )
    completed = dense.filter(
        F.col("period") * F.col("months") <= count_completed_periods("origin", as_of)
    )
    return completed.select(*keys, "period", "claim_count", "cumulative_count")


def paid_cells(
    payments: DataFrame, submissions: DataFrame, claims: DataFrame
) -> DataFrame:
    """Compute each cell's ``paid_amount`` over all checks and count of first-paid ``new_claims``."""
    monthly_payments = (
        dated_payments(payments)
        .groupBy("submission_id", month_start("check_date").alias("check_month"))
        .agg(*sum_columns("amount"))
    )
    is_first = (
        F.row_number().over(Window.partitionBy("submission_id").orderBy("check_month"))
        == 1
    )
    return (
        monthly_payments.withColumn("is_first", is_first)
        .join(submissions, "submission_id", "left_semi")
        .join(incurred_claims(claims), "submission_id")
        .groupBy(month_start("incurred_date").alias("cohort"), "check_month")
        .agg(
            F.sum("amount").alias("paid_amount"),
            F.count_if("is_first").alias("new_claims"),
        )
    )


def paid_amount_triangle(
    cells: DataFrame, as_of: date | None, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Build a triangle of cumulative amounts and average cost per paid claim from :func:`paid_cells`."""
    running_totals = {"paid_amount": "cumulative_amount", "new_claims": "paid_claims"}
    in_horizon = rows_in_horizon(with_periods(cells), ["cohort"], horizon)
    return drop_immature(
        build_dense_triangle(in_horizon, ["cohort"], running_totals, horizon), as_of
    ).select(
        "cohort",
        "period",
        F.col("paid_amount").cast(MONEY_TOTAL_TYPE),
        F.col("cumulative_amount").cast(MONEY_TOTAL_TYPE),
        "paid_claims",
        F.try_divide(F.col("cumulative_amount").cast("double"), "paid_claims").alias(
            "severity"
        ),
    )


def reported_triangle(
    submissions: DataFrame,
    claims: DataFrame,
    as_of: date | None,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Build a triangle of claims and distinct claimants by the month the claims were received.

    Each claimant is counted only in their first period within a cohort, which turns a running
    distinct count into a running sum.
    """
    received = submissions.filter(F.col("received_at").isNotNull())
    reported = received.join(incurred_claims(claims), "submission_id").select(
        month_start("incurred_date").alias("cohort"),
        "participant_id",
        development_period("incurred_date", "received_at").alias("period"),
    )
    claimant_window = Window.partitionBy("cohort", "participant_id").orderBy("period")
    is_new = (F.row_number().over(claimant_window) == 1) & F.col(
        "participant_id"
    ).isNotNull()
    cells = (
        reported.groupBy("cohort", "participant_id", "period")
        .count()
        .withColumn("is_new", is_new)
        .groupBy("cohort", "period")
        .agg(
            F.sum("count").alias("new_claims"),
            F.count_if("is_new").alias("new_claimants"),
        )
    )
    running_totals = {"new_claims": "reported_count", "new_claimants": "claimants"}
    dense = build_dense_triangle(
        rows_in_horizon(cells, ["cohort"], horizon), ["cohort"], running_totals, horizon
    )
    return drop_immature(dense, as_of).select(
        "cohort", "period", *running_totals.values()
    )
