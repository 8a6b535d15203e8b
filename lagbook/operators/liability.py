"""Unpaid claim liability: the amount still owed on incurred claims, and its roll-forward.

Unlike the count report, amounts are not truncated at a horizon. A valuation is taken at the start
of a month and includes every earlier check, refunds too, regardless of development period.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagbook.functions.measures import MONEY_TOTAL_TYPE, money_total, total
from lagbook.functions.months import (
    next_valuation_index,
    calendar_month_diff,
    valuation_at,
)
from lagbook.operators.triangle import build_dense_triangle, with_periods
from lagbook.sources.workspace import materialize

LAST_PERIOD = 120

# A cohort with nothing paid by this period holds misdated claims and is excluded from the factors.
_TYPICAL_BY_PERIOD = 12


def estimate_liability(
    cells: DataFrame, valuations: Sequence[date], last_period: int = LAST_PERIOD
) -> DataFrame:
    """Develop ``paid_amount`` cells to ultimate at each of the ascending ``valuations``.

    Returns one row per ``valuation_date`` and earlier cohort with a check by that date. Paid
    amounts are developed with volume-weighted factors for the periods observed in older cohorts,
    then extrapolated to ``last_period`` with an inverse power curve fitted to those factors.
    """
    first_index = next_valuation_index(F.greatest("cohort", "check_month"), valuations)
    paid_cells = (
        with_periods(cells)
        .filter(first_index < len(valuations))
        .withColumn(
            "index", F.explode(F.sequence(first_index, F.lit(len(valuations) - 1)))
        )
        .withColumn("valuation_date", valuation_at("index", valuations))
        .withColumn("latest_period", calendar_month_diff("cohort", "valuation_date"))
    )
    keys = ["valuation_date", "cohort", "latest_period"]
    paid_cells = materialize(
        paid_cells.select(*keys, "period", "paid_amount"), "paid-cells"
    )
    triangle = build_dense_triangle(
        paid_cells, keys, {"paid_amount": "paid"}, F.col("latest_period")
    )

    paid_totals = paid_cells.groupBy(*keys).agg(
        money_total("paid_amount").alias("paid_amount")
    )
    ultimate_factors = _factors_to_ultimate(_observed_factors(triangle), last_period)
    ultimate = F.col("paid_amount") * F.coalesce("growth", F.lit(1.0))
    return paid_totals.join(
        ultimate_factors, ["valuation_date", "latest_period"], "left"
    ).select(
        *keys,
        "paid_amount",
        ultimate.alias("ultimate_amount"),
        (ultimate - F.col("paid_amount")).alias("unpaid_amount"),
    )


def with_member_cost(estimates: DataFrame, members: DataFrame) -> DataFrame:
    """Divide each ultimate amount by the ``member_months`` of its ``calendar_month``."""
    exposed_months = members.filter(F.col("member_months") > 0)
    cost = (F.col("ultimate_amount") / F.col("member_months")).alias(
        "cost_per_member_month"
    )
    join_condition = F.col("cohort") == F.col("calendar_month")
    return estimates.join(exposed_months, join_condition, "left").select(
        *estimates.columns, cost
    )


def roll_forward(cells: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Compute the liability roll-forward by calendar year and incurred year.

    Opening liability plus the incurred amount less payments gives the closing liability. For
    prior incurred years, the incurred amount is a reserve deficiency or, if negative, a release.
    """
    year_starts = [date(year, 1, 1) for year in range(first_year, last_year + 2)]
    balances = estimate_liability(cells, year_starts).withColumn(
        "closes", F.explode(F.lit([False, True]))
    )
    is_closing, unpaid, paid = map(F.col, ("closes", "unpaid_amount", "paid_amount"))
    year = F.year("valuation_date") - is_closing.cast("int")
    opening = total(F.when(~is_closing, unpaid))
    closing = F.sum(F.when(is_closing, unpaid))
    paid_in_year = F.sum(F.when(is_closing, paid).otherwise(-paid)).cast(
        MONEY_TOTAL_TYPE
    )
    return (
        balances.filter(year.between(first_year, last_year))
        .groupBy(year.alias("calendar_year"), F.year("cohort").alias("incurred_year"))
        .agg(
            opening.alias("opening_liability"),
            (paid_in_year + closing - opening).alias("incurred_amount"),
            paid_in_year.alias("paid_in_year"),
            closing.alias("closing_liability"),
        )
        .filter(F.col("closing_liability").isNotNull())
    )


def _observed_factors(triangle: DataFrame) -> DataFrame:
    """Compute volume-weighted age-to-age factors from the cohorts observed in both periods."""
    cohort_window = Window.partitionBy("valuation_date", "cohort")
    has_early_payment = (F.col("period") <= _TYPICAL_BY_PERIOD) & (F.col("paid") > 0)
    period_pairs = triangle.withColumns(
        {
            "next_paid": F.lead("paid").over(cohort_window.orderBy("period")),
            "is_typical": F.max(has_early_payment).over(cohort_window),
        }
    ).filter(F.col("is_typical") & F.col("next_paid").isNotNull())
    volume = F.sum("paid").cast("double")
    factor = F.when(volume > 0, F.sum("next_paid").cast("double") / volume).otherwise(
        1.0
    )
    return period_pairs.groupBy("valuation_date", "period").agg(factor.alias("factor"))


def _factors_to_ultimate(factors: DataFrame, last_period: int) -> DataFrame:
    """Compute age-to-ultimate factors. Fitting a tail requires at least two factors above 1."""
    log_excess = F.log(F.col("factor") - 1)
    log_period = F.log("period")
    curves = factors.groupBy("valuation_date").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "factor"))).alias(
            "observed"
        ),
        F.regr_intercept(log_excess, log_period).alias("intercept"),
        F.regr_slope(log_excess, log_period).alias("slope"),
        F.greatest(F.max("period"), F.lit(last_period - 1)).alias("last_step"),
    )
    periods = curves.withColumn("period", F.explode(F.sequence(F.lit(1), "last_step")))
    # Skip the tail if growth decays no faster than 1 / period, since the product would diverge.
    tail = F.when(
        F.col("slope") < -1, 1 + F.exp("intercept") * F.pow("period", "slope")
    )
    factor = F.coalesce(F.try_element_at("observed", F.col("period")), tail, F.lit(1.0))
    to_ultimate_window = Window.partitionBy("valuation_date").orderBy(F.desc("period"))
    return periods.select(
        "valuation_date",
        F.col("period").alias("latest_period"),
        F.product(factor).over(to_ultimate_window).alias("growth"),
    )
