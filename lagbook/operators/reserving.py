"""Reserving methods: chain ladder, Cape Cod, standard errors, back-testing and tail factors.

All methods start from :func:`build_development_triangle`, which has one row per cohort and period.
The date range bounds its size, and therefore the windows here. Each method reads it only once.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagbook.defaults import HORIZON_MONTHS
from lagbook.functions.measures import total
from lagbook.functions.months import count_completed_periods
from lagbook.operators.triangle import (
    build_dense_triangle,
    rows_in_horizon,
    with_periods,
)


def build_development_triangle(
    cells: DataFrame,
    as_of: date | None,
    horizon: int = HORIZON_MONTHS,
    by: Sequence[str] = (),
    value_col: str = "claim_count",
) -> DataFrame:
    """Build the cumulative triangle of ``value_col`` with volume-weighted development factors.

    paid: the cohort's cumulative total through the period, whether or not the period is complete.
    latest_period: the cohort's last completed period within the horizon.
    next_paid: the next period's ``paid``, if that period is complete.
    volume: the sum of the period's ``paid`` over cohorts that have a ``next_paid``.
    factor: the sum of their ``next_paid`` divided by the volume, or 1 if it is zero or null.
    """
    keys = [*by, "cohort"]
    horizon_cells = rows_in_horizon(
        with_periods(cells).select(*keys, "period", value_col), keys, horizon
    )
    latest_period = F.least(count_completed_periods("cohort", as_of), F.lit(horizon))
    next_paid = F.lead("paid").over(Window.partitionBy(*keys).orderBy("period"))
    triangle = build_dense_triangle(
        horizon_cells, keys, {value_col: "paid"}, horizon
    ).withColumns(
        {
            "latest_period": latest_period,
            "next_paid": F.when(F.col("period") < latest_period, next_paid),
        }
    )
    period_window = Window.partitionBy(*by, "period")
    volume = F.sum(F.when(F.col("next_paid").isNotNull(), F.col("paid"))).over(
        period_window
    )
    factor = F.try_divide(F.sum("next_paid").over(period_window).cast("double"), volume)
    return triangle.withColumns(
        {"volume": volume, "factor": F.coalesce(factor, F.lit(1.0))}
    )


def _paid_at(period: Column) -> Column:
    return F.max(F.when(F.col("period") == period, F.col("paid")))


def _factor_product(period_filter: Column) -> Column:
    return F.coalesce(F.product(F.when(period_filter, F.col("factor"))), F.lit(1.0))


def _project_cumulative(triangle: DataFrame) -> DataFrame:
    """Return each cohort's rows from its latest period on, with cumulative ``projected`` totals."""
    remaining_periods = triangle.filter(
        F.col("latest_period").between(1, F.col("period"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("period")
    cumulative_factor = F.product("factor").over(
        cohort_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    projected = F.first("paid").over(cohort_window) * F.coalesce(
        cumulative_factor, F.lit(1.0)
    )
    return remaining_periods.withColumn("projected", projected)


def development_factors(
    triangle: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Compute each period's age-to-age ``factor``, ``to_ultimate`` factor and ``completion``."""
    observed = triangle.filter(F.col("next_paid").isNotNull()).select(
        "period", "factor"
    )
    all_periods = triangle.sparkSession.range(1, horizon, numPartitions=1).select(
        F.col("id").cast("int").alias("period")
    )
    factors = (
        observed.unionByName(all_periods, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.count("factor").alias("cohorts"),
            F.coalesce(F.max("factor"), F.lit(1.0)).alias("factor"),
        )
    )
    to_ultimate = F.product("factor").over(Window.orderBy(F.desc("period")))
    return factors.withColumns(
        {"to_ultimate": to_ultimate, "completion": 1 / to_ultimate}
    )


def latest_diagonal(triangle: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each cohort's ``paid`` and ``to_ultimate`` factor at its latest period."""
    latest_period = F.col("latest_period")
    return (
        triangle.filter(latest_period >= 1)
        .groupBy(*by, "cohort", "latest_period")
        .agg(
            _paid_at(latest_period).alias("paid"),
            _factor_product(F.col("period") >= latest_period).alias("to_ultimate"),
        )
    )


def chain_ladder(triangle: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate each cohort's ``ultimate`` at the horizon and the portion still ``outstanding``."""
    ultimate = F.col("paid") * F.col("to_ultimate")
    return latest_diagonal(triangle, by).select(
        *by,
        "cohort",
        "latest_period",
        "paid",
        ultimate.alias("ultimate"),
        (ultimate - F.col("paid")).alias("outstanding"),
    )


def cape_cod(triangle: DataFrame, members: DataFrame) -> DataFrame:
    """Estimate Cape Cod ultimates as paid plus portfolio frequency times undeveloped exposure.

    ``members`` has ``member_months`` per ``calendar_month``. An immature cohort's few paid claims
    are not scaled up, which makes its estimate more stable than under the chain ladder.
    """
    exposed_months = members.filter(F.col("member_months") > 0)
    cohorts = latest_diagonal(triangle).join(
        exposed_months, F.col("cohort") == F.col("calendar_month")
    )
    completion = 1 / F.col("to_ultimate")
    exposure = F.col("member_months")
    global_window = Window.partitionBy()
    frequency = F.sum("paid").over(global_window) / F.sum(completion * exposure).over(
        global_window
    )
    return cohorts.select(
        "cohort",
        "member_months",
        completion.alias("completion"),
        (F.col("paid") + (1 - completion) * exposure * frequency).alias("ultimate"),
    )


def standard_errors(triangle: DataFrame) -> DataFrame:
    """Compute chain-ladder ultimates with the distribution-free standard error of Mack (1993)."""
    paid, factor = F.col("paid"), F.col("factor")
    period_window = Window.partitionBy("period")
    weighted_sq_residual = F.when(
        paid > 0, paid * (F.try_divide("next_paid", paid) - factor) ** 2
    )
    variance = F.try_divide(
        F.sum(weighted_sq_residual).over(period_window),
        F.count(weighted_sq_residual).over(period_window) - 1,
    )
    projections = _project_cumulative(triangle.withColumn("variance", variance)).filter(
        F.col("projected") > 0
    )
    inverse_volume_sum = F.try_divide(F.lit(1), "projected") + F.try_divide(
        F.lit(1), "volume"
    )
    relative_variance = total(F.col("variance") / factor**2 * inverse_volume_sum)
    ultimate = F.max_by("projected", "period")
    return projections.groupBy("cohort").agg(
        ultimate.alias("ultimate"),
        (ultimate * F.sqrt(relative_variance)).alias("standard_error"),
    )


def actual_versus_expected(
    triangle: DataFrame, months: int = 12, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Back-test a triangle valued ``months`` ago, comparing expected and actual payments since."""
    start = F.col("from_period")
    end = F.col("to_period")
    period = F.col("period")
    developing = triangle.filter(
        F.col("latest_period").between(1, horizon - 1)
    ).withColumns(
        {
            "from_period": F.col("latest_period"),
            "to_period": F.least(F.col("latest_period") + months, F.lit(horizon)),
        }
    )
    cumulative_factor = _factor_product((period >= start) & (period < end))
    return developing.groupBy("cohort", "from_period", "to_period").agg(
        (_paid_at(start) * (cumulative_factor - 1)).alias("expected"),
        (_paid_at(end) - _paid_at(start)).alias("actual"),
    )


def run_off(triangle: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Project outstanding claims by expected payment month using the chain ladder."""
    projections = _project_cumulative(triangle).filter(F.col("period") < horizon)
    return projections.groupBy(
        F.add_months("cohort", "period").alias("check_month")
    ).agg(
        F.count("*").alias("cohorts"),
        F.sum(F.col("projected") * (F.col("factor") - 1)).alias("expected_count"),
    )


def calendar_effects(triangle: DataFrame) -> DataFrame:
    """Compare actual and expected development across all cohorts for each past calendar month.

    The chain ladder assumes there are no calendar effects. A ratio far from 1 indicates a month in
    which processing stalled or a backlog was cleared.
    """
    observed = triangle.filter(F.col("next_paid").isNotNull())
    monthly = observed.groupBy(
        F.add_months("cohort", "period").alias("check_month")
    ).agg(
        F.sum(F.col("next_paid") - F.col("paid")).alias("actual"),
        F.sum(F.col("paid") * (F.col("factor") - 1)).alias("expected"),
    )
    return monthly.withColumn("ratio", F.try_divide("actual", "expected"))


def tail_factors(
    triangle: DataFrame, horizon: int = HORIZON_MONTHS, last_period: int = 59
) -> DataFrame:
    """Extrapolate the factors from ``horizon`` to ``last_period`` with an inverse power curve.

    Fits a linear regression of ``ln(factor - 1)`` on ``ln(period)``, as in Sherman (1984).
    Returns no rows if fewer than two factors exceed 1, since the curve cannot be fitted.
    """
    points = triangle.filter(F.col("factor") > 1).select("period", "factor").distinct()
    log_excess = F.log(F.col("factor") - 1)
    log_period = F.log("period")
    coefficients = points.agg(
        F.regr_intercept(log_excess, log_period).alias("intercept"),
        F.regr_slope(log_excess, log_period).alias("slope"),
    ).filter(F.col("slope").isNotNull())
    tail = coefficients.withColumn(
        "period", F.explode(F.sequence(F.lit(horizon), F.lit(last_period)))
    )
    fitted_factor = 1 + F.exp("intercept") * F.pow("period", "slope")
    return tail.select(
        "period",
        fitted_factor.alias("fitted_factor"),
        F.product(fitted_factor).over(Window.orderBy("period")).alias("tail_factor"),
    )
