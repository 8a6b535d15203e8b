"""Transformations that build a development triangle from first-paid claims.

A *cohort* is an incurred month, a *cell* is a cohort and a check month, and a cell's *period* is
its development month, starting at 1 in the incurred month. Triangles stay in long format, one row
per cell, until :func:`to_wide`. Passing ``by`` builds one triangle per value of those columns.

After :func:`incremental_counts`, a triangle's size depends on the date range rather than the
number of claims, which bounds every window partition in this module.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagbook.defaults import HORIZON_MONTHS, RATE_BASE
from lagbook.functions.measures import RATE_TYPE, zero_if_null, rate, total
from lagbook.functions.months import development_period, count_completed_periods
from lagbook.sources.schemas import period_columns

ZERO_LIVES_MESSAGE = "zero lives in an incurred month that has paid claims"


def incremental_counts(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a sparse triangle by summing claim weights into a ``claim_count`` per cell."""
    return claims.groupBy(*by, "cohort", "check_month").agg(
        F.sum("weight").alias("claim_count")
    )


def with_periods(cells: DataFrame) -> DataFrame:
    """Add each cell's development ``period``, which is below 1 for a check dated before the cohort."""
    return cells.withColumn("period", development_period("cohort", "check_month"))


def number_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``cell_number``, ordered by cohort and check month, and a ``starts_cohort`` flag."""
    window = Window.partitionBy(*by).orderBy("cohort", "check_month")
    return cells.withColumns(
        {
            "cell_number": F.row_number().over(window).cast("long"),
            "starts_cohort": ~F.lag("cohort").over(window).eqNullSafe(F.col("cohort")),
        }
    )


def cumulative_counts(
    cells: DataFrame, by: Sequence[str] = (), carry_first_cohort: bool = False
) -> DataFrame:
    """Add ``cumulative_count``, the running total by check month within each cohort.

    ``carry_first_cohort`` reproduces a bug in previously published figures: if the earliest
    cohort has a single cell, its count carries over into every cell of the second cohort.
    """
    increment = F.col("claim_count")
    df = cells
    if carry_first_cohort:
        df = number_cells(cells, by)
        has_carryover = (F.col("cell_number") == 2) & F.col("starts_cohort")
        previous_count = F.lag("claim_count").over(
            Window.partitionBy(*by).orderBy("cell_number")
        )
        increment = increment + zero_if_null(F.when(has_carryover, previous_count))
    cohort_window = Window.partitionBy(*by, "cohort").orderBy("check_month")
    return df.withColumn("step", increment).select(
        *cells.columns, F.sum("step").over(cohort_window).alias("cumulative_count")
    )


def frequency_rates(
    cells: DataFrame,
    exposure: DataFrame,
    rate_base: int = RATE_BASE,
    strict_exposure: bool = False,
    allow_zero_lives: bool = False,
) -> DataFrame:
    """Add ``lives`` and ``frequency`` to cumulative cells.

    ``exposure`` is any table with one ``lives`` per ``effective_month``. A cohort missing from it
    uses its raw count as the frequency. A cohort with zero lives fails the job, or gets a null
    frequency if ``allow_zero_lives`` is set. ``strict_exposure`` yields null in both cases.
    """
    lives = exposure.select(
        F.col("effective_month").alias("cohort"),
        "lives",
        F.lit(True).alias("is_listed"),
    )
    frequency = rate("cumulative_count", "lives", rate_base)
    if not strict_exposure:
        raw_count = F.col("cumulative_count").cast(RATE_TYPE)
        frequency = F.when(F.col("is_listed"), frequency).otherwise(raw_count)
    rates = cells.join(lives, "cohort", "left").withColumn("frequency", frequency)
    if not (strict_exposure or allow_zero_lives):
        # Embed the assertion in check_month and in a filter, so that the optimizer cannot skip it
        # through pushdown of the period predicate or through column pruning.
        error = F.raise_error(
            F.concat(F.lit(f"{ZERO_LIVES_MESSAGE}: "), F.col("cohort").cast("string"))
        )
        validated_month = F.when(F.col("lives") == 0, error).otherwise(
            F.col("check_month")
        )
        rates = rates.withColumn("check_month", validated_month).dropna(
            subset="check_month"
        )
    return rates.drop("is_listed")


def development_calendar(
    cohorts: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return the ``calendar_month`` for every period of each distinct ``cohort``."""
    period = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    periods = cohorts.select("cohort").distinct().withColumn("period", period)
    return periods.withColumn(
        "calendar_month", F.add_months("cohort", F.col("period") - 1)
    )


def align_periods(cells: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Add each cell's period and filter to periods 1 to ``horizon``.

    Compute running totals first: checks dated before the cohort count, but are filtered out here.
    """
    return with_periods(cells).filter(F.col("period").between(1, horizon))


def _explode_periods(
    cells: DataFrame, keys: Sequence[str], horizon: Column | int
) -> DataFrame:
    """Repeat each cell until the next, so that every triangle row has periods 1 to ``horizon``.

    ``age`` is the offset in periods from the source cell: 0 on the cell itself, and negative
    before the row's first cell. Unlike a join to a calendar table, this scans the cells once.
    """
    period_window = Window.partitionBy(*keys).orderBy("period")
    is_first = F.row_number().over(period_window) == 1
    spans = cells.withColumns(
        {
            "observed": F.col("period"),
            "span_start": F.when(is_first, 1).otherwise(F.greatest("period", F.lit(1))),
            "span_end": F.coalesce(
                F.lead("period").over(period_window) - 1, F.lit(horizon)
            ),
        }
    ).filter(F.col("span_start") <= F.col("span_end"))
    exploded = spans.withColumn(
        "period", F.explode(F.sequence("span_start", "span_end"))
    )
    return exploded.select(
        *cells.columns, (F.col("period") - F.col("observed")).alias("age")
    )


def fill_forward(
    aligned: DataFrame,
    value_col: str,
    keys: Sequence[str] = ("cohort",),
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Forward-fill ``value_col`` across all periods, using 0 before the first non-null value.

    ``keys`` identify a row of the triangle.
    """
    period_window = Window.partitionBy(*keys).orderBy("period")
    latest = F.last(value_col, ignorenulls=True).over(period_window)
    dense = _explode_periods(
        aligned.select(*keys, "period", latest.alias(value_col)), keys, horizon
    )
    filled = zero_if_null(F.when(F.col("age") >= 0, F.col(value_col)))
    return dense.select(*keys, "period", filled.alias(value_col))


def mask_immature(dense: DataFrame, value_col: str, as_of: date | None) -> DataFrame:
    """Set ``value_col`` to null in the periods that had not ended before ``as_of``."""
    is_complete = F.col("period") <= count_completed_periods("cohort", as_of)
    return dense.withColumn(value_col, F.when(is_complete, F.col(value_col)))


def drop_immature(
    dense: DataFrame, as_of: date | None, origin_col: str = "cohort"
) -> DataFrame:
    """Keep the periods that ended before ``as_of``."""
    return dense.filter(F.col("period") <= count_completed_periods(origin_col, as_of))


def to_wide(
    cells: DataFrame,
    value_col: str,
    keys: Sequence[str] = ("cohort",),
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Pivot periods into the columns ``p1`` to ``p<horizon>``, including periods with no data."""
    wide = (
        cells.groupBy(*keys)
        .pivot("period", list(range(1, horizon + 1)))
        .agg(F.max(value_col))
    )
    return wide.toDF(*keys, *period_columns(horizon))


def to_long(
    wide: DataFrame, value_col: str, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Unpivot the output of :func:`to_wide` into one row per non-null period value."""
    periods = period_columns(horizon)
    keys = [name for name in wide.columns if name not in periods]
    cells = wide.unpivot(keys, periods, "period", value_col).filter(
        F.col(value_col).isNotNull()
    )
    return cells.withColumn("period", F.substr("period", F.lit(2)).cast("int"))


def rows_in_horizon(
    cells: DataFrame, keys: Sequence[str], horizon: Column | int
) -> DataFrame:
    """Keep cells up to ``horizon``, dropping triangle rows with none in periods 1 to ``horizon``."""
    max_period = F.max("period").over(Window.partitionBy(*keys))
    in_horizon = cells.filter(F.col("period") <= horizon).withColumn(
        "reach", max_period
    )
    return in_horizon.filter(F.col("reach") >= 1).drop("reach")


def build_dense_triangle(
    cells: DataFrame,
    keys: Sequence[str],
    running_totals: Mapping[str, str],
    horizon: Column | int = HORIZON_MONTHS,
) -> DataFrame:
    """Build a dense triangle of increments and running totals from one row per key and period.

    ``running_totals`` maps each increment column to the name of its running total. Increments
    before period 1 are included in the totals from period 1 on, whereas :func:`fill_forward`
    shows them only from the first period that has a cell.
    """
    period_window = Window.partitionBy(*keys).orderBy("period")
    cumulative = cells.filter(F.col("period") <= horizon).withColumns(
        {
            total_col: F.sum(value_col).over(period_window)
            for value_col, total_col in running_totals.items()
        }
    )
    age = F.col("age")
    filled_columns = {}
    for value_col, total_col in running_totals.items():
        filled_columns[value_col] = zero_if_null(F.when(age == 0, F.col(value_col)))
        filled_columns[total_col] = zero_if_null(F.when(age >= 0, F.col(total_col)))
    return (
        _explode_periods(cumulative, keys, horizon)
        .withColumns(filled_columns)
        .drop("age")
    )


def triangle_extent(cells: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Summarize a sparse triangle's size and its claims before period 1 and after ``horizon``."""
    period = F.col("period")
    count = F.col("claim_count")
    return with_periods(cells).agg(
        F.count_distinct("cohort").alias("cohorts"),
        F.count("*").alias("cells"),
        F.min("cohort").alias("first_cohort"),
        F.max("cohort").alias("last_cohort"),
        F.min(period).alias("lowest_period"),
        F.max(period).alias("highest_period"),
        total(F.when(period < 1, count)).alias("early_count"),
        total(F.when(period > horizon, count)).alias("late_count"),
    )
