"""Multiplicative rating factors by the method of marginal totals (Bailey, 1963)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagbook.functions.measures import zero_if_null
from lagbook.sources.workspace import materialize

_SEGMENT_GROUPS = 256
_MAX_ITERATIONS = 2000


@dataclass(frozen=True)
class BalancedFit:
    """The rating ``cells`` with their factors and ``fitted_count``, plus convergence diagnostics.

    ``largest_gap`` is the largest relative difference between a fitted and an actual total.
    """

    cells: DataFrame
    is_balanced: bool
    largest_gap: float
    passes: int

    def factors(self) -> DataFrame:
        """Return segment, year and season factors as rows of ``kind``, ``level`` and ``factor``."""
        levels = {
            "segment": F.col("segment"),
            "year": F.year("calendar_month"),
            "season": F.month("calendar_month"),
        }
        factor_structs = [
            F.struct(
                F.lit(kind).alias("kind"),
                level.cast("string").alias("level"),
                F.col(f"{kind}_factor").alias("factor"),
            )
            for kind, level in levels.items()
        ]
        return self.cells.select(F.inline(F.array(*factor_structs))).distinct()


def fit_balanced_factors(
    cells: DataFrame, tolerance: float = 1e-10, max_passes: int = 30
) -> BalancedFit:
    """Model ``claim_count`` as ``member_months`` times segment, year and season factors.

    ``cells`` has one row per ``segment`` and ``calendar_month``, with positive member-months.
    Given the time factors, each segment's factor depends only on its own rows, so segments stay in
    Spark regardless of cardinality. Each pass hashes segments into a fixed number of buckets,
    collects their monthly totals and balances them to update the time factors. With few segments
    each has its own bucket, and the second pass only confirms convergence.
    """
    cells = materialize(cells, "rating-cells")
    year = F.year("calendar_month")
    season = F.month("calendar_month")
    fitted = _apply_factors(cells, F.lit(1.0), F.lit(1.0))
    for passes in range(1, max_passes + 1):
        bucket = F.pmod(F.xxhash64("segment", F.lit(passes)), _SEGMENT_GROUPS)
        totals = fitted.groupBy(
            bucket, year, season, "year_factor", "season_factor"
        ).agg(F.sum("claim_count"), F.sum("fitted_count"))
        *levels, year_factors, season_factors, actual, expected = np.reshape(
            totals.collect(), (-1, 7)
        ).T
        max_error, corrections = _scale_to_marginals(
            levels, actual, expected, tolerance / 10
        )
        if max_error <= tolerance or passes == max_passes:
            break
        fitted = _apply_factors(
            cells,
            _lookup_factor(year, levels[1], year_factors * corrections[1]),
            _lookup_factor(season, levels[2], season_factors * corrections[2]),
        )
    return BalancedFit(fitted, max_error <= tolerance, max_error, passes)


def _apply_factors(
    cells: DataFrame, year_factor: Column, season_factor: Column
) -> DataFrame:
    """Apply the time factors, then solve for segment factors that match each segment's total."""
    with_time_factors = cells.withColumns(
        {"year_factor": year_factor, "season_factor": season_factor}
    )
    exposure = F.col("member_months") * F.col("year_factor") * F.col("season_factor")
    window = Window.partitionBy("segment")
    factor = F.try_divide(
        F.sum("claim_count").over(window), F.sum(exposure).over(window)
    )
    with_all_factors = with_time_factors.withColumn(
        "segment_factor", zero_if_null(factor)
    )
    return with_all_factors.withColumn(
        "fitted_count", exposure * F.col("segment_factor")
    )


def _scale_to_marginals(
    levels: list[np.ndarray], actual: np.ndarray, expected: np.ndarray, tolerance: float
) -> tuple[float, np.ndarray]:
    """Scale ``expected`` to the marginal totals of ``actual`` by iterative proportional fitting.

    Returns the initial maximum relative error, and each row's scale factor for each dimension.
    """
    indexes = [np.unique(level, return_inverse=True)[1] for level in levels]

    def marginal_ratios(index: np.ndarray) -> np.ndarray:
        actuals = np.bincount(index, actual)
        fitted = np.bincount(index, expected)
        return np.divide(actuals, fitted, out=np.ones(len(fitted)), where=fitted > 0)[
            index
        ]

    def max_relative_error() -> float:
        return max(
            float(np.abs(marginal_ratios(index) - 1).max(initial=0))
            for index in indexes
        )

    initial_error = max_relative_error()
    corrections = np.ones((len(levels), len(actual)))
    for _ in range(_MAX_ITERATIONS):
        if max_relative_error() <= tolerance:
            break
        for correction, index in zip(corrections, indexes):
            ratios = marginal_ratios(index)
            correction *= ratios
            expected = expected * ratios
    return initial_error, corrections


def _lookup_factor(key: Column, level: np.ndarray, factor: np.ndarray) -> Column:
    factors = dict(zip(map(int, level), map(float, factor)))
    return F.map_from_arrays(F.lit(list(factors)), F.lit(list(factors.values())))[key]
