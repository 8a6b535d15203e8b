"""The claim-frequency report: cumulative first-paid claims per 1,000 projected member-months."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagbook.defaults import HORIZON_MONTHS, RATE_BASE, UNKNOWN_TERM_EXTRA
from lagbook.functions.labels import parse_month_label, format_month_label
from lagbook.operators import triangle
from lagbook.operators.exposure import cohort_exposure, project_policies
from lagbook.operators.payments import first_paid_claims
from lagbook.operators.scope import count_listings, filter_scope, scoped_counts

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportOptions:
    """Valuation and display options for a report.

    as_of: the valuation time, defaulting to now. Masks immature periods but does not filter input.
    horizon: the number of development months.
    per: the rate base, in member-months.
    unknown_term_extra: member-months added to each report of a contract of unknown length.
    strict_exposure: return nulls for months without usable lives, rather than show counts or fail.
    allow_zero_lives: return nulls for months with zero lives rather than fail; others unchanged.
    carry_first_cohort: reproduce the running-total carryover bug in previously published figures.
    dedupe_scope: count each policy once, even if it is duplicated in the scope.
    """

    as_of: date | None = None
    horizon: int = HORIZON_MONTHS
    per: int = RATE_BASE
    unknown_term_extra: int = UNKNOWN_TERM_EXTRA
    strict_exposure: bool = False
    allow_zero_lives: bool = False
    carry_first_cohort: bool = False
    dedupe_scope: bool = False

    def __post_init__(self) -> None:
        if self.horizon < 1:
            raise ValueError(
                f"the horizon must be at least one month, not {self.horizon}"
            )


def compute_cell_rates(
    cells: DataFrame,
    exposure: DataFrame,
    options: ReportOptions,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative counts from incremental cells and divide by each cohort's lives."""
    cumulative = triangle.cumulative_counts(cells, by, options.carry_first_cohort)
    return triangle.frequency_rates(
        cumulative,
        exposure,
        options.per,
        options.strict_exposure,
        options.allow_zero_lives,
    )


def format_report(
    aligned_rates: DataFrame, options: ReportOptions, by: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill, mask and pivot period-aligned rates into labelled rows, in date order."""
    keys = [*by, "cohort", "lives"]
    dense = triangle.fill_forward(aligned_rates, "frequency", keys, options.horizon)
    # Null out the zeros added by the fill in rows that must stay empty due to unusable exposure.
    is_shown = F.coalesce(F.col("lives") != 0, F.lit(not options.strict_exposure))
    dense = dense.withColumn("frequency", F.when(is_shown, F.col("frequency")))
    masked = triangle.mask_immature(dense, "frequency", options.as_of)
    wide = triangle.to_wide(masked, "frequency", keys, options.horizon).orderBy(
        *by, "cohort"
    )
    labelled = wide.withColumn("cohort", format_month_label("cohort"))
    return labelled.withColumnRenamed("cohort", "claim_incurred_date")


def report_from_cells(
    cells: DataFrame,
    exposure: DataFrame,
    options: ReportOptions,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the final report from two monthly aggregates: incremental cells and exposure."""
    aligned_rates = triangle.align_periods(
        compute_cell_rates(cells, exposure, options, by), options.horizon
    )
    return format_report(aligned_rates, options, by)


def select_cell_counts(
    counts: DataFrame, options: ReportOptions, by: Sequence[str] = ()
) -> DataFrame:
    """Select the deduplicated or per-listing incremental counts from :func:`scoped_counts`."""
    count = F.col("claim_count" if options.dedupe_scope else "listed_count")
    return counts.select(*by, "cohort", "check_month", count.alias("claim_count"))


def side_by_side(
    reports: Mapping[str, DataFrame], as_of: date | None, by: Sequence[str] = ()
) -> DataFrame:
    """Align wide reports by ``cohort`` and ``period``, for periods completed before ``as_of``.

    Each report adds ``<name>`` and ``lives_<name>`` columns, which are null where it has no row.
    """

    def unpivot_report(name: str) -> DataFrame:
        keys = [*by, "claim_incurred_date", "lives"]
        period_cols = [
            column for column in reports[name].columns if re.fullmatch(r"p\d+", column)
        ]
        cells = reports[name].select(
            *keys, F.posexplode(F.array(*period_cols)).alias("place", "value")
        )
        return cells.withColumn("report", F.lit(name))

    def get_report_value(name: str, column: str) -> Column:
        return F.max(F.when(F.col("report") == name, F.col(column)))

    cohort = parse_month_label("claim_incurred_date")
    period = F.col("place") + 1
    cells = reduce(DataFrame.union, map(unpivot_report, reports))
    comparison = cells.groupBy(*by, cohort.alias("cohort"), period.alias("period")).agg(
        *(get_report_value(name, "lives").alias(f"lives_{name}") for name in reports),
        *(get_report_value(name, "value").alias(name) for name in reports),
    )
    return triangle.drop_immature(comparison, as_of)


def frequency_triangle(
    reports: DataFrame,
    policies: DataFrame,
    payments: DataFrame,
    submissions: DataFrame,
    claims: DataFrame,
    *,
    scope: DataFrame | None = None,
    predicate: Column | str | None = None,
    parameters: Mapping[str, Any] | None = None,
    **options: Any,
) -> DataFrame:
    """Build the report as one lazy plan: ``claim_incurred_date``, ``lives`` and period columns.

    With a ``scope``, only claims on its policies that match ``predicate`` are counted. A predicate
    without a scope applies to ``policies``. ``options`` are the fields of :class:`ReportOptions`.
    """
    settings = ReportOptions(**options)
    paid_claims = first_paid_claims(payments, submissions, claims)
    if scope is None and predicate is None:
        cells = triangle.incremental_counts(paid_claims)
    else:
        filtered_scope = filter_scope(
            policies if scope is None else scope, predicate, parameters
        )
        cells = select_cell_counts(
            scoped_counts(paid_claims, count_listings(filtered_scope)), settings
        )
    exposure = cohort_exposure(
        project_policies(reports, policies, settings.unknown_term_extra)
    )
    report = report_from_cells(cells, exposure, settings)
    log.info("the frequency report has %d columns", column_count(report))
    return report


def column_count(report: DataFrame) -> int:
    """Return the number of columns, even for an empty report, so clients can size a grid."""
    return len(report.columns)
