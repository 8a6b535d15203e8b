"""Calendar-month arithmetic. Results are independent of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the first day of its month, as a date."""
    return F.trunc(timestamp, "month")


def month_index(timestamp: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def calendar_month_diff(start: Column | str, end: Column | str) -> Column:
    """Count month boundaries between ``start`` and ``end``: 31 January to 1 February is 1."""
    return month_index(end) - month_index(start)


def development_period(origin: Column | str, timestamp: Column | str) -> Column:
    """Return the development month of ``timestamp``, where the ``origin`` month is period 1."""
    return calendar_month_diff(origin, timestamp) + 1


def is_calendar_month(year: Column, month: Column) -> Column:
    """Check that ``year`` and ``month`` are valid, rejecting placeholders like month 0 or 13."""
    return year.between(1, 9999) & month.between(1, 12)


def calendar_month(year: Column, month: Column) -> Column:
    """Return the first day of the given month, or null if the year or month is invalid."""
    return F.when(is_calendar_month(year, month), F.make_date(year, month, F.lit(1)))


def contract_end(effective_date: Column | str, months: Column | str) -> Column:
    """Return the last day of coverage. A 12-month term from mid-January ends the next January."""
    return F.date_sub(F.add_months(effective_date, months), 1)


def local_timestamp_literal(timestamp: date | None) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal; ``None`` means query time."""
    if timestamp is None:
        return F.localtimestamp()
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def last_completed_month(as_of: date | None) -> Column:
    """Return the latest month for which the next month began strictly before ``as_of``."""
    cutoff = local_timestamp_literal(as_of) - F.expr("INTERVAL 1 MICROSECOND")
    return F.add_months(month_start(cutoff), -1)


def count_completed_periods(origin: Column | str, as_of: date | None) -> Column:
    """Count the development months of ``origin`` completed before ``as_of`` (<= 0 if none)."""
    return development_period(origin, last_completed_month(as_of))


def explode_months(start: Column | str, end: Column | str) -> Column:
    """Generate one row per month from ``start`` to ``end`` inclusive. Both must be month starts."""
    steps = F.sequence(F.lit(0), calendar_month_diff(start, end))
    return F.explode(F.transform(steps, lambda step: F.add_months(start, step)))


def next_valuation_index(timestamp: Column, valuations: Sequence[date]) -> Column:
    """Return the index of the first valuation strictly after ``timestamp``.

    ``valuations`` must be sorted ascending, and each is taken at midnight at the start of its day.
    Returns ``len(valuations)`` if there is no such valuation.
    """
    index = F.when(F.lit(False), 0)
    for position, valuation in enumerate(valuations):
        index = index.when(timestamp < local_timestamp_literal(valuation), position)
    return index.otherwise(len(valuations))


def valuation_at(index: Column | str, valuations: Sequence[date]) -> Column:
    """Return the valuation date at ``index``, or null if the index is out of range."""
    dates = F.lit([day.isoformat() for day in valuations]).cast("array<date>")
    return F.get(dates, index)


def month_starts(start: date, end: date, step: int = 1) -> list[date]:
    """List the first day of every ``step``-th month from ``start``'s month through ``end``'s."""
    indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month, step)
    return [date(index // 12, index % 12 + 1, 1) for index in indices]
