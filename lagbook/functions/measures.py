"""Rates and totals that behave the same whether or not the session runs in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lagbook.defaults import RATE_BASE

RATE_TYPE = DecimalType(18, 2)
MONEY_TOTAL_TYPE = DecimalType(22, 2)


def rate(count: str, exposure: str, base: int = RATE_BASE) -> Column:
    """Return ``count`` per ``base`` units of ``exposure``, or null if the exposure is zero.

    Uses decimal division to avoid floating-point error when rounding ties: 3.125 becomes 3.13.
    """
    return F.try_divide(
        F.col(count).cast("decimal(18,0)") * base, F.col(exposure)
    ).cast(RATE_TYPE)


def rate_if_exposed(count: str, exposure: str) -> Column:
    """Return the :func:`rate` if the exposure is positive, otherwise null."""
    return F.when(F.col(exposure) > 0, rate(count, exposure))


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in ``value`` with zero."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning zero for empty or all-null input."""
    return zero_if_null(F.sum(value))


def money_total(amount: Column | str) -> Column:
    """Return the :func:`total` as a fixed decimal type, so re-aggregation does not widen it."""
    return total(amount).cast(MONEY_TOTAL_TYPE)


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]
