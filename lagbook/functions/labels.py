"""String helpers for free-text categories and report row labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lagbook.defaults import MONTH_LABEL_FORMAT

UNKNOWN = "unknown"
ALL = "ALL"


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, converting blank strings to null."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def normalize_category(text: Column | str) -> Column:
    """Apply :func:`normalize_text` and replace nulls with ``UNKNOWN``.

    The result is lowercase, so it cannot collide with the ``ALL`` label used for totals.
    """
    return F.coalesce(normalize_text(text), F.lit(UNKNOWN))


def format_month_label(month: Column | str) -> Column:
    """Format a month as a report row label. Labels do not sort chronologically."""
    return F.date_format(month, MONTH_LABEL_FORMAT)


def parse_month_label(label: Column | str) -> Column:
    """Parse a label produced by :func:`format_month_label` into a date."""
    return F.to_date(label, MONTH_LABEL_FORMAT)
