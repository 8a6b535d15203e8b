"""Default settings for the standard report and the default valuation time."""

from datetime import datetime

# Conventions of the published report: development months shown, member-months per rate unit,
# member-months added to each report of a contract with an unknown term, and the row label format.
HORIZON_MONTHS = 28
RATE_BASE = 1000
UNKNOWN_TERM_EXTRA = 99
MONTH_LABEL_FORMAT = "MM/dd/yyyy"

# Default valuation time (local). Callers can override it with ``as_of``.
EXTRACT_TIME = datetime(2026, 1, 15)
