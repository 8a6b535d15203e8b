"""DuckDB SQL equivalents of the intermediate triangle jobs."""

from lagbook.plans.common_sql import (
    EXPOSURE_CTE,
    FIRST_PAYMENTS_CTE,
    PERIODS_CTE,
    filled_counts_sql,
    period_ended_sql,
    per_thousand_sql,
    pivot_columns_sql,
)
from lagbook.plans.report_sql import RATE_OR_COUNT_EXPR

_CELLS_CTE = f"""{FIRST_PAYMENTS_CTE},
increments AS (
    SELECT cohort, period, check_month, count(*) AS claim_count FROM firsts GROUP BY ALL
),
cells AS (
    SELECT *, (SELECT sum(claim_count) FROM increments e
               WHERE e.cohort = c.cohort AND e.period <= c.period)::BIGINT AS cumulative_count
    FROM increments c
)"""

INCREMENTAL_COUNTS_SQL = (
    f"WITH {_CELLS_CTE} SELECT cohort, check_month, claim_count FROM increments"
)

CUMULATIVE_COUNTS_SQL = f"""
WITH {_CELLS_CTE}
SELECT cohort, check_month, claim_count, cumulative_count,
       row_number() OVER (ORDER BY cohort, check_month) AS cell_number,
       check_month = min(check_month) OVER (PARTITION BY cohort) AS starts_cohort
FROM cells"""

FREQUENCY_RATES_SQL = f"""
WITH {_CELLS_CTE}, {EXPOSURE_CTE}
SELECT cohort, check_month, cumulative_count, lives,
       CASE WHEN effective_month IS NULL THEN cumulative_count::DECIMAL(18, 2)
            ELSE {per_thousand_sql("cumulative_count", "lives")} END AS frequency
FROM cells LEFT JOIN exposure ON effective_month = cohort"""

TRIANGLE_EXTENT_SQL = f"""
WITH {FIRST_PAYMENTS_CTE}
SELECT count(DISTINCT cohort) AS cohorts, count(DISTINCT (cohort, period)) AS cells,
       min(cohort) AS first_cohort, max(cohort) AS last_cohort,
       min(period) AS lowest_period, max(period) AS highest_period,
       count(*) FILTER (period < 1) AS early_count, count(*) FILTER (period > 28) AS late_count
FROM firsts"""

DEVELOPMENT_CALENDAR_SQL = f"""
WITH {FIRST_PAYMENTS_CTE}, {PERIODS_CTE}
SELECT cohort, k AS period, (cohort + to_months(k - 1))::DATE AS calendar_month
FROM (SELECT DISTINCT cohort FROM firsts), periods"""

PERIOD_ALIGNMENT_SQL = (
    f"WITH {_CELLS_CTE} SELECT * FROM cells WHERE period BETWEEN 1 AND 28"
)

_MASKED_COUNTS_CTE = f"""{FIRST_PAYMENTS_CTE}, {PERIODS_CTE},
shown AS (
    SELECT *, CASE WHEN {period_ended_sql("cohort", "k")} THEN filled_count END AS shown_count
    FROM ({filled_counts_sql("firsts", "cohort")})
)"""

FILLED_COUNT_TRIANGLE_SQL = f"""
WITH {_MASKED_COUNTS_CTE} SELECT cohort, k AS period, filled_count, shown_count FROM shown"""

FORWARD_FILL_SQL = f"""
WITH {_MASKED_COUNTS_CTE}, {EXPOSURE_CTE}
SELECT cohort, lives, k AS period, {RATE_OR_COUNT_EXPR} AS frequency
FROM shown LEFT JOIN exposure ON effective_month = cohort"""

MATURITY_MASK_SQL = f"""
SELECT cohort, lives, period,
       CASE WHEN {period_ended_sql("cohort", "period")} THEN frequency END AS frequency
FROM ({FORWARD_FILL_SQL})"""

WIDE_TRIANGLE_SQL = f"""
WITH {_MASKED_COUNTS_CTE} SELECT cohort, {pivot_columns_sql("shown_count")} FROM shown GROUP BY cohort ORDER BY cohort"""

PIVOT_PERIODS_SQL = f"""
WITH {_CELLS_CTE}
SELECT cohort, {pivot_columns_sql("claim_count")}
FROM (SELECT *, period AS k FROM increments WHERE period BETWEEN 1 AND 28) GROUP BY cohort"""
