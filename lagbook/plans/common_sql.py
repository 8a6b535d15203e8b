"""Shared CTEs for the DuckDB reference queries that validate the Spark jobs.

The queries read views named after the book's tables. They implement each definition row by row
and are deliberately unoptimized, so that they stay independent of the Spark implementation.
"""

AS_OF = "TIMESTAMP '2026-01-15 00:00:00'"

PERIODS_CTE = "periods AS (SELECT k::INT AS k FROM range(1, 29) t(k))"

# first_rows and firsts have one row per first payment, so a check with weight 2 has two rows.
FIRST_PAYMENTS_CTE = """
first_rows AS (
    SELECT p.*, s.participant_id
    FROM payment_requests p JOIN submissions s USING (submission_id)
    WHERE check_date IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY submission_id ORDER BY check_date, request_id, policy_id NULLS FIRST) = 1
),
firsts AS (
    SELECT f.*, incurred_date,
           date_trunc('month', incurred_date)::DATE AS cohort,
           date_trunc('month', check_date)::DATE AS check_month,
           (date_diff('month', cohort, check_month) + 1)::INT AS period
    FROM first_rows f JOIN claims ON claim_id = submission_id
    WHERE incurred_date IS NOT NULL
)"""

FIRST_CHECKS_CTE = """
first_checks AS (
    SELECT s.*,
           (SELECT min(check_date) FROM payment_requests p
            WHERE p.submission_id = s.submission_id) AS first_check
    FROM submissions s
)"""

LAGS_CTE = f"""{FIRST_CHECKS_CTE},
lags AS (
    SELECT date_trunc('month', incurred_date)::DATE AS cohort,
           coalesce(nullif(lower(trim(claim_type, ' ')), ''), 'unknown') AS claim_type,
           (first_check::DATE - incurred_date)::INT AS lag_days
    FROM first_checks JOIN claims ON claim_id = submission_id
    WHERE first_check IS NOT NULL AND incurred_date IS NOT NULL
)"""

REPORTS_CTE = """
terms AS (
    SELECT policy_id, effective_date, months_in_contract,
           coalesce(nullif(lower(trim(segment, ' ')), ''), 'unknown') AS segment,
           date_trunc('month', effective_date)::DATE AS effective_month,
           (effective_date + to_months(months_in_contract))::DATE - 1 AS end_date
    FROM policies
),
dated AS (
    SELECT *, try(make_date(report_year, report_month, 1)) AS report_date,
           tier1::BIGINT + tier2 + tier3 + tier4 AS enrollment
    FROM enrollment_reports
    WHERE report_month BETWEEN 1 AND 12 AND report_year BETWEEN 1 AND 9999
)"""

EXPOSURE_CTE = f"""{REPORTS_CTE},
base AS (
    SELECT policy_id, effective_month, report_date, enrollment, months_in_contract, end_date,
           date_diff('month', report_date, date_trunc('month', end_date))::INT AS months_remaining,
           received_at
    FROM dated JOIN terms USING (policy_id)
),
projection AS (
    SELECT *, CASE WHEN end_date IS NULL THEN 99
                   WHEN months_remaining > 0
                        AND report_date = max(report_date) OVER (PARTITION BY policy_id)
                   THEN enrollment * months_remaining
                   ELSE 0 END AS extra
    FROM base
),
exposure AS (
    SELECT effective_month, count(DISTINCT policy_id) AS policy_count,
           sum(enrollment + extra)::BIGINT AS lives
    FROM projection GROUP BY effective_month
)"""


def period_ended_sql(origin: str, period: str, as_of: str = AS_OF) -> str:
    """Build a predicate that is true if a development month ended before the valuation time."""
    return f"{origin} + to_months({period}) < {as_of}"


def per_thousand_sql(count: str, exposure: str) -> str:
    """Build an expression for a rate per thousand.

    Uses integer arithmetic to round to two decimals, with ties rounded away from zero.
    """
    hundredths = f"(200000::HUGEINT * {count} + abs({exposure})) // (2 * abs(nullif({exposure}, 0)))"
    return (
        f"((sign({exposure}) * ({hundredths}))::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2)"
    )


def pivot_columns_sql(value_expr: str) -> str:
    """Build the select list that pivots the periods ``k`` into columns."""
    return ", ".join(
        f"max({value_expr}) FILTER (k = {k}) AS p{k}" for k in range(1, 29)
    )


def filled_counts_sql(relation: str, group_keys: str) -> str:
    """Build a query for the report's ``filled_count`` by ``group_keys`` and period ``k``."""
    return f"""
    SELECT {group_keys}, k,
           CASE WHEN bool_or(period BETWEEN 1 AND k) THEN count(*) FILTER (period <= k)
                ELSE 0 END AS filled_count
    FROM {relation}, periods
    GROUP BY {group_keys}, k HAVING bool_or(period BETWEEN 1 AND 28)"""
