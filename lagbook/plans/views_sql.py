"""DuckDB SQL equivalents of the alternative claim development views."""

from lagbook.plans.common_sql import (
    EXPOSURE_CTE,
    FIRST_PAYMENTS_CTE,
    PERIODS_CTE,
    REPORTS_CTE,
    filled_counts_sql,
    period_ended_sql,
    per_thousand_sql,
    pivot_columns_sql,
)

AVERAGE_FREQUENCY_CURVE_SQL = f"""
WITH {FIRST_PAYMENTS_CTE}, {EXPOSURE_CTE}, {PERIODS_CTE},
grid AS (
    SELECT k, lives,
           (SELECT count(*) FROM firsts WHERE cohort = effective_month AND period <= k) AS n
    FROM exposure, periods WHERE lives > 0 AND {period_ended_sql("effective_month", "k")}
),
curve AS (
    SELECT k AS period, count(*) AS cohorts, sum(lives)::BIGINT AS lives,
           sum(n)::BIGINT AS claim_count
    FROM grid GROUP BY k
)
SELECT *, {per_thousand_sql("claim_count", "lives")} AS frequency FROM curve"""

POLICY_TRIANGLES_SQL = f"""
WITH {FIRST_PAYMENTS_CTE}, {PERIODS_CTE},
shown AS (
    SELECT *, CASE WHEN {period_ended_sql("cohort", "k")} THEN filled_count END AS cell
    FROM ({filled_counts_sql("firsts", "policy_id, cohort")}) WHERE policy_id IS NOT NULL
)
SELECT policy_id, cohort, {pivot_columns_sql("cell")} FROM shown GROUP BY policy_id, cohort"""

SEGMENT_FREQUENCY_TRIANGLES_SQL = f"""
WITH {FIRST_PAYMENTS_CTE}, {REPORTS_CTE}, {PERIODS_CTE},
members AS (
    SELECT coalesce(segment, 'unknown') AS segment, report_date AS cohort, sum(enrollment) AS total
    FROM dated LEFT JOIN terms USING (policy_id) GROUP BY ALL
),
counts AS (
    SELECT coalesce(segment, 'unknown') AS segment, cohort, k,
           count(*) FILTER (period <= k) AS claim_count
    FROM firsts LEFT JOIN terms USING (policy_id), periods
    WHERE {period_ended_sql("cohort", "k")}
    GROUP BY ALL HAVING bool_or(period BETWEEN 1 AND 28)
)
SELECT segment, cohort, k AS period, coalesce(total, 0)::BIGINT AS member_months, claim_count,
       CASE WHEN total > 0 THEN {per_thousand_sql("claim_count", "total")} END AS frequency
FROM counts LEFT JOIN members USING (segment, cohort)"""

UNDERWRITING_MONTH_TRIANGLE_SQL = f"""
WITH {FIRST_PAYMENTS_CTE}, {EXPOSURE_CTE}, {PERIODS_CTE},
grid AS (
    SELECT effective_month, k AS period, lives,
           (SELECT count(*) FROM firsts JOIN terms t USING (policy_id)
            WHERE t.effective_month = e.effective_month
              AND check_date < e.effective_month + to_months(k)) AS claim_count
    FROM exposure e, periods WHERE lives > 0 AND {period_ended_sql("effective_month", "k")}
)
SELECT *, {per_thousand_sql("claim_count", "lives")} AS frequency FROM grid"""

QUARTERLY_YEARLY_TRIANGLES_SQL = f"""
WITH {FIRST_PAYMENTS_CTE}, {PERIODS_CTE},
grains(grain, months, horizon) AS (VALUES ('quarter', 3, 10), ('year', 12, 3)),
placed AS (
    SELECT grain, months, horizon, date_trunc(grain, incurred_date)::DATE AS origin,
           date_diff('month', origin, date_trunc(grain, check_date)) // months + 1 AS step
    FROM firsts, grains
)
SELECT grain, origin, k AS period, count(*) FILTER (step = k) AS claim_count,
       count(*) FILTER (step <= k) AS cumulative_count
FROM placed JOIN periods ON k <= horizon
WHERE {period_ended_sql("origin", "k * months")}
GROUP BY grain, origin, k HAVING bool_or(step BETWEEN 1 AND horizon)"""

PAID_CTE = """
paid AS (
    SELECT submission_id, amount, date_trunc('month', incurred_date)::DATE AS cohort,
           date_diff('month', cohort, date_trunc('month', check_date)) + 1 AS step
    FROM payment_requests
    JOIN submissions USING (submission_id)
    JOIN claims ON claim_id = submission_id
    WHERE check_date IS NOT NULL AND incurred_date IS NOT NULL
)"""

PAID_AMOUNT_TRIANGLE_SQL = f"""
WITH {PAID_CTE}, {PERIODS_CTE}
SELECT cohort, k AS period,
       coalesce(sum(amount) FILTER (step = k), 0)::DECIMAL(22, 2) AS paid_amount,
       coalesce(sum(amount) FILTER (step <= k), 0)::DECIMAL(22, 2) AS cumulative_amount,
       count(DISTINCT submission_id) FILTER (step <= k) AS paid_claims,
       cumulative_amount::DOUBLE / nullif(paid_claims, 0) AS severity
FROM paid, periods WHERE {period_ended_sql("cohort", "k")}
GROUP BY cohort, k HAVING bool_or(step BETWEEN 1 AND 28)"""

REPORTED_CLAIM_TRIANGLE_SQL = f"""
WITH {PERIODS_CTE},
reported AS (
    SELECT participant_id, date_trunc('month', incurred_date)::DATE AS cohort,
           date_diff('month', cohort, date_trunc('month', received_at)) + 1 AS step
    FROM submissions JOIN claims ON claim_id = submission_id
    WHERE received_at IS NOT NULL AND incurred_date IS NOT NULL
)
SELECT cohort, k AS period, count(*) FILTER (step <= k) AS reported_count,
       count(DISTINCT participant_id) FILTER (step <= k) AS claimants
FROM reported, periods WHERE {period_ended_sql("cohort", "k")}
GROUP BY cohort, k HAVING bool_or(step BETWEEN 1 AND 28)"""
