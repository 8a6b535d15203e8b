"""DuckDB reference queries for the rows that the models must score and their actual outcomes."""

from lagbook.plans.common_sql import FIRST_CHECKS_CTE, FIRST_PAYMENTS_CTE, REPORTS_CTE

POLICY_MONTHS_SQL = f"""
WITH {FIRST_PAYMENTS_CTE}, {REPORTS_CTE},
units AS (
    SELECT policy_id, report_date AS calendar_month, sum(enrollment)::BIGINT AS member_months
    FROM dated SEMI JOIN policies USING (policy_id) GROUP BY ALL HAVING member_months > 0
)
SELECT *, (SELECT count(*) FROM firsts f
           WHERE f.policy_id = u.policy_id AND cohort = calendar_month AND period <= 12) AS actual
FROM units u"""

SLOW_SUBMISSIONS_SQL = f"""
WITH {FIRST_CHECKS_CTE}
SELECT submission_id, first_check IS NULL OR first_check::DATE - received_at::DATE > 45 AS slow
FROM first_checks WHERE received_at::DATE BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'"""

OPEN_CLAIM_OUTCOMES_SQL = f"""
WITH {FIRST_CHECKS_CTE}
SELECT submission_id, horizon_months,
       coalesce(first_check < DATE '2025-01-01' + to_months(horizon_months), false) AS paid
FROM first_checks, (VALUES (1), (3), (6)) t(horizon_months)
WHERE received_at < DATE '2025-01-01' AND NOT coalesce(first_check < DATE '2025-01-01', false)"""

FUTURE_SIZES_SQL = f"""
WITH {REPORTS_CTE},
sizes AS (
    SELECT policy_id, report_date, max(enrollment) AS size FROM dated
    WHERE enrollment > 0 GROUP BY ALL
)
SELECT policy_id, later.report_date AS calendar_month, origin.size AS flat, later.size AS actual
FROM sizes origin JOIN sizes later USING (policy_id)
WHERE origin.report_date = DATE '2025-06-01'
  AND later.report_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-01'"""

DEVELOPMENT_PATTERNS_SQL = f"""
WITH {FIRST_PAYMENTS_CTE},
shares AS (
    SELECT policy_id, k, count(*) AS claim_count, avg((period <= k)::INT) AS share
    FROM firsts, range(1, 13) t(k)
    WHERE policy_id IS NOT NULL AND year(cohort) < 2025 AND period <= 12 GROUP BY policy_id, k
)
SELECT policy_id, claim_count, list(share ORDER BY k) AS pattern
FROM shares WHERE claim_count >= 10 GROUP BY ALL"""
