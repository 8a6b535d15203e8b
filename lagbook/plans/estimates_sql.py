"""DuckDB reference queries for the exact values used to validate the estimates."""

from lagbook.plans.common_sql import FIRST_PAYMENTS_CTE, LAGS_CTE, PERIODS_CTE

EXACT_CLAIMANTS_SQL = """
WITH paid AS (
    SELECT DISTINCT date_trunc('month', check_date)::DATE AS paid_month, participant_id
    FROM payment_requests JOIN submissions USING (submission_id)
    WHERE check_date IS NOT NULL AND participant_id IS NOT NULL
)
SELECT check_month,
       count(DISTINCT participant_id) FILTER (paid_month = check_month) AS month_claimants,
       count(DISTINCT participant_id) AS rolling_claimants
FROM (SELECT DISTINCT paid_month AS check_month FROM paid)
JOIN paid ON date_diff('month', paid_month, check_month) BETWEEN 0 AND 11
GROUP BY check_month"""

SORTED_LAGS_SQL = f"""
WITH {LAGS_CTE}
SELECT claim_type, list(lag_days ORDER BY lag_days) AS lags
FROM (SELECT claim_type, lag_days FROM lags UNION ALL SELECT 'ALL', lag_days FROM lags)
GROUP BY claim_type"""

YEARLY_POLICY_CHECKS_SQL = """
SELECT *, sum(checks) OVER (PARTITION BY check_year) AS year_checks
FROM (SELECT year(check_date) AS check_year, policy_id, count(*) AS checks FROM payment_requests
      WHERE check_date IS NOT NULL AND policy_id IS NOT NULL GROUP BY ALL)"""

YEARLY_COUNT_TRIANGLE_SQL = f"""
WITH {FIRST_PAYMENTS_CTE}, {PERIODS_CTE},
paid AS (
    SELECT submission_id, year(cohort) AS paid_year, period, count(*) AS weight
    FROM firsts GROUP BY ALL
),
grid AS (
    SELECT DISTINCT year(incurred_date) AS incurred_year, k FROM claims, periods
    WHERE incurred_date IS NOT NULL
)
SELECT incurred_year, k AS period, coalesce(sum(weight), 0) AS claim_count,
       coalesce(sum(weight * weight), 0) AS squared_weights
FROM grid LEFT JOIN paid ON paid_year = incurred_year AND period <= k GROUP BY incurred_year, k"""
