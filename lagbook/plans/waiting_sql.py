"""DuckDB SQL equivalents of the payment lag jobs."""

from lagbook.plans.common_sql import AS_OF, FIRST_CHECKS_CTE, LAGS_CTE

PAYMENT_LAG_PERCENTILES_SQL = f"""
WITH {LAGS_CTE},
cohorts AS (
    SELECT cohort, count(*) AS n, avg(lag_days) AS mean_days,
           list(lag_days ORDER BY lag_days) AS sorted
    FROM lags GROUP BY cohort
)
SELECT cohort, n AS paid_claims, mean_days, sorted[(50 * n + 99) // 100] AS p50_days,
       sorted[(90 * n + 99) // 100] AS p90_days, sorted[(99 * n + 99) // 100] AS p99_days
FROM cohorts"""

TIME_TO_PAYMENT_CURVE_SQL = f"""
WITH {FIRST_CHECKS_CTE},
waits AS (
    SELECT coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown') AS channel,
           coalesce(first_check < {AS_OF}, false) AS is_paid,
           CASE WHEN is_paid THEN greatest(first_check::DATE - received_at::DATE, 0)
                ELSE {AS_OF}::DATE - received_at::DATE END::INT AS duration_days
    FROM first_checks WHERE received_at < {AS_OF}
),
steps AS (
    SELECT channel, duration_days,
           (SELECT count(*) FROM waits w
            WHERE w.channel = e.channel AND w.duration_days >= e.duration_days) AS at_risk, paid
    FROM (SELECT channel, duration_days, count(*) AS paid FROM waits WHERE is_paid GROUP BY ALL) e
)
SELECT *, product(1 - paid / at_risk) OVER (PARTITION BY channel ORDER BY duration_days)
              AS unpaid_share
FROM steps"""

OPEN_CLAIM_INVENTORY_SQL = f"""
WITH {FIRST_CHECKS_CTE},
backlog AS (
    SELECT valuation::DATE AS valuation_date, valuation::DATE - received_at::DATE AS age
    FROM first_checks,
         generate_series(TIMESTAMP '2020-02-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)
             t(valuation)
    WHERE received_at < valuation AND NOT coalesce(first_check < valuation, false)
)
SELECT valuation_date,
       CASE WHEN age <= 30 THEN '1-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 365 THEN '91-365' ELSE '366+' END AS age_band,
       count(*) AS open_count, sum(age)::BIGINT AS total_age_days
FROM backlog GROUP BY ALL"""
