"""DuckDB reference queries for each stream's expected output once all input is processed."""

from lagbook.plans.claims_sql import FIRST_PAYMENT_SQL
from lagbook.plans.common_sql import AS_OF, EXPOSURE_CTE
from lagbook.plans.report_sql import FREQUENCY_TRIANGLE_SQL
from lagbook.plans.triangles_sql import INCREMENTAL_COUNTS_SQL

STREAM_FREQUENCY_TRIANGLE_SQL = FREQUENCY_TRIANGLE_SQL

STREAM_FIRST_PAYMENTS_SQL = FIRST_PAYMENT_SQL

STREAM_TRIANGLE_CELLS_SQL = INCREMENTAL_COUNTS_SQL

STREAM_LATE_CLAIMS_SQL = """
WITH first_rows AS (
    FROM payment_requests WHERE check_date IS NOT NULL AND submission_id IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY submission_id ORDER BY check_date, request_id, policy_id NULLS FIRST) = 1
)
SELECT CASE WHEN s.submission_id IS NULL THEN 'awaiting_submission'
            WHEN claim_id IS NULL THEN 'awaiting_claim'
            WHEN incurred_date IS NULL THEN 'undated_claim' ELSE 'counted' END AS status,
       CASE WHEN s.submission_id IS NOT NULL THEN date_trunc('month', incurred_date)::DATE END
           AS cohort,
       date_trunc('month', check_date)::DATE AS check_month, count(*) AS claim_count
FROM first_rows f
LEFT JOIN submissions s ON s.submission_id = f.submission_id
LEFT JOIN claims ON claim_id = f.submission_id
GROUP BY ALL"""

STREAM_REPORTED_CLAIMS_SQL = """
SELECT CASE WHEN submission_id IS NULL THEN 'awaiting_submission'
            WHEN claim_id IS NULL THEN 'awaiting_claim' ELSE 'reported' END AS status,
       date_trunc('month', incurred_date)::DATE AS cohort,
       date_trunc('month', received_at)::DATE AS received_month, count(*) AS claim_count
FROM submissions FULL JOIN claims ON claim_id = submission_id
WHERE coalesce(submission_id, claim_id) IS NOT NULL
GROUP BY ALL"""

STREAM_COHORT_EXPOSURE_SQL = (
    f"WITH {EXPOSURE_CTE} SELECT effective_month, lives FROM exposure"
)

STREAM_PAYMENT_DEDUP_SQL = (
    "SELECT DISTINCT * EXCLUDE (recorded_at) FROM payment_requests"
)

STREAM_CHECK_VOLUME_SQL = """
SELECT date_trunc('week', check_date)::DATE - 7 * weeks_back::INT AS window_start,
       count(*) AS check_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS paid_amount,
       count(*) FILTER (recorded_at > check_date + INTERVAL 168 HOUR) AS late_count
FROM payment_requests, range(4) t(weeks_back)
WHERE check_date IS NOT NULL GROUP BY ALL"""

STREAM_OVERDUE_SUBMISSIONS_SQL = f"""
SELECT submission_id, participant_id, received_at + INTERVAL 45 DAY AS deadline
FROM submissions s
WHERE received_at + INTERVAL 45 DAY < {AS_OF}
  AND NOT EXISTS (SELECT 1 FROM payment_requests p
                  WHERE p.submission_id = s.submission_id
                    AND check_date <= received_at + INTERVAL 45 DAY)"""

STREAM_PAYMENT_CHANGES_SQL = """
WITH latest AS (
    SELECT * FROM payment_changes
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY change_id DESC) = 1
)
SELECT request_id, change_id, false AS deleted, submission_id, policy_id, check_date, amount
FROM latest WHERE op <> 'D'
UNION ALL
SELECT request_id, change_id, true, NULL, NULL, NULL, NULL FROM latest WHERE op = 'D'"""
