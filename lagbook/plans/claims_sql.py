"""DuckDB reference queries for the claim-level jobs."""

from lagbook.plans.common_sql import FIRST_PAYMENTS_CTE

FIRST_PAYMENT_SQL = f"""
WITH {FIRST_PAYMENTS_CTE}
SELECT submission_id, participant_id, request_id, policy_id, check_date, count(*) AS weight
FROM first_rows GROUP BY ALL"""

PAYMENT_SEQUENCE_SQL = """
WITH checks AS (
    SELECT submission_id, request_id, policy_id, check_date, count(*) AS weight
    FROM payment_requests SEMI JOIN submissions USING (submission_id)
    WHERE check_date IS NOT NULL GROUP BY ALL
)
SELECT submission_id, (row_number() OVER in_order)::INT AS check_number,
       request_id, policy_id, check_date, weight,
       (check_date::DATE - lag(check_date::DATE) OVER in_order)::INT AS days_since_previous
FROM checks
WINDOW in_order AS (
    PARTITION BY submission_id ORDER BY check_date, request_id, policy_id NULLS FIRST)"""

CLAIM_MONTHS_SQL = f"""
WITH {FIRST_PAYMENTS_CTE}
SELECT submission_id, policy_id, cohort, check_month, period, count(*) AS weight
FROM firsts GROUP BY ALL"""

SCOPED_CLAIMS_SQL = f"""
SELECT query_id, submission_id, policy_id, cohort, check_month, weight
FROM ({CLAIM_MONTHS_SQL}) JOIN query_scopes USING (policy_id)"""

DEDUPLICATED_SCOPE_COUNTS_SQL = f"""
WITH {FIRST_PAYMENTS_CTE},
once AS (
    SELECT query_id, cohort, count(*) AS claim_count
    FROM firsts JOIN (SELECT DISTINCT * FROM query_scopes) USING (policy_id) GROUP BY ALL
),
as_listed AS (
    SELECT query_id, cohort, count(*) AS listed_count
    FROM firsts JOIN query_scopes USING (policy_id) GROUP BY ALL
)
SELECT * FROM once JOIN as_listed USING (query_id, cohort)"""

TOP_CLAIMANTS_SQL = f"""
WITH {FIRST_PAYMENTS_CTE},
people AS (
    SELECT policy_id, participant_id, count(*) AS claim_count FROM firsts
    WHERE policy_id IS NOT NULL AND participant_id IS NOT NULL GROUP BY ALL
)
SELECT policy_id,
       (row_number() OVER (PARTITION BY policy_id ORDER BY claim_count DESC, participant_id))::INT
           AS claimant_rank,
       participant_id, claim_count,
       claim_count / sum(claim_count) OVER (PARTITION BY policy_id) AS share
FROM people QUALIFY claimant_rank <= 3"""

CLAIM_EPISODES_SQL = """
WITH used AS (
    SELECT participant_id, incurred_date FROM submissions JOIN claims ON claim_id = submission_id
    WHERE participant_id IS NOT NULL AND incurred_date IS NOT NULL
),
starts AS (
    SELECT DISTINCT participant_id, incurred_date AS first_date FROM used u
    WHERE NOT EXISTS (
        SELECT 1 FROM used e
        WHERE e.participant_id = u.participant_id
          AND u.incurred_date - e.incurred_date BETWEEN 1 AND 30)
)
SELECT u.participant_id, first_date, max(incurred_date) AS last_date, count(*) AS claim_count
FROM used u ASOF JOIN starts s
    ON u.participant_id = s.participant_id AND incurred_date >= first_date
GROUP BY ALL"""

STOP_LOSS_LAYERS_SQL = """
WITH bills AS (
    SELECT *, coalesce(incurred_date,
                       (min(check_date) OVER (PARTITION BY submission_id, policy_id))::DATE) AS day
    FROM (SELECT DISTINCT * EXCLUDE (recorded_at) FROM payment_requests)
    JOIN submissions USING (submission_id)
    LEFT JOIN claims ON claim_id = submission_id
    LEFT JOIN policies USING (policy_id)
    WHERE check_date IS NOT NULL AND policy_id IS NOT NULL AND participant_id IS NOT NULL
),
dated AS (
    SELECT *, CASE WHEN effective_date IS NULL THEN year(day) ELSE len([
        n FOR n IN range(1, 30) IF effective_date + to_years(n::INT) <= day
            AND (months_in_contract IS NULL OR 12 * n < months_in_contract)]) END AS policy_year
    FROM bills
),
people AS (
    SELECT coalesce(sum(amount), 0) AS paid
    FROM dated GROUP BY policy_id, participant_id, policy_year
)
SELECT deductible, count(*) AS claimants, count(*) FILTER (paid > deductible) AS claimants_above,
       sum(greatest(paid - deductible, 0))::DECIMAL(22, 2) AS excess_amount,
       excess_amount::DOUBLE / nullif(sum(paid), 0) AS excess_share
FROM people, unnest([10000, 25000, 50000, 100000, 250000, 500000]) t(deductible)
GROUP BY deductible"""
