"""DuckDB SQL reference queries for the audit jobs."""

from lagbook.plans.common_sql import FIRST_PAYMENTS_CTE, REPORTS_CTE


def _table_check_sql(
    table: str, primary_key: list[str], foreign_key: str, ref_table: str, ref_key: str
) -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in primary_key)
    return f"""
SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table}) AS row_count,
       (SELECT count(*) FROM {table} WHERE NOT ({key_not_null})) AS null_key_rows,
       (SELECT count(*) FROM (SELECT 1 FROM {table} WHERE {key_not_null}
                              GROUP BY {", ".join(primary_key)} HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM {table})
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS surplus_copies,
       (SELECT count(*) FROM {table} a ANTI JOIN {ref_table} b ON a.{foreign_key} = b.{ref_key}
        WHERE a.{foreign_key} IS NOT NULL) AS orphan_rows"""


_REPORT_KEY = ["policy_id", "report_year", "report_month"]

CONSTRAINT_CHECK_SQL = "\nUNION ALL".join(
    [
        _table_check_sql(
            "policies", ["policy_id"], "prior_policy_id", "policies", "policy_id"
        ),
        _table_check_sql(
            "enrollment_reports", _REPORT_KEY, "policy_id", "policies", "policy_id"
        ),
        _table_check_sql(
            "submissions", ["submission_id"], "submission_id", "claims", "claim_id"
        ),
        _table_check_sql(
            "claims", ["claim_id"], "claim_id", "submissions", "submission_id"
        ),
        _table_check_sql(
            "payment_requests",
            ["request_id"],
            "submission_id",
            "submissions",
            "submission_id",
        ),
    ]
)

PAYMENT_LINK_AUDIT_SQL = """
SELECT p.submission_id, s.submission_id IS NOT NULL AS has_submission,
       claim_id IS NOT NULL AS has_claim, incurred_date IS NOT NULL AS has_incurred_date,
       count(*) AS payment_rows, min(check_date) AS first_check,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS paid_amount
FROM payment_requests p
LEFT JOIN submissions s ON s.submission_id = p.submission_id
LEFT JOIN claims ON claim_id = p.submission_id
WHERE p.submission_id IS NOT NULL AND check_date IS NOT NULL
  AND (s.submission_id IS NULL OR incurred_date IS NULL)
GROUP BY ALL"""

PAYMENT_RECONCILIATION_SQL = """
WITH judged AS (
    SELECT p.submission_id, amount,
           date_diff('month', date_trunc('month', incurred_date), date_trunc('month', check_date))
               + 1 AS period,
           CASE WHEN check_date IS NULL THEN 'unpaid'
                WHEN s.submission_id IS NULL THEN 'no_submission'
                WHEN claim_id IS NULL THEN 'no_claim'
                WHEN incurred_date IS NULL THEN 'no_incurred_date'
                WHEN rank() OVER in_order > 1 THEN 'not_first'
                WHEN period < 1 THEN 'before_period_1'
                WHEN period > 28 THEN 'after_period_28'
                ELSE 'in_triangle' END AS outcome
    FROM payment_requests p
    LEFT JOIN submissions s ON s.submission_id = p.submission_id
    LEFT JOIN claims ON claim_id = p.submission_id
    WINDOW in_order AS (PARTITION BY p.submission_id
                        ORDER BY check_date NULLS LAST, request_id, policy_id NULLS FIRST)
)
SELECT outcome, count(*) AS payment_rows, count(DISTINCT submission_id) AS submission_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount
FROM judged GROUP BY outcome"""

ENROLLMENT_RECONCILIATION_SQL = """
SELECT CASE WHEN (report_month BETWEEN 1 AND 12 AND report_year BETWEEN 1 AND 9999) IS NOT TRUE
            THEN 'no_month'
            WHEN p.policy_id IS NULL THEN 'no_policy'
            WHEN effective_date IS NULL THEN 'no_effective_date'
            WHEN list_count([tier1, tier2, tier3, tier4]) < 4 THEN 'missing_tier'
            ELSE 'in_lives' END AS outcome,
       count(*) AS report_rows,
       coalesce(sum(list_sum([tier1, tier2, tier3, tier4])), 0)::BIGINT AS members
FROM enrollment_reports e LEFT JOIN policies p ON p.policy_id = e.policy_id
GROUP BY outcome"""

CLAIMS_OUTSIDE_CONTRACT_SQL = f"""
WITH {FIRST_PAYMENTS_CTE}, {REPORTS_CTE},
judged AS (
    SELECT DISTINCT submission_id, f.policy_id, incurred_date,
           CASE WHEN t.policy_id IS NULL THEN 'unknown_policy'
                WHEN effective_date IS NULL OR months_in_contract IS NULL THEN 'unknown_term'
                WHEN incurred_date < effective_date THEN 'before_start'
                WHEN incurred_date > end_date THEN 'after_end' END AS reason,
           CASE reason WHEN 'before_start' THEN effective_date - incurred_date
                       WHEN 'after_end' THEN incurred_date - end_date END::INT AS days_outside
    FROM firsts f LEFT JOIN terms t ON t.policy_id = f.policy_id
)
SELECT * FROM judged WHERE reason IS NOT NULL"""

DUPLICATE_PAYMENT_SUSPECTS_SQL = """
WITH checks AS (
    SELECT DISTINCT submission_id, request_id, check_date, amount FROM payment_requests
    WHERE amount > 0
)
SELECT a.*, min(b.request_id) AS matched_request_id, count(DISTINCT b.request_id) AS match_count
FROM checks a JOIN checks b
    ON a.submission_id = b.submission_id AND a.amount = b.amount AND b.request_id < a.request_id
   AND abs(a.check_date::DATE - b.check_date::DATE) <= 30
GROUP BY ALL"""
