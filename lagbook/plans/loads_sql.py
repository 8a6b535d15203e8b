"""DuckDB SQL equivalents of the load and merge jobs."""

from lagbook.plans.claims_sql import SCOPED_CLAIMS_SQL
from lagbook.plans.common_sql import (
    AS_OF,
    EXPOSURE_CTE,
    FIRST_PAYMENTS_CTE,
    PERIODS_CTE,
    filled_counts_sql,
    period_ended_sql,
)
from lagbook.plans.report_sql import RATE_OR_COUNT_EXPR

# Row order within a cell is unspecified, so return the bounds of claim_number instead of its value.
NUMBERED_CLAIMS_SQL = f"""
WITH {FIRST_PAYMENTS_CTE},
paid AS (
    SELECT submission_id, request_id, policy_id, participant_id, cohort, check_month,
           count(*) AS weight
    FROM firsts GROUP BY ALL
)
SELECT * EXCLUDE (weight),
       (dense_rank() OVER (ORDER BY cohort))::INT AS cohort_rank,
       (dense_rank() OVER (ORDER BY check_month))::INT AS check_rank,
       (sum(weight) OVER (PARTITION BY cohort, check_month))::BIGINT AS cell_count,
       rank() OVER (ORDER BY cohort, check_month) AS lowest_number,
       count(*) OVER (ORDER BY cohort, check_month) AS highest_number
FROM paid"""

_PARSED_LINES_CTE = """
split AS (
    SELECT *, list_transform(string_split(raw_line, ','), lambda part: trim(part, ' ')) AS f
    FROM (SELECT DISTINCT * FROM enrollment_feed)
),
judged AS (
    SELECT *, try_cast(split_part(f[1], '-', 2) AS INT) AS y,
           try_cast(split_part(f[1], '-', 1) AS INT) AS m,
           CASE WHEN raw_line IS NULL OR len(f) <> 5
                     OR NOT regexp_full_match(f[1], '[0-9]{1,2}-[0-9]{4}')
                     OR len(list_filter(f[2:],
                            lambda tier: regexp_full_match(tier, '(-?[0-9]{1,9})?'))) < 4
                THEN 'malformed'
                WHEN m NOT BETWEEN 1 AND 12 OR y = 0 THEN 'bad_month'
                WHEN policy_id IN (SELECT policy_id FROM policies) THEN 'accepted'
                ELSE 'unknown_policy' END AS status
    FROM split
),
accepted AS (
    SELECT line_id, policy_id, y AS report_year, m AS report_month,
           try_cast(f[2] AS INT) AS tier1, try_cast(f[3] AS INT) AS tier2,
           try_cast(f[4] AS INT) AS tier3, try_cast(f[5] AS INT) AS tier4, received_at
    FROM judged WHERE status = 'accepted'
)"""

ENROLLMENT_FEED_LOAD_SQL = f"""
WITH {_PARSED_LINES_CTE}
SELECT line_id, j.policy_id, status, report_year, report_month, tier1, tier2, tier3, tier4
FROM judged j LEFT JOIN accepted USING (line_id)"""

ENROLLMENT_FEED_UPSERT_SQL = f"""
WITH {_PARSED_LINES_CTE}
SELECT * EXCLUDE (line_id) FROM accepted
QUALIFY row_number() OVER (PARTITION BY policy_id, report_year, report_month
                           ORDER BY received_at DESC, line_id DESC) = 1
UNION ALL
SELECT * FROM enrollment_reports ANTI JOIN accepted USING (policy_id, report_year, report_month)"""

PAYMENT_CHANGES_MERGE_SQL = """
SELECT * FROM payment_requests ANTI JOIN payment_changes USING (request_id)
UNION ALL
SELECT DISTINCT request_id, submission_id, policy_id, check_date, amount, recorded_at
FROM payment_changes
WHERE op <> 'D'
  AND change_id IN (SELECT max(change_id) FROM payment_changes GROUP BY request_id)"""


def _cells_by_version_sql(payments_query: str) -> str:
    """Build SQL that counts first payments per cell for each ``version`` of the payment table."""
    return f"""
    SELECT version, date_trunc('month', incurred_date)::DATE AS cohort,
           (date_diff('month', date_trunc('month', incurred_date), date_trunc('month', check_date))
                + 1)::INT AS period,
           count(*) AS claim_count
    FROM (SELECT * FROM ({payments_query}) WHERE check_date IS NOT NULL
          QUALIFY rank() OVER (PARTITION BY version, submission_id
                               ORDER BY check_date, request_id, policy_id NULLS FIRST) = 1)
    JOIN submissions USING (submission_id) JOIN claims ON claim_id = submission_id
    WHERE incurred_date IS NOT NULL GROUP BY ALL"""


_BEFORE_AND_AFTER_QUERY = f"""
    SELECT 'before' AS version, * FROM payment_requests
    UNION ALL SELECT 'after', * FROM ({PAYMENT_CHANGES_MERGE_SQL})"""

TRIANGLE_CELL_REFRESH_SQL = f"""
SELECT cohort, period,
       coalesce(max(claim_count) FILTER (version = 'before'), 0) AS count_before,
       coalesce(max(claim_count) FILTER (version = 'after'), 0) AS count_after
FROM ({_cells_by_version_sql(_BEFORE_AND_AFTER_QUERY)}) GROUP BY cohort, period"""

_PAYMENT_SNAPSHOTS_QUERY = """
    SELECT * FROM payment_requests,
         generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2026-01-01', INTERVAL 3 MONTH)
             t(version)
    WHERE check_date < version AND recorded_at < version"""

VALUATION_SNAPSHOTS_SQL = f"""
SELECT version::DATE AS valuation_date, cohort, period, claim_count
FROM ({_cells_by_version_sql(_PAYMENT_SNAPSHOTS_QUERY)}) WHERE period BETWEEN 1 AND 28"""

PAYMENT_REQUEST_HISTORY_SQL = """
WITH changes AS (
    SELECT *, op = 'D' AS deleted, (row_number() OVER w)::INT AS version,
           lead(recorded_at) OVER w AS valid_to
    FROM (SELECT DISTINCT * FROM payment_changes)
    WINDOW w AS (PARTITION BY request_id ORDER BY change_id)
)
SELECT request_id, version, change_id, deleted,
       if(deleted, NULL, submission_id) AS submission_id, if(deleted, NULL, policy_id) AS policy_id,
       if(deleted, NULL, check_date) AS check_date, if(deleted, NULL, amount) AS amount,
       recorded_at AS valid_from, valid_to
FROM changes
UNION ALL
SELECT request_id, 0, NULL, false, submission_id, policy_id, check_date, amount, recorded_at,
       (SELECT c.recorded_at FROM changes c WHERE c.request_id = p.request_id AND version = 1)
FROM payment_requests p"""


def _report_cells_sql(payments_table: str, reports_table: str, as_of: str) -> str:
    """Build SQL for all 28 cells per report row from the given payment and enrollment tables."""
    first_payments_cte = FIRST_PAYMENTS_CTE.replace("payment_requests", payments_table)
    exposure_cte = EXPOSURE_CTE.replace("enrollment_reports", reports_table)
    return f"""
    WITH {first_payments_cte}, {exposure_cte}, {PERIODS_CTE}
    SELECT cohort, k, lives,
           CASE WHEN {period_ended_sql("cohort", "k", as_of)} THEN {RATE_OR_COUNT_EXPR} END AS cell
    FROM ({filled_counts_sql("firsts", "cohort")}) LEFT JOIN exposure ON effective_month = cohort"""


_CLOSE_AS_OF = "TIMESTAMP '2026-02-15 00:00:00'"

MONTHLY_REPORT_CLOSE_SQL = f"""
WITH merged AS ({PAYMENT_CHANGES_MERGE_SQL}),
uploaded AS ({ENROLLMENT_FEED_UPSERT_SQL}),
b AS ({_report_cells_sql("payment_requests", "enrollment_reports", AS_OF)}),
i AS ({_report_cells_sql("merged", "enrollment_reports", _CLOSE_AS_OF)}),
a AS ({_report_cells_sql("merged", "uploaded", _CLOSE_AS_OF)})
SELECT cohort, k AS period, b.lives AS lives_before, a.lives AS lives_after,
       b.cell AS value_before, i.cell AS value_interim, a.cell AS value_after,
       CASE WHEN b.cell IS NULL AND a.cell IS NOT NULL THEN 'new'
            WHEN b.cell IS NOT NULL AND a.cell IS NULL THEN 'withdrawn'
            WHEN b.cell <> a.cell THEN 'restated' ELSE 'unchanged' END AS status
FROM b FULL JOIN i USING (cohort, k) FULL JOIN a USING (cohort, k)
WHERE {period_ended_sql("cohort", "k", _CLOSE_AS_OF)}"""

CLAIM_LEDGER_STORE_SQL = """
WITH ranked AS (
    SELECT *, rank() OVER (
        PARTITION BY submission_id ORDER BY check_date, request_id, policy_id NULLS FIRST) AS place
    FROM payment_requests
),
paid AS (
    SELECT submission_id, count(*) AS n, min(check_date) AS first_check,
           max(check_date) AS last_check, sum(amount) FILTER (check_date IS NOT NULL) AS amount,
           count(check_date) FILTER (place = 1) AS first_rows
    FROM ranked GROUP BY ALL
),
ids AS (
    SELECT submission_id FROM paid
    UNION SELECT submission_id FROM submissions UNION SELECT claim_id FROM claims
)
SELECT i.submission_id, s.submission_id IS NOT NULL AS has_submission,
       claim_id IS NOT NULL AS has_claim, participant_id, incurred_date,
       coalesce(n, 0) AS request_rows, first_check, last_check,
       coalesce(amount, 0)::DECIMAL(22, 2) AS paid_amount, coalesce(first_rows, 0) AS weight
FROM ids i
LEFT JOIN paid p ON p.submission_id = i.submission_id
LEFT JOIN submissions s ON s.submission_id = i.submission_id
LEFT JOIN claims ON claim_id = i.submission_id
WHERE i.submission_id IS NOT NULL"""

CLAIM_STORE_APPEND_SQL = f"""
WITH first_rows AS (
    SELECT is_whole, date_trunc('month', incurred_date)::DATE AS cohort,
           date_trunc('month', check_date)::DATE AS check_month
    FROM payment_requests JOIN submissions USING (submission_id)
    JOIN claims ON claim_id = submission_id, (VALUES (false), (true)) t(is_whole)
    WHERE check_date IS NOT NULL AND incurred_date IS NOT NULL
      AND (is_whole OR (recorded_at >= {AS_OF} - INTERVAL 1 MONTH
                        OR received_at >= {AS_OF} - INTERVAL 1 MONTH) IS NOT TRUE)
    QUALIFY rank() OVER (PARTITION BY is_whole, submission_id
                         ORDER BY check_date, request_id, policy_id NULLS FIRST) = 1
)
SELECT cohort, check_month, count(*) FILTER (NOT is_whole) AS count_before,
       count(*) FILTER (is_whole) AS count_after
FROM first_rows GROUP BY ALL"""

STORED_SCOPE_CLAIMS_SQL = SCOPED_CLAIMS_SQL

WEEKLY_CLAIM_MOVEMENTS_SQL = f"""
WITH checks AS (
    SELECT submission_id, date_trunc('month', incurred_date)::DATE AS cohort, check_date,
           request_id, policy_id, count(*) AS weight,
           count(*) FILTER (recorded_at < {AS_OF} - INTERVAL 7 DAY) AS old_weight
    FROM payment_requests JOIN submissions USING (submission_id)
    JOIN claims ON claim_id = submission_id
    WHERE check_date IS NOT NULL AND incurred_date IS NOT NULL GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY submission_id ORDER BY check_date, request_id, policy_id NULLS FIRST) AS place
    FROM checks
),
old AS (
    FROM placed WHERE old_weight > 0 QUALIFY place = min(place) OVER (PARTITION BY submission_id)
)
SELECT submission_id, p.cohort,
       CASE WHEN old.place IS NULL THEN 'first_check' WHEN old.place > 1 THEN 'earlier_check'
            WHEN p.weight > p.old_weight THEN 'repeated_check' ELSE 'later_check' END AS movement,
       old.check_date AS check_date_before, old.old_weight AS weight_before, p.check_date, p.weight
FROM placed p LEFT JOIN old USING (submission_id)
WHERE p.place = 1
  AND submission_id IN (SELECT submission_id FROM checks WHERE weight > old_weight)"""

WEEKLY_CELL_MOVEMENTS_SQL = f"""
WITH weeks AS (SELECT {AS_OF} - to_weeks(n::INT) AS week_start FROM range(1, 4) t(n)),
first_rows AS (
    SELECT week_start, is_after, date_trunc('month', incurred_date)::DATE AS cohort,
           date_trunc('month', check_date)::DATE AS check_month
    FROM payment_requests JOIN submissions USING (submission_id)
    JOIN claims ON claim_id = submission_id, weeks, (VALUES (false), (true)) t(is_after)
    WHERE check_date IS NOT NULL AND incurred_date IS NOT NULL
      AND recorded_at < week_start + to_weeks(is_after::INT)
    QUALIFY rank() OVER (PARTITION BY week_start, is_after, submission_id
                         ORDER BY check_date, request_id, policy_id NULLS FIRST) = 1
)
SELECT week_start, cohort, check_month, count(*) FILTER (NOT is_after) AS count_before,
       count(*) FILTER (is_after) AS count_after
FROM first_rows GROUP BY ALL HAVING count_before <> count_after"""
