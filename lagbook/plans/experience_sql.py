"""DuckDB reference queries for the experience jobs."""

from lagbook.plans.common_sql import (
    FIRST_PAYMENTS_CTE,
    REPORTS_CTE,
    period_ended_sql,
    per_thousand_sql,
)

_ACTIVITY_CTE = f"""{FIRST_PAYMENTS_CTE}, {REPORTS_CTE},
activity AS (
    SELECT policy_id, coalesce(segment, 'unknown') AS segment, calendar_month, period, n, members
    FROM (SELECT policy_id, cohort AS calendar_month, period, 1 AS n, 0 AS members FROM firsts
          UNION ALL
          SELECT policy_id, report_date, NULL, 0, enrollment FROM dated
          WHERE enrollment IS NOT NULL)
    LEFT JOIN terms USING (policy_id)
)"""

_POLICY_TOTALS_CTE = f"""{_ACTIVITY_CTE},
totals AS (
    SELECT policy_id, segment, sum(members)::BIGINT AS member_months, sum(n)::BIGINT AS claim_count
    FROM activity SEMI JOIN policies USING (policy_id) GROUP BY ALL HAVING member_months > 0
)"""

_FREQUENCY_EXPR = f"CASE WHEN member_months > 0 THEN {per_thousand_sql('claim_count', 'member_months')} END"

ROLLING_FREQUENCY_TREND_SQL = f"""
WITH {_ACTIVITY_CTE},
ends AS (
    SELECT calendar_month AS window_end FROM activity
    WHERE {period_ended_sql("calendar_month", "6")} GROUP BY ALL HAVING sum(members) > 0
),
years AS (
    SELECT window_end, count(*) FILTER (period <= 6) AS claim_count,
           sum(members)::BIGINT AS member_months,
           CASE WHEN member_months > 0 THEN claim_count * 1000 / member_months END AS frequency
    FROM ends JOIN activity ON date_diff('month', calendar_month, window_end) BETWEEN 0 AND 11
    GROUP BY window_end
)
SELECT y.*, y.frequency / nullif(e.frequency, 0) AS yearly_ratio
FROM years y LEFT JOIN years e ON e.window_end + INTERVAL 12 MONTH = y.window_end"""

FREQUENCY_ROLLUP_SQL = f"""
WITH {_ACTIVITY_CTE},
totals AS (
    SELECT CASE WHEN by_segment THEN segment ELSE 'ALL' END AS segment,
           CASE WHEN by_year THEN year(calendar_month) ELSE 0 END::INT AS calendar_year,
           sum(n)::BIGINT AS claim_count, sum(members)::BIGINT AS member_months
    FROM activity, (VALUES (true), (false)) s(by_segment), (VALUES (true), (false)) y(by_year)
    GROUP BY ALL
)
SELECT *, {_FREQUENCY_EXPR} AS frequency FROM totals"""

POLICY_EXPERIENCE_SQL = f"""
WITH {_POLICY_TOTALS_CTE}, rated AS (SELECT *, {_FREQUENCY_EXPR} AS frequency FROM totals)
SELECT *, member_months * (sum(claim_count) OVER s / sum(member_months) OVER s) AS expected_count,
       (rank() OVER (PARTITION BY segment ORDER BY frequency DESC))::INT AS segment_rank
FROM rated WINDOW s AS (PARTITION BY segment)"""

POLICY_CREDIBILITY_SQL = f"""
WITH {_POLICY_TOTALS_CTE},
book AS (
    SELECT count(*) AS n, sum(member_months) AS m, sum(claim_count) / m AS r FROM totals
),
spread AS (
    SELECT r, (sum(member_months * pow(claim_count / member_months - r, 2)) - (n - 1) * r)
              / nullif(m - sum(pow(member_months, 2)) / m, 0) AS a
    FROM totals, book GROUP BY n, m, r
)
SELECT policy_id, member_months, claim_count,
       CASE WHEN a > 0 THEN member_months * a / (member_months * a + r) ELSE 0 END AS credibility,
       1000 * (credibility * claim_count / member_months + (1 - credibility) * r)
           AS blended_frequency
FROM totals, spread"""

RENEWAL_CHAINS_SQL = """
WITH RECURSIVE links AS (
    SELECT p.policy_id AS a, q.policy_id AS b
    FROM policies p JOIN policies q ON p.prior_policy_id = q.policy_id
),
reach(policy_id, other) AS (
    SELECT policy_id, policy_id FROM policies
    UNION
    SELECT policy_id, b
    FROM reach JOIN (SELECT a, b FROM links UNION ALL SELECT b, a FROM links) ON a = other
)
SELECT r.policy_id, min(other) AS account_id, count(*) AS account_policies,
       min(effective_date) AS account_start
FROM reach r JOIN policies p ON p.policy_id = other GROUP BY r.policy_id"""

FREQUENCY_BY_RENEWAL_NUMBER_SQL = f"""
WITH RECURSIVE numbered(policy_id, renewals) AS (
    SELECT p.policy_id, 0 FROM policies p ANTI JOIN policies q ON p.prior_policy_id = q.policy_id
    UNION ALL
    SELECT p.policy_id, renewals + 1
    FROM policies p JOIN numbered n ON p.prior_policy_id = n.policy_id
), {_ACTIVITY_CTE},
totals AS (
    SELECT coalesce(renewals, -1) AS renewal_number, count(DISTINCT policy_id) AS policy_count,
           coalesce(sum(members), 0)::BIGINT AS member_months,
           coalesce(sum(n), 0)::BIGINT AS claim_count
    FROM policies LEFT JOIN numbered USING (policy_id) LEFT JOIN activity USING (policy_id)
    GROUP BY ALL
)
SELECT *, {_FREQUENCY_EXPR} AS frequency FROM totals"""

# Input data for fitting the balanced factors.
RATING_CELLS_SQL = f"""
WITH {_ACTIVITY_CTE}
SELECT segment, calendar_month, sum(members)::BIGINT AS member_months,
       sum(n)::BIGINT AS claim_count
FROM activity WHERE year(calendar_month) < 2025 GROUP BY ALL HAVING member_months > 0"""

FREQUENCY_CHANGE_ATTRIBUTION_SQL = f"""
WITH {_ACTIVITY_CTE},
totals AS (
    SELECT account_id, year(calendar_month)::INT AS y, sum(members) AS m,
           coalesce(sum(n) FILTER (period <= 12), 0) AS c
    FROM activity JOIN ({RENEWAL_CHAINS_SQL}) USING (policy_id) GROUP BY ALL HAVING m > 0
),
active AS (SELECT *, 1000 * c / m AS r, m / sum(m) OVER (PARTITION BY y) AS s FROM totals),
book AS (SELECT y, 1000 * sum(c) / sum(m) AS r FROM totals GROUP BY y),
years AS (
    SELECT b.y AS calendar_year, (a.r + b.r) / 2 AS midpoint
    FROM book a JOIN book b ON b.y = a.y + 1 WHERE b.y <= 2024
)
SELECT calendar_year, coalesce(a.account_id, b.account_id) AS account_id,
       CASE WHEN a.y IS NULL THEN 'new' WHEN b.y IS NULL THEN 'lapsed' ELSE 'continuing' END
           AS status,
       coalesce((b.r - a.r) * (a.s + b.s) / 2, 0) AS experience_effect,
       CASE status WHEN 'new' THEN b.s * (b.r - midpoint) WHEN 'lapsed' THEN a.s * (midpoint - a.r)
                   ELSE (b.s - a.s) * ((a.r + b.r) / 2 - midpoint) END AS mix_effect
FROM active a FULL JOIN active b ON b.account_id = a.account_id AND b.y = a.y + 1
JOIN years ON calendar_year = coalesce(b.y, a.y + 1)"""
