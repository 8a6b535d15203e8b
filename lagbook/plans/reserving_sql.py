"""DuckDB SQL equivalents of the reserving jobs."""

from lagbook.plans.common_sql import (
    AS_OF,
    FIRST_PAYMENTS_CTE,
    PERIODS_CTE,
    REPORTS_CTE,
    period_ended_sql,
)

_CLAIM_EVENTS_CTE = f"{FIRST_PAYMENTS_CTE}, events AS (SELECT cohort, period AS step, 1 AS amount FROM firsts)"


def _chain_ladder_cte(as_of: str = AS_OF) -> str:
    return f"""{_CLAIM_EVENTS_CTE}, {PERIODS_CTE},
cumulative AS (
    SELECT cohort, k, coalesce(sum(amount) FILTER (step <= k), 0) AS c,
           {period_ended_sql("cohort", "k", as_of)} AS known
    FROM events, periods GROUP BY cohort, k HAVING bool_or(step BETWEEN 1 AND 28)
),
pairs AS (
    SELECT a.cohort, a.k, a.c, b.c AS next_c
    FROM cumulative a JOIN cumulative b ON b.cohort = a.cohort AND b.k = a.k + 1 AND b.known
),
factors AS (
    SELECT k, count(c) AS cohorts, sum(c) AS volume,
           coalesce(sum(next_c) / nullif(sum(c), 0), 1) AS f
    FROM periods LEFT JOIN pairs USING (k) WHERE k < 28 GROUP BY k
),
diagonal AS (
    SELECT cohort, max(k) AS latest, arg_max(c, k) AS paid FROM cumulative WHERE known GROUP BY ALL
),
grown AS (
    SELECT *, coalesce((SELECT product(f) FROM factors WHERE k >= latest), 1) AS growth
    FROM diagonal
)"""


DEVELOPMENT_FACTORS_SQL = f"""
WITH {_chain_ladder_cte()}
SELECT *, 1 / to_ultimate AS completion
FROM (SELECT k AS period, cohorts, f AS factor,
             (SELECT product(f) FROM factors l WHERE l.k >= e.k) AS to_ultimate
      FROM factors e)"""

CHAIN_LADDER_ULTIMATES_SQL = f"""
WITH {_chain_ladder_cte()}
SELECT cohort, latest AS latest_period, paid::BIGINT AS paid_count, paid * growth AS ultimate,
       paid * growth - paid AS outstanding
FROM grown"""

CAPE_COD_ULTIMATES_SQL = f"""
WITH {_chain_ladder_cte()}, {REPORTS_CTE},
exposed AS (
    SELECT cohort, paid, 1 / growth AS completion, sum(enrollment)::BIGINT AS member_months
    FROM grown JOIN dated ON report_date = cohort GROUP BY ALL HAVING member_months > 0
)
SELECT cohort, member_months, completion,
       paid + (1 - completion) * member_months
           * (SELECT sum(paid) / sum(completion * member_months) FROM exposed) AS ultimate
FROM exposed"""

RESERVE_STANDARD_ERRORS_SQL = f"""
WITH {_chain_ladder_cte()},
variances AS (
    SELECT k, f, volume, sum(c * pow(next_c / c - f, 2)) / (count(*) - 1) AS v
    FROM pairs JOIN factors USING (k) WHERE c > 0 GROUP BY k, f, volume HAVING count(*) > 1
),
ahead AS (
    SELECT cohort, v, f, volume,
           paid * coalesce((SELECT product(e.f) FROM factors e
                            WHERE e.k >= latest AND e.k < s.k), 1) AS projected
    FROM diagonal JOIN variances s ON s.k >= latest
)
SELECT cohort, paid * growth AS ultimate,
       paid * growth * sqrt(coalesce(
           (SELECT sum(v / (f * f) * (1 / projected + 1 / volume)) FROM ahead a
            WHERE a.cohort = g.cohort), 0)) AS standard_error
FROM grown g WHERE paid > 0"""

ACTUAL_VERSUS_EXPECTED_SQL = f"""
WITH {_chain_ladder_cte(as_of="TIMESTAMP '2025-01-15 00:00:00'")},
spans AS (SELECT *, least(latest + 12, 28) AS reached FROM diagonal WHERE latest < 28)
SELECT s.cohort, latest AS from_period, reached AS to_period,
       paid * ((SELECT product(f) FROM factors WHERE k >= latest AND k < reached) - 1) AS expected,
       (c - paid)::BIGINT AS actual
FROM spans s JOIN cumulative t ON t.cohort = s.cohort AND t.k = reached"""

TAIL_FACTOR_FIT_SQL = f"""
WITH {_chain_ladder_cte()},
points AS (SELECT ln(k) AS x, ln(nullif(f, 1) - 1) AS y FROM factors WHERE f > 1),
line AS (
    SELECT covar_pop(x, y) / var_pop(x) AS b, avg(y) - b * avg(x) AS a
    FROM points HAVING count(*) > 1
)
SELECT k::INT AS period, 1 + exp(a) * pow(k, b) AS fitted_factor,
       product(1 + exp(a) * pow(k, b)) OVER (ORDER BY k) AS tail_factor
FROM line, range(28, 60) t(k)"""

_LIABILITY_CTE = """
money AS (
    SELECT y::INT AS y, date_trunc('month', incurred_date)::DATE AS cohort,
           date_diff('month', cohort, make_date(y, 1, 1))::INT AS latest,
           date_diff('month', cohort, date_trunc('month', check_date)) + 1 AS step,
           coalesce(sum(amount), 0) AS amount
    FROM (SELECT DISTINCT * EXCLUDE (recorded_at) FROM payment_requests)
    JOIN submissions USING (submission_id) JOIN claims ON claim_id = submission_id
    JOIN range(2021, 2027) t(y) ON year(check_date) < y AND year(incurred_date) < y
    GROUP BY ALL
),
pairs AS (
    SELECT y, cohort, k, coalesce(sum(amount) FILTER (step <= k), 0) AS c,
           coalesce(sum(amount) FILTER (step <= k + 1), 0) AS next_c, k < latest AS is_observed
    FROM (SELECT *, unnest(range(1, latest + 1)) AS k FROM money) GROUP BY y, cohort, latest, k
),
observed AS (
    SELECT y, k, CASE WHEN sum(c) > 0 THEN sum(next_c)::DOUBLE / sum(c)::DOUBLE ELSE 1 END AS f
    FROM pairs SEMI JOIN (FROM pairs WHERE k <= 12 AND c > 0) USING (y, cohort)
    WHERE is_observed GROUP BY y, k
),
curves AS (
    SELECT y, covar_pop(ln(k), excess) / var_pop(ln(k)) AS b, avg(excess) - b * avg(ln(k)) AS a
    FROM (SELECT *, ln(CASE WHEN f > 1 THEN f - 1 END) AS excess FROM observed WHERE f > 1)
    GROUP BY y HAVING count(*) > 1
),
factors AS (
    FROM observed UNION ALL
    SELECT y, k, 1 + exp(a) * pow(k, b)
    FROM (FROM curves, range(1, 120) t(k) WHERE b < -1) ANTI JOIN observed USING (y, k)
),
valued AS (
    SELECT *, paid * coalesce(
        (SELECT product(f) FROM factors WHERE factors.y = m.y AND k >= latest), 1) AS ultimate
    FROM (SELECT y, cohort, latest, sum(amount) AS paid FROM money GROUP BY ALL) m
)"""

UNPAID_CLAIM_LIABILITY_SQL = f"""
WITH {_LIABILITY_CTE}, {REPORTS_CTE},
members AS (
    SELECT report_date AS cohort, sum(enrollment) AS total FROM dated GROUP BY ALL HAVING total > 0
)
SELECT cohort, latest AS latest_period, paid::DECIMAL(22, 2) AS paid_amount,
       ultimate AS ultimate_amount, ultimate - paid AS unpaid_amount,
       ultimate / total AS cost_per_member_month
FROM valued LEFT JOIN members USING (cohort) WHERE y = 2026"""

LIABILITY_ROLL_FORWARD_SQL = f"""
WITH {_LIABILITY_CTE},
years AS (
    SELECT y, year(cohort)::INT AS incurred_year, sum(paid) AS paid, sum(ultimate - paid) AS unpaid
    FROM valued GROUP BY ALL
)
SELECT c.y - 1 AS calendar_year, c.incurred_year, coalesce(o.unpaid, 0) AS opening_liability,
       c.paid - coalesce(o.paid, 0) + c.unpaid - opening_liability AS incurred_amount,
       (c.paid - coalesce(o.paid, 0))::DECIMAL(22, 2) AS paid_in_year,
       c.unpaid AS closing_liability
FROM years c LEFT JOIN years o ON o.y = c.y - 1 AND o.incurred_year = c.incurred_year
WHERE c.y > 2021"""

CLAIM_RUN_OFF_SQL = f"""
WITH {_chain_ladder_cte()},
ahead AS (
    SELECT (cohort + to_months(k))::DATE AS check_month,
           paid * (f - 1) * coalesce((SELECT product(e.f) FROM factors e
                                      WHERE e.k >= latest AND e.k < s.k), 1) AS expected
    FROM diagonal JOIN factors s ON k >= latest
)
SELECT check_month, count(*) AS cohorts, sum(expected) AS expected_count FROM ahead GROUP BY ALL"""

CALENDAR_MONTH_EFFECTS_SQL = f"""
WITH {_chain_ladder_cte()}
SELECT (cohort + to_months(k))::DATE AS check_month, sum(next_c - c)::BIGINT AS actual,
       sum(c * (f - 1)) AS expected, actual / nullif(expected, 0) AS ratio
FROM pairs JOIN factors USING (k) GROUP BY 1"""
