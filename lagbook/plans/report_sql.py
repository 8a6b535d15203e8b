"""DuckDB SQL equivalents of the report jobs."""

from lagbook.plans.common_sql import (
    EXPOSURE_CTE,
    FIRST_PAYMENTS_CTE,
    PERIODS_CTE,
    filled_counts_sql,
    period_ended_sql,
    per_thousand_sql,
    pivot_columns_sql,
)
from lagbook.plans.exposure_sql import EARNED_EXPOSURE_SQL

RATE_OR_COUNT_EXPR = f"""
CASE WHEN effective_month IS NULL THEN filled_count::DECIMAL(18, 2)
     ELSE coalesce({per_thousand_sql("filled_count", "lives")}, 0) END"""


def _report_sql(
    counts_query: str,
    value_expr: str = RATE_OR_COUNT_EXPR,
    by: str = "",
    exposure: str = EXPOSURE_CTE,
) -> str:
    return f"""
WITH {FIRST_PAYMENTS_CTE}, {exposure}, {PERIODS_CTE},
counts AS ({counts_query}),
shown AS (
    SELECT {by} cohort, lives, k, CASE WHEN {period_ended_sql("cohort", "k")} THEN {value_expr} END AS cell
    FROM counts LEFT JOIN exposure ON effective_month = cohort
)
SELECT {by} strftime(cohort, '%m/%d/%Y') AS claim_incurred_date, lives, {pivot_columns_sql("cell")}
FROM shown GROUP BY {by} cohort, lives ORDER BY {by} cohort"""


FREQUENCY_TRIANGLE_SQL = _report_sql(filled_counts_sql("firsts", "cohort"))

STRICT_EXPOSURE_TRIANGLE_SQL = _report_sql(
    filled_counts_sql("firsts", "cohort"), per_thousand_sql("filled_count", "lives")
)

_EARNED_EXPOSURE_CTE = f"""
exposure AS (
    SELECT calendar_month AS effective_month, reported_members + carried_members AS lives
    FROM ({EARNED_EXPOSURE_SQL})
)"""

EARNED_FREQUENCY_TRIANGLE_SQL = _report_sql(
    filled_counts_sql("firsts", "cohort"),
    per_thousand_sql("filled_count", "lives"),
    exposure=_EARNED_EXPOSURE_CTE,
)

_SERVICES_CLAIMS_SUBQUERY = """(
    SELECT f.* FROM firsts f JOIN policies USING (policy_id)
    WHERE lower(trim(segment, ' ')) = 'services')"""

SCOPED_FREQUENCY_TRIANGLE_SQL = _report_sql(
    filled_counts_sql(_SERVICES_CLAIMS_SUBQUERY, "cohort")
)

_SAVED_QUERY_CLAIMS_SUBQUERY = """(
    SELECT query_id, user_id, f.*
    FROM saved_queries q
    JOIN query_scopes USING (query_id)
    JOIN policies p USING (policy_id)
    JOIN firsts f USING (policy_id)
    WHERE (coalesce(trim(q.segment, ' '), '') = ''
           OR lower(trim(q.segment, ' ')) = lower(trim(p.segment, ' ')))
      AND (effective_from IS NULL OR effective_date >= effective_from)
      AND (effective_to IS NULL OR effective_date <= effective_to))"""

SAVED_QUERY_TRIANGLES_SQL = _report_sql(
    filled_counts_sql(_SAVED_QUERY_CLAIMS_SUBQUERY, "query_id, user_id, cohort"),
    by="query_id, user_id,",
)

STORED_QUERY_TRIANGLES_SQL = SAVED_QUERY_TRIANGLES_SQL

SQL_REPORT_CALL_SQL = f"""
FROM (SELECT DISTINCT q.query_id, u.user_id FROM saved_queries q, saved_queries u
      WHERE u.user_id IS NOT NULL)
LEFT JOIN ({SAVED_QUERY_TRIANGLES_SQL}) USING (query_id, user_id)"""

_LEGACY_CARRY_COUNTS_QUERY = f"""
    WITH cohorts AS (
        SELECT cohort, count(*) AS n, count(DISTINCT check_month) AS cells,
               row_number() OVER (ORDER BY cohort) AS place
        FROM firsts GROUP BY cohort
    )
    SELECT cohort, k,
           filled_count + CASE WHEN place = 2 AND filled_count > 0
               THEN coalesce((SELECT n FROM cohorts WHERE place = 1 AND cells = 1), 0)
               ELSE 0 END AS filled_count
    FROM ({filled_counts_sql("firsts", "cohort")}) JOIN cohorts USING (cohort)"""

LEGACY_CARRY_TRIANGLE_SQL = _report_sql(_LEGACY_CARRY_COUNTS_QUERY)

SAVED_REPORT_RECONCILIATION_SQL = f"""
WITH {FIRST_PAYMENTS_CTE}, {EXPOSURE_CTE}, {PERIODS_CTE},
listed AS {_SAVED_QUERY_CLAIMS_SUBQUERY},
once AS (FROM (SELECT DISTINCT query_id, policy_id FROM listed) JOIN firsts USING (policy_id)),
cohorts AS (
    SELECT query_id, cohort, row_number() OVER w AS place,
           lag(CASE WHEN count(DISTINCT check_month) = 1 THEN count(*) ELSE 0 END) OVER w AS leak
    FROM listed GROUP BY query_id, cohort WINDOW w AS (PARTITION BY query_id ORDER BY cohort)
),
plain AS ({filled_counts_sql("listed", "query_id, cohort")}),
counts AS (
    SELECT 'plain' AS kind, * FROM plain
    UNION ALL
    SELECT 'leaking', query_id, cohort, k,
           filled_count + CASE WHEN place = 2 AND filled_count > 0 THEN leak ELSE 0 END
    FROM plain JOIN cohorts USING (query_id, cohort)
    UNION ALL
    SELECT 'once', * FROM ({filled_counts_sql("once", "query_id, cohort")})
),
cells AS (
    SELECT *, CASE WHEN lives IS DISTINCT FROM 0 THEN {RATE_OR_COUNT_EXPR} END AS lenient,
           {per_thousand_sql("filled_count", "lives")} AS exact
    FROM counts LEFT JOIN exposure ON effective_month = cohort WHERE {period_ended_sql("cohort", "k")}
)
SELECT query_id, cohort, k AS period, lives, max(lenient) FILTER (kind = 'leaking') AS published,
       max(lenient) FILTER (kind = 'plain') AS without_leak,
       max(exact) FILTER (kind = 'once') AS corrected,
       (corrected - published)::DECIMAL(18, 2) AS difference
FROM cells GROUP BY query_id, cohort, k, lives"""

STAGED_REPORT_RUN_SQL = f"""
WITH {FIRST_PAYMENTS_CTE}, {EXPOSURE_CTE}, cells AS (SELECT DISTINCT cohort, period FROM firsts)
SELECT 'enrollment' AS stage, count(*) AS row_count FROM base
UNION ALL SELECT 'exposure', count(*) FROM exposure
UNION ALL SELECT 'claims', count(DISTINCT submission_id) FROM firsts
UNION ALL SELECT 'cells', count(*) FROM cells
UNION ALL SELECT 'calendar', 28 * count(DISTINCT cohort) FROM cells
UNION ALL SELECT 'aligned', count(*) FROM cells WHERE period BETWEEN 1 AND 28
UNION ALL SELECT 'report', count(DISTINCT cohort) FROM cells WHERE period BETWEEN 1 AND 28"""

REPORT_EXPORT_UNPIVOT_SQL = f"""
WITH {FIRST_PAYMENTS_CTE}, {EXPOSURE_CTE}, {PERIODS_CTE}
SELECT cohort, k AS period, lives, {RATE_OR_COUNT_EXPR} AS frequency
FROM ({filled_counts_sql("firsts", "cohort")}) LEFT JOIN exposure ON effective_month = cohort
WHERE {period_ended_sql("cohort", "k")}"""
