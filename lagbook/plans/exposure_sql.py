"""DuckDB reference queries for the enrollment and exposure jobs."""

from lagbook.plans.common_sql import EXPOSURE_CTE, REPORTS_CTE

ENROLLMENT_BASE_SQL = f"WITH {EXPOSURE_CTE} SELECT * EXCLUDE (received_at) FROM base"

ENROLLMENT_PROJECTION_SQL = f"""
WITH {EXPOSURE_CTE}
SELECT policy_id, report_date, enrollment, extra, enrollment + extra AS total_enrollment
FROM projection"""

POLICY_EXPOSURE_SQL = f"""
WITH {EXPOSURE_CTE}
SELECT policy_id, count(report_date) AS reports, min(months_remaining) AS months_remaining,
       coalesce(sum(enrollment), 0)::BIGINT AS reported,
       coalesce(sum(extra) FILTER (enrollment IS NOT NULL), 0)::BIGINT AS projected
FROM policies LEFT JOIN projection USING (policy_id) GROUP BY policy_id"""

COHORT_EXPOSURE_SQL = f"WITH {EXPOSURE_CTE} SELECT * FROM exposure"

_IN_FORCE_CTE = f"""{REPORTS_CTE},
in_force AS (
    SELECT policy_id,
           unnest(generate_series(effective_month, end_date, INTERVAL 1 MONTH))::DATE AS report_date
    FROM terms WHERE months_in_contract > 0
)"""

_FORWARD_FILLED_CTE = f"""{_IN_FORCE_CTE},
months AS (
    SELECT policy_id, report_date, sum(enrollment) AS members
    FROM in_force LEFT JOIN dated USING (policy_id, report_date)
    WHERE report_date <= DATE '2026-01-01' GROUP BY policy_id, report_date
),
carried AS (
    SELECT *, last_value(members IGNORE NULLS)
                  OVER (PARTITION BY policy_id ORDER BY report_date) AS last_members
    FROM months
)"""

EARNED_EXPOSURE_SQL = f"""
WITH {_FORWARD_FILLED_CTE}
SELECT report_date AS calendar_month, count(*) AS policies_in_force,
       count(members) AS policies_reporting,
       coalesce(sum(members), 0)::BIGINT AS reported_members,
       coalesce(sum(last_members) FILTER (members IS NULL), 0)::BIGINT AS carried_members
FROM carried GROUP BY report_date"""

MEMBER_DAY_EXPOSURE_SQL = f"""
WITH {_FORWARD_FILLED_CTE},
days AS (
    SELECT report_date AS calendar_month, report_date + step::INT AS day, count(*) AS policies,
           sum(coalesce(last_members, 0)) AS members
    FROM carried JOIN terms USING (policy_id), range(31) t(step)
    WHERE day <= last_day(report_date) AND day BETWEEN effective_date AND end_date
    GROUP BY ALL
)
SELECT calendar_month, sum(policies)::BIGINT AS policy_days, sum(members)::BIGINT AS member_days,
       sum(members) / day(last_day(calendar_month)) AS member_months,
       max(members)::BIGINT AS peak_members
FROM days GROUP BY calendar_month"""

ENROLLMENT_GAPS_SQL = f"""
WITH {_IN_FORCE_CTE},
missing AS (
    SELECT *, year(report_date) * 12 + month(report_date)
              - row_number() OVER (PARTITION BY policy_id ORDER BY report_date) AS run
    FROM in_force ANTI JOIN dated USING (policy_id, report_date)
    WHERE report_date <= DATE '2025-12-01'
)
SELECT policy_id, min(report_date) AS first_month, max(report_date) AS last_month,
       count(*)::INT AS missing_months
FROM missing GROUP BY policy_id, run"""

TIER_MIX_SQL = f"""
WITH {REPORTS_CTE},
tiers AS (
    SELECT report_date, tier, count(*) AS reports, sum(covered)::BIGINT AS members
    FROM (SELECT report_date, tier1, tier2, tier3, tier4 FROM dated)
    UNPIVOT (covered FOR tier IN (tier1, tier2, tier3, tier4))
    GROUP BY report_date, tier
)
SELECT *, members / nullif(sum(members) OVER (PARTITION BY report_date), 0) AS share FROM tiers"""

EXPOSURE_RESTATEMENT_SQL = f"""
WITH {EXPOSURE_CTE},
valuations AS (SELECT make_date(y, 1, 1) AS valuation_date FROM range(2021, 2027) t(y)),
known AS (
    SELECT *, max(report_date) OVER (PARTITION BY valuation_date, policy_id) AS latest
    FROM base JOIN valuations ON received_at < valuation_date
),
past AS (
    SELECT valuation_date, effective_month,
           sum(enrollment + CASE WHEN months_in_contract IS NULL THEN 99
                                 WHEN report_date = latest AND months_remaining > 0
                                 THEN enrollment * months_remaining
                                 ELSE 0 END)::BIGINT AS lives_then
    FROM known GROUP BY valuation_date, effective_month
)
SELECT valuation_date, effective_month, lives_then, lives AS lives_now,
       lives - lives_then AS restatement
FROM past JOIN exposure USING (effective_month)"""
