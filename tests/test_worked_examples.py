"""Test job output against hand-calculated rows, using the example dataset with small overrides."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from lagbook.plans import JOBS
from tests.books import WORKED_EXAMPLE
from tests.support import assert_same_rows

pytestmark = pytest.mark.side_by_side

JAN, FEB, MAR, APR = (date(2020, month, 1) for month in range(1, 5))
MID_APRIL = datetime(2020, 4, 15)
MID_MAY = datetime(2020, 5, 15)
JANUARY_CLAIMS = [(claim_id, "2020-01-10") for claim_id in (1, 2, 3)]


@pytest.fixture
def run(spark, make_book):
    """Return a job runner. List kwargs override example tables; other kwargs are job options."""

    def run_job(job_name, **kwargs):
        tables = {
            key: kwargs.pop(key)
            for key in list(kwargs)
            if isinstance(kwargs[key], list)
        }
        return JOBS[job_name](spark, make_book(**tables).location, **kwargs)

    return run_job


def assert_result_rows(result_df, *expected_rows):
    assert_same_rows(result_df.collect(), expected_rows)


def members(*entries):
    """Build enrollment report rows from ``(policy, year, month, members)`` tuples."""
    return [(*entry, 0, 0, 0) for entry in entries]


def test_policy_exposure(run):
    assert_result_rows(
        run(
            "policy_exposure",
            policies=[*WORKED_EXAMPLE["policies"], (5, "2020-01-01", 12)],
        ),
        (1, 2, 10, 210, 1100),
        (2, 1, 12, 30, 360),
        (3, 3, -1, 320, 0),
        (4, 1, None, 1, 99),
        (5, 0, None, 0, 0),
    )


def test_earned_exposure_forward_fills_missing_or_incomplete_months(run):
    assert_result_rows(
        run("earned_exposure"),
        (JAN, 2, 2, 130, 0),
        (FEB, 3, 2, 410, 30),
        (MAR, 3, 0, 0, 440),
        *((date(2020, month, 1), 2, 0, 0, 140) for month in range(4, 13)),
        (date(2021, 1, 1), 1, 0, 0, 30),
    )


def test_member_day_exposure_counts_covered_days_and_peaks_on_contract_overlap(run):
    policies = [
        (1, "2020-01-31", 1),
        (2, "2020-02-28", 1),
        (3, "2020-05-10", 12),
        (4, None, 12),
    ]
    reports = members(
        (1, 2020, 1, 10), (2, 2020, 2, 5), (2, 2020, 3, -2), (3, 2020, 6, 9)
    )
    assert_result_rows(
        run(
            "member_day_exposure",
            as_of=MID_MAY,
            policies=policies,
            enrollment_reports=reports,
        ),
        (JAN, 1, 10, 10 / 31, 10),
        (FEB, 28 + 2, 280 + 10, 10.0, 15),
        (MAR, 27, -54, -54 / 31, -2),
        (date(2020, 5, 1), 22, 0, 0.0, 0),
    )


def test_attribution_effects_sum_to_annual_frequency_change(run):
    # Frequency rises from 2 to 4 claims per 200 member-months. Policy 2 renews policy 1.
    paid_claims = [
        (1, 1, 2020),
        (2, 3, 2020),
        (3, 2, 2021),
        (4, 2, 2021),
        (5, 4, 2021),
        (6, 4, 2021),
    ]
    payments = [
        (n, n, policy_id, f"{year}-12-31")
        for n, policy_id, year in [*paid_claims, (7, 1, 2021)]
    ]
    assert_result_rows(
        run(
            "frequency_change_attribution",
            policies=[(1,), (2, None, None, None, 1), (3,), (4,)],
            enrollment_reports=members(
                *(
                    (1, 2020, 1, 100),
                    (3, 2020, 1, 100),
                    (2, 2021, 1, 160),
                    (4, 2021, 1, 40),
                ),
                *((3, 2021, 1, 0), (4, 2023, 1, 50)),
            ),
            claims=[(n, f"{year}-01-01") for n, _, year in paid_claims]
            + [(7, "2020-12-31")],
            payment_requests=payments,
        ),
        (2021, 1, "continuing", 2.5 * 0.65, 0.3 * (11.25 - 15)),
        (2021, 3, "lapsed", 0.0, 0.5 * (15 - 10)),
        (2021, 4, "new", 0.0, 0.2 * (50 - 15)),
    )


def test_enrollment_gaps_end_at_any_report(run):
    assert_result_rows(
        run(
            "enrollment_gaps",
            enrollment_reports=[(1, 2020, 1), (1, 2020, 6), (3, 2020, 3)],
        ),
        (1, FEB, date(2020, 5, 1), 4),
        (1, date(2020, 7, 1), date(2020, 12, 1), 6),
        (2, JAN, date(2021, 1, 1), 13),
        (3, FEB, FEB, 1),
    )


def test_tier_mix_drops_only_the_null_tier(run):
    reports = [
        (1, 2020, 1, 5, 1, None, 2),
        (None, 2020, 1, 2),
        (1, 2020, 2, 3, -3),
        (1, 0, 0, 9),
    ]
    assert_result_rows(
        run("tier_mix", enrollment_reports=reports),
        (JAN, "tier1", 2, 7, 0.7),
        (JAN, "tier2", 1, 1, 0.1),
        (JAN, "tier4", 1, 2, 0.2),
        (FEB, "tier1", 1, 3, None),
        (FEB, "tier2", 1, -3, None),
    )


def test_exposure_restatement_excludes_reports_received_exactly_at_cutoff(run):
    reports = [
        (1, 2024, 11, 10, 0, 0, 0, "2024-12-31 23:59:59"),
        (1, 2024, 12, 20, 0, 0, 0, "2025-01-01 00:00"),
    ]
    assert_result_rows(
        run(
            "exposure_restatement",
            policies=[(1, "2024-07-01", 12)],
            enrollment_reports=reports,
        ),
        (date(2025, 1, 1), date(2024, 7, 1), 10 + 7 * 10, 30 + 6 * 20, 70),
        (date(2026, 1, 1), date(2024, 7, 1), 150, 150, 0),
    )


def test_payment_sequence_counts_duplicates_and_breaks_ties_by_request_id(run):
    assert_result_rows(
        run("payment_sequence").filter("submission_id IN (1, 2, 3, 6, 11)"),
        (1, 1, 11, 1, datetime(2020, 1, 25), 1, None),
        (1, 2, 12, 1, datetime(2020, 3, 5), 1, 40),
        (2, 1, 22, 2, datetime(2020, 3, 1), 1, None),
        (3, 1, 31, 1, datetime(2020, 3, 20), 2, None),
        (6, 1, 61, 3, datetime(2020, 4, 3), 1, None),
        (6, 2, 62, 3, datetime(2020, 4, 3), 1, 0),
    )


def test_top_claimants_breaks_ties_by_id_and_computes_share_of_all_claims(run):
    assert_result_rows(
        run("top_claimants", top=2),
        (1, 1, 103, 2, 0.5),
        (1, 2, 101, 1, 0.25),
        (2, 1, 102, 1, 1.0),
        (3, 1, 105, 1, 0.5),
        (3, 2, 106, 1, 0.5),
        (4, 1, 107, 1, 1.0),
    )


def test_claim_episode_is_not_split_by_gap_of_exactly_30_days(run):
    claim_dates = ["2020-01-01", "2020-01-31", "2020-01-31", "2020-03-02", "2020-03-03"]
    submissions = list(enumerate([7, 7, 7, 7, None]))
    assert_result_rows(
        run(
            "claim_episodes",
            claims=list(enumerate(claim_dates)),
            submissions=submissions,
        ),
        (7, JAN, date(2020, 1, 31), 3),
        (7, date(2020, 3, 2), date(2020, 3, 2), 1),
    )


def test_deductible_applies_per_policy_year_to_deduplicated_payments_net_of_refunds(
    run,
):
    layers_df = run(
        "stop_loss_layers",
        deductibles=(50, 100),
        policies=[(1, "2020-07-01", 24)],
        submissions=[(1, 7), (2, 7), (3, 7)],
        claims=[(1, "2021-06-30"), (2, "2021-07-01"), (3, "2022-09-01")],
        payment_requests=[
            (11, 1, 1, "2021-08-01", "150", "2021-08-01"),
            (11, 1, 1, "2021-08-01", "150", "2021-11-01"),
            (12, 1, 1, "2021-09-01", "-30"),
            (21, 2, 1, "2021-08-01", "80"),
            (22, 2, 1, None, "999"),
            (31, 3, 1, "2022-10-01", "20"),
        ],
    )
    assert_result_rows(
        layers_df, (50, 2, 2, 70 + 50, 120 / 220), (100, 2, 1, 20, 20 / 220)
    )


def test_earned_frequency_triangle_divides_by_members_in_force(run):
    assert_result_rows(
        run("earned_frequency_triangle", as_of=MID_MAY).select(
            "lives", "p1", "p2", "p3"
        ),
        (130, D("7.69"), D("7.69"), D("30.77")),
        (440, 0, D("2.27"), D("2.27")),
        (440, 0, D("4.55"), None),
        (140, D("7.14"), None, None),
    )


def test_triangle_extent_counts_claims_within_and_beyond_horizon(run):
    payments = [
        (1, 1, 1, "2022-04-30"),
        (2, 2, 1, "2022-05-01"),
        (5, 5, 1, "2020-02-20"),
    ]
    assert_result_rows(
        run("triangle_extent", payment_requests=payments), (2, 3, JAN, MAR, 0, 29, 1, 1)
    )


def test_development_calendar_starts_at_cohort_month(run):
    months = [date(2020 + offset // 12, offset % 12 + 1, 1) for offset in range(28)]
    expected_rows = [(JAN, period, month) for period, month in enumerate(months, 1)]
    assert_result_rows(
        run("development_calendar", claims=JANUARY_CLAIMS), *expected_rows
    )


def test_pivot_periods_keeps_incremental_counts_and_nulls(run):
    expected_rows = [
        (JAN, 1, None, 3),
        (FEB, None, 1, None),
        (MAR, None, 1, None),
        (APR, 1, None, None),
    ]
    assert_result_rows(
        run("pivot_periods"), *(row + (None,) * 25 for row in expected_rows)
    )


def test_average_frequency_curve_uses_cohorts_with_exposure_that_reached_each_period(
    run,
):
    assert_result_rows(
        run("average_frequency_curve", as_of=MID_MAY),
        (1, 3, 2120, 2, D("0.94")),
        (2, 2, 2020, 2, D("0.99")),
        (3, 2, 2020, 5, D("2.48")),
        (4, 1, 1700, 4, D("2.35")),
    )


def test_policy_triangles_defer_early_payment_to_next_payment_period(run):
    assert_result_rows(
        run("policy_triangles", as_of=MID_MAY).select(
            "policy_id", "cohort", "p1", "p2", "p3"
        ),
        (1, JAN, 1, 1, 3),
        (1, FEB, 0, 1, 1),
        (2, JAN, 0, 0, 1),
        (3, MAR, 0, 2, None),
        (4, APR, 1, None, None),
    )


def test_segment_frequency_triangles_divide_by_segment_members(run):
    assert_result_rows(
        run("segment_frequency_triangles", as_of=MID_APRIL),
        ("a", JAN, 1, 100, 1, 10),
        ("a", JAN, 2, 100, 1, 10),
        ("a", JAN, 3, 100, 3, 30),
        ("a", FEB, 1, 410, 0, 0),
        ("a", FEB, 2, 410, 1, D("2.44")),
        ("a", MAR, 1, 0, 1, None),
        ("b", JAN, 1, 30, 0, 0),
        ("b", JAN, 2, 30, 0, 0),
        ("b", JAN, 3, 30, 1, D("33.33")),
    )


def test_underwriting_month_triangle_groups_claims_by_policy_effective_month(run):
    assert_result_rows(
        run("underwriting_month_triangle", as_of=MID_APRIL),
        (JAN, 1, 1700, 1, D("0.59")),
        (JAN, 2, 1700, 1, D("0.59")),
        (JAN, 3, 1700, 5, D("2.94")),
        (FEB, 1, 320, 1, D("3.13")),
        (FEB, 2, 320, 1, D("3.13")),
    )


def test_quarterly_yearly_triangles(run):
    assert_result_rows(
        run("quarterly_yearly_triangles", as_of=datetime(2021, 1, 15)).filter(
            "period <= 2"
        ),
        ("quarter", JAN, 1, 6, 6),
        ("quarter", JAN, 2, 1, 7),
        ("quarter", APR, 1, 1, 1),
        ("quarter", APR, 2, 0, 1),
        ("year", JAN, 1, 8, 8),
    )


def test_paid_amount_triangle_includes_early_payments_duplicates_and_refunds(run):
    payments = [
        (11, 1, 1, "2019-12-20", "10"),
        *[(12, 1, 1, "2020-02-05", "100")] * 2,
        (21, 2, 1, "2020-03-01", "-30"),
        (31, 3, 1, "2020-03-02", None),
    ]
    assert_result_rows(
        run("paid_amount_triangle", as_of=MID_APRIL, payment_requests=payments),
        (JAN, 1, 0, 10, 1, 10.0),
        (JAN, 2, 200, 210, 1, 210.0),
        (JAN, 3, -30, 180, 3, 60.0),
    )


def test_claim_submitted_on_month_boundary_counts_in_new_month(run):
    submissions = [(1, 7, "", "2020-01-31 23:59"), (2, 7, "", "2020-02-01 00:00")]
    submissions.append((3, None, "", "2020-03-05"))
    triangle_df = run(
        "reported_claim_triangle", as_of=MID_APRIL, submissions=submissions
    )
    assert_result_rows(triangle_df, (JAN, 1, 1, 1), (JAN, 2, 2, 1), (JAN, 3, 3, 1))


def small_triangle():
    """Build tables with cumulative claim counts of 4, 6, 9 (Jan); 2, 6 (Feb); and 5 (Mar).

    The development factors are 2 and 1.5, and each month has 100 members.
    """
    incremental_counts = {
        (1, 1): 4,
        (1, 2): 2,
        (1, 3): 3,
        (2, 2): 2,
        (2, 3): 4,
        (3, 3): 5,
    }
    events = list(
        enumerate(
            cell for cell, count in incremental_counts.items() for _ in range(count)
        )
    )
    return {
        "submissions": [(claim_id,) for claim_id, _ in events],
        "claims": [(claim_id, date(2020, month, 5)) for claim_id, (month, _) in events],
        "payment_requests": [
            (n, n, 1, datetime(2020, month, 20)) for n, (_, month) in events
        ],
        "enrollment_reports": members(*((1, 2020, month, 100) for month in (1, 2, 3))),
    }


def test_cape_cod_applies_expected_frequency_to_undeveloped_exposure(run):
    assert_result_rows(
        run("cape_cod_ultimates", as_of=MID_APRIL, **small_triangle()),
        (JAN, 100, 1.0, 9.0),
        (FEB, 100, 2 / 3, 6 + 10 / 3),
        (MAR, 100, 1 / 3, 5 + 20 / 3),
    )


def test_backtest_uses_only_factors_known_at_prior_valuation(run):
    comparison_df = run(
        "actual_versus_expected", as_of=MID_APRIL, months=1, **small_triangle()
    )
    assert_result_rows(comparison_df, (JAN, 2, 3, 0.0, 3), (FEB, 1, 2, 1.0, 4))


def test_tail_fit_requires_at_least_two_development_factors(run):
    tail_df = run("tail_factor_fit", as_of=MID_APRIL, **small_triangle())
    assert_result_rows(
        tail_df,
        *((period, 1 + 1 / period, (period + 1) / 28) for period in range(28, 60)),
    )
    assert_result_rows(
        run("tail_factor_fit", as_of=datetime(2020, 3, 15), **small_triangle())
    )


def test_calendar_month_effects_compare_actual_to_expected_development(run):
    effects_df = run("calendar_month_effects", as_of=MID_APRIL, **small_triangle())
    assert_result_rows(effects_df, (FEB, 2, 4.0, 0.5), (MAR, 7, 5.0, 1.4))


def test_unpaid_claim_liability_includes_period_30_refunds_and_duplicates(run):
    liability_df = run(
        "unpaid_claim_liability",
        as_of=datetime(2022, 7, 15),
        claims=[(1, "2020-01-10"), (2, "2022-06-10"), (3, "1900-01-01")],
        payment_requests=[
            *[(11, 1, 1, "2020-01-20", "100")] * 2,
            (12, 1, 1, "2020-02-20", "-20"),
            (13, 1, 1, "2022-06-20", "40"),
            (21, 2, 1, "2022-06-30", "50"),
            (22, 2, 1, "2022-07-01", "999"),
            (31, 3, 1, "2021-01-01", "1"),
            (32, 3, 1, "2021-02-01", "9"),
        ],
    )
    assert_result_rows(
        liability_df,
        (JAN, 30, 120, 120.0, 0.0, 120 / 130),  # The duplicate payment is counted once.
        (date(2022, 6, 1), 1, 50, 50 * 0.8 * 1.5, 10.0, None),
        (date(1900, 1, 1), 1470, 10, 10.0, 0.0, None),
    )


def test_unpaid_claim_liability_applies_tail_factor_to_oldest_cohort(run):
    payments = [
        (n, 1, 1, f"2020-0{n}-20", D(amount))
        for n, amount in enumerate((100, 100, 50), 1)
    ]
    liability_df = run(
        "unpaid_claim_liability",
        as_of=MID_APRIL,
        last_period=5,
        payment_requests=payments,
    )
    assert_result_rows(
        liability_df.select("ultimate_amount"), (250 * (1 + 1 / 3**2) * (1 + 1 / 4**2),)
    )


def test_liability_roll_forward_reports_adverse_development_and_current_year_incurred(
    run,
):
    roll_forward_df = run(
        "liability_roll_forward",
        last_year=2021,
        claims=[(1, "2020-11-10"), (2, "2020-12-10"), (3, "2021-12-10")],
        payment_requests=[
            (11, 1, 1, "2020-11-20", "100"),
            (12, 1, 1, "2020-12-20", "20"),
            (21, 2, 1, "2020-12-20", "100"),
            (22, 2, 1, "2021-01-01", "50"),
            (31, 3, 1, "2021-12-20", "200"),
        ],
    )
    assert_result_rows(
        roll_forward_df,
        (2021, 2020, 20.0, 30.0, 50, 0.0),
        (2021, 2021, 0.0, 270.0, 200, 70.0),
    )


def test_rolling_frequency_trend_excludes_months_outside_12_month_window(run):
    reports = [*WORKED_EXAMPLE["enrollment_reports"], *members((1, 2021, 1, 9))]
    assert_result_rows(
        run("rolling_frequency_trend", enrollment_reports=reports),
        (JAN, 4, 130, 4000 / 130, None),
        (FEB, 5, 540, 5000 / 540, None),
        (APR, 8, 561, 8000 / 561, None),
        (date(2021, 1, 1), 4, 440, 4000 / 440, 130 / 440),
    )


def test_frequency_rollup_includes_all_subtotals(run):
    totals = {
        "a": (6, 530, D("11.32")),
        "b": (2, 31, D("64.52")),
        "ALL": (8, 561, D("14.26")),
    }
    expected_rows = [
        (segment, year, *totals[segment]) for segment in totals for year in (2020, 0)
    ]
    assert_result_rows(run("frequency_rollup"), *expected_rows)


def test_policies_with_equal_frequencies_share_a_rank(run):
    policies = [
        (1, None, 12, "A"),
        (2, None, 12, " a"),
        (3, None, 12, "a"),
        (4, None, 12, ""),
    ]
    reports = members(
        (1, 2020, 1, 200), (2, 2020, 1, 400), (3, 2020, 1, 100), (4, 2020, 1, 30)
    )
    assert_result_rows(
        run("policy_experience", policies=policies, enrollment_reports=reports),
        (1, "a", 200, 4, 20, 2.0, 1),
        (2, "a", 400, 1, D("2.5"), 4.0, 3),
        (3, "a", 100, 2, 20, 1.0, 1),
        (4, "unknown", 30, 1, D("33.33"), 1.0, 1),
    )


def test_credibility_increases_with_exposure(run):
    between_variance = (10 * 0.3**2 + 40 * 0.075**2 - 0.1) / (50 - 1700 / 50)
    z_small, z_large = (
        size * between_variance / (size * between_variance + 0.1) for size in (10, 40)
    )
    assert_result_rows(
        run(
            "policy_credibility",
            enrollment_reports=members((1, 2020, 1, 10), (4, 2020, 1, 40)),
        ),
        (1, 10, 4, z_small, 100 + 300 * z_small),
        (4, 40, 1, z_large, 100 - 75 * z_large),
    )


def test_renewal_number_starts_at_unknown_prior_policy_and_flags_cycles(run):
    policies = [
        (policy_id, None, 12, "", prior_id)
        for policy_id, prior_id in enumerate((99, 1, 2, 4), 1)
    ]
    assert_result_rows(
        run("frequency_by_renewal_number", policies=policies),
        (0, 1, 210, 4, D("19.05")),
        (1, 1, 30, 1, D("33.33")),
        (2, 1, 320, 2, D("6.25")),
        (-1, 1, 1, 1, 1000),
    )


def test_payment_lag_percentiles_are_not_interpolated(run):
    assert_result_rows(
        run("payment_lag_percentiles"),
        (JAN, 3, (15 + 30 + 75) / 3, 30, 75, 75),
        (FEB, 1, 17.0, 17, 17, 17),
        (MAR, 2, 2.0, -18, 22, 22),
        (APR, 1, 28.0, 28, 28, 28),
    )


def test_time_to_payment_curve_right_censors_unpaid_submissions(run):
    received_dates = {
        1: "2020-01-15",
        2: "2020-02-20",
        5: "2020-03-01",
        20: "2026-01-10",
        21: "2025-01-01",
    }
    curve_df = run(
        "time_to_payment_curve",
        submissions=[(n, 7, " Mail", received_dates[n]) for n in received_dates],
    )
    assert_result_rows(curve_df, ("mail", 0, 5, 1, 0.8), ("mail", 10, 3, 2, 0.8 / 3))


def test_open_claim_inventory_valuation_cutoff_is_exclusive(run):
    submissions = [
        (1, 7, "", "2020-01-01"),
        (2, 7, "", "2020-01-02"),
        (3, 7, "", "2020-02-01"),
    ]
    inventory_df = run("open_claim_inventory", submissions=submissions)
    assert_result_rows(
        inventory_df, (FEB, "1-30", 1, 30), (MAR, "1-30", 1, 29), (MAR, "31-90", 1, 59)
    )


def test_payment_link_audit_flags_each_referential_integrity_violation(run):
    assert_result_rows(
        run(
            "payment_link_audit", claims=[*WORKED_EXAMPLE["claims"], (11, "2020-01-01")]
        ),
        (8, True, True, False, 1, datetime(2020, 2, 2), 0),
        (9, True, False, False, 1, datetime(2020, 2, 3), 0),
        (11, False, True, True, 1, datetime(2020, 2, 4), 0),
    )


def test_enrollment_reconciliation_accounts_for_every_report(run):
    assert_result_rows(
        run(
            "enrollment_reconciliation",
            policies=[(1, "2020-01-01"), (2,), (3, "2020-02-01")],
        ),
        ("in_lives", 4, 530),
        ("missing_tier", 1, 250),
        ("no_effective_date", 1, 30),
        ("no_month", 1, 999),
        ("no_policy", 1, 1),
    )


def test_flags_claims_one_day_outside_contract_term(run):
    claim_dates = {
        1: "2020-01-01",
        2: "2020-01-14",
        5: "2020-03-31",
        6: "2020-04-01",
        7: "2020-04-02",
    }
    assert_result_rows(
        run("claims_outside_contract", claims=list(claim_dates.items())),
        (2, 2, date(2020, 1, 14), "before_start", 1),
        (6, 3, APR, "after_end", 1),
        (7, 4, date(2020, 4, 2), "unknown_term", None),
    )


def test_check_volume_windows_start_on_monday_and_count_late_after_168_hours(run):
    payments = [
        (1, 1, 1, "2020-01-05 23:00", "10", "2020-01-12 23:00"),
        (2, 1, 1, "2020-01-06 00:00", None, "2020-01-13 00:00:01"),
        (3, 1, 1, None, "99", "2020-01-06"),
    ]
    assert_result_rows(
        run("stream_check_volume", payment_requests=payments),
        (date(2019, 12, 9), 1, 10, 0),
        *((date(2019, 12, day), 2, 10, 1) for day in (16, 23, 30)),
        (date(2020, 1, 6), 1, 0, 1),
    )


def test_saved_report_reconciliation_compares_published_leak_free_and_corrected_values(
    run,
):
    zero_april_exposure_reports = WORKED_EXAMPLE["enrollment_reports"][:-1] + members(
        (4, 2020, 4, -99)
    )
    cells_df = run(
        "saved_report_reconciliation",
        as_of=MID_MAY,
        saved_queries=[(7, 51), (8, 51)],
        query_scopes=[(7, 2), (7, 2), (7, 3), (7, 4)],
        enrollment_reports=zero_april_exposure_reports,
    )
    assert_result_rows(
        cells_df,
        *((7, JAN, period, 1700, 0, 0, 0, 0) for period in (1, 2)),
        *(
            (7, JAN, period, 1700, D("1.18"), D("1.18"), D("0.59"), D("-0.59"))
            for period in (3, 4)
        ),
        (7, MAR, 1, None, 0, 0, None, None),
        (7, MAR, 2, None, 2 + 2, 2, None, None),
        (7, APR, 1, 0, None, None, None, None),
    )


def test_monthly_report_close_classifies_new_restated_and_withdrawn_cells(run):
    cells_df = run(
        "monthly_report_close",
        opened_at=datetime(2020, 3, 15),
        as_of=MID_APRIL,
        payment_changes=[(1, "D", 41), (2, "I", 23, 2, 2, "2020-02-10")],
        enrollment_feed=[(1, 1, "1-2020,400,0,0,0", "2020-04-01")],
    )
    assert_result_rows(
        cells_df,
        (JAN, 1, 1700, 2000, D("0.59"), D("0.59"), D("0.5"), "restated"),
        (JAN, 2, 1700, 2000, D("0.59"), D("1.18"), 1, "restated"),
        (JAN, 3, 1700, 2000, None, D("2.35"), 2, "new"),
        (FEB, 1, 320, None, 0, None, None, "withdrawn"),
        (FEB, 2, 320, None, None, None, None, "unchanged"),
        (MAR, 1, None, None, None, 0, 0, "new"),
    )
