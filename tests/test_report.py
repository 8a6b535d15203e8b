"""Compare the report for the worked example with hand-calculated values."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lagbook import column_count, frequency_triangle
from lagbook.operators import exposure, triangle
from lagbook.operators.payments import first_paid_claims
from lagbook.operators.scope import apply_scope
from lagbook.plans.triangles import frequency_rates
from tests.books import WORKED_EXAMPLE

pytestmark = pytest.mark.side_by_side

AS_OF = datetime(2020, 6, 15)

# January's lives are (100 + 110 + 110 * 10) + (30 + 30 * 12). March has no exposure, so it shows raw counts.
EXPECTED = {
    "01/01/2020": (1700, "0.59 0.59 2.35 2.35 2.35"),
    "02/01/2020": (320, "0.00 3.13 3.13 3.13"),
    "03/01/2020": (None, "0.00 2.00 2.00"),
    "04/01/2020": (100, "10.00 10.00"),
}


def run(book, as_of=AS_OF, **options):
    """Run the report and return each cohort's lives and non-null cells, in report order."""
    rows_by_cohort = {}
    for cohort, lives, *cells in frequency_triangle(
        *book.report_tables, as_of=as_of, **options
    ).collect():
        non_null_cells = [cell for cell in cells if cell is not None]
        assert cells[: len(non_null_cells)] == non_null_cells
        rows_by_cohort[cohort] = (lives, " ".join(map(str, non_null_cells)))
    return rows_by_cohort


def with_old_claim(make_book, *check_dates):
    """Build the worked example plus one claim incurred in December 2017 for each check date."""
    submission_ids = range(20, 20 + len(check_dates))
    extra_rows = {
        "submissions": [(submission_id, 1) for submission_id in submission_ids],
        "claims": [(submission_id, "2017-12-01") for submission_id in submission_ids],
        "payment_requests": [
            (n * 10, n, 1, check_date)
            for n, check_date in zip(submission_ids, check_dates)
        ],
    }
    return make_book(
        **{name: WORKED_EXAMPLE[name] + rows for name, rows in extra_rows.items()}
    )


def with_february_tiers(make_book, tiers, **tables):
    reports = WORKED_EXAMPLE["enrollment_reports"]
    updated_reports = [(*row[:3], *tiers) if row[0] == 3 else row for row in reports]
    return make_book(enrollment_reports=updated_reports, **tables)


def test_worked_example(make_book):
    assert list(run(make_book()).items()) == list(EXPECTED.items())


def test_report_is_sorted_by_date_and_includes_period_28(make_book):
    actual = run(with_old_claim(make_book, "2020-03-10"))
    assert list(actual.items()) == [
        ("12/01/2017", (None, "0.00 " * 27 + "1.00")),
        *EXPECTED.items(),
    ]


def test_cohort_paid_only_after_horizon_is_omitted_but_can_carry_over(make_book):
    book = with_old_claim(make_book, "2020-04-10")
    assert run(book) == EXPECTED
    expected_with_carryover = EXPECTED | {
        "01/01/2020": (1700, "1.18 1.18 2.94 2.94 2.94")
    }
    assert run(book, carry_first_cohort=True) == expected_with_carryover


def test_first_cohort_with_two_cells_does_not_carry_over(make_book):
    book = with_old_claim(make_book, "2020-04-10", "2020-05-10")
    assert run(book, carry_first_cohort=True) == EXPECTED


def test_period_is_reported_only_after_month_end(make_book):
    book = make_book()
    truncated = {
        cohort: (lives, cells.rpartition(" ")[0])
        for cohort, (lives, cells) in EXPECTED.items()
    }
    assert run(book, datetime(2020, 6, 1)) == truncated
    assert run(book, datetime(2020, 6, 1, 0, 0, 1)) == EXPECTED


def test_custom_options_with_current_time_as_valuation_date(make_book):
    assert run(make_book(), as_of=None, horizon=2, per=100, unknown_term_extra=9) == {
        "01/01/2020": (1700, "0.06 0.06"),
        "02/01/2020": (320, "0.00 0.31"),
        "03/01/2020": (None, "0.00 2.00"),
        "04/01/2020": (10, "10.00 10.00"),
    }


def test_scope_filters_claims_but_not_lives(make_book):
    book = make_book()
    expected = EXPECTED | {"01/01/2020": (1700, "0.59 0.59 1.76 1.76 1.76")}
    del expected["04/01/2020"]
    assert (
        run(book, scope=book["policies"], predicate=F.col("segment") == "A") == expected
    )
    sql_predicate = "segment = :wanted AND segment RLIKE '[A-Z]{1}'"
    assert run(book, predicate=sql_predicate, parameters={"wanted": "A"}) == expected


def test_parameter_binding_prevents_sql_injection(make_book):
    # The SQL injection payload is synthetic test data.
    assert (
        run(make_book(), predicate="segment = :s", parameters={"s": "A' OR '1' = '1"})
        == {}
    )


def test_duplicate_policy_in_scope_counts_twice_unless_deduplicated(make_book):
    book = make_book(
        query_scopes=[(1, policy_id) for policy_id in (1, 2, 3, 4, 4, None)]
    )
    scope_df = book["query_scopes"]
    assert run(book, scope=scope_df, predicate=" ") == EXPECTED | {
        "04/01/2020": (100, "20.00 20.00")
    }
    assert run(book, scope=scope_df, dedupe_scope=True) == EXPECTED
    claims_df = first_paid_claims(*book.claim_tables)
    assert apply_scope(claims_df, scope_df).count() == 8
    assert apply_scope(claims_df, scope_df, dedupe_scope=True).count() == 7


def test_scope_is_applied_after_selecting_first_check(make_book):
    book = make_book(
        payment_requests=[(11, 1, 2, "2020-01-25"), (12, 1, 1, "2020-03-05")]
    )
    assert run(book, predicate="policy_id = 1") == {}


def test_zero_lives_raises_unless_strict_exposure_is_enabled(
    spark, make_book, configure
):
    configure({"spark.sql.ansi.enabled": "false"})
    book = with_february_tiers(make_book, (0, 0, 0, 0))
    with pytest.raises(
        PySparkException, match=f"{triangle.ZERO_LIVES_MESSAGE}: 2020-02-01"
    ):
        run(book)
    with pytest.raises(PySparkException, match=triangle.ZERO_LIVES_MESSAGE):
        frequency_rates(spark, book.location).count()
    empty_rows = {"02/01/2020": (0, ""), "03/01/2020": (None, "")}
    assert run(book, strict_exposure=True) == EXPECTED | empty_rows


def test_zero_lives_raises_even_for_month_omitted_from_report(make_book):
    payments = [(11, 1, 1, "2020-01-25"), (41, 4, 1, "2025-03-02")]
    with pytest.raises(PySparkException, match=triangle.ZERO_LIVES_MESSAGE):
        run(with_february_tiers(make_book, (0, 0, 0, 0), payment_requests=payments))


def test_zero_lives_is_allowed_in_month_without_paid_claims(make_book):
    book = with_february_tiers(
        make_book, (0, 0, 0, 0), payment_requests=[(11, 1, 1, "2020-01-25")]
    )
    assert list(run(book)) == ["01/01/2020"]


def test_month_with_only_incomplete_enrollment_reports_shows_zeros(make_book):
    book = with_february_tiers(make_book, (1, 1, 1, None))
    assert run(book) == EXPECTED | {"02/01/2020": (None, "0.00 0.00 0.00 0.00")}


def test_all_enrollment_rows_in_latest_month_are_projected(make_book):
    reports = WORKED_EXAMPLE["enrollment_reports"]
    book = make_book(enrollment_reports=[*reports, reports[1]])
    assert run(book) == EXPECTED | {"01/01/2020": (2910, "0.34 0.34 1.37 1.37 1.37")}
    exposure_df = exposure.cohort_exposure(
        exposure.project_enrollment(*book.exposure_tables)
    )
    assert [row[1:] for row in sorted(exposure_df.collect())] == [
        (2, 2910),
        (1, 320),
        (1, 100),
    ]


def test_empty_report_has_thirty_columns(make_book):
    report_df = frequency_triangle(
        *make_book(payment_requests=[]).report_tables, as_of=AS_OF
    )
    assert (report_df.count(), column_count(report_df)) == (0, 30)


def test_fill_forward_ignores_nulls(spark):
    cells_df = spark.sql(
        "VALUES (1, 2, 5), (1, 3, NULL), (1, 5, 7) AS t(cohort, period, v)"
    )
    filled_df = triangle.fill_forward(cells_df, "v", horizon=6).orderBy("period")
    assert [row.v for row in filled_df.collect()] == [0, 5, 5, 5, 7, 7]
