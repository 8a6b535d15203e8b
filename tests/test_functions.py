from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lagbook.functions import labels, measures, months


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def day(iso_date):
    return F.lit(date.fromisoformat(iso_date))


def test_month_diff_counts_calendar_boundaries(spark):
    assert evaluate(
        spark,
        months.calendar_month_diff(day("2020-01-31"), day("2020-02-01")),
        months.calendar_month_diff(day("2020-01-01"), day("2020-01-31")),
        months.calendar_month_diff(day("2020-01-01"), day("2019-12-31")),
    ) == [1, 0, -1]


def test_contract_end_uses_start_day_clamped_to_month_end(spark):
    assert evaluate(
        spark,
        months.contract_end(day("2020-01-15"), F.lit(12)),
        months.contract_end(day("2020-01-31"), F.lit(1)),
        months.contract_end(day("2020-01-01"), F.lit(0)),
    ) == [date(2021, 1, 14), date(2020, 2, 28), date(2019, 12, 31)]


def test_placeholder_months_return_null_without_raising(spark):
    year_months = [(2020, 2), (2020, 0), (2020, 13), (0, 1), (10000, 1)]
    actual = evaluate(
        spark, *(months.calendar_month(F.lit(y), F.lit(m)) for y, m in year_months)
    )
    assert actual == [date(2020, 2, 1), None, None, None, None]


def test_month_is_complete_strictly_after_next_month_starts(spark):
    assert evaluate(
        spark,
        months.last_completed_month(datetime(2020, 6, 1)),
        months.last_completed_month(datetime(2020, 6, 1, 0, 0, 0, 1)),
    ) == [date(2020, 4, 1), date(2020, 5, 1)]


def test_valuation_cutoff_at_midnight_is_exclusive(spark):
    valuations = months.month_starts(date(2020, 10, 9), date(2021, 1, 1), step=3)
    assert valuations == [date(2020, 10, 1), date(2021, 1, 1)]
    timestamps = [
        datetime(2020, 9, 30, 23, 59),
        datetime(2020, 10, 1),
        datetime(2021, 1, 1),
    ]
    indexes = [
        months.next_valuation_index(months.local_timestamp_literal(ts), valuations)
        for ts in timestamps
    ]
    assert evaluate(spark, *indexes) == [0, 1, 2]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rates_round_half_away_from_zero(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = spark.sql(
        "VALUES (1L, 320L), (1L, -320L), (1L, 0L), (9000000000000L, 7L) AS t(n, e)"
    )
    actual = [row[0] for row in df.select(measures.rate("n", "e")).collect()]
    assert actual == [
        Decimal("3.13"),
        Decimal("-3.13"),
        None,
        Decimal("1285714285714285.71"),
    ]


def test_categories_and_labels(spark):
    assert evaluate(
        spark,
        labels.normalize_category(F.lit(" Retail ")),
        labels.normalize_category(F.lit("  ")),
        labels.format_month_label(day("1900-02-01")),
        labels.parse_month_label(F.lit("02/01/1900")),
    ) == ["retail", "unknown", "02/01/1900", date(1900, 2, 1)]
