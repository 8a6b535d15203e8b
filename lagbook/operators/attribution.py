"""Attribute year-over-year changes in claim frequency to accounts.

Portfolio frequency is the mean of account frequencies, weighted by share of member-months. Its
change decomposes exactly into the effect of each account's frequency change (*experience*) and
the effect of its share change (*mix*), both evaluated at the midpoint of the two years.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagbook.defaults import RATE_BASE
from lagbook.functions.measures import zero_if_null, sum_columns
from lagbook.operators.experience import MEASURES
from lagbook.sources.workspace import materialize


def account_years(activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum :func:`build_activity` per ``account_id`` and ``year`` with positive member-months."""
    yearly = activity.groupBy("policy_id", F.year("calendar_month").alias("year"))
    by_policy = yearly.agg(*sum_columns(*MEASURES)).join(accounts, "policy_id")
    totals = by_policy.groupBy("account_id", "year").agg(*sum_columns(*MEASURES))
    return totals.filter(F.col("member_months") > 0)


def attribute_changes(account_totals: DataFrame) -> DataFrame:
    """Compute each account's contribution to each yearly change from :func:`account_years`.

    The input must cover both years. A ``new`` or ``lapsed`` account has only a mix effect: its
    share moves from or to zero, and its one observed frequency is used for both years.
    """
    account_totals = materialize(account_totals, "account-years")
    portfolio_totals = account_totals.groupBy("year").agg(*sum_columns(*MEASURES))
    # Portfolio totals have one row per calendar year, so they are safe to broadcast.
    portfolio_yoy = (
        _join_prior_year(portfolio_totals)
        .dropna()
        .toDF("calendar_year", "book_then", "book_now")
    )
    account_yoy = _join_prior_year(account_totals, "account_id").join(
        F.broadcast(portfolio_yoy), "calendar_year"
    )

    def get_frequency(totals: Column) -> Column:
        return RATE_BASE * totals["claim_count"] / totals["member_months"]

    def get_share(period: str) -> Column:
        return zero_if_null(
            F.col(period)["member_months"] / F.col(f"book_{period}")["member_months"]
        )

    prior_freq = get_frequency(F.coalesce("then", "now"))
    current_freq = get_frequency(F.coalesce("now", "then"))
    midpoint = (
        get_frequency(F.col("book_then")) + get_frequency(F.col("book_now"))
    ) / 2
    status = (
        F.when(F.isnull("then"), "new")
        .when(F.isnull("now"), "lapsed")
        .otherwise("continuing")
    )
    return account_yoy.select(
        "calendar_year",
        "account_id",
        status.alias("status"),
        (
            (current_freq - prior_freq) * (get_share("then") + get_share("now")) / 2
        ).alias("experience_effect"),
        (
            (get_share("now") - get_share("then"))
            * ((prior_freq + current_freq) / 2 - midpoint)
        ).alias("mix_effect"),
    )


def _join_prior_year(totals: DataFrame, *keys: str) -> DataFrame:
    """Return prior (``then``) and current (``now``) measures per year, or null where missing."""
    exploded = totals.withColumn("age", F.explode(F.lit([0, 1])))
    period_measures = (
        F.max(F.when(F.col("age") == offset, F.struct(*MEASURES))).alias(period)
        for period, offset in (("then", 1), ("now", 0))
    )
    return exploded.groupBy(
        (F.col("year") + F.col("age")).alias("calendar_year"), *keys
    ).agg(*period_measures)
