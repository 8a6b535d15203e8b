"""Expected claim counts per policy and month.

A Poisson regression estimates a manual rate from segment, season, trend, family share and
contract status. The rate is then credibility-adjusted using the claims experience of the policy
and of the prior policy it renews.
"""

from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagbook.functions.labels import normalize_category
from lagbook.functions.measures import zero_if_null, sum_columns
from lagbook.functions.months import contract_end
from lagbook.models import glm
from lagbook.operators.exposure import complete_reports
from lagbook.sources.workspace import materialize

# Only claims first paid within this many development months are counted.
_MATURITY_MONTHS = 12
# An outlier month's rate must be above or below the median by more than this factor.
_OUTLIER_RATIO = 2.0
_FEATURE_COLUMNS = ("segment", "year", "season", "family_share", "filings", "cover")


def policy_months(
    claims: DataFrame, reports: DataFrame, policies: DataFrame
) -> DataFrame:
    """Return features and ``actual`` first-paid claims per known policy and month with members."""
    join_keys = ["policy_id", "calendar_month"]
    exposure = (
        complete_reports(reports)
        .groupBy("policy_id", F.col("report_date").alias("calendar_month"))
        .agg(
            F.sum("enrollment").alias("member_months"),
            F.count("*").alias("rows"),
            *sum_columns("tier4"),
        )
        .filter(F.col("member_months") > 0)
    )
    paid = (
        claims.filter(F.col("period") <= _MATURITY_MONTHS)
        .groupBy("policy_id", F.col("cohort").alias("calendar_month"))
        .agg(*sum_columns("weight"))
    )
    first_day = F.col("calendar_month")
    last_day = F.last_day("calendar_month")
    start = F.col("effective_date")
    end = contract_end("effective_date", "months_in_contract")
    coverage = (
        F.when((last_day < start) | (first_day > end), "outside")
        .when((first_day < start) | (last_day > end), "partial")
        .otherwise("full")
    )
    family_share = F.try_divide("tier4", "member_months")
    joined = exposure.join(paid, join_keys, "left").join(policies, "policy_id")
    return joined.select(
        *join_keys,
        "prior_policy_id",
        "member_months",
        zero_if_null("weight").alias("actual"),
        normalize_category("segment").alias("segment"),
        F.year("calendar_month").alias("year"),
        F.month("calendar_month").alias("season"),
        (
            F.round(F.least(F.greatest(family_share, F.lit(0)), F.lit(1)) * 20) / 20
        ).alias("family_share"),
        F.least("rows", F.lit(4)).alias("filings"),
        coverage.alias("cover"),
    )


def predict_claim_counts(df: DataFrame, year: int) -> DataFrame:
    """Predict claims for the :func:`policy_months` of ``year``, training only on earlier years."""
    df = materialize(df.filter(F.col("year") <= year), "policy-months")
    is_training = F.col("year") < year
    df = _fit_manual_rates(df.filter(is_training), year).score(df, "manual_rate")
    train_df = df.filter(is_training)
    expected = F.col("member_months") * F.col("manual_rate")

    experience = train_df.groupBy("policy_id").agg(
        *sum_columns("actual"), F.sum(expected).alias("expected")
    )
    experience = materialize(experience, "policy-records")
    credibility_k = _estimate_credibility_constant(experience)

    def select_experience(join_key: str, alias: str) -> DataFrame:
        totals = F.struct("actual", "expected").alias(alias)
        return experience.select(F.col("policy_id").alias(join_key), totals)

    def smoothed_total(measure: str) -> Column:
        return (
            zero_if_null(f"own.{measure}")
            + zero_if_null(f"prior.{measure}")
            + credibility_k
        )

    scored = (
        df.filter(F.col("year") == year)
        .join(select_experience("policy_id", "own"), "policy_id", "left")
        .join(select_experience("prior_policy_id", "prior"), "prior_policy_id", "left")
    )
    predicted = expected * smoothed_total("actual") / smoothed_total("expected")
    return scored.select(
        "policy_id",
        "calendar_month",
        "member_months",
        "actual",
        predicted.alias("predicted"),
    )


def _fit_manual_rates(train_df: DataFrame, year: int) -> glm.Model:
    counts = materialize(
        train_df.groupBy(*_FEATURE_COLUMNS).agg(
            *sum_columns("actual", "member_months")
        ),
        "tallies",
    )
    features = [
        *glm.one_hot_encode("season", range(1, 13)),
        *glm.one_hot_encode("cover", ["outside", "partial"]),
        # Two or three rows in a month are resubmissions that inflate exposure; more are divisions.
        *glm.one_hot_encode("filings", [2, 3]),
        *_outlier_month_features(counts),
        F.col("year") - year,
        F.col("family_share") * 10,
    ]
    return glm.fit_rate(counts, features, ["segment"], "actual", "member_months")


def _outlier_month_features(counts: DataFrame) -> list[Column]:
    """Build an indicator for each outlier month, so it does not bias the trend or seasonality.

    A month must also deviate by over five standard deviations, or noise in a small portfolio
    would flag every month.
    """
    months = (
        counts.groupBy("year", "season")
        .agg(*sum_columns("actual", "member_months"))
        .collect()
    )
    median_rate = median(
        [month.actual / month.member_months for month in months] or [0]
    )
    indicators = []
    for year, season, actual, member_months in months:
        expected = median_rate * member_months
        exceeds_ratio = (
            not expected / _OUTLIER_RATIO <= actual <= expected * _OUTLIER_RATIO
        )
        if exceeds_ratio and abs(actual - expected) > 5 * (expected + 1) ** 0.5:
            # Scale up the indicator so its coefficient is small and incurs little ridge penalty.
            is_this_month = (F.col("year") == year) & (F.col("season") == season)
            indicators.append(F.when(is_this_month, 10).otherwise(0))
    return indicators


def _estimate_credibility_constant(experience: DataFrame) -> float:
    """Estimate the expected claim count at which a policy's experience is 50% credible.

    This is the inverse variance of the ratio of true to manual rates, estimated from Poisson
    overdispersion. Without overdispersion, only very large claim volumes are credible.
    """
    actual = F.col("actual")
    expected = F.col("expected")
    overdispersion = F.sum(((actual - expected) ** 2 - actual) / expected) / F.sum(
        expected
    )
    return 1 / max(experience.agg(zero_if_null(overdispersion)).first()[0], 1e-3)
