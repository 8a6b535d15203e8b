"""Predict when a submission receives its first check."""

from datetime import date, timedelta
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagbook.functions.labels import normalize_category
from lagbook.functions.measures import sum_columns, total
from lagbook.functions.months import local_timestamp_literal
from lagbook.models import glm
from lagbook.operators.skew import skew_aware_join
from lagbook.operators.waiting import open_at_month_starts, with_first_check
from lagbook.sources.workspace import materialize

_GROUP_COLUMNS = ["channel", "claim_type"]
_DELAY_BANDS = 9
_AGE_BANDS = 13
# Number of open submission-months at which a group's payment rate and the prior weigh equally.
_PRIOR_WEIGHT = 30


def intake(submissions: DataFrame, claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Return received submissions with their intake-time features and ``first_check``."""
    received = with_first_check(
        submissions.filter(F.col("received_at").isNotNull()), payments
    )
    delay_days = F.datediff("received_at", "incurred_date")
    delay_band = F.least(F.floor(F.log2(delay_days + 1)), F.lit(_DELAY_BANDS - 1))
    return received.join(
        claims, F.col("claim_id") == F.col("submission_id"), "left"
    ).select(
        "submission_id",
        "received_at",
        *(normalize_category(name).alias(name) for name in _GROUP_COLUMNS),
        F.when(delay_days >= 0, delay_band).alias("delay_band"),
        "first_check",
    )


def predict_slow_payments(
    received: DataFrame, start: date, end: date, slow_after_days: int = 45
) -> DataFrame:
    """Train on :func:`intake` rows before ``start`` and score those in ``[start, end)``.

    A submission is ``slow`` if its first check takes more than ``slow_after_days`` or is never
    issued. The features are channel, claim type and submission delay.
    """
    days_to_payment = F.datediff("first_check", "received_at")
    labelled = received.withColumn(
        "slow", F.coalesce(days_to_payment > slow_after_days, F.lit(True))
    )
    labelled = materialize(
        labelled.filter(F.col("received_at") < local_timestamp_literal(end)), "intake"
    )
    is_training = F.col("received_at") < local_timestamp_literal(start)

    training_groups = labelled.filter(is_training).groupBy(
        *_GROUP_COLUMNS, "delay_band"
    )
    counts = training_groups.agg(
        F.count_if("slow").alias("events"), F.count("*").alias("trials")
    )
    counts = materialize(counts, "tallies")
    features = glm.one_hot_encode("delay_band", range(_DELAY_BANDS))
    model = glm.fit_probability(counts, features, _GROUP_COLUMNS, "events", "trials")
    scored = model.score(labelled.filter(~is_training), "probability")
    return scored.select("submission_id", "slow", "probability")


def forecast_open_claims(
    received: DataFrame, cutoff: date, horizons: tuple[int, ...] = (1, 3, 6)
) -> DataFrame:
    """Estimate the payment probability per horizon for :func:`intake` rows open at ``cutoff``.

    ``cutoff`` must be the first day of a month. The model is a life table of monthly payment
    rates for open submissions, by channel, claim type and age. Compounding those rates over the
    following months ensures that probabilities never decrease as the horizon grows.
    """
    if cutoff.day != 1:
        raise ValueError(f"the cutoff must be the first day of a month, not {cutoff}")
    cutoff_ts = local_timestamp_literal(cutoff)
    history = materialize(received.filter(F.col("received_at") < cutoff_ts), "intake")
    overall_rates, group_rates = _monthly_payment_rates(history, cutoff)

    is_open = F.col("first_check").isNull() | (F.col("first_check") >= cutoff_ts)
    rates = F.coalesce("rates", overall_rates)
    survival_probs = [
        1
        - F.get(
            rates, _age_band(F.datediff(F.add_months(cutoff_ts, month), "received_at"))
        )
        for month in range(max(horizons))
    ]

    def build_forecast(months: int) -> Column:
        is_paid = F.col("first_check") < F.add_months(cutoff_ts, months)
        return F.struct(
            F.lit(months).alias("horizon_months"),
            F.coalesce(is_paid, F.lit(False)).alias("paid"),
            (1 - reduce(mul, survival_probs[:months])).alias("probability"),
        )

    open_submissions = skew_aware_join(
        history.filter(is_open), group_rates, _GROUP_COLUMNS, "left"
    )
    return open_submissions.select(
        "submission_id", F.inline(F.array(*map(build_forecast, horizons)))
    )


def _age_band(days: Column) -> Column:
    """Bucket an age in days on a log scale. The last band covers about 18 months and older."""
    return F.least(F.floor(3 * F.log1p(days / 10)), F.lit(_AGE_BANDS - 1)).cast("int")


def _monthly_payment_rates(
    history: DataFrame, cutoff: date
) -> tuple[Column, DataFrame]:
    """Return an array of overall payment rates by age band, and a table of ``rates`` per group.

    Only months that ended by the cutoff are used, to avoid leakage from later checks.
    """
    life_table = (
        open_at_month_starts(history, None, cutoff - timedelta(days=1), _GROUP_COLUMNS)
        .groupBy(*_GROUP_COLUMNS, _age_band(F.col("age_days")).alias("band"))
        .agg(
            total(F.when(F.col("is_paid_in_month"), F.col("count"))).alias("paid"),
            *sum_columns("count"),
        )
    )
    life_table = materialize(life_table, "life-table")
    band_totals = {
        row.band: row
        for row in life_table.groupBy("band")
        .agg(*sum_columns("paid", "count"))
        .collect()
    }
    overall_rates: list[float] = []
    for band in range(_AGE_BANDS):
        fallback = overall_rates[-1] if overall_rates else 0.5
        overall_rates.append(
            band_totals[band]["paid"] / band_totals[band]["count"]
            if band in band_totals
            else fallback
        )

    def smooth_rate(band: int) -> Column:
        paid, count = (
            total(F.when(F.col("band") == band, F.col(c))) for c in ("paid", "count")
        )
        return (paid + _PRIOR_WEIGHT * overall_rates[band]) / (count + _PRIOR_WEIGHT)

    rates = F.array(*map(smooth_rate, range(_AGE_BANDS)))
    return F.lit(overall_rates), life_table.groupBy(*_GROUP_COLUMNS).agg(
        rates.alias("rates")
    )
