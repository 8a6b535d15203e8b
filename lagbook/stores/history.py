"""Point-in-time triangles for past valuation dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagbook.defaults import HORIZON_MONTHS
from lagbook.functions.measures import sum_columns
from lagbook.functions.months import next_valuation_index, valuation_at
from lagbook.operators.payments import (
    CHECK_ORDER,
    claim_months,
    dated_payments,
    earliest_checks,
)
from lagbook.sources.schemas import DATE, INT, LONG, schema_of
from lagbook.sources.stored import PartitionedTable


def build_triangles_as_of(
    payments: DataFrame,
    submissions: DataFrame,
    claims: DataFrame,
    valuations: Sequence[date],
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Build the incremental triangle at each valuation from checks issued and recorded before it.

    Payments are scanned once regardless of the number of valuations. Each submission is reduced to
    the valuation intervals over which its first payment is unchanged, and only the monthly
    aggregates of those intervals are exploded per valuation.
    """
    valuations = sorted(set(valuations))
    known_at = F.greatest("check_date", "recorded_at")
    checks = dated_payments(payments).withColumns(
        {"known_from": next_valuation_index(known_at, valuations), "weight": F.lit(1)}
    )
    candidates = earliest_checks(
        checks.filter(F.col("known_from") < len(valuations)), ["known_from"]
    )

    submission_window = Window.partitionBy("submission_id").orderBy("known_from")
    check_key = F.struct(*CHECK_ORDER)
    first_checks = candidates.withColumn(
        "leads", check_key == F.min(check_key).over(submission_window)
    ).filter("leads")
    check_window = Window.partitionBy("submission_id", *CHECK_ORDER).orderBy(
        "known_from"
    )
    intervals = first_checks.withColumns(
        {
            "known_until": F.lead("known_from", default=len(valuations)).over(
                submission_window
            )
            - 1,
            "claim_count": F.sum("weight").over(check_window),
        }
    )
    totals = (
        claim_months(intervals.join(submissions, "submission_id", "left_semi"), claims)
        .filter(F.col("period").between(1, horizon))
        .groupBy("cohort", "period", "known_from", "known_until")
        .agg(*sum_columns("claim_count"))
    )
    exploded = totals.withColumn(
        "valuation", F.explode(F.sequence("known_from", "known_until"))
    )
    valuation_date = valuation_at("valuation", valuations).alias("valuation_date")
    return exploded.groupBy(valuation_date, "cohort", "period").agg(
        *sum_columns("claim_count")
    )


def open_history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the table of :func:`build_triangles_as_of` results, partitioned by valuation date."""
    schema = schema_of(valuation_date=DATE, cohort=DATE, period=INT, claim_count=LONG)
    return PartitionedTable(spark, path, schema, "valuation_date")
