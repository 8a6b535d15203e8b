"""Fast approximate aggregations with known error, based on sketches and sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lagbook.defaults import HORIZON_MONTHS
from lagbook.functions.measures import sum_columns
from lagbook.functions.months import explode_months, month_start
from lagbook.operators.payments import dated_payments, first_paid_claims
from lagbook.operators.triangle import build_dense_triangle
from lagbook.sources.schemas import DATE, schema_of

SKETCH_SCHEMA = schema_of(check_month=DATE, claimants=BinaryType())

# 2**15 registers take 16 KB and give a standard error of about 0.6%.
_SKETCH_BITS = 15
# A frequent-items sketch of this size has a count error below 0.04% of its input rows.
_TRACKED_POLICIES = 10_000
_MERGE_GROUPS = 512


def claimant_sketches(payments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the claimants paid in each month."""
    payment_months = dated_payments(payments).select(
        "submission_id", month_start("check_date").alias("check_month")
    )
    claimant_submissions = submissions.filter(F.col("participant_id").isNotNull())
    return (
        payment_months.distinct()
        .join(claimant_submissions, "submission_id")
        .groupBy("check_month")
        .agg(F.hll_sketch_agg("participant_id", _SKETCH_BITS).alias("claimants"))
    )


def rolling_claimants(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct claimants for each month in ``sketches`` and its trailing ``months``."""
    windows = sketches.withColumn(
        "window_end",
        explode_months("check_month", F.add_months("check_month", months - 1)),
    )
    month_estimate = F.when(
        F.col("window_end") == F.col("check_month"), F.hll_sketch_estimate("claimants")
    )
    rolling = windows.groupBy("window_end").agg(
        F.max(month_estimate).alias("month_claimants"),
        F.hll_sketch_estimate(F.hll_union_agg("claimants")).alias("rolling_claimants"),
    )
    observed_months = rolling.filter(F.col("month_claimants").isNotNull())
    return observed_months.withColumnRenamed("window_end", "check_month")


def find_frequent_policies(payments: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find policies with about ``min_share`` or more of a year's checks.

    Only frequent-items sketches are shuffled. A two-stage merge keeps any one task from receiving
    all of them. The default finds every policy at 0.5% or more and none below 0.4%.
    """
    checks = payments.filter(
        F.col("check_date").isNotNull() & F.col("policy_id").isNotNull()
    )
    checks = checks.select(
        F.year("check_date").alias("check_year"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        "policy_id",
    )
    partial_sketches = checks.groupBy("check_year", "merge_group").agg(
        F.count("*").alias("checks"),
        F.expr(f"approx_top_k_accumulate(policy_id, {_TRACKED_POLICIES})").alias(
            "sketch"
        ),
    )
    yearly_sketches = partial_sketches.groupBy("check_year").agg(
        *sum_columns("checks"),
        F.expr(f"approx_top_k_combine(sketch, {_TRACKED_POLICIES})").alias("sketch"),
    )
    top_k = 2 * math.ceil(1 / min_share)
    top_policies = yearly_sketches.select(
        "*", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    return top_policies.filter(F.col("count") >= F.col("checks") * min_share).select(
        "check_year",
        F.col("item").alias("policy_id"),
        F.col("count").alias("estimated_checks"),
    )


def sampled_triangle(
    payments: DataFrame,
    submissions: DataFrame,
    claims: DataFrame,
    sampling_factor: int = 10,
    seed: int = 0,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Estimate cumulative counts by incurred year from 1 in ``sampling_factor`` submissions.

    Sampling by a hash of the id is deterministic and allows all three tables to be filtered
    before the shuffle.
    """

    def sample(df: DataFrame, key: str) -> DataFrame:
        return df.filter(
            F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(sampling_factor)) == 0
        )

    paid_claims = first_paid_claims(
        sample(payments, "submission_id"),
        sample(submissions, "submission_id"),
        sample(claims, "claim_id"),
    )
    year = F.year("incurred_date").alias("incurred_year")
    scaled = paid_claims.select(
        year, "period", (F.col("weight") * sampling_factor).alias("weight")
    )
    year_placeholders = claims.select(year, F.lit(1), F.lit(0)).dropna()
    cells = (
        scaled.union(year_placeholders)
        .groupBy("incurred_year", "period")
        .agg(*sum_columns("weight"))
    )
    return build_dense_triangle(
        cells, ["incurred_year"], {"weight": "estimated_count"}, horizon
    ).drop("weight")
