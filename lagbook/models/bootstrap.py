"""Intervals for chain-ladder ultimates, from a policy-level Poisson bootstrap.

Claims from the same employer are correlated, so whole policies are resampled rather than single
claims. Each replicate gives each policy a Poisson(1) weight. The draws are independent, so every
task can weight its own policies and pre-aggregate before the shuffle.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagbook.operators.reserving import chain_ladder, build_development_triangle
from lagbook.operators.triangle import incremental_counts
from lagbook.session import shuffle_partitions

_BASELINE_REPLICATE = 0


def bootstrap_ultimates(
    claims: DataFrame,
    as_of: date | None,
    replicates: int = 200,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    seed: int = 0,
) -> DataFrame:
    """Return each cohort's ``ultimate`` count with bootstrap mean, standard error and percentiles.

    A replicate's ultimate is the actual paid count plus the outstanding count from its own
    completed triangle, so intervals never fall below the paid count and have zero width for mature
    cohorts. Sampling is hash-based, so results are deterministic across reruns and task retries.
    """
    cells = incremental_counts(claims, ["policy_id"])
    # Range-partition before exploding by replicate. This balances the work and keeps the number
    # of distinct aggregation keys per task small.
    num_partitions = shuffle_partitions(claims.sparkSession)
    partitioned = cells.repartitionByRange(
        num_partitions, "cohort", "check_month", "policy_id"
    )
    exploded = partitioned.withColumn(
        "replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates)))
    )
    resampled = incremental_counts(
        exploded.withColumn("weight", F.col("claim_count") * _poisson_weight(seed)),
        ["replicate"],
    )
    completed = chain_ladder(
        build_development_triangle(resampled, as_of, by=["replicate"]), ["replicate"]
    )

    is_baseline = F.col("replicate") == _BASELINE_REPLICATE
    paid = F.max(F.when(is_baseline, F.col("paid")))
    outstanding = F.when(~is_baseline, F.col("outstanding"))
    quantiles = F.percentile(outstanding, [p / 100 for p in percentiles])
    return completed.groupBy("cohort", "latest_period").agg(
        paid.alias("paid_count"),
        F.max(F.when(is_baseline, F.col("ultimate"))).alias("ultimate"),
        F.count(outstanding).alias("replicates"),
        (paid + F.avg(outstanding)).alias("mean_ultimate"),
        F.stddev(outstanding).alias("standard_error"),
        *(
            (paid + quantiles[i]).alias(f"p{p:02d}_ultimate")
            for i, p in enumerate(percentiles)
        ),
    )


def _poisson_weight(seed: int) -> Column:
    """Return a policy's weight in a replicate by applying the inverse Poisson(1) CDF to a hash.

    The baseline replicate gives every policy weight 1. Zero-weight rows are kept, so a cohort
    with no sampled claims counts as zero.
    """
    uniform = F.shiftrightunsigned(
        F.xxhash64("policy_id", "replicate", F.lit(seed)), 32
    )
    weight = F.when(F.col("replicate") == _BASELINE_REPLICATE, 1)
    scaled_cdf = 0.0
    k = 0
    while round(scaled_cdf) < 1 << 32:
        scaled_cdf += (1 << 32) / math.e / math.factorial(k)
        weight = weight.when(uniform < round(scaled_cdf), k)
        k += 1
    return weight
