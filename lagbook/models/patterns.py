"""Clustering of policies by claim payment speed."""

import json
import math
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagbook.functions.measures import total
from lagbook.functions.months import local_timestamp_literal
from lagbook.sources.workspace import materialize

PERIODS = 12

_CONVERGENCE_TOLERANCE = 1e-3


def development_patterns(
    claims: DataFrame, cutoff: date, min_claims: int = 10
) -> DataFrame:
    """Return each policy's ``pattern``: cumulative paid claim shares for periods 1 to ``PERIODS``.

    Includes only cohorts before ``cutoff`` and policies with at least ``min_claims`` claims.
    """
    period, weight = F.col("period"), F.col("weight")
    is_mature = F.col("cohort") < local_timestamp_literal(cutoff)
    eligible_claims = claims.filter(
        F.col("policy_id").isNotNull() & is_mature & (period <= PERIODS)
    )
    shares = [
        total(F.when(period <= k, weight)) / F.sum(weight)
        for k in range(1, PERIODS + 1)
    ]
    patterns = eligible_claims.groupBy("policy_id").agg(
        F.sum(weight).alias("claim_count"), F.array(*shares).alias("pattern")
    )
    return patterns.filter(F.col("claim_count") >= min_claims)


def cluster_patterns(
    patterns: DataFrame, n_clusters: int = 3, max_passes: int = 500
) -> DataFrame:
    """Assign each pattern a ``cluster_number`` by k-means, with 1 the fastest-paying cluster.

    Patterns differ mostly in speed, so clusters are initialized from speed quantiles. Unlike
    random initialization, this avoids wasting a cluster on a few outliers. Each iteration is one
    aggregation that collects only the centroids. Empty clusters are reseeded with the pattern
    farthest from its nearest centroid. Raises ``ArithmeticError`` if the centroids do not converge
    within ``max_passes``.
    """
    patterns = materialize(patterns, "patterns")
    speed = _array_sum(F.col("pattern"))
    fractions = [i / n_clusters for i in range(1, n_clusters)]
    quantiles = patterns.agg(F.percentile_approx(speed, fractions)).first()[0] or []
    cluster = sum(((speed > quantile).cast("int") for quantile in quantiles), F.lit(0))
    means = F.array(*(F.avg(F.col("pattern")[i]) for i in range(PERIODS)))

    def compute_centroids(assignment: Column) -> dict[int, list[float]]:
        assigned = patterns.withColumn("cluster", assignment)
        return dict(sorted(assigned.groupBy("cluster").agg(means).collect()))

    centroids = compute_centroids(cluster)
    for iteration in count() if centroids else ():
        if iteration == max_passes:
            raise ArithmeticError(f"the clusters did not settle in {max_passes} passes")
        previous = _reseed_empty_clusters(
            list(centroids.values()), patterns, n_clusters
        )
        distances = _squared_distances(previous)
        cluster = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
        centroids = compute_centroids(cluster)
        if all(
            math.dist(centroid, previous[label]) < _CONVERGENCE_TOLERANCE
            for label, centroid in centroids.items()
        ):
            break
    fastest_first = sorted(centroids, key=lambda label: -sum(centroids[label]))
    cluster_number = F.array_position(
        F.lit(fastest_first).cast("array<int>"), cluster
    ).cast("int")
    return patterns.withColumn("cluster_number", cluster_number).drop("pattern")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _squared_distances(centroids: list[list[float]]) -> Column:
    """Return the squared Euclidean distance from a pattern to each centroid."""

    def squared_distance(centroid: Column) -> Column:
        return _array_sum(
            F.zip_with("pattern", centroid, lambda a, b: (a - b) * (a - b))
        )

    return F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"),
        squared_distance,
    )


def _reseed_empty_clusters(
    centroids: list[list[float]], patterns: DataFrame, n_clusters: int
) -> list[list[float]]:
    while len(centroids) < n_clusters:
        squared_error = F.array_min(_squared_distances(centroids))
        farthest = (
            patterns.filter(squared_error > _CONVERGENCE_TOLERANCE**2)
            .agg(F.max_by("pattern", squared_error))
            .first()[0]
        )
        if farthest is None:
            break
        centroids = [*centroids, farthest]
    return centroids
