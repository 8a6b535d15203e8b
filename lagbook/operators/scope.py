"""Operators that restrict a report to selected policies.

A scope is any table with a ``policy_id``. It is applied only after first payments are selected,
since filtering payments beforehand could promote a later check to first. It never filters exposure.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagbook.functions.labels import normalize_text
from lagbook.functions.measures import sum_columns
from lagbook.operators.skew import skew_aware_join


def filter_scope(
    scope: DataFrame,
    predicate: Column | str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Filter ``scope`` by ``predicate``, returning all rows if the predicate is None or blank.

    A SQL predicate may reference ``parameters`` as ``:name``. They are bound, never interpolated.
    """
    if isinstance(predicate, Column):
        return scope.filter(predicate)
    if predicate is None or not predicate.strip():
        return scope
    escaped_predicate = predicate.replace("{", "{{").replace("}", "}}")
    return scope.sparkSession.sql(
        "SELECT * FROM {scope} WHERE " + escaped_predicate,
        args=dict(parameters or {}),
        scope=scope,
    )


def apply_scope(
    claims: DataFrame,
    scope: DataFrame,
    by: Sequence[str] = (),
    dedupe_scope: bool = False,
) -> DataFrame:
    """Join claims to the scope's policies, deduplicating listings if ``dedupe_scope`` is set.

    Without deduplication, a claim appears once per listing of its policy. ``by`` names the scope
    columns that identify each list. Claims are not pre-aggregated, so a hot policy relies on
    adaptive query execution (AQE) to split its skewed join partition.
    """
    listings = scope.select(*by, "policy_id")
    if dedupe_scope:
        scoped_claims = skew_aware_join(claims, listings.distinct(), "policy_id")
    else:
        scoped_claims = claims.join(listings, "policy_id")
    return scoped_claims.select(*by, *claims.columns)


def count_listings(scope: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the scope's rows per list and policy as ``listings``."""
    return scope.groupBy(*by, "policy_id").agg(F.count("*").alias("listings"))


def scoped_counts(
    claims: DataFrame,
    listings: DataFrame,
    by: Sequence[str] = (),
    per: Sequence[str] = ("cohort", "check_month"),
) -> DataFrame:
    """Count claims on the policies from :func:`count_listings`, grouped by ``by`` and ``per``.

    ``claim_count`` counts each policy's claims once and ``listed_count`` once per listing. Claims
    are pre-aggregated, so a policy contributes one join row per cell regardless of claim volume.
    """
    policy_totals = claims.groupBy("policy_id", *per).agg(*sum_columns("weight"))
    grouped = policy_totals.join(listings, "policy_id").groupBy(*by, *per)
    return grouped.agg(
        F.sum("weight").alias("claim_count"),
        F.sum(F.col("weight") * F.col("listings")).alias("listed_count"),
    )


def saved_listings(
    saved_queries: DataFrame, query_scopes: DataFrame, policies: DataFrame
) -> DataFrame:
    """Return each saved query's listing counts for existing policies that match its optional filters."""
    filters = saved_queries.withColumn(
        "wanted_segment", normalize_text("segment")
    ).drop("segment")
    segment, start, end = map(
        F.col, ("wanted_segment", "effective_from", "effective_to")
    )
    effective_date = F.col("effective_date")
    return (
        count_listings(query_scopes, ["query_id"])
        .join(filters, "query_id")
        .join(policies, "policy_id")
        .filter(segment.isNull() | (normalize_text("segment") == segment))
        .filter(start.isNull() | (effective_date >= start))
        .filter(end.isNull() | (effective_date <= end))
        .select("query_id", "user_id", "policy_id", "listings")
    )
