"""Skew handling for row-level operations on groups that are too large for one task.

Most operators handle hot keys by aggregating before the shuffle. These helpers are for the few
that keep every row of a group, or that colocate a group's rows to avoid another shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagbook.session import shuffle_partitions
from lagbook.sources.workspace import materialize

HOT_GROUP_ROWS = 20_000
RANGE_ID_COLUMN = "piece"

# The sampling fraction is chosen to yield about this many rows from the smallest hot group.
_MIN_SAMPLE_HITS = 100


class MergeableAggregate(NamedTuple):
    """An ``aggregate`` that can be reapplied to partial results, with a pairwise ``combine``."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)
MIN = MergeableAggregate(F.min, F.least)
MAX = MergeableAggregate(F.max, F.greatest)

Measures = Mapping[str, tuple[MergeableAggregate, Column]]


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup aggregated by the join key, allowing skewed partitions to be split.

    Adaptive query execution splits a skewed partition only if both sides were shuffled for the
    join itself. The rebalance hint prevents reuse of the partitioning from the lookup's aggregation.
    """
    return rows.join(lookup.hint("rebalance"), on, how)


def find_hot_keys(
    rows: DataFrame, key: str, min_rows: int = HOT_GROUP_ROWS, tasks: int | None = None
) -> list:
    """Return the non-null ``key`` values estimated by sampling to have at least ``min_rows`` rows.

    The list affects only how a group is processed, never the result. Its length is capped at
    ``tasks`` (default: the shuffle partition count), since any group outside the largest ``tasks``
    groups has no more rows than the average task.
    """
    fraction = min(1.0, _MIN_SAMPLE_HITS / min_rows)
    sample_counts = (
        rows.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    )
    hot_groups = sample_counts.filter(F.col("count") >= min_rows * fraction).orderBy(
        F.desc("count"), key
    )
    return [
        row[key]
        for row in hot_groups.take(tasks or shuffle_partitions(rows.sparkSession))
    ]


def preaggregate_hot_keys(
    rows: DataFrame,
    key: str,
    preaggregate: Callable[[DataFrame], DataFrame],
    hot_key_threshold: int,
) -> DataFrame:
    """Apply ``preaggregate`` to the groups from :func:`find_hot_keys`, leaving other rows unchanged.

    Every resulting group fits in one task. Rows with a null key are treated as a regular group.
    """
    # Unlike the key, its hash is never null.
    key_hash = F.xxhash64(key)
    hot_hashes = find_hot_keys(rows.select(key_hash.alias(key)), key, hot_key_threshold)
    if not hot_hashes:
        return rows
    is_hot = key_hash.isin(hot_hashes)
    return rows.filter(~is_hot).unionByName(preaggregate(rows.filter(is_hot)))


def fold_earlier_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], measures: Measures
) -> DataFrame:
    """Add ``measures`` aggregated over the preceding rows in each group, or null for the first row.

    Rows are sorted by ``order``, nulls first, and must not tie within a group. Each group is sorted
    in a single task.
    """
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: agg.aggregate(value).over(preceding)
            for name, (agg, value) in measures.items()
        }
    )


def range_partition_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Add a ``RANGE_ID_COLUMN`` that splits each group into consecutive ranges of ``order``.

    Range partitioning balances the ranges regardless of the value distribution. Boundaries are
    resampled on each evaluation, so the result is materialized. ``tasks`` sets the number of ranges
    and defaults to the shuffle partition count.
    """
    partitioned = rows.repartitionByRange(
        tasks or shuffle_partitions(rows.sparkSession), *keys, *order
    )
    return materialize(
        partitioned.withColumn(RANGE_ID_COLUMN, F.spark_partition_id()), "pieces"
    )


def fold_across_pieces(
    pieces: DataFrame, keys: Sequence[str], order: Sequence[str], measures: Measures
) -> DataFrame:
    """Compute :func:`fold_earlier_rows` for groups of any size split by :func:`range_partition_groups`.

    Each range is aggregated independently, then combined with the partial aggregates of the
    preceding ranges, using one summary row per range.
    """
    range_keys = [*keys, RANGE_ID_COLUMN]
    partial_aggregates = pieces.groupBy(*range_keys).agg(
        *(agg.aggregate(value).alias(name) for name, (agg, value) in measures.items())
    )
    prefix_measures = {
        f"carried_{name}": (agg, F.col(name)) for name, (agg, _) in measures.items()
    }
    prefixes = fold_earlier_rows(
        partial_aggregates, keys, [RANGE_ID_COLUMN], prefix_measures
    ).drop(*measures)
    combined_columns = (
        agg.combine(F.col(f"carried_{name}"), F.col(name)).alias(name)
        for name, (agg, _) in measures.items()
    )
    within_range = fold_earlier_rows(pieces, range_keys, order, measures)
    return (
        within_range.join(prefixes, range_keys)
        .select(*pieces.columns, *combined_columns)
        .drop(RANGE_ID_COLUMN)
    )


def aggregate_preceding_with_skew(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    measures: Measures,
    hot_key_threshold: int,
) -> DataFrame:
    """Compute :func:`fold_earlier_rows` by a non-null ``key``, range partitioning the hot groups."""
    hot_keys = find_hot_keys(rows, key, hot_key_threshold)
    is_hot = F.col(key).isin(hot_keys)
    unskewed_result = fold_earlier_rows(rows.filter(~is_hot), [key], order, measures)
    if not hot_keys:
        return unskewed_result
    hot_ranges = range_partition_groups(rows.filter(is_hot), [key], order)
    return unskewed_result.unionByName(
        fold_across_pieces(hot_ranges, [key], order, measures)
    )
