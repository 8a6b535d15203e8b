"""Key lookups for a batch against tables that are much larger than the batch."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagbook.sources.workspace import materialize

# Maximum number of keys to push down to the scan as an IN list. Larger batches use a join.
MAX_IN_LIST_KEYS = 4096
# Maximum number of keys to broadcast (16 MB of 64-bit keys). Larger batches use a shuffle join.
BROADCAST_KEYS = 2_000_000

_BIN_BITS = 16
_MAX_RANGES = 32
_PAGE_ROWS = 256
# At this row group size, Parquet's largest Bloom filter (1 MB) provides 32 bits per key.
_ROW_GROUP_ROWS = 1 << 18


def parquet_lookup_options(*columns: str) -> dict[str, str | int]:
    """Return Parquet write options for lookups on any of ``columns`` in files sorted by the first.

    Small pages let the page index narrow an isolated key down to a few hundred rows. Bloom filters
    let an IN predicate skip row groups with no matching keys, regardless of sort order.
    """
    options = {
        "parquet.page.row.count.limit": _PAGE_ROWS,
        "parquet.block.row.count.limit": _ROW_GROUP_ROWS,
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    for column in columns:
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.fpp#{column}"] = "0.0001"
        options[f"parquet.bloom.filter.candidates.number#{column}"] = 10
    return options


class BatchKeys:
    """The distinct keys in a batch's integer ``column``, and a small set of ranges covering them.

    Ranges are split at the largest gaps, so the recent keys that make up most of a batch share one
    range while old, late-arriving keys get their own narrow ranges. For a large batch, set
    ``tasks`` to the number of partitions to use when deduplicating its keys.
    """

    def __init__(self, batch: DataFrame, column: str, tasks: int | None = None):
        keys = batch.select(column).toDF("batch_key").dropna()
        keys = (keys.repartition(tasks, "batch_key") if tasks else keys).distinct()
        self._listed = sorted(key for (key,) in keys.take(MAX_IN_LIST_KEYS + 1))
        self._joined, self._needs_shuffle = None, False
        bins = list(zip(self._listed, self._listed))
        if len(self._listed) > MAX_IN_LIST_KEYS:
            keys = materialize(keys, "keys")
            bounds = F.min("batch_key"), F.max("batch_key")
            count, low, high = keys.agg(F.count("*"), *bounds).first()
            self._needs_shuffle = count > BROADCAST_KEYS
            self._joined = keys if self._needs_shuffle else F.broadcast(keys)
            bin_id = F.shiftright(
                "batch_key", max(0, (high - low).bit_length() - _BIN_BITS)
            )
            bins = sorted(
                row[1:] for row in keys.groupBy(bin_id).agg(*bounds).collect()
            )
        self.ranges = _merge_bins_into_ranges(bins) if bins else []

    def rows_of(self, table: DataFrame, column: str) -> DataFrame:
        """Return exactly the rows of ``table`` whose ``column`` matches a batch key.

        Range and IN predicates are pushed down so the scan can skip files, row groups and pages
        with no matches. This works best on tables written with :func:`parquet_lookup_options`.
        """
        pruned = self._in_ranges(table, column)
        if self._joined is not None:
            return pruned.join(
                self._joined, F.col(column) == F.col("batch_key"), "left_semi"
            )
        return pruned.filter(
            f"`{column}` IN ({', '.join(map(str, self._listed)) or 'NULL'})"
        )

    def candidates(self, table: DataFrame, column: str) -> DataFrame:
        """Return :meth:`rows_of`, or a range-filtered superset if that would require a shuffle."""
        filter_rows = self._in_ranges if self._needs_shuffle else self.rows_of
        return filter_rows(table, column)

    def _in_ranges(self, table: DataFrame, column: str) -> DataFrame:
        predicates = (
            f"`{column}` BETWEEN {low} AND {high}" for low, high in self.ranges
        )
        return table.filter(" OR ".join(predicates) or "false")


def _merge_bins_into_ranges(bins: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    lows, highs = zip(*bins)
    indices_by_gap = sorted(range(1, len(bins)), key=lambda i: highs[i - 1] - lows[i])
    split_points = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(bins)]
    return [(lows[start], highs[stop - 1]) for start, stop in pairwise(split_points)]
