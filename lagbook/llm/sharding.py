"""Partition rows into balanced shards clustered by metadata, using a k-d tree and no UDFs.

Each tree node covers a range of shards. It is split along its widest dimension so that bytes are
divided in proportion to the shards on each side, which is the weighted median for an even count.
All nodes on a level are split together by iteratively refining histograms, which avoids a sort.

A point cannot be split, even if it fills much of a shard. These few large points are assigned
first, and the tree then fills every shard to the same target size.
"""

import heapq
import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from lagbook.llm.joins import unique_column_name
from lagbook.operators import skew
from lagbook.session import shuffle_partitions
from lagbook.sources.workspace import materialize

# A key is a coordinate followed by a tie-breaking hash, so a split can divide a frequent value.
_COORDINATE_BITS, _TIE_BITS = 22, 40
_NO_SPLIT = 1 << (_COORDINATE_BITS + _TIE_BITS)
# Total histogram bins per tree level, and the minimum per node, which takes precedence.
_HISTOGRAM_BINS, _LEAST_BINS = 1 << 14, 16
# Maximum split error, as a fraction of one shard's size.
_TOLERANCE = 0.001
# A point is large above this fraction of a shard, so there are fewer than four per shard.
_LARGE_UNIT_FRACTION = 0.25


@dataclass
class _SplitSearch:
    """State of a node's split search, which scans keys in order to put ``wanted`` bytes on the left.

    Bins that fit are added to the key ranges in ``left``. If a bin is too large, the search stores
    its range in ``low`` and ``high`` and waits for a finer histogram. A bin in which no point fits
    is assigned to the right child.
    """

    dimension: int = 0
    low: int = 0
    high: int = -1
    wanted: float = 0
    left: list[list[int]] = field(default_factory=list)
    ahead: list[Row] = field(default_factory=list)
    has_passed: bool = True

    @property
    def is_waiting(self) -> bool:
        return self.low <= self.high

    def advance(self, refined_bins: list[Row], tolerance: float) -> None:
        self.ahead += sorted(refined_bins, key=lambda bin_row: -bin_row.low)
        self.low, self.high = 0, -1
        while self.ahead and self.wanted > tolerance:
            bin_row = self.ahead.pop()
            if bin_row.weight <= self.wanted + tolerance:
                self.wanted -= bin_row.weight
                self.left.append(
                    [
                        bin_row.low if self.has_passed else self.left.pop()[0],
                        bin_row.high,
                    ]
                )
                self.has_passed = False
            elif bin_row.lightest > self.wanted + tolerance:
                self.has_passed = True
            else:
                self.low, self.high = bin_row.low, bin_row.high
                return


def assign_shards(
    df: DataFrame,
    size: Column | str,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    group: Column | str | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, overwriting those columns.

    Specify either the number of ``shards`` or the ``target_bytes`` per shard. Numeric and temporal
    ``dimensions`` are ordered by value, nulls first, and other types by hash. Rows with the same
    ``group`` share a shard unless they exceed its size, in which case they are split by
    ``id_column`` across as few shards as possible. A single row larger than a shard gets its own,
    and the other rows share the remaining shards. Duplicate rows get adjacent slots, a null
    ``size`` counts as 0, and empty input returns an empty DataFrame.

    ``df`` is scanned several times, so persist it first if it is expensive to compute.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("give one of shards and target_bytes, as a positive number")
    if not dimensions:
        raise ValueError("give at least one dimension")
    key = unique_column_name(df, "unit")
    weight = F.greatest(size, F.lit(0)).cast("long")
    keyed = df.withColumn(key, F.xxhash64(id_column if group is None else group))
    points = _points(keyed, key, weight, dimensions)
    total_bytes = points.agg(F.sum("weight")).first()[0] or 0
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))
    bytes_per_shard = total_bytes / shards

    # Safe to collect: there are fewer oversized groups than shards.
    oversized = points.filter(
        (F.col("weight") > bytes_per_shard) & (F.col("n_rows") > 1)
    ).collect()
    if oversized:
        members = keyed.filter(F.col(key).isin([point.unit for point in oversized]))
        member_key = F.xxhash64(key, id_column)
        temp_cols = unique_column_name(df, "member"), unique_column_name(df, "part")
        parts = _pack_into_parts(
            members.select(key, member_key, weight), bytes_per_shard
        ).toDF(*temp_cols)
        keyed = keyed.join(parts, member_key == F.col(temp_cols[0]), "left")
        keyed = keyed.withColumn(key, F.coalesce(temp_cols[1], key)).drop(*temp_cols)
        points = _points(keyed, key, weight, dimensions)

    unit_shards = _assign_points_to_shards(points, len(dimensions), shards, total_bytes)
    assigned = keyed.drop("shard", "slot").join(unit_shards.toDF(key, "shard"), key)
    return _number_slots(assigned, [id_column, key], shards).drop(key)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory, one file per shard in slot order."""
    ordered = assigned.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def _points(
    df: DataFrame, unit_col: str, weight: Column, dimensions: Sequence[str]
) -> DataFrame:
    """Aggregate each unit of co-located rows into a weighted point at its minimum coordinates."""
    coordinates = F.array(*(_to_coordinate(df, name) for name in dimensions))
    points = df.groupBy(F.col(unit_col).alias("unit")).agg(
        F.sum(weight).alias("weight"),
        F.count("*").alias("n_rows"),
        F.min(coordinates).alias("place"),
    )
    return materialize(points, "points")


def _pack_into_parts(df: DataFrame, capacity: float) -> DataFrame:
    """Pack (unit, member, weight) rows into consecutive parts and return each member's part."""
    members = df.toDF("unit", "member", "weight").groupBy("unit", "member")
    members = members.agg(F.sum("weight").alias("weight"))
    partitioned = skew.range_partition_groups(members, ["unit"], ["member"])
    running_aggs = {"before": (skew.SUM, F.col("weight"))}
    cumulative = skew.fold_across_pieces(
        partitioned, ["unit"], ["member"], running_aggs
    )
    part_index = F.floor((F.zeroifnull("before") + F.col("weight") / 2) / capacity)
    return materialize(
        cumulative.select("member", F.xxhash64("unit", part_index).alias("part")),
        "parts",
    )


def _assign_points_to_shards(
    points: DataFrame, n_dimensions: int, shards: int, total_bytes: int
) -> DataFrame:
    """Assign each unit to a shard. Large units go to the least loaded shard, largest first."""
    is_large = F.col("weight") > _LARGE_UNIT_FRACTION * total_bytes / shards
    loads = [(0, shard) for shard in range(shards)]
    large_assignments = []
    for weight, unit in sorted(
        points.filter(is_large).select("weight", "unit").collect()
    )[::-1]:
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + weight, shard))
        large_assignments.append({"unit": unit, "shard": shard})

    # Water-filling: find the load reached by spreading the remaining bytes over the shards below it.
    remaining_bytes = total_bytes - sum(load for load, _ in loads)
    cumulative_loads = enumerate(accumulate(load for load, _ in sorted(loads)), 1)
    target_load = min(
        (remaining_bytes + used_bytes) / count for count, used_bytes in cumulative_loads
    )
    capacities = {
        shard: target_load - load for load, shard in loads if load < target_load
    } or {min(loads)[1]: 0}
    leaves = _partition_by_kd_tree(
        points.filter(~is_large), n_dimensions, capacities, _TOLERANCE * target_load
    )
    large_units = F.inline(
        F.from_json(
            F.lit(json.dumps(large_assignments)),
            "array<struct<unit: long, shard: int>>",
        )
    )
    return materialize(
        leaves.union(points.sparkSession.range(1).select(large_units)), "leaves"
    )


def _to_coordinate(df: DataFrame, name: str) -> Column:
    value = F.col(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        value = value.cast("timestamp")
    elif not isinstance(data_type, NumericType):
        value = F.hash(value)
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _with_scaled_keys(points: DataFrame, n_dimensions: int) -> DataFrame:
    """Min-max scale every dimension to the same integer range so that widths are comparable."""
    coordinates = [F.col("place")[index] for index in range(n_dimensions)]
    ranges = points.agg(
        *(F.array(F.min(value), F.max(value)) for value in coordinates)
    ).first()
    tiebreaker = F.shiftrightunsigned("unit", 64 - _TIE_BITS)
    keys = []
    for value, (low, high) in zip(coordinates, ranges):
        scaled = (
            F.coalesce((value - low) / (high - low), F.lit(0.0))
            if low != high
            else F.lit(0.0)
        )
        keys.append(
            F.shiftleft(F.floor(scaled * ((1 << _COORDINATE_BITS) - 1)), _TIE_BITS)
            + tiebreaker
        )
    return points.select("unit", "weight", F.array(*keys).alias("keys"))


def _lookup_by_node(values: list, node: Column, element_type: str = "bigint") -> Column:
    """Look up a node's entry in ``values``. A single literal keeps long lists fast to send."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")[node]


def _get_split_key(searches: Sequence[_SplitSearch], node: Column) -> Column:
    return F.col("keys")[
        _lookup_by_node([search.dimension for search in searches], node, "int")
    ]


def _descend_tree(tree: Sequence[_SplitSearch]) -> Column:
    """Return a point's node index on the level below ``tree``, which is stored in level order.

    Uses a loop because the optimizer would expand one expression per level exponentially.
    """

    def select_child(node: Column, _: Column) -> Column:
        key = _get_split_key(tree, node)
        left_ranges = _lookup_by_node(
            [search.left for search in tree], node, "array<array<bigint>>"
        )
        return (
            2 * node
            + 2
            - F.exists(
                left_ranges, lambda bounds: key.between(bounds[0], bounds[1])
            ).cast("int")
        )

    levels = F.array_repeat(F.lit(0), len(tree).bit_length())
    return F.aggregate(levels, F.lit(0), select_child) - len(tree)


def _partition_by_kd_tree(
    points: DataFrame,
    n_dimensions: int,
    capacities: Mapping[int, float],
    tolerance: float,
) -> DataFrame:
    """Assign each unit to a shard, given each shard's remaining capacity in bytes."""
    points = _with_scaled_keys(points, n_dimensions)
    tree, nodes = [], [sorted(capacities)]
    while any(len(shard_ids) > 1 for shard_ids in nodes):
        node_points = points.withColumn("node", _descend_tree(tree))
        node_capacities = [
            [capacities[shard] for shard in shard_ids] for shard_ids in nodes
        ]
        searches = _start_searches(node_points, node_capacities, n_dimensions)
        while any(search.is_waiting for search in searches):
            _narrow_searches(node_points, searches, tolerance)
        tree += searches
        nodes = [half for shard_ids in nodes for half in _halves(shard_ids)]
    shard = _lookup_by_node(
        [min(shard_ids, default=0) for shard_ids in nodes], _descend_tree(tree), "int"
    )
    return points.select("unit", shard.alias("shard"))


def _halves(items: list) -> tuple[list, list]:
    middle = (len(items) + 1) // 2
    return items[:middle], items[middle:]


def _start_searches(
    points: DataFrame, capacities: Sequence[list], n_dimensions: int
) -> list[_SplitSearch]:
    """Start a split search on the widest dimension of each non-empty node with multiple shards."""
    keys = [F.col("keys")[index] for index in range(n_dimensions)]
    ranges = F.array(*(F.array(F.min(key), F.max(key)) for key in keys))
    searches = [_SplitSearch(left=[[0, _NO_SPLIT]]) for _ in capacities]
    for node, weight, extents in (
        points.groupBy("node").agg(F.sum("weight"), ranges).collect()
    ):
        if len(capacities[node]) > 1:
            widths = [(high >> _TIE_BITS) - (low >> _TIE_BITS) for low, high in extents]
            widest = widths.index(max(widths))
            left_bytes = (
                weight * sum(_halves(capacities[node])[0]) / sum(capacities[node])
            )
            searches[node] = _SplitSearch(widest, *extents[widest], left_bytes)
    return searches


def _narrow_searches(
    points: DataFrame, searches: Sequence[_SplitSearch], tolerance: float
) -> None:
    """Build an equal-width histogram over each search's pending range and advance the search."""
    n_bins = max(_LEAST_BINS, _HISTOGRAM_BINS // len(searches))
    ranges = [(s.low, s.high, max(0, s.high - s.low) // n_bins + 1) for s in searches]
    low, high, width = (
        _lookup_by_node(list(values), F.col("node")) for values in zip(*ranges)
    )
    key = _get_split_key(searches, F.col("node"))
    bin_index = F.when(key.between(low, high), F.call_function("div", key - low, width))
    histogram = points.groupBy("node", bin_index.alias("bin")).agg(
        F.sum("weight").alias("weight"),
        F.min("weight").alias("lightest"),
        F.min(key).alias("low"),
        F.max(key).alias("high"),
    )
    bins_by_node: dict[int, list[Row]] = {}
    for row in histogram.collect():
        if row.bin is not None:
            bins_by_node.setdefault(row.node, []).append(row)
    for node, bins in bins_by_node.items():
        searches[node].advance(bins, tolerance)


def _number_slots(
    assigned: DataFrame, order_cols: Sequence[str], shards: int
) -> DataFrame:
    """Number each shard's rows in blocks so that large shards are spread across tasks."""
    block_col = unique_column_name(assigned, "block")
    offset_col = unique_column_name(assigned, "rows_before")
    n_blocks = math.ceil(4 * shuffle_partitions(assigned.sparkSession) / shards)
    blocks = assigned.withColumn(
        block_col, F.pmod(F.xxhash64(*order_cols), F.lit(n_blocks))
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(block_col))
    sizes = blocks.groupBy("shard", block_col).count()
    offsets = sizes.select(
        "shard", block_col, (running_count - F.col("count")).alias(offset_col)
    )
    index_in_block = (
        F.row_number().over(Window.partitionBy("shard", block_col).orderBy(*order_cols))
        - 1
    )
    # Safe to broadcast: one offset per block, so at most shards + 4 * shuffle partitions rows.
    with_offsets = blocks.join(F.broadcast(offsets), ["shard", block_col])
    columns = (f"`{name.replace('`', '``')}`" for name in assigned.columns)
    return with_offsets.select(
        *columns, (F.col(offset_col) + index_in_block).alias("slot")
    )
