"""Candidate generation for large groups of similar documents, without missing any matching pair.

A group can contain any number of documents just below the similarity threshold, such as pages built
from one template or texts that share a passage. Comparing all of its blocks would be quadratic.
Instead, each member is represented by its symmetric *difference* from the group's consensus shingle
set. Its *excess* is the size of that difference minus its share of the distance allowed by the
threshold. Two members match if and only if the sum of their excesses is at most twice the overlap
of their differences. Therefore:

- Members that match without any overlap all match the member with the minimum excess.
- Every other matching pair shares a shingle in a prefix of their differences, sorted rarest first
  (prefix filtering). A group can be split recursively into one subgroup per prefix shingle.
- A group's blocks are ordered by excess, and a member is compared only with blocks within its
  *reach*: the maximum excess that the rest of its difference could offset.

A group is split only if that at least halves its cost. Splitting does not affect the result.
"""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagbook.llm.resemblance import JaccardMatcher
from lagbook.operators.skew import skew_aware_join
from lagbook.sources.workspace import materialize

# Number of members sampled to estimate a group's consensus set and the frequency of differences.
_CONSENSUS_SAMPLE_SIZE = 32
# Groups with at most this many blocks outside the main class are not worth splitting.
_SMALL_GROUP_MAX_BLOCKS = 2
# Excess is bucketed on a log scale, with this many levels per factor of e.
_NUM_LEVELS = 16

_MEMBER_COLUMNS = ("group", "doc_id", "label", "weight")
_DIFFERENCES_SCHEMA = "group long, doc_id long, size long, difference array<bigint>"


def assign_blocks(documents: DataFrame, group_col: str, block_size: int) -> DataFrame:
    """Hash-partition each group's documents into as many blocks as their total ``weight`` needs."""
    block_counts = documents.groupBy(group_col).agg(
        F.ceil(F.sum("weight") / block_size).alias("parts")
    )
    block = F.xxhash64(group_col, F.pmod(F.xxhash64("doc_id"), "parts"))
    return (
        skew_aware_join(documents, block_counts, group_col)
        .withColumn("block", block)
        .drop("parts")
    )


@dataclass(frozen=True)
class TilePlanner:
    """Partitions groups of documents from ``texts`` into comparison tiles of at most two blocks."""

    texts: DataFrame
    resemblance: JaccardMatcher
    block_documents: int

    def arrange(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return edges between classes known to match, and tile assignments for the rest.

        ``members`` has ``group``, ``doc_id``, ``label`` (the document's class) and ``weight``
        columns. Tile assignments have ``tile``, ``side``, ``doc_id`` and ``label`` columns.
        """
        planned = self._planned(
            members.withColumns({"excess": F.lit(0), "reach": F.lit(0)})
        )
        edges = [planned.select("label", "doc_id").limit(0)]
        assignments = []
        differences = None
        while True:
            assignments.append(_assign_tiles(planned.filter("is_cheap")))
            expensive = planned.filter("NOT is_cheap")
            if expensive.isEmpty():
                return reduce(DataFrame.union, edges), reduce(
                    DataFrame.union, assignments
                )
            if differences is None:
                differences = self._differences(expensive)
                expensive = expensive.select(*_MEMBER_COLUMNS).join(
                    differences, ["group", "doc_id"]
                )
            with_roots = _with_nearest_root(expensive.drop("difference"))
            edges.append(
                with_roots.filter("label != root").select("label", "root").distinct()
            )
            parents = self._planned(with_roots.withColumn("label", F.col("root")))
            subgroups = self._planned(
                _deduplicate_parts(self._split(parents, differences))
            )
            unsplit = _find_poorly_split_groups(parents, subgroups)
            assignments.append(
                _assign_tiles(parents.join(unsplit, "group", "left_semi"))
            )
            planned = subgroups.join(unsplit.toDF("parent"), "parent", "left_anti")

    def _planned(self, members: DataFrame) -> DataFrame:
        """Add each member's ``block`` and its number of candidate blocks (``hosts``).

        The candidates are the group's first ``stray_hosts`` blocks, plus a range starting at
        ``main_host``. Members with no candidate blocks are dropped.
        """
        bucketed = _with_main_class(members).withColumn("level", self._level("excess"))
        with_strata = skew_aware_join(
            bucketed, _compute_strata(bucketed, self.block_documents), "group"
        )
        is_main = F.col("is_main")
        level = F.col("level")
        max_level = self._level("reach")
        start, end = _strata_bounds(
            lambda s: (s.is_main == is_main) & (s.level == level)
        )
        fraction = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 24)) + 0.5) / (1 << 24)
        non_main_blocks = F.ceil(
            _strata_bounds(lambda s: ~s.is_main & (s.level <= max_level))[1]
        )
        low, high = _strata_bounds(
            lambda s: s.is_main & ~is_main & (s.level <= max_level)
        )
        first_main_block = F.greatest(F.floor(low), non_main_blocks)
        columns = {
            "block": F.least(
                F.floor(start + fraction * (end - start)), F.ceil(end) - 1
            ),
            "hosts": non_main_blocks
            + F.greatest(F.ceil(high) - first_main_block, F.lit(0)),
            "stray_hosts": non_main_blocks,
            "main_host": first_main_block,
            "is_cheap": _strata_bounds(lambda s: ~s.is_main)[1]
            <= _SMALL_GROUP_MAX_BLOCKS,
        }
        return materialize(
            with_strata.withColumns(columns).drop("strata"), "groups"
        ).filter("hosts > 0")

    def _differences(self, members: DataFrame) -> DataFrame:
        """Compute a ``member`` key, ``difference`` and ``excess`` for each text in each group.

        ``next`` and ``latest`` bound the index of the first shingle it can share with a match.
        """
        buckets = members.groupBy(
            "group", F.pmod(F.hash("doc_id"), F.lit(_CONSENSUS_SAMPLE_SIZE))
        )
        samples = buckets.agg(F.min_by("doc_id", F.xxhash64("doc_id")).alias("doc_id"))
        block_docs = assign_blocks(
            members.select(*_MEMBER_COLUMNS), "group", self.block_documents
        )
        block_docs = block_docs.select("group", "block", "doc_id").distinct()
        block_samples = (
            block_docs.drop("doc_id")
            .distinct()
            .join(samples.select("group", "doc_id"), "group")
        )
        combined = block_docs.withColumn("is_witness", F.lit(False)).union(
            block_samples.select("*", F.lit(True))
        )
        matcher, (numerator, denominator) = (
            self.resemblance,
            self.resemblance.exact_threshold,
        )
        blocks = combined.join(self.texts, "doc_id").groupBy("block")
        differences = blocks.applyInArrow(
            lambda table: _diff_from_consensus(table, matcher), _DIFFERENCES_SCHEMA
        )

        budget = F.col("size") * _to_decimal(denominator - numerator)
        length = F.size("difference")
        columns = {
            "member": F.xxhash64("group", "doc_id", "difference"),
            "excess": length * self._one_shingle - budget,
            "reach": length * self._one_shingle + budget,
            "next": F.lit(0),
            "latest": F.call_function("div", budget, _to_decimal(numerator)),
        }
        return materialize(
            differences.filter("size > 0").withColumns(columns), "differences"
        )

    def _split(self, members: DataFrame, differences: DataFrame) -> DataFrame:
        """Explode each member into one subgroup per candidate for its next shared shingle."""
        unit = self._one_shingle
        max_skips = F.call_function(
            "div", F.col("reach") - F.col("least_excess"), 2 * unit
        )
        last_index = F.least("latest", F.col("next") + max_skips)
        prefix_length = F.greatest(last_index + 1 - F.col("next"), F.lit(0)).cast("int")
        prefix = F.posexplode(F.slice("difference", F.col("next") + 1, prefix_length))
        with_differences = members.join(
            differences.select("member", "difference"), "member"
        )
        return with_differences.select("*", prefix.alias("skipped", "shingle")).select(
            F.col("group").alias("parent"),
            F.xxhash64("group", "shingle").alias("group"),
            *_MEMBER_COLUMNS[1:],
            "member",
            (F.col("excess") - unit).alias("excess"),
            (F.col("reach") - (2 * F.col("skipped") + 1) * unit).alias("reach"),
            (F.col("next") + F.col("skipped") + 1).alias("next"),
            (F.col("latest") + 1).alias("latest"),
        )

    def _level(self, excess_col: str) -> Column:
        num_shingles = F.col(excess_col).cast("double") / self._one_shingle
        return F.floor(
            _NUM_LEVELS * F.signum(num_shingles) * F.log1p(F.abs(num_shingles))
        )

    @property
    def _one_shingle(self) -> Column:
        """Units of excess per shingle, chosen so that excess values are always integers."""
        return _to_decimal(sum(self.resemblance.exact_threshold))


def _to_decimal(number: int) -> Column:
    """Return a decimal literal, so that products stay exact for high-precision thresholds."""
    return F.lit(Decimal(number))


def _diff_from_consensus(block: pa.Table, matcher: JaccardMatcher) -> pa.Table:
    """Return each text's symmetric difference from the sample's majority shingles, rarest first."""
    is_sample = block["is_witness"].to_numpy()
    shingle_sets = [matcher.shingles(text.as_py()) for text in block["text"]]
    sample_shingles = np.concatenate(
        [shingle_sets[i] for i in np.flatnonzero(is_sample)]
    )
    vocab, doc_freqs = np.unique(sample_shingles, return_counts=True)
    consensus = vocab[2 * doc_freqs > is_sample.sum()]
    diff_freqs = np.minimum(doc_freqs, is_sample.sum() - doc_freqs)

    def compute_difference(shingles: np.ndarray) -> np.ndarray:
        diff = np.setxor1d(shingles, consensus, assume_unique=True)
        idx = vocab.searchsorted(diff).clip(max=len(vocab) - 1)
        return diff[np.lexsort((diff, diff_freqs[idx] * (vocab[idx] == diff)))].view(
            np.int64
        )

    columns = {
        "group": block["group"],
        "doc_id": block["doc_id"],
        "size": list(map(len, shingle_sets)),
        "difference": pa.array(
            map(compute_difference, shingle_sets), pa.list_(pa.int64())
        ),
    }
    return pa.table(columns).filter(~is_sample)


def _with_main_class(members: DataFrame) -> DataFrame:
    """Keep groups with multiple classes, and flag members of the main class with ``is_main``.

    The main class has the highest total weight. Its members are compared only with other classes,
    never with each other.
    """
    classes = members.groupBy("group", "label").agg(F.sum("weight").alias("weight"))
    groups = classes.groupBy("group").agg(
        F.when(F.count("*") > 1, F.max(F.struct("weight", "label"))["label"]).alias(
            "main"
        )
    )
    joined = skew_aware_join(members, groups.dropna(), "group")
    return materialize(
        joined.withColumn("is_main", F.expr("label = main")).drop("main"), "classes"
    )


def _compute_strata(members: DataFrame, block_size: int) -> DataFrame:
    """Compute the block range of each level in a group, with the main class's levels last."""
    share = (F.sum("weight") / block_size).alias("share")
    end = F.sum("share").over(Window.partitionBy("group").orderBy("is_main", "level"))
    levels = (
        members.groupBy("group", "is_main", "level").agg(share).withColumn("end", end)
    )
    stratum = F.struct("is_main", "level", F.expr("end - share AS start"), "end")
    return levels.groupBy("group").agg(F.collect_list(stratum).alias("strata"))


def _strata_bounds(predicate: Callable[[Column], Column]) -> tuple[Column, Column]:
    """Return the start and end of the strata matching ``predicate``, or zeros if none match."""
    matched = F.filter("strata", predicate)
    return F.zeroifnull(F.array_min(matched["start"])), F.zeroifnull(
        F.array_max(matched["end"])
    )


def _with_nearest_root(members: DataFrame) -> DataFrame:
    """Add each group's ``least_excess`` and each member's ``root`` label.

    ``root`` is the label of the minimum-excess member if the two are guaranteed to match, and the
    member's own label otherwise.
    """
    nearest = members.groupBy("group").agg(
        F.min(F.struct("excess", "label")).alias("nearest")
    )
    is_match = F.col("excess") + F.col("nearest.excess") <= 0
    columns = {
        "least_excess": F.col("nearest.excess"),
        "root": F.when(is_match, F.col("nearest.label")).otherwise(F.col("label")),
    }
    with_roots = skew_aware_join(members, nearest, "group").withColumns(columns)
    return materialize(with_roots.drop("nearest"), "nearest")


def _deduplicate_parts(subgroups: DataFrame) -> DataFrame:
    """Drop singleton subgroups and deduplicate by membership, keeping the earliest shingle's."""
    subgroups = materialize(subgroups, "parts")
    stats = subgroups.groupBy("parent", "group").agg(
        F.count("*").alias("size"),
        F.sum(F.col("member").cast("decimal(38)")).alias("roster"),
        F.sum("next").alias("lateness"),
    )
    by_membership = stats.filter("size > 1").groupBy("parent", "roster")
    unique_groups = by_membership.agg(
        F.min_by("group", "lateness").alias("group")
    ).select("group")
    return subgroups.join(unique_groups, "group", "left_semi")


def _find_poorly_split_groups(parents: DataFrame, subgroups: DataFrame) -> DataFrame:
    """Return the groups where splitting fails to halve the weighted number of tile assignments."""
    cost = F.col("hosts") * F.col("weight")
    deltas = parents.select("group", cost / 2).union(subgroups.select("parent", -cost))
    savings = (
        deltas.toDF("group", "saving")
        .groupBy("group")
        .agg(F.sum("saving").alias("saving"))
    )
    return materialize(savings.filter("saving < 0").select("group"), "unsplit")


def _assign_tiles(planned: DataFrame) -> DataFrame:
    """Assign each member to the tiles that pair its own block with each candidate block."""
    exploded = planned.withColumn(
        "visit", F.explode(F.sequence(F.lit(0), F.col("hosts") - 1))
    )
    offset = F.col("visit") - F.col("stray_hosts")
    candidate = F.when(offset < 0, F.col("visit")).otherwise(
        F.col("main_host") + offset
    )
    block = F.col("block")
    return exploded.select(
        F.xxhash64(
            "group", F.least(block, candidate), F.greatest(block, candidate)
        ).alias("tile"),
        F.signum(block - candidate).cast("int").alias("side"),
        "doc_id",
        "label",
    )
