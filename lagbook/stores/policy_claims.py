"""First-paid claims partitioned by policy, so that small scopes avoid a full scan of the book.

Filtering payments by scope could wrongly make a later check the first. The filter is safe once
first payments are stored: policies are hashed into blocks, one partition each, and dynamic
partition pruning limits the scan to the scope's blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagbook.functions.labels import normalize_category
from lagbook.operators.scope import apply_scope, count_listings, scoped_counts
from lagbook.sources.schemas import DATE, INT, LONG, schema_of
from lagbook.sources.stored import PartitionedTable, SnapshotTable

NUM_BLOCKS = 32
# Several times the typical number of (segment, year) pairs, to keep hash collisions rare.
NUM_SEGMENT_BLOCKS = 256

_BLOCK_COLUMN = "policy_block"
_SCHEMA = schema_of(
    submission_id=LONG,
    policy_id=LONG,
    cohort=DATE,
    check_month=DATE,
    weight=LONG,
    **{_BLOCK_COLUMN: INT},
)
_BLOCK_MAPPING_SCHEMA = schema_of(policy_id=LONG, **{_BLOCK_COLUMN: INT})


class PolicyClaims:
    """Stores first-paid claims in ``folder``. A scope of n policies reads at most n ``blocks``."""

    def __init__(self, spark: SparkSession, folder: str, blocks: int = NUM_BLOCKS):
        self.blocks = blocks
        self.table = PartitionedTable(
            spark, f"{folder}/{blocks}-blocks", _SCHEMA, _BLOCK_COLUMN
        )

    def store(self, claims: DataFrame) -> None:
        """Replace all claims atomically. Skewed blocks are split across multiple write tasks."""
        self._replace(self._with_blocks(claims))

    def claims(
        self,
        scope: DataFrame,
        group_columns: Sequence[str] = (),
        dedupe_scope: bool = False,
    ) -> DataFrame:
        """Return the stored claims in ``scope``, using :func:`apply_scope`."""
        return apply_scope(self.blocks_of(scope), scope, group_columns, dedupe_scope)

    def counts(self, scope: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
        """Return the scope's report cells by running :func:`scoped_counts` on the stored claims."""
        return scoped_counts(
            self.blocks_of(scope), count_listings(scope, group_columns), group_columns
        )

    def blocks_of(self, scope: DataFrame) -> DataFrame:
        """Return all claims in blocks that contain a policy in ``scope``, pruning other blocks."""
        # Dynamic partition pruning requires the other side of the join to be filtered and
        # broadcast. That side has at most one row per block, regardless of the scope's size.
        grouped = self._with_blocks(scope.select("policy_id")).groupBy(_BLOCK_COLUMN)
        scope_blocks = grouped.agg(F.count("policy_id").alias("n")).filter("n > 0")
        return (
            self.table.read()
            .join(F.broadcast(scope_blocks), _BLOCK_COLUMN, "left_semi")
            .drop(_BLOCK_COLUMN)
        )

    def _replace(self, claims: DataFrame) -> None:
        rebalanced = claims.select(*_SCHEMA.names).hint("rebalance", _BLOCK_COLUMN)
        self.table.replace(
            range(self.blocks),
            rebalanced.sortWithinPartitions(_BLOCK_COLUMN, "policy_id"),
        )

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _BLOCK_COLUMN, self._block(F.col("policy_id").cast("long"))
        )

    def _block(self, *columns: Column) -> Column:
        return F.pmod(F.hash(*columns), F.lit(self.blocks))


class SegmentClaims(PolicyClaims):
    """Stores first-paid claims partitioned by the segment and effective year of ``policies``.

    Saved queries filter on those two attributes, so a query scans only the matching blocks however
    many policies it lists. The policy-to-block mapping is stored with the claims, so they can still
    be found after a policy's segment or effective date is corrected.
    """

    def __init__(
        self, policies: DataFrame, folder: str, blocks: int = NUM_SEGMENT_BLOCKS
    ):
        spark = policies.sparkSession
        folder = f"{folder}/by-segment"
        super().__init__(spark, folder, blocks)
        self._policies = policies
        self._places = SnapshotTable(
            spark, f"{folder}/{blocks}-places", _BLOCK_MAPPING_SCHEMA
        )

    def store(self, claims: DataFrame) -> None:
        """Replace all claims atomically. The new block mapping applies only once they commit."""
        block = self._block(normalize_category("segment"), F.year("effective_date"))
        block_mapping = self._policies.withColumn(_BLOCK_COLUMN, block)
        self._places.write(block_mapping, version=self.table.latest_version() + 1)
        self._replace(_assign_blocks(claims, self._places.read()))

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        return _assign_blocks(
            df, self._places.read(before=self.table.latest_version() + 1)
        )


def _assign_blocks(df: DataFrame, block_mapping: DataFrame) -> DataFrame:
    """Add the block column. Policies missing from the mapping default to block 0."""
    return df.join(block_mapping, "policy_id", "left").fillna({_BLOCK_COLUMN: 0})
