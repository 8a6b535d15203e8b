"""Join narrow decision tables back to wide rows, avoiding a shuffle of the text where possible.

Small decision tables are broadcast. For larger ones, a bounded-size bitmap with a bit set for each
join key is broadcast instead, and only rows whose bit is set are shuffled for the join. Hash
collisions cause some rows to be shuffled unnecessarily, but do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagbook.sources.workspace import materialize

BROADCAST_BYTES = 32 << 20
# 16 MiB. Ten million decisions set 7% of these bits, and a hundred million set about half.
BITMAP_BITS = 1 << 27

_BITS_PER_DECISION = 64
# Per-row overhead in a broadcast hash table, excluding column data.
_ROW_OVERHEAD_BYTES = 64


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key() -> Column:
    """Return a hash key that distinguishes rows with null or duplicate ids, unless texts match too."""
    return F.xxhash64("doc_id", "text")


def materialize_join_side(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a join input with fixed-width columns, adding a broadcast hint if it is small."""
    materialized_df = materialize(rows, purpose)
    return (
        F.broadcast(materialized_df)
        if _is_broadcastable(materialized_df)
        else materialized_df
    )


def join_decisions(
    rows: DataFrame,
    keys: Sequence[Column],
    decisions: DataFrame,
    how: str = "left",
    variable_bytes: Column | None = None,
) -> DataFrame:
    """Join ``rows`` on their integer ``keys`` to the leading columns of ``decisions``.

    ``how`` is ``left``, ``left_semi`` or ``left_anti``. The two sides must not share column names.
    Each decision's size is estimated as row overhead + eight bytes per column + ``variable_bytes``.
    """
    materialized_df = materialize(decisions, "decisions")
    decision_keys = [F.col(name) for name in materialized_df.columns[: len(keys)]]
    join_conditions = [
        left_key == right_key for left_key, right_key in zip(keys, decision_keys)
    ]
    if _is_broadcastable(materialized_df, variable_bytes):
        return rows.join(F.broadcast(materialized_df), join_conditions, how)
    candidates, unmatched = _split_by_bitmap(rows, keys, materialized_df, decision_keys)
    joined = candidates.join(materialized_df, join_conditions, how)
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def keep_rows(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return rows whose integer ``key`` appears in the single-column DataFrame ``keys``."""
    return join_decisions(
        rows, [key], keys.toDF(unique_column_name(rows, "listed_key")), "left_semi"
    )


def drop_rows(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return rows whose integer ``key`` is null or not in the single-column DataFrame ``keys``."""
    return join_decisions(
        rows, [key], keys.toDF(unique_column_name(rows, "listed_key")), "left_anti"
    )


def _is_broadcastable(df: DataFrame, variable_bytes: Column | None = None) -> bool:
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    if variable_bytes is not None:
        row_bytes += variable_bytes
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _split_by_bitmap(
    rows: DataFrame,
    keys: Sequence[Column],
    decisions: DataFrame,
    decision_keys: Sequence[Column],
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match a decision and those that definitely do not."""
    n_bits = min(BITMAP_BITS, _BITS_PER_DECISION * (decisions.count() + 1))
    bucket_col = unique_column_name(rows, "bitmap_page")
    bitmap_col = unique_column_name(rows, "bitmap")

    def locate_bit(columns: Sequence[Column]) -> tuple[Column, Column]:
        bit = (
            F.pmod(
                F.xxhash64(*(column.cast("long") for column in columns)), F.lit(n_bits)
            )
            + 1
        )
        return F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)

    locations = decisions.select(*locate_bit(decision_keys)).toDF(bucket_col, "place")
    bitmap = locations.groupBy(bucket_col).agg(
        F.bitmap_construct_agg("place").alias(bitmap_col)
    )
    row_bucket, bit_pos = locate_bit(keys)
    joined = rows.join(F.broadcast(bitmap), row_bucket == F.col(bucket_col), "left")
    byte = F.hex(F.substring(bitmap_col, F.shiftright(bit_pos, 3).cast("int") + 1, 1))
    is_set = F.getbit(
        F.conv(byte, 16, 10).cast("int"), (bit_pos % 8).cast("int")
    ).eqNullSafe(1)
    return joined.filter(is_set).drop(bucket_col, bitmap_col), joined.filter(
        ~is_set
    ).drop(bucket_col, bitmap_col)
