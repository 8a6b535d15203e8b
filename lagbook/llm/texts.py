"""Apply Python functions to text columns in slices of a few megabytes."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lagbook.llm.joins import unique_column_name

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SLICE_BYTES = 3 << 20


def content(text: Column | str) -> Column:
    """Normalise a text column, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices, each totalling at most ``limit`` plus its last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most ``max_bytes`` plus its last text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def map_slices(
    func: Callable, return_type: str, text: Column | str, *cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-limited slices of ``text`` and ``cols``."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[chunk] for column in columns] for chunk in slice_texts(columns[0])
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    return F.arrow_udf(apply, return_type)(content(text), *cols)


def map_text(
    func: Callable, return_type: str, text: Column | str, *cols: Column | str
) -> Column:
    """Apply ``func(text, *cols)`` to each row, returning a column of DDL type ``return_type``."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_rows(*columns: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in columns)
        return pa.array(list(map(func, *values)), arrow_type)

    return map_slices(map_rows, return_type, text, *cols)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the Arrow batch size unless the session already sets it. Call at job startup.

    Each task holds several off-heap copies of a batch. At Spark's default of 64 MB, that adds
    hundreds of megabytes per executor with no speedup.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, SLICE_BYTES)
