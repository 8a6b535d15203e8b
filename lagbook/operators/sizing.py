"""Shuffle partition sizing by row count, which keeps task size bounded as the data grows.

A session's shuffle partition count is fixed, and adaptive query execution coalesces partitions by
compressed size. Narrow rows take many times that size once they are hashed and sorted.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_ROWS = 500_000
SALT_COLUMN = "origin"


def choose_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """Return a partition count that uses every core and limits tasks to about ``TASK_ROWS`` rows.

    Return None if the rows fit in one task, in which case the session's settings are sufficient.
    """
    if row_count <= TASK_ROWS:
        return None
    return max(math.ceil(row_count / TASK_ROWS), spark.sparkContext.defaultParallelism)


def repartition_by_keys(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Hash partition by ``keys`` into ``tasks`` partitions, or use the session's settings if None."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def repartition_with_salt(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` and a new ``SALT_COLUMN`` holding each row's source partition ID.

    Salting distributes a hot key across tasks. Aggregate by keys and salt, then by the keys alone.
    """
    return repartition_by_keys(
        df.withColumn(SALT_COLUMN, F.spark_partition_id()), tasks, *keys, SALT_COLUMN
    )
