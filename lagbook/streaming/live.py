"""Helpers for starting streaming queries that maintain stored tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lagbook.sources.files import Folder
from lagbook.sources.stored import SnapshotTable

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A running ``query`` and a function to ``read`` the result as of its last completed batch.

    ``final_check`` raises if a result is valid as intermediate output but not as final output.
    """

    query: StreamingQuery
    read: Callable[[], DataFrame]
    final_check: Callable[[], None] | None = None

    def finish(self) -> DataFrame:
        """Process all available rows, stop the stream and return the result."""
        try:
            self.query.processAllAvailable()
        finally:
            self.query.stop()
        if self.final_check:
            self.final_check()
        return self.read()


def start(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Call ``on_batch`` with each micro-batch and its id, resuming from a checkpoint in ``folder``.

    If ``every`` sets a trigger interval, such as ``"5 minutes"``, the stream runs until stopped.
    Otherwise it processes the available data and terminates. A batch may be replayed after a
    restart, so ``on_batch`` should write it to a stored table with the batch id as the version.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with _use_state_store_defaults(stream_df.sparkSession):
        return writer.option("checkpointLocation", get_checkpoint_path(folder)).start()


def start_table_stream(
    stream_df: DataFrame,
    table: SnapshotTable,
    write_batch: Callable[..., None],
    folder: str,
    every: str | None,
    output_mode: str = "update",
) -> LiveTable:
    """Start a stateful stream, writing each batch to ``table`` exactly once via ``write_batch``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if table.is_replay(batch_id):
            # The batch is already written, but Spark must still execute it to commit its state.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, version=batch_id)

    return LiveTable(start(stream_df, on_batch, folder, every, output_mode), table.read)


def read_checkpoint_state(
    spark: SparkSession, folder: str, **options: str
) -> DataFrame | None:
    """Read the state a restart in ``folder`` would load. Return None if no batch has committed."""
    checkpoint_path = get_checkpoint_path(folder)
    commit_files = Folder(spark, f"{checkpoint_path}/commits").names()
    if committed_ids := [int(name) for name in commit_files if name.isdigit()]:
        return spark.read.load(
            checkpoint_path, "statestore", batchId=max(committed_ids), **options
        )
    return None


def get_checkpoint_path(folder: str) -> str:
    """Return the checkpoint location of the stream started in ``folder``."""
    return f"{folder}/checkpoint"


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A stream copies them at startup."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
