"""Versioned Parquet tables that persist between job runs.

Every write goes to a new directory and becomes visible only once a numbered commit file lists the
directories that now make up the table. An interrupted write therefore leaves the table unchanged,
readers never see a partial write, and rewriting the latest version, as a replayed micro-batch does,
is a no-op. Nothing is overwritten or deleted. A table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagbook.operators.sizing import repartition_by_keys, choose_partition_count
from lagbook.sources.evolution import evolve_schema
from lagbook.sources.files import Folder
from lagbook.sources.lookup import BatchKeys, parquet_lookup_options
from lagbook.sources.schemas import BOOLEAN, INT, LONG, schema_of
from lagbook.sources.workspace import materialize, new_work_dir

TOMBSTONE_COLUMN = "is_removed"
LOAD_NUMBER_COLUMN = "load_number"
# A lookup copy samples, shuffles, sorts and writes a table, so it pays off only after several scans.
SCANS_BEFORE_COPY = 4

_COMMITS_DIR = "_commits"
# Sequence number of a change record. The highest value per key takes precedence.
_RECENCY_COLUMN = "recency"


class _Layer(NamedTuple):
    """A data directory, its size in bytes and, for a partitioned table, its partition values."""

    name: str
    size: int
    parts: Sequence[str] = ()


class _Commit(NamedTuple):
    """A commit record: the layer a version ``wrote`` and the active ``layers``, oldest first."""

    version: int = -1
    wrote: _Layer | None = None
    layers: Sequence[_Layer] = ()


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self._commits_seen = 0
        self._file_options = {}

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return self._state().version

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._count_commits() > 0

    def is_replay(self, version: int | None) -> bool:
        """Return whether ``version`` is the latest committed version.

        An older version raises ``ValueError``. It means that a stream has lost its checkpoint,
        and skipping its batches would cause silent data loss.
        """
        if version is None:
            return False
        latest = self.latest_version()
        if version < latest:
            raise ValueError(
                f"{self._folder.path} is at version {latest}, past {version}"
            )
        return version == latest

    def paths(self) -> list[str]:
        """Return the active data directories, for readers that do not use the commit log."""
        return [
            f"{self._folder.qualified_path()}/{layer.name}"
            for layer in self._state().layers
        ]

    def superseded(self) -> list[str]:
        """Return the directories, committed or not, that only reads of older versions could need.

        A retention job may delete them once those reads have finished.
        """
        version, _, layers = self._state()
        unreferenced = set(self._folder.names()) - {layer.name for layer in layers}
        stale = (
            name
            for name in unreferenced
            if name[:10].isdigit() and int(name[:10]) < version
        )
        return [f"{self._folder.path}/{name}" for name in sorted(stale)]

    def _count_commits(self, before: int | None = None) -> int:
        """Count commits by exponential search. Gapless numbering avoids a directory listing."""

        def is_missing(index: int) -> bool:
            return not self._folder.holds(f"{_COMMITS_DIR}/{index}")

        seen, step = self._commits_seen, 1
        while not is_missing(seen + step - 1):
            seen, step = seen + step, 2 * step
        self._commits_seen = seen + bisect_left(
            range(seen, seen + step - 1), True, key=is_missing
        )
        if before is None:
            return self._commits_seen
        return bisect_left(
            range(self._commits_seen), before, key=lambda n: self._commit_at(n)[0]
        )

    def _commit_at(self, index: int) -> _Commit:
        version, new_layer, layers = json.loads(
            self._folder.read_text(f"{_COMMITS_DIR}/{index}")
        )
        return _Commit(
            version, _Layer(*new_layer), [_Layer(*layer) for layer in layers]
        )

    def _state(self, before: int | None = None) -> _Commit:
        count = self._count_commits(before)
        return self._commit_at(count - 1) if count else _Commit()

    def _commit(
        self, version: int, new_layer: _Layer, layers: Sequence[_Layer]
    ) -> None:
        record = json.dumps(_Commit(version, new_layer, layers))
        self._folder.write_text(f"{_COMMITS_DIR}/{self._count_commits()}", record)

    def _or_next(self, version: int | None) -> int:
        return self.latest_version() + 1 if version is None else version

    def _store(
        self, rows: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> _Layer:
        name = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        writer = rows.write.options(**self._file_options).partitionBy(*partition_by)
        writer.parquet(f"{self._folder.path}/{name}")
        return _Layer(name, self._folder.size(name))

    def _stack(
        self,
        new_layer: _Layer,
        version: int,
        fold_after: int,
        compact: Callable[[Sequence[_Layer], bool], DataFrame],
    ) -> None:
        """Commit a new layer, compacting the newest layers if there are more than ``fold_after``.

        An older layer is included only if the newer ones total at least its size, so small
        batches never rewrite a large table and a row is rewritten about once per doubling in size.
        """
        layers = [*self._state().layers, new_layer]
        if len(layers) > fold_after:
            start = len(layers) - 2
            while start and layers[start - 1].size <= sum(
                layer.size for layer in layers[start:]
            ):
                start -= 1
            layers[start:] = [self._store(compact(layers[start:], start == 0), version)]
        self._commit(version, new_layer, layers)

    def _fitted(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names).to(self.schema)

    def _load(
        self, layers: Sequence[_Layer], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if layers:
            paths = (f"{self._folder.path}/{layer.name}" for layer in layers)
            return self.spark.read.schema(schema).parquet(*paths)
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(0).select(*null_columns).limit(0)


class SnapshotTable(_VersionedTable):
    """A table that is fully replaced by each write."""

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the table. ``check`` validates the written rows and raises to abort the commit."""
        if self.is_replay(version):
            return
        version = self._or_next(version)
        layer = self._store(self._fitted(rows), version)
        if check:
            check(self._load([layer]))
        self._commit(version, layer, [layer])

    def restore(self, version: int) -> None:
        """Restore the table to ``version`` with a new metadata-only commit."""
        layers = list(self._state(before=version + 1).layers)
        if layers != list(self._state().layers):
            self._commit(self._or_next(None), _Layer("", 0), layers)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the last one before version ``before``; empty if none."""
        return self._load(self._state(before).layers)


class KeyedTable(SnapshotTable):
    """A merge-on-read table with upserts and deletes by key. The first key must be an integer.

    Changes are written as delta layers sorted by key and applied at read time. Compaction keeps at
    most ``fold_after`` layers, so reads stay cheap. The first upsert and every compaction are
    range-partitioned by key, so in those large layers a key is confined to one page of one file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        fold_after: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.fold_after = fold_after
        self._tagged_schema = StructType(
            [*schema, *schema_of(**{TOMBSTONE_COLUMN: BOOLEAN, _RECENCY_COLUMN: LONG})]
        )
        self._file_options = parquet_lookup_options(self.keys[0])

    def upsert(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        version: int | None = None,
        tasks: int | None = None,
    ) -> None:
        """Delete the keys in ``removed``, then upsert ``rows``.

        Both must have the table's columns and at most one row per key. For a large batch, set
        ``tasks`` to the number of range partitions to sort and write in parallel.
        """
        if self.is_replay(version):
            return
        version = self._or_next(version)

        def add_change_metadata(df: DataFrame, is_removed: bool) -> DataFrame:
            recency = 2 * version + (not is_removed)
            metadata = {
                TOMBSTONE_COLUMN: F.lit(is_removed),
                _RECENCY_COLUMN: F.lit(recency).cast("long"),
            }
            return self._fitted(df).withColumns(metadata)

        def compact(layers: Sequence[_Layer], is_full_compaction: bool) -> DataFrame:
            compacted = (
                self._applied(layers)
                if is_full_compaction
                else self._net_changes(layers)
            )
            return compacted.repartitionByRange(*self.keys).sortWithinPartitions(
                *self.keys
            )

        changes = add_change_metadata(rows, False)
        if removed is not None:
            changes = changes.union(add_change_metadata(removed, True))
        if tasks:
            # Range partitioning needs a sampling pass, so materialize to avoid recomputation.
            changes = materialize(changes, "changes").repartitionByRange(
                tasks, *self.keys
            )
        elif not self.exists():
            changes = changes.repartitionByRange(*self.keys)
        layer = self._store(changes.sortWithinPartitions(*self.keys), version)
        self._stack(layer, version, self.fold_after, compact)

    def upsert_newer(self, rows: DataFrame, order: Sequence[str]) -> None:
        """Upsert the ``rows`` (one per key) that are newer than the stored row by ``order``.

        Batches can therefore be replayed or arrive out of order. A stored row with a null in an
        ``order`` column did not come from a batch, so any incoming row replaces it.
        """
        is_from_batch = reduce(and_, (F.col(name).isNotNull() for name in order))
        if not self._load(self._state().layers).filter(is_from_batch).isEmpty():
            rows = materialize(rows, "arrivals")
            existing = self.lookup(BatchKeys(rows, self.keys[0])).filter(is_from_batch)
            existing = existing.select(*self.keys, F.struct(*order).alias("held"))
            is_newer = F.col("held").isNull() | (F.struct(*order) > F.col("held"))
            rows = rows.join(existing, self.keys, "left").filter(is_newer)
        self.upsert(rows)

    def merge(
        self,
        incoming: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
        keys: BatchKeys | None = None,
        tasks: int | None = None,
    ) -> None:
        """Combine ``incoming`` (one row per key) with matching stored rows and upsert the result.

        ``combine`` receives the union of both and returns one row per key. Columns it omits are
        taken from the incoming row. Pass ``keys`` covering the incoming rows if already available.
        ``tasks`` works as in :meth:`upsert` and is also the minimum parallelism of the lookup.
        """
        if not self.exists():
            self.upsert(incoming, version=version, tasks=tasks)
        elif not self.is_replay(version):
            incoming = materialize(self._fitted(incoming), "arrivals")
            keys = keys or BatchKeys(incoming, self.keys[0], tasks)
            existing = materialize(self._displaced(incoming, keys, tasks), "displaced")
            merged = combine(existing.unionByName(incoming))
            if missing_columns := [
                name for name in incoming.columns if name not in merged.columns
            ]:
                merged = merged.join(
                    incoming.select(*self.keys, *missing_columns), self.keys
                )
            self.upsert(merged, existing, version, tasks)

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted or deleted in ``version``; ``TOMBSTONE_COLUMN`` flags deletes."""
        return self._load([self._state(version + 1).wrote], self._tagged_schema).drop(
            _RECENCY_COLUMN
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table with all upserts applied, or only those before version ``before``."""
        return self._applied(self._state(before).layers)

    def lookup(self, batch_keys: BatchKeys, before: int | None = None) -> DataFrame:
        """Return the rows whose first key is in ``batch_keys``, scanning only those key ranges."""
        return self._applied(self._state(before).layers, batch_keys)

    def _displaced(
        self, incoming: DataFrame, batch_keys: BatchKeys, tasks: int | None
    ) -> DataFrame:
        """Return the stored rows matching the incoming keys, increasing ``tasks`` if needed."""
        if not tasks:
            return self.lookup(batch_keys).join(incoming, self.keys, "left_semi")
        existing = batch_keys.candidates(
            self._scan(self._state().layers, None), self.keys[0]
        )
        tasks = max(tasks, choose_partition_count(self.spark, existing.count()) or 1)
        incoming_keys = repartition_by_keys(
            incoming.select(*self.keys), tasks, *self.keys
        )
        # A semi join would be pushed below the shuffle and lose its partition count.
        existing = repartition_by_keys(existing, tasks, *self.keys).join(
            incoming_keys, self.keys
        )
        rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc_nulls_last(_RECENCY_COLUMN))
        )
        return self._live(
            existing.withColumn(_RECENCY_COLUMN, rank).filter(
                F.col(_RECENCY_COLUMN) == 1
            )
        )

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True)).select(
            *self.schema.names
        )

    def _scan(
        self, layers: Sequence[_Layer], batch_keys: BatchKeys | None
    ) -> DataFrame:
        rows = self._load(layers, self._tagged_schema)
        return batch_keys.rows_of(rows, self.keys[0]) if batch_keys else rows

    def _net_changes(
        self, layers: Sequence[_Layer], batch_keys: BatchKeys | None = None
    ) -> DataFrame:
        """Return the latest change per key across ``layers``, including tombstones."""
        value_columns = (
            name for name in self._tagged_schema.names if name not in self.keys
        )
        latest_values = (
            F.max_by(name, _RECENCY_COLUMN).alias(name) for name in value_columns
        )
        return self._scan(layers, batch_keys).groupBy(*self.keys).agg(*latest_values)

    def _applied(
        self, layers: Sequence[_Layer], batch_keys: BatchKeys | None = None
    ) -> DataFrame:
        base = self._live(self._scan(layers[:1], batch_keys))
        delta_layers = layers[1:]
        if not delta_layers:
            return base
        changes = self._scan(delta_layers, batch_keys)
        unchanged = base.join(changes.select(*self.keys), self.keys, "left_anti")
        latest = (
            changes
            if len(delta_layers) == 1
            else self._net_changes(delta_layers, batch_keys)
        )
        return self._live(latest).unionByName(unchanged)


def lookup_copy(rows: DataFrame, key: str, path: str) -> DataFrame:
    """Return a copy of a static table, written once and optimized for lookups by ``key``."""
    table = KeyedTable(rows.sparkSession, path, rows.schema, [key])
    table.upsert(rows, version=0)
    return table.read()


class StaticLookupTable:
    """A static table that successive batches query by ``key``.

    With Parquet's default large pages, every batch scans almost the entire table. Short runs can
    afford that; longer runs switch to a :func:`lookup_copy` in the working directory. Copies are
    never reused across runs, so each new run sees the current source data.
    """

    def __init__(self, rows: DataFrame, key: str, *columns: str):
        self._rows = rows.select(key, *columns)
        self._key = key
        self._scans = 0

    def for_batch(self) -> DataFrame:
        """Return the key and ``columns`` of all rows, from the source or its lookup copy."""
        if self._scans == SCANS_BEFORE_COPY:
            copy_dir = new_work_dir(self._rows.sparkSession, "lookup-copy")
            self._rows = lookup_copy(self._rows, self._key, copy_dir)
        self._scans += 1
        return self._rows


class AppendTable(_VersionedTable):
    """An append-only table written in atomic batches. Each file is sorted by ``order``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        order: Sequence[str] = (),
        fold_after: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.order = list(order) or schema.names[:1]
        self.fold_after = fold_after
        self._file_options = parquet_lookup_options(order[0]) if order else {}

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append a batch of rows atomically."""
        if self.is_replay(version):
            return

        def compact(layers: Sequence[_Layer], is_full_compaction: bool) -> DataFrame:
            return self._load(layers).sortWithinPartitions(*self.order)

        version = self._or_next(version)
        layer = self._store(
            self._fitted(rows).sortWithinPartitions(*self.order), version
        )
        self._stack(layer, version, self.fold_after, compact)

    def read(self, after: int = -1) -> DataFrame:
        """Read all rows, or only those appended after version ``after``."""
        if after < 0:
            return self._load(self._state().layers)
        commit_indexes = range(
            self._count_commits(before=after + 1), self._count_commits()
        )
        return self._load([self._commit_at(index).wrote for index in commit_indexes])


class EvolvingTable(_VersionedTable):
    """A table of numbered loads with schema evolution: columns can be added and types widened.

    Each load is written with the table's full schema at that time. The latest load thus has the
    current schema, to which the Parquet reader converts earlier loads. No load is ever rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schema_of(**{LOAD_NUMBER_COLUMN: INT}))

    def loads(self) -> list[int]:
        """Return the numbers of the committed loads, in commit order."""
        return [
            int(load_number)
            for layer in self._state().layers
            for load_number in layer.parts
        ]

    def offer(self, load_number: int, rows: DataFrame) -> None:
        """Append a load unless its number already exists. An empty load still evolves the schema.

        A load that narrows a column type raises ``NarrowingError`` before anything is written.
        """
        if load_number in self.loads():
            return
        load_df = rows.withColumn(LOAD_NUMBER_COLUMN, F.lit(load_number))
        schema = evolve_schema(self.read().schema, load_df.schema)
        version = self._or_next(None)
        layer = self._store(load_df.to(schema), version)._replace(
            parts=[str(load_number)]
        )
        self._commit(version, layer, [*self._state().layers, layer])

    def read(self) -> DataFrame:
        """Read all rows, with ``LOAD_NUMBER_COLUMN`` first and nulls for columns a load lacked."""
        if not (paths := self.paths()):
            return self._load([])
        return self.spark.read.schema(
            self.spark.read.parquet(paths[-1]).schema
        ).parquet(*paths)


class PartitionedTable(_VersionedTable):
    """A table partitioned by one column, whose partitions are overwritten independently.

    Unlike a dynamic partition overwrite, this can replace a partition with an empty one, and it
    records that the empty partition was written.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, column: str):
        super().__init__(spark, path, schema)
        self.column = column

    def replace(self, partitions: Sequence, rows: DataFrame) -> None:
        """Overwrite ``partitions``, given as values of the partition column, with ``rows``."""
        version = self._or_next(None)
        values = set(map(str, partitions))
        new_layer = self._store(self._fitted(rows), version, [self.column])._replace(
            parts=[*values]
        )
        retained = (
            old._replace(parts=[*set(old.parts) - values])
            for old in self._state().layers
        )
        self._commit(
            version,
            new_layer,
            [layer for layer in (*retained, new_layer) if layer.parts],
        )

    def missing(self, partitions: Sequence) -> list:
        """Return the ``partitions`` that no committed write has covered."""
        committed = {
            partition for layer in self._state().layers for partition in layer.parts
        }
        return [
            partition for partition in partitions if str(partition) not in committed
        ]

    def read(self) -> DataFrame:
        """Read the latest committed version of every partition."""
        partition_col = F.col(self.column).cast("string")
        dfs = (
            self._load([layer]).filter(partition_col.isin(layer.parts))
            for layer in self._state().layers
        )
        return reduce(DataFrame.unionByName, dfs, self._load([]))
