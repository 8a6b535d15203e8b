"""Payments, submissions and claims as catalog tables with the same bucketing and sort order.

All rows of a submission are in the same bucket of each table. The tables are therefore shuffled
once, on write, and need no further shuffle for first-payment selection or joins.

Each bucket is read by one task. To avoid skew, payments with a hot or null submission ID go to a
separate partition that is read as plain files, so its parallelism scales with its size.

New rows are appended as a *load*: a partition with the same bucketing that becomes visible only once
the store's manifest lists it. Appending shuffles only the new rows and rewrites no existing data.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import starmap
from operator import add
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagbook.operators.facts import ledger_lines
from lagbook.operators.payments import first_paid_claims
from lagbook.operators.sizing import choose_partition_count
from lagbook.operators.skew import HOT_GROUP_ROWS, find_hot_keys
from lagbook.operators.triangle import incremental_counts
from lagbook.session import shuffle_partitions
from lagbook.sources.book import CATALOG_PREFIX, Book
from lagbook.sources.files import Folder
from lagbook.sources.lookup import BatchKeys, parquet_lookup_options
from lagbook.sources.schemas import TABLE_SCHEMAS

FIRST_LOAD = "first"

_PAYMENTS = "payment_requests"
# Each table's bucket key (the submission ID), followed by any other lookup keys.
_TABLE_KEYS = {
    _PAYMENTS: ("submission_id", "request_id"),
    "submissions": ("submission_id",),
    "claims": ("claim_id",),
}
_LINKED_TABLES = ("submissions", "claims")
_LOAD, _SPREAD = "load_id", "is_spread"
_SNAPSHOT_PROPERTY = "lagbook.edition"


class _Snapshot(NamedTuple):
    """The manifest of a snapshot (edition) of the tables: directory name, layout and checksums.

    ``loads`` maps each load's label to its partition ID, in load order.
    """

    name: str
    buckets: int
    hot: list[int]
    digests: dict[str, list[int]]
    loads: dict[str, str]


class ClaimStore:
    """The claim tables in ``store_dir``, registered under their standard names in ``database``.

    The layout is recorded in the directory, so opening the store also registers the tables in a
    catalog that lacks them. The default database name is derived from the path.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, database: str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, store_dir).qualified_path()
        self.database = (
            database or f"claims_{hashlib.sha1(self.folder.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"\w+", self.database):
            raise ValueError(f"{self.database!r} is not a plain database name")
        self._records = Folder(spark, f"{self.folder}/_editions")
        self._count = sum(name.isdigit() for name in self._records.names())
        self._edition = None
        if self._count:
            self._name_tables(
                _Snapshot(*json.loads(self._records.read_text(str(self._count - 1))))
            )

    def store(
        self, book: Book, buckets: int | None = None, hot_rows: int = HOT_GROUP_ROWS
    ) -> None:
        """Replace the store's contents with the book's three tables, unless they are unchanged.

        ``buckets`` defaults to the current count or, initially, the shuffle partition count (more
        for large inputs). Submissions with about ``hot_rows`` payments or more go to the skew
        partition. An interrupted write leaves the previous tables intact.
        """
        current = self._edition
        tables = dict(zip(_TABLE_KEYS, book.claim_tables))
        checksums = _compute_checksums(tables)
        new_snapshot = self._empty_edition(checksums, buckets)
        if not current or (current.digests, current.buckets) != (
            checksums,
            new_snapshot.buckets,
        ):
            self._add_load(new_snapshot, FIRST_LOAD, tables, checksums, hot_rows)

    def append(
        self,
        label: str,
        payments: DataFrame,
        submissions: DataFrame,
        claims: DataFrame,
        hot_rows: int = HOT_GROUP_ROWS,
    ) -> None:
        """Append to all three tables atomically, unless a load with this ``label`` already exists.

        Payments may reference submissions in any load, earlier or later. A submission or claim that
        is already stored would be double-counted, so it raises ``ValueError`` before any write.
        """
        if label in self.loads():
            return
        tables = dict(zip(_TABLE_KEYS, (payments, submissions, claims)))
        if self._edition:
            for name in _LINKED_TABLES:
                self._refuse_stored_ids(tables[name], name)
        checksums = _compute_checksums(tables)
        snapshot = self._edition or self._empty_edition(checksums)
        self._add_load(snapshot, label, tables, checksums, hot_rows)

    def compact(
        self, buckets: int | None = None, hot_rows: int = HOT_GROUP_ROWS
    ) -> None:
        """Compact all loads into one, moving keys that are hot across loads to the skew partition.

        Load labels are retained, so a compacted load cannot be appended again.
        """
        tables = dict(zip(_TABLE_KEYS, self.book.claim_tables))
        current = self._edition
        new_snapshot = self._empty_edition(current.digests, buckets)
        compacted = self._written(new_snapshot, FIRST_LOAD, tables, hot_rows)
        loads = dict.fromkeys(current.loads, compacted.loads[FIRST_LOAD])
        self._publish(compacted._replace(digests=current.digests, loads=loads))

    def loads(self) -> list[str]:
        """Return the labels of the stored loads, in load order."""
        return list(self._edition.loads) if self._edition else []

    @property
    def book(self) -> Book:
        """The stored tables, for any batch job that needs only these three."""
        if self._edition is None:
            raise LookupError(f"nothing is stored in {self.folder}")
        return Book(self.spark, CATALOG_PREFIX + self.database)

    def lines(self) -> DataFrame:
        """Return the ledger line for each submission."""
        return self.by_submission(ledger_lines)

    def cells(self, before: str | None = None) -> DataFrame:
        """Return the incremental triangle, optionally ``before`` a load. Shuffles only cell totals."""
        return incremental_counts(self.by_submission(first_paid_claims, before))

    def by_submission(
        self, operator: Callable[..., DataFrame], before: str | None = None
    ) -> DataFrame:
        """Apply ``operator`` to payments, submissions and claims. It must treat IDs independently.

        It runs on the bucketed data, and separately on any hot submissions. Pass a load label as
        ``before`` to read only the earlier loads.
        """
        load_ids = self._load_ids(before)
        hot_keys = self._edition.hot
        payments, *linked = (
            self.spark.table(self._table(name))
            .filter(F.col(_LOAD).isin(load_ids))
            .drop(_LOAD)
            for name in _TABLE_KEYS
        )
        tables = payments.filter(~F.col(_SPREAD)).drop(_SPREAD), *linked
        hot_filters = [
            (df, F.col(keys[0]).isin(hot_keys))
            for df, keys in zip(tables, _TABLE_KEYS.values())
        ]
        result = operator(*(df.filter(~is_hot) for df, is_hot in hot_filters))
        if not hot_keys:
            return result
        # A submission that became hot in a later load still has earlier payments in the buckets.
        earlier_payments, *hot_linked = (
            df.filter(is_hot) for df, is_hot in hot_filters
        )
        return result.union(
            operator(
                self._spread_payments(load_ids).union(earlier_payments), *hot_linked
            )
        )

    def rows_of(self, submission_ids: Sequence[int]) -> dict[str, DataFrame]:
        """Look up a few submissions in each table, reading only the matching buckets and pages."""
        id_literals = [
            F.lit(submission_id).cast("long") for submission_id in submission_ids
        ]
        tables = {
            name: self.book[name].filter(F.col(_TABLE_KEYS[name][0]).isin(id_literals))
            for name in _TABLE_KEYS
        }
        # Spark prunes buckets only below a join or an aggregate, so filter by file name instead.
        file_bucket = F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast(
            "int"
        )
        bucket_ids = [
            F.pmod(F.hash(literal), F.lit(self._edition.buckets))
            for literal in id_literals
        ]
        return {
            name: df.filter(file_bucket.isin(bucket_ids)) for name, df in tables.items()
        }

    def payments_of(self, request_ids: Sequence[int]) -> DataFrame:
        """Look up a few payment requests by ID. Bloom filters skip row groups with no match."""
        return self.book[_PAYMENTS].filter(F.col("request_id").isin(list(request_ids)))

    def _empty_edition(
        self, checksums: dict[str, list[int]], buckets: int | None = None
    ) -> _Snapshot:
        """Create an empty snapshot. The first one is sized from the row counts in ``checksums``."""
        num_partitions = choose_partition_count(
            self.spark, sum(count for count, _ in checksums.values())
        )
        initial_buckets = max(shuffle_partitions(self.spark), num_partitions or 1)
        default_buckets = self._edition.buckets if self._edition else initial_buckets
        empty_checksums = {name: [0, 0] for name in _TABLE_KEYS}
        return _Snapshot(
            _generate_unique_name("edition"),
            buckets or default_buckets,
            [],
            empty_checksums,
            {},
        )

    def _refuse_stored_ids(self, df: DataFrame, name: str) -> None:
        (key,) = _TABLE_KEYS[name]
        if (
            duplicate := BatchKeys(df, key)
            .rows_of(self.book[name].select(key), key)
            .first()
        ):
            raise ValueError(f"{key} {duplicate[key]} is stored already")

    def _load_ids(self, before: str | None) -> list[str]:
        """Return the partition IDs of all loads, or only those preceding the load ``before``."""
        labels = self.loads()
        if not labels or before not in (None, *labels):
            raise LookupError(f"{self.folder} has no load {before or 'at all'}")
        loads = self._edition.loads
        if before is None:
            return sorted(set(loads.values()))
        earlier_ids = {loads[label] for label in labels[: labels.index(before)]}
        if loads[before] in earlier_ids:
            raise LookupError(f"{before} has been compacted with the loads before it")
        return sorted(earlier_ids)

    def _spread_payments(self, load_ids: Sequence[str]) -> DataFrame:
        table_dir = Folder(self.spark, self._path(self._edition, _PAYMENTS))
        partitions = filter(
            table_dir.holds,
            (f"{_LOAD}={load_id}/{_SPREAD}=true" for load_id in load_ids),
        )
        paths = (f"{table_dir.path}/{partition}" for partition in partitions)
        return self.spark.read.schema(TABLE_SCHEMAS[_PAYMENTS]).parquet(*paths)

    def _add_load(
        self,
        snapshot: _Snapshot,
        label: str,
        tables: dict[str, DataFrame],
        checksums: dict[str, list[int]],
        hot_rows: int,
    ) -> None:
        totals = {
            name: list(map(add, snapshot.digests[name], checksums[name]))
            for name in _TABLE_KEYS
        }
        self._publish(
            self._written(snapshot, label, tables, hot_rows)._replace(digests=totals)
        )

    def _written(
        self,
        snapshot: _Snapshot,
        label: str,
        tables: dict[str, DataFrame],
        hot_rows: int,
    ) -> _Snapshot:
        """Stage a load's files and return the updated snapshot without publishing it."""
        self._named_editions()
        hot_keys = sorted(
            {
                *snapshot.hot,
                *find_hot_keys(tables[_PAYMENTS], "submission_id", hot_rows),
            }
        )
        snapshot = snapshot._replace(
            hot=hot_keys, loads={**snapshot.loads, label: _generate_unique_name("load")}
        )
        for name, df in tables.items():
            self._write(
                df.to(TABLE_SCHEMAS[name]), name, snapshot, snapshot.loads[label]
            )
        return snapshot

    def _write(
        self, df: DataFrame, name: str, snapshot: _Snapshot, load_id: str
    ) -> None:
        key = _TABLE_KEYS[name][0]
        staging_table = self._table(f"{name}_{load_id}")
        if name == _PAYMENTS:
            flagged = df.withColumn(
                _SPREAD, F.col(key).isNull() | F.col(key).isin(snapshot.hot)
            )
            bucketed = flagged.filter(~F.col(_SPREAD)).repartition(
                snapshot.buckets, key
            )
            skewed = flagged.filter(_SPREAD).hint("rebalance", key)
            writer = bucketed.union(skewed).write.partitionBy(_SPREAD)
        else:
            writer = df.repartition(snapshot.buckets, key).write
        writer = writer.bucketBy(snapshot.buckets, key).sortBy(key)
        path = f"{self._path(snapshot, name)}/{_LOAD}={load_id}"
        # Bucketed writes require saveAsTable. The table is external, so dropping it keeps the files.
        writer.saveAsTable(
            staging_table,
            "parquet",
            path=path,
            **parquet_lookup_options(*_TABLE_KEYS[name]),
        )
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _publish(self, snapshot: _Snapshot) -> None:
        self._records.write_text(str(self._count), json.dumps(snapshot))
        self._count += 1
        self._name_tables(snapshot)

    def _name_tables(self, snapshot: _Snapshot) -> None:
        """Register the snapshot's tables in the catalog and add any missing load partitions."""
        for name, registered_snapshot in self._named_editions().items():
            table = self._table(name)
            key = _TABLE_KEYS[name][0]
            partition_columns = f"{_LOAD} STRING"
            partition_specs = [
                f"{_LOAD} = '{load_id}'"
                for load_id in sorted(set(snapshot.loads.values()))
            ]
            if name == _PAYMENTS:
                partition_columns += f", {_SPREAD} BOOLEAN"
                flags = (f"{_SPREAD} = false", f"{_SPREAD} = true")
                partition_specs = [
                    f"{spec}, {flag}" for spec in partition_specs for flag in flags
                ]
            if registered_snapshot != snapshot.name:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                self.spark.sql(
                    f"CREATE TABLE {table} ({TABLE_SCHEMAS[name].toDDL()}) USING parquet "
                    f"PARTITIONED BY ({partition_columns}) "
                    f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {snapshot.buckets} BUCKETS "
                    f"LOCATION :path TBLPROPERTIES ('{_SNAPSHOT_PROPERTY}' = '{snapshot.name}')",
                    args={"path": self._path(snapshot, name)},
                )
            partition_clauses = " ".join(
                f"PARTITION ({spec})" for spec in partition_specs
            )
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_clauses}")
        self._edition = snapshot

    def _named_editions(self) -> dict[str, str | None]:
        """Return each catalog table's snapshot name. Raise if a store did not create the table."""
        create_database_sql = (
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :path"
        )
        self.spark.sql(create_database_sql, args={"path": self.folder})
        snapshot_names = dict.fromkeys(_TABLE_KEYS)
        for name, table in zip(_TABLE_KEYS, map(self._table, _TABLE_KEYS)):
            if self.spark.catalog.tableExists(table):
                properties = dict(
                    self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
                )
                if _SNAPSHOT_PROPERTY not in properties:
                    raise ValueError(f"{table} exists and is not a claim store's table")
                snapshot_names[name] = properties[_SNAPSHOT_PROPERTY]
        return snapshot_names

    def _table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _path(self, snapshot: _Snapshot, name: str) -> str:
        return f"{self.folder}/{snapshot.name}/{name}"


def _generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _compute_checksums(tables: dict[str, DataFrame]) -> dict[str, list[int]]:
    """Return each table's row count and sum of row hashes. Both are additive across loads."""

    def compute_checksum(name: str, source_df: DataFrame) -> DataFrame:
        df = source_df.to(TABLE_SCHEMAS[name])
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast(
            "decimal(38)"
        )
        return df.agg(F.lit(name), F.count("*"), F.zeroifnull(F.sum(row_hash)))

    results = reduce(
        DataFrame.union, starmap(compute_checksum, tables.items())
    ).collect()
    return {name: [count, int(hash_sum)] for name, count, hash_sum in results}
