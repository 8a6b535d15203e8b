"""Tests for stored tables, exports, schema validation and the checkpoint directory."""

import logging
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lagbook import frequency_triangle
from lagbook.plans.audit import constraint_check
from lagbook.sources import workspace
from lagbook.sources.files import Folder
from lagbook.sources.lookup import BatchKeys
from lagbook.sources.schemas import LONG, STRING, schema_of
from lagbook.sources.spreadsheet import export_report, import_report
from lagbook.sources.stored import (
    AppendTable,
    KeyedTable,
    PartitionedTable,
    SnapshotTable,
)
from tests.support import sum_scan_metric, tuples

pytestmark = pytest.mark.side_by_side

SCHEMA = schema_of(id=LONG, text=STRING)


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(f"VALUES {values} AS t(id, text)")


def held(table):
    return sorted(tuples(table.read().select("id", "text")))


def test_failed_or_rejected_write_leaves_table_unchanged(spark, tmp_path, rows):
    def reject_write(df):
        raise ValueError(f"refused {df.count()} rows")

    table = SnapshotTable(spark, tmp_path, SCHEMA)
    assert not table.exists() and held(table) == []
    table.write(rows("(1, 'a')"))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(4).selectExpr(
                "id", "if(id = 3, raise_error('stop'), '') AS text"
            )
        )
    with pytest.raises(ValueError, match="refused 1 rows"):
        table.write(rows("(2, 'b')"), check=reject_write)
    assert held(table) == [(1, "a")]
    table.write(rows("(3, 'c')"))
    assert held(table) == [(3, "c")] and tuples(table.read(before=1)) == [(1, "a")]
    assert tuples(spark.read.parquet(*table.superseded())) == [(1, "a")]


@pytest.mark.parametrize("fold_after", [2, 16])
def test_upsert_updates_deletes_and_reinserts_keys(spark, tmp_path, rows, fold_after):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["id"], fold_after)
    table.write(rows("(1, 'a'), (1, 'a'), (2, 'b'), (2, 'c'), (3, 'd'), (4, 'e')"))
    table.upsert(rows("(2, 'x'), (5, 'y')"), removed=rows("(3, 'd'), (2, 'b')"))
    assert held(table) == [(1, "a"), (1, "a"), (2, "x"), (4, "e"), (5, "y")]
    table.upsert(rows("(3, 'z')"), removed=rows("(5, 'y')"))
    table.upsert(rows("(4, NULL), (2, 'w')"), version=3)
    table.upsert(rows("(9, 'replayed')"), version=3)
    assert held(table) == [(1, "a"), (1, "a"), (2, "w"), (3, "z"), (4, None)]
    assert tuples(table.lookup(BatchKeys(rows("(3, ''), (5, ''), (7, '')"), "id"))) == [
        (3, "z")
    ]
    active_files = " ".join(table.read().inputFiles())
    assert not any(folder in active_files for folder in table.superseded())
    assert len(table.superseded()) == (3 if fold_after == 2 else 0)


def test_small_batches_read_and_rewrite_only_affected_key_ranges(
    spark, tmp_path, rows, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    table = KeyedTable(spark, tmp_path, SCHEMA, ["id"], fold_after=2)
    table.upsert(
        spark.range(0, 1_000_000, numPartitions=4).selectExpr(
            "id", "string(id) AS text"
        )
    )
    backfill_files = set(table.read().inputFiles())
    for key in (5, 999_990):
        table.merge(
            rows(f"({key}, 'x')"), lambda combined: combined.filter("text = 'x'")
        )

    files = set(table.read().inputFiles())
    assert (
        backfill_files < files
        and spark.read.parquet(*files - backfill_files).count() == 2
    )
    matches = table.lookup(BatchKeys(rows("(5, ''), (6, ''), (999990, '')"), "id"))
    assert sorted(tuples(matches)) == [(5, "x"), (6, "6"), (999_990, "x")]
    assert 3 <= sum_scan_metric(matches) < 50_000


def test_batch_keys_find_all_matches_across_full_integer_range(spark, rows):
    table = spark.range(-100_000, 100_000)
    batch = spark.range(-500, 500).selectExpr("int(id * abs(id) / 3) AS id")
    keys = BatchKeys(batch, "id")
    assert len(keys.ranges) == 32
    assert sorted(tuples(keys.rows_of(table, "id"))) == sorted(set(tuples(batch)))
    boundary_rows = rows(f"({-(2**63)}, ''), ({2**63 - 1}, ''), (NULL, '')")
    assert BatchKeys(boundary_rows, "id").rows_of(boundary_rows, "id").count() == 2
    assert BatchKeys(batch.limit(0), "id").rows_of(table, "id").isEmpty()


def test_appended_batches_are_compacted_and_read_without_directory_listing(
    spark, tmp_path, rows
):
    table = AppendTable(spark, tmp_path, SCHEMA, fold_after=3)
    for batch_id in range(9):
        table.append(rows(f"({batch_id}, 'a')"))
    reopened = AppendTable(spark, tmp_path, SCHEMA)
    reopened._folder.names = None
    assert reopened.latest_version() == 8 and held(reopened) == [
        (n, "a") for n in range(9)
    ]
    assert len({Path(path).parent for path in reopened.read().inputFiles()}) <= 3
    assert sorted(tuples(reopened.read(after=6))) == [(7, "a"), (8, "a")]


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.write_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.write_text("note", "second")
    assert folder.read_text("note") == "first"


def test_append_is_idempotent_and_rejects_stale_version(spark, tmp_path, rows):
    table = AppendTable(spark, tmp_path, SCHEMA)
    for version in (0, 1, 1):
        table.append(rows(f"({version}, 'a')"), version)
    with pytest.raises(ValueError, match="at version 1, past 0"):
        table.append(rows("(9, 'b')"), 0)
    assert held(table) == [(0, "a"), (1, "a")]
    assert tuples(table.read(after=0)) == [(1, "a")]


def test_partition_overwrite_supports_empty_partitions(spark, tmp_path, rows):
    table = PartitionedTable(spark, tmp_path, SCHEMA, "id")
    table.replace([1, 2, 3], rows("(1, 'a'), (2, 'b'), (3, 'c')"))
    table.replace([2, 3], rows("(2, 'x')"))
    assert held(table) == [(1, "a"), (2, "x")]
    assert table.missing([1, 3, 4]) == [4]


def test_export_writes_single_sorted_csv_distinguishing_null_from_zero(
    spark, tmp_path, make_book
):
    options = {"as_of": datetime(2020, 6, 15), "horizon": 3}
    report = frequency_triangle(*make_book().report_tables, **options)
    export_dir = str(tmp_path / "export")
    export_report(report, export_dir)
    (csv_file,) = Path(export_dir).glob("*.csv")
    assert csv_file.read_text().splitlines() == [
        "claim_incurred_date,lives,p1,p2,p3",
        "01/01/2020,1700,0.59,0.59,2.35",
        "02/01/2020,320,0.00,3.13,3.13",
        "03/01/2020,,0.00,2.00,2.00",
        "04/01/2020,100,10.00,10.00,",
    ]
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        export_report(report, export_dir)
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        import_report(spark, export_dir, horizon=4).collect()


def test_schema_mismatch_is_logged_and_constraints_are_still_checked(
    spark, make_book, caplog
):
    book = make_book()
    (claims_file,) = Path(book.location, "claims.parquet").iterdir()
    pq.write_table(
        pa.table({"claim_id": ["1", "1", "x"], "surplus": [1, 2, 3]}), claims_file
    )
    with caplog.at_level(logging.WARNING):
        findings = {
            row[0]: row[1:] for row in constraint_check(spark, book.location).collect()
        }
    assert findings["claims"] == (3, 1, 1, 0, 0)
    assert findings["payment_requests"] == (14, 0, 1, 1, 1)
    for issue in (
        "claim_id is string, not bigint",
        "notes is missing",
        "surplus is not declared",
    ):
        assert f"claims: column {issue}" in caplog.text


def test_materialize_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(workspace.CHECKPOINT_DIR_KEY, str(tmp_path))
    result = workspace.materialize(session.range(3), "numbers")
    assert result.count() == 3 and all(
        str(tmp_path) in path for path in result.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_creates_and_reuses_default_checkpoint_dir():
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    checkpoint_dir = workspace.get_checkpoint_dir(session)
    assert (
        Path(checkpoint_dir).is_dir()
        and workspace.get_checkpoint_dir(session) == checkpoint_dir
    )
