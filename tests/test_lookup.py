"""Tests that batch lookups scan little more than the Parquet pages containing their keys."""

import pytest
from pyspark.sql import functions as F

from lagbook import Book
from lagbook.operators.payments import dated_payments
from lagbook.sources.lookup import MAX_IN_LIST_KEYS, BatchKeys
from lagbook.sources.schemas import LONG, schema_of
from lagbook.sources.stored import (
    SCANS_BEFORE_COPY,
    StaticLookupTable,
    KeyedTable,
    lookup_copy,
)
from lagbook.stores.ledgers import ClaimLedger
from tests.support import assert_same_rows, get_physical_plan, sum_scan_metric, tuples

pytestmark = pytest.mark.side_by_side


def test_weekly_and_daily_batches_avoid_full_table_scans(
    as_if_large, large_book, tmp_path
):
    payments, submissions, claims = Book(as_if_large, large_book).claim_tables
    ledger = ClaimLedger(as_if_large, str(tmp_path))
    ledger.add_payments(
        payments.filter("recorded_at < '2026-01-08'"), submissions, claims
    )
    tables = ledger.entries.read(), lookup_copy(
        submissions, "submission_id", f"{tmp_path}/copy"
    )
    for end, max_scan_fraction in (("2026-01-15", 0.4), ("2026-01-09", 0.2)):
        batch = dated_payments(payments).filter(
            F.col("recorded_at").between("2026-01-08", end)
        )
        keys = BatchKeys(batch, "submission_id")
        for table in tables:
            actual = keys.rows_of(table, "submission_id")
            assert_same_rows(
                tuples(actual), tuples(table.join(batch, "submission_id", "left_semi"))
            )
            assert 0 < sum_scan_metric(actual) < max_scan_fraction * table.count()


def test_static_table_switches_from_source_scans_to_lookup_copy(
    as_if_large, large_book
):
    payments, submissions, _ = Book(as_if_large, large_book).claim_tables
    batch = dated_payments(payments).filter(
        F.col("recorded_at").between("2026-01-08", "2026-01-09")
    )
    keys = BatchKeys(batch, "submission_id")
    table = StaticLookupTable(submissions, "submission_id", "participant_id")
    *source_dfs, copy_df, reused_df = (
        table.for_batch() for _ in range(SCANS_BEFORE_COPY + 2)
    )
    assert source_dfs[-1].inputFiles() == submissions.inputFiles()
    assert reused_df.inputFiles() == copy_df.inputFiles()
    from_source, from_copy = (
        keys.rows_of(df, "submission_id") for df in (source_dfs[-1], copy_df)
    )
    assert_same_rows(tuples(from_copy), tuples(from_source))
    assert 0 < sum_scan_metric(from_copy) < 0.2 * sum_scan_metric(from_source)


def test_base_layer_is_range_partitioned_by_key(as_if_large, tmp_path):
    unsorted_df = as_if_large.range(0, 50_000, numPartitions=4).select(
        F.xxhash64("id").alias("id")
    )
    by_file = lookup_copy(unsorted_df, "id", str(tmp_path)).groupBy(F.input_file_name())
    bounds = sum(
        sorted(row[1:] for row in by_file.agg(F.min("id"), F.max("id")).collect()), ()
    )
    assert len(bounds) == 16 and list(bounds) == sorted(bounds)


def test_bloom_filters_skip_layers_without_matching_keys(as_if_large, tmp_path):
    table = KeyedTable(as_if_large, tmp_path, schema_of(id=LONG), ["id"])
    for layer in range(4):
        table.upsert(as_if_large.range(layer, 200_000, 5, numPartitions=2))
    absent, present = (
        BatchKeys(as_if_large.range(n, 200_000, 10_000), "id") for n in (504, 500)
    )
    assert sum_scan_metric(table.lookup(absent)) == 0
    assert (
        table.lookup(present).count() == 20
        and sum_scan_metric(table.lookup(present)) <= 20 * 256
    )


@pytest.mark.parametrize("count", [MAX_IN_LIST_KEYS, MAX_IN_LIST_KEYS + 1])
def test_in_list_and_join_lookups_agree_with_outlier_keys(spark, count):
    batch = spark.range(0, 3 * (count - 1), 3).union(spark.range(2**62, 2**62 + 1))
    keys = BatchKeys(batch, "id")
    actual = keys.rows_of(spark.range(-5, 100_000), "id")
    assert sorted(tuples(actual)) == [(3 * n,) for n in range(count - 1)]
    assert ("Join" in get_physical_plan(actual)) == (count > MAX_IN_LIST_KEYS)
    assert keys.ranges[-1] == (2**62, 2**62)
