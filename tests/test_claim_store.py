"""Tests for the claim tables bucketed by submission and first-paid claims partitioned by policy."""

import re
import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lagbook import Book
from lagbook.operators.payments import first_paid_claims
from lagbook.operators.scope import apply_scope, count_listings, scoped_counts
from lagbook.plans import JOBS, loads
from lagbook.stores.claim_store import ClaimStore
from lagbook.stores.policy_claims import PolicyClaims
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    get_physical_plan,
    sum_scan_metric,
    get_reference_sql,
    tuples,
)

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def store(as_if_large, sample_book, tmp_path_factory):
    claim_store = ClaimStore(as_if_large, str(tmp_path_factory.mktemp("it's a store")))
    claim_store.store(Book(as_if_large, sample_book))
    return claim_store


def get_shuffle_keys(df):
    return re.findall(r"- Exchange \w+\(?(\w*)", get_physical_plan(df))


def test_only_cell_aggregation_shuffles(store, sample_book):
    assert get_shuffle_keys(store.lines()) == [] and get_shuffle_keys(
        store.cells()
    ) == ["cohort"]
    assert get_physical_plan(store.lines()).count("Bucketed: true") == 3
    assert_matches_sql(
        store.lines(), sample_book, get_reference_sql("claim_ledger_store")
    )
    assert_matches_sql(
        store.cells(), sample_book, get_reference_sql("incremental_counts")
    )
    assert (
        get_shuffle_keys(JOBS["claim_months"](store.spark, store.book.location)) == []
    )


def test_submission_and_request_lookups_avoid_full_scans(store, sample_book):
    book = Book(store.spark, sample_book)
    sampled_claims = (
        first_paid_claims(*book.claim_tables).orderBy(F.hash("request_id")).take(2)
    )
    ids = [row.submission_id for row in sampled_claims]
    for name, df in store.rows_of(ids).items():
        key = "claim_id" if name == "claims" else "submission_id"
        assert_same_rows(tuples(df), tuples(book[name].filter(F.col(key).isin(ids))))
        assert sum_scan_metric(df, "numFiles") <= 3
        assert 2 <= sum_scan_metric(df) <= 4 * 256 < book[name].count() / 8
    payments = book["payment_requests"]
    request_id = sampled_claims[0].request_id
    actual = store.payments_of([request_id])
    assert_same_rows(
        tuples(actual), tuples(payments.filter(F.col("request_id") == request_id))
    )
    assert sum_scan_metric(actual) < payments.count() / 7


def test_skewed_and_null_keys_are_stored_unbucketed_without_data_loss(
    as_if_large, awkward_book, tmp_path
):
    book = Book(as_if_large, awkward_book)
    store = ClaimStore(as_if_large, str(tmp_path))
    store.store(book, buckets=3, hot_rows=50)
    for source_df, stored_df in zip(book.claim_tables, store.book.claim_tables):
        assert_same_rows(tuples(stored_df), tuples(source_df))
    (skew_partition,) = tmp_path.rglob("is_spread=true")
    skewed_df = as_if_large.read.parquet(str(skew_partition))
    assert {row.submission_id for row in skewed_df.collect()} == {3, None}
    (skew_scan,) = re.findall(".*is_spread=true.*", get_physical_plan(store.lines()))
    assert "Bucketed" not in skew_scan and len(get_shuffle_keys(store.lines())) == 2
    assert_matches_sql(
        store.lines(), awkward_book, get_reference_sql("claim_ledger_store")
    )
    assert_matches_sql(
        store.cells(), awkward_book, get_reference_sql("incremental_counts")
    )


def test_rerun_after_dropped_catalog_entry_writes_no_files(spark, make_book, tmp_path):
    payments = [(11, 1, 1, "2020-01-25", "5.00")] * 2 + [
        (12, 1, 1, "2020-03-05", "-1.50")
    ]
    payments += [
        (10, 1, 1, None, "99.00"),
        (21, 2, 1, None, "7.00"),
        (0, None, 1, "2020-01-01"),
    ]
    book = make_book(
        payment_requests=payments, submissions=[(1, 7)], claims=[(3, "2020-01-05")]
    )
    database = f"claims_{uuid.uuid4().hex}"
    options = {"database": database, "work_dir": str(tmp_path)}
    loads.claim_ledger_store(spark, book.location, buckets=2, **options)
    mtimes = get_file_mtimes(tmp_path)
    spark.sql(f"DROP TABLE {database}.payment_requests")
    first_check = datetime(2020, 1, 25)
    last_check = datetime(2020, 3, 5)
    assert sorted(
        tuples(loads.claim_ledger_store(spark, book.location, **options))
    ) == [
        (1, True, False, 7, None, 4, first_check, last_check, Decimal("8.50"), 2),
        (2, False, False, None, None, 1, None, None, 0, 0),
        (3, False, True, None, date(2020, 1, 5), 0, None, None, 0, 0),
    ]
    assert get_file_mtimes(tmp_path) == mtimes


def test_changed_source_replaces_all_tables_atomically(
    spark, make_book, tmp_path, stop_before_commit
):
    book = make_book()
    store = ClaimStore(spark, str(tmp_path))
    with pytest.raises(LookupError):
        store.lines()
    store.store(book, buckets=2)
    add_file(book.location, "submissions", [(12, None)])
    stop_before_commit(f"{store.folder}/_editions")
    with pytest.raises(InterruptedError):
        store.store(book)
    assert ClaimStore(spark, str(tmp_path)).lines().count() == 10
    store.store(book)
    assert_matches_sql(
        store.lines(), book.location, get_reference_sql("claim_ledger_store")
    )


def test_append_rewrites_no_files_and_adds_no_shuffles(
    as_if_large, make_book, tmp_path, stop_before_commit
):
    new_rows = {
        "payment_requests": [(70, 7, 4, "2020-03-01"), (120, 12, 1, "2020-06-06")],
        "submissions": [(11, 5), (12, 6)],
        "claims": [(12, "2020-05-05")],
    }
    book = make_book()
    batch = Book(as_if_large, make_book(**new_rows).location)
    store = ClaimStore(as_if_large, str(tmp_path))
    store.store(Book(as_if_large, book.location), buckets=2)
    mtimes = get_file_mtimes(tmp_path)
    stop_before_commit(f"{store.folder}/_editions")
    with pytest.raises(InterruptedError):
        store.append("june", *batch.claim_tables)
    as_if_large.sql(f"DROP TABLE {store.database}.payment_requests")
    store = ClaimStore(as_if_large, str(tmp_path))
    assert store.book["payment_requests"].count() == book["payment_requests"].count()

    store.append("june", *batch.claim_tables)
    assert mtimes.items() < get_file_mtimes(tmp_path).items()
    assert_matches_sql(
        store.cells(before="june"),
        book.location,
        get_reference_sql("incremental_counts"),
    )
    for name, rows in new_rows.items():
        add_file(book.location, name, rows)
    assert_matches_sql(
        store.lines(), book.location, get_reference_sql("claim_ledger_store")
    )
    assert_same_rows(
        tuples(store.book["payment_requests"]), tuples(book["payment_requests"])
    )
    assert get_shuffle_keys(store.lines()) == [] and get_shuffle_keys(
        store.cells()
    ) == ["cohort"]

    mtimes = get_file_mtimes(tmp_path)
    store.append("june", *batch.claim_tables)
    store.store(book)
    with pytest.raises(ValueError, match="submission_id 1[12] is stored already"):
        store.append("july", *batch.claim_tables)
    assert get_file_mtimes(tmp_path) == mtimes and store.loads() == ["first", "june"]


def test_newly_skewed_submission_keeps_earlier_payments_through_compaction(
    spark, make_book, tmp_path
):
    skewed_rows = [(1000 + n, 1, 1, "2020-09-09", "1.00") for n in range(60)]
    book = make_book()
    batch = make_book(payment_requests=skewed_rows, submissions=[], claims=[])
    store = ClaimStore(spark, str(tmp_path))
    store.store(book, buckets=2)
    store.append("flood", *batch.claim_tables, hot_rows=50)
    assert_matches_sql(
        store.cells(before="flood"),
        book.location,
        get_reference_sql("incremental_counts"),
    )
    add_file(book.location, "payment_requests", skewed_rows)

    def verify_and_count_skewed():
        assert_matches_sql(
            store.lines(), book.location, get_reference_sql("claim_ledger_store")
        )
        return (
            spark.table(f"{store.database}.payment_requests")
            .filter("is_spread")
            .count()
        )

    assert verify_and_count_skewed() == len(skewed_rows)
    store.compact(hot_rows=50)
    store.append("flood", *batch.claim_tables)
    assert (
        verify_and_count_skewed()
        == book["payment_requests"].filter("submission_id = 1").count()
        > len(skewed_rows)
    )
    with pytest.raises(LookupError, match="compacted"):
        store.cells(before="flood")


def test_does_not_overwrite_unrelated_table(spark, make_book, tmp_path):
    spark.sql(f"CREATE DATABASE occupied LOCATION '{tmp_path}/database'")
    spark.range(3).write.saveAsTable("occupied.claims")
    with pytest.raises(ValueError, match="occupied.claims exists"):
        ClaimStore(spark, f"{tmp_path}/store", "occupied").store(make_book())
    assert (
        spark.table("occupied.claims").count() == 3
        and not (tmp_path / "store").exists()
    )


def test_small_scope_uses_dynamic_partition_pruning(
    spark, as_if_large, sample_book, tmp_path
):
    PolicyClaims(spark, str(tmp_path)).store(JOBS["claim_months"](spark, sample_book))
    book = Book(as_if_large, sample_book)
    policy_claims = PolicyClaims(as_if_large, str(tmp_path))
    paid = JOBS["claim_months"](as_if_large, sample_book).drop("period")
    id_a, id_b = (
        row.policy_id for row in paid.select("policy_id").dropna().distinct().take(2)
    )
    scope = as_if_large.sql(
        f"VALUES ({id_a}), ({id_a}), ({id_b}), (NULL) AS scope(policy_id)"
    )
    for dedupe in (False, True):
        actual = policy_claims.claims(scope, dedupe_scope=dedupe)
        assert_same_rows(
            tuples(actual), tuples(apply_scope(paid, scope, dedupe_scope=dedupe))
        )
        assert "dynamicpruningexpression(policy_block" in get_physical_plan(actual)
        assert 1 <= sum_scan_metric(actual, "numFiles") <= 2
    assert sum_scan_metric(policy_claims.claims(book["policies"]), "numFiles") > 30
    expected = scoped_counts(paid, count_listings(scope))
    assert_same_rows(tuples(policy_claims.counts(scope)), tuples(expected))


def test_stored_claims_are_reused_only_when_requested(spark, make_book, tmp_path):
    book = make_book(query_scopes=[(5, 4), (6, 1)])

    def load_scoped_claims(**options):
        options |= {"query_id": 5, "blocks": 4, "work_dir": str(tmp_path)}
        return tuples(loads.stored_scope_claims(spark, book.location, **options))

    april = date(2020, 4, 1)
    assert load_scoped_claims(reuse=True) == [(5, 7, 4, april, april, 1)]
    add_file(book.location, "payment_requests", [(70, 7, 1, "2020-04-03")])
    assert len(load_scoped_claims(reuse=True)) == 1 and load_scoped_claims() == []
