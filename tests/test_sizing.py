"""Task count scales with row count, even when the session has few shuffle partitions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lagbook import Book
from lagbook.operators.facts import combine_facts, combine_in_tasks, submission_facts
from lagbook.operators.sizing import (
    TASK_ROWS,
    repartition_with_salt,
    choose_partition_count,
)
from lagbook.plans import claims, loads, streams
from lagbook.sources.schemas import LONG, schema_of
from lagbook.sources.stored import TOMBSTONE_COLUMN, KeyedTable
from lagbook.stores.ledgers import SuspenseLedger
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    get_reference_sql,
    tuples,
)

pytestmark = pytest.mark.side_by_side

PAYMENT_COUNT = TASK_ROWS + 50_000


@pytest.fixture(scope="module")
def one_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def add_many_payments(book, submission_id_expr="id", day="2020-03-05"):
    """Append more than ``TASK_ROWS`` payments, all with the same check date."""
    payments_df = book.spark.range(0, PAYMENT_COUNT, numPartitions=4).selectExpr(
        "id AS request_id",
        f"{submission_id_expr} AS submission_id",
        "1L AS policy_id",
        f"TIMESTAMP_NTZ '{day} 00:00:00' AS check_date",
    )
    payments_df.write.parquet(
        f"{book.location}/payment_requests.parquet", mode="append"
    )


def max_partition_size(df, partition_expr):
    return max(
        size
        for _, size in df.withColumn("part", partition_expr)
        .groupBy("part")
        .count()
        .collect()
    )


def test_partition_count_scales_with_row_count(spark):
    assert (
        choose_partition_count(spark, 0) is None
        and choose_partition_count(spark, TASK_ROWS) is None
    )
    assert choose_partition_count(spark, TASK_ROWS + 1) == max(
        2, spark.sparkContext.defaultParallelism
    )
    assert choose_partition_count(spark, 5000 * TASK_ROWS) == 5000


def test_salting_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 3200, numPartitions=32).selectExpr("id div 3200 AS key")
    assert (
        max_partition_size(
            repartition_with_salt(skewed_df, 16, "key"), F.spark_partition_id()
        )
        <= 800
    )


@pytest.mark.parametrize("hot_rows", [3, 10**9])
def test_combine_in_tasks_matches_combine_facts(spark, awkward_book, hot_rows):
    payments_df, *related_dfs = Book(spark, awkward_book).claim_tables
    facts_df = submission_facts(payments_df.repartition(3), *related_dfs)
    actual_df = combine_in_tasks(facts_df, 5, hot_rows)
    expected_df = combine_facts(facts_df)
    assert (
        actual_df.dtypes == expected_df.dtypes and actual_df.rdd.getNumPartitions() == 5
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_large_late_claim_batches_are_split_across_tasks(
    one_partition, make_book, tmp_path
):
    book = make_book(payment_requests=[])
    ledger = SuspenseLedger(one_partition, f"{tmp_path}/suspense")
    for version, day in enumerate(["2020-03-05", "2020-02-05"]):
        add_many_payments(book, day=day)
        counts_df = streams.stream_late_claims(
            one_partition, book.location, work_dir=str(tmp_path)
        )
        inserted_df = ledger.entries.changes(version).filter(~F.col(TOMBSTONE_COLUMN))
        assert max_partition_size(inserted_df, F.input_file_name()) <= TASK_ROWS
    monthly_counts_df = counts_df.groupBy("check_month").sum("claim_count")
    assert tuples(monthly_counts_df) == [(date(2020, 2, 1), PAYMENT_COUNT)]
    assert_matches_sql(
        counts_df, book.location, get_reference_sql("stream_late_claims")
    )


@pytest.mark.parametrize("broadcast_keys", [0, 10**6])
def test_large_merge_splits_existing_row_lookup_across_tasks(
    spark, configure, monkeypatch, tmp_path, broadcast_keys
):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr("lagbook.operators.sizing.TASK_ROWS", 2500)
    monkeypatch.setattr("lagbook.sources.lookup.BROADCAST_KEYS", broadcast_keys)

    def make_df(start, stop, amount):
        return spark.range(start, stop, numPartitions=1).withColumn(
            "amount", F.lit(amount)
        )

    def sum_amounts(combined_df):
        assert (
            max_partition_size(combined_df.filter("amount < 100"), F.input_file_name())
            <= 2500
        )
        return combined_df.groupBy("id").agg(F.sum("amount").alias("amount"))

    table = KeyedTable(
        spark, f"{tmp_path}/table", schema_of(id=LONG, amount=LONG), ["id"]
    )
    table.write(make_df(0, 6000, 1))
    table.upsert(make_df(0, 5, 10), removed=make_df(0, 8, 1))
    table.upsert(make_df(4, 6, 20))
    table.merge(make_df(0, 6010, 100).filter("id != 2"), sum_amounts, tasks=1)
    counts_by_amount = dict(table.read().groupBy("amount").count().collect())
    assert counts_by_amount == {10: 1, 110: 3, 120: 2, 101: 5992, 100: 12}


def test_claim_store_bucket_count_scales_with_row_count(
    one_partition, make_book, tmp_path
):
    book = make_book(payment_requests=[])
    add_many_payments(book)
    ledger_df = loads.claim_ledger_store(
        one_partition, book.location, work_dir=str(tmp_path)
    )
    assert (
        ledger_df.count() == PAYMENT_COUNT
        and max_partition_size(ledger_df, F.spark_partition_id()) <= TASK_ROWS
    )


@pytest.mark.parametrize("submission_id", ["id div 2", "0L", "if(id % 3 = 0, 0, id)"])
def test_payment_sequence_splits_large_input_across_tasks(
    one_partition, make_book, tmp_path, submission_id
):
    book = make_book(payment_requests=[], submissions=[])
    add_many_payments(book, submission_id)
    submissions_df = (
        book.spark.range(PAYMENT_COUNT)
        .toDF("submission_id")
        .filter("submission_id != 7")
    )
    submissions_df.write.parquet(f"{book.location}/submissions.parquet", mode="append")
    claims.payment_sequence(one_partition, book.location).write.parquet(
        f"{tmp_path}/checks"
    )
    sequenced_df = book.spark.read.parquet(f"{tmp_path}/checks")
    assert max_partition_size(sequenced_df, F.input_file_name()) <= TASK_ROWS
    actual_sql = f"(FROM '{tmp_path}/checks/*.parquet')"
    expected_sql = f"({get_reference_sql('payment_sequence')})"
    with connect(book.location) as conn:
        for left, right in ((actual_sql, expected_sql), (expected_sql, actual_sql)):
            assert conn.sql(f"{left} EXCEPT ALL {right}").limit(1).fetchall() == []
