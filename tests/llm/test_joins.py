import pytest
from pyspark.sql import functions as F

from lagbook.llm import joins
from lagbook.llm.personal_data import replace_personal_data
from tests.llm.support import table
from tests.support import assert_same_rows, tuples


@pytest.mark.parametrize("choose", [joins.keep_rows, joins.drop_rows])
def test_splits_skewed_partition_when_keys_exceed_broadcast_threshold(
    spark, splits, monkeypatch, choose
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    ids = spark.range(0, 30_000, numPartitions=4)
    skewed_df = ids.selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "md5(string(id)) AS text"
    )
    assert splits(choose(skewed_df, F.col("doc_id"), spark.range(0, 30_000, 2)))


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("bits", "count"), [(1, 900), (700, 900), (1 << 27, 900), (1 << 27, 0)]
)
def test_bitmap_size_does_not_affect_join_result(spark, monkeypatch, how, bits, count):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "BITMAP_BITS", bits)
    column_exprs = (
        "int(nullif(id % 1000, 3)) AS doc_id",
        "id % 7 AS bitmap",
        "'kept' AS Bitmap_Page",
    )
    df = spark.range(-500, 2500).selectExpr(*column_exprs)
    join_keys = [F.col("doc_id"), F.col("bitmap")]
    decisions = spark.range(count).selectExpr(
        "id - 50 AS a", "id % 3 AS b", "string(id) AS c"
    )
    expected = df.join(decisions, F.expr("doc_id = a AND bitmap = b"), how)
    actual = joins.join_decisions(df, join_keys, decisions, how)
    assert actual.dtypes == expected.dtypes
    assert_same_rows(tuples(actual), tuples(expected))


def test_most_unmatched_rows_bypass_shuffle(as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    df = as_if_large.range(0, 50_000, numPartitions=3)
    decisions = as_if_large.range(0, 50_000, 10).toDF("decided")
    joined = joins.join_decisions(df, [F.col("id")], decisions)
    # In the union, the shuffle join's partitions come first and the three scan partitions last.
    partition_counts = sorted(joined.groupBy(F.spark_partition_id()).count().collect())
    assert sum(count for _, count in partition_counts) == 50_000
    assert 44_000 < sum(count for _, count in partition_counts[-3:]) <= 45_000


def test_replaces_names_across_documents_without_broadcast(spark, monkeypatch):
    # The person's name and the key are synthetic.
    rows = [
        (1, "Ask Mrs. Zelda Voss."),
        (2, "Zelda Voss called"),
        (3, None),
        (None, "no one"),
    ]
    documents, key = table(spark, rows), b"made up"
    broadcast_result = tuples(replace_personal_data(documents, key))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    shuffle_result = tuples(replace_personal_data(documents, key))
    assert_same_rows(shuffle_result, broadcast_result)
    assert "Zelda" not in str(shuffle_result)
