import random
import re
import zlib
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lagbook.llm import jobs
from lagbook.llm.sharding import assign_shards, write_shards
from tests.llm.support import CONFLICTING_COLUMN_NAMES, table, with_conflicting_columns
from tests.support import spark_to_pandas

pytestmark = pytest.mark.side_by_side


def validate_shard_assignments(assigned_df, expected_count):
    assignments = spark_to_pandas(assigned_df)
    assert len(assignments) == expected_count
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )
    return assignments


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(
    spark, sample_book, capsys
):
    shard_plan_df = jobs.shard_plan(spark, sample_book)
    shard_plan_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
    documents = spark_to_pandas(jobs.read_corpus_table(spark, sample_book, "documents"))
    assignments = validate_shard_assignments(shard_plan_df, len(documents)).merge(
        documents
    )
    text_bytes = assignments.text.map(str.encode)
    assert (assignments["size"] == text_bytes.map(len) + 8).all()
    assert (assignments.text_crc32 == text_bytes.map(zlib.crc32)).all()
    assert assignments.groupby("text").shard.nunique().max() == 1
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(24))
    assert shard_sizes.max() < 1.02 * shard_sizes.min()


def test_splits_at_weighted_median_of_widest_dimension(spark):
    grid_df = spark.range(64).selectExpr(
        "id AS doc_id", "id div 8 AS x", "id % 8 AS y", "if(id < 16, 30, 10) AS size"
    )
    assignments = validate_shard_assignments(
        assign_shards(grid_df, "size", ["x", "y"], target_bytes=240), 64
    )
    assert (assignments.shard == 2 * (assignments.x >= 2) + (assignments.y >= 4)).all()


def build_reference_tree(rows, n_shards):
    """Return the document IDs in each k-d tree leaf. Assumes both dimensions have the same range."""
    if n_shards == 1:
        return [{row[0] for row in rows}]
    widest_dim = max(
        (2, 3), key=lambda d: max(row[d] for row in rows) - min(row[d] for row in rows)
    )
    sorted_rows = sorted(rows, key=lambda row: row[widest_dim])
    n_left = (n_shards + 1) // 2
    split_index = len(rows) * n_left // n_shards
    return build_reference_tree(
        sorted_rows[:split_index], n_left
    ) + build_reference_tree(sorted_rows[split_index:], n_shards - n_left)


def test_shards_match_reference_kd_tree_leaves(spark):
    rng = random.Random(1)
    rows = [(n, 7, rng.random() ** 3, rng.random()) for n in range(218)]
    rows += [(218, 7, 0.0, 0.0), (219, 7, 1.0, 1.0)]
    points_df = table(spark, rows, "doc_id long, size int, x double, y double")
    assignments = validate_shard_assignments(
        assign_shards(points_df, "size", ["x", "y"], shards=11), 220
    )
    assert list(assignments.groupby("shard").doc_id.agg(set)) == build_reference_tree(
        rows, 11
    )


@pytest.mark.parametrize(("count", "size"), [(1, 200_000), (40, 40_000), (200, 10_000)])
def test_large_rows_do_not_cause_undersized_shards(spark, count, size):
    is_large = f"id % 50 = 0 AND id < {50 * count}"
    df = spark.range(12_000).selectExpr(
        "id AS doc_id", f"if({is_large}, {size}, 100) AS size"
    )
    assignments = validate_shard_assignments(
        assign_shards(df, "size", ["doc_id"], shards=24), 12_000
    )
    shard_sizes = sorted(assignments.groupby("shard")["size"].sum())
    assert len(shard_sizes) == 24 and shard_sizes[-1] <= max(
        size, 1.01 * shard_sizes[0]
    )
    assert shard_sizes[-2] < 1.01 * shard_sizes[0]


@pytest.mark.parametrize(("copies", "shards"), [(400, 1), (430, 2), (3000, 8)])
def test_group_spans_minimum_number_of_shards(spark, copies, shards):
    df = spark.range(10_000).selectExpr(
        "id AS doc_id", f"greatest(id, {copies - 1}) AS text"
    )
    assignments = validate_shard_assignments(
        assign_shards(df, F.lit(9), ["doc_id"], shards=24, group="text"), 10_000
    )
    assert assignments[assignments.doc_id < copies].shard.nunique() == shards
    assert assignments.shard.value_counts().between(414, 420).all()


def test_size_of_null_and_empty_texts_equals_row_overhead(spark, tmp_path):
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, "é", "en", None)]
    documents_df = table(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    assignments = validate_shard_assignments(
        jobs.shard_plan(spark, str(tmp_path)), 3
    ).sort_values("doc_id")
    assert list(assignments["size"]) == [8, 8, 10] and list(assignments.text_crc32)[
        :2
    ] == [0, 0]


def test_skewed_source_and_group_are_split_across_shards(spark, tmp_path):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'hot', string(id % 9)) AS source",
        "if(id % 3 = 0, 0, id) AS copies",
        "10 + id % 50 AS size",
    )
    assigned_df = assign_shards(df, "size", ["source"], shards=7, group="copies")
    write_shards(assigned_df, str(tmp_path / "shards"))
    sizes_by_shard = validate_shard_assignments(
        spark.read.parquet(str(tmp_path / "shards")), 30_000
    ).groupby("shard")["size"]
    assert (
        len(sizes_by_shard) == 7
        and sizes_by_shard.sum().max() < 1.005 * sizes_by_shard.sum().min()
    )
    (shard_file,) = tmp_path.glob("shards/shard=3/*.parquet")
    assert pd.read_parquet(shard_file).slot.is_monotonic_increasing


def test_ten_level_tree_produces_equal_shards(spark):
    df = spark.range(60_000).selectExpr("id AS doc_id", "id % 251 AS x", "1 AS size")
    counts_df = (
        assign_shards(df, "size", ["x", "doc_id"], target_bytes=100)
        .groupBy("shard")
        .count()
    )
    assert dict(counts_df.collect()) == dict.fromkeys(range(600), 100)


def test_assigns_shards_to_all_edge_case_rows(spark):
    rows = [
        (None, None, None, None, None),
        (1, 5, float("nan"), date(2020, 1, 1), "same"),
        (1, 5, float("nan"), date(2020, 1, 1), "same"),
        (2, 10**12, float("inf"), date(1900, 1, 1), "same"),
        (3, 0, -1.5, None, "same"),
    ]
    df = table(spark, rows, "doc_id long, size long, x double, day date, shard string")
    df = with_conflicting_columns(df).withColumn("slot", F.lit("old"))
    assignments = validate_shard_assignments(
        assign_shards(df, "size", ["x", "day", "shard"], shards=6), 5
    )
    assert assignments.shard.between(0, 5).all() and (
        assignments[CONFLICTING_COLUMN_NAMES] == "mine"
    ).all(axis=None)
    assert assign_shards(df.limit(0), "size", ["x"], shards=3).collect() == []
    with pytest.raises(ValueError, match="one of shards and target_bytes"):
        assign_shards(df, "size", ["x"])
