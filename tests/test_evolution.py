"""Tests for schema evolution in stored tables: added columns and type widening."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DataType

from lagbook.sources.evolution import NarrowingError, holds
from lagbook.sources.stored import EvolvingTable
from tests.support import get_file_mtimes, tuples

pytestmark = pytest.mark.side_by_side

# Maps each type to a boundary value and the other listed types it can be widened to losslessly.
TYPE_WIDENING_CASES = {
    "tinyint": ("-128", "smallint int bigint double decimal(12,2) decimal(30,4)"),
    "smallint": ("-32768", "int bigint double decimal(12,2) decimal(30,4)"),
    "int": ("-2147483648", "bigint double decimal(12,2) decimal(30,4)"),
    "bigint": ("-9223372036854775808", "decimal(30,4)"),
    "float": ("0.1", "double"),
    "double": ("0.1", ""),
    "decimal(5,2)": ("-999.99", "decimal(12,2) decimal(12,4) decimal(30,4)"),
    "decimal(12,2)": ("-9999999999.99", "decimal(30,4)"),
    "decimal(12,4)": ("-99999999.9999", "decimal(30,4)"),
    "decimal(30,4)": ("1e20", ""),
    "date": ("'1900-01-01'", "timestamp_ntz"),
    "timestamp_ntz": ("'2020-01-01 10:00'", ""),
    "timestamp": ("'2020-01-01 10:00'", ""),
    "string": ("'x'", ""),
    "array<int>": ("array(1, NULL)", "array<bigint>"),
    "array<bigint>": ("array(1)", ""),
    "map<string,int>": ("map('a', 1)", "map<string,double>"),
    "map<string,double>": ("map('a', 1)", ""),
}


@pytest.mark.parametrize("narrow", TYPE_WIDENING_CASES)
def test_only_lossless_type_widening_is_allowed(spark, tmp_path, narrow):
    value, wider_types = TYPE_WIDENING_CASES[narrow]
    accepted = [
        name
        for name in TYPE_WIDENING_CASES
        if holds(*map(DataType.fromDDL, (name, narrow)))
    ]
    assert set(accepted) == {narrow, *wider_types.split()}
    df = spark.sql(f"SELECT CAST({value} AS {narrow}) AS x")
    for i, wide_type in enumerate(wider_types.split()):
        table = EvolvingTable(spark, f"{tmp_path}/{i}")
        widened_df = df.select(df.x.cast(wide_type))
        table.offer(1, df)
        table.offer(2, widened_df.limit(0))
        actual = table.read().select("x")
        assert actual.dtypes == widened_df.dtypes and tuples(actual) == tuples(
            widened_df
        )


def test_loads_add_widen_and_omit_columns_without_rewriting_files(spark, tmp_path):
    table = EvolvingTable(spark, tmp_path)
    assert table.read().columns == ["load_number"] and table.read().isEmpty()
    initial_df = spark.sql(
        "SELECT 1 AS id, DATE '2020-01-02' AS paid, named_struct('a', 1) AS more"
    )
    table.offer(1, initial_df)
    mtimes = get_file_mtimes(tmp_path)
    widened_cols = "TIMESTAMP_NTZ '2021-03-04 05:06:07' AS PAID, named_struct('b', 'x', 'a', 2L) AS more"
    table.offer(3, spark.sql(f"SELECT 1.5 AS amount, {widened_cols}, 5000000000 AS id"))
    table.offer(2, spark.sql("SELECT 123456789.125 AS amount, NULL AS paid"))
    table.offer(1, initial_df)

    df = EvolvingTable(spark, tmp_path).read()
    assert df.columns == ["load_number", "id", "paid", "more", "amount"]
    assert sorted(tuples(df)) == [
        (1, 1, datetime(2020, 1, 2), (None, 1), None),
        (2, None, None, None, Decimal("123456789.125")),
        (3, 5_000_000_000, datetime(2021, 3, 4, 5, 6, 7), ("x", 2), Decimal("1.5")),
    ]
    assert (
        df.filter(
            "paid < TIMESTAMP_NTZ '2020-01-02 00:00:01' AND id < 4294967296"
        ).count()
        == 1
    )
    assert df.filter("amount < 123456789").count() == 1
    assert (
        table.loads() == [1, 3, 2]
        and mtimes.items() <= get_file_mtimes(tmp_path).items()
    )


def test_rejected_or_interrupted_load_leaves_table_unchanged(
    spark, tmp_path, stop_before_commit
):
    table = EvolvingTable(spark, tmp_path)
    table.offer(1, spark.sql("SELECT 1L AS id, 1.25 AS amount, 'a' AS note"))
    mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(
        NarrowingError, match="column id is stored as bigint.*to int;"
    ) as exc_info:
        table.offer(
            2, spark.sql("SELECT 2 AS id, 100.5 AS amount, 'b' AS note, 0 AS extra")
        )
    assert (
        exc_info.value.columns == ["id", "amount"]
        and get_file_mtimes(tmp_path) == mtimes
    )
    stop_before_commit(tmp_path)
    with pytest.raises(InterruptedError):
        table.offer(2, spark.sql("SELECT 2L AS id, 0 AS extra"))
    assert tuples(table.read()) == [(1, 1, Decimal("1.25"), "a")]
    table.offer(2, spark.sql("SELECT 2L AS id"))
    assert table.read().count() == 2
