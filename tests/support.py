"""Helpers for building small test books and comparing Spark results against DuckDB."""

import importlib
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lagbook.plans import JOBS
from lagbook.sources.schemas import TABLE_SCHEMAS

Rows = Sequence[Sequence]

_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def add_file(book_dir: Path | str, table_name: str, rows: Rows) -> None:
    """Append rows to a table as a new Parquet file.

    Dates, timestamps and decimals may be strings. Short rows are padded with nulls.
    """
    schema = TABLE_SCHEMAS[table_name]
    records = [dict(zip(schema.names, row)) for row in rows]
    for field in schema:
        dtype = field.dataType.simpleString()
        parse = Decimal if dtype.startswith("decimal") else _PARSERS.get(dtype)
        for record in records:
            if parse and isinstance(record.get(field.name), str):
                record[field.name] = parse(record[field.name])
    table_dir = Path(book_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    target_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file, which Spark ignores, so a running stream never reads a partial file.
    temp_path = target_path.with_name(f".{target_path.name}")
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), temp_path)
    temp_path.rename(target_path)


def write_book(book_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every table of a book and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        add_file(book_dir, name, tables.get(name, []))
    return str(book_dir)


def connect(book_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the book."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(book_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def sql_to_pandas(book_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB and return a pandas DataFrame.

    The result is built from plain Python values to match :func:`spark_to_pandas`.
    """
    with connect(book_dir) as connection:
        result = connection.sql(sql)
        return pd.DataFrame(result.fetchall(), columns=result.columns)


def spark_to_pandas(result: DataFrame) -> pd.DataFrame:
    return pd.DataFrame(tuples(result), columns=result.columns)


def tuples(result: DataFrame) -> list[tuple]:
    return [tuple(row) for row in result.collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_scan_metric(
    df: DataFrame, metric: str = "numOutputRows", column: str | None = None
) -> int:
    """Execute ``df`` and sum a metric over its Parquet scans. Requires AQE to be disabled.

    If ``column`` is given, include only the scans that read that column.
    """
    df = df.select("*")
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    scans = (scan for scan in scans if scan.nodeName().startswith("Scan parquet"))
    scans = (
        scan
        for scan in scans
        if not column or column in list(scan.schema().fieldNames())
    )
    return sum(scan.metrics().apply(metric).value() for scan in scans)


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the mtime of every file under a directory, for checking that nothing was written."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, value) for value in row if not isinstance(value, float)
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal, comparing floats with a small tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(result: DataFrame, book_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over the same book."""
    with connect(book_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = list(
            zip(
                expected.columns,
                (_SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types),
            )
        )
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_same_rows(result.collect(), expected.fetchall())


def get_reference_sql(job_name: str) -> str | None:
    """Return the SQL query that reproduces a job's exact result, or None if there is none."""
    sql_module = importlib.import_module(f"{JOBS[job_name].__module__}_sql")
    return getattr(sql_module, f"{job_name.upper()}_SQL", None)
