"""The report as a SQL table-valued function that takes a saved query ID and a user ID::

    SELECT * FROM frequency_report(:query_id, :user_id)

Only the query's owner gets rows. Any other call gets an empty result with the report schema. Spark
inlines the function and pushes both IDs down to the scans, so a call computes only its own report.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagbook.defaults import MONTH_LABEL_FORMAT
from lagbook.operators.report import ReportOptions
from lagbook.sources.book import Book
from lagbook.sources.schemas import report_schema
from lagbook.sources.stored import SnapshotTable
from lagbook.stores.saved_reports import SavedQueries

REPORT_FUNCTION = "frequency_report"

_CREATE_FUNCTION_SQL = """
CREATE OR REPLACE {kind} {name}(query_id BIGINT, user_id BIGINT)
RETURNS TABLE ({schema})
COMMENT 'The claim-frequency report of a saved query, for its owner'
RETURN SELECT {columns} FROM {source}
WHERE saved_query = query_id AND owner = user_id
ORDER BY to_date(claim_incurred_date, '{label}')"""


def register_report_function(
    book: Book, options: ReportOptions = ReportOptions(), name: str = REPORT_FUNCTION
) -> None:
    """Create or replace the temporary report function in the book's session.

    Each call computes the report from the source tables, valued at call time unless ``as_of`` is set.
    """
    view = f"{_validate_function_name(name)}_rows"
    _build_reports_with_owner(book, options).createOrReplaceTempView(view)
    _create_function(book.spark, "TEMPORARY FUNCTION", name, view, options)


def publish_report_function(
    book: Book,
    output_dir: str,
    options: ReportOptions = ReportOptions(),
    name: str = REPORT_FUNCTION,
) -> None:
    """Write every saved query's report to ``output_dir`` and create a permanent function over them.

    Any session on the same catalog can call it without this library and without scanning claims.
    Republishing switches all callers to the new results atomically.
    """
    reports = _build_reports_with_owner(book, options)
    table = SnapshotTable(book.spark, output_dir, reports.schema)
    table.write(reports)
    (path,) = table.paths()
    _create_function(
        book.spark, "FUNCTION", name, f"parquet.`{path.replace('`', '``')}`", options
    )


def call_report(
    spark: SparkSession,
    query_id: int | None,
    user_id: int | None,
    name: str = REPORT_FUNCTION,
) -> DataFrame:
    """Call the report function with both IDs as bound parameters."""
    params = {"query_id": query_id, "user_id": user_id}
    return spark.sql(
        f"SELECT * FROM {_validate_function_name(name)}(:query_id, :user_id)",
        args=params,
    )


def call_report_per_row(calls: DataFrame, name: str = REPORT_FUNCTION) -> DataFrame:
    """Call the function for each row's ``query_id`` and ``user_id`` in one pass over the claims.

    The IDs are the first result columns. A call with no results yields one row with null report columns.
    """
    statement = f"""
        SELECT calls.query_id, calls.user_id, report.*
        FROM {{calls}} calls
        LEFT JOIN LATERAL {_validate_function_name(name)}(calls.query_id, calls.user_id) report"""
    return calls.sparkSession.sql(statement, calls=calls)


def _build_reports_with_owner(book: Book, options: ReportOptions) -> DataFrame:
    reports = (
        SavedQueries.of(book).reports(options).filter(F.col("user_id").isNotNull())
    )
    return reports.withColumnsRenamed({"query_id": "saved_query", "user_id": "owner"})


def _create_function(
    spark: SparkSession, kind: str, name: str, source: str, options: ReportOptions
) -> None:
    schema = report_schema(options.horizon)
    template_args = {
        "schema": schema.toDDL(),
        "columns": ", ".join(schema.names),
        "label": MONTH_LABEL_FORMAT,
    }
    spark.sql(
        _CREATE_FUNCTION_SQL.format(
            kind=kind,
            name=_validate_function_name(name),
            source=source,
            **template_args,
        )
    )


def _validate_function_name(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", name):
        raise ValueError(f"{name!r} is not a plain function name")
    return name
