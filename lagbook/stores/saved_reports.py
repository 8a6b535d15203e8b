"""Build and publish reports for users' saved queries."""

import logging
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagbook.functions.labels import parse_month_label
from lagbook.operators.exposure import cohort_exposure, project_policies
from lagbook.operators.payments import first_paid_claims
from lagbook.operators.report import (
    ReportOptions,
    select_cell_counts,
    report_from_cells,
)
from lagbook.operators.scope import saved_listings, scoped_counts
from lagbook.operators.skew import HOT_GROUP_ROWS
from lagbook.sources.book import Book
from lagbook.sources.schemas import LONG, report_schema
from lagbook.sources.stored import PartitionedTable
from lagbook.sources.workspace import materialize
from lagbook.stores.policy_claims import PolicyClaims

_QUERY_KEY = ["query_id", "user_id"]

log = logging.getLogger(__name__)


class SavedQueries(NamedTuple):
    """A set of saved queries and the monthly aggregates needed to build their reports."""

    ids: list[int]
    counts: DataFrame
    lives: DataFrame

    @classmethod
    def of(
        cls,
        book: Book,
        query_id: int | None = None,
        user_id: int | None = None,
        claims: PolicyClaims | None = None,
    ) -> Self:
        """Load all queries, a user's queries, or a single query that the user must own.

        Claims are scanned once. Given ``claims``, only the queries' blocks are read, not payments.
        """
        queries = book["saved_queries"]
        if query_id is not None:
            queries = queries.filter(F.col("query_id") == query_id)
        if query_id is not None or user_id is not None:
            queries = queries.filter(F.col("user_id").eqNullSafe(user_id))
        # Safe to collect: queries are saved manually, so their number does not grow with the book.
        ids = [row.query_id for row in queries.select("query_id").collect()]
        if query_id is not None and not ids:
            raise LookupError(f"user {user_id} has no saved query {query_id}")
        listings = saved_listings(queries, book["query_scopes"], book["policies"])
        if claims:
            paid_claims = claims.blocks_of(listings)
        else:
            paid_claims = first_paid_claims(*book.claim_tables, hot_rows=HOT_GROUP_ROWS)
        counts = scoped_counts(paid_claims, listings, _QUERY_KEY)
        return cls(
            ids, counts, cohort_exposure(project_policies(*book.exposure_tables))
        )

    def stored(self) -> Self:
        """Return a copy with the aggregates materialized for reuse across reports."""
        return self._replace(
            counts=materialize(self.counts, "saved-cells"),
            lives=materialize(self.lives, "lives"),
        )

    def reports(self, options: ReportOptions) -> DataFrame:
        """Return each query's wide report, with ``query_id`` and ``user_id`` as leading columns."""
        cells = select_cell_counts(self.counts, options, _QUERY_KEY)
        return report_from_cells(cells, self.lives, options, _QUERY_KEY)


class SavedReports:
    """Stores one date-sorted file per saved query. Publishing overwrites only that query's file."""

    def __init__(self, spark: SparkSession, path: str, options: ReportOptions):
        self.path, self.options = path, options
        schema = report_schema(options.horizon, query_id=LONG, user_id=LONG)
        self.table = PartitionedTable(spark, path, schema, "query_id")

    @property
    def column_count(self) -> int:
        """The number of columns in each report, even an empty one, excluding the query key."""
        return len(report_schema(self.options.horizon))

    def publish(self, queries: SavedQueries) -> DataFrame:
        """Write the reports for ``queries``, log their column counts, and read them back."""
        sort_keys = ["query_id", parse_month_label("claim_incurred_date")]
        reports = (
            queries.reports(self.options)
            .repartition("query_id")
            .sortWithinPartitions(*sort_keys)
        )
        self.table.replace(queries.ids, reports)
        for query_id in queries.ids:
            log.info(
                "query %d has %d columns in %s", query_id, self.column_count, self.path
            )
        return (
            self.table.read()
            .filter(F.col("query_id").isin(queries.ids))
            .orderBy(*sort_keys)
        )
