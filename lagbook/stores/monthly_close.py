"""Monthly close: merge the payment and enrollment feeds, then publish the next report."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lagbook.functions.labels import parse_month_label
from lagbook.functions.months import local_timestamp_literal
from lagbook.operators.exposure import cohort_exposure, project_policies
from lagbook.operators.payments import first_paid_claims
from lagbook.operators.report import ReportOptions, report_from_cells, side_by_side
from lagbook.operators.triangle import incremental_counts
from lagbook.sources.book import Book
from lagbook.sources.schemas import DATE, INT, LONG, TIMESTAMP, report_schema, schema_of
from lagbook.sources.stored import AppendTable, KeyedTable, SnapshotTable
from lagbook.sources.workspace import materialize
from lagbook.stores import enrollment_feed, payment_changes


class MonthlyClose:
    """Stores a book's payments, enrollment and published report in ``folder``, versioned by close.

    The last step of a close appends every table's version to a commit log, the register. Readers
    and the next close use only committed versions, so an interrupted close has no visible effect.
    """

    def __init__(self, book: Book, folder: str):
        spark, self.book = book.spark, book
        rejected_schema = enrollment_feed.REJECTED_SCHEMA
        lives_schema = schema_of(effective_month=DATE, lives=LONG)
        self._tables = {
            "payments": payment_changes.open_payments_table(
                spark, f"{folder}/payments"
            ),
            "enrollment": enrollment_feed.open_reports_table(
                spark, f"{folder}/enrollment"
            ),
            "quarantine": KeyedTable(
                spark, f"{folder}/quarantine", rejected_schema, ["line_id"]
            ),
            "lives": SnapshotTable(spark, f"{folder}/lives", lives_schema),
            "report": SnapshotTable(spark, f"{folder}/report", report_schema()),
        }
        commit_schema = schema_of(
            valuation=TIMESTAMP, **dict.fromkeys(self._tables, INT)
        )
        self._register = AppendTable(spark, f"{folder}/register", commit_schema)

    def open(self, as_of: datetime) -> None:
        """Copy the book's tables and publish the initial close, unless a close already exists."""
        if self._register.exists():
            return
        payment_changes.initialize_payments(
            self._tables["payments"], self.book["payment_requests"]
        )
        enrollment_feed.initialize_reports(
            self._tables["enrollment"], self.book["enrollment_reports"]
        )
        self._write_report(self._cells(), as_of)
        self._enter(as_of)

    def close(self, changes: DataFrame, feed: DataFrame, as_of: datetime) -> DataFrame:
        """Merge both feeds, publish the report for ``as_of``, and compare it with the previous one.

        Each cell shows its previous value, its value with only the payment changes, and its value
        with both feeds. The latest close can be rerun with the same or additional feed data.
        """
        if (
            not self._register.read()
            .filter(F.col("valuation") > local_timestamp_literal(as_of))
            .isEmpty()
        ):
            raise ValueError(f"a close later than {as_of} is published already")
        previous_commit = self._entry(
            F.col("valuation") < local_timestamp_literal(as_of)
        )
        latest_commit = self._entry(F.lit(True))
        for name, table in self._tables.items():
            table.restore(latest_commit[name])
        policies = self.book["policies"]
        payment_changes.merge_changes(self._tables["payments"], changes)
        enrollment_feed.merge_feed(self._tables["enrollment"], feed, policies)
        lines = enrollment_feed.parse_lines(feed, policies)
        rejected = lines.filter(F.col("status") != enrollment_feed.ACCEPTED).distinct()
        self._tables["quarantine"].upsert(rejected)

        cells = materialize(self._cells(), "closing-cells")
        interim = report_from_cells(
            cells, self._read("lives", previous_commit), ReportOptions(as_of)
        )
        reports = {
            "before": self._read("report", previous_commit),
            "interim": materialize(interim, "interim-report"),
            "after": self._write_report(cells, as_of),
        }
        self._enter(as_of)
        return _classify_restatements(side_by_side(reports, as_of))

    def report(self, valuation: datetime | None = None) -> DataFrame:
        """Return the report published for ``valuation``, or the latest report by default."""
        condition = (
            F.col("valuation") == local_timestamp_literal(valuation)
            if valuation
            else F.lit(True)
        )
        report_df = self._read("report", self._entry(condition))
        return report_df.orderBy(parse_month_label("claim_incurred_date"))

    def payments(self) -> DataFrame:
        """Return the payment requests as of the latest close."""
        return payment_changes.get_current_payments(self._read("payments"))

    def enrollment_reports(self) -> DataFrame:
        """Return the enrollment reports as of the latest close."""
        return enrollment_feed.get_current_reports(self._read("enrollment"))

    def quarantine(self) -> DataFrame:
        """Return the feed lines rejected up to the latest close, with the reason in ``status``."""
        return self._read("quarantine")

    def _cells(self) -> DataFrame:
        payments = payment_changes.get_current_payments(self._tables["payments"].read())
        return incremental_counts(
            first_paid_claims(payments, *self.book.claim_tables[1:])
        )

    def _write_report(self, cells: DataFrame, as_of: datetime) -> DataFrame:
        enrollment, lives, report = (
            self._tables[n] for n in ("enrollment", "lives", "report")
        )
        lives.write(
            cohort_exposure(project_policies(enrollment.read(), self.book["policies"]))
        )
        report.write(report_from_cells(cells, lives.read(), ReportOptions(as_of)))
        return report.read()

    def _enter(self, as_of: datetime) -> None:
        versions = (
            F.lit(t.latest_version()).alias(name) for name, t in self._tables.items()
        )
        commit = self.book.spark.range(1).select(
            local_timestamp_literal(as_of).alias("valuation"), *versions
        )
        self._register.append(commit)

    def _entry(self, condition: Column) -> Row:
        commit = (
            self._register.read().filter(condition).orderBy(F.desc("report")).first()
        )
        if commit is None:
            raise LookupError("no such close has been published")
        return commit

    def _read(self, name: str, commit: Row | None = None) -> DataFrame:
        return self._tables[name].read(
            before=(commit or self._entry(F.lit(True)))[name] + 1
        )


def _classify_restatements(cells: DataFrame) -> DataFrame:
    before, after = F.col("before"), F.col("after")
    status = (
        F.when(before.eqNullSafe(after), "unchanged")
        .when(before.isNull(), "new")
        .when(after.isNull(), "withdrawn")
        .otherwise("restated")
    )
    values = (
        F.col(name).alias(f"value_{name}") for name in ("before", "interim", "after")
    )
    keys = ("cohort", "period", "lives_before", "lives_after")
    return cells.select(*keys, *values, status.alias("status"))
