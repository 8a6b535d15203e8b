"""Parse and load uploaded enrollment lines, and merge them into the enrollment reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagbook.functions.months import is_calendar_month
from lagbook.sources.schemas import LONG, TABLE_SCHEMAS, STRING, TIERS, schema_of
from lagbook.sources.stored import AppendTable, KeyedTable

ACCEPTED = "accepted"
REPORT_KEY = ("policy_id", "report_year", "report_month")
REJECTED_SCHEMA = StructType(
    [*TABLE_SCHEMAS["enrollment_feed"], *schema_of(status=STRING)]
)

_UPLOAD_ORDER = ("received_at", "line_id")
# Matches a line such as "3-2025,41,12,,15": a month, then four tiers that may be empty. Spaces use
# possessive quantifiers to prevent regex backtracking.
_LINE_PATTERN = r"\A *+[0-9]{1,2}-[0-9]{4} *+(?:, *+(?:-?[0-9]{1,9})? *+){4}\z"


def _parse_report_fields(feed: DataFrame) -> DataFrame:
    """Add the report year, month and tier columns. All are null for a malformed line."""
    cleaned_line = F.when(
        F.col("raw_line").rlike(_LINE_PATTERN), F.replace("raw_line", F.lit(" "))
    )
    fields = F.col("fields")
    report_columns = {
        "report_year": F.substring_index(fields[0], "-", -1),
        "report_month": F.substring_index(fields[0], "-", 1),
        **{tier: fields[index] for index, tier in enumerate(TIERS, start=1)},
    }
    return feed.withColumn("fields", F.split(cleaned_line, ",")).select(
        *feed.columns,
        *(col.try_cast("int").alias(name) for name, col in report_columns.items()),
    )


def _is_valid_report_month() -> Column:
    return is_calendar_month(F.col("report_year"), F.col("report_month"))


def parse_lines(feed: DataFrame, policies: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each line, and the parsed report fields to accepted lines.

    The status is the first that applies of ``malformed``, ``bad_month``, ``unknown_policy`` and
    ``accepted``. Invalid text never fails the job.
    """
    known_policies = policies.select("policy_id", F.lit(True).alias("is_known"))
    lines = _parse_report_fields(feed).join(known_policies, "policy_id", "left")
    status = (
        F.when(F.col("report_year").isNull(), "malformed")
        .when(~_is_valid_report_month(), "bad_month")
        .when(F.col("is_known").isNull(), "unknown_policy")
        .otherwise(ACCEPTED)
    )
    report_columns = ("report_year", "report_month", *TIERS)
    return lines.withColumn("status", status).select(
        *feed.columns,
        "status",
        *(
            F.when(F.col("status") == ACCEPTED, F.col(name)).alias(name)
            for name in report_columns
        ),
    )


def get_latest_reports(feed: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the latest accepted report for each policy and month, with its upload metadata."""
    upload = F.struct(*_UPLOAD_ORDER, *TIERS)
    valid_lines = _parse_report_fields(feed).filter(_is_valid_report_month())
    latest_uploads = valid_lines.groupBy(*REPORT_KEY).agg(F.max(upload).alias("upload"))
    return latest_uploads.join(policies, "policy_id", "left_semi").select(
        *REPORT_KEY, "upload.*"
    )


def open_reports_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the enrollment reports table, which tracks the ``line_id`` of rows from a feed."""
    schema = StructType(
        [*TABLE_SCHEMAS["enrollment_reports"], *schema_of(line_id=LONG)]
    )
    return KeyedTable(spark, path, schema, REPORT_KEY)


def initialize_reports(table: KeyedTable, reports: DataFrame) -> None:
    """Write the initial rows to a table from :func:`open_reports_table` if it does not exist."""
    if not table.exists():
        table.write(reports.withColumn("line_id", F.lit(None)))


def merge_feed(table: KeyedTable, feed: DataFrame, policies: DataFrame) -> None:
    """Upsert accepted lines, replacing matching initial rows and earlier uploads."""
    table.upsert_newer(get_latest_reports(feed, policies), _UPLOAD_ORDER)


def get_current_reports(stored_df: DataFrame) -> DataFrame:
    """Return rows from :func:`open_reports_table` in the enrollment reports schema."""
    return stored_df.drop("line_id")


class FeedLoader:
    """Loads valid feed lines into ``accepted`` and rejected lines into ``quarantine``.

    A third table, ``lines``, logs every ingested line. It is written first and the other two are
    derived from it, so a load can be retried or resumed without creating duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        report_schema = TABLE_SCHEMAS["enrollment_reports"]
        line_schema = StructType(
            [*report_schema, *schema_of(line_id=LONG, raw_line=STRING, status=STRING)]
        )
        self.lines = AppendTable(spark, f"{folder}/lines", line_schema)
        self.accepted = AppendTable(spark, f"{folder}/accepted", report_schema)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", REJECTED_SCHEMA)

    def load(self, feed: DataFrame, policies: DataFrame) -> None:
        """Deduplicate ``feed`` and ingest the lines that have not been loaded yet."""
        new_lines = feed.distinct().join(self.lines.read(), "line_id", "left_anti")
        self.lines.append(parse_lines(new_lines, policies))
        version = self.lines.latest_version()
        is_accepted = F.col("status") == ACCEPTED
        for table, condition in (
            (self.accepted, is_accepted),
            (self.quarantine, ~is_accepted),
        ):
            table.append(
                self.lines.read(after=table.latest_version()).filter(condition), version
            )
