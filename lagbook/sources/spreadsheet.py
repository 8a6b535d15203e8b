"""CSV export and import of the wide report, for use in spreadsheets."""

from pyspark.sql import DataFrame, SparkSession

from lagbook.defaults import HORIZON_MONTHS
from lagbook.functions.labels import parse_month_label
from lagbook.sources.schemas import report_schema


def export_report(report: DataFrame, output_dir: str, separator: str = ",") -> None:
    """Write the report to a new ``output_dir`` as a single CSV file with a header, sorted by date.

    Periods that have not ended are written as empty fields, and those without claims as ``0.00``.
    The report has one row per month, so a single file is enough for a book of any size.
    """
    sorted_df = report.repartition(1).sortWithinPartitions(
        parse_month_label("claim_incurred_date")
    )
    sorted_df.write.csv(output_dir, sep=separator, header=True, nullValue="")


def import_report(
    spark: SparkSession, path: str, horizon: int = HORIZON_MONTHS, separator: str = ","
) -> DataFrame:
    """Read an exported report, failing on a mismatched header or a malformed numeric value."""
    return spark.read.csv(
        path,
        schema=report_schema(horizon),
        sep=separator,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
