"""Readers for the input tables of an insurance book of business."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagbook.sources.schemas import TABLE_SCHEMAS, schema_differences

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Book:
    """Reader for the tables at ``location``, using their declared schemas.

    The location is either a directory with a ``<name>.parquet`` file or subdirectory per table, or
    ``catalog:<database>`` for catalog tables. Opening a table does not trigger a Spark job.
    """

    spark: SparkSession
    location: str

    def __getitem__(self, name: str) -> DataFrame:
        if table := self._catalog_name(name):
            return self.spark.table(table).to(TABLE_SCHEMAS[name])
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    @property
    def exposure_tables(self) -> tuple[DataFrame, DataFrame]:
        """Enrollment reports and policies, used for the report's denominator."""
        return self["enrollment_reports"], self["policies"]

    @property
    def claim_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Payment requests, submissions and claims, used for the report's numerator."""
        return self["payment_requests"], self["submissions"], self["claims"]

    @property
    def report_tables(self) -> tuple[DataFrame, ...]:
        """All five report inputs, in the argument order of the report functions."""
        return *self.exposure_tables, *self.claim_tables

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming source that picks up files as they arrive."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if table := self._catalog_name(name):
            return reader.table(table).to(TABLE_SCHEMAS[name])
        # The file stream source rejects a literal path to a single file but accepts a glob.
        return reader.schema(TABLE_SCHEMAS[name]).parquet(self._path("{" + name + "}"))

    def inspect(self, name: str) -> tuple[DataFrame, list[str]]:
        """Return a table cast to its declared column types, along with any schema mismatches.

        Missing columns and values that cannot be cast to the declared type are read as null.
        """
        table = self._catalog_name(name)
        raw_df = (
            self.spark.table(table)
            if table
            else self.spark.read.parquet(self._path(name))
        )
        casts = {}
        for field in TABLE_SCHEMAS[name]:
            value = F.col(field.name) if field.name in raw_df.columns else F.lit(None)
            if field not in raw_df.schema:
                casts[field.name] = value.cast("string").try_cast(field.dataType)
        return raw_df.withColumns(casts), schema_differences(
            raw_df.schema, TABLE_SCHEMAS[name]
        )

    def _catalog_name(self, name: str) -> str | None:
        location = str(self.location)
        return (
            f"{location.removeprefix(CATALOG_PREFIX)}.{name}"
            if location.startswith(CATALOG_PREFIX)
            else None
        )

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"
