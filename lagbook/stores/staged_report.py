"""The report as seven persisted stages, for runs that must be audited or resumed."""

import json
from collections.abc import Callable
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagbook.functions.measures import RATE_TYPE
from lagbook.operators import exposure, triangle
from lagbook.operators.payments import first_paid_claims
from lagbook.operators.report import ReportOptions, format_report, compute_cell_rates
from lagbook.sources.book import Book
from lagbook.sources.files import Folder
from lagbook.sources.schemas import DATE, INT, LONG, report_schema, schema_of
from lagbook.sources.stored import SnapshotTable

_RUN_METADATA_FILE = "run.json"
_STAGE_SCHEMAS = {
    "enrollment": schema_of(
        policy_id=LONG,
        effective_month=DATE,
        report_date=DATE,
        enrollment=LONG,
        months_in_contract=INT,
        end_date=DATE,
        months_remaining=INT,
    ),
    "exposure": schema_of(effective_month=DATE, lives=LONG),
    "claims": schema_of(
        submission_id=LONG, policy_id=LONG, cohort=DATE, check_month=DATE, weight=LONG
    ),
    "cells": schema_of(cohort=DATE, check_month=DATE, claim_count=LONG),
    "calendar": schema_of(cohort=DATE, period=INT, calendar_month=DATE),
    "aligned": schema_of(
        cohort=DATE,
        period=INT,
        claim_count=LONG,
        cumulative_count=LONG,
        lives=LONG,
        frequency=RATE_TYPE,
    ),
}


class StagedReport:
    """A resumable report run stored in ``folder``. A rerun computes only the missing stages."""

    def __init__(self, spark: SparkSession, folder: str, options: ReportOptions):
        schemas = {**_STAGE_SCHEMAS, "report": report_schema(options.horizon)}
        self.options = options
        self._folder = Folder(spark, folder)
        self.stages = {
            name: SnapshotTable(spark, f"{folder}/{name}", schema)
            for name, schema in schemas.items()
        }

    def __getitem__(self, stage: str) -> DataFrame:
        return self.stages[stage].read()

    def run(self, book: Book) -> None:
        """Compute and write each incomplete stage, reading upstream stages from storage."""
        self._claim_folder(book)
        stage_builders: dict[str, Callable[[], DataFrame]] = {
            "enrollment": lambda: exposure.enrollment_base(*book.exposure_tables),
            "exposure": self._exposure,
            "claims": lambda: first_paid_claims(*book.claim_tables),
            "cells": lambda: triangle.incremental_counts(self["claims"]),
            "calendar": lambda: triangle.development_calendar(
                self["cells"], self.options.horizon
            ),
            "aligned": self._aligned,
            "report": lambda: format_report(self["aligned"], self.options),
        }
        for name, build_stage in stage_builders.items():
            if not self.stages[name].exists():
                self.stages[name].write(build_stage())

    def control_counts(self) -> DataFrame:
        """Return each stage's ``row_count``, computed from its stored files."""
        counts = (
            self[name].agg(F.lit(name).alias("stage"), F.count("*").alias("row_count"))
            for name in self.stages
        )
        return reduce(DataFrame.union, counts)

    def _claim_folder(self, book: Book) -> None:
        """Write the run metadata, or raise if the folder was used with another book or options."""
        run_metadata = json.dumps(
            {"book": book.location, **asdict(self.options)}, default=str
        )
        if not self._folder.holds(_RUN_METADATA_FILE):
            self._folder.write_text(_RUN_METADATA_FILE, run_metadata)
        elif (
            stored_metadata := self._folder.read_text(_RUN_METADATA_FILE)
        ) != run_metadata:
            raise ValueError(
                f"{self._folder.path} holds the run {stored_metadata}, not {run_metadata}"
            )

    def _exposure(self) -> DataFrame:
        summaries = exposure.summarize_reports(
            self["enrollment"], ["effective_month", "end_date"]
        )
        projected = exposure.project_summaries(
            summaries, self.options.unknown_term_extra
        )
        return exposure.cohort_exposure(projected)

    def _aligned(self) -> DataFrame:
        calendar = self["calendar"].withColumnRenamed("calendar_month", "check_month")
        cell_rates = compute_cell_rates(self["cells"], self["exposure"], self.options)
        return cell_rates.join(calendar, ["cohort", "check_month"])
