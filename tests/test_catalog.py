"""Tests for running jobs on a book backed by catalog tables."""

import pytest

from lagbook import Book
from lagbook.plans import JOBS
from lagbook.sources.schemas import TABLE_SCHEMAS
from tests.support import assert_matches_sql, get_reference_sql

pytestmark = pytest.mark.side_by_side

BUCKET_KEYS = {
    "payment_requests": "submission_id",
    "submissions": "submission_id",
    "claims": "claim_id",
}


@pytest.fixture(scope="module")
def catalog_book(spark, awkward_book, tmp_path_factory):
    spark.sql(
        f"CREATE DATABASE insurance LOCATION '{tmp_path_factory.mktemp('catalog')}'"
    )
    for name in TABLE_SCHEMAS:
        writer = Book(spark, awkward_book)[name].write
        if name in BUCKET_KEYS:
            writer = writer.bucketBy(8, BUCKET_KEYS[name])
        writer.saveAsTable(f"insurance.{name}")
    return "catalog:insurance"


@pytest.mark.parametrize(
    "name", ["frequency_triangle", "constraint_check", "stream_triangle_cells"]
)
def test_catalog_results_match_file_based_results(
    spark, awkward_book, catalog_book, name
):
    assert_matches_sql(
        JOBS[name](spark, catalog_book), awkward_book, get_reference_sql(name)
    )


def test_join_on_tables_bucketed_by_submission_id_avoids_shuffle(
    spark, catalog_book, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    JOBS["claim_months"](spark, catalog_book).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
