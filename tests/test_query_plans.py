"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from lagbook.operators.constraints import REPORT_INPUTS
from lagbook.plans import JOBS

# Maximum number of shuffles allowed for each job that builds a single lazy plan.
SHUFFLE_COUNTS = {
    "frequency_triangle": 11,
    "scoped_frequency_triangle": 14,
    "incremental_counts": 5,
    "first_payment": 3,
    "cohort_exposure": 4,
    "earned_exposure": 5,
    "policy_triangles": 5,
    "paid_amount_triangle": 6,
    "reserve_standard_errors": 8,
    "payment_reconciliation": 4,
    "payment_lag_percentiles": 5,
    "top_claimants": 7,
    "tier_mix": 1,
    "approx_dominant_policies": 2,
}


@pytest.fixture
def plan_of(spark, sample_book, configure, capsys):
    """Return a function that gets a job's physical plan with AQE and auto-broadcast joins disabled."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(job_name):
        JOBS[job_name](spark, sample_book).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_job_scans_each_table_once_and_runs_entirely_in_jvm(plan_of, name):
    plan = plan_of(name)
    scans = re.findall(r"FileScan parquet.*?/(\w+)\.parquet", plan)
    if name == "scoped_frequency_triangle":
        # The scope is a separate input. Here it is the policies table, so allow one extra scan.
        scans.remove("policies")
    assert scans and len(scans) == len(set(scans))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|Broadcast|SinglePartition", plan
    )
    assert len(re.findall(r"- Exchange ", plan)) <= SHUFFLE_COUNTS[name]


def test_report_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("frequency_triangle")
    assert not re.search(
        "notes|amount|recorded_at|received_at|channel|segment|participant", plan
    )
    for pushed_filter in (
        "IsNotNull(check_date)",
        "IsNotNull(incurred_date)",
        "(report_month,12)",
    ):
        assert pushed_filter in plan


def test_constraint_check_scans_each_table_at_most_twice_plus_once_per_foreign_key(
    plan_of,
):
    plan = plan_of("constraint_check")
    scans = re.findall(r"FileScan parquet.*?/(\w+)\.parquet", plan)
    referenced_tables = [constraints.target for constraints in REPORT_INPUTS.values()]
    assert all(
        1 <= scans.count(name) <= 2 + referenced_tables.count(name)
        for name in REPORT_INPUTS
    )
    assert "Broadcast" not in plan


def test_member_days_are_aggregated_by_day_before_single_partition_shuffle(plan_of):
    plan = plan_of("member_day_exposure")
    assert re.search(r"SinglePartition.*\n.*HashAggregate\(keys=\[day", plan)
    assert len(re.findall("FileScan", plan)) == 2 and plan.count("SinglePartition") == 1


def test_top_claimants_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit.*Partial", plan_of("top_claimants"))


def test_building_report_plan_triggers_no_spark_jobs(spark, sample_book):
    sc = spark.sparkContext
    sc.setJobGroup("building", "building the report's plan")
    try:
        JOBS["frequency_triangle"](spark, sample_book)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup("building")
