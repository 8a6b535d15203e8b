"""Per-submission aggregation of the three claim tables, covering ids found in any of them.

Each payment, submission or claim row is a *fact* about one submission id. Fact aggregation is
commutative and associative, so the same steps work for full tables and streaming micro-batches.
Unlike an outer join, it also allows partial aggregation before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagbook.functions.measures import money_total, zero_if_null, total
from lagbook.operators import sizing, skew
from lagbook.operators.payments import CHECK_ORDER

AWAITING_SUBMISSION = "awaiting_submission"
AWAITING_CLAIM = "awaiting_claim"
COUNTED = "counted"


def _any_true(flag: str) -> Column:
    return F.coalesce(F.max(flag), F.lit(False))


_FACT_AGGREGATES = {
    "has_submission": _any_true,
    "has_claim": _any_true,
    "participant_id": F.max,
    "incurred_date": F.max,
    "request_rows": total,
    "last_check": F.max,
    "paid_amount": money_total,
}


def submission_facts(
    payments: DataFrame, submissions: DataFrame, claims: DataFrame
) -> DataFrame:
    """Union the three tables or streams into facts, dropping rows with a null submission id."""
    has_check_date = F.col("check_date").isNotNull()
    payment_rows = payments.select(
        "submission_id",
        *CHECK_ORDER,
        has_check_date.cast("long").alias("weight"),
        F.lit(1).cast("long").alias("request_rows"),
        F.col("check_date").alias("last_check"),
        F.when(has_check_date, F.col("amount")).alias("paid_amount"),
    )
    submission_rows = submissions.selectExpr(
        "submission_id", "participant_id", "true AS has_submission"
    )
    claim_rows = claims.selectExpr(
        "claim_id AS submission_id", "incurred_date", "true AS has_claim"
    )
    # Put the input with the aliased id first so Spark preserves bucketing across the union.
    facts = claim_rows.unionByName(submission_rows, True).unionByName(
        payment_rows, True
    )
    return facts.filter(F.col("submission_id").isNotNull())


def combine_facts(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate facts to one row per submission, with its first check and that check's weight.

    Only the check columns and ``weight`` are required; other fact columns are aggregated if
    present. The ``by`` columns are additional grouping keys.
    """
    agg_exprs = [
        agg_fn(name).alias(name)
        for name, agg_fn in _FACT_AGGREGATES.items()
        if name in facts.columns
    ]
    by_check = facts.groupBy("submission_id", *by, *CHECK_ORDER)
    checks = by_check.agg(F.sum("weight").alias("weight"), *agg_exprs)
    dated_check = F.when(
        F.col("check_date").isNotNull(), F.struct(*CHECK_ORDER, "weight")
    )
    combined = checks.groupBy("submission_id", *by).agg(
        *agg_exprs, F.min(dated_check).alias("first")
    )
    return combined.select("*", "first.*").drop("first")


def combine_in_tasks(
    facts: DataFrame, tasks: int | None, hot_rows: int = skew.HOT_GROUP_ROWS
) -> DataFrame:
    """Run :func:`combine_facts` over ``tasks`` evenly sized partitions.

    Hot submissions, with roughly ``hot_rows`` facts or more, are pre-aggregated across all tasks.
    """
    if not tasks:
        return combine_facts(facts)
    if hot_keys := skew.find_hot_keys(facts, "submission_id", hot_rows, tasks):
        is_hot = F.col("submission_id").isin(hot_keys)
        salted = sizing.repartition_with_salt(
            facts.filter(is_hot), tasks, "submission_id", *CHECK_ORDER
        )
        facts = facts.filter(~is_hot).unionByName(
            combine_facts(salted, [sizing.SALT_COLUMN]), True
        )
    return combine_facts(sizing.repartition_by_keys(facts, tasks, "submission_id"))


def ledger_lines(
    payments: DataFrame, submissions: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return the participant, dates and payment totals for each submission id in any table.

    Rows are not deduplicated, and only rows with a check date count as paid.
    """
    return combine_facts(submission_facts(payments, submissions, claims)).select(
        "submission_id",
        "has_submission",
        "has_claim",
        "participant_id",
        "incurred_date",
        "request_rows",
        F.col("check_date").alias("first_check"),
        "last_check",
        "paid_amount",
        zero_if_null("weight").alias("weight"),
    )


def payment_status() -> Column:
    """Return why the triangle excludes a combined fact's first payment, or else ``COUNTED``."""
    return (
        F.when(~F.col("has_submission"), AWAITING_SUBMISSION)
        .when(~F.col("has_claim"), AWAITING_CLAIM)
        .when(F.col("incurred_date").isNull(), "undated_claim")
        .otherwise(COUNTED)
    )
