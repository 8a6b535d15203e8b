"""Key, duplicate and referential integrity checks for inputs, and constraints for loads."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagbook.functions.measures import total


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table."""


@dataclass(frozen=True)
class Expectation:
    """A table's primary ``key`` and its foreign key ``link``, which references table ``target``."""

    key: tuple[str, ...]
    link: str
    target: str


REPORT_INPUTS = {
    "policies": Expectation(("policy_id",), "prior_policy_id", "policies"),
    "enrollment_reports": Expectation(
        ("policy_id", "report_year", "report_month"), "policy_id", "policies"
    ),
    "submissions": Expectation(("submission_id",), "submission_id", "claims"),
    "claims": Expectation(("claim_id",), "claim_id", "submissions"),
    "payment_requests": Expectation(("request_id",), "submission_id", "submissions"),
}

_CHECK_METRICS = (
    "row_count",
    "null_key_rows",
    "repeated_keys",
    "surplus_copies",
    "orphan_rows",
)


def _any_column_null(columns: Sequence[str]) -> Column:
    return reduce(or_, (F.col(name).isNull() for name in columns))


def _compute_check_metrics(
    df: DataFrame, expectation: Expectation, target_keys: DataFrame
) -> list[DataFrame]:
    """Return partial ``_CHECK_METRICS`` to sum, from one primary key and one foreign key scan."""
    key = expectation.key
    foreign_key = expectation.link
    count = F.col("count")
    # Strings can be long, so compare non-key string columns by hash.
    comparison_columns = (
        (
            F.unhex(F.sha2(name, 256))
            if dtype == "string" and name not in key
            else F.col(name)
        )
        for name, dtype in df.dtypes
    )
    row_counts = df.groupBy(*comparison_columns).count()
    key_counts = row_counts.groupBy(*key).agg(
        F.sum(count).alias("count"), F.count("*").alias("variants")
    )
    unmatched = (
        df.groupBy(foreign_key)
        .count()
        .join(target_keys.toDF(foreign_key), foreign_key, "left_anti")
    )
    return [
        key_counts.agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(_any_column_null(key), count)).alias("null_key_rows"),
            F.count_if(~_any_column_null(key) & (count > 1)).alias("repeated_keys"),
            F.sum(count - F.col("variants")).alias("surplus_copies"),
        ),
        unmatched.select(
            F.when(F.col(foreign_key).isNotNull(), count).alias("orphan_rows")
        ),
    ]


def check_tables(
    tables: Mapping[str, DataFrame],
    expectations: Mapping[str, Expectation] = REPORT_INPUTS,
) -> DataFrame:
    """Count each table's rows, null keys, duplicate keys, duplicate rows and orphan rows."""
    metric_dfs = []
    for name, expectation in expectations.items():
        target_keys = tables[expectation.target].select(
            *expectations[expectation.target].key
        )
        for metric_df in _compute_check_metrics(tables[name], expectation, target_keys):
            metric_dfs.append(metric_df.withColumn("table_name", F.lit(name)))
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    by_table = reduce(union, metric_dfs).groupBy("table_name")
    return by_table.agg(*(total(metric).alias(metric) for metric in _CHECK_METRICS))


def enforce_constraints(
    df: DataFrame, required: Sequence[str], key: Sequence[str]
) -> None:
    """Raise :class:`ConstraintError` on a null in a ``required`` column or a duplicate ``key``."""
    key_counts = df.groupBy(*key).agg(
        F.count("*").alias("rows"),
        F.count_if(_any_column_null(required)).alias("incomplete"),
    )
    null_row_count, duplicate_key_count = key_counts.agg(
        total("incomplete"), F.count_if(F.col("rows") > 1)
    ).first()
    if null_row_count:
        raise ConstraintError(
            f"{null_row_count} rows have a null in one of {', '.join(required)}"
        )
    if duplicate_key_count:
        raise ConstraintError(
            f"{duplicate_key_count} values of ({', '.join(key)}) are repeated"
        )
