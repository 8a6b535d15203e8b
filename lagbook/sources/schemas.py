"""Declared schemas for the input tables and the report."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lagbook.defaults import HORIZON_MONTHS
from lagbook.functions.measures import RATE_TYPE

LONG = LongType()
INT = IntegerType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)

TIERS = ("tier1", "tier2", "tier3", "tier4")


def schema_of(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


TABLE_SCHEMAS = {
    "policies": schema_of(
        policy_id=LONG,
        effective_date=DATE,
        months_in_contract=INT,
        segment=STRING,
        prior_policy_id=LONG,
    ),
    "enrollment_reports": schema_of(
        policy_id=LONG,
        report_year=INT,
        report_month=INT,
        **dict.fromkeys(TIERS, INT),
        received_at=TIMESTAMP,
    ),
    "submissions": schema_of(
        submission_id=LONG, participant_id=LONG, channel=STRING, received_at=TIMESTAMP
    ),
    "claims": schema_of(
        claim_id=LONG, incurred_date=DATE, claim_type=STRING, notes=STRING
    ),
    "payment_requests": schema_of(
        request_id=LONG,
        submission_id=LONG,
        policy_id=LONG,
        check_date=TIMESTAMP,
        amount=MONEY,
        recorded_at=TIMESTAMP,
    ),
    "payment_changes": schema_of(
        change_id=LONG,
        op=STRING,
        request_id=LONG,
        submission_id=LONG,
        policy_id=LONG,
        check_date=TIMESTAMP,
        amount=MONEY,
        recorded_at=TIMESTAMP,
    ),
    "enrollment_feed": schema_of(
        line_id=LONG, policy_id=LONG, raw_line=STRING, received_at=TIMESTAMP
    ),
    "saved_queries": schema_of(
        query_id=LONG,
        user_id=LONG,
        title=STRING,
        segment=STRING,
        effective_from=DATE,
        effective_to=DATE,
    ),
    "query_scopes": schema_of(query_id=LONG, policy_id=LONG),
}


def period_columns(horizon: int = HORIZON_MONTHS) -> list[str]:
    """Return the period column names of a wide triangle."""
    return [f"p{period}" for period in range(1, horizon + 1)]


def report_schema(
    horizon: int = HORIZON_MONTHS, **leading_columns: DataType
) -> StructType:
    """Return the wide report's schema with any ``leading_columns`` prepended."""
    rate_columns = dict.fromkeys(period_columns(horizon), RATE_TYPE)
    return schema_of(
        **leading_columns, claim_incurred_date=STRING, lives=LONG, **rate_columns
    )


def schema_differences(actual: StructType, expected: StructType) -> list[str]:
    """Return a message for each missing column, undeclared column or type mismatch."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    differences = []
    for name in {**expected_types, **actual_types}:
        if name not in actual_types:
            differences.append(f"column {name} is missing")
        elif name not in expected_types:
            differences.append(f"column {name} is not declared")
        elif actual_types[name] != expected_types[name]:
            differences.append(
                f"column {name} is {actual_types[name]}, not {expected_types[name]}"
            )
    return differences
