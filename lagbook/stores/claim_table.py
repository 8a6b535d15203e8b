"""The keyed table of first-paid claims, with ranks, sequence numbers and cell totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagbook.functions.measures import sum_columns
from lagbook.operators.constraints import enforce_constraints
from lagbook.session import shuffle_partitions
from lagbook.sources.schemas import DATE, INT, LONG, schema_of
from lagbook.sources.stored import SnapshotTable
from lagbook.sources.workspace import materialize

SCHEMA = schema_of(
    submission_id=LONG,
    request_id=LONG,
    policy_id=LONG,
    participant_id=LONG,
    cohort=DATE,
    check_month=DATE,
    cohort_rank=INT,
    check_rank=INT,
    cell_count=LONG,
    claim_number=LONG,
)
KEY = ("cohort_rank", "claim_number")
REQUIRED_COLUMNS = (
    "submission_id",
    "request_id",
    "cohort",
    "check_month",
    "check_rank",
    *KEY,
)


def number_claims(claims: DataFrame) -> DataFrame:
    """Number first-paid claims by cohort and check month, and add their cell's ranks and total.

    To avoid a global sort, each cell is salted by a hash of the submission ID and its slices are
    sorted separately. Row numbers are offset by the row counts of all preceding cells and slices.
    """
    cell_keys = ["cohort", "check_month"]
    salt = F.pmod(
        F.hash("submission_id"), F.lit(shuffle_partitions(claims.sparkSession))
    )
    salted = claims.select(*SCHEMA.names[:6], "weight", salt.alias("slice"))
    salted = materialize(salted, "sliced-claims")
    slice_totals = salted.groupBy(*cell_keys, "slice").agg(
        F.count("*").alias("rows"), *sum_columns("weight")
    )

    row_count = F.col("rows")
    cells = slice_totals.groupBy(*cell_keys).agg(*sum_columns("rows", "weight"))
    cells = cells.select(
        *cell_keys,
        F.dense_rank().over(Window.orderBy("cohort")).alias("cohort_rank"),
        F.dense_rank().over(Window.orderBy("check_month")).alias("check_rank"),
        F.col("weight").alias("cell_count"),
        (F.sum(row_count).over(Window.orderBy(*cell_keys)) - row_count).alias(
            "before_cell"
        ),
    )
    cell_window = Window.partitionBy(*cell_keys).orderBy("slice")
    offsets = slice_totals.withColumn(
        "before_slice", F.sum(row_count).over(cell_window) - row_count
    ).join(cells, cell_keys)

    slice_window = Window.partitionBy(*cell_keys, "slice").orderBy("submission_id")
    claim_number = (
        F.col("before_cell") + F.col("before_slice") + F.row_number().over(slice_window)
    )
    numbered_claims = salted.join(offsets, [*cell_keys, "slice"]).withColumn(
        "claim_number", claim_number
    )
    return numbered_claims.select(*SCHEMA.names)


def load_claims(numbered_claims: DataFrame, path: str) -> DataFrame:
    """Write claims and read them back. A constraint violation raises and leaves the table unchanged."""
    table = SnapshotTable(numbered_claims.sparkSession, path, SCHEMA)
    table.write(
        numbered_claims, check=lambda df: enforce_constraints(df, REQUIRED_COLUMNS, KEY)
    )
    return table.read()
