"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "block bucket corrections corrected_row count digest fields label lane listed_key piece point"
    " repeat_doc_id repeat_starts rewrite root row row_key rows_before sketch unit variant weight"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Ünï 😀 確認\u00a0\u2003end",
    "a\0b",
    "same " * 500,
]


def table(spark, rows, schema="doc_id long, text string"):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(3)


def query_corpus(corpus_dir, table_name, sql):
    """Run a DuckDB query against one table in a corpus directory and return the rows."""
    path = Path(corpus_dir) / f"{table_name}.parquet"
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
        return connection.sql(sql).fetchall()


def split_on_whitespace(text):
    return [word.decode() for word in (text or "").encode().split()]


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def has_clashing_columns(row):
    return all(row[name] == "mine" for name in CONFLICTING_COLUMN_NAMES)


def words(rng: random.Random, num_words: int) -> list[str]:
    syllables = "an be co da el fi go hu in jo ka lu me no or pa qui re st th".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for index, word in zip(
        rng.sample(range(len(tokens)), num_edits), words(rng, num_edits)
    ):
        tokens[index] = word + "z"
    return " ".join(tokens)
