"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory.
The following applies to all stages; see each stage's docstring for its own edge cases:

- Null and empty texts pass the filters and are packed as a single end-of-text token.
- Texts are never truncated, and an empty input produces an empty output.
- All stages except packing preserve the input columns. Packing ignores extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagbook.llm.decontamination import drop_contaminated
from lagbook.llm.jobs import (
    PACKING_TOKENIZER,
    read_corpus_table,
    get_surrogate_key,
    build_toxicity_model,
)
from lagbook.llm.near_duplicates import JaccardMatcher, drop_near_duplicates
from lagbook.llm.packing import pack_documents
from lagbook.llm.personal_data import replace_personal_data
from lagbook.llm.texts import configure_arrow_batch_size
from lagbook.llm.tokenizer import Tokenizer
from lagbook.llm.toxicity import drop_toxic
from lagbook.sources.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels.

    The score threshold is inclusive. Duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near-duplicates.

    Documents match if the Jaccard similarity of their five-word shingles is at least 0.8.
    Duplicate rows are reduced to one, and rows with a null id are always kept.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, JaccardMatcher(shingle_words=5, threshold=0.8))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table.

    The similarity threshold is inclusive. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def insert_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values, and recompute ``n_chars`` if the column exists.

    No rows are dropped, and duplicate rows get the same replacement text.
    """
    configure_arrow_batch_size(spark)
    pseudonymized = replace_personal_data(docs, get_surrogate_key(spark))
    if "n_chars" not in docs.columns:
        return pseudonymized
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return pseudonymized.withColumn("n_chars", F.coalesce(length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    Texts longer than one sequence are split into chunks. Duplicate rows are each packed.
    """
    configure_arrow_batch_size(spark)
    return pack_documents(docs, Tokenizer.load(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", insert_surrogates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each output as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
