"""Predefined corpus jobs. Each takes a SparkSession and a corpus directory and returns a DataFrame.

A corpus directory contains ``documents.parquet`` and, for jobs that need them, ``labels.parquet``,
``benchmark.parquet``, ``pages.parquet`` and ``embeddings.parquet``.
"""

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagbook.llm.decontamination import flag_contaminated
from lagbook.llm.html_text import extract_text
from lagbook.llm.near_duplicates import JaccardMatcher, near_duplicate_classes
from lagbook.llm.packing import chunk_documents, assign_chunks_to_sequences
from lagbook.llm.periodic_runs import find_periodic_runs
from lagbook.llm.personal_data import replace_personal_data
from lagbook.llm.sharding import assign_shards
from lagbook.llm.substrings import remove_repeated_passages
from lagbook.llm.texts import configure_arrow_batch_size
from lagbook.llm.token_counts import count_tokens
from lagbook.llm.tokenizer import Tokenizer
from lagbook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from lagbook.llm.urls import classify_urls, train_url_classifier
from lagbook.llm.vector_codes import encode_vectors, train_codebooks
from lagbook.operators.skew import skew_aware_join
from lagbook.sources.workspace import resolve_work_dir, materialize

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
# Spark redacts settings with "secret" in their names from its logs.
SURROGATE_KEY_SETTING = "spark.lagbook.surrogate.secret"

_PUBLIC_FALLBACK_KEY = "public key for trial runs"
_ROW_OVERHEAD_BYTES = 8

log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table and configure the session's Arrow batch size for text data."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic 25% of document ids as the holdout set for classifier evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def build_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the corpus labels, excluding the holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity(documents, labels.filter(~is_held_out()))


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's surrogate secret, or warn and use the public fallback if it is unset."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is unset, so replaced values can be guessed", SURROGATE_KEY_SETTING
        )
    return (key or _PUBLIC_FALLBACK_KEY).encode()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 75% of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, build_toxicity_model(documents, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 4096,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document. Runs sharing a ``cache_dir`` tokenize only new texts."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        Tokenizer.load(COUNTING_TOKENIZER, tokenizer_dir),
        resolve_work_dir(spark, cache_dir, "token-counts"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def packing_plan(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's checksum and position in the packed training sequences."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = chunk_documents(
        documents, Tokenizer.load(PACKING_TOKENIZER, tokenizer_dir)
    )
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign_chunks_to_sequences(checksummed, documents.count())


def shard_plan(spark: SparkSession, data_dir: str, *, shards: int = 24) -> DataFrame:
    """Assign documents to shards balanced by byte size, partitioned by language, source and id.

    Identical texts share a shard unless their total size exceeds one shard. ``law`` is always
    ``bytes``. ``grown_shard`` is null because adding a shard rebuilds the partition tree.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.length(text_bytes).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    assigned = assign_shards(
        materialize(manifest, "manifest"),
        "size",
        ["lang", "source", "doc_id"],
        shards=shards,
        group="text_hash",
    )
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text, preserving paragraph, list and table layout."""
    return extract_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def page_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    labels: str = "url_labels",
    rules: str | None = None,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using the corpus's rules and labelled URLs.

    ``labels`` names a table with ``url`` and ``blocked`` columns. ``rules`` names a table with
    ``verdict``, ``host`` and ``path`` columns.
    """
    model = train_url_classifier(read_corpus_table(spark, data_dir, labels))
    url_rules = read_corpus_table(spark, data_dir, rules) if rules else None
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), model, url_rules
    )
    return classified.select("page_id", "url", "rule", "block_probability", "verdict")


def word_pair_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs at a word-bigram Jaccard threshold of 0.8."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_classes(
        documents, JaccardMatcher(shingle_words=2, threshold=0.8)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(*tables)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with surrogate values and report their spans."""
    documents = read_corpus_table(spark, data_dir, "documents")
    replaced = replace_personal_data(
        documents, get_surrogate_key(spark), spans_column="spans"
    )
    return replaced.select(
        "doc_id", "text", F.size("spans").alias("n_replaced"), "spans"
    )


def private_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with surrogate values, requiring a configured secret.

    Like :func:`surrogate_texts`, but for production data: raises instead of using the fallback key.
    """
    if not spark.conf.get(SURROGATE_KEY_SETTING, None):
        raise ValueError(f"set {SURROGATE_KEY_SETTING} to a secret of your own")
    return surrogate_texts(spark, data_dir)


def collapsed_texts(
    spark: SparkSession, data_dir: str, *, min_length: int = 6, min_exponent: float = 4
) -> DataFrame:
    """Collapse the periodic runs in each text to a single period and report their spans."""
    with_runs = find_periodic_runs(
        read_corpus_table(spark, data_dir, "documents"), min_length, min_exponent
    )
    return with_runs.select(
        "doc_id", "n_words", "n_dropped", "runs", F.col("collapsed").alias("text")
    )


def deduplicated_texts(
    spark: SparkSession, data_dir: str, *, window_words: int = 13
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id and report their spans."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window_words
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.col("kept_text").alias("text"), "removed"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, window_words: int = 13
) -> DataFrame:
    """Return each document's removed word count and the SHA-256 of its deduplicated text."""
    deduplicated = deduplicated_texts(spark, data_dir, window_words=window_words)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to eight learned codebook indices, with per-row and per-label error.

    Each index is encoded as two hex digits, and every row includes the SHA-256 of the codebooks.
    Null labels form a single group. Rows without a valid vector are dropped.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors)
    # Wrap the label in an array to make the join key null-safe.
    encoded = encode_vectors(vectors, codebooks).withColumn("label", F.array("label"))
    codes = materialize(encoded.select("vec_id", "label", "code", "error"), "codes")
    label_errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    hex_codes = F.transform("code", lambda index: F.lpad(F.hex(index), 2, "0"))
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return skew_aware_join(codes, label_errors, "label").select(
        "vec_id",
        F.lower(F.array_join(hex_codes, "")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )
