"""Detect benchmark contamination in training documents.

Benchmark items are fingerprinted and weighted in Spark, then sent to the tasks that scan the
documents, so document text is never shuffled. See :mod:`lagbook.llm.leak_scanner` for how each
batch is searched.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagbook.llm.joins import drop_rows, row_key
from lagbook.llm.leak_scanner import (
    ITEM_SCHEMA,
    LEAK_SCHEMA,
    MatchCriteria,
    LeakScanner,
)
from lagbook.llm.texts import content, map_text
from lagbook.operators.skew import skew_aware_join
from lagbook.sources.workspace import materialize

PART_BYTES = 16 << 20

# Even the shortest item uses as much index memory as a text of this size.
_MIN_ITEM_BYTES = 64
# Integer weights keep sums exact regardless of summation order.
_WEIGHT_SCALE = 1 << 36


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    Each row has the document's ``row_key`` and ``doc_id``, the ``item_id``, and the ``first_word``
    and ``similarity`` of the best-matching window (the earliest on ties). Items can be any length,
    but those with no words, including nulls, never match. Ids may be null, duplicate rows count
    once, and extra columns are ignored. The result is empty if either input is empty.

    Documents are scanned once per benchmark partition. The benchmark is split only if its text
    exceeds ``part_bytes``, which bounds per-task memory.
    """
    spark = documents.sparkSession
    items = materialize(_build_weighted_items(benchmark, criteria), "benchmark")
    item_bytes = F.greatest("n_bytes", F.lit(_MIN_ITEM_BYTES))
    num_parts = (items.agg(F.sum(item_bytes)).first()[0] or 0) // part_bytes + 1
    texts = documents.select(
        row_key().alias("row_key"),
        F.col("doc_id").cast("long"),
        content("text").alias("text"),
    )
    leaks = spark.createDataFrame([], LEAK_SCHEMA).limit(0)
    for part in range(num_parts):
        part_items = items.filter(
            F.pmod(F.hash("item_id", "shingles"), F.lit(num_parts)) == part
        ).toArrow()
        if len(part_items):
            matches = texts.mapInArrow(
                LeakScanner(part_items.combine_chunks(), criteria), LEAK_SCHEMA
            )
            leaks = leaks.union(materialize(matches.distinct(), "leaks"))
    return leaks


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, max ``similarity`` (or 0) and ``item_ids`` per row."""
    leaks = find_leaks(documents, benchmark, criteria)
    leaks_by_row = leaks.groupBy("row_key").agg(
        F.max("similarity").alias("best"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
    )
    doc_keys = documents.select("doc_id", row_key().alias("row_key"))
    return skew_aware_join(doc_keys, leaks_by_row, "row_key", "left").select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("best", F.lit(0.0)).alias("similarity"),
        F.coalesce("items", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged. Null and empty texts are kept."""
    leaks = find_leaks(documents, benchmark, criteria)
    return drop_rows(documents, row_key(), leaks.select("row_key"))


def _build_weighted_items(benchmark: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Build the :class:`LeakScanner` input, plus ``n_bytes``, for items with at least one word."""
    items = benchmark.select(
        F.col("item_id").cast("long"), content("text").alias("text")
    )
    fingerprinted = items.distinct().select(
        "item_id",
        F.unhex(F.md5("text")).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
        map_text(criteria.describe, ITEM_SCHEMA, "text").alias("item"),
    )
    items = materialize(fingerprinted, "items")
    postings = items.select(
        "digest", F.explode("item.shingles").alias("shingle")
    ).distinct()
    weights = postings.groupBy("shingle").agg(
        F.ceil(_WEIGHT_SCALE / F.count("*")).alias("weight")
    )
    weighted = (
        skew_aware_join(postings, weights, "shingle")
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias("entries")
        )
    )
    return skew_aware_join(items, weighted, "digest").select(
        "item_id",
        "n_bytes",
        "item.n_words",
        "item.fingerprint",
        F.col("entries.shingle").alias("shingles"),
        F.col("entries.weight").alias("weights"),
    )
