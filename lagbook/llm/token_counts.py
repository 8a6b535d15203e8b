"""Token counts cached by content digest, so no text is encoded twice by the same tokenizer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagbook.llm.joins import keep_rows
from lagbook.llm.texts import content
from lagbook.llm.tokenizer import Tokenizer
from lagbook.operators.skew import skew_aware_join
from lagbook.sources.files import Folder
from lagbook.sources.workspace import materialize


class TokenCountCache:
    """One tokenizer version's partition of an append-only table of ``digest`` and ``n_tokens``.

    Each entry is fully determined by its key, so interrupted runs and concurrent appends are safe:
    at worst, they leave duplicate entries.
    """

    def __init__(self, spark: SparkSession, cache_dir: str, tokenizer: Tokenizer):
        self._spark = spark
        self.path = f"{cache_dir}/tokenizer={tokenizer.version}"

    def read(self) -> DataFrame:
        if Folder(self._spark, self.path).names():
            return self._spark.read.schema("digest binary, n_tokens long").parquet(
                self.path
            )
        return self._spark.range(0).select(F.lit(b""), "id").toDF("digest", "n_tokens")

    def append(self, entries: DataFrame) -> None:
        entries.hint("rebalance").write.mode("append").parquet(self.path)


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    text: Column | str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, including duplicates and null ids.

    The cache key is the SHA-256 of the normalised text. Each distinct uncached text is encoded once
    and its count is appended to the cache. Normalisation treats null as empty (0 tokens) and
    repairs invalid UTF-8. Further normalisation would change the count; if needed, pass it as the
    ``text`` expression. Other columns are ignored, and empty input produces empty output.
    """
    cache = TokenCountCache(documents.sparkSession, cache_dir, tokenizer)
    texts = documents.select("doc_id", content(text).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests = materialize(texts.select("doc_id", "digest", n_bytes), "digests")

    representatives = (
        digests.groupBy("digest", "doc_id")
        .count()
        .groupBy("digest")
        .agg(F.min(F.struct("count", "doc_id")).alias("first"))
    )
    misses = representatives.join(cache.read(), "digest", "left_anti").select(
        "digest", "first.*"
    )
    misses = materialize(misses, "misses")
    if not misses.isEmpty():
        uncached = _get_uncached_texts(texts, misses)
        cache.append(
            uncached.select("digest", tokenizer.count("text").alias("n_tokens"))
        )

    counts = cache.read().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return skew_aware_join(digests, counts, "digest", "left").drop("digest")


def _get_uncached_texts(texts: DataFrame, misses: DataFrame) -> DataFrame:
    """Return one row per cache miss. Only exact duplicate rows need a shuffle to deduplicate."""
    row_key = F.xxhash64("digest", "doc_id")
    is_duplicate = F.col("count") > 1
    unique_rows = keep_rows(
        texts, row_key, misses.filter(~is_duplicate).select(row_key)
    )
    if misses.filter(is_duplicate).isEmpty():
        return unique_rows
    return unique_rows.union(
        keep_rows(
            texts, row_key, misses.filter(is_duplicate).select(row_key)
        ).distinct()
    )
