"""Toxicity scores from character n-grams scaled by naive Bayes ratios (Wang and Manning, 2012).

An n-gram that occurs ``n`` times in a text has a sublinear term frequency (TF) of ``1 + ln(n)``.
Its logistic regression feature is that TF times its log-count ratio between toxic and clean texts.
Each ratio is first shrunk towards 0 by two standard errors, so sampling noise does not accumulate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagbook.llm.joins import materialize_join_side
from lagbook.llm.linear import (
    Features,
    LinearModel,
    bounded_sample,
    fit_averaged,
    hash_ngrams,
    materialize_examples,
)
from lagbook.llm.texts import content, map_text
from lagbook.sources.workspace import materialize

THRESHOLD = 0.3

_HASH_BITS = 22
# Pseudo-count added to each n-gram, split between the classes in proportion to their size.
_SMOOTHING = 2.0
_STANDARD_ERRORS = 2
# Features are normalised by the square root of the text length, since longer texts contain more
# n-grams by chance. The padding prevents this from inflating the features of very short texts.
_TYPICAL_LENGTH, _PADDING = 2000, 300


def _hash_normalized_ngrams(text: str) -> Iterator[np.ndarray]:
    return hash_ngrams(f" {' '.join(text.casefold().split())} ", _HASH_BITS)


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


@dataclass(frozen=True)
class NgramRatios:
    """The non-zero n-gram log-count ratios and their hash buckets."""

    buckets: np.ndarray
    ratios: np.ndarray

    def __call__(self, text: str) -> Features:
        indices = np.empty(0, np.intp)
        term_counts = np.empty(0, np.intp)
        for hashes in _hash_normalized_ngrams(text):
            chunk_indices = self._indices.take(hashes)
            occurrences = np.concatenate([indices, chunk_indices[chunk_indices >= 0]])
            # Map each n-gram to one representative occurrence to count it without sorting.
            self._standing[occurrences] = np.arange(len(occurrences))
            representatives = self._standing.take(occurrences)
            counts = np.bincount(representatives)
            counts[representatives[: len(indices)]] += term_counts - 1
            nonzero = np.flatnonzero(counts > 0)
            indices = occurrences[nonzero]
            term_counts = counts[nonzero]
        scale = math.sqrt(_TYPICAL_LENGTH / (len(text) + _PADDING))
        return indices, _sublinear_tf(term_counts) * self.ratios[indices] * scale

    @cached_property
    def _indices(self) -> np.ndarray:
        indices = np.full(
            1 << _HASH_BITS, -1, np.min_scalar_type(-len(self.buckets) - 1)
        )
        indices[self.buckets] = np.arange(len(self.buckets))
        return indices

    @cached_property
    def _standing(self) -> np.ndarray:
        return np.empty(len(self.buckets), np.intp)


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramRatios
    regression: LinearModel

    def score(self, text: Column | str) -> Column:
        """Return the full text's toxicity probability (intercept only if null or empty)."""
        return map_text(
            lambda doc: self.regression.probability(self.features(doc)), "double", text
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    penalty: float = 1e-3,
) -> ToxicityModel:
    """Train a toxicity model on at most ``max_examples`` labelled documents, sampled by hash.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Null labels and labels with no matching
    document are ignored. Conflicting labels resolve to toxic, and if an id has several texts, the
    lexicographic maximum is used. With no toxic examples, every text scores close to 0.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean").cast("int")).alias("label"))
        .dropna()
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sample = materialize_join_side(bounded_sample(doc_labels, max_examples), "labels")
    n_examples = sample.count()
    labelled = (
        documents.select("doc_id", "text")
        .join(sample, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(content("text")).alias("text"))
    )
    examples = materialize_examples(labelled, n_examples)
    features = _compute_ngram_ratios(examples)
    return ToxicityModel(
        features, fit_averaged(examples, features, len(features.ratios), penalty)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Scores depend only on the text. All rows are kept, and existing columns of the same name are
    replaced.
    """
    scored = documents.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.filter(model.score("text") < threshold)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each n-gram's sublinear TF within a partition, separately for clean and toxic texts."""
    tf_sums = np.zeros((2, 1 << _HASH_BITS))
    term_counts = np.zeros(1 << _HASH_BITS, np.int32)
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"]):
            bucket_chunks = []
            for hashes in _hash_normalized_ngrams(text.as_py()):
                buckets, chunk_counts = np.unique(hashes, return_counts=True)
                term_counts[buckets] += chunk_counts
                bucket_chunks.append(buckets)
            doc_buckets = np.concatenate(bucket_chunks)
            tf_sums[label, doc_buckets] += _sublinear_tf(term_counts[doc_buckets])
            term_counts[doc_buckets] = 0
    seen = np.flatnonzero(tf_sums.any(axis=0))
    yield pa.record_batch(
        {"bucket": seen, "clean": tf_sums[0, seen], "toxic": tf_sums[1, seen]}
    )


def _compute_ngram_ratios(examples: DataFrame) -> NgramRatios:
    """Compute the n-gram log-count ratios. The result is bounded by the number of hash buckets."""
    sums = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    partial_counts = examples.mapInArrow(
        _count_ngrams, "bucket long, clean double, toxic double"
    )
    counts = materialize(partial_counts.groupBy("bucket").agg(*sums), "gram-counts")
    total_clean, total_toxic = counts.agg(*sums).first()
    if not total_clean or not total_toxic:
        return NgramRatios(np.empty(0, np.int64), np.empty(0))

    prior = total_toxic / (total_clean + total_toxic)
    clean, toxic = F.col("clean"), F.col("toxic")
    ratio = F.log(toxic / prior + _SMOOTHING) - F.log(clean / (1 - prior) + _SMOOTHING)
    std_error = F.sqrt(
        1 / (toxic + prior * _SMOOTHING) + 1 / (clean + (1 - prior) * _SMOOTHING)
    )
    margin = F.abs(ratio) - _STANDARD_ERRORS * std_error
    shrunk = counts.filter(margin > 0).select("bucket", F.signum(ratio) * margin)
    return NgramRatios(
        *(column.to_numpy() for column in shrunk.toArrow().sort_by("bucket").columns)
    )
