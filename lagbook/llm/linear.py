"""Logistic regression on hashed character n-grams, shared by the URL and toxicity classifiers."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lagbook.llm.hashing import HASH_BASE, code_points
from lagbook.sources.workspace import materialize

# A sparse vector as (indices, values). Spark's solver requires ascending indices.
Features = tuple[np.ndarray, np.ndarray]

GRAM_SIZES = range(3, 6)

_CHARACTERS_PER_STEP = 1 << 16
_EXAMPLES_PER_TASK, _EXAMPLES_PER_FIT = 4096, 2048
_MAX_ITERATIONS = 1000
_MIN_PROBABILITY = 1e-6
_EPOCHS, _BISECTIONS = 30, 22
# The intercept is a constant feature, scaled up so that regularization barely affects it.
_INTERCEPT_VALUE = 10.0


def hash_ngrams(text: str, bits: int) -> Iterator[np.ndarray]:
    """Hash all n-grams of a text to integers below ``2**bits``, in chunks of bounded size."""
    for start in range(0, max(1, len(text)), _CHARACTERS_PER_STEP):
        characters = code_points(
            text[start : start + _CHARACTERS_PER_STEP + GRAM_SIZES[-1] - 1]
        )
        hashes, ngram_hashes = characters * HASH_BASE, []
        for size in range(2, GRAM_SIZES.stop):
            hashes = (hashes[:-1] + characters[size - 1 :]) * HASH_BASE
            if size in GRAM_SIZES:
                ngram_hashes.append(hashes[:_CHARACTERS_PER_STEP])
        yield (np.concatenate(ngram_hashes) >> (64 - bits)).view(np.int64)


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    intercept: float

    def probability(self, features: Features) -> float:
        indices, values = features
        margin = self.intercept + float((self.weights[indices] * values).sum())
        return 0.5 + math.tanh(margin / 2) / 2


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of up to ``max_rows`` rows."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(max_rows)


def materialize_examples(examples: DataFrame, n_examples: int) -> DataFrame:
    """Materialize about ``n_examples`` rows in a few evenly sized files, as training rereads them."""
    return materialize(
        examples.repartition(n_examples // _EXAMPLES_PER_TASK + 1), "examples"
    )


def fit_logistic(
    examples: DataFrame,
    featurize: Callable[..., Features],
    n_features: int,
    reg_param: float,
) -> LinearModel:
    """Fit a binary ``label`` on ``n_features`` features that ``featurize`` builds from other columns.

    If either class is missing, return an intercept-only model that predicts nearly 1 if it saw only
    positive examples, and nearly 0 otherwise. Raise ``RuntimeError`` if the fit does not converge.
    """
    positive_rate = examples.agg(F.avg("label")).first()[0] or 0
    if positive_rate in (0, 1) or not n_features:
        return _build_intercept_only_model(positive_rate, n_features)

    vector_udt = VectorUDT()
    vector_type = to_arrow_type(vector_udt.sqlType())

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = (
                column.to_pylist() for column in batch.drop_columns("label").columns
            )
            vectors = [
                vector_udt.serialize(SparseVector(n_features, *x))
                for x in map(featurize, *inputs)
            ]
            yield batch.select(["label"]).append_column(
                "features", pa.array(vectors, vector_type)
            )

    schema = StructType().add("label", "integer").add("features", vector_udt)
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=_MAX_ITERATIONS, tol=1e-4
    )
    model = estimator.fit(examples.mapInArrow(vectorize, schema))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the regression did not converge in {_MAX_ITERATIONS} iterations"
        )
    return LinearModel(model.coefficients.toArray(), model.intercept)


def fit_averaged(
    examples: DataFrame,
    featurize: Callable[[str], Features],
    n_features: int,
    reg_param: float,
) -> LinearModel:
    """Fit a model like :func:`fit_logistic` on rows of ``doc_id``, ``label`` and ``text``.

    Spark's solver rescales every feature and stalls when feature scales differ widely. Instead, each
    task trains on an unscaled shard and the weights are averaged (Mann et al., 2009).
    """
    n_examples, positive_rate = examples.agg(
        F.count("*"), F.zeroifnull(F.avg("label"))
    ).first()
    if positive_rate in (0, 1) or not n_features:
        return _build_intercept_only_model(positive_rate, n_features)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        rows = [
            (
                np.int32(np.append(indices, n_features)),
                np.float32(np.append(values, _INTERCEPT_VALUE)),
            )
            for indices, values in (featurize(text.as_py()) for text in shard["text"])
        ]
        weights = _dual_ascent(
            rows, shard["label"].to_pylist(), n_features + 1, reg_param
        )
        return pa.table(
            {
                "index": np.arange(n_features + 1),
                "weight": weights * len(shard) / n_examples,
            }
        )

    n_shards = n_examples // _EXAMPLES_PER_FIT + 1
    sharded = examples.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(n_shards)))
    shard_groups = sharded.repartitionByRange(2 * n_shards, "part").groupBy("part")
    shard_weights = shard_groups.applyInArrow(fit_shard, "index long, weight double")
    weights = (
        shard_weights.groupBy("index")
        .sum("weight")
        .toArrow()
        .sort_by("index")[1]
        .to_numpy()
    )
    return LinearModel(weights[:-1], weights[-1] * _INTERCEPT_VALUE)


def _dual_ascent(
    rows: list[Features], labels: list[int], n_features: int, reg_param: float
) -> np.ndarray:
    """Fit weights by stochastic dual coordinate ascent (Shalev-Shwartz and Zhang, 2013).

    The optimal weights are a sum of the examples, each scaled by its residual. Each update uses
    bisection to find the dual variable that satisfies this condition for one example.
    """
    weights = np.zeros(n_features)
    duals = [0.0] * len(rows)
    scale = 1 / (reg_param * len(rows))
    leverages = [scale * float(np.square(values).sum()) for _, values in rows]
    order = np.random.default_rng(0).permuted(
        np.tile(np.arange(len(rows)), (_EPOCHS, 1)), axis=1
    )
    for row in order.ravel().tolist():
        indices, values = rows[row][0].astype(np.intp), rows[row][1].astype(float)
        label = labels[row]
        old_dual = duals[row]
        active_weights = weights.take(indices)
        margin = float(np.einsum("i,i", active_weights, values))
        leverage = leverages[row]
        new_dual, step = label - 0.5, 0.25
        for _ in range(_BISECTIONS):
            residual = (
                label
                - 0.5
                - math.tanh((margin + leverage * (new_dual - old_dual)) / 2) / 2
            )
            new_dual = new_dual + (step if residual > new_dual else -step)
            step = step / 2
        weights[indices] = active_weights + scale * (new_dual - old_dual) * values
        duals[row] = new_dual
    return weights


def _build_intercept_only_model(positive_rate: float, n_features: int) -> LinearModel:
    positive_rate = min(max(positive_rate, _MIN_PROBABILITY), 1 - _MIN_PROBABILITY)
    return LinearModel(
        np.zeros(n_features), math.log(positive_rate / (1 - positive_rate))
    )
