"""Generalized linear models fitted on aggregated counts and scored with joins and expressions.

With categorical features, rows with identical values can be pre-aggregated without changing the
fit. Features with a fixed set of values are fitted by ridge regression. Free-text categories have
unbounded cardinality, so each uses a table of effects instead, which is never collected to the
driver. These effects are estimated before the regression and again after it.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagbook.functions.measures import zero_if_null, total
from lagbook.sources.workspace import materialize

MAX_ITERATIONS = 50

# Strength of the prior, in pseudo-events, that shrinks each coefficient and effect towards zero.
_PRIOR_EVENTS = 5.0


class _Family(NamedTuple):
    name: str
    link: Callable[[Column], Column]
    mean: Callable[[Column], Column]
    variance: Callable


_POISSON = _Family("poisson", F.log, F.exp, lambda rate: rate)
_BINOMIAL = _Family(
    "binomial",
    lambda p: F.log(p / (1 - p)),
    lambda x: 1 / (1 + F.exp(-x)),
    lambda p: p * (1 - p),
)


@dataclass(frozen=True)
class Model:
    """A fitted GLM: a linear ``predictor`` and a table of per-level effects for each category."""

    family: _Family
    predictor: Column
    effects: Mapping[str, DataFrame]

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the predicted rate or probability. Unseen levels have zero effect."""
        predicted = self.family.mean(self.predictor + F.col("offset"))
        return self.with_offset(rows).withColumn(name, predicted).drop("offset")

    def with_offset(self, rows: DataFrame) -> DataFrame:
        """Add an ``offset`` column with the sum of each row's category effects."""
        rows = rows.withColumn("offset", F.lit(0.0))
        for category, effects in self.effects.items():
            rows = rows.join(effects, category, "left")
            rows = rows.withColumn(
                "offset", F.col("offset") + zero_if_null("effect")
            ).drop("effect")
        return rows


def one_hot_encode(column: str, levels: Iterable) -> list[Column]:
    """Return one indicator per level. Other values, including null, map to the baseline."""
    return [F.col(column).eqNullSafe(level) for level in levels]


def fit_rate(
    counts: DataFrame,
    features: Sequence[Column],
    categories: Sequence[str],
    events: str,
    exposure: str,
) -> Model:
    """Fit a Poisson regression for the expected events per unit of exposure."""
    return _fit(_POISSON, counts, features, categories, events, exposure)


def fit_probability(
    counts: DataFrame,
    features: Sequence[Column],
    categories: Sequence[str],
    events: str,
    trials: str,
) -> Model:
    """Fit a logistic regression for the event probability per trial."""
    return _fit(_BINOMIAL, counts, features, categories, events, trials)


def _fit(
    family: _Family,
    counts: DataFrame,
    features: Sequence[Column],
    categories: Sequence[str],
    events: str,
    size: str,
) -> Model:
    total_events, total_size = counts.agg(total(events), total(size)).first()
    model = Model(
        family, family.link(F.lit((total_events + 0.5) / (total_size + 1))), {}
    )
    information = total_size and total_size * family.variance(total_events / total_size)
    if not information:
        return model

    def refit_effects(model: Model) -> Model:
        for category in categories:
            other_effects = {
                name: table for name, table in model.effects.items() if name != category
            }
            effects = _estimate_category_effects(
                replace(model, effects=other_effects), counts, category, events, size
            )
            model = replace(model, effects={**other_effects, category: effects})
        return model

    model = refit_effects(model)
    rows = model.with_offset(counts).withColumn("label", F.col(events) / F.col(size))
    predictor = _fit_ridge(rows, features, family, size, _PRIOR_EVENTS / information)
    return refit_effects(replace(model, predictor=predictor))


def _estimate_category_effects(
    model: Model, counts: DataFrame, category: str, events: str, size: str
) -> DataFrame:
    """Estimate each level's credibility-weighted deviation from ``model`` on the link scale."""
    expected = F.sum(F.col("expected") * F.col(size)) / F.sum(size)
    information = F.sum(size) * model.family.variance(expected)
    credibility = information / (information + _PRIOR_EVENTS)
    shrunk_mean = expected + credibility * (F.sum(events) / F.sum(size) - expected)
    effect = model.family.link(shrunk_mean) - model.family.link(expected)
    by_level = model.score(counts, "expected").groupBy(category)
    return materialize(by_level.agg(effect.alias("effect")), "level-effects")


def _fit_ridge(
    rows: DataFrame,
    features: Sequence[Column],
    family: _Family,
    weight: str,
    penalty: float,
) -> Column:
    """Fit a ridge model using the ``offset`` column and return its linear predictor."""
    feature_cols = [feature.cast("double") for feature in features]
    estimator = GeneralizedLinearRegression(
        family=family.name,
        weightCol=weight,
        offsetCol="offset",
        regParam=penalty,
        tol=1e-3,
        maxIter=MAX_ITERATIONS,
    )
    rows = materialize(rows, "regression-rows")
    fitted = estimator.fit(
        rows.withColumn("features", array_to_vector(F.array(*feature_cols)))
    )
    if fitted.summary.numIterations >= MAX_ITERATIONS or not math.isfinite(
        fitted.intercept
    ):
        raise ArithmeticError(
            f"the regression did not converge in {MAX_ITERATIONS} iterations"
        )
    terms = (
        float(coef) * feature
        for coef, feature in zip(fitted.coefficients, feature_cols)
    )
    return sum(terms, F.lit(fitted.intercept))
