"""URL filtering with explicit rules, falling back to a classifier when no rule matches."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagbook.llm.hashing import distinct
from lagbook.llm.joins import unique_column_name
from lagbook.llm.linear import (
    Features,
    LinearModel,
    bounded_sample,
    fit_logistic,
    hash_ngrams,
    materialize_examples,
)
from lagbook.llm.texts import content, map_text
from lagbook.operators.skew import skew_aware_join

ALLOW, BLOCK = "allow", "block"
# A rule applies its ``verdict`` to paths with the prefix ``path``, on ``host`` and its subdomains.
RULE_SCHEMA = "verdict string, host string, path string"

_BITS_PER_PART = 15
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def parse_url_parts(url: Column | str) -> dict[str, Column]:
    """Extract a URL's ASCII-lowercased ``host`` and its ``path``.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(content(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return {
        "host": F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        "path": path,
    }


def url_features(host: str, path: str) -> Features:
    """Build binary n-gram features, hashing and L2-normalising the host and path separately."""
    indices, values = [], []
    for part_idx, part in enumerate((host, path.lower())):
        hash_chunks = hash_ngrams(f"^{part}$", _BITS_PER_PART)
        buckets = distinct(np.concatenate([distinct(chunk) for chunk in hash_chunks]))
        indices.append(buckets + (part_idx << _BITS_PER_PART))
        values.append(np.full(len(buckets), 1 / math.sqrt(max(1, len(buckets)))))
    return np.concatenate(indices), np.concatenate(values)


def train_url_classifier(
    labelled: DataFrame, max_examples: int = 100_000, penalty: float = 1e-4
) -> LinearModel:
    """Train a classifier to predict ``blocked`` (boolean or 0/1) from ``url``.

    Uses at most ``max_examples`` rows, after dropping duplicates and rows with nulls.
    """
    label = F.col("blocked").cast("boolean").cast("int").alias("label")
    sample = bounded_sample(
        labelled.select("url", label).dropna().distinct(), max_examples
    )
    examples = materialize_examples(
        sample.withColumns(parse_url_parts("url")).drop("url"), sample.count()
    )
    return fit_logistic(examples, url_features, 2 << _BITS_PER_PART, penalty)


def classify_urls(
    pages: DataFrame,
    model: LinearModel,
    rules: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    ``rules`` follows ``RULE_SCHEMA`` and can be any size; rules with nulls are ignored. The longest
    matching rule applies, with block rules winning ties. If no rule matches, ``rule`` is null and
    the URL is blocked when ``block_probability >= threshold``.

    Null or malformed URLs are classified with an empty host and path, and long URLs are not
    truncated. All rows are kept, including duplicates, and existing columns of the same name are
    replaced. The rule join may shuffle the rows, so drop unneeded wide columns first.
    """

    def score(host: str, path: str) -> float:
        return model.probability(url_features(host, path))

    if rules is None:
        rules = pages.sparkSession.createDataFrame([], RULE_SCHEMA)
    urls = pages.withColumns(parse_url_parts("url"))
    rule_col = unique_column_name(pages, "best_rule")
    best_rules = _match_best_rules(urls, rules).withColumnRenamed("best", rule_col)
    joined = skew_aware_join(urls, best_rules, ["host", "path"], "left")
    predicted = F.when(F.col("block_probability") >= threshold, BLOCK).otherwise(ALLOW)
    return (
        joined.withColumn("rule", F.col(rule_col)["rule"])
        .withColumn("block_probability", map_text(score, "double", "host", "path"))
        .withColumn("verdict", F.coalesce(F.col(rule_col)["verdict"], predicted))
        .drop(rule_col)
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``best`` rule for each distinct host and path that matches any rule.

    Each URL is exploded into its host and parent domains, then into a path prefix for each prefix
    length in that domain's rules. Both lookups are equi-joins, however many rules a domain has.
    """
    rules = rules.select("verdict", "host", "path").dropna().distinct()
    rules = rules.toDF("verdict", "domain", "prefix")
    max_depth = rules.agg(F.max(F.size(F.split("domain", "[.]")))).first()[0] or 1
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", "[.]")), F.lit(max_depth))
    )
    domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    url_domains = (
        urls.select("host", "path").distinct().withColumn("domain", F.explode(domains))
    )
    prefix_lengths = rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    prefixes = skew_aware_join(url_domains, prefix_lengths, "domain")
    prefixes = prefixes.withColumn("prefix", F.left("path", "length"))
    rule = F.concat("domain", "prefix").alias("rule")
    sort_key = F.struct(-F.length(rule), F.col("verdict") != BLOCK, rule, "verdict")
    matches = skew_aware_join(prefixes, rules, ["domain", "prefix"])
    return matches.groupBy("host", "path").agg(F.min(sort_key).alias("best"))
