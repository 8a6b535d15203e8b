import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lagbook.llm import jobs
from lagbook.llm.linear import LinearModel, hash_ngrams
from lagbook.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from lagbook.llm.urls import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    classify_urls,
    train_url_classifier,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    has_clashing_columns,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, spark_to_pandas, tuples

pytestmark = pytest.mark.side_by_side


def test_hashes_every_ngram_of_long_text():
    def get_buckets(text):
        return set(np.concatenate(list(hash_ngrams(text, 40))).tolist())

    text = "a" * 65_533 + "vwxyz" + "a" * 10
    ngrams = {text[i : i + n] for n in (3, 4, 5) for i in range(len(text) - n + 1)}
    assert get_buckets(text) == get_buckets("aaaaavwxyzaaaaa") and len(
        get_buckets(text)
    ) == len(ngrams)


def test_classify_urls_uses_longest_matching_rule_and_falls_back_to_model(spark):
    rules = [
        (ALLOW, "test", "/"),
        (BLOCK, "shop.test", "/en/"),
        (ALLOW, "www.shop.test", "/en/"),
        (ALLOW, "tie.example", "/"),
        (BLOCK, "tie.example", "/"),
        (ALLOW, None, ""),
    ]
    expected = {
        "http://M.Shop.TEST/en/1?q=/#x": (
            "m.shop.test",
            "/en/1",
            "shop.test/en/",
            BLOCK,
        ),
        "http://a.www.shop.test/en/": (
            "a.www.shop.test",
            "/en/",
            "www.shop.test/en/",
            ALLOW,
        ),
        "http://myshop.test/en/": ("myshop.test", "/en/", "test/", ALLOW),
        "x://shop.test/EN/?to=http://b/": ("shop.test", "/EN/", "test/", ALLOW),
        "http://tie.example/": ("tie.example", "/", "tie.example/", BLOCK),
        "http://shop.test?/en/": ("shop.test", "", None, BLOCK),
        "http://É.test:80/a\nb": ("É.test:80", "/a\nb", None, BLOCK),
        "shop.test/en/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    pages = table(
        spark, [(url, "mine") for url in expected] * 2, "url string, host string"
    )
    block_all_model = LinearModel(np.zeros(1 << 16), 3.0)
    rules_df = table(spark, rules * 2, RULE_SCHEMA)
    rows = classify_urls(
        with_conflicting_columns(pages), block_all_model, rules_df
    ).collect()
    actual = [(r.url, r.host, r.path, r.rule, r.verdict) for r in rows]
    assert_same_rows(actual, [(url, *fields) for url, fields in expected.items()] * 2)
    assert all(map(has_clashing_columns, rows))
    assert classify_urls(pages.limit(0), block_all_model).collect() == []


def test_large_rule_set_matches_brute_force(spark, tmp_path):
    rng = random.Random(3)

    def generate_url_parts(depth):
        host = ".".join(rng.choices("abcdefgh", k=rng.randint(2, depth)))
        return host, "/" + "".join(rng.choices("wxyz", k=rng.randint(2, depth)))

    rules = [(rng.choice([ALLOW, BLOCK]), *generate_url_parts(4)) for _ in range(3000)]
    url_parts = [
        *(generate_url_parts(6) for _ in range(300)),
        ("a." * 50_000 + rules[0][1], rules[0][2]),
    ]
    tables = {
        "pages": (
            enumerate(f"x://{h}{p}" for h, p in url_parts),
            "page_id long, url string",
        ),
        "url_labels": ([], "url string, blocked boolean"),
        "url_rules": (rules, RULE_SCHEMA),
    }
    for name, rows_and_schema in tables.items():
        table(spark, *rows_and_schema).write.parquet(f"{tmp_path}/{name}.parquet")
    verdicts = sorted(
        jobs.page_verdicts(spark, str(tmp_path), rules="url_rules").collect()
    )
    for row, (host, path) in zip(verdicts, url_parts, strict=True):
        matches = [
            (-len(domain + prefix), verdict != BLOCK, domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if path.startswith(prefix) and f".{host}".endswith(f".{domain}")
        ]
        assert (row.rule, row.verdict) == (
            min(matches)[2:] if matches else (None, ALLOW)
        )


def count_char_ngrams(text):
    return Counter(text[i : i + n] for n in (3, 4, 5) for i in range(len(text) - n + 1))


def get_ngram_bucket(ngram, bits):
    return int(next(hash_ngrams(ngram, bits))[-1])


def fit_predict_newton(features, labels, penalty):
    """Fit a dense L2 logistic regression on feature dicts and return in-sample probabilities."""
    columns = sorted(set().union(*features))
    rows = np.array(
        [[1, *(row.get(column, 0) for column in columns)] for row in features]
    )
    ridge = np.diag([0] + [penalty * len(rows)] * len(columns))
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-rows @ weights))
        hessian = rows.T * (probabilities * (1 - probabilities)) @ rows + ridge
        weights -= np.linalg.solve(
            hessian, rows.T @ (probabilities - labels) + ridge @ weights
        )
    return probabilities


def test_url_probabilities_match_reference_logistic_regression(spark):
    # The URLs are synthetic.
    rng = random.Random(4)
    url_parts = [
        (f"{generate_text(rng, 1)}.test", f"/{generate_text(rng, 1)}")
        for _ in range(40)
    ]
    labels = [("a" in host) != (rng.random() < 0.1) for host, _ in url_parts]
    features = [{} for _ in url_parts]
    for row, host_and_path in zip(features, url_parts):
        for part_index, part in enumerate(host_and_path):
            buckets = {
                (part_index, get_ngram_bucket(ngram, 15))
                for ngram in count_char_ngrams(f"^{part}$")
            }
            row.update(dict.fromkeys(buckets, len(buckets) ** -0.5))
    rows = [
        (n, f"x://{host}{path}", labels[n]) for n, (host, path) in enumerate(url_parts)
    ]
    labelled = table(spark, rows, "n int, url string, blocked boolean")
    predictions = spark_to_pandas(
        classify_urls(labelled, train_url_classifier(labelled, penalty=0.01)).orderBy(
            "n"
        )
    )
    expected = fit_predict_newton(features, labels, 0.01)
    assert list(predictions.block_probability) == pytest.approx(expected, abs=0.01)


def test_toxicity_ratios_and_scores_match_reference_implementation(spark):
    # "Zorblax" is a placeholder for a toxic term.
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices([*generate_text(rng, 9).split(), "zorblax"], k=9))
        for _ in range(150)
    ]
    labels = [
        int(rng.random() < (0.8 if "zorblax" in text else 0.05)) for text in texts
    ]
    rows, by_class = [], [Counter(), Counter()]
    for text, label in zip(texts, labels):
        bucket_counts = Counter(
            get_ngram_bucket(ngram, 22)
            for ngram in count_char_ngrams(f" {text} ").elements()
        )
        rows.append({bucket: 1 + math.log(n) for bucket, n in bucket_counts.items()})
        by_class[label].update(rows[-1])
    priors = (
        np.array([counts.total() for counts in by_class])
        / sum(by_class, Counter()).total()
    )
    ratios = {}
    for bucket in set().union(*by_class):
        clean, toxic = np.array([counts[bucket] for counts in by_class]) + 2 * priors
        ratio = math.log(toxic / priors[1] / (clean / priors[0]))
        if (margin := abs(ratio) - 2 * math.sqrt(1 / clean + 1 / toxic)) > 0:
            ratios[bucket] = math.copysign(margin, ratio)

    documents = table(spark, enumerate(texts))
    labels_df = table(spark, enumerate(labels), "doc_id long, toxic int")
    model = train_toxicity(documents, labels_df, penalty=0.1)
    learned_ratios = dict(zip(model.features.buckets.tolist(), model.features.ratios))
    assert learned_ratios == pytest.approx(ratios)
    features = [
        {
            b: row[b] * ratios[b] * math.sqrt(2000 / (len(text) + 300))
            for b in row.keys() & ratios
        }
        for text, row in zip(texts, rows)
    ]
    scores = [row.score for row in score_toxicity(documents, model).collect()]
    assert scores == pytest.approx(fit_predict_newton(features, labels, 0.1), abs=0.02)


def test_toxicity_model_uses_all_discriminative_ngrams(spark):
    rng = random.Random(6)
    toxic, clean = (
        "".join(rng.choices(letters, k=4000))
        for letters in ("abcdefghij", "klmnopqrst")
    )
    documents = table(spark, enumerate([clean, toxic] * 20))
    labels = table(spark, [(n, n % 2) for n in range(40)], "doc_id long, toxic int")
    features = train_toxicity(documents, labels).features
    toxic_buckets, clean_buckets = (
        {get_ngram_bucket(ngram, 22) for ngram in count_char_ngrams(f" {t} ")}
        for t in (toxic, clean)
    )
    assert (
        toxic_buckets ^ clean_buckets
        <= set(features.buckets.tolist())
        <= toxic_buckets | clean_buckets
    )
    long_text_features, _ = features(f"{toxic} {'-' * 70_000} {clean} {toxic}")
    assert len(long_text_features) == len(features.buckets) > 10_000


def test_url_model_learns_separate_host_and_path_features(spark):
    # The URLs are synthetic. "casino" is blocked in a host but allowed in a path.
    rng = random.Random(1)
    templates = {
        "http://{}-casino.test/{}": True,
        "http://{}.test/pills/{}": True,
        "http://{}.test/casino/{}": False,
        "http://{}-pills.test/{}": False,
    }
    rows = [
        (t.format(generate_text(rng, 1), generate_text(rng, 1)), templates[t])
        for _ in range(80)
        for t in templates
    ]
    schema = "url string, blocked boolean"
    model = train_url_classifier(
        table(spark, [*rows[:200], (None, True), ("a://b", None)], schema)
    )
    test_rows = [*rows[200:], ("http://a-casino.test/" + "long/" * 50_000, True)]
    predictions = spark_to_pandas(classify_urls(table(spark, test_rows, schema), model))
    assert ((predictions.verdict == BLOCK) == predictions.blocked).mean() > 0.97


def test_page_verdicts_classifies_held_out_pages_with_labels_and_rules(
    spark, large_book, tmp_path
):
    # The labels and the rule are synthetic. Held-out pages share hosts with the training set.
    pages = spark.read.parquet(f"{large_book}/pages.parquet").select("page_id", "url")
    labelled = pages.withColumn(
        "blocked", F.col("url").rlike("://[^/]*(casino|bets|pills)")
    )
    is_held_out = F.crc32(F.col("url").cast("binary")) % 3 == 0
    labelled.where(~is_held_out).write.parquet(f"{tmp_path}/url_labels.parquet")
    pages.where(is_held_out).write.parquet(f"{tmp_path}/pages.parquet")
    table(spark, [(BLOCK, "org", "/")], RULE_SCHEMA).write.parquet(
        f"{tmp_path}/rules.parquet"
    )
    verdicts = jobs.page_verdicts(spark, str(tmp_path), rules="rules")
    predictions = spark_to_pandas(verdicts.join(labelled.drop("url"), "page_id"))
    is_blocked = predictions.verdict == BLOCK
    matches_rule = predictions.rule.notna()
    assert matches_rule.any() and is_blocked[matches_rule].all()
    assert is_blocked[~matches_rule & predictions.blocked].mean() > 0.9
    assert is_blocked[~matches_rule & ~predictions.blocked].mean() < 0.02


def test_url_model_defaults_to_allow_without_training_data(spark):
    model = train_url_classifier(table(spark, [], "url string, blocked boolean"))
    assert (
        classify_urls(table(spark, [("a://b/c",)], "url string"), model).first().verdict
        == ALLOW
    )


def test_detects_toxicity_in_held_out_documents(spark, sample_book):
    scores = spark_to_pandas(jobs.toxicity_scores(spark, sample_book))
    assert scores.doc_id.is_unique and scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.3)).all()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        spark_to_pandas(jobs.read_corpus_table(spark, sample_book, "labels"))
    )
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.03


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark):
    # "Zorblax" and "vexwit" are placeholders for toxic terms.
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, 40) + " zorblax vexwit" * (n % 4 == 0))
        for n in range(200)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 201), rows[1], (None, "zorblax")]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    labels += [(0, 0), (5, None), (None, 1), (201, 0), (202, 0), (999, 1)]
    documents = with_conflicting_columns(table(spark, rows))
    model = train_toxicity(documents, table(spark, labels, "doc_id long, toxic int"))

    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 40),
        f"ZORBLAX {generate_text(rng, 40)} Vexwit",
    ]
    texts += [long_text, f"{long_text} zorblax"]
    test_df = with_conflicting_columns(table(spark, enumerate(texts))).withColumn(
        "score", F.lit("old")
    )
    scored = score_toxicity(test_df, model).collect()
    assert [row.predicted for row in scored[:9]] == [0] * 8 + [1]
    assert scored[0].score == scored[1].score and scored[-1].score > scored[-2].score
    assert all(map(has_clashing_columns, scored))
    assert tuples(drop_toxic(test_df.where("doc_id < 9"), model)) == tuples(test_df)[:8]
    assert score_toxicity(test_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_empty_or_single_class_labels_give_constant_predictions(
    spark, labels, predicted
):
    documents = table(spark, [(1, "some words"), (2, None)])
    model = train_toxicity(documents, table(spark, labels, "doc_id long, toxic int"))
    assert [row.predicted for row in score_toxicity(documents, model).collect()] == [
        predicted
    ] * 2
