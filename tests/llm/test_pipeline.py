import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lagbook.sources.workspace import materialize
from tests.llm.support import (
    apply_random_edits,
    has_clashing_columns,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_tokens import BYTES, library

pytestmark = pytest.mark.side_by_side


def write_corpus(spark, corpus_dir, documents=(), labels=(), benchmark_items=()):
    documents_df = with_conflicting_columns(table(spark, documents))
    documents_df.withColumn("n_chars", F.length("text")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The toxic terms and the email address are synthetic test data.
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 30)
    texts = {
        n: generate_text(rng, 80) + " zorblax vexwit" * (n % 4 == 0) for n in range(160)
    }
    texts |= {
        201: texts[1],
        202: apply_random_edits(rng, texts[2], 1),
        203: f"{generate_text(rng, 50)} {benchmark_text}",
        205: f"{generate_text(rng, 80)} Mary Quillfeather, mq@example.org",
        206: None,
        207: "",
        None: generate_text(rng, 80),
    }
    labels = [(n, int(n % 4 == 0)) for n in range(130)]
    corpus_dir = write_corpus(
        spark, tmp_path, [*texts.items(), (3, texts[3])], labels, [(1, benchmark_text)]
    )

    documents_df, expected_ids = spark.read.parquet(
        f"{corpus_dir}/documents.parquet"
    ), set(texts)
    expected_dtypes = documents_df.dtypes
    removed_ids_by_stage = [set(range(0, 160, 4)), {201, 202}, {203}, set()]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        documents_df = materialize(stage(spark, documents_df, corpus_dir), name)
        expected_ids -= removed_ids
        rows_by_id = {row.doc_id: row for row in documents_df.collect()}
        assert (
            set(rows_by_id) == expected_ids and documents_df.dtypes == expected_dtypes
        )
    assert [
        doc_id for doc_id, row in rows_by_id.items() if row.text != texts[doc_id]
    ] == [205]
    assert rows_by_id[205].n_chars == len(
        rows_by_id[205].text
    ) and has_clashing_columns(rows_by_id[205])

    chunks = corpus_pipeline.STAGES[-1][1](spark, documents_df, corpus_dir).collect()
    assert len(chunks) == len(rows_by_id)
    for chunk in chunks:
        token_ids = library(BYTES)(rows_by_id[chunk.doc_id].text or "")
        assert np.frombuffer(chunk.ids, "<u4").tolist() == [*token_ids, 0]


def test_stages_process_long_texts_without_truncation(spark, tmp_path):
    # The email address is synthetic test data.
    rng = random.Random(2)
    long_text = generate_text(rng, 60_000)
    other_text = generate_text(rng, 60_000)
    benchmark_text = generate_text(rng, 30)
    documents = [
        (1, f"{long_text} jo@example.org"),
        (2, apply_random_edits(rng, long_text, 50)),
        (3, f"{other_text} {benchmark_text}"),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, documents, [(1, 0)], [(1, benchmark_text)]
    )
    chunks = corpus_pipeline.run(spark, corpus_dir).orderBy("piece").collect()
    token_ids = np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
    expected_prefix = library(BYTES)(long_text)
    assert {chunk.doc_id for chunk in chunks} == {1} and token_ids[
        : len(expected_prefix)
    ] == expected_prefix
    assert len(token_ids) > len(expected_prefix) + 1 and token_ids[:-1] != library(
        BYTES
    )(documents[0][1])


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
