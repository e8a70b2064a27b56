"""The corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.llm.test_documents import common_words, words


def test_repeated_row_keeps_its_text_once(spark):
    import corpus_pipeline

    text, other = words(600, 120), words(601, 120)
    rows = [(1, text), (1, text), (2, other), (3, "b"), (3, "a")]
    state = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        state = stage(spark, state, "")
    assert sorted(map(tuple, state.collect())) == [(1, text), (2, other), (3, "a")]


def test_each_stage_takes_effect(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    folder = tempfile.mkdtemp(prefix="run-")
    passage = words(500, 100)
    texts = [common_words(n, 80) + (" blorf so blorf" if n % 4 == 0 else "") for n in range(200)]  # "blorf" stands for an insult
    texts += [texts[1], f"{words(301, 60)} {passage}", f"{words(302, 60)} {passage}", "write to someone@mail.example now", None, ""]
    docs = [(n, t, "en", "made up", len(t or "")) for n, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")

    state = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = f"{folder}/{name}"
        stage(spark, state, folder).write.parquet(out)
        columns, state = state.columns, spark.read.parquet(out)
        if name != "packing":
            assert state.columns == columns
            kept[name] = {r.doc_id: r.text for r in state.collect()}
    clean = {n for n in range(len(texts)) if n >= 200 or n % 4}
    assert len(kept["toxicity"].keys() ^ clean) <= 2
    assert 1 in kept["near_duplicates"] and 200 not in kept["near_duplicates"]
    assert passage[5:-5] not in "".join(t or "" for t in kept["repeated_passages"].values())
    assert kept["personal_data"][203] == "write to [email] now"
    assert {r.doc_id for r in state.collect()} == set(kept["personal_data"])
