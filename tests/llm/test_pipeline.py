"""The stages in a row over made-up documents, each of which one stage should catch or keep."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from encore.llm.pieces import decode

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def prose(rng, words):
    return " ".join("".join(rng.choice("ta re mi no sol ka".split()) for _ in range(rng.randrange(1, 5))) for _ in range(words)) + "."


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR holds no piece model")
def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    rng = random.Random(12)
    clean = {n: prose(rng, 150) for n in range(60)}
    item = prose(rng, 30)
    # The credential is made up.
    other = {100: clean[5], 101: clean[7] + " so", 102: prose(rng, 60) + " " + item, 103: "short", 104: None, 105: "same words here " * 60,
             106: prose(rng, 150) + ' password = "abcdef0123456789"'}
    rows = [(n, text, "x", "s", len(text or "")) for n, text in {**clean, **other}.items()]
    spark.createDataFrame([*rows, rows[3]], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch)
    texts = {r.doc_id: r.text for r in found.select("doc_id", decode(spark, "pieces", MODEL).alias("text")).collect()}
    assert found.count() == len(texts)
    assert not {100, 101, 102, 103, 104, 105} & texts.keys()
    assert texts.pop(106).endswith(". [secret]\"")
    assert len(texts) >= 57 and all(text == clean[n] for n, text in texts.items())


def test_stages_return_the_columns_of_documents_and_take_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch)
        assert found.dtypes == docs.dtypes and found.collect() == []
