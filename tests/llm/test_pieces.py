"""Pieces against the SentencePiece library, and exact round trips with dropout."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash

from encore.llm.pieces import Encoder, PieceModel, decode, encode, skips
from encore.llm.words import mixed

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR holds no piece model")


def made_up_texts():
    rng = random.Random(1)
    words = "the reading Überraschung naïve 12345 don't <s> </s> <0x41> \t \r\n \n\n 　 漢字 🙂 ሴ́ \x00 ... aaaaaaaaaaaa".split(" ")
    texts = [rng.choice(["", " ", "  "]).join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randrange(20))) for _ in range(300)]
    texts += ["".join(rng.choice("the in a er on tion") for _ in range(90)).replace(" ", "") for _ in range(20)]
    return ["", " ", "   ", "\n", " a", "a ", *texts]


def ids(encoder, text):
    return encoder.encode([text])[0].tolist()


def test_without_dropout_pieces_are_those_of_the_library():
    library, encoder = sentencepiece.SentencePieceProcessor(model_file=MODEL), Encoder(PieceModel.load(MODEL))
    for text in made_up_texts():
        assert ids(encoder, text) == library.encode(text), repr(text)


def test_texts_encoded_together_are_those_of_the_definition():
    """Each place is cut by itself with the numbers that its key draws."""
    model, texts = PieceModel.load(MODEL), [*made_up_texts(), "unbelievable" * 40]
    for dropout in (0.1, 0.5, 1.0):
        found, begins = Encoder(model, dropout, seed=7).encode(texts)
        for n, text in enumerate(texts):
            start, parts = xxhash.xxh3_64_intdigest(text.encode(), 7), re.findall(r" *[^ \n]+| +|\n", " " + text if text else "")
            keys = mixed(np.arange(len(parts), dtype=np.uint64) + np.uint64(start))
            want = [piece for part, key in zip(parts, keys) for piece in model.cut(part, skips(key, dropout))]
            assert found[begins[n]:begins[n + 1]].tolist() == want


def test_dropout_varies_pieces_and_decodes_losslessly(spark):
    texts = [*made_up_texts(), "▁ ▁a", "mot " * 50_000, None]
    docs = spark.createDataFrame([(n, text, 1) for n, text in enumerate(texts)], "doc_id bigint, text string, pieces int")
    for dropout in (0.0, 0.3, 1.0):
        coded = docs.select("doc_id", "text", encode(spark, "text", MODEL, dropout, seed=3).alias("pieces"))
        rows = coded.select("text", "pieces", decode(spark, "pieces", MODEL).alias("back")).collect()
        assert [r.back for r in rows] == [r.text or "" for r in rows]
    model = PieceModel.load(MODEL)
    varied = {tuple(model.cut(" unbelievable", skips(key, 0.3))) for key in range(50)}
    assert len(varied) > 5
    same = [ids(Encoder(model, 0.2, seed), "some words to cut " * 9) for seed in (1, 1, 2)]
    assert same[0] == same[1] != same[2]
    assert docs.where("false").select(encode(spark, "text", MODEL)).collect() == []


def test_each_place_draws_its_own_skips():
    encoder = Encoder(PieceModel.load(MODEL), 0.1, seed=5)
    whole, apart = ids(Encoder(encoder.model), "a"), encoder.model.cut(" a", iter([0]))
    assert len(whole) == 1 and len(apart) == 2
    assert 0.09 < (len(ids(encoder, "a " * 20_000 + "a")) - 20_001) / 20_001 < 0.12
    feed = encoder.model.bytes[ord("\n")]
    assert len({*" ".join(map(str, ids(encoder, "\nunbelievable" * 1000))).split(f" {feed} ")}) > 8
