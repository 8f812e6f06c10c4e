"""Byte-level tokens against the tokenizers library, and merging against the definition."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from encore.llm.byte_pairs import BytePairs, decode, encode
from encore.llm.merging import Pairs, merge_word, merge_words

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_file = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR holds no byte-level tokenizer")


def slowly_merged(word, ranks):
    word = list(word)
    while best := min(((ranks[pair], at) for at, pair in enumerate(zip(word, word[1:])) if pair in ranks), default=None):
        word[best[1]:best[1] + 2] = [10 + best[0]]
    return word


def test_merging_takes_the_leftmost_of_the_best_pairs():
    rng = random.Random(3)
    for _ in range(20):
        symbols = [*range(4), *range(10, 40)]
        ranks = {pair: rank for rank, pair in enumerate(dict.fromkeys((rng.choice(symbols), rng.choice(symbols)) for _ in range(30)))}
        left, right = np.array([*ranks]).T
        pairs = Pairs(left, right, np.arange(len(ranks)), 10 + np.arange(len(ranks)))
        words = [[rng.randrange(4) for _ in range(rng.choice([0, 1, 2, 3, 5, 9, 17, 33, 34, 35, 90]))] for _ in range(200)]
        found, sizes = merge_words(np.array([n for word in words for n in word]), np.array([*map(len, words)]), pairs)
        want = [slowly_merged(word, ranks) for word in words]
        assert sizes.tolist() == [*map(len, want)] and found.tolist() == [n for word in want for n in word]
        assert [[n for n in merge_word(list(word), pairs) if n >= 0] for word in words] == want


def made_up_texts():
    rng = random.Random(5)
    signs = [*map(ord, " '\n\t stdlmre<|>"), 0x2003, 0x558, 0xE9, 0x1F642]
    letter = lambda: rng.choice([rng.choice(signs), rng.randrange(32, 127), rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)])
    texts = ["".join(chr(letter()) for _ in range(rng.randrange(50))) for _ in range(400)]
    return ["", " ", "<|endoftext|>", "so<|endoftext|><|endoftext|> it's  <|endoftext", "don't\n\n  'll 's's", *texts]


@needs_file
def test_ids_and_texts_are_those_of_the_library(spark):
    library = Tokenizer.from_file(FILE)
    texts = [*made_up_texts(), "ab" * 3000, "word " * 40_000, "", None, "same", "same"]
    docs = spark.createDataFrame([(n, text, "x") for n, text in enumerate(texts)], "doc_id bigint, text string, ids string").repartition(3)
    coded = docs.select("doc_id", "text", encode(spark, "text", FILE).alias("tokens"))
    rows = coded.select("text", "tokens", decode(spark, "tokens", FILE).alias("back")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.tokens == library.encode(row.text or "", add_special_tokens=False).ids, repr(row.text)
        assert row.back == (row.text or "")
    assert docs.where("false").select(encode(spark, "text", FILE)).collect() == []


@needs_file
def test_any_ids_decode_as_the_library_decodes_them(spark):
    library, rng = Tokenizer.from_file(FILE), random.Random(8)
    lists = [[rng.randrange(50_257) if rng.random() < 0.5 else rng.randrange(260) for _ in range(rng.randrange(12))] for _ in range(300)]
    lists += [[], [50_256], [70_000, 5]]
    rows = spark.createDataFrame([(one,) for one in [*lists, None]], "ids array<int>").select("ids", decode(spark, "ids", FILE).alias("text")).collect()
    assert all(row.text == library.decode(row.ids or [], skip_special_tokens=False) for row in rows)


@needs_file
def test_letters_are_those_that_the_library_knows():
    found = BytePairs.load(FILE)
    assert found.words("aՙb") == ["aՙb"] and all(found.words("!" + c) == ["!" + c] for c in found.unknown)
