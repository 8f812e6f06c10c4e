"""Repeated passages against a direct count of all windows."""

from __future__ import annotations

import random
from collections import Counter

from encore.llm.repeated_passages import with_repeats

WIDTH = 5


def brute_force(texts):
    words = [(text or "").encode().split() for text in texts]
    windows = Counter(tuple(w[i:i + WIDTH]) for w in words for i in range(len(w) - WIDTH + 1))
    for w in words:
        gone = {j for i in range(len(w) - WIDTH + 1) if windows[tuple(w[i:i + WIDTH])] > 1 for j in range(i, i + WIDTH)}
        yield len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()


def made_up_texts():
    rng = random.Random(8)
    word = lambda: rng.choice("le La a b c d e f g héron".split()) + str(rng.randrange(30))
    shared = [[word() for _ in range(size)] for size in (4, 5, 6, 30)]
    texts = [None, "", " \t", "a b", "a a a a a a", "a b c d e", "x y z w", "a b c d e"]
    for _ in range(120):
        parts = [rng.choice(shared) if rng.random() < 0.4 else [word() for _ in range(rng.randrange(12))] for _ in range(5)]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for part in parts for w in part))
    return [*texts, *texts[20:40], texts[50] + " ", "solo " * 3000]


def test_matches_direct_count_however_texts_are_dealt(spark):
    texts = made_up_texts()
    want = dict(enumerate(brute_force(texts)))
    docs = spark.createDataFrame([(n, text, n) for n, text in enumerate(texts)], "doc_id bigint, text string, repeats bigint")
    for parts, chars in ((1, 16_000_000), (7, 1000)):
        found = with_repeats(docs.repartition(parts), WIDTH, group_chars=chars)
        assert found.columns == ["doc_id", "text", "repeats"]
        got = {r.doc_id: (r.repeats.n_words, r.repeats.n_removed, r.repeats.kept) for r in found.collect()}
        assert got == want


def test_empty_table(spark):
    docs = spark.createDataFrame([("a",)], "text string").where("false")
    assert with_repeats(docs).collect() == []
