"""Benchmark overlap against a brute-force search for every window."""

from __future__ import annotations

import random

from encore.llm.decontamination import hit_words, is_contaminated, with_overlap
from encore.llm.words import terms
from pyspark.sql import functions as F


def brute_force(text, items, window):
    words = terms((text or "").encode())
    hit, found = set(), set()
    for name, item in items:
        parts = terms((item or "").encode())
        size = min(window, len(parts))
        for start in range(len(parts) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == parts[start:start + size]:
                    hit.update(range(at, at + size))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def made_up_rows():
    """Texts over very few words, so that passages recur in every way."""
    rng = random.Random(5)
    texts = [" ".join(rng.choice("ab c, Dé".split()) for _ in range(rng.randrange(60))) for _ in range(150)]
    items = [(n, " ".join(rng.choice("ab c, dé".split()) for _ in range(rng.choice([0, 1, 3, 6, 7, 9, 15])))) for n in range(12)]
    return [*texts, None, "", "...", texts[0], "ab " * 5000], [*items, (3, None), (None, "ab ab ab ab ab ab ab")]


def result(spark, texts, items, **options):
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id bigint, text string, items string")
    found = with_overlap(docs, spark.createDataFrame(items, "item_id bigint, text string"), window=7, **options)
    rows = found.select("doc_id", "items", "overlap.n_words", hit_words(F.col("overlap")), "overlap.items",
                        is_contaminated(F.col("overlap"))).collect()
    return {row[0]: tuple(row)[1:] for row in rows}


def test_matches_brute_force_in_one_block_and_in_many(spark):
    texts, items = made_up_rows()
    one, many = result(spark, texts, items), result(spark, texts, items, block_chars=60)
    assert one == many and len(one) == len(texts)
    named = [("" if name is None else name, item) for name, item in items]
    for n, text in enumerate(texts):
        words, hit, found = brute_force(text, named, 7)
        assert one[n] == ("x", words, hit, found, hit > 0 and 20 * hit >= words)


def test_empty_tables(spark):
    assert result(spark, ["ab ab"], [])[0] == ("x", 2, 0, [], False)
    assert result(spark, [], [(1, "ab")]) == {}


def test_workers_hold_one_block_at_a_time(spark, capsys):
    docs = spark.createDataFrame([(1, "ab c ab c")], "doc_id bigint, text string")
    items = spark.createDataFrame([(n, f"ab c {n}") for n in range(40)], "item_id bigint, text string")
    found = with_overlap(docs, items, window=2, block_chars=60)
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert found.first().overlap["items"] == sorted(map(str, range(40)))
