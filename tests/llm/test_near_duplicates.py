"""SimHash groups against direct comparison of all fingerprints."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from encore.llm.near_duplicates import fingerprint_links, near_duplicates, simhash, without_near_duplicates
from encore.operators.components import connected_components


def groups(nodes, linked):
    """Smallest member reachable from each node, by repeated search."""
    left, label = set(nodes), {}
    while left:
        start = min(left)
        queue = [start]
        left.discard(start)
        for node in queue:
            label[node] = start
            near = [other for other in left if linked(node, other)]
            left.difference_update(near)
            queue += near
    return label


def slow_simhash(text, width=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def made_up_texts():
    rng = random.Random(4)
    base = [[rng.choice("élan The of a in word".split()) + str(rng.randrange(50)) for _ in range(120)] for _ in range(12)]
    texts = [None, "", " \n", "one", "One", "two words", " ".join(base[0]) * 40]
    for words in base:
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "NEW", " x"])
            texts.append(rng.choice([" ", "\n ", "\t"]).join(copy))
    return texts


def test_fingerprints_follow_their_definition():
    for text in made_up_texts():
        assert simhash((text or "").encode(), 3) == slow_simhash(text)


def test_groups_match_direct_comparison(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(n * 3, text, 0) for n, text in enumerate(texts)], "doc_id bigint, text string, component_id int")
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {n * 3: slow_simhash(text) for n, text in enumerate(texts)}
    want = groups(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {n: r.component_id for n, r in rows.items()} == want
    assert {n: r.fingerprint % 2**64 for n, r in rows.items()} == prints
    kept = without_near_duplicates(docs.union(docs.limit(40)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_large_families_are_searched_in_parts(spark):
    """Values a few bits around three centres, so that shards exceed the part size."""
    rng = random.Random(9)
    centres = [rng.getrandbits(63) for _ in range(3)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(40), rng.randrange(6))) for c in centres for _ in range(300)})
    prints = spark.createDataFrame([(v,) for v in values], "value bigint")
    want = groups(values, lambda a, b: (a ^ b).bit_count() <= 3)
    for size in (20, 4096):
        found = connected_components(fingerprint_links(prints, 3, size), "a", "b")
        sets = found.groupBy("component").agg(F.min("node").alias("first")).join(found, "component")
        assert {**{v: v for v in values}, **{r.node: r["first"] for r in sets.collect()}} == want


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)] + [(5, 5)]
    links = spark.createDataFrame(chain, "x bigint, y bigint")
    found = connected_components(links, "x", "y").collect()
    assert len(found) == 501 and len({r.component for r in found}) == 2
    assert len({r.component for r in found if r.node <= 300}) == 1
    assert connected_components(links.where("false"), "x", "y").collect() == []


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (None, "x"), (4, "x")], "doc_id bigint, text string")
    assert without_near_duplicates(docs).count() == 4
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect()) == [(0, 0), (0, 0), (0, 4), (4, 4)]
    assert near_duplicates(docs.where("false")).collect() == without_near_duplicates(docs.where("false")).collect() == []
