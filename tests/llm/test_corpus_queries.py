"""Output columns of the corpus queries against a direct computation over a small folder of tables."""

from __future__ import annotations

import hashlib
import math
import os

import pytest
from tokenizers import Tokenizer

from encore.llm import corpus_queries

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_cluster_columns(spark, data_root):
    found = corpus_queries.vector_clusters(spark, f"{data_root}/odd")
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    rows = found.collect()
    table = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()
    kept = [(r.vec_id, [math.floor(64 * x) for x in r.embedding]) for r in table if r.embedding is not None and len(r.embedding) == 64
            and all(x is not None and math.isfinite(x) for x in r.embedding)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    centroids = [vector for _, vector in sorted(kept, key=lambda row: sha256(f"1:{row[0]}"))[:16]]
    nearest = lambda vector: min((apart(vector, centroid), n) for n, centroid in enumerate(centroids))
    for _ in range(3):
        members = [[] for _ in centroids]
        for _, vector in kept:
            members[nearest(vector)[1]].append(vector)
        centroids = [[sum(column) // len(group) for column in zip(*group)] if group else old for group, old in zip(members, centroids)]
    want = [(n, *reversed(nearest(vector))) for n, vector in kept]
    sums = [sum(distance for _, cluster, distance in want if cluster == n) for n in range(16)]
    assert sorted(tuple(r) for r in rows) == sorted(
        (n, cluster, distance, sums[cluster], sum(sums), sha256(",".join(map(str, centroids[cluster])))) for n, cluster, distance in want)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR holds no byte-level tokenizer")
def test_token_columns(spark, data_root):
    library = Tokenizer.from_file(TOKENIZER)
    want = []
    for row in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        want.append((row.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids, skip_special_tokens=False))))
    found = corpus_queries.byte_pair_encoding(spark, f"{data_root}/odd")
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))


def test_phrase_columns(spark, data_root):
    found = corpus_queries.phrase_collocations(spark, f"{data_root}/odd")
    assert found.dtypes == [("lang", "string"), ("rank", "bigint"), ("phrase", "string"), ("a", "bigint"), ("l", "bigint"),
                            ("r", "bigint"), ("n", "bigint"), ("score", "bigint")]
    assert found.where("a < 10 or score > 1000000 or rank > 2000 or a > l or a > r").isEmpty() and not found.isEmpty()
