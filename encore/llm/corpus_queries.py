"""The corpus operators with production parameters, over a folder of tables.

Each function takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and
returns one row for each document or conversation with counts and digests, so
that results can be compared between runs and systems without the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm import (byte_pairs, clustering, decontamination, licenses, near_duplicates, personal_data, phrases, pieces, quality,
                        repeated_passages, scoring, secrets)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts and digest of plain identifiers, and all spans with disguised ones."""
    found = _table(spark, folder, "documents").select("doc_id", personal_data.personal_data("text").alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    return found.select("doc_id", *(_of_kind(plain, kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
                        F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document's three-word shingles and its group of documents linked within three bits."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that 35-word windows found elsewhere cover, and a digest of the text without them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = repeated_passages.with_repeats(docs, width=35)
    return found.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases of each document with their first and last place, and labels that template matches add."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", licenses.licenses(spark, "text").alias("found"))
    phrases, templates = F.col("found.phrases"), F.col("found.templates")
    covered = F.least(F.coalesce(F.array_max(templates["covered"]), F.lit(0.0)), F.lit(1.0))
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"), F.array_max(phrases["start"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(phrases["label"])), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(phrases["label"], templates["label"])), ",").alias("labels"),
        # A short phrase is weaker evidence than a notice of which more than half is there.
        F.greatest(covered, F.when(F.size(phrases) > 0, 0.5).otherwise(0.0)).alias("score"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts and digest of those found by form, and all spans with decoded keys and tokens."""
    found = _table(spark, folder, "documents").select("doc_id", secrets.secrets("text").alias("found"))
    by_form = secrets.KINDS[:3]
    base = F.filter("found", lambda s: s["kind"].isin(*by_form))
    return found.select("doc_id", *(_of_kind(base, kind).alias(f"n_{kind}") for kind in by_form),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def piece_encoding(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Each document as subword pieces with a tenth of the merges skipped, and whether they decode to its very text.

    ``model_file`` is a SentencePiece BPE model; by default the one in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = docs.withColumn("pieces", pieces.encode(spark, "text", model_file, dropout=0.1, seed=1))
    return coded.select("doc_id", F.size("pieces").cast("bigint").alias("n_pieces"), "pieces",
                        (pieces.decode(spark, "pieces", model_file) == F.coalesce("text", F.lit(""))).alias("lossless"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document, whether they fail, and whether its perplexity also lies in its language's band."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = quality.with_quality(docs)
    return found.select("doc_id", *(f"quality.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "surprise")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside 13-word windows of benchmark items, and whether they reach a twentieth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_overlap(docs, _table(spark, folder, "benchmark"), window=13)
    overlap = F.col("overlap")
    return found.select("doc_id", overlap["n_words"].alias("n_words"),
                        decontamination.hit_words(overlap).alias("n_hit"),
                        F.size(overlap["items"]).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(overlap["items"], ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated(overlap, per_cent=5).alias("contaminated"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a model learnt from six sevenths of them, chosen by a hash of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = scoring.score_documents(_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids of each embedding after three rounds, with exact distances and their sums."""
    found = clustering.cluster_vectors(_table(spark, folder, "embeddings"), dimensions=64, clusters=16, rounds=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    every = Window.partitionBy()  # over the 16 centroids
    centroids = found.centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(every).alias("inertia"),
                                       digest.alias("centroid_sha256"))
    return found.vectors.join(F.broadcast(centroids), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def byte_pair_encoding(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Byte-level tokens of each document as a count and a digest, and a digest of the text that they decode to.

    ``tokenizer_file`` is a tokenizer in JSON; by default the byte-level one in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = _table(spark, folder, "documents").select("doc_id", byte_pairs.encode(spark, "text", tokenizer_file).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2(byte_pairs.decode(spark, "ids", tokenizer_file), 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words of each language that belong together most."""
    found = phrases.collocations(_table(spark, folder, "documents"), most_words=3, least=10, covered_per_cent=50, best=2000)
    return found.withColumnRenamed("group", "lang")
