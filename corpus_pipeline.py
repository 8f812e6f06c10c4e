"""Prepare a corpus of documents for training a language model.

Each stage takes the documents that the one before kept and returns those that
go on; the last one returns them as pieces.  ``run`` applies all stages to
``<folder>/documents.parquet`` and stores what each returns, so that a stage
starts from a table and not from the work before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import decontamination, near_duplicates, pieces, quality, secrets
from encore.session import scratch_table

#: Column for a stage's own findings; no table of documents should have it.
_FOUND = "__found"


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the counts or leave their language's perplexity band."""
    return quality.with_quality(docs, into=_FOUND).where(F.col(f"{_FOUND}.kept")).drop(_FOUND)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs, width=3, radius=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items; others stay as they are."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = decontamination.with_overlap(docs, benchmark, window=13, into=_FOUND)
    return found.where(~decontamination.is_contaminated(F.col(_FOUND), per_cent=5)).drop(_FOUND)


def cut_out_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put ``[secret]`` in the place of each secret; ``n_chars`` follows the changed text."""
    found = docs.withColumn(_FOUND, secrets.secrets("text"))
    text = secrets.without_spans(F.col("text"), F.col(_FOUND))
    size = F.when(F.size(_FOUND) > 0, F.length(text).cast("bigint")).otherwise(F.col("n_chars"))
    return found.withColumns({"text": text, "n_chars": size}).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str, model_file: str | None = None) -> DataFrame:
    """Each document as subword pieces, with a tenth of the merges skipped; see ``encore.llm.pieces``.

    ``model_file`` is by default the SentencePiece model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", "lang", "source", pieces.encode(spark, "text", model_file, dropout=0.1, seed=1).alias("pieces"))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("secret_scan", cut_out_secrets),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder after all stages: ``doc_id``, ``lang``, ``source`` and ``pieces``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, folder))
    return docs
