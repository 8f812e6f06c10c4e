"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has a bit set where more than half of the document's shingle
hashes have it, so similar texts differ in few bits.  Fingerprints are cut into
two blocks more than the bits that may differ, so any two that are close agree
on at least two whole blocks.  For every pair of blocks, the fingerprints that
agree on it form a shard.  Each shard is searched through a BK-tree, whose
children are keyed by their Hamming distance to the parent: only edges within
the radius are followed.

Shards travel by shuffle, not by broadcast, because a broadcast of all trees
would grow with the corpus.  Exact copies share a fingerprint and are one entry.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.words import as_bytes, tokens
from encore.operators.components import connected_components
from encore.session import scratch_table

#: Fingerprints in a shard from which it is searched in parts, every two parts together.
SHARD_SIZE = 4096


def simhash(text: bytes, width: int) -> int:
    """Fingerprint of the hashes of all runs of ``width`` lower-cased words, repeats included; 0 without words."""
    words = tokens(text.lower())
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))
    last = min(width, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), stops[last:].tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column | str, width: int = 3) -> Column:
    """Column of SimHash fingerprints as signed 64-bit integers; a null text counts as empty."""
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(np.array([simhash(one, width) for one in as_bytes(batch)], np.uint64).view(np.int64))

    return F.arrow_udf(search, "bigint")(text)


class BKTree:
    """Distinct 64-bit values, from which those near a given value are taken out."""

    def __init__(self, values: Iterable[int]):
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []
        self.parent: list[int] = []
        for value in values:
            self._add(value)
        self.present = [True] * len(self.values)
        self.left = [1] * len(self.values)  # values still present in each subtree
        for node in range(len(self.values) - 1, 0, -1):
            self.left[self.parent[node]] += self.left[node]

    def _add(self, value: int) -> None:
        node, parent, distance = (0 if self.values else None), -1, 0
        while node is not None:
            parent, distance = node, (value ^ self.values[node]).bit_count()
            node = self.children[parent].get(distance)
        if parent >= 0:
            self.children[parent][distance] = len(self.values)
        self.values.append(value)
        self.children.append({})
        self.parent.append(parent)

    def take(self, value: int, radius: int) -> list[int]:
        """Take out all present values within ``radius`` bits of ``value``."""
        found, stack = [], [0]
        while stack:
            node = stack.pop()
            if not self.left[node]:
                continue
            distance = (value ^ self.values[node]).bit_count()
            if distance <= radius and self.present[node]:
                found.append(node)
            stack.extend(child for edge, child in self.children[node].items() if -radius <= edge - distance <= radius)
        for node in found:
            self.present[node] = False
            up = node
            while up >= 0:
                self.left[up] -= 1
                up = self.parent[up]
        return [self.values[node] for node in found]


def close_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all values which chains of steps within ``radius`` bits connect: one less than each group has."""
    if len(values) == 2 and (values[0] ^ values[1]).bit_count() > radius:
        return
    tree = BKTree(values)
    for first in values:
        group = tree.take(first, 0)
        for value in group:  # grows while it is read
            near = tree.take(value, radius)
            group += near
            yield from ((first, other) for other in near)


def _shard_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of each shard; its rows come together, in batches that may cut it anywhere."""
    def links(shards: list[np.ndarray]) -> pa.RecordBatch:
        pairs = np.array([pair for values in shards for pair in close_links(values.view(np.uint64).tolist(), radius)],
                         np.uint64).reshape(-1, 2).view(np.int64)
        return pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    rest = np.empty((0, 2), np.int64)
    for batch in batches:
        rows = np.column_stack([batch.column(name).to_numpy() for name in ("shard", "value")])
        rows = np.concatenate((rest, rows))
        cuts = np.flatnonzero(np.diff(rows[:, 0])) + 1
        shards = np.split(rows[:, 1], cuts)
        rest = rows[cuts[-1] if len(cuts) else 0:]
        yield links([shard for shard in shards[:-1] if len(shard) > 1])
    if len(rest) > 1:
        yield links([rest[:, 1]])


def fingerprint_links(prints: DataFrame, radius: int = 3, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints (column ``value``) wherever steps within ``radius`` bits do.

    A shard of more than ``shard_size`` fingerprints is dealt into parts, and every two parts are searched together,
    so that a large family of near copies is shared between tasks without losing a link.
    """
    blocks = np.array_split(np.arange(64), radius + 2)
    masks = [int(np.bitwise_or.reduce(np.uint64(1) << np.concatenate(pair).astype(np.uint64)).view(np.int64))
             for pair in combinations(blocks, 2)]
    keys = F.array(*(F.xxhash64(F.lit(n), F.col("value").bitwiseAND(F.lit(mask).cast("bigint"))) for n, mask in enumerate(masks)))
    shards = prints.select("value", F.explode(keys).alias("key"))
    hot = (shards.groupBy("key").count().where(F.col("count") > shard_size)
           .select("key", F.ceil(F.col("count") / shard_size).alias("parts")))
    part = F.pmod(F.xxhash64("value", F.lit(7)), F.coalesce("parts", F.lit(1)))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("parts", F.lit(1)) - 1))
    dealt = (shards.join(hot, "key", "left").select("key", "value", part.alias("part"), other.alias("other"))
             .select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("shard"), "value"))
    return (dealt.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(lambda batches: _shard_links(batches, radius), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3, radius: int = 3) -> DataFrame:
    """One row for each document: its id, ``fingerprint`` and ``component_id``.

    Documents are linked where their fingerprints differ in at most ``radius`` bits.  ``component_id`` is the smallest
    id that links reach, the document's own included; ids that are null are passed over, and the component is null if
    it has no other.  Texts without words share the fingerprint 0.  Rows with the same id stay separate rows.
    """
    prints = scratch_table(docs.select(F.col(doc_id), fingerprint(text, width).alias("fingerprint")))
    firsts = scratch_table(prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first")))
    links = fingerprint_links(firsts.select(F.col("fingerprint").alias("value")), radius)
    joined = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    groups = firsts.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return (prints.join(groups.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select(doc_id, "fingerprint", "component_id"))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3, radius: int = 3) -> DataFrame:
    """Of each group of near-duplicates only the document with the smallest id, with all its columns.

    Rows that repeat an id count as one document.  A document without an id is kept, as nothing names it.
    """
    found = near_duplicates(docs.select(doc_id, text), doc_id, text, width, radius)
    copies = found.where(F.col(doc_id) != F.col("component_id")).select(doc_id).distinct()
    kept = docs.join(copies, doc_id, "left_anti").select(*docs.columns)
    return (kept.withColumn("__row", F.when(F.col(doc_id).isNull(), F.monotonically_increasing_id()))
            .dropDuplicates([doc_id, "__row"]).drop("__row"))
