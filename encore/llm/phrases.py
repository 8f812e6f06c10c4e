"""Find phrases whose words stand together more often than their parts would suggest.

The corpus is cut into shards of two megabytes.  Each has an FM-index over word
ids in both directions: a phrase is an interval of the sorted suffixes, and the
words that stand before or after it are read from that interval, for all phrases
of a length at once.  So phrases of a few words come with their counts in the
shard, and a phrase's count is the sum over shards.

Most phrases of a corpus are rare, so shards first send only short hashes of
theirs with the counts.  What is too rare even if all phrases of equal hash were
one is settled then, and shards send just the rest as text.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.words import as_bytes, hashes, mixed, steps
from encore.session import releasing_shuffles, scratch_table

#: Characters of text whose phrases make up one group of hashes.
GROUP_CHARS = 8_000_000
#: Parts in which the candidates of a group are first ranked.
DEALS = 64
#: Bytes of text in a shard, if it has more than one text.
SHARD_BYTES = 2 << 20
_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Lower case, a full stop for all that ends a piece of text, and a space for a tab.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else 46 if b in _ENDS else 32 if b == 9 else b for b in range(256))


def piece_words(text: bytes) -> list[bytes]:
    """Lower-cased words, and a full stop wherever a piece of text ends that no phrase crosses."""
    # Of what ``split`` takes for white space only spaces are left.
    return text.translate(_PLAIN).replace(b".", b" . ").split()


class _Transform:
    """Burrows-Wheeler transform of word ids whose suffixes are sorted by their first ``depth`` words."""

    def __init__(self, ids: np.ndarray, depth: int):
        padded = np.append(ids, np.zeros(depth, ids.dtype))
        order = np.lexsort([padded[at:at + len(ids)] for at in reversed(range(depth))])
        self.before = ids[order - 1]
        # Where the suffix that begins one word earlier stands.
        self.earlier = np.empty(len(ids), np.int64)
        self.earlier[np.argsort(self.before, kind="stable")] = np.arange(len(ids))


class Phrases(NamedTuple):
    """Phrases of one length: their words, and their intervals among the suffixes of the text and of the reversed text."""

    words: np.ndarray
    start: np.ndarray
    reversed_start: np.ndarray
    size: np.ndarray


class WordIndex:
    """FM-index of a sequence of word ids in both directions; the id 0 ends a piece of text, and begins the sequence."""

    def __init__(self, ids: np.ndarray, depth: int):
        self.count = int(ids.max(initial=0)) + 1
        self.sizes = np.bincount(ids, minlength=self.count)
        self.text, self.reversed = _Transform(ids, depth), _Transform(ids[::-1], depth)

    def words(self) -> Phrases:
        start = np.cumsum(self.sizes) - self.sizes
        present = np.flatnonzero(self.sizes[1:]) + 1
        return Phrases(present[:, None], start[present], start[present], self.sizes[present])

    def extended(self, phrases: Phrases, left: bool) -> Phrases:
        """All phrases of one word more on the given side."""
        side = self.text if left else self.reversed
        start, other = (phrases.start, phrases.reversed_start) if left else (phrases.reversed_start, phrases.start)
        total = np.cumsum(phrases.size)
        shift = start - (total - phrases.size)
        owner = np.repeat(np.arange(len(start)), phrases.size)
        places = np.arange(len(owner)) + shift[owner]
        pair = owner * self.count + side.before[places]
        order = np.argsort(pair, kind="stable")
        first = np.flatnonzero(np.diff(pair[order], prepend=-1))
        size = np.diff(np.append(first, len(order)))
        owner, word = np.divmod(pair[order[first]], self.count)
        # In the other direction the longer phrases share out the interval, by the order of the new word.
        inside = other[owner] + first - (total - phrases.size)[owner]
        new = side.earlier[places[order[first]]]
        kept = word > 0
        old = phrases.words[owner]
        words = np.concatenate((word[:, None], old) if left else (old, word[:, None]), axis=1)
        found = (new, inside) if left else (inside, new)
        return Phrases(words[kept], found[0][kept], found[1][kept], size[kept])

    def phrases(self, depth: int) -> Iterator[Phrases]:
        """Phrases of one to ``depth`` words, made longer at either end in turn."""
        found = self.words()
        yield found
        for length in range(2, depth + 1):
            found = self.extended(found, left=length % 2 == 1)
            yield found


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of each group in a stretch of the table, as word ids and the words that they stand for."""
    for batch in batches:
        for step in steps(batch, limit=SHARD_BYTES):
            groups = step.column("group").dictionary_encode()
            of_row = groups.indices.to_numpy()
            for number, group in enumerate(groups.dictionary):
                texts = as_bytes(step.column("text").take(pa.array(np.flatnonzero(of_row == number))))
                words = piece_words(b"." + b".".join(texts))
                places = dict(zip(dict.fromkeys(words), itertools.count()))
                ids = np.fromiter(map(places.__getitem__, words), np.int32, len(words))
                yield pa.record_batch({"group": pa.array([group]), "words": pa.array([b" ".join(places)], pa.binary()), "ids": pa.array([ids.tobytes()], pa.binary()),
                                       "n": pa.array([int(np.count_nonzero(ids))])})


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, as each may hold megabytes."""
    for batch in batches:
        for at in range(len(batch)):
            yield batch.slice(at, 1).to_pylist()[0]


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Send tasks few of the large rows at a time."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "8m")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _coded(row: dict, depth: int) -> Iterator[tuple[Phrases, np.ndarray]]:
    """Phrases of a shard by length, with a hash of each and its group."""
    of_word = hashes(row["words"].split(b" "))
    start = np.uint64(xxhash.xxh3_64_intdigest(row["group"].encode()))
    for phrases in WordIndex(np.frombuffer(row["ids"], np.int32), depth).phrases(depth):
        code = np.full(len(phrases.size), start)
        for column in phrases.words.T:
            code = mixed(code + of_word[column])
        yield phrases, code


def _send(batches: Iterator[pa.RecordBatch], depth: int, parts: int) -> Iterator[pa.RecordBatch]:
    """For each part of the hashes one row with those of a shard's phrases and their counts."""
    for row in _rows(batches):
        found = [(code, phrases.size) for phrases, code in _coded(row, depth)]
        code, size = (np.concatenate(column) for column in zip(*found))
        order = np.argsort(code)
        code, size = code[order], size[order].astype(np.uint32)
        part = _part(code, parts)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        edges = [*starts.tolist(), len(part)]
        low = code.astype(np.uint32)
        cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
        yield pa.record_batch({"part": pa.array(part[starts]), "shard": pa.array([row["shard"]] * len(starts), pa.int64()),
                               "codes": cut(low), "sizes": cut(size)})


def _part(code: np.ndarray, parts: int) -> np.ndarray:
    return (code >> np.uint64(33)).astype(np.int64) * parts >> 31


def _frequent(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Of what shards sent to each part, the hashes that are frequent enough over all shards, for each shard that has them."""
    def settle(rows: list[dict]) -> pa.RecordBatch:
        codes = [np.frombuffer(row["codes"], np.uint32) for row in rows]
        every, place = np.unique(np.concatenate(codes), return_inverse=True)
        total = np.bincount(place, np.concatenate([np.frombuffer(row["sizes"], np.uint32) for row in rows]), len(every))
        kept = np.split(total[place] >= least, np.cumsum([*map(len, codes)])[:-1])
        return pa.record_batch({"shard": pa.array([row["shard"] for row in rows], pa.int64()), "part": pa.array([row["part"] for row in rows], pa.int64()),
                                "codes": pa.array([code[left].tobytes() for code, left in zip(codes, kept)], pa.binary())})

    rows: list[dict] = []
    for row in _rows(batches):
        if rows and row["part"] != rows[0]["part"]:
            yield settle(rows)
            rows = []
        rows.append(row)
    if rows:
        yield settle(rows)


def _spell(batches: Iterator[pa.RecordBatch], depth: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The phrases of each shard whose hashes are frequent, as text with their counts."""
    for row in _rows(batches):
        frequent = np.concatenate([np.frombuffer(one["codes"], np.uint32).astype(np.int64) + (one["part"] << 32) for one in row["frequent"]])
        words = pa.array(row["words"].split(b" "), pa.binary()).cast(pa.string())
        for phrases, code in _coded(row, depth):
            kept = np.isin((_part(code, parts) << 32) + code.astype(np.uint32), frequent)
            columns = [words.take(pa.array(column)) for column in phrases.words[kept].T]
            text = pc.binary_join_element_wise(*columns, " ")
            yield pa.record_batch({"group": pa.array([row["group"]] * len(text), pa.string()), "phrase": text,
                                   "length": pa.array(np.full(len(text), len(columns), np.int32)), "n": pa.array(phrases.size[kept])})


def count_phrases(docs: DataFrame, text: str = "text", group: str = "lang", most_words: int = 3, least: int = 10,
                  group_chars: int = GROUP_CHARS) -> tuple[DataFrame, DataFrame]:
    """Phrases that occur at least ``least`` times in a group, and the number of words of each group.

    The first table has ``group``, ``phrase`` with its words joined by spaces, their number ``length``, and ``n``; the
    second ``group`` and ``n``.  See ``collocations`` for words and groups.
    """
    texts = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.col(text).alias("text")).where("text is not null")
    parts = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // group_chars
    with releasing_shuffles(docs.sparkSession), _small_batches(docs.sparkSession):
        shards = scratch_table(texts.mapInArrow(_shards, "group string, words binary, ids binary, n bigint")
                               .withColumn("shard", F.monotonically_increasing_id()))
        sent = shards.mapInArrow(lambda batches: _send(batches, most_words, parts), "part bigint, shard bigint, codes binary, sizes binary")
        frequent = scratch_table(sent.repartition(parts, "part").sortWithinPartitions("part")
                                 .mapInArrow(lambda batches: _frequent(batches, least), "shard bigint, part bigint, codes binary")
                                 .where("length(codes) > 0"))
        known = shards.join(frequent.groupBy("shard").agg(F.collect_list(F.struct("part", "codes")).alias("frequent")), "shard")
        found = scratch_table(known.select("group", "words", "ids", "frequent")
                              .mapInArrow(lambda batches: _spell(batches, most_words, parts), "group string, phrase string, length int, n bigint")
                              .groupBy("group", "phrase", "length").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return found, shards.groupBy("group").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, text: str = "text", group: str = "lang", most_words: int = 3, least: int = 10,
                 covered_per_cent: int = 50, best: int = 2000, group_chars: int = GROUP_CHARS) -> DataFrame:
    """The phrases of each group whose words belong together most, at most ``best`` of them.

    Words are runs of anything but spaces and tabs with ``A-Z`` in lower case, and no phrase crosses a line end or one of
    ``.,;:!?``.  Candidates have two to ``most_words`` words and occur at least ``least`` times in the group; overlapping
    occurrences count.  A phrase that occurs ``a`` times, cut in two parts that occur ``l`` and ``r`` times, scores
    a million times a * a / (l * r), rounded down; the worst cut counts, of equal ones the first.  A candidate is left out
    if a longer one holds it and occurs at least ``covered_per_cent`` per cent as often.

    Returns ``group``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the words of the group) and ``score``.
    A null group counts as ``und``, and a null text has no words.  Equal scores go by ``a``, then by the bytes of the phrase.
    """
    found, totals = count_phrases(docs, text, group, most_words, least, group_chars)
    part = lambda name, n: found.select("group", F.col("phrase").alias(name), F.col("n").alias(n))
    candidates = found.where("length > 1").withColumnRenamed("n", "a")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("rest", F.expr("substring_index(phrase, ' ', cut - length)"))
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    scored = (cuts.join(part("first", "l"), ["group", "first"]).join(part("rest", "r"), ["group", "rest"])
              .withColumns({"above": (exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)"),
                            "below": (exact("l") * exact("r")).cast("decimal(38,0)")})
              .withColumn("score", F.expr("above div below"))
              .groupBy("group", "phrase", "length", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst")))
    inner = (candidates.where("length > 2").select("group", "length", F.col("a").alias("longer"), F.split("phrase", " ").alias("words"))
             .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
             .groupBy("group", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("phrase")).agg(F.max("longer").alias("longer")))
    kept = scored.join(inner, ["group", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered_per_cent * F.col("a")))
    # The best of each deal of a group first, so that a large group is not sorted in one task.
    ranked = kept.withColumn("deal", F.pmod(F.hash("phrase"), F.lit(DEALS)))
    for parts in (["group", "deal"], ["group"]):
        order = Window.partitionBy(*parts).orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(totals, "group").select("group", F.col("rank").cast("bigint"), "phrase", "a", "worst.l", "worst.r", "n", "worst.score")
