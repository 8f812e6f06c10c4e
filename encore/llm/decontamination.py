"""Find benchmark passages in training documents.

The items' normalised words form a generalised suffix automaton.  Each document
streams through it once; where the matching length reaches the window, the
window's words are hit and the items that hold it are noted.  An item shorter
than the window counts where it stands whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.automaton import SuffixAutomaton
from encore.llm.words import as_bytes, terms
from encore.session import scratch_path
from encore.sources import fs

#: Characters of benchmark text that one automaton holds, some 450 MB in each Python worker; a larger benchmark is
#: matched block after block.
BLOCK_CHARS = 2_000_000

OVERLAP = "n_words bigint, spans array<struct<start:bigint,stop:bigint>>, items array<string>"
_ARROW = pa.struct([("n_words", pa.int64()),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                    ("items", pa.list_(pa.string()))])


def overlap(words: list[bytes], automaton: SuffixAutomaton, names: list[str]) -> dict:
    """Word spans of a text that stand in windows of the items, and the names of those items."""
    spans: list[list[int]] = []
    items: set[int] = set()
    seen: set[int] = set()
    for stop, length, state in automaton.matches(words):
        width = automaton.window
        if length < width:
            whole = [(size, item) for size, item in automaton.wholes[state] if size <= length]
            width = max(size for size, _ in whole)
            items.update(item for _, item in whole)
        elif state not in seen:
            seen.add(state)
            items.update(item for item, _ in automaton.windows[automaton.window_state(state)])
            items.update(item for _, item in automaton.wholes.get(state, ()))
        start = stop - width
        while spans and spans[-1][1] >= start:
            start = min(start, spans.pop()[0])
        spans.append([start, stop])
    return {"n_words": len(words), "spans": [{"start": a, "stop": b} for a, b in spans],
            "items": sorted({names[item] for item in items})}


def _block_overlap(items: DataFrame, window: int) -> tuple[object, Broadcast]:
    """A function of texts that finds their overlap with ``items``, and the broadcast automaton that it needs."""
    rows = items.collect()
    automaton = SuffixAutomaton((terms((row[1] or "").encode()) for row in rows), window)
    shared = items.sparkSession.sparkContext.broadcast((automaton, ["" if row[0] is None else row[0] for row in rows]))

    @F.arrow_udf(OVERLAP)
    def column(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton, names = shared.value
        for batch in texts:
            yield pa.array([overlap(terms(text), automaton, names) for text in as_bytes(batch)], _ARROW)

    return column, shared


def _merged(spans: Column) -> Column:
    """Sorted spans with overlapping and touching ones joined."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        return (F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["stop"] >= span["start"]),
                       F.concat(F.slice(done, 1, F.size(done) - 1),
                                F.array(F.struct(last["start"].alias("start"),
                                                 F.greatest(last["stop"], span["stop"]).alias("stop")))))
                .otherwise(F.concat(done, F.array(span))))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def _joined(one: Column, other: Column) -> Column:
    """What two blocks of the benchmark have in common with the same text, together."""
    return F.struct(one["n_words"].alias("n_words"), _merged(F.concat(one["spans"], other["spans"])).alias("spans"),
                    F.array_sort(F.array_union(one["items"], other["items"])).alias("items"))


def with_overlap(docs: DataFrame, items: DataFrame, window: int = 13, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", into: str = "overlap", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add a column ``into`` with each document's words that stand in benchmark windows.

    It holds ``n_words``, ``spans`` (start and stop in words, sorted and disjoint) and ``items`` (ids as
    strings, sorted).  A null or empty text has no words and no hits; an item without words never matches; an
    empty benchmark hits nothing; repeated items count once by id.  All other columns stay as they are, one
    named ``into`` is replaced.

    Only benchmark text is broadcast, and documents never shuffle.  A benchmark of more than ``block_chars`` characters
    is matched in blocks, one after another, so that workers never hold more than one: each block but the last reads
    the documents at once and writes them with what was found so far to the shared work folder, in place of the copy
    before.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string"), F.col(item_text))
    chars = items.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = 1 + chars // block_chars
    if blocks == 1:
        return docs.withColumn(into, _block_overlap(items, window)[0](F.col(text)))
    found, copy = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(f"struct<{OVERLAP}>").alias("found")), None
    for block in range(blocks):
        column, shared = _block_overlap(items.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == block), window)
        new = column(F.col("doc")[text])
        found = found.select("doc", (_joined(F.col("found"), new) if block else new).alias("found"))
        if block < blocks - 1:
            path = scratch_path(spark, "overlap")
            found.write.parquet(path)
            shared.destroy()
            if copy is not None:
                fs.delete(spark, copy)
            found, copy = spark.read.schema(found.schema).parquet(path), path
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name.lower() != into.lower()]
    return found.select(*kept, F.col("found").alias(into))


def hit_words(overlap_column: Column) -> Column:
    """Number of words in the spans."""
    return F.aggregate(overlap_column["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])


def is_contaminated(overlap_column: Column, per_cent: int = 5) -> Column:
    """Whether at least ``per_cent`` of a hundred words, and at least one word, are hit."""
    hit = hit_words(overlap_column)
    return (hit > 0) & (hit * 100 >= overlap_column["n_words"] * per_cent)
