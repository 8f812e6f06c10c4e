"""Find passages that occur more than once in a corpus, by prefix-partitioned suffix trees.

Every word of every document starts a suffix.  Two suffixes that share their
first ``width`` words meet in an internal node of the corpus's suffix tree at
that depth, so the leaves below such nodes are the starts of all repeats.  The
tree never stands in one place: suffixes are dealt into groups by a hash of
their prefix, so each group holds whole subtrees and fits in memory.  Since no
shorter repeat matters, a subtree is kept as its nodes at that depth only, which
are the runs of equal prefix hashes once a group is sorted.

Prefixes are as long as the shortest repeat of interest, so a common first word
does not fill a group.  Within a step of a task, a prefix is sent once however
often it occurs there, so a passage that very many documents share does not
either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.packed import for_each_group, group_of, pack, runs, schema, unpack
from encore.llm.words import as_bytes, covered, hashes, steps, tokens, window_hashes
from encore.session import releasing_shuffles, scratch_table

#: Characters of text whose suffixes make up one group: some 30 MB of prefix hashes and places.
GROUP_CHARS = 16_000_000

#: Place that stands for a whole text, found twice in one step.
_WHOLE = -1

_SENT = {"place": np.int32, "prefix": np.uint64}
_PLACES = {"place": np.int32}


def suffixes(texts: list[bytes], keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text's key, first word, prefix hash) of every suffix of ``width`` words or more."""
    words = [tokens(text) for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    prefix = window_hashes(hashes([word for text in words for word in text]), width)
    text = np.repeat(np.arange(len(words)), sizes)
    inside = np.flatnonzero(text[:len(prefix)] == text[len(text) - len(prefix):])
    text = text[inside]
    return keys[text], inside - (np.cumsum(sizes) - sizes)[text], prefix[inside]


def _deal(batches: Iterator[pa.RecordBatch], width: int, groups: int) -> Iterator[pa.RecordBatch]:
    """Send the first suffix of each prefix to its group, and those known to repeat to groups of negative number."""
    for batch in batches:
        for step in steps(batch):
            keys, first, counts = np.unique(step.column("key").to_numpy(), return_index=True, return_counts=True)
            texts = as_bytes(step.column("text").take(pa.array(first)))
            key, place, prefix = suffixes(texts, keys, width)
            copied = keys[(counts > 1) & (np.fromiter(map(len, texts), np.int64, len(texts)) > 0)]
            order = np.argsort(prefix, kind="stable")
            starts = runs(prefix[order])
            times = np.diff(np.append(starts, len(order)))
            repeated = np.repeat(times > 1, times)
            known, new = order[repeated], order[starts]
            known_key = np.concatenate((key[known], copied))
            groups_of = np.concatenate((group_of(prefix[new], groups), -1 - known_key % groups))
            places = np.concatenate((place[new], place[known], np.full(len(copied), _WHOLE))).astype(np.int32)
            yield pack(groups_of, np.concatenate((key[new], known_key)),
                       {"place": places, "prefix": np.concatenate((prefix[new], np.zeros(len(known_key), np.uint64)))})


def _repeats(rows: list[dict], groups: int) -> pa.RecordBatch:
    """Suffixes of one group whose prefix occurs more than once, packed by text."""
    text, place, prefix = unpack(rows, _SENT)
    if rows[0]["group"] >= 0:
        order = np.argsort(prefix)
        equal = prefix[order[1:]] == prefix[order[:-1]]
        repeated = order[np.append(equal, False) | np.append(False, equal)]
        text, place = text[repeated], place[repeated]
    return pack(group_of(text, groups), text, {"place": place})


def _places(rows: list[dict]) -> pa.RecordBatch:
    """One row for each text: where its repeated suffixes begin."""
    text, place = unpack(rows, _PLACES)
    order = np.lexsort((place, text))
    order = order[runs(text[order], place[order])]
    text, place = text[order], place[order]
    starts = runs(text)
    return pa.record_batch({"__key": pa.array(text[starts]), "__places": pa.ListArray.from_arrays(
        pa.array(np.append(starts, len(text)).astype(np.int32)), pa.array(place))})


def _gone(size: int, places: list[int] | None, width: int) -> np.ndarray:
    """Which of a text's ``size`` words lie in a repeat, given the sorted places where repeats begin."""
    if not places or size < width:
        return np.zeros(size, bool)
    starts = np.array(places)
    return np.ones(size, bool) if starts[0] == _WHOLE else covered(size, starts, width)


def with_repeats(docs: DataFrame, width: int = 35, text: str = "text", into: str = "repeats",
                 group_chars: int = GROUP_CHARS) -> DataFrame:
    """Add a column ``into`` with what is left of each text when repeated passages are taken out.

    A word is taken out if it lies in ``width`` consecutive words of the text that also start anywhere else, in the same
    text or another; every occurrence goes, the first one included.  ``into`` holds ``n_words``, ``n_removed`` and
    ``kept``, the other words joined by single spaces.  A null or empty text has no words.  Equal texts, of whatever
    rows, get equal results.  Other columns stay as they are; one named ``into`` is replaced.
    """
    keyed = docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    chars = keyed.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = 1 + chars // group_chars
    sent = keyed.where("text is not null").mapInArrow(lambda batches: _deal(batches, width, groups), schema(_SENT))
    found = for_each_group(sent, lambda rows: _repeats(rows, groups), schema(_PLACES))
    with releasing_shuffles(docs.sparkSession):  # the suffixes take more room than the texts
        places = scratch_table(for_each_group(found, _places, "__key bigint, __places array<int>"))

    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in columns:
            rows = []
            for one, starts in zip(as_bytes(texts), lists.to_pylist()):
                words = tokens(one)
                gone = _gone(len(words), starts, width)
                kept = b" ".join(word for word, out in zip(words, gone.tolist()) if not out)
                rows.append({"n_words": len(words), "n_removed": int(gone.sum()), "kept": kept.decode()})
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    left: Column = F.arrow_udf(cut, "n_words bigint, n_removed bigint, kept string")(text, "__places")
    return (docs.withColumn("__key", F.xxhash64(text)).join(places, "__key", "left")
            .withColumn(into, left).drop("__key", "__places"))
