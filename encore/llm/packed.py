"""Send very many small facts about texts to groups, packed in arrays.

Word-level work on a whole corpus makes more rows than documents have bytes, if
each fact is a row.  Here a task packs the facts that it has for a group into
one row of arrays, so they shuffle at the size of their content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new run of equal values begins in columns of the same length."""
    if not len(columns[0]):
        return np.empty(0, np.int64)
    return np.concatenate(([0], 1 + np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns]))))


def group_of(hashes: np.ndarray, groups: int) -> np.ndarray:
    """Deal evenly spread 64-bit hashes into groups of neighbouring values."""
    return (hashes.view(np.uint64) >> np.uint64(33)).astype(np.int64) * groups >> 31


def schema(names: Mapping[str, type]) -> str:
    """Spark schema of packed rows whose facts have the columns ``names``."""
    return ", ".join(["group int", "texts binary", "counts binary", *(f"{name} binary" for name in names)])


def pack(group: np.ndarray, text: np.ndarray, facts: Mapping[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each group: the keys of its texts, how many facts each has, and the facts' columns."""
    order = np.lexsort((text, group))
    group, text = group[order], text[order]
    texts, groups = runs(group, text), runs(group)
    counts = np.diff(np.append(texts, len(group))).astype(np.uint32)

    def parts(values: np.ndarray, starts: np.ndarray) -> pa.Array:
        edges = [*starts.tolist(), len(values)]
        return pa.array([values[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())

    first = np.searchsorted(texts, groups)
    return pa.record_batch({"group": pa.array(group[groups].astype(np.int32)), "texts": parts(text[texts], first),
                            "counts": parts(counts, first),
                            **{name: parts(values[order], groups) for name, values in facts.items()}})


def unpack(rows: list[dict], names: Mapping[str, type]) -> tuple[np.ndarray, ...]:
    """The text key of every fact in the rows, and the facts' columns."""
    column = lambda name, kind: np.concatenate([np.frombuffer(row[name], kind) for row in rows])
    return (np.repeat(column("texts", np.int64), column("counts", np.uint32)),
            *(column(name, kind) for name, kind in names.items()))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each group, from batches in which they come together but may be cut anywhere."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and row["group"] != rows[0]["group"]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def for_each_group(packed: DataFrame, work: Callable[[list[dict]], pa.RecordBatch], result: str) -> DataFrame:
    """Bring the packed rows of each group together and do ``work`` on them; ``result`` is its schema."""
    return (packed.repartition("group").sortWithinPartitions("group")
            .mapInArrow(lambda batches: map(work, _whole_groups(batches)), result))
