"""Cluster vectors around centroids, with a vantage-point tree over the centroids.

Vectors are kept as integers, so distances, ties and means are exact and do not
depend on how rows are dealt to tasks.  In each round a tree over the centroids
is built and sent to every task, where each vector searches it best first: it
goes on with the node that may hold the nearest centroid yet, and passes over
those that hold none as near as the one it has.  Tasks return only sums for each
cluster, so a cluster that holds most vectors costs no more than others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import scratch_table

#: Centroids in a leaf of the tree.
LEAF = 4
#: Vectors that search the tree together.
_TOGETHER = 8192


def largest_component(dimensions: int) -> int:
    """Integer components up to this size keep every squared distance within 63 bits."""
    return math.isqrt((1 << 62) // dimensions) // 2


class VantageTree:
    """Finds the nearest of some integer vectors, and of equally near ones the first."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.int64)
        self.members: list[np.ndarray] = []
        self.children: list[list[tuple[int, float, float]]] = []
        if len(centroids):
            self._add(np.arange(len(centroids)))

    def _add(self, numbers: np.ndarray) -> int:
        """A node for some centroids: a leaf, or a vantage point with the nearer and the farther half of the others."""
        node = len(self.members)
        self.members.append(numbers if len(numbers) <= LEAF else numbers[:1])
        self.children.append([])
        if len(numbers) > LEAF:
            others = numbers[1:]
            away = np.sqrt(self._distances(self.centroids[others], numbers[0]).astype(float))
            order = np.argsort(away, kind="stable")
            for half in np.array_split(order, 2):
                self.children[node].append((self._add(others[half]), away[half].min(), away[half].max()))
        return node

    def _distances(self, vectors: np.ndarray, number: int) -> np.ndarray:
        """Exact squared distances to one centroid."""
        apart = vectors - self.centroids[number]
        return np.einsum("ij,ij->i", apart, apart)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, and its squared distance."""
        found = [self._search(vectors[at:at + _TOGETHER].astype(np.int64)) for at in range(0, len(vectors), _TOGETHER)]
        return tuple(np.concatenate([part[n] for part in found] or [np.empty(0, np.int64)]) for n in (0, 1))

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The least distance that a centroid below each node can have, for nodes that are open to a vector.
        least = np.full((len(vectors), len(self.members)), np.inf)
        least[:, 0] = 0
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.centroids))
        rows = np.arange(len(vectors))
        while True:
            node = np.argmin(least[rows], axis=1)
            bound = least[rows, node]
            open_ = bound * bound <= best[rows]  # a centroid exactly as near may still come first
            rows, node = rows[open_], node[open_]
            if not len(rows):
                return number, best
            least[rows, node] = np.inf
            order = np.argsort(node, kind="stable")
            for here in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
                self._visit(int(node[here[0]]), rows[here], vectors, least, best, number)

    def _visit(self, node: int, rows: np.ndarray, vectors: np.ndarray, least: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        those = vectors[rows]
        for member in self.members[node].tolist():
            distance = self._distances(those, member)
            nearer = (distance < best[rows]) | (distance == best[rows]) & (member < number[rows])
            best[rows[nearer]], number[rows[nearer]] = distance[nearer], member
        for child, low, high in self.children[node]:
            away = np.sqrt(distance.astype(float))  # of an inner node's only member
            slack = 1e-12 * (away + high)  # more than the roots can be off
            least[rows, child] = np.maximum(np.maximum(low - away, away - high) - slack, 0)


class Clusters(NamedTuple):
    """``vectors`` has the id, ``cluster`` and squared ``distance`` of each vector; ``centroids`` one row for each cluster:
    ``cluster``, ``centroid``, ``size`` and ``inertia``, the sum of its vectors' distances."""

    vectors: DataFrame
    centroids: DataFrame


def _as_integers(batches: Iterator[pa.RecordBatch], dimensions: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Vectors with all their components, packed as 32-bit integers; others are left out."""
    limit = min(largest_component(dimensions), (1 << 31) - 1)
    for batch in batches:
        lists = batch.column(1)
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        full = sizes == dimensions
        values = lists.flatten().cast(pa.float64()).fill_null(math.nan).to_numpy()[np.repeat(full, sizes)].reshape(-1, dimensions)
        with np.errstate(over="ignore", invalid="ignore"):
            values = np.floor(scale * values)
            fit = (np.abs(values) <= limit).all(axis=1)
        packed = values[fit].astype(np.int32)
        offsets = np.arange(len(packed) + 1, dtype=np.int32) * (4 * dimensions)
        components = pa.Array.from_buffers(pa.binary(), len(packed), [None, pa.py_buffer(offsets), pa.py_buffer(packed.tobytes())])
        yield pa.record_batch([batch.column(0).take(pa.array(np.flatnonzero(full)[fit])), components], names=["id", "components"])


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("components").to_pylist()), np.int32).reshape(-1, dimensions)


def _means(integers: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each centroid's nearest vectors, rounded down; a centroid without any stays."""
    tree = integers.sparkSession.sparkContext.broadcast(VantageTree(centroids))
    count, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, dimensions + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            vectors = _matrix(batch, dimensions)
            cluster, _ = tree.value.nearest(vectors)
            order = np.argsort(cluster, kind="stable")
            present, starts = np.unique(cluster[order], return_index=True)
            if len(present):
                sums[present, :-1] += np.add.reduceat(vectors[order].astype(np.int64), starts)
                sums[present, -1] += np.diff(np.append(starts, len(order)))
        cluster, place = np.indices(sums.shape)
        yield pa.record_batch({"cluster": pa.array(cluster.ravel()), "place": pa.array(place.ravel()), "total": pa.array(sums.ravel())})

    totals = np.zeros((count, dimensions + 1), object)
    added = integers.mapInArrow(add, "cluster bigint, place bigint, total bigint")
    for row in added.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[row.cluster, row.place] = int(row.total)
    tree.unpersist()
    return np.array([[total // row[-1] for total in row[:-1]] if row[-1] else old for row, old in zip(totals.tolist(), centroids.tolist())])


def cluster_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", dimensions: int = 64, clusters: int = 16,
                    rounds: int = 3, scale: int = 64, seed: int = 1) -> Clusters:
    """Group vectors around ``clusters`` centroids that move to their vectors' mean in each of some ``rounds``.

    A component x counts as the integer part of ``scale`` times x, rounded down.  Left out are vectors that are null, have
    another number of components than ``dimensions``, or have one that is null, not finite, or so large that squared
    distances would not fit 63 bits.  The first centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``.
    A vector belongs to the nearest centroid, of equally near ones to that of the smaller number.  Repeated rows count each.
    With fewer vectors than ``clusters`` there are as many clusters as vectors, and none without vectors.
    """
    id_type = table.schema[vec_id].dataType.simpleString()
    integers = scratch_table(table.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
                             .mapInArrow(lambda batches: _as_integers(batches, dimensions, scale), f"id {id_type}, components binary"))
    order: Column = F.sha2(F.concat_ws(":", F.lit(seed), F.col("id")), 256)
    first = integers.orderBy(order, "components").limit(clusters).collect()
    centroids = np.array([np.frombuffer(row.components, np.int32) for row in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(first) else 0):
        centroids = _means(integers, centroids)
    tree = table.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster, distance = tree.value.nearest(_matrix(batch, dimensions))
                yield pa.record_batch({"id": batch.column("id"), "cluster": pa.array(cluster.astype(np.int32)), "distance": pa.array(distance)})

    found = scratch_table(integers.mapInArrow(assign, f"id {id_type}, cluster int, distance bigint"))
    sums = {row.cluster: row for row in found.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia")).collect()}
    rows = [(n, [*map(int, centroid)], sums[n].size if n in sums else 0, sums[n].inertia if n in sums else 0)
            for n, centroid in enumerate(centroids)]
    described = table.sparkSession.createDataFrame(rows, "cluster int, centroid array<bigint>, size bigint, inertia bigint")
    return Clusters(found.withColumnRenamed("id", vec_id), described)
