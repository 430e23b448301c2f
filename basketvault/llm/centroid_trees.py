"""K-means on whole numbers, each vector finding its centroid through a vantage-point tree.

The tree is built over the centroids on the driver, broadcast, and rebuilt in every round: it holds k
vectors, however many are clustered. A vector visits the tree's nodes best first, by the least distance that
the triangle inequality allows, until no node can hold a nearer centroid or an equally near one of smaller
number. Tasks send the sums of their vectors by centroid, never the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Greatest absolute component: squared distances of vectors with up to 1,024 of them fit a long.
MOST = 2**25
#: Centroids that a leaf of the tree holds at most.
LEAF = 4


@dataclass(frozen=True)
class Node:
    """A leaf with its centroids' numbers, or a vantage centroid with two children and the least and
    greatest distance from it to the centroids of each."""

    centroids: np.ndarray
    children: tuple[int, ...] = ()
    nearest: tuple[float, ...] = ()
    farthest: tuple[float, ...] = ()


class VantageTree:
    """The nearest of a few centroids, by exact squared distance; of equally near ones, the first."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = np.asarray(centroids, np.int64)
        self.nodes: list[Node] = []
        self._build(np.arange(len(self.centroids)))

    def _build(self, numbers: np.ndarray) -> int:
        at = len(self.nodes)
        self.nodes.append(Node(numbers))
        if len(numbers) > LEAF:
            vantage, others = numbers[:1], numbers[1:]
            away = np.sqrt(self._squared(self.centroids[vantage], others)[0].astype(float))
            order = np.argsort(away, kind="stable")
            halves = np.array_split(order, 2)
            children = tuple(self._build(np.sort(others[half])) for half in halves)
            self.nodes[at] = Node(vantage, children, tuple(away[h].min() for h in halves), tuple(away[h].max() for h in halves))
        return at

    def _squared(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return ((vectors[:, None, :] - self.centroids[numbers][None, :, :]) ** 2).sum(axis=2)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid and their squared distance.

        All vectors search at once, each with a queue of its own: ``bounds`` holds how near the centroids
        below a node can be, or infinity once it is visited or before its parent is.
        """
        n = len(vectors)
        best, number = np.full(n, np.iinfo(np.int64).max), np.zeros(n, np.int64)
        bounds = np.full((n, len(self.nodes)), np.inf)
        bounds[:, 0] = 0
        active = np.arange(n)
        while len(active):
            following = bounds[active].argmin(axis=1)
            for at in np.unique(following):
                node, rows = self.nodes[at], active[following == at]
                squared = self._squared(vectors[rows], node.centroids)
                first = squared.argmin(axis=1)  # numbers ascend, so the first of equals is the smallest
                least = squared[np.arange(len(rows)), first]
                better = (least < best[rows]) | ((least == best[rows]) & (node.centroids[first] < number[rows]))
                best[rows[better]], number[rows[better]] = least[better], node.centroids[first[better]]
                away, above = np.sqrt(squared[:, 0].astype(float)), bounds[rows, at]
                bounds[rows, at] = np.inf
                for child, low, high in zip(node.children, node.nearest, node.farthest, strict=True):
                    # A little less than the exact bound, so that rounding never hides an equally near centroid.
                    bounds[rows, child] = np.maximum(above, np.maximum(low - away, away - high) - 1e-9 * (away + high))
            active = active[bounds[active].min(axis=1) <= np.sqrt(best[active].astype(float)) * (1 + 1e-9)]
        return number, best


def whole(vector: Column, scale: float) -> Column:
    """Each component times ``scale``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column, dimensions: int, scale: float) -> Column:
    """Whether the vector has exactly ``dimensions`` components, each a number that ``whole`` can hold.
    Null components, NaN and infinities fail, and so does what lies beyond ``MOST`` after scaling."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < MOST, F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & fits, F.lit(False))


def cluster(vectors: DataFrame, k: int, rounds: int, seed: int = 1, dimensions: int = 64, scale: float = 64.0) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` (vec_id, embedding) with the ``cluster`` and squared ``distance`` of each, and the centroids.

    Components count as whole numbers, ``scale`` to one. The centroids start as the k vectors whose
    ``seed:vec_id`` has the smallest SHA-256; after each of ``rounds`` assignments they move to the mean of their vectors,
    rounded down, and stay where they are without any. Vectors that aren't ``usable`` are left out. Repeated rows
    count each time, a null id like an empty one; fewer than k vectors give fewer centroids, none
    an empty result. Other columns are ignored.
    """
    kept = vectors.where(usable(F.col("embedding"), dimensions, scale)).select("vec_id", whole(F.col("embedding"), scale).alias("units"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = kept.orderBy(drawn, "vec_id", "units").limit(k).select("units").collect()
    centroids = np.array([row["units"] for row in first], np.int64).reshape(len(first), dimensions)
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(kept, centroids)
    return _assigned(kept, centroids), centroids


def _units(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _moved(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the means of the vectors that are nearest to each."""
    tree = kept.sparkSession.sparkContext.broadcast(VantageTree(centroids))
    dimensions = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            units = _units(batch.column(0), dimensions)
            numbers, _ = tree.value.nearest(units)
            np.add.at(totals, numbers, units)
            counts += np.bincount(numbers, minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(held, dimensions), "place": np.tile(np.arange(dimensions), len(held)),
            "n": np.repeat(counts[held], dimensions), "total": totals[held].ravel(),
        })

    parts = kept.select("units").mapInArrow(sums, "cluster long, place long, n long, total long")
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        moved[row["cluster"], row["place"]] = row["total"] // row["n"]
    tree.destroy()
    return moved


def _assigned(kept: DataFrame, centroids: np.ndarray) -> DataFrame:
    tree = kept.sparkSession.sparkContext.broadcast(VantageTree(centroids))
    dimensions = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, squared = tree.value.nearest(_units(batch.column(1), dimensions))
            columns = [batch.column(0), pa.array(numbers, pa.int32()), pa.array(squared, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return kept.mapInArrow(assign, f"vec_id {kept.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")
