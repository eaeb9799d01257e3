"""Exact k-means on integer vectors, with centroids filtered by their distance bounds.

The first centroids also serve as pivots. A vector's distances to the pivots, which
never change, place it as the apex over a simplex of the pivots: coordinates in the
pivots' space and a height above it. Between two apexes the Euclidean distance is at
least what their coordinates and the difference of their heights give, and at most
what the sum of their heights gives. Each round compares apexes of a few numbers and
computes whole integer distances only to centroids that these bounds leave open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.llm.storage import stored

# Components up to this size keep squared distances of 64 components within 64 bits.
LARGEST = 2.0**17
FAR = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Simplex:
    """Pivots and their own coordinates, one new dimension for each pivot after the first."""

    pivots: np.ndarray
    base: np.ndarray

    @staticmethod
    def over(points: np.ndarray) -> Simplex:
        """A simplex of the points; one that lies close to the space of those before it is left out."""
        pivots, base = points[:1].astype(float), np.zeros((0, 0))
        for point in points[1:].astype(float):
            place = Simplex(pivots, base).apexes(point[None])[0]
            if place[-1] > 0.05 * np.sqrt((place * place).sum()):
                base = np.vstack([np.pad(base, ((0, 0), (0, 1))), place])
                pivots = np.vstack([pivots, point])
        return Simplex(pivots, base)

    def apexes(self, rows: np.ndarray) -> np.ndarray:
        """Coordinates of each row from its distances to the pivots, its height last."""
        squares = np.stack([((rows - pivot) ** 2).sum(axis=1) for pivot in self.pivots], axis=1)
        sides = (self.base * self.base).sum(axis=1)
        inner = np.linalg.solve(self.base, ((squares[:, :1] + sides - squares[:, 1:]) / 2).T).T
        height = np.sqrt(np.maximum(squares[:, 0] - (inner * inner).sum(axis=1), 0))
        return np.column_stack([inner, height])


def open_centroids(apexes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Whether each centroid (column) may be the nearest one of each row, judged by apexes alone."""
    inner = ((apexes[:, None, :-1] - centroids[None, :, :-1]) ** 2).sum(axis=2)
    one, other = apexes[:, -1:], centroids[None, :, -1]
    # Rounding must not close the nearest centroid.
    slack = 1 + 1e-9 * ((apexes * apexes).sum(axis=1, keepdims=True) + (centroids * centroids).sum(axis=1))
    lower, upper = inner + (one - other) ** 2 - slack, inner + (one + other) ** 2 + slack
    return lower <= upper.min(axis=1, keepdims=True)


def assign(cells: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex, measure: bool) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, ties to the smaller number, and its squared distance.

    Unless distances are to be measured, a row with one open centroid needs none.
    """
    maybe = open_centroids(apexes, simplex.apexes(centroids))
    asked = np.ones(len(cells), bool) if measure else maybe.sum(axis=1) > 1
    distances = np.where(maybe & ~asked[:, None], 0, FAR)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(maybe[:, number] & asked)
        distances[rows, number] = ((cells[rows] - centroid) ** 2).sum(axis=1)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(cells)), nearest]


def _numbers(column: pa.Array, kind: type, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, -1)


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _placed(simplex: Simplex, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            columns = [batch.column(0), _packed(cells.astype(np.int32)), _packed(simplex.apexes(cells))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "cells", "apex"])

    return place


def _moved(vectors: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """Each centroid's exact mean, rounded down; a centroid without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                cells = _numbers(batch.column(0), np.int32, batch.num_rows).astype(np.int64)
                nearest, _ = assign(cells, _numbers(batch.column(1), np.float64, batch.num_rows), centroids, simplex, False)
                for number in np.unique(nearest):
                    sums[number] += cells[nearest == number].sum(axis=0)
                counts += np.bincount(nearest, minlength=len(centroids))
        used = np.flatnonzero(counts)
        columns = [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "members", "sums"])

    parts = vectors.select("cells", "apex").mapInArrow(add, "cluster int, members long, sums array<long>")
    cells = parts.select("cluster", "members", F.posexplode("sums").alias("at", "part"))
    means = cells.groupBy("cluster", "at").agg(F.sum("members").alias("members"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    moved = centroids.copy()
    for cluster, at, members, total in means.collect():
        moved[cluster, at] = int(total) // members
    return moved


def cluster_vectors(
    df: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3,
    key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """``key``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Each component x counts as the integer floor(scale * x). Rows whose vector is null,
    has another length than ``width``, or holds null, non-finite or very large
    components (2^27 / ``scale`` or more) are left out; repeated rows all count. The
    first centroids are the vectors whose ids have the smallest sha256 under the seed;
    ids that are null come last. With fewer vectors than clusters each starts one.
    """
    exact = F.col(vector).cast("array<double>")
    fits = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST * 1024 / scale))
    kept = df.where(F.coalesce((F.size(vector) == width) & fits, F.lit(False)))
    rows = kept.select(F.col(key).alias("key"), F.transform(exact, lambda x: F.floor(x * scale)).alias("cells"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "cells").limit(clusters).collect()
    kind = rows.schema["key"].dataType.simpleString()
    result = f"{key} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return df.sparkSession.createDataFrame([], result)
    centroids = np.array([row.cells for row in first], np.int64)
    simplex = Simplex.over(centroids)
    vectors = stored(rows.mapInArrow(_placed(simplex, width), f"key {kind}, cells binary, apex binary"), "apexes")
    for _ in range(rounds):
        moved = _moved(vectors, centroids, simplex)
        if (moved == centroids).all():
            break
        centroids = moved

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = _numbers(batch.column(1), np.int32, batch.num_rows).astype(np.int64)
                nearest, distances = assign(cells, _numbers(batch.column(2), np.float64, batch.num_rows), centroids, simplex, True)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest, pa.int32()), pa.array(distances)], ["key", "cluster", "distance"])

    found = stored(vectors.mapInArrow(measure, f"key {kind}, cluster int, distance long"), "clusters")
    sums = {row.cluster: int(row.total) for row in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    facts = [(number, total, sum(sums.values()), digests[number]) for number, total in sums.items()]
    table = df.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    joined = found.join(F.broadcast(table), "cluster")
    return joined.select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
