"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are grouped into lists around centroids. A query visits the lists whose
centroids are nearest. Within a list the rotated vectors are read in blocks of
columns: the distance over the columns read so far estimates the whole distance,
and a candidate is given up as soon as a test says that it is farther than the
nearest ones already known. Survivors are scored exactly on the original vectors.

Centroids, and the number of lists that a query must visit for the wanted recall,
come from a bounded sample; every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillscope.llm.storage import stored
from skillscope.llm.vectors import matrix, plain_rows, unit, usable


@dataclass(frozen=True)
class Index:
    """Centroids, lists to visit per query, and the rotation of the scan."""

    centroids: np.ndarray
    visits: int
    rotation: np.ndarray


def _nearest(rows: np.ndarray, centroids: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest centroids of each row, nearest first."""
    far = -(rows @ centroids.T) + (centroids * centroids).sum(axis=1) / 2
    return np.argsort(far, axis=1, kind="stable")[:, :count]


def fit_index(sample: np.ndarray, lists: int, neighbours: int, recall: float, seed: int) -> Index:
    """K-means on unit vectors; visits are as many as bring ``recall`` of the sample's own neighbours."""
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))
    centroids = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(12):
        home = _nearest(sample, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, sample)
        filled = np.bincount(home, minlength=lists)
        centroids = np.where(filled[:, None] > 0, sums / np.maximum(filled, 1)[:, None], centroids)
    home = _nearest(sample, centroids, 1)[:, 0]
    asked = rng.choice(len(sample), min(len(sample), 300), replace=False)
    likeness = sample[asked] @ sample.T
    likeness[np.arange(len(asked)), asked] = -2
    best = np.argsort(-likeness, axis=1)[:, :neighbours]
    order = np.argsort(_nearest(sample[asked], centroids, lists), axis=1)
    depth = np.sort(np.take_along_axis(order, home[best], axis=1).ravel())
    visits = int(depth[min(len(depth) - 1, int(recall * len(depth)))]) + 1
    return Index(centroids, visits, rotation)


def _exact(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    norms = np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(axis=1) / norms


def scan(
    ids: np.ndarray, vectors: np.ndarray, turned: np.ndarray, query_id: int, query: np.ndarray, turned_query: np.ndarray,
    count: int, columns: int, slack: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cosines of the nearest candidates of one list; ``slack`` sets how sure a test must be."""
    size = turned.shape[1]
    alive = np.flatnonzero(ids != query_id)
    # The first candidates are measured in full; their distances are what the others must beat.
    head = alive[: 8 * count]
    distances = ((turned[head] - turned_query) ** 2).sum(axis=1)
    limit = np.partition(distances, count - 1)[count - 1] if len(head) > count else np.inf
    partial = np.zeros(len(alive))
    for start in range(0, size, columns):
        part = turned[alive, start : start + columns] - turned_query[start : start + columns]
        partial += (part * part).sum(axis=1)
        seen = min(start + columns, size)
        sure = (1 + slack / sqrt(seen)) ** 2 if seen < size else 1 + 1e-9
        stay = partial <= limit * sure * seen / size + 1e-12
        alive, partial = alive[stay], partial[stay]
        if not len(alive):
            break
    scores = _exact(vectors[alive], query)
    best = np.lexsort((ids[alive], -scores))[:count]
    return ids[alive][best], scores[best]


def search(
    df: DataFrame,
    is_query: Column,
    neighbours: int = 5,
    recall: float = 0.98,
    list_rows: int = 1000,
    sample_rows: int = 20_000,
    chunk_rows: int = 8192,
    columns: int = 16,
    slack: float = 2.1,
    seed: int = 13,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``key`` and ``score`` (cosine) of each query's nearest vectors.

    ``is_query`` is a condition on ``key``; all rows but the query's own are
    candidates. Ties go to the smaller key. Null and zero vectors, those with null
    or non-finite components and those without a key take no part. Vectors of one
    length are searched among themselves. Repeated rows count once; of several vectors under one
    key the first in order counts. A table of few rows is searched in full.
    """
    rows = plain_rows(df, key, vector).where(F.col("id").isNotNull() & usable(F.col("vector")))
    rows = stored(rows.groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy("width").collect()
    found = df.sparkSession.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    for width, total in widths:
        alike = rows.where(F.size("vector") == width)
        found = found.union(_search_alike(alike, width, total, is_query, neighbours, recall, list_rows, sample_rows, chunk_rows, columns, slack, seed, key))
    return found


def _search_alike(
    rows: DataFrame, width: int, total: int, is_query: Column, neighbours: int, recall: float, list_rows: int,
    sample_rows: int, chunk_rows: int, columns: int, slack: float, seed: int, key: str,
) -> DataFrame:
    """The search among vectors of one length."""
    share = min(1.0, sample_rows / total)
    sample = rows.where(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1_000_000)) < int(share * 1_000_000)).orderBy("id").toPandas()
    lists = max(1, min(len(sample) // 20, total // list_rows, 4096))
    index = fit_index(unit(matrix(sample["vector"])), lists, neighbours, recall, seed) if len(sample) else None
    if index is None:
        index = Index(np.zeros((1, width)), 1, np.eye(width))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = _nearest(unit(matrix(batch["vector"])), index.centroids, index.visits)
                yield batch.assign(lists=list(near.astype("int64")))

    placed = stored(
        rows.withColumnRenamed("id", key).withColumn("asks", is_query).withColumnRenamed(key, "id")
        .mapInPandas(place, "id long, vector array<double>, asks boolean, lists array<long>"),
        "indexed",
    )
    homes = placed.withColumn("list", F.element_at("lists", 1))
    chunks = homes.groupBy("list").agg(F.ceil(F.count("*") / chunk_rows).alias("chunks"))
    items = homes.join(F.broadcast(chunks), "list").select(
        "list", F.pmod(F.xxhash64("id"), F.col("chunks")).alias("chunk"), "id", "vector"
    )
    asked = placed.where("asks").withColumn("list", F.explode("lists")).join(F.broadcast(chunks), "list").select(
        F.col("list").alias("asked_list"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("asked_chunk"),
        F.col("id").alias("query_id"), F.col("vector").alias("query_vector"),
    )

    def visit(items: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if len(items) and len(queries):
            ids, vectors, asking = items["id"].to_numpy(), matrix(items["vector"]), matrix(queries["query_vector"])
            turned, turned_queries = unit(vectors) @ index.rotation, unit(asking) @ index.rotation
            for query_id, query, turned_query in zip(queries["query_id"], asking, turned_queries):
                near, scores = scan(ids, vectors, turned, query_id, query, turned_query, neighbours, columns, slack)
                found["query_id"] += [query_id] * len(near)
                found["id"] += near.tolist()
                found["score"] += scores.tolist()
        return pd.DataFrame(found)

    pairs = items.groupBy("list", "chunk").cogroup(asked.groupBy("asked_list", "asked_chunk"))
    found = pairs.applyInPandas(visit, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", F.col("id").alias(key), "score")
