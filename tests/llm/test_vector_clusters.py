"""Clusters against plain integer k-means."""

import hashlib
import math
import random

from pyspark.sql import functions as F

from skillscope.llm.vector_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, vec_rank int, cluster string"


def plain(rows, clusters, rounds, width):
    kept = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector, *_ in rows
        if vector is not None and len(vector) == width and all(x is not None and math.isfinite(x) for x in vector)
    ]
    seeds = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)[:clusters]
    centroids = [v for _, v in seeds]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        homes = [nearest(v)[1] for _, v in kept]
        for n in range(len(centroids)):
            own = [v for (_, v), home in zip(kept, homes) if home == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    sums = {n: sum(d for _, home, d in found if home == n) for n in range(clusters)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i if i is not None else -1, n, d, sums[n], sum(sums.values()), digest[n]) for i, n, d in found)


def collected(df):
    return sorted((-1 if row[0] is None else row[0], *row[1:]) for row in df.collect())


def test_equals_plain_clusters(spark):
    rng = random.Random(5)
    centres = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [round(x + rng.gauss(0, 0.3), 2) for x in rng.choice(centres)], i, "x") for i in range(400)]
    rows += rows[:7]
    rows += [(900, None, 0, "x"), (901, [0.5] * 5, 0, "x"), (902, [None] + [0.5] * 5, 0, None), (903, [math.nan] * 6, 0, "x"),
             (904, [math.inf] * 6, 0, "x"), (None, [0.1] * 6, 0, "x"), (905, [0.0] * 6, 0, "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    exact = [(r.vec_id, r.embedding) for r in df.collect()]
    for clusters, rounds in ((8, 10), (3, 2), (1, 1)):
        assert collected(cluster_vectors(df, clusters, rounds, width=6)) == plain(exact, clusters, rounds, 6)


def test_ties_and_few_vectors(spark):
    same = spark.createDataFrame([(i, [0.25, 0.5], 0, "x") for i in range(20)], SCHEMA)
    rows = cluster_vectors(same, width=2).collect()
    assert len(rows) == 20 and {(r.cluster, r.distance, r.inertia) for r in rows} == {(0, 0, 0)}
    two = spark.createDataFrame([(1, [0.0, 0.0], 0, "x"), (2, [9.0, 0.0], 0, "x")], SCHEMA)
    assert {r.distance for r in cluster_vectors(two, width=2).collect()} == {0}


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 0, "x")], SCHEMA)
    assert cluster_vectors(none).where(F.lit(True)).collect() == []
    assert cluster_vectors(none.limit(0)).columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
