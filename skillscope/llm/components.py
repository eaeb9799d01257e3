"""Connected components of a graph given as edges, by alternating star steps."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.llm.storage import stored


EDGES_PER_TASK = 500_000


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id on an edge (a, b).

    A large-star step hangs each node's larger neighbours under its smallest
    neighbour, a small-star step does so with the smaller ones; the edges stay as
    many and end as stars around the components' smallest ids. Each round's edges
    are written to the shared folder, so lineage stays short, and read back in as
    many parts as their number asks for: a graph that fits one part needs no shuffle.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = stored(pairs.distinct(), "edges")
    state = _state(now)
    while True:
        now = now.coalesce(max(1, ceil(state[0] / EDGES_PER_TASK)))
        ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        both = now.select(F.inline(ways))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("n"), F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("n"), "low")
        small = large.join(least, F.col("a") == F.col("n")).select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))).alias("e")
        )
        now = stored(small.select("e.*").where("a <> b").distinct(), "edges")
        before, state = state, _state(now)
        if state == before:
            break
    members = now.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("id"), "component")
    return members.union(now.select("b", "b").distinct())
