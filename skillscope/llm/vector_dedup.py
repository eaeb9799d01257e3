"""Embedding near-duplicates by counting collisions on one-dimensional projections.

Vectors of one label are compared with each other. Near vectors have near values
on any line they are projected to, so their values collide (lie within a window
centred on the query's value) on almost every line, others on some. Pairs with
enough collisions are verified by their cosine. The needed count follows from the
wanted recall: a pair exactly at the threshold passes with that probability.

Equal vectors are handled once, as a class with its number of members. A label's
classes are sorted into slabs along the first line; the distance of a linked pair
bounds how far apart its values can be, so only a slab and the next one meet.
Slabs are cut into chunks of bounded size, and each task compares two chunks.
"""

from __future__ import annotations

from collections.abc import Callable
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.llm.components import connected_components
from skillscope.llm.storage import stored
from skillscope.llm.vectors import matrix, plain_rows, unit, usable


def needed_collisions(lines: int, window: float, missed: float) -> int:
    """The largest count that a pair at the threshold reaches but for a share ``missed``.

    ``window`` is in standard deviations of the difference of such a pair's values.
    """
    hit = erf(window / sqrt(2))
    below = 0.0
    for count in range(lines + 1):
        below += comb(lines, count) * hit**count * (1 - hit) ** (lines - count)
        if below > missed:
            return count
    return lines


def _roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches over the links of a block."""
    left, right = left.copy(), right.copy()
    far = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(linked, left[:, None], far).min(axis=0))
        new_left = np.minimum(left, np.where(linked, new_right[None, :], far).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _compare(threshold: float, lines: int, window: float, missed: float, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    needed = needed_collisions(lines, window, missed)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links between two chunks: per class its number of links and the root it reaches."""
        same = bool(group["same"].iloc[0])
        first, second = group[group["side"] == 0], group[group["side"] == (0 if same else 1)]
        empty = pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
        if not len(first) or not len(second):
            return empty
        a, b = unit(matrix(first["vector"])), unit(matrix(second["vector"]))
        size = a.shape[1]
        axes = np.random.default_rng(seed).standard_normal((size, lines))
        axes /= np.sqrt((axes * axes).sum(axis=0))
        reach = window * sqrt((2 - 2 * threshold) / size) + 1e-6
        on_a, on_b = (a @ axes).astype(np.float32), (b @ axes).astype(np.float32)
        order = np.argsort(on_b, axis=0, kind="stable")
        collisions = np.zeros((len(a), len(b)), dtype=np.uint8)
        for line in range(lines):
            ranked = on_b[order[:, line], line]
            start = np.searchsorted(ranked, on_a[:, line] - reach, "left")
            end = np.searchsorted(ranked, on_a[:, line] + reach, "right")
            rank = np.empty(len(b), dtype=np.int64)
            rank[order[:, line]] = np.arange(len(b))
            collisions += (rank >= start[:, None]) & (rank < end[:, None])
        rows, columns = np.nonzero(collisions >= needed)
        near = np.zeros(len(rows), dtype=bool)
        for at in range(0, len(rows), 100_000):
            part = slice(at, at + 100_000)
            near[part] = (a[rows[part]] * b[columns[part]]).sum(axis=1) >= threshold
        linked = np.zeros(collisions.shape, dtype=bool)
        linked[rows[near], columns[near]] = True
        left, right = first["id"].to_numpy(np.int64), second["id"].to_numpy(np.int64)
        if same:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return empty
        root_left, root_right = _roots(linked, left, right)
        found = [pd.DataFrame({"id": left, "links": linked @ second["members"].to_numpy(np.int64), "root": root_left})]
        if not same:
            found.append(pd.DataFrame({"id": right, "links": linked.T @ first["members"].to_numpy(np.int64), "root": root_right}))
        out = pd.concat(found)
        return out[out["links"] > 0]

    return compare


def near_duplicates(
    df: DataFrame,
    threshold: float = 0.93,
    lines: int = 24,
    window: float = 2.5,
    missed: float = 1e-7,
    chunk_rows: int = 1024,
    seed: int = 11,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept``, one row per distinct input row.

    Vectors link when their labels are equal and not null, their lengths agree,
    and their cosine is at least ``threshold``. Null and zero vectors, and those with a
    null or non-finite component, link with nothing. Repeated rows count once.
    ``component_id`` is the smallest key reachable by links, ``kept`` marks it.
    """
    rows = stored(plain_rows(df, key, vector, F.col(label).alias("label")), "vectors")
    able = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    classes = able.groupBy("label", "vector").agg(F.min("id").alias("class"), F.count("*").alias("members"))

    reach = sqrt(2 - 2 * threshold)
    # The first line is the vector's first coordinate: cheap, and its values lie within [-1, 1].
    top = F.array_max(F.transform("vector", F.abs))
    scaled = F.transform("vector", lambda x: x / F.col("top"))
    norm = F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda s, x: s + x * x))
    value = F.element_at("vector", 1) / F.col("top") / norm
    placed = classes.withColumn("top", top).withColumn("slab", F.floor(value / (reach + 1e-6)))
    placed = stored(placed.select("label", "class", "members", "vector", "slab", F.size("vector").alias("width")), "classes")
    counts = placed.groupBy("label", "width", "slab").agg(F.ceil(F.count("*") / chunk_rows).alias("chunks"))
    nexts = counts.select("label", "width", (F.col("slab") - 1).alias("slab"), F.col("chunks").alias("next"))
    befores = counts.select("label", "width", (F.col("slab") + 1).alias("slab"), F.col("chunks").alias("before"))
    place = ["label", "width", "slab"]
    plan = counts.join(nexts, place, "left").join(befores, place, "left").na.fill(0, ["next", "before"])

    chunk = F.pmod(F.xxhash64("class"), F.col("chunks"))
    spread = placed.join(plan, place).withColumn("chunk", chunk)
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(F.array().cast("array<bigint>"))
    meeting = lambda slab, a, other, b, side: F.struct(
        slab.alias("slab_a"), a.alias("a"), other.alias("slab_b"), b.alias("b"), F.lit(side).alias("side")
    )
    slab, mine = F.col("slab"), F.col("chunk")
    within = F.transform(upto(F.col("chunks")), lambda c: F.when(c >= mine, meeting(slab, mine, slab, c, 0)).otherwise(meeting(slab, c, slab, mine, 1)))
    after = F.transform(upto(F.col("next")), lambda c: meeting(slab, mine, slab + 1, c, 0))
    earlier = F.transform(upto(F.col("before")), lambda c: meeting(slab - 1, c, slab, mine, 1))
    met = spread.withColumn("m", F.explode(F.concat(within, after, earlier))).select(
        "label", "width", "m.*", F.col("class").alias("id"), "members", "vector",
        ((F.col("m.slab_a") == F.col("m.slab_b")) & (F.col("m.a") == F.col("m.b"))).alias("same"),
    )
    compare = _compare(threshold, lines, window, missed, seed)
    found = met.groupBy("label", "width", "slab_a", "a", "slab_b", "b").applyInPandas(compare, "id long, links long, root long")
    found = stored(found, "links")

    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "linked")
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = placed.select("label", "vector", "class", "members").join(links, F.col("class") == F.col("linked"), "left")
    named = named.join(parts, F.col("class") == F.col("id"), "left").select(
        "label", "vector",
        (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links"),
        F.coalesce("component", "class").alias("component_id"),
    )
    whole = rows.join(named, ["label", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return whole.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"),
    )
