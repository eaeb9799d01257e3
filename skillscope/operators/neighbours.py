"""The market offers nearest to each profile, found without pairing every profile with every offer.

Features are skills held or not and the level, each scaled to deviation 1. So the
squared distance is the weight of every skill that only one side holds, plus the
weighted square of the levels' difference. Offers lie in groups of equal level, equal
two heaviest (rarest) skills and similar weight. What a profile lacks of those two, and
how much the weight of the remaining skills differs, bounds its distance to a whole
group from below. Each profile first meets the groups of lowest bound that hold enough
offers, then every other group whose bound does not exceed what it found there. The
offers of a group are compared at once with the profiles that visit it.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillscope.operators.forest import encoded
from skillscope.operators.recommend import string_array

# Tasks get this module by value, so workers need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances that are equal but summed in another order must tie.
DIGITS = 9
PROFILES_AT_ONCE = 64
OFFERS_IN_GROUP = 2_000
MOST_PARTS = 1_000_000  # of offers that share level and heaviest skills
# Groups, and profiles that may visit them, in one piece of work.
GROUPS_AT_ONCE, VISITORS_AT_ONCE = 100, 50_000


@dataclass(frozen=True)
class Scale:
    """Squared weight of each skill, heaviest first, and of one level."""

    skills: tuple[str, ...]
    weights: tuple[float, ...]
    level: float

    def held(self, skills: str) -> Column:
        """The known skills of an array, heaviest first."""
        return F.array_intersect(string_array(self.skills), F.col(skills))

    def mass(self, held: str) -> Column:
        """The summed weight of known skills."""
        if not self.skills:
            return F.lit(0.0)
        weights = F.map_from_arrays(string_array(self.skills), F.array(*map(F.lit, self.weights)))
        return F.aggregate(held, F.lit(0.0), lambda total, skill: total + F.element_at(weights, skill))


def standard_scale(offers: DataFrame, vocabulary: Sequence[str]) -> Scale:
    """Weights that scale each feature to deviation 1 over the offers; constant features weigh nothing."""
    total, spread = offers.agg(F.count("*"), F.var_pop("seniority")).first()
    counts = offers.select(F.explode("features").alias("skill")).groupBy("skill").count()
    used = {row["skill"]: row["count"] for row in counts.where(F.col("skill").isin(list(vocabulary))).collect()}
    weights = {skill: total * total / (n * (total - n)) if n < total else 0.0 for skill, n in used.items()}
    # A skill that no offer asks for is constant too.
    weights |= {skill: 0.0 for skill in vocabulary if skill not in weights}
    ranked = sorted(weights, key=lambda skill: (-weights[skill], skill))
    return Scale(tuple(ranked), tuple(weights[skill] for skill in ranked), 1 / spread if spread else 0.0)


def grouped_offers(offers: DataFrame, scale: Scale, k: int) -> DataFrame:
    """Offers with their known skills, weight and group; of equal offers the ``k`` smallest ids suffice."""
    rows = offers.select("job_id", "salary_mean", "seniority", scale.held("features").alias("held"))
    same = Window.partitionBy("seniority", "held").orderBy("job_id")
    kept = rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k).drop("place")
    heaviest = [F.coalesce(F.array_position(string_array(scale.skills), F.get("held", at)), F.lit(0)).cast("long") for at in (0, 1)]
    size = len(scale.skills) + 1
    alike = (F.col("seniority").cast("long") * size + heaviest[0]) * size + heaviest[1]
    kept = kept.withColumns({"mass": scale.mass("held"), "alike": alike})
    place = F.row_number().over(Window.partitionBy("alike").orderBy("mass", "job_id")) - 1
    part = F.least(F.floor(place / OFFERS_IN_GROUP), F.lit(MOST_PARTS - 1))
    return kept.withColumn("group", F.col("alike") * MOST_PARTS + part).drop("alike")


class GroupBounds:
    """Least distances from profiles to groups of offers.

    There are at most as many groups as levels times pairs of known skills, and one more
    for every ``OFFERS_IN_GROUP`` offers.
    """

    def __init__(self, offers: DataFrame, scale: Scale):
        rows = offers.groupBy("group").agg(F.min("mass"), F.max("mass"), F.count("*")).orderBy("group").collect()
        self.group, low, high, self.offers = (np.array([row[at] for row in rows]) for at in range(4))
        size = len(scale.skills) + 1
        alike = self.group // MOST_PARTS
        self.level = alike // (size * size)
        # Place 0 stands for no skill and weighs nothing.
        self.heaviest = np.stack([alike // size % size, alike % size])
        self.weights = np.array([0.0, *scale.weights])
        self.place = {skill: at + 1 for at, skill in enumerate(scale.skills)}
        own = self.weights[self.heaviest].sum(axis=0)
        self.low, self.high, self.level_weight = low - own, high - own, scale.level

    def least(self, levels: np.ndarray, skills: Sequence[Sequence[str]]) -> np.ndarray:
        """The bound of each group (column) for each profile (row)."""
        holds = np.zeros((len(levels), len(self.weights)), bool)
        for row, names in enumerate(skills):
            holds[row, [self.place[name] for name in names if name in self.place]] = True
        apart = self.level_weight * (levels[:, None] - self.level) ** 2
        rest = np.repeat((holds * self.weights).sum(axis=1)[:, None], len(self.group), axis=1)
        for heavy in self.heaviest:
            shared = holds[:, heavy]
            apart = apart + np.where(shared, 0, self.weights[heavy])
            rest -= np.where(shared, self.weights[heavy], 0)
        return apart + np.maximum(0, np.maximum(self.low - rest, rest - self.high))


def _visits(profiles: DataFrame, bounds: GroupBounds, k: int) -> DataFrame:
    """``visits``: the nearest groups with ``k`` offers or, where ``reached`` is known, all others within it."""

    @F.pandas_udf("array<long>")
    def choose(level: pd.Series, skills: pd.Series, reached: pd.Series) -> pd.Series:
        chosen = []
        for start in range(0, len(level), PROFILES_AT_ONCE):
            part = slice(start, start + PROFILES_AT_ONCE)
            least = bounds.least(level[part].to_numpy(), list(skills[part]))
            for row, limit in zip(least, reached[part]):
                order = np.argsort(row, kind="stable")
                first = int(np.searchsorted(np.cumsum(bounds.offers[order]), k)) + 1
                if np.isnan(limit):
                    chosen.append(bounds.group[order[:first]])
                else:
                    rest = order[first:]
                    chosen.append(bounds.group[rest[row[rest] <= limit + 10.0**-DIGITS * 10]])
        return pd.Series(chosen)

    return profiles.withColumn("group", F.explode(choose("level", "skills", "reached")))


def _held(bits: Sequence[bytes], width: int) -> np.ndarray:
    packed = np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -1)
    return np.unpackbits(packed, axis=1, count=width).astype(float)


def _met(visits: DataFrame, offers: DataFrame, scale: Scale, k: int, keys: Sequence[str]) -> DataFrame:
    """The ``k`` nearest offers of every group that a profile visits, as far as ``reached`` allows."""
    types = {field.name: field.dataType.simpleString() for field in [*visits.schema, *offers.schema]}
    names = ["profile_id", "job_id", "salary_mean", "distance"]
    weights, level = np.array(scale.weights), scale.level

    def nearest(visitors: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        x, z = _held(visitors["bits"], len(weights)), _held(group["bits"], len(weights))
        apart = visitors["level"].to_numpy(float)[:, None] - group["seniority"].to_numpy(float)
        square = (x @ weights)[:, None] + z @ weights - 2 * (x * weights) @ z.T + level * apart**2
        distance = np.round(np.abs(square), DIGITS)
        limit = np.partition(distance, k - 1, axis=1)[:, k - 1] if len(group) > k else np.inf
        row, column = np.nonzero(distance <= np.fmin(limit, visitors["reached"].to_numpy(float))[:, None])
        order = np.lexsort((column, distance[row, column], row))
        row, column = row[order], column[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, column = row[first], column[first]
        return pd.DataFrame(dict(zip(names, (visitors["profile_id"].to_numpy()[row], group["job_id"].to_numpy()[column],
                                             group["salary_mean"].to_numpy()[column], distance[row, column]))))

    def meet(visitors: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame(columns=names)]
        visitors, near = visitors.sort_values("group"), near.sort_values(["group", "job_id"])
        asked, own = visitors["group"].to_numpy(), near["group"].to_numpy()
        for group in np.unique(asked):
            offered = near.iloc[slice(*np.searchsorted(own, [group, group + 1]))]
            start, end = np.searchsorted(asked, [group, group + 1])
            found += [nearest(visitors.iloc[at : min(at + PROFILES_AT_ONCE, end)], offered) for at in range(start, end, PROFILES_AT_ONCE)]
        return pd.concat(found[1:] or found)

    schema = f"profile_id {types['profile_id']}, job_id {types['job_id']}, salary_mean double, distance double"
    tasks = 4 * offers.sparkSession.sparkContext.defaultParallelism
    sides = [side.repartition(tasks, *keys).groupBy(*keys) for side in (visits, offers)]
    return sides[0].cogroup(sides[1]).applyInPandas(meet, schema)


def _closest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("profile_id").orderBy("distance", "job_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_offers(profiles: DataFrame, offers: DataFrame, vocabulary: Sequence[str], k: int = 5) -> DataFrame:
    """(profile_id, rank, job_id, salary_mean, distance) of each profile's ``k`` nearest offers.

    Profiles have ``level`` and ``skills``; offers have ``seniority`` and ``features``.
    ``distance`` is the squared distance; equal ones go to the smaller job_id. All
    offers are returned where there are fewer than ``k``, none for an empty market.
    """
    scale = standard_scale(offers, vocabulary)
    grouped = grouped_offers(offers, scale, k).checkpoint()
    if grouped.isEmpty():
        types = {field.name: field.dataType.simpleString() for field in [*profiles.schema, *offers.schema]}
        columns = f"profile_id {types['profile_id']}, rank int, job_id {types['job_id']}, salary_mean double, distance double"
        return offers.sparkSession.createDataFrame([], columns)
    bounds = GroupBounds(grouped, scale)
    tasks = 4 * offers.sparkSession.sparkContext.defaultParallelism
    own = profiles.select("profile_id", "level", scale.held("skills").alias("skills"))
    own = own.withColumn("bits", encoded(scale.skills, "skills", "level")).checkpoint()
    shares = -(-own.count() // VISITORS_AT_ONCE) or 1
    piece = F.pmod(F.xxhash64("group"), F.lit(-(-len(bounds.group) // GROUPS_AT_ONCE)))
    packed = grouped.select("group", "job_id", F.col("salary_mean").cast("double").alias("salary_mean"), "seniority",
                            encoded(scale.skills, "held").alias("bits"), piece.alias("piece")).checkpoint()
    packed = packed.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))

    def measured(visitors: DataFrame) -> DataFrame:
        visits = _visits(visitors.repartition(tasks), bounds, k).drop("skills")
        visits = visits.withColumns({"piece": piece, "share": F.pmod(F.xxhash64("profile_id"), F.lit(shares)).cast("int")})
        return _closest(_met(visits, packed, scale, k, ["piece", "share"]), k)

    first = measured(own.withColumn("reached", F.lit(None).cast("double"))).checkpoint()
    reached = first.groupBy("profile_id").agg(F.max("distance").alias("reached"))
    second = measured(own.join(reached, "profile_id"))
    return _closest(first.drop("rank").unionByName(second.drop("rank")), k).select("profile_id", "rank", "job_id", "salary_mean", "distance")


def neighbour_salary(profiles: DataFrame, offers: DataFrame, vocabulary: Sequence[str], k: int = 5) -> DataFrame:
    """Each profile's salary as the mean over its nearest offers; null for an empty market."""
    near = nearest_offers(profiles, offers, vocabulary, k).groupBy("profile_id").agg(F.avg("salary_mean").alias("predicted"))
    return profiles.select("profile_id").join(near, "profile_id", "left")
