"""Salary models fitted from one matrix of products, without further passes over the offers.

Least squares, lasso, elastic net and boosted stumps on 0/1 features need only the
sums of products of every two columns. Spark sums them once, per fold where folds are
asked for; the matrix has as many rows as there are features, however many offers
there are, and every fit follows from it on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscope.operators.explore import SENIORITY_FEATURE
from skillscope.operators.recommend import MAX_LEVEL, MIN_LEVEL, string_array

ONE, LABEL = "(one)", "(salary)"


def level_steps() -> list[str]:
    """Names of the 0/1 features that a level reaches 2, 3, ... 9."""
    return [f"level >= {level}" for level in range(MIN_LEVEL + 1, MAX_LEVEL + 1)]


@dataclass(frozen=True)
class Products:
    """Sums of products of named columns; ``ONE`` counts rows and ``LABEL`` is the salary."""

    names: tuple[str, ...]
    sums: np.ndarray

    @property
    def rows(self) -> float:
        at = self.names.index(ONE)
        return float(self.sums[at, at])

    def __add__(self, other: Products) -> Products:
        return Products(self.names, self.sums + other.sums)

    def __sub__(self, other: Products) -> Products:
        return Products(self.names, self.sums - other.sums)

    def places(self, features: Sequence[str]) -> list[int]:
        at = {name: place for place, name in enumerate(self.names)}
        return [at[name] for name in features]

    def centred(self, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Products of the centred features, those with the centred salary, the means, and the mean salary."""
        at, one, label = self.places(features), self.names.index(ONE), self.names.index(LABEL)
        means, mean = self.sums[at, one] / self.rows, self.sums[label, one] / self.rows
        return (self.sums[np.ix_(at, at)] - self.rows * np.outer(means, means),
                self.sums[at, label] - self.rows * means * mean, means, mean)

    def squared_error(self, features: Sequence[str], weights: np.ndarray, intercept: float) -> float:
        """Mean squared error over these rows of a linear model."""
        v = np.zeros(len(self.names))
        v[self.places(features)] = weights
        v[self.names.index(ONE)] = intercept
        v[self.names.index(LABEL)] = -1
        return max(0.0, float(v @ self.sums @ v) / self.rows)

    def variance(self) -> float:
        one, label = self.names.index(ONE), self.names.index(LABEL)
        return self.sums[label, label] / self.rows - (self.sums[one, label] / self.rows) ** 2


def product_sums(offers: DataFrame, skills: Sequence[str], part: Column | None = None) -> dict[object, Products]:
    """The products over offers (skills, seniority, salary_mean), for each value of ``part``.

    Columns are the skills, the level, its steps, ``ONE`` and ``LABEL``. An offer
    contributes only products of columns that are not 0 for it; tasks sum them before
    the shuffle.
    """
    names = (*sorted(skills), *level_steps(), SENIORITY_FEATURE, ONE, LABEL)
    known = string_array(names[: len(skills)])
    entry = lambda at, value: F.struct(at.cast("int").alias("at"), value.cast("double").alias("value"))
    held = F.transform(F.array_intersect(known, "skills"), lambda s: entry(F.array_position(known, s) - 1, F.lit(1)))
    first = len(skills)
    steps = F.transform(F.sequence(F.lit(MIN_LEVEL), F.col("seniority")), lambda level: entry(level - MIN_LEVEL - 1 + first, F.lit(1)))
    rest = [entry(F.lit(len(names) - 3), F.col("seniority")), entry(F.lit(len(names) - 2), F.lit(1)), entry(F.lit(len(names) - 1), F.col("salary_mean"))]
    rows = offers.select((F.lit(0) if part is None else part).alias("part"), F.concat(held, F.slice(steps, 2, MAX_LEVEL), F.array(*rest)).alias("entries"))
    pairs = rows.select("part", "entries", F.inline("entries").alias("a", "x")).select("part", "a", "x", F.inline("entries").alias("b", "y"))
    sums = pairs.where("a <= b").groupBy("part", "a", "b").agg(F.sum(F.col("x") * F.col("y")).alias("total"))
    found: dict[object, np.ndarray] = {}
    for row in sums.collect():
        matrix = found.setdefault(row["part"], np.zeros((len(names), len(names))))
        matrix[row["a"], row["b"]] = matrix[row["b"], row["a"]] = row["total"]
    return {key: Products(names, matrix) for key, matrix in found.items()}


def nested_least_squares(train: Products, ranked: Sequence[str]) -> list[tuple[np.ndarray, float]]:
    """Weights and intercept of least squares on the first 1, 2, ... ranked features.

    Each feature adds one row to the triangular factor of the products. A feature that
    those before it determine adds nothing and weighs 0.
    """
    inner, outer, means, mean = train.centred(ranked)
    size = len(ranked)
    factor, image, used, models = np.zeros((size, size)), np.zeros(size), [], []
    for at in range(size):
        row = np.linalg.solve(factor[np.ix_(used, used)], inner[used, at]) if used else np.zeros(0)
        left = inner[at, at] - row @ row
        if left > 1e-9 * max(inner[at, at], 1e-300):
            factor[at, used] = row
            factor[at, at] = np.sqrt(left)
            image[at] = (outer[at] - row @ image[used]) / factor[at, at]
            used.append(at)
        weights = np.zeros(at + 1)
        if used:
            weights[used] = np.linalg.solve(factor[np.ix_(used, used)].T, image[used])
        models.append((weights, mean - float(weights @ means[: at + 1])))
    return models


def boosted_stumps(train: Products, features: Sequence[str], stages: int = 1000, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Boosted trees of one split on 0/1 features, as the weight of each feature and an intercept.

    Each stage splits on the feature that lowers the squared error most and moves by
    ``rate`` of the difference between both sides' mean residuals.
    """
    inner, outer, means, mean = train.centred(features)
    size, weights = np.diagonal(inner).copy(), np.zeros(len(features))
    varied = size > 1e-9
    for _ in range(stages if varied.any() else 0):
        best = int(np.argmax(np.where(varied, outer * outer / np.where(varied, size, 1), -1)))
        step = rate * outer[best] / size[best]
        weights[best] += step
        outer = outer - step * inner[best]
    return weights, mean - float(weights @ means)


def penalised_weights(inner: np.ndarray, outer: np.ndarray, rows: float, alpha: float, l1_ratio: float, tolerance: float = 1e-10) -> np.ndarray:
    """Weights that minimise (1 / 2n) SSE + alpha (l1 |b|_1 + (1 - l1) / 2 |b|_2^2), by coordinate descent."""
    inner, outer = inner / rows, outer / rows
    weights, left = np.zeros(len(outer)), outer.copy()
    for _ in range(10_000):
        moved = 0.0
        for at in np.flatnonzero(np.diagonal(inner) > 1e-12):
            pull = left[at] + inner[at, at] * weights[at]
            new = np.sign(pull) * max(abs(pull) - alpha * l1_ratio, 0) / (inner[at, at] + alpha * (1 - l1_ratio))
            if new != weights[at]:
                left -= inner[at] * (new - weights[at])
                moved = max(moved, abs(new - weights[at]))
                weights[at] = new
        if moved <= tolerance * max(1.0, np.abs(weights).max()):
            break
    return weights


def feature_count_sweep(train: Products, validation: Products, ranked: Sequence[str]) -> list[tuple]:
    """(k, feature, linear_mse, linear_change, boosted_mse, boosted_change) for the first k ranked features.

    The boosted model sees the level as its steps. Changes are against k - 1, null for the first.
    """
    rows, before = [], (None, None)
    for k, (weights, intercept) in enumerate(nested_least_squares(train, ranked), 1):
        split = [step for name in ranked[:k] for step in (level_steps() if name == SENIORITY_FEATURE else [name])]
        errors = (validation.squared_error(ranked[:k], weights, intercept), validation.squared_error(split, *boosted_stumps(train, split)))
        changes = [None if last is None else new - last for new, last in zip(errors, before)]
        rows.append((k, ranked[k - 1], errors[0], changes[0], errors[1], changes[1]))
        before = errors
    return rows
