"""Models from product sums against fits on the offers themselves."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skillscope.operators.products import (
    LABEL, ONE, boosted_stumps, feature_count_sweep, level_steps, nested_least_squares, penalised_weights, product_sums,
)

SKILLS = list("ABCDEFGH")


@pytest.fixture(scope="module")
def offers():
    rng = random.Random(3)
    rows = []
    for at in range(300):
        skills = sorted(rng.sample(SKILLS[:-1], rng.randint(0, 5)))
        skills += ["H"] if "A" in skills else []  # H says no more than A
        level = rng.randint(1, 9)
        rows.append((f"j{at}", skills, level, 1000.0 * level + 700.0 * len(skills) + rng.gauss(0, 500), "train" if at % 4 else "validation"))
    return rows


def columns(rows, names):
    steps = {name: at + 2 for at, name in enumerate(level_steps())}
    value = lambda row, name: row[2] if name == "seniority" else row[2] >= steps[name] if name in steps else name in row[1]
    return np.array([[float(value(row, name)) for name in names] for row in rows]), np.array([row[3] for row in rows])


@pytest.fixture(scope="module")
def sums(spark, offers):
    df = spark.createDataFrame(offers, "job_id string, skills array<string>, seniority int, salary_mean double, split string")
    return product_sums(df.repartition(5), SKILLS, F.col("split"))


def test_sums(offers, sums):
    for split, found in sums.items():
        rows = [row for row in offers if row[4] == split]
        names = [name for name in found.names if name not in (ONE, LABEL)]
        x, y = columns(rows, names)
        whole = np.column_stack([x, np.ones(len(y)), y])
        assert found.rows == len(rows) and np.allclose(found.sums, whole.T @ whole)


def test_sweep_equals_separate_fits(offers, sums):
    ranked = ["seniority", "A", "H", "B", "C", "D", "E", "F", "G"]
    train, validation = ([row for row in offers if row[4] == split] for split in ("train", "validation"))
    for k, feature, linear, change, *_ in feature_count_sweep(sums["train"], sums["validation"], ranked):
        # H repeats A; least squares without it predicts the same.
        names = [name for name in ranked[:k] if name != "H"]
        (x, y), (x2, y2) = columns(train, names), columns(validation, names)
        fit = np.linalg.lstsq(np.column_stack([x, np.ones(len(y))]), y, rcond=None)[0]
        assert feature == ranked[k - 1]
        assert linear == pytest.approx(np.mean((np.column_stack([x2, np.ones(len(y2))]) @ fit - y2) ** 2), rel=1e-6)
        assert (change is None) == (k == 1)
    assert nested_least_squares(sums["train"], ["A", "H"])[1][0][1] == 0


def test_boosted_stumps_equal_trees(offers, sums):
    names = [*SKILLS, *level_steps()]
    x, y = columns([row for row in offers if row[4] == "train"], names)
    guess = np.full(len(y), y.mean())
    for _ in range(50):
        left = y - guess
        sides = [np.where(column > 0, left[column > 0].mean(), left[column == 0].mean()) for column in x.T]
        guess += 0.1 * min(sides, key=lambda side: ((left - side) ** 2).sum())
    weights, intercept = boosted_stumps(sums["train"], names, stages=50)
    assert x @ weights + intercept == pytest.approx(guess)


def test_penalised_weights(offers, sums):
    inner, outer, _, _ = sums["train"].centred(SKILLS)
    rows = sums["train"].rows
    for alpha, l1 in ((0.5, 1.0), (50.0, 1.0), (5.0, 0.5)):
        b = penalised_weights(inner, outer, rows, alpha, l1)
        slope = (outer - inner @ b) / rows - alpha * (1 - l1) * b
        assert np.allclose(slope[b != 0], alpha * l1 * np.sign(b[b != 0]), atol=1e-4)
        assert (np.abs(slope[b == 0]) <= alpha * l1 + 1e-4).all()
