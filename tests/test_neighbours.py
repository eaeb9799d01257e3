"""Nearest offers against a full comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skillscope.operators import neighbours
from skillscope.operators.neighbours import grouped_offers, nearest_offers, neighbour_salary, standard_scale
from skillscope.plans.models import knn_salary
from skillscope.plans.recommend import Market


def plain_neighbours(profiles, offers, vocabulary, k=5):
    place = {skill: at for at, skill in enumerate(sorted(vocabulary))}

    def rows(items):
        x = np.zeros((len(items), len(place) + 1))
        for row, (level, skills) in enumerate(items):
            x[row, [place[s] for s in skills if s in place]] = 1
            x[row, -1] = level
        return x

    x = rows([(o["seniority"], o["features"]) for o in offers])
    deviation = x.std(axis=0)
    scale = np.where(deviation > 0, 1 / np.where(deviation > 0, deviation, 1), 0)
    found = {}
    for profile, own in zip(profiles, rows([(p["level"], p["skills"]) for p in profiles])):
        square = np.round((((x - own) * scale) ** 2).sum(axis=1), 9)
        best = sorted(range(len(offers)), key=lambda at: (square[at], offers[at]["job_id"]))[:k]
        found[profile["profile_id"]] = [(offers[at]["job_id"], float(square[at])) for at in best]
    return found


def collected(near):
    found = {}
    for row in near.orderBy("profile_id", "rank").collect():
        found.setdefault(row["profile_id"], []).append((row["job_id"], row["distance"]))
    return found


def assert_equal(got, want):
    assert got.keys() == want.keys()
    for key, rows in want.items():
        assert [job for job, _ in got[key]] == [job for job, _ in rows], key
        assert [d for _, d in got[key]] == pytest.approx([d for _, d in rows], abs=1e-6)


def test_equals_full_comparison(spark):
    rng = random.Random(7)
    names = list("ABCDEFGHIJ")
    offers = [(f"j{i:04}", sorted(rng.sample(names, rng.randint(0, 5))), rng.randint(1, 9), float(i)) for i in range(400)]
    # Many equal offers, and skills held by equally many, bring ties.
    offers += [(f"k{i:04}", ["A", "B"], 5, float(i)) for i in range(50)]
    profiles = [(i, rng.randint(1, 9), sorted(rng.sample([*names, "unknown"], rng.randint(0, 6)))) for i in range(60)]
    o = spark.createDataFrame(offers, "job_id string, features array<string>, seniority int, salary_mean double")
    p = spark.createDataFrame(profiles, "profile_id long, level int, skills array<string>")
    vocabulary = [*names, "asked by none"]
    assert_equal(collected(nearest_offers(p, o, vocabulary)), plain_neighbours(p.collect(), o.collect(), vocabulary))


def test_alike_offers_lie_in_groups_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "OFFERS_IN_GROUP", 7)
    monkeypatch.setattr(neighbours, "GROUPS_AT_ONCE", 3)
    monkeypatch.setattr(neighbours, "VISITORS_AT_ONCE", 5)
    names = list("ABCDEF")
    rare = [(f"r{at}", [name], 4, 1.0) for at, name in enumerate("XY")]
    # All but two offers hold both rarest known skills on the same level.
    offers = [(f"j{at:03}", ["X", "Y", *(name for bit, name in enumerate(names) if at >> bit & 1)], 5, float(at)) for at in range(60)]
    o = spark.createDataFrame(offers + rare, "job_id string, features array<string>, seniority int, salary_mean double")
    p = spark.createDataFrame([(at, 4 + at % 3, names[: at % 7]) for at in range(20)], "profile_id long, level int, skills array<string>")
    vocabulary = [*names, "X", "Y"]
    sizes = grouped_offers(o, standard_scale(o, vocabulary), 5).groupBy("group").count().collect()
    assert max(row["count"] for row in sizes) <= 7
    assert_equal(collected(nearest_offers(p, o, vocabulary)), plain_neighbours(p.collect(), o.collect(), vocabulary))


def test_few_and_no_offers(spark):
    offers = spark.createDataFrame([("a", ["X"], 5, 10.0), ("b", ["X"], 5, 20.0)], "job_id string, features array<string>, seniority int, salary_mean double")
    profiles = spark.createDataFrame([(1, 5, ["X"]), (2, 1, [])], "profile_id long, level int, skills array<string>")
    assert {tuple(r) for r in neighbour_salary(profiles, offers, ["X"]).collect()} == {(1, 15.0), (2, 15.0)}
    assert {tuple(r) for r in neighbour_salary(profiles, offers.limit(0), ["X"]).collect()} == {(1, None), (2, None)}


def test_collected_offers(spark, sf_dir):
    market = Market(spark, sf_dir)
    profiles, offers = market.valid_profiles().collect(), market.vectors.collect()
    salary = {row["job_id"]: row["salary_mean"] for row in offers}
    want = {key: np.mean([salary[job] for job, _ in rows]) for key, rows in plain_neighbours(profiles, offers, market.vocabulary).items()}
    got = {row["profile_id"]: row["predicted"] for row in knn_salary(spark, sf_dir).where(F.lit(True)).collect()}
    assert got == pytest.approx(want)
