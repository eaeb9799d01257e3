"""Saved salary models and the coefficients of least squares."""

import os

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from skillscope.operators import models as md
from skillscope.plans import models as plans


@pytest.fixture
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_holdout_scoring_replays_saved_state(spark, folder, monkeypatch):
    first = sorted(plans.holdout_scoring(spark, folder).collect())
    assert first

    def train(*_):
        raise AssertionError("trained again")

    monkeypatch.setattr(plans, "train_salary_model", train)
    assert sorted(plans.holdout_scoring(spark, folder).collect()) == first
    monkeypatch.setattr(plans, "_mark", lambda *_: "changed offers")
    with pytest.raises(AssertionError, match="trained again"):
        plans.holdout_scoring(spark, folder)


def test_no_penalty_gives_least_squares(spark):
    rng = np.random.default_rng(3)
    rows = [(i, ["A"] * int(a) + ["B"] * int(b), int(s), float(p)) for i, (a, b, s, p) in enumerate(
        zip(rng.integers(0, 2, 60), rng.integers(0, 2, 60), rng.integers(1, 9, 60), rng.normal(9000, 900, 60)))]
    market = spark.createDataFrame(rows, "job_id long, features array<string>, seniority int, salary_mean double")
    found = md.penalised_grid(market, ["A", "B"], alphas=(0.0,), l1_ratios=(1.0,)).first()["coefficients"]
    x = np.array([["A" in f, "B" in f, s] for _, f, s, _ in rows], dtype=float)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    y = np.array([p for *_, p in rows])
    assert np.allclose(found, np.linalg.lstsq(x, y - y.mean(), rcond=None)[0], rtol=1e-6)


def _offers(spark, n=200):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, 3)).round(1)
    y = 9000 + x @ [900, -400, 0] + rng.normal(0, 50, n)
    rows = [(i, Vectors.dense(a), float(b)) for i, (a, b) in enumerate(zip(x, y))]
    return x, y, spark.createDataFrame(rows, ["job_id", "vec", "salary_mean"])


def test_screening_covers_every_family(spark, monkeypatch):
    _, _, data = _offers(spark)
    monkeypatch.setattr(plans, "Market", lambda *_: None)
    monkeypatch.setattr(plans, "_datasets", lambda _: {"selected": data})
    assert plans.SCREEN_MODELS.keys() == {"linear", "lasso", "elastic_net", "nearest", "tree", "forest", "boosting"}
    quick = {name: plans.SCREEN_MODELS[name] for name in ("linear", "lasso", "elastic_net", "nearest")}
    monkeypatch.setattr(plans, "SCREEN_MODELS", quick)
    found = {r.model: r.mean_r2 for r in plans.model_screening(spark, "").collect()}
    assert found.keys() == quick.keys()
    assert min(found["linear"], found["lasso"]) > 0.95 and found["nearest"] > 0.5, found


def test_nearest_offers_of_other_folds(spark):
    x, y, data = _offers(spark)
    data = data.withColumn("fold", F.col("job_id") % 5).withColumn("job_id", F.format_string("%03d", "job_id"))
    found = {int(r.job_id): r.prediction for r in md.neighbour_predictions(data, block_rows=60).collect()}
    for i in range(len(x)):
        others = sorted((round(float(((x[i] - x[j]) ** 2).sum()), 9), j) for j in range(len(x)) if j % 5 != i % 5)
        assert abs(found[i] - np.mean([y[j] for _, j in others[:5]])) < 1e-6


def test_tuning_starts_each_stage_from_the_best_point(spark, monkeypatch):
    tried = []

    def score(data, kind, points, folds):
        tried.append((kind, folds, points))
        return [-abs(p.get("numTrees", 0) - 240) - abs(p.get("maxDepth", 0) - 20) for p in points]

    monkeypatch.setattr(plans, "_cv_r2", score)
    kind, start, stages = plans.TUNING_STAGES["forest"]
    best, _ = plans.tune_in_stages(None, kind, start, stages, 5)
    assert [len(points) for *_, points in tried] == [24, 42, 4]
    assert {p["numTrees"] for p in tried[1][2]} == {160, 200, 240} and {p["maxDepth"] for p in tried[1][2]} == {20}
    assert best["numTrees"] == 240 and all(p["numTrees"] == 240 for p in tried[2][2])


def test_one_boosted_fit_scores_all_stage_counts(spark):
    _, _, data = _offers(spark)
    points = [{"maxIter": n, "maxDepth": 2, "minInstancesPerNode": 5, "featureSubsetStrategy": "all"} for n in (2, 5)]
    together = plans._cv_r2(data, "boosting", points, 2)
    assert np.allclose(together, [plans._cv_r2(data, "boosting", [p], 2)[0] for p in points])
