"""Ordinal severity: recovery of known grades, held-out accuracy and odd rows."""

import random

import numpy as np

from skillscope.llm.toxicity import fit_severity, fit_thresholds, score_severity

CLEAN = "river stone window garden letter morning number table music paper".split()
RUDE = ["blockhead", "nincompoop", "blockheads"]  # made up for the test


def test_ordered_thresholds_are_recovered():
    rng = np.random.default_rng(0)
    x = rng.standard_normal((4000, 2))
    noise = rng.logistic(size=4000)
    grades = np.searchsorted([0.0, 2.0], x @ [2.0, -1.0] + noise)
    weights, thresholds = fit_thresholds(x, grades, 0.0)
    assert np.allclose(weights, [2, -1], atol=0.2) and np.allclose(thresholds, [0, 2], atol=0.2)


def test_held_out_rows(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = rng.choices(CLEAN, k=rng.randint(5, 400))
        for _ in range(rng.randint(1, 12) if i % 4 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        rows.append((i, " ".join(words), int(i % 4 == 0), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int, toxic string")
    model = fit_severity(docs.where("doc_id % 5 != 0"))
    got = {r.doc_id: r for r in score_severity(docs, model).collect()}
    assert all(got[i].toxic == label for i, _, label, _ in rows if i % 5 == 0)
    assert 0 <= min(r.severity for r in got.values()) and max(r.severity for r in got.values()) > 1.5

    odd = spark.createDataFrame([(None, None, None, ""), (1, "", 0, ""), (1, "", 0, "")], docs.schema)
    assert [r.toxic for r in score_severity(odd, model).collect()] == [0, 0, 0]
    assert [r.toxic for r in score_severity(odd, fit_severity(odd)).collect()] == [0, 0, 0]
    assert score_severity(docs.limit(0), fit_severity(docs.limit(0))).count() == 0
