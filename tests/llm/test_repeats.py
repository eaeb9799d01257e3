"""Removal of repeated passages against brute force over small, made-up documents."""

import random

import numpy as np
from pyspark.sql import functions as F

from skillscope.llm import repeats
from skillscope.llm.repeats import previous_factors, previous_smaller, remove_repeats, without_repeats


def _brute(rows, length):
    first, out = {}, {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first[data[i : i + length]] = min(first.get(data[i : i + length], key), key)
    for key, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < key:
                gone[i : i + length] = [True] * length
        out[key, text] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 20_000)
    rng = random.Random(8)
    words = ["the", "river", "é", "of", "stone", "你好", "a", "lantern", "\n"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(30)) for _ in range(n))
    passages = [prose(rng.randint(3, 25)) for _ in range(12)]
    rows = [(i, " ".join(rng.choice([prose(rng.randint(1, 30)), rng.choice(passages)]) for _ in range(rng.randint(1, 8)))) for i in range(250)]
    rows += [(300 + i, rows[i][1]) for i in range(20)] + [(400, ""), (401, None), (402, "x" * 3000), (403, "x" * 2000 + "y"), (404, "ab" * 700), (405, "ab" * 600)]
    rows += [(404, prose(60)), (-5, rows[9][1]), (406, "short"), (407, rows[3][1][7:] + "tail"), (407, rows[3][1][7:] + "tail")]
    rng.shuffle(rows)
    df = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, kept string, row int").repartition(5)
    want = sorted((k, v) for (k, _), v in _brute(rows, 50).items())
    got = remove_repeats(df).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in got) == want
    assert all(r.n_bytes - sum(s.end - s.start for s in r.removed) == len(r.kept) for r in got)


def test_missing_keys_and_empty_table(spark):
    text = "a passage that is long enough to count as repeated, twice over"
    df = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((str(r.doc_id), len(r.kept)) for r in remove_repeats(df).collect()) == [("1", len(text)), ("2", 0), ("None", len(text))]
    assert remove_repeats(df.limit(0)).count() == 0
    assert sorted(str(r.doc_id) for r in without_repeats(df).collect()) == ["1", "None"]


def test_nearest_smaller_entries():
    rng = np.random.default_rng(4)
    cases = [rng.integers(0, high, n) for n in range(40) for high in (1, 3, 50)] + [np.arange(33), np.arange(33)[::-1].copy()]
    for values in cases:
        want = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(len(values))]
        assert previous_smaller(values).tolist() == want


def test_factors_equal_longest_earlier_matches():
    rng = random.Random(3)
    for length in (8, 11, 20):
        pieces = [bytes(rng.choice(b"ab") for _ in range(rng.randint(length, 40))) for _ in range(30)]
        docs = np.array([rng.randrange(9) for _ in pieces])
        place, factor = previous_factors(b"".join(pieces), np.array([len(p) for p in pieces]), docs, length)
        windows = [(d, p[i : i + length]) for d, p in zip(docs, pieces) for i in range(len(p) - length + 1)]
        same = lambda a, b: next((i for i in range(length) if a[i] != b[i]), length)
        want = [max((same(own, other) for e, other in windows if e < d), default=0) for d, own in windows]
        assert factor[np.argsort(place)].tolist() == want


def test_documents_with_one_row_number_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(repeats, "row_number_of", lambda key, text: F.lit(7).cast("long"))
    one, two = "the first text of two, which is longer than fifty bytes in all", "another text that no document before it has in whole or part"
    df = spark.createDataFrame([(1, one), (2, two), (3, one + two)], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in without_repeats(df).collect()) == [(1, one), (2, two)]
