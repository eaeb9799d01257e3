"""Lyndon words and runs against brute force, and runs of whole documents."""

import random

import numpy as np

from skillscope.llm.runs import find_runs, lyndon_lengths, maximal_runs, run_digests


def plain_runs(symbols, shortest):
    """Every stretch that keeps a period, cannot grow, and has no smaller period."""
    found = set()
    for period in range(1, len(symbols) // 2 + 1):
        at = 0
        while at + period < len(symbols):
            end = at
            while end + period < len(symbols) and symbols[end] == symbols[end + period]:
                end += 1
            length = end - at + period
            part = symbols[at : at + length]
            if end > at and length >= max(shortest, 2 * period) and all(part[q:] != part[:-q] for q in range(1, period)):
                found.add((at, length, period))
            at = max(end, at + 1)
    return found


def test_lyndon_lengths():
    rng = random.Random(1)
    for _ in range(500):
        symbols = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 14))]
        for descending in (False, True):
            ordered = [-s if descending else s for s in symbols]
            want = [
                max(size for size in range(1, len(ordered) - at + 1)
                    if all(ordered[at : at + size] < ordered[at + k : at + size] for k in range(1, size)))
                for at in range(len(ordered))
            ]
            assert lyndon_lengths(symbols, descending) == want


def test_runs_equal_brute_force():
    rng = random.Random(2)
    for _ in range(800):
        symbols = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 50))]
        start, period = rng.randint(0, 50), rng.randint(1, 9)
        for at in range(start + period, len(symbols)):
            symbols[at] = symbols[at - period]
        for shortest in (2, 12):
            assert maximal_runs(np.array(symbols, np.int64), shortest) == plain_runs(symbols, shortest)


def test_whole_documents(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randint(0, 60))) for _ in range(60)]
    texts += [None, "", " \t\n", "a b " * 12, "x\x0by " * 7, "long " * 30_000]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    for row in find_runs(df, collapsed="rest").collect():
        words = (row.text or "").encode().split()
        # Plain search is slow on the long text of one word, whose run is known.
        want = plain_runs(words, 12) if len(words) < 1000 else {(0, 30_000, 1)}
        assert [tuple(run) for run in row.runs] == sorted(want, key=lambda run: (run[0], run[2]))
        gone = {at for start, length, period in want for at in range(start + period, start + length)}
        assert row.rest.encode() == b" ".join(word for at, word in enumerate(words) if at not in gone)


def test_digests_of_texts_without_runs(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, "a b")], "doc_id long, text string")
    rows = run_digests(df).collect()
    assert len(rows) == 3 and all(r.n_runs == 0 and r.start is None and r.exponent_milli is None for r in rows)
    assert run_digests(df.limit(0)).collect() == []


def test_longest_run_and_ties(spark):
    df = spark.createDataFrame([(1, "a " * 12 + "x " + "b c " * 6)], "doc_id long, text string")
    row = run_digests(df).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 12, 1, 12_000)
