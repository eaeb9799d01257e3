"""The shingle join against brute force over small, made-up documents."""

import random
import re

from skillscope.llm import shingle_join
from skillscope.llm.shingle_join import similar_documents, small_boundary


def _brute(rows):
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    low = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return sorted((k, len(sets[k]), low[k]) for k in sets)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BUCKET_SHINGLES", 3000)
    rng = random.Random(12)
    word = lambda: rng.choice(["Sun", "moon", "tide", "é", "rock"]) + str(rng.randrange(40))
    common = [word() for _ in range(30)]
    rows = []
    for group in range(40):
        base = [word() for _ in range(rng.choice([3, 6, 9, 14, 30, 80, 200]))] + (common if group % 3 == 0 else [])
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows) * 3 + 1, rng.choice([" ", "  ", "\n"]).join(copy)))
    chain = [word() for _ in range(120)]
    for step in range(12):  # neighbours link, the ends of the chain do not
        rows.append((2000 - step, " ".join(chain[step * 8 :] + [word() for _ in range(step * 8)][:0] + [f"n{step}{i}" for i in range(2)])))
    rows += [(3001, None), (3002, ""), (3003, " \n"), (3004, "one"), (3005, "ONE"), (3006, "one two three four"), (3007, "a b"), (3008, "A B")]
    rng.shuffle(rows)
    df = spark.createDataFrame([(k, t, 1, "x") for k, t in [*rows, rows[0]]], "doc_id long, text string, n int, id string").repartition(4)
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(df).collect())
    want = _brute(rows)
    assert got == want
    assert len({c for _, _, c in want}) < len(want) - 50


def test_missing_keys_empty_table_and_boundary(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    assert sorted((str(r.doc_id), str(r.component_id)) for r in similar_documents(df).collect()) == [("1", "1"), ("2", "1"), ("None", "None")]
    assert similar_documents(df.limit(0)).count() == 0
    assert small_boundary([(5, 1.0, 9.0), (9, 50.0, 9.0)]) == 5 and small_boundary([(5, 9.0, 1.0)]) == 0
