"""Near-duplicate vectors and nearest neighbours against brute force."""

import numpy as np

from skillscope.llm.vector_dedup import near_duplicates
from skillscope.llm.vector_search import search
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, label int, members string, id int"


def _rows(n=500, size=16):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((n, size))
    base[50:120] = base[50] + 0.12 * rng.standard_normal((70, size)) * np.linspace(0.2, 2.4, 70)[:, None]
    base[120:160] = base[120]
    base[160:170] *= 3
    base[170:180] = 2 * base[160:170]
    rows = [(i, [float(x) for x in v], int(i % 10 == 0 and i > 200), "x", 1) for i, v in enumerate(base)]
    odd = [None, [], [0.0] * size, [float("nan")] * size, [None] + [1.0] * (size - 1), [float("inf")] + [1.0] * (size - 1), [1.0] * 3]
    rows += [(n + i, v, 0, "x", 1) for i, v in enumerate(odd)]
    return rows + [(n + 20, rows[51][1], None, "x", 1), rows[3], rows[3]]


def test_links_equal_brute_force(spark):
    rows = _rows()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), chunk_rows=64).collect()}
    good = {r[0]: (np.array(r[1]) / np.linalg.norm(r[1]), r[2]) for r in rows if r[0] < 500}
    ids = sorted(good)
    links = {i: {j for j in ids if j != i and good[i][1] == good[j][1] and good[i][0] @ good[j][0] >= 0.93} for i in ids}
    low = {r[0]: r[0] for r in rows}
    for _ in ids:
        low |= {i: min([low[i], *(low[j] for j in links[i])]) for i in ids}
    assert got == {i: (len(links.get(i, ())), low[i], low[i] == i) for i in low}
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_finds_neighbours(spark):
    rows = _rows(2000)
    df = spark.createDataFrame(rows, SCHEMA)
    found = search(df, F.col("vec_id") % 20 == 0, list_rows=100, chunk_rows=50).collect()
    good = {r[0]: np.array(r[1], np.float32).astype(float) for r in rows if r[0] < 2000 or r[0] == 2020}
    ids = np.array(sorted(good))
    all_rows = np.array([good[i] for i in ids])
    hits = total = 0
    got = {}
    for r in found:
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == {i for i in good if i % 20 == 0}
    for query, near in got.items():
        cosines = (all_rows @ good[query]) / np.linalg.norm(all_rows, axis=1) / np.linalg.norm(good[query])
        near.sort()
        assert [n[0] for n in near] == [1, 2, 3, 4, 5]
        assert all(abs(cosines[np.searchsorted(ids, i)] - s) < 1e-12 for _, i, s in near)
        cosines[np.searchsorted(ids, query)] = -2
        hits += sum(s >= np.sort(cosines)[-5] - 1e-12 for _, _, s in near)
        total += 5
    assert hits / total >= 0.95
    few = search(spark.createDataFrame(rows[:3], SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert search(df.limit(0), F.lit(True)).count() == 0


def test_search_within_each_length_and_ties(spark):
    rows = [(i, [1.0, 0.0], "x") for i in range(8)] + [(i, [0.0, 1.0, float(i % 2)], "x") for i in range(20, 24)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")
    found = {}
    for r in search(df, F.col("vec_id").isin(3, 20)).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {3: [0, 1, 2, 4, 5], 20: [22, 21, 23]}
