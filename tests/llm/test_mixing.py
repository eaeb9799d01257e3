"""The mix of sources against a plain Python version of its rules."""

import heapq
import random
import re

from pyspark.sql import functions as F

from skillscope.llm.mixing import apportion, mix_sources, mixed_documents, source_targets

SCHEMA = "doc_id long, text string, source string, size string, shard int"


def _targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    total, fixed = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        left, weights = total - sum(fixed.values()), sum(weight[s] for s in free)
        over = [s for s in free if left * weight[s] / weights > 2 * sizes[s] + 1e-9]
        if not over:
            return fixed | {s: left * weight[s] / weights for s in free}
        fixed |= {s: 2.0 * sizes[s] for s in over}


def _docs():
    rng = random.Random(4)
    names = ["b", "a", "é", "Z", None, "hot", "tiny", "a ", "none"]
    rows = []
    for i in range(900):
        source = "hot" if i % 3 == 0 else rng.choice(names[:-3])
        rows.append((i, " \n".join(["w w"] * rng.randint(0, 90)), source, "x", 1))
    rows += [(1000, "one two", "tiny", "x", 1), (1001, None, "none", "x", 1), (None, "three", "a ", "x", 1), (5, rows[5][1], rows[5][2], "x", 1)]
    return rows


def test_targets_and_taken(spark):
    rows = _docs()
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), shard_words=4000, block_words=16).collect()
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, taken = {}, {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + count(text)
    want = _targets(sizes)
    assert sorted((str(r.doc_id), r.size) for r in got) == sorted((str(r[0]), count(r[1])) for r in rows)
    for r in got:
        assert abs(r.target - want[r.source]) < 1e-6 and r.source_size == sizes[r.source]
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= max(0.02 * target, 16), (source, taken[source], target)


def test_small_sources_get_their_target_beside_a_large_one(spark):
    rows = [(i, "w " * 1000, "a", "x", 1) for i in range(40)]
    rows += [(100 + i, "w " * 15, "b", "x", 1) for i in range(100)] + [(300 + i, "w " * 10, "c", "x", 1) for i in range(10)]
    docs = spark.createDataFrame(rows, SCHEMA)
    # With the first weights, b and c are taken as often as allowed; with the second, c's target is 20 words.
    for weights in ((3, 1, 2), (3000, 50, 1)):
        got = mix_sources(docs, weights, shard_words=500).groupBy("source").agg(
            F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")
        )
        for r in got.collect():
            assert abs(r.taken - r.target) <= max(0.01 * r.target, 1), (weights, r)
            assert weights[0] > 3 or r.source == "a" or r.taken == 2 * r.size


def test_reruns_agree_in_any_order(spark):
    rows = _docs()
    a = mix_sources(spark.createDataFrame(rows, SCHEMA), shard_words=4000)
    b = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(7), shard_words=4000)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_apportion_gives_highest_quotients(spark):
    rng = random.Random(9)
    for seats, amounts in ((10, [1.0] * 7), (13, [rng.random() ** 4 for _ in range(30)]), (500, [rng.random() for _ in range(40)]), (3, [5.0, 5.0]), (4, [0.0, 0.0])):
        df = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "no int, amount double")
        got = {r.no: r.won for r in apportion(df, F.lit(1), "amount", F.lit(seats), "won", "no").collect()}
        want = dict.fromkeys(range(len(amounts)), 0)
        heap = [(-a, i, 0) for i, a in enumerate(amounts) if a]
        heapq.heapify(heap)
        for _ in range(seats if heap else 0):
            _, i, k = heapq.heappop(heap)
            want[i] += 1
            heapq.heappush(heap, (-amounts[i] / (2 * k + 3), i, k + 1))
        assert got == want


def test_mixed_rows_and_empty_table(spark):
    docs = spark.createDataFrame(_docs(), SCHEMA)
    out = mixed_documents(docs, shard_words=4000)
    assert out.columns == docs.columns
    assert out.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert mix_sources(docs.limit(0)).count() == 0 and mixed_documents(docs.limit(0)).count() == 0
    assert source_targets(docs.limit(0).select("source", F.lit(1).alias("size"))).count() == 0
