"""Reach, next skill and career path: a worked example and brute force on random markets."""

from __future__ import annotations

import random

import pytest

from skillscope.operators import recommend as rc

VEC_SCHEMA = "job_id string, features array<string>, seniority int, salary_mean double, segment string"
PROFILE_SCHEMA = "profile_id bigint, level int, skills array<string>, segs array<string>"

# The worked example: eight offers as (level, skills), and a level-5 profile holding A.
EXAMPLE = [(3, "A"), (5, "AB"), (5, "ABC"), (5, "BC"), (7, "A"), (1, ""), (4, "CD"), (5, "ABCD")]


def _vectors(spark, offers, segments=None):
    rows = [
        (f"o{i}", sorted(skills), level, 10000.0, (segments[i] if segments else None))
        for i, (level, skills) in enumerate(offers)
    ]
    return spark.createDataFrame(rows, VEC_SCHEMA)


def _profiles(spark, profiles):
    return spark.createDataFrame(profiles, PROFILE_SCHEMA)


def test_example_reach(spark):
    vec = _vectors(spark, [(lv, list(s)) for lv, s in EXAMPLE])
    prof = _profiles(spark, [(1, 5, ["A"], None)])
    row = rc.reach(prof, vec).collect()[0]
    assert (row["market_size"], row["fits"]) == (8, 1)
    assert row["reach"] == pytest.approx(1 / 8)


def test_example_next_skill(spark):
    vec = _vectors(spark, [(lv, list(s)) for lv, s in EXAMPLE])
    prof = _profiles(spark, [(1, 5, ["A"], None)])
    rows = [(r["rank"], r["skill"], r["offers_gained"]) for r in rc.next_skill(prof, vec).orderBy("rank").collect()]
    assert rows == [(1, "B", 2), (2, "C", 1)]


def test_example_career_path(spark):
    vec = _vectors(spark, [(lv, list(s)) for lv, s in EXAMPLE])
    prof = _profiles(spark, [(1, 5, ["A"], None)])
    rows = rc.career_path(spark, prof, vec, ["A", "B", "C", "D"]).orderBy("seq").collect()
    assert [(r["step"], r["skill"]) for r in rows] == [(0, "A"), (1, "B"), (2, "C"), (3, "D")]
    assert [round(r["reach"] * 8) for r in rows] == [1, 3, 5, 6]


def _brute(offers, segs_of, level, skills, segs):
    """Fits and market size by scanning every offer."""
    held = set(skills)
    n_market = fits = 0
    for (lv, feats), seg in zip(offers, segs_of):
        if segs is not None and seg not in segs:
            continue
        n_market += 1
        m = len(held & set(feats))
        if lv <= level and 2 * m > len(feats):
            fits += 1
    return n_market, fits


def _random_market(rng, n_offers, vocab, segments):
    offers, segs_of = [], []
    for _ in range(n_offers):
        k = rng.randint(0, 4)
        offers.append((rng.randint(1, 9), sorted(rng.sample(vocab, k))))
        segs_of.append(rng.choice(segments + [None]))
    return offers, segs_of


@pytest.mark.parametrize("seed, bits", [(1, 62), (2, 3), (3, 1)])
def test_reach_and_next_skill_match_brute_force(spark, monkeypatch, seed, bits):
    # Few bits per word spread the skills over several words.
    monkeypatch.setattr(rc, "BITS", bits)
    rng = random.Random(seed)
    vocab = list("ABCDEFG")
    segments = ["s1", "s2", "s3"]
    offers, segs_of = _random_market(rng, 120, vocab, segments)
    profiles = []
    for pid in range(25):
        segs = rng.choice([None, rng.sample(segments, rng.randint(1, 2))])
        profiles.append((pid, rng.randint(1, 9), sorted(rng.sample(vocab, rng.randint(0, 3))), segs))
    vec = _vectors(spark, offers, segs_of)
    prof = _profiles(spark, profiles)

    got_reach = {r["profile_id"]: (r["market_size"], r["fits"]) for r in rc.reach(prof, vec, buckets=3).collect()}
    got_next = {(r["profile_id"], r["skill"]): r["offers_gained"]
                for r in rc.next_skill(prof, vec, buckets=3).collect()}
    want_next = {}
    for pid, level, skills, segs in profiles:
        n, f = _brute(offers, segs_of, level, skills, segs)
        assert got_reach[pid] == (n, f)
        if n == 0:
            continue
        for s in vocab:
            if s in skills:
                continue
            _, f2 = _brute(offers, segs_of, level, skills + [s], segs)
            if f2 > f:
                want_next[(pid, s)] = f2 - f
    assert got_next == want_next


def test_fits_are_counted_without_a_row_per_pair(spark, monkeypatch):
    # Small blocks make every profile meet several of them.
    monkeypatch.setattr(rc, "PATTERNS_AT_ONCE", 20)
    monkeypatch.setattr(rc, "PROFILES_AT_ONCE", 3)
    rng = random.Random(5)
    offers, segs_of = _random_market(rng, 150, list("ABCDEFG"), ["s1", "s2"])
    profiles = [(pid, rng.randint(1, 9), sorted(rng.sample("ABCDEFG", rng.randint(0, 4))), rng.choice([None, ["s1"], ["s2", "s3"]]))
                for pid in range(20)]
    found = rc.OfferIndex(_vectors(spark, offers, segs_of)).fits(_profiles(spark, profiles))
    want = {pid: _brute(offers, segs_of, *rest)[1] for pid, *rest in profiles}
    assert {row["profile_id"]: row["fits"] for row in found.collect()} == {pid: fits for pid, fits in want.items() if fits}
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("shapes_in_task", [0, 1000])
def test_career_path_matches_greedy_brute_force(spark, shapes_in_task):
    rng = random.Random(7)
    vocab = list("ABCDEF")
    offers, segs_of = _random_market(rng, 80, vocab, ["s1"])
    profiles = [(pid, rng.randint(3, 9), sorted(rng.sample(vocab, rng.randint(0, 2))), rng.choice([None, ["s1"]])) for pid in range(8)]
    got = {}
    for r in rc.career_path(spark, _profiles(spark, profiles), _vectors(spark, offers, segs_of), vocab,
                            steps=4, buckets=2, shapes_in_task=shapes_in_task).collect():
        got.setdefault(r["profile_id"], []).append((r["seq"], r["step"], r["skill"]))
    for pid, level, skills, segs in profiles:
        n, f = _brute(offers, segs_of, level, skills, segs)
        want = [(i + 1, 0, s) for i, s in enumerate(skills)]
        held = list(skills)
        for step in range(1, 5):
            left = [s for s in vocab if s not in held]
            if not left:
                break
            best = max(left, key=lambda s: (_brute(offers, segs_of, level, held + [s], segs)[1], -ord(s)))
            best_fits = _brute(offers, segs_of, level, held + [best], segs)[1]
            if best_fits == 0:
                break
            held.append(best)
            want.append((len(want) + 1, step, best))
        assert sorted(got.get(pid, [])) == want, pid


def test_profile_validation_reasons(spark):
    rows = [
        (1, None, ["A"], None), (2, 10, ["A"], None), (3, 5, None, None), (4, 5, [" a ", "Z"], None),
        (5, 5, ["A"], ["cat: X"]), (6, 5, [], []), (7, 5, [" a", "A"], ["s1"]),
    ]
    prof = spark.createDataFrame(rows, "profile_id bigint, seniority int, skills array<string>, "
                                       "segments array<string>")
    got = {r["profile_id"]: r["reason"] for r in rc.profile_validation(prof, ["A", "B"], ["s1"]).collect()}
    assert got == {1: "seniority", 2: "seniority", 3: "skills", 4: "unknown_skill", 5: "unknown_segment"}
    valid = {r["profile_id"]: r["skills"] for r in rc.valid_profiles(prof, ["A", "B"], ["s1"]).collect()}
    assert valid == {6: [], 7: ["A"]}


def test_weighted_bundles_draw_inside_a_profile(spark):
    profiles = spark.createDataFrame([(1, ["A"]), (2, [])], "profile_id long, skills array<string>")
    pay = dict(zip("ABCDE", (2.0, 1.0, 1.0, 1.0, 2.0)))
    impact = spark.createDataFrame([(key, skill, value) for key in (1, 2) for skill, value in pay.items()],
                                   "profile_id long, skill string, expected_salary double")
    bundles = rc.weighted_bundles(profiles, impact, n=400)
    # Candidates are gathered once per profile, not once per draw.
    plan = bundles._jdf.queryExecution().optimizedPlan().toString()
    gathered = next(line for line in plan.splitlines() if "collect_list" in line)
    assert "draw" not in gathered
    rows = bundles.collect()
    assert all(len(set(row["bundle"])) == 3 and row["bundle"] == sorted(row["bundle"]) for row in rows)
    assert {tuple(row["bundle"]) for row in rows if row["profile_id"] == 1} == {("B", "C", "D"), ("B", "C", "E"), ("B", "D", "E"), ("C", "D", "E")}
    assert len({tuple(row["bundle"]) for row in rows if row["profile_id"] == 2}) == 10
