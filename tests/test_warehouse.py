"""The cleaning phase against its reference SQL, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from skillscope.operators import warehouse as wh
from skillscope.plans import warehouse as plans
from skillscope.operators import features
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (plans.seniority_dimension, wh.SENIORITY_DIMENSION_SQL),
    (plans.clean_offers, wh.CLEAN_OFFERS_SQL),
    (plans.skill_dedupe, wh.SKILL_DEDUPE_SQL),
    (plans.described_skills, wh.DESCRIBED_SKILLS_SQL),
    (plans.canonical_skills, wh.CANONICAL_SKILLS_SQL),
    (plans.skill_facts, wh.SKILL_FACTS_SQL),
    (plans.skill_category_counts, wh.SKILL_CATEGORY_COUNTS_SQL),
    (plans.tag_main_category, wh.TAG_MAIN_CATEGORY_SQL),
    (plans.dictionary_conflicts, wh.DICTIONARY_CONFLICTS_SQL),
    (plans.weekly_skill_demand, wh.WEEKLY_SKILL_DEMAND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, job, sql, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_offer_under_two_links_has_one_row_per_token(spark):
    rows = [("a", "SQL", 10.0, 20.0, "1. Trainee", "BACKEND"), ("a", "SQL", 30.0, 40.0, "1. Trainee", "BACKEND")]
    long = spark.createDataFrame(rows, "job_id string, skill_agr string, salary_low double, salary_high double, seniority_label string, job_category string")
    tokens = features.salary_tokens(long)
    assert sorted((r.kind, r.salary_mean) for r in tokens.collect()) == [("category", 35.0), ("seniority", 35.0), ("skill", 35.0)]
    assert features.one_hot(tokens).count() == 1
    assert {r.offers for r in features.token_penetration(tokens).collect()} == {1}
