"""Skill sets against a count of every set that grows from frequent ones."""

import random

import pytest
from pyspark.sql import functions as F

from skillscope.operators.stacks import skill_stacks
from skillscope.plans.market import market_table
from skillscope.plans import market as mp

SCHEMA = "job_id string, skills array<string>, salary_mean double"


def plain_stacks(offers, one_in=20):
    total, found = len(offers), {}
    holds = lambda s: [pay for skills, pay in offers if s <= skills]
    singles = {skill for skills, _ in offers for skill in skills}
    level = {frozenset([skill]) for skill in singles if one_in * len(holds({skill})) >= total}
    while level:
        grown = {one | other for one in level for other in level if len(one | other) == len(one) + 1}
        level = set()
        for stack in grown:
            pay = holds(stack)
            if pay and one_in * len(pay) >= total:
                level.add(stack)
                found[tuple(sorted(stack))] = (len(pay), len(pay) / total, sum(pay) / len(pay))
    return found


def collected(df):
    rows = df.collect()
    found = {tuple(row["skills"]): (row["offers"], row["share"], row["mean_salary"]) for row in rows}
    assert len(found) == len(rows)
    return found


def assert_equal(got, want):
    assert got.keys() == want.keys()
    for stack, values in want.items():
        assert got[stack] == pytest.approx(values)


@pytest.mark.parametrize("count", [1, 19, 60, 200])
def test_equals_full_count(spark, count):
    rng = random.Random(count)
    rows = [(str(i), rng.sample("ABCDEFGHIJ", rng.choice([0, 1, 3, 4, 6])), float(rng.randint(1, 99))) for i in range(count)]
    # The last offer alone asks for this pair, which is exactly one in twenty at most.
    rows[-1] = (rows[-1][0], ["Y", "Z"], 5.0)
    got = collected(skill_stacks(spark.createDataFrame(rows, SCHEMA)))
    assert_equal(got, plain_stacks([(frozenset(skills), pay) for _, skills, pay in rows]))


def test_market(spark, sf_dir):
    offers = [(frozenset(row["skills"]), row["salary_mean"]) for row in market_table(spark, sf_dir).collect()]
    assert_equal(collected(mp.skill_stacks(spark, sf_dir)), plain_stacks(offers))


def test_no_offers(spark):
    assert skill_stacks(spark.createDataFrame([], SCHEMA)).where(F.lit(True)).collect() == []
