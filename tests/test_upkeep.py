"""Loading new pages leaves the tables that a rebuild over all rows would give."""

import os
import shutil

import pytest
from skillscope.operators.upkeep import numbered_tags, winning_offers

OFFERS = "job_id string, job_link string, collect_date date, job_title string, company_name string, job_category string, " \
         "job_seniority string, salary_low double, salary_high double, salary_details string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def data(spark, sf_dir, tmp_path_factory):
    """The collected tables, with some pages made to meet stored offers."""
    folder = tmp_path_factory.mktemp("collected")
    for name in ("job_offers", "offer_skills", "skill_dictionary", "offer_pages"):
        shutil.copy(os.path.join(sf_dir, f"{name}.parquet"), folder / f"{name}.parquet")
    return str(folder)


def test_who_wins(spark):
    from datetime import date

    offer = lambda link, day, low, title: ("id", link, date(2026, 1, day), title, None, None, None, low, low, None)
    stored = spark.createDataFrame([offer("tie", 2, 10.0, "a"), offer("later", 3, 10.0, "a"), offer("unpaid", 1, 10.0, "a")], OFFERS)
    new = spark.createDataFrame([offer("tie", 2, 10.0, "z"), offer("later", 2, 99.0, "z"), offer("unpaid", 5, None, "z"), offer("new", 1, 5.0, "z")], OFFERS)
    assert {(r["job_link"], r["job_title"]) for r in winning_offers(stored, new).collect()} == {("tie", "z"), ("new", "z")}


def test_ids_follow_links_and_positions(spark):
    stored = spark.createDataFrame([(7, "a", "a", "x")], "skill_id long, job_id string, job_link string, skills string")
    tags = [(f"l{i % 9}", f"l{i % 9}", i // 9 + 1, f"t{i}") for i in range(90)]
    new = spark.createDataFrame(tags, "job_id string, job_link string, position int, skills string").repartition(6)
    got = [(row["skill_id"], row["skills"]) for row in numbered_tags(stored, new).orderBy("skill_id").collect()]
    assert got == [(8 + at, tag[3]) for at, tag in enumerate(sorted(tags, key=lambda tag: (tag[1], tag[2])))]
